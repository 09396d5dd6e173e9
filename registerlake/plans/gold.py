"""Marts: company overview, company activity and canton statistics.

Every mart aggregates the finer table first and joins afterwards, so a
company with very many notices is reduced map-side before any join and no
join multiplies rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerlake import constants as K
from registerlake.functions import (
    activity_type, as_date_literal, days_since, full_address, month_start, recency_bucket,
    safe_ratio, strict_greatest, text_length,
)

OVERVIEW_COLUMNS = [
    "company_uid", "company_uid_formatted", "company_chid", "company_chid_formatted",
    "company_name", "company_status", "is_active", "is_deleted", "legal_form_id",
    "legal_form_name", "legal_form_name_en", "abbreviation", "legal_seat", "full_address",
    "address_zip_code", "address_town", "address_country", "company_purpose", "purpose_length",
    "last_shab_date", "delete_date", "total_shab_publications", "last_publication_date",
    "first_publication_date", "days_since_first_publication", "days_since_last_publication",
    "primary_canton", "unique_cantons_count", "cantonal_excerpt_web_url", "last_updated_at",
]

ACTIVITY_COLUMNS = [
    "company_uid", "company_name", "company_status", "legal_seat", "shab_id", "shab_date",
    "registry_office_canton", "publication_message", "mutation_count", "mutation_types",
    "activity_type", "publication_year", "publication_month", "publication_quarter",
    "publication_month_start", "recency_bucket", "_loaded_at",
]

CANTON_COLUMNS = [
    "canton", "total_companies", "active_companies", "deleted_companies",
    "aktiengesellschaft_count", "gmbh_count", "einzelunternehmen_count", "verein_count",
    "stiftung_count", "total_publications", "active_months", "last_activity_date",
    "first_activity_date", "publications_last_30_days", "publications_last_90_days",
    "publications_last_year", "avg_publications_per_company", "active_company_percentage",
    "last_updated_at",
]

# Legal forms counted separately in the canton mart: column and form id.
CANTON_FORM_COUNTS = [
    ("aktiengesellschaft_count", 3), ("gmbh_count", 5), ("einzelunternehmen_count", 1),
    ("verein_count", 7), ("stiftung_count", 8),
]


def publication_summary(publications: DataFrame) -> DataFrame:
    """Per company: notice count, first/last date, most frequent canton, canton count.

    Two aggregation steps: (company, canton) counts are combined map-side,
    then each company picks its most frequent non-null canton (ties to the
    smallest code) from at most 26 rows.
    """
    per_canton = publications.groupBy("company_uid", "registry_office_canton").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("shab_date").alias("first_date"),
        F.max("shab_date").alias("last_date"),
    )
    canton = F.col("registry_office_canton")
    return per_canton.groupBy("company_uid").agg(
        F.sum("n").alias("total_shab_publications"),
        F.min("first_date").alias("first_publication_date"),
        F.max("last_date").alias("last_publication_date"),
        F.min_by(canton, F.when(canton.isNotNull(), F.struct(-F.col("n"), canton))).alias("primary_canton"),
        F.count(canton).alias("unique_cantons_count"),
    )


def build_company_overview(companies: DataFrame, publications: DataFrame, as_of) -> DataFrame:
    """Each company's profile with its notice statistics as of ``as_of``.

    Companies without notices get a count of 0 and fall back to their own
    document date for first and last notice dates; their primary canton
    and canton count stay NULL.
    """
    summary = publication_summary(publications)
    joined = companies.join(summary, on="company_uid", how="left")
    first = F.coalesce(F.col("first_publication_date"), F.col("shab_date"))
    last = F.coalesce(F.col("last_publication_date"), F.col("shab_date"))
    return joined.select(
        "company_uid", "company_uid_formatted", "company_chid", "company_chid_formatted",
        "company_name", "company_status", "is_active", "is_deleted", "legal_form_id",
        "legal_form_name", "legal_form_name_en", "abbreviation", "legal_seat",
        full_address("address_street", "address_house_number").alias("full_address"),
        "address_zip_code", "address_town", "address_country", "company_purpose",
        text_length("company_purpose").alias("purpose_length"),
        F.col("shab_date").alias("last_shab_date"),
        "delete_date",
        F.coalesce(F.col("total_shab_publications"), F.lit(0)).cast("bigint").alias("total_shab_publications"),
        last.alias("last_publication_date"),
        first.alias("first_publication_date"),
        days_since(first, as_of).alias("days_since_first_publication"),
        days_since(last, as_of).alias("days_since_last_publication"),
        "primary_canton", "unique_cantons_count", "cantonal_excerpt_web_url",
        F.col("_loaded_at").alias("last_updated_at"),
    )


def mutation_summary(mutations: DataFrame) -> DataFrame:
    """Per notice: mutation count and sorted distinct keys ([] when all keys are NULL)."""
    return mutations.groupBy("company_uid", "shab_id").agg(
        F.count(F.lit(1)).alias("mutation_count"),
        F.sort_array(F.collect_set("mutation_type_key")).alias("mutation_types"),
    )


def build_company_activity(companies: DataFrame, publications: DataFrame, mutations: DataFrame,
                           as_of) -> DataFrame:
    """Classified notices of active companies with their mutation summary.

    Only companies whose ``is_active`` is true keep their notices. A notice
    with no mutation row has a count of 0 and a NULL key list.
    """
    active = companies.where(F.col("is_active")).select("company_uid", "company_name", "company_status",
                                                        "legal_seat")
    pubs = publications.select("company_uid", "shab_id", "shab_date", "registry_office_canton",
                               "publication_message", "_loaded_at")
    joined = pubs.join(active, on="company_uid", how="inner").join(
        mutation_summary(mutations), on=["company_uid", "shab_id"], how="left")
    d = F.col("shab_date")
    return joined.select(
        "company_uid", "company_name", "company_status", "legal_seat", "shab_id", "shab_date",
        "registry_office_canton", "publication_message",
        F.coalesce(F.col("mutation_count"), F.lit(0)).cast("bigint").alias("mutation_count"),
        "mutation_types",
        activity_type("publication_message").alias("activity_type"),
        F.year(d).alias("publication_year"),
        F.month(d).alias("publication_month"),
        F.quarter(d).alias("publication_quarter"),
        month_start(d).alias("publication_month_start"),
        recency_bucket(d, as_of).alias("recency_bucket"),
        "_loaded_at",
    )


def canton_pairs(companies: DataFrame, publications: DataFrame, as_of) -> DataFrame:
    """Company-notice pairs pre-aggregated to (company, canton, month).

    Notices are summarised per (company, canton, month) before the join, so
    the join sees at most one row per canton and month for each company
    however many notices it has. Companies without notices pair once with
    the ``Unknown`` canton; notices of unknown companies are dropped by the
    join.
    """
    ref = as_date_literal(as_of)
    d = F.col("shab_date")
    pub_summary = publications.groupBy(
        "company_uid",
        F.col("registry_office_canton").alias("_canton"),
        month_start(d).alias("_month"),
    ).agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.count("shab_id").alias("_ids"),
        F.min(d).alias("_first"),
        F.max(d).alias("_last"),
        F.count(F.when(d >= F.date_sub(ref, 30), 1)).alias("_n30"),
        F.count(F.when(d >= F.date_sub(ref, 90), 1)).alias("_n90"),
        F.count(F.when(d >= F.date_sub(ref, 365), 1)).alias("_n365"),
        F.max("_loaded_at").alias("_pub_loaded"),
    )
    comp = companies.select("company_uid", "is_active", "is_deleted", "legal_form_id",
                            F.col("_loaded_at").alias("_company_loaded"))
    pairs = comp.join(pub_summary, on="company_uid", how="left")
    return pairs.withColumn("canton", F.coalesce(F.col("_canton"), F.lit(K.UNKNOWN_CANTON)))


def canton_contributions(companies: DataFrame, publications: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """What companies and their notices add to each canton, per notice date.

    A company counts once in every canton where it has a notice: on one of its
    dates there. Companies without notices count in the ``Unknown`` canton
    without a date; notices of unknown companies are left out. All columns are
    sums or extremes, so the contributions of any disjoint sets of companies can
    be put together, for any reporting date. ``by`` names columns of
    ``companies`` to group by as well.

    Notices are combined per company, canton and date before anything else, so
    the list of a company's dates is bounded by the calendar, not by its notices.
    """
    canton = F.coalesce("registry_office_canton", F.lit(K.UNKNOWN_CANTON)).alias("canton")
    per_company = publications.groupBy("company_uid", canton, "shab_date").agg(
        F.count(F.lit(1)).alias("notices"), F.count("shab_id").alias("ids"), F.max("_loaded_at").alias("loaded"),
    ).groupBy("company_uid", "canton").agg(
        F.collect_list(F.struct("shab_date", "notices", "ids")).alias("dates"), F.max("loaded").alias("loaded"))
    forms = {name: F.col("legal_form_id") == form for name, form in CANTON_FORM_COUNTS}
    flags = {"total_companies": F.lit(True), "active_companies": F.col("is_active"),
             "deleted_companies": F.col("is_deleted"), **forms}
    known = F.col("company_uid").isNotNull()
    one = companies.select("company_uid", *by, F.col("_loaded_at").alias("company_loaded"),
                           *[F.coalesce(known & flag, F.lit(False)).alias(name) for name, flag in flags.items()])
    rows = one.join(per_company, "company_uid", "left").select(
        "*", F.posexplode_outer("dates").alias("position", "date"))
    counted = F.coalesce(F.col("position"), F.lit(0)) == 0
    return rows.groupBy(*by, F.coalesce("canton", F.lit(K.UNKNOWN_CANTON)).alias("canton"),
                        F.col("date.shab_date").alias("shab_date")).agg(
        *[F.count_if(counted & F.col(name)).alias(name) for name in flags],
        F.coalesce(F.sum("date.notices"), F.lit(0)).alias("notices"),
        F.coalesce(F.sum("date.ids"), F.lit(0)).alias("ids"),
        F.max(strict_greatest("company_loaded", "loaded")).alias("updated"))


def sum_canton_contributions(contributions: DataFrame, as_of) -> DataFrame:
    """The canton mart for ``as_of`` from contributions of disjoint sets of companies."""
    date = F.col("shab_date")

    def since(days: int):
        recent = date >= F.date_sub(as_date_literal(as_of), days)
        return F.coalesce(F.sum(F.when(recent, F.col("notices"))), F.lit(0))

    counts = ["total_companies", "active_companies", "deleted_companies", *[name for name, _ in CANTON_FORM_COUNTS]]
    return contributions.groupBy("canton").agg(
        *[F.sum(name).alias(name) for name in counts],
        F.sum("ids").alias("total_publications"),
        # The set holds one value per calendar month.
        F.size(F.collect_set(month_start(date))).cast("bigint").alias("active_months"),
        F.max(date).alias("last_activity_date"),
        F.min(date).alias("first_activity_date"),
        since(30).alias("publications_last_30_days"),
        since(90).alias("publications_last_90_days"),
        since(365).alias("publications_last_year"),
        F.max("updated").alias("last_updated_at"),
    ).withColumn("avg_publications_per_company", safe_ratio("total_publications", "total_companies")) \
        .withColumn("active_company_percentage", safe_ratio("active_companies", "total_companies", 100)) \
        .select(*CANTON_COLUMNS)


def build_canton_statistics(companies: DataFrame, publications: DataFrame, as_of) -> DataFrame:
    """Company, legal-form and notice counts and ratios per canton.

    A company counts once in every canton where it has a notice, so the
    rows do not add up to a national total.
    """
    return sum_canton_contributions(canton_contributions(companies, publications), as_of)
