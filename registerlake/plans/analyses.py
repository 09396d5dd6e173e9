"""Reports over the marts and silver tables.

Each function takes lazy DataFrames and returns one; limits appear only
where the report is a top-k by definition, and always after an ordered
top-k (a bounded heap per partition), never over a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registerlake import constants as K
from registerlake.functions import (
    activity_type, as_date_literal, change_category, days_since, month_start, safe_ratio,
)
from registerlake.operators.aggregates import distinct_count_if
from registerlake.operators.relational import share_of_total


def active_by_canton(canton_statistics: DataFrame) -> DataFrame:
    """Active and total companies per canton with the activity rate, most active first."""
    return canton_statistics.select(
        "canton", "active_companies", "total_companies",
        safe_ratio("active_companies", "total_companies", 100).alias("activity_rate"),
    ).orderBy(F.desc("active_companies"), F.asc("canton"))


def recent_activity(company_activity: DataFrame) -> DataFrame:
    """Notices of active companies from the last 30 days, newest first."""
    return company_activity.where(F.col("recency_bucket") == K.RECENCY_BUCKETS[0][0]).select(
        "company_uid", "shab_id", "company_name", "activity_type", "shab_date", "registry_office_canton",
    ).orderBy(F.desc("shab_date"), "company_uid", "shab_id")


def legal_form_distribution(company_overview: DataFrame) -> DataFrame:
    """Count and share of active companies per legal form, largest first."""
    counts = company_overview.where(F.col("is_active")).groupBy("legal_form_name").agg(
        F.count(F.lit(1)).alias("company_count"))
    return share_of_total(counts, "company_count", "percentage", 100).orderBy(
        F.desc("company_count"), "legal_form_name")


def company_cantons(companies: DataFrame, publications: DataFrame) -> DataFrame:
    """Distinct (company, canton) pairs of known companies from their notices.

    Notices are reduced to distinct pairs before the join, so a company
    with many notices contributes at most one row per canton.
    """
    pairs = publications.select("company_uid", F.col("registry_office_canton").alias("canton")).distinct()
    known = companies.select("company_uid").where(F.col("company_uid").isNotNull())
    return pairs.join(known, on="company_uid", how="left_semi")


def business_density(companies: DataFrame, publications: DataFrame, residents: DataFrame) -> DataFrame:
    """Companies per 1,000 residents for each canton, densest first.

    A company counts in every canton where it has a notice. Every canton of
    the population table appears, with 0 companies if it has none. The
    population table holds one row per canton (26 rows), so ranking it in
    one window is bounded.
    """
    per_canton = company_cantons(companies, publications).where(F.col("canton").isNotNull()) \
        .groupBy("canton").agg(F.count("company_uid").alias("total_companies"))
    joined = residents.select("canton", "residents").join(per_canton, on="canton", how="left") \
        .withColumn("total_companies", F.coalesce(F.col("total_companies"), F.lit(0)).cast("bigint"))
    density = safe_ratio("total_companies", "residents", 1000)
    ranked = joined.withColumn("companies_per_1000_residents", density).withColumn(
        "business_density_rank",
        F.rank().over(Window.orderBy(F.desc_nulls_last("companies_per_1000_residents"))))
    return ranked.select("canton", "residents", "total_companies", "companies_per_1000_residents",
                         "business_density_rank").orderBy("business_density_rank", "canton")


def companies_by_registration_year(companies: DataFrame) -> DataFrame:
    """Companies by the year they were first seen, with how many are still active."""
    staged = companies.withColumn("registration_year", F.year("first_observed_shab_date"))
    counts = distinct_count_if(staged, ["registration_year"], "company_uid", {
        "total_companies": None,
        "active_companies": F.col("is_active"),
        "deleted_companies": F.col("is_deleted"),
    })
    return counts.select(
        "registration_year",
        F.col("total_companies").cast("bigint"), F.col("active_companies").cast("bigint"),
        F.col("deleted_companies").cast("bigint"),
        safe_ratio("active_companies", "total_companies", 100).alias("active_share"),
    ).orderBy("registration_year")


def active_company_count(companies: DataFrame) -> DataFrame:
    """How many distinct companies are active: one row."""
    return companies.where(F.col("is_active") & F.col("company_uid").isNotNull()).agg(
        F.count_distinct("company_uid").alias("active_companies"))


def formations_by_canton(companies: DataFrame, publications: DataFrame, as_of) -> DataFrame:
    """Companies first seen in the year of ``as_of``, per notice canton, most first.

    Companies without a notice form the NULL canton row.
    """
    year = F.year(as_date_literal(as_of))
    new = companies.where(F.year("first_observed_shab_date") == year) \
        .where(F.col("company_uid").isNotNull()).select("company_uid")
    pairs = publications.select("company_uid", F.col("registry_office_canton").alias("canton")).distinct()
    joined = new.join(pairs, on="company_uid", how="left")
    return joined.groupBy("canton").agg(F.count_distinct("company_uid").alias("new_formations")) \
        .orderBy(F.desc("new_formations"), F.asc_nulls_last("canton"))


def monthly_change_trend(mutations: DataFrame, as_of) -> DataFrame:
    """Mutations per month and mutation key since the same day one year before ``as_of``."""
    since = F.add_months(as_date_literal(as_of), -12)
    recent = mutations.where(F.col("shab_date") >= since)
    return recent.groupBy(month_start("shab_date").alias("month"),
                          F.col("mutation_type_key").alias("change_type")).agg(
        F.count(F.lit(1)).alias("change_count")).orderBy(F.desc("month"), F.asc_nulls_last("change_type"))


def formations_year_over_year(publications: DataFrame, as_of) -> DataFrame:
    """Formation notices in the year of ``as_of`` and the year before: two rows."""
    year = F.year(as_date_literal(as_of))
    formations = publications.where(activity_type("publication_message") == "Formation") \
        .where(F.col("shab_id").isNotNull())
    y = F.year("shab_date")
    one_row = formations.agg(
        F.count(F.when(y == year - 1, 1)).alias("previous"),
        F.count(F.when(y == year, 1)).alias("current"),
    ).select(year.alias("year"), "previous", "current")
    return one_row.select(F.inline(F.array(
        F.struct((F.col("year") - 1).alias("publication_year"),
                 F.col("previous").cast("bigint").alias("company_formations"),
                 F.lit(None).cast("bigint").alias("change_from_previous")),
        F.struct(F.col("year").alias("publication_year"),
                 F.col("current").cast("bigint").alias("company_formations"),
                 (F.col("current") - F.col("previous")).cast("bigint").alias("change_from_previous")),
    )))


def management_changes_last_quarter(mutations: DataFrame, as_of) -> DataFrame:
    """Management mutations in the whole calendar quarter before the one holding ``as_of``."""
    this_quarter = F.trunc(as_date_literal(as_of), "quarter")
    start = F.add_months(this_quarter, -3)
    end = F.date_sub(this_quarter, 1)
    hits = mutations.where(F.col("mutation_type_id").isNotNull()) \
        .where(change_category("mutation_type_key") == "Management") \
        .where(F.col("shab_date").between(start, end))
    return hits.agg(
        F.count(F.lit(1)).alias("management_changes"),
        F.count_distinct("company_uid").alias("companies"),
    ).select(start.alias("quarter_start"), end.alias("quarter_end"), "management_changes", "companies")


def canton_monthly_activity(publications: DataFrame) -> DataFrame:
    """Monthly notices per registry canton: notices, companies, formations, dissolutions."""
    staged = publications.where(F.col("shab_date").isNotNull()).select(
        "registry_office_canton", month_start("shab_date").alias("month"), "company_uid", "shab_id",
        activity_type("publication_message").alias("_activity"))
    sid = F.col("shab_id")
    return staged.groupBy("registry_office_canton", "month").agg(
        F.count(sid).alias("publications"),
        F.count_distinct("company_uid").alias("companies"),
        F.count(F.when(F.col("_activity") == "Formation", sid)).alias("formations"),
        F.count(F.when(F.col("_activity") == "Dissolution", sid)).alias("dissolutions"),
    ).orderBy(F.asc_nulls_last("registry_office_canton"), "month")


def mutation_key_catalog(mutations: DataFrame) -> DataFrame:
    """Mutation codes in use with counts, date span and change category."""
    return mutations.groupBy("mutation_type_id", "mutation_type_key").agg(
        F.count(F.lit(1)).alias("mutations"),
        F.count_distinct("company_uid").alias("companies"),
        F.min("shab_date").alias("first_seen"),
        F.max("shab_date").alias("last_seen"),
    ).withColumn("change_category", change_category("mutation_type_key")) \
        .orderBy(F.desc("mutations"), "mutation_type_id", "mutation_type_key")


def top_cantons_by_stock_companies(canton_statistics: DataFrame, k: int = 5) -> DataFrame:
    """The k cantons with the most stock companies; ties by canton."""
    top = canton_statistics.select("canton", "aktiengesellschaft_count").orderBy(
        F.desc("aktiengesellschaft_count"), F.asc("canton")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("aktiengesellschaft_count"), F.asc("canton"))))
    return ranked.select("rank", "canton", "aktiengesellschaft_count").orderBy("rank")


def approx_canton_statistics(companies: DataFrame, publications: DataFrame, as_of,
                             rsd: float = 0.01) -> DataFrame:
    """Canton company counts by HyperLogLog sketches, for very large registers.

    Company counts are approximate (relative error ``rsd``) and need one
    aggregation over the pre-aggregated pairs instead of a (canton,
    company) shuffle; notice counts and active months stay exact.
    """
    from registerlake.plans.gold import canton_pairs

    pairs = canton_pairs(companies, publications, as_of)
    uid = F.col("company_uid")

    def approx(cond=None):
        return F.approx_count_distinct(uid if cond is None else F.when(cond, uid), rsd)

    # Active months are counted exactly in their own aggregation; mixing one
    # exact distinct count into the sketch aggregate would copy every row.
    months = pairs.where(F.col("_month").isNotNull()).groupBy("canton", "_month").agg(F.lit(1).alias("_m")) \
        .groupBy("canton").agg(F.count(F.lit(1)).alias("active_months"))
    sketches = pairs.groupBy("canton").agg(
        F.coalesce(F.sum("_ids"), F.lit(0)).cast("bigint").alias("total_publications"),
        approx().alias("total_companies"),
        approx(F.col("is_active")).alias("active_companies"),
        approx(F.col("is_deleted")).alias("deleted_companies"),
        approx(F.col("legal_form_id") == 3).alias("aktiengesellschaft_count"),
        approx(F.col("legal_form_id") == 5).alias("gmbh_count"),
    )
    return sketches.join(months, on="canton", how="left").select(
        "canton", "total_publications",
        F.coalesce(F.col("active_months"), F.lit(0)).cast("bigint").alias("active_months"),
        "total_companies", "active_companies", "deleted_companies", "aktiengesellschaft_count", "gmbh_count",
    ).orderBy("canton")


def company_age_days(companies: DataFrame, as_of) -> DataFrame:
    """Companies with their age in days since first observed."""
    return companies.withColumn("days_since_registration", days_since("first_observed_shab_date", as_of))


# Company link fields of the register: variant column and link type.
LINK_COLUMNS = [
    ("audit_firms_json", "audit_firm"), ("audit_firm_for_json", "audits"),
    ("branch_offices_json", "branch_office"), ("main_offices_json", "main_office"),
    ("further_main_offices_json", "further_main_office"), ("has_taken_over_json", "has_taken_over"),
    ("was_taken_over_by_json", "was_taken_over_by"),
]


def ownership_mapping(companies: DataFrame) -> DataFrame:
    """Corporate links between companies: auditors, branches, main offices, takeovers.

    Each link field may hold one object or an array of objects naming the
    other company (``uid``, ``name``). One row per link, with whether the
    linked company is itself in the register and its current name there.
    A company linked from very many others (a large audit firm) is a hot
    join key; the join is a left join with the links on the streamed side,
    which adaptive execution splits when skewed.
    """
    from registerlake.functions import json_array, json_text

    parts = []
    for column, link_type in LINK_COLUMNS:
        v = F.col(column)
        elements = F.coalesce(json_array(v), F.when(F.to_json(v).startswith("{"), F.array(v)))
        parts.append(companies.where(v.isNotNull()).select(
            "company_uid", "company_name", F.lit(link_type).alias("link_type"),
            F.explode(elements).alias("link")))
    links = parts[0]
    for p in parts[1:]:
        links = links.unionByName(p)
    links = links.select(
        "company_uid", "company_name", "link_type",
        F.regexp_replace(json_text(F.col("link"), "$.uid"), "[^A-Za-z0-9]", "").alias("linked_uid"),
        json_text(F.col("link"), "$.name").alias("linked_name"),
    )
    known = companies.select(F.col("company_uid").alias("linked_uid"),
                             F.col("company_name").alias("linked_register_name")) \
        .where(F.col("linked_uid").isNotNull())
    return links.join(known, on="linked_uid", how="left").select(
        "company_uid", "company_name", "link_type", "linked_uid", "linked_name",
        F.col("linked_register_name").isNotNull().alias("linked_company_known"), "linked_register_name",
    )


def _monthly_grid(counts: DataFrame, key: str, value: str) -> DataFrame:
    """Every month between a key's first and last month, with 0 where absent.

    The grid is generated per key with ``sequence`` (no join against a
    calendar), then the counts are attached by an equi-join.
    """
    span = counts.groupBy(key).agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    grid = span.select(key, F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("month"))
    return grid.join(counts, on=[key, "month"], how="left").withColumn(
        value, F.coalesce(F.col(value), F.lit(0)))


def activity_anomaly_detection(publications: DataFrame, window_months: int = 12,
                               threshold: float = 3.0, min_history: int = 6) -> DataFrame:
    """Canton-months whose notice count departs sharply from the canton's recent past.

    For each registry canton and month, the count is compared with the mean
    and standard deviation of the previous ``window_months`` months (empty
    months count as 0). A month is flagged when it has at least
    ``min_history`` months of history and a z-score of at least
    ``threshold`` in either direction. Windows run per canton over at most
    one row per month, so they stay small however large the register.
    """
    counts = publications.where(F.col("shab_date").isNotNull()).groupBy(
        F.coalesce("registry_office_canton", F.lit("Unknown")).alias("canton"),
        F.trunc("shab_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("notices"))
    dense = _monthly_grid(counts, "canton", "notices")
    w = Window.partitionBy("canton").orderBy("month").rowsBetween(-window_months, -1)
    scored = dense.select(
        "canton", "month", "notices",
        F.count("notices").over(w).alias("history_months"),
        F.avg("notices").over(w).alias("baseline_mean"),
        F.stddev_pop("notices").over(w).alias("baseline_stddev"),
    ).withColumn("z_score", F.when(F.col("baseline_stddev") > 0,
                                   (F.col("notices") - F.col("baseline_mean")) / F.col("baseline_stddev")))
    flagged = scored.where((F.col("history_months") >= min_history) & (F.abs("z_score") >= threshold))
    return flagged.withColumn("direction", F.when(F.col("z_score") > 0, "spike").otherwise("drop")) \
        .orderBy("month", "canton")


def formation_forecast(publications: DataFrame, as_of, history_months: int = 24,
                       horizon_months: int = 6) -> DataFrame:
    """Formation notices per canton forecast for the coming months by a linear trend.

    Monthly formation counts of the last ``history_months`` months before
    ``as_of`` (empty months as 0) are fitted per canton with a least-squares
    line (``regr_slope``/``regr_intercept``); the forecast for each of the
    next ``horizon_months`` months is the line's value, never below 0.
    """
    ref = F.trunc(as_date_literal(as_of), "month")
    start = F.add_months(ref, -history_months)
    formations = publications.where(activity_type("publication_message") == "Formation") \
        .where((F.col("shab_date") >= start) & (F.col("shab_date") < ref))
    counts = formations.groupBy(
        F.coalesce("registry_office_canton", F.lit("Unknown")).alias("canton"),
        F.trunc("shab_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("formations"))
    cantons = counts.select("canton").distinct()
    grid = cantons.select("canton", F.explode(F.sequence(start, F.add_months(ref, -1),
                                                          F.expr("interval 1 month"))).alias("month"))
    dense = grid.join(counts, on=["canton", "month"], how="left") \
        .withColumn("formations", F.coalesce(F.col("formations"), F.lit(0))) \
        .withColumn("x", F.months_between("month", start).cast("double"))
    fit = dense.groupBy("canton").agg(
        F.regr_slope("formations", "x").alias("slope"),
        F.regr_intercept("formations", "x").alias("intercept"),
        F.avg("formations").alias("recent_monthly_average"),
        F.count(F.lit(1)).alias("based_on_months"),
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon_months - 1))).alias("step"))
    x_next = F.lit(history_months).cast("double") + F.col("step")
    predicted = F.greatest(F.lit(0.0), F.coalesce(F.col("intercept") + F.col("slope") * x_next,
                                                  F.col("recent_monthly_average")))
    return ahead.select(
        "canton", F.add_months(ref, F.col("step")).alias("forecast_month"),
        F.round(predicted, 2).alias("predicted_formations"),
        F.round("recent_monthly_average", 2).alias("recent_monthly_average"), "based_on_months",
    ).orderBy("canton", "forecast_month")
