"""Runnable jobs: each reads the register tables from a data folder and
returns the job's result as a lazy DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters. ``data_dir``
holds ``register_documents.parquet`` (the delivery log),
``landing_files.parquet`` (files waiting to be landed) and
``canton_residents.parquet`` (population per canton).
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerlake.operators.staging import staged
from registerlake.plans import analyses, cantons, classify, companies, deliveries, quality
from registerlake.plans import pipeline, publish, scheduled, search
from registerlake.plans import raw as raw_plan
from registerlake.plans import silver as silver_plan
from registerlake.plans.register import RegisterTables
from registerlake.semantic import reports
from registerlake.streaming import refresh as streaming
from registerlake.sources import landing
from registerlake.sources.bronze import scan_bronze
from registerlake.sources.store import TableStore, merge_upsert, new_store_root

#: Reporting date of the jobs unless the caller passes ``as_of``: the last
#: business day covered by the register extract the jobs are run against.
REPORT_AS_OF = dt.date(2026, 12, 31)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named input table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """A path pattern for streaming one input table.

    File stream sources watch a folder or a glob pattern, not a single
    file; a one-character class turns the table's file name into a pattern
    that matches exactly that file.
    """
    return os.path.join(data_dir, f"{name[:-1]}[{name[-1]}].parquet")


def register(spark: SparkSession, data_dir: str, as_of=None) -> RegisterTables:
    """The lazy table graph over the data folder's delivery log."""
    bronze = scan_bronze(spark, table_path(data_dir, "register_documents"))
    return RegisterTables(spark, bronze, _date(as_of))


def register_once(spark: SparkSession, data_dir: str, as_of=None) -> RegisterTables:
    """The table graph for a job that reads one silver table: nothing is staged,
    and only the fields that the job needs are extracted."""
    return replace(register(spark, data_dir, as_of), share_raw=False)


def _date(as_of) -> dt.date:
    if as_of is None:
        return REPORT_AS_OF
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


# -- raw and silver ---------------------------------------------------------

def build_raw_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted delivery as a typed raw row, repeats included."""
    return register(spark, data_dir).raw


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries refused by raw extraction, with the reason."""
    return raw_plan.rejected_documents(register(spark, data_dir).bronze)


def build_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cleaned version of each company with version statistics."""
    return register_once(spark, data_dir).companies


def build_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per company and gazette notice."""
    return register_once(spark, data_dir).publications


def build_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per notice and mutation type of the winning notice version."""
    return register_once(spark, data_dir).mutations


# -- marts ------------------------------------------------------------------

def build_company_overview(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Company profiles with notice statistics."""
    return register(spark, data_dir, as_of).company_overview


def build_company_activity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Classified notices of active companies."""
    return register(spark, data_dir, as_of).company_activity


def build_canton_statistics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Counts and ratios per canton (the flagship mart)."""
    return register(spark, data_dir, as_of).canton_statistics


# -- classification and diagnostics ----------------------------------------

def classify_notices(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every publication with its activity type and recency bucket."""
    t = register_once(spark, data_dir, as_of)
    return classify.classify_notices(t.publications, t.as_of)


def classify_mutations(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every mutation with its change category and recency bucket."""
    t = register_once(spark, data_dir, as_of)
    return classify.classify_mutations(t.mutations, t.as_of)


def redelivered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents delivered more than once with identical content."""
    return deliveries.redelivered_documents(register(spark, data_dir).raw)


def out_of_order_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries older than a version of the same company loaded earlier."""
    return deliveries.out_of_order_deliveries(register(spark, data_dir).raw)


def company_history(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the load-time history of every company with validity intervals."""
    return deliveries.fold_history(_store(spark, "history", store_root), register(spark, data_dir).raw)


def company_history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, status, seat and legal form of every company version, with what changed since the one before."""
    return deliveries.history_changes(register(spark, data_dir).raw)


def document_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level document keys by JSON type, to spot schema drift."""
    return deliveries.document_key_profile(register(spark, data_dir).bronze)


# -- reports ----------------------------------------------------------------

def active_by_canton(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Active and total companies per canton with the activity rate."""
    return analyses.active_by_canton(register(spark, data_dir, as_of).canton_statistics)


def recent_activity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Notices of active companies from the last 30 days, newest first."""
    return analyses.recent_activity(register(spark, data_dir, as_of).company_activity)


def legal_form_distribution(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Count and share of active companies per legal form."""
    return analyses.legal_form_distribution(register(spark, data_dir, as_of).company_overview)


def business_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies per 1,000 residents per canton, densest first."""
    t = register(spark, data_dir)
    residents = spark.read.parquet(table_path(data_dir, "canton_residents"))
    return analyses.business_density(t.companies, t.publications, residents)


def companies_by_registration_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies by the year first seen, with how many are still active."""
    return analyses.companies_by_registration_year(register_once(spark, data_dir).companies)


def active_company_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of active companies: one row."""
    return analyses.active_company_count(register_once(spark, data_dir).companies)


def formations_by_canton(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Companies first seen in the reporting year per notice canton."""
    t = register(spark, data_dir, as_of)
    return analyses.formations_by_canton(t.companies, t.publications, t.as_of)


def monthly_change_trend(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Mutations per month and key over the past year."""
    t = register_once(spark, data_dir, as_of)
    return analyses.monthly_change_trend(t.mutations, t.as_of)


def formations_year_over_year(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Formation notices this year and last year."""
    t = register(spark, data_dir, as_of)
    return analyses.formations_year_over_year(t.publications, t.as_of)


def management_changes_last_quarter(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Management mutations in the previous calendar quarter."""
    t = register_once(spark, data_dir, as_of)
    return analyses.management_changes_last_quarter(t.mutations, t.as_of)


def canton_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly notices, companies and formations per registry canton."""
    return analyses.canton_monthly_activity(register_once(spark, data_dir).publications)


def mutation_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutation codes in use with counts and change category."""
    return analyses.mutation_key_catalog(register_once(spark, data_dir).mutations)


def top_cantons_by_stock_companies(spark: SparkSession, data_dir: str, as_of=None, k: int = 5) -> DataFrame:
    """The k cantons with the most stock companies."""
    return analyses.top_cantons_by_stock_companies(register(spark, data_dir, as_of).canton_statistics, k)


def approx_canton_statistics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Approximate canton company counts for very large registers."""
    t = register(spark, data_dir, as_of)
    return analyses.approx_canton_statistics(t.companies, t.publications, t.as_of)


# -- data quality -----------------------------------------------------------

def _suite_tables(t: RegisterTables) -> dict[str, DataFrame]:
    return {
        "bronze": t.bronze, "raw": t.raw, "companies": t.companies, "publications": t.publications,
        "mutations": t.mutations, "legal_forms": t.legal_forms, "company_overview": t.company_overview,
        "company_activity": t.company_activity, "canton_statistics": t.canton_statistics,
    }


def duplicate_company_uids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness test on companies."""
    return quality.duplicate_company_uids(register_once(spark, data_dir).companies)


def orphan_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publications whose company key has no company row."""
    t = register(spark, data_dir)
    return quality.orphan_publications(t.publications, t.companies)


def orphan_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutations whose company key has no company row."""
    t = register(spark, data_dir)
    return quality.orphan_mutations(t.mutations, t.companies)


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal forms and statuses outside the accepted values."""
    return quality.unaccepted_values(register_once(spark, data_dir).companies)


def run_quality_checks(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The 35-check data-quality suite."""
    return quality.run_quality_checks(_suite_tables(register(spark, data_dir, as_of)))


def quality_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rows, distinct keys and last refresh of five published datasets."""
    t = register(spark, data_dir, as_of)
    return quality.quality_summary(t.companies, t.publications, t.mutations, t.company_overview,
                                   t.company_activity)


def table_row_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Row count of every table after a load."""
    return quality.table_row_counts(_suite_tables(register(spark, data_dir, as_of)))


#: Moment the publishing gate is evaluated at unless the caller passes ``now``.
REPORT_NOW = dt.datetime(2027, 1, 5, 0, 0, 0)


def quality_gate(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Freshness, completeness and error-rate gate for publishing."""
    t = register(spark, data_dir)
    rejected = raw_plan.rejected_documents(t.bronze)
    return quality.quality_gate(t.bronze, t.companies, rejected, now or REPORT_NOW)


# -- semantic layer ---------------------------------------------------------

def _silver(t: RegisterTables) -> dict[str, DataFrame]:
    return {"companies": t.companies, "publications": t.publications, "mutations": t.mutations,
            "legal_forms": t.legal_forms}


def sem_company_overview_by_legal_form(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Company-overview metrics by legal form."""
    t = register(spark, data_dir, as_of)
    return reports.company_overview_by_legal_form(_silver(t), t.as_of)


def sem_publication_activity_by_canton_year(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Publication-activity metrics by canton and year."""
    t = register(spark, data_dir, as_of)
    return reports.publication_activity_by_canton_year(_silver(t), t.as_of)


def sem_publication_activity_by_type(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Publication counts by activity type and recency bucket."""
    t = register(spark, data_dir, as_of)
    return reports.publication_activity_by_type(_silver(t), t.as_of)


def sem_business_changes_by_canton_year(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Business-change metrics by canton and change year."""
    t = register(spark, data_dir, as_of)
    return reports.business_changes_by_canton_year(_silver(t), t.as_of)


def sem_business_changes_by_category(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Mutation counts by change category and key."""
    t = register(spark, data_dir, as_of)
    return reports.business_changes_by_category(_silver(t), t.as_of)


def sem_geographic_companies_by_language_region(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Company metrics by language region of their notices."""
    t = register(spark, data_dir, as_of)
    return reports.geographic_companies_by_language_region(_silver(t), t.as_of)


def sem_geographic_notices_by_economic_region(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Notice metrics by economic region."""
    t = register(spark, data_dir, as_of)
    return reports.geographic_notices_by_economic_region(_silver(t), t.as_of)


def sem_company_types_by_canton(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Legal-form mix of companies per registry canton."""
    t = register(spark, data_dir, as_of)
    return reports.company_types_by_canton(_silver(t), t.as_of)


def sem_company_types_by_category(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Companies by business category and liability type."""
    t = register(spark, data_dir, as_of)
    return reports.company_types_by_category(_silver(t), t.as_of)


def metric_query(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Example ad-hoc query: formations and notices of active companies by year."""
    t = register(spark, data_dir, as_of)
    return reports.metric_query(_silver(t), "sem_publication_activity",
                                ["total_publications", "company_formations", "net_company_formation"],
                                by=["publication_year"], where={"is_active": True}, as_of=t.as_of) \
        .orderBy(F.asc_nulls_last("publication_year"))


def cross_grain_metric_query(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Company and notice metrics together by notice canton, without double counting."""
    t = register(spark, data_dir, as_of)
    return reports.metric_query(_silver(t), "sem_geographic_analysis",
                                ["total_companies", "active_companies", "total_publications",
                                 "publications_per_canton"],
                                by=["registry_office_canton"], as_of=t.as_of) \
        .orderBy(F.asc_nulls_last("registry_office_canton"))


def synonym_metric_query(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Metrics asked for by synonyms: change counts by canton and change type."""
    t = register(spark, data_dir, as_of)
    return reports.metric_query(_silver(t), "sem_business_changes", ["change_count", "recent_changes"],
                                by=["canton", "change_type"], as_of=t.as_of) \
        .orderBy(F.asc_nulls_last("registry_office_canton"), F.asc_nulls_last("mutation_type_key"))


def define_semantic_view(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Row-level form of the company-types view's companies table."""
    t = register(spark, data_dir, as_of)
    return reports.view_rows(_silver(t), "sem_company_types_by_canton", "companies", t.as_of).select(
        "company_uid", "company_name", "legal_form_id", "business_category", "liability_type",
        "registration_year", "days_since_registration", "is_active")


# -- loading the store -------------------------------------------------------

#: Deliveries loaded before this moment form the initial store of the
#: incremental jobs; later ones arrive as the new batch.
INCREMENTAL_CUTOFF = dt.datetime(2025, 1, 1)


def _store(spark: SparkSession, label: str, root: str | None = None) -> TableStore:
    return TableStore(spark, root or new_store_root(spark, label))


def _split(t: RegisterTables, cutoff: dt.datetime = INCREMENTAL_CUTOFF) -> tuple[DataFrame, DataFrame]:
    mark = F.lit(cutoff).cast("timestamp")
    return t.bronze.where(F.col("loaded_at") < mark), t.bronze.where(F.col("loaded_at") >= mark)


def full_rebuild(spark: SparkSession, data_dir: str, as_of=None, store_root: str | None = None) -> DataFrame:
    """Rebuild every stored table from the whole delivery log, then run the checks."""
    t = register(spark, data_dir, as_of)
    return pipeline.full_rebuild(spark, t.bronze, _store(spark, "full-rebuild", store_root), t.as_of)


def incremental_silver_refresh(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Fold deliveries from the cutoff on into a store built from the earlier ones."""
    t = register(spark, data_dir)
    before, after = _split(t)
    store = _store(spark, "incremental-silver", store_root)
    pipeline.refresh_silver(spark, store, before, "initial")
    pipeline.refresh_silver(spark, store, after, "next")
    return pipeline.row_counts(store, pipeline.SILVER_TABLES)


def incremental_gold_refresh(spark: SparkSession, data_dir: str, as_of=None,
                             store_root: str | None = None) -> DataFrame:
    """Bring marts built before the cutoff up to date after the next silver batch."""
    t = register(spark, data_dir, as_of)
    before, after = _split(t)
    store = _store(spark, "incremental-gold", store_root)
    first = pipeline.refresh_silver(spark, store, before, "initial")
    pipeline.refresh_gold(store, t.as_of, first.touched)
    nxt = pipeline.refresh_silver(spark, store, after, "next")
    pipeline.refresh_gold(store, t.as_of, nxt.touched)
    return pipeline.row_counts(store, pipeline.GOLD_TABLES)


def literal_incremental_refresh(spark: SparkSession, data_dir: str, as_of=None,
                                store_root: str | None = None) -> DataFrame:
    """The high-water-mark refresh, run on the cutoff split; returns row counts."""
    t = register(spark, data_dir, as_of)
    before, _ = _split(t)
    store = _store(spark, "literal-refresh", store_root)
    pipeline.literal_refresh(spark, store, before, t.as_of)
    return pipeline.literal_refresh(spark, store, t.bronze, t.as_of)


def batched_backfill(spark: SparkSession, data_dir: str, as_of=None, store_root: str | None = None) -> DataFrame:
    """Load the whole delivery log month by month into an empty store."""
    t = register(spark, data_dir, as_of)
    return pipeline.batched_backfill(spark, t.bronze, _store(spark, "backfill", store_root), t.as_of)


def scheduled_register_run(spark: SparkSession, data_dir: str, as_of=None, now: dt.datetime | None = None,
                           store_root: str | None = None) -> DataFrame:
    """Land files, load new deliveries, check every table and publish if the gate passes."""
    t = register(spark, data_dir, as_of)
    files = spark.read.parquet(table_path(data_dir, "landing_files"))
    return scheduled.scheduled_run(spark, t.bronze, files, _store(spark, "scheduled", store_root), t.as_of, now or REPORT_NOW)


def schema_guarded_append(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Append an unchanged, a widened and a retyped raw batch; only the first is accepted."""
    t = register(spark, data_dir)
    before, after = _split(t)
    base = raw_plan.build_raw_versions(before)
    same = raw_plan.build_raw_versions(after)
    added = same.withColumn("extra_note", F.lit("added column"))
    retyped = same.withColumn("legal_form_id", F.col("legal_form_id").cast("string"))
    return pipeline.schema_guarded_append(spark, _store(spark, "guarded-append", store_root), base,
                                          [("same", same), ("added", added), ("retyped", retyped)])


def upsert_companies(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge companies of later deliveries into companies of earlier ones and store the result."""
    t = register(spark, data_dir)
    before, after = _split(t)
    forms = t.legal_forms
    target = silver_plan.build_companies(raw_plan.build_raw_versions(before), forms)
    source = silver_plan.build_companies(raw_plan.build_raw_versions(after), forms)
    store = _store(spark, "upsert", store_root)
    store.write("companies", target)
    merged = merge_upsert(store.read("companies"), source, ["company_uid"],
                          preserve=["_loaded_at", "_content_hash"])
    store.write("companies", merged, guard=True)
    return store.read("companies")


# -- landing and streaming ---------------------------------------------------

def land_register_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the landed JSON files, one row per document."""
    documents, _ = landing.land_register_files(spark.read.parquet(table_path(data_dir, "landing_files")))
    return documents


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that hold no valid JSON, with the reason."""
    _, quarantine = landing.land_register_files(spark.read.parquet(table_path(data_dir, "landing_files")))
    return quarantine


def _stream_store(spark: SparkSession, label: str, store_root: str | None) -> tuple[TableStore, str]:
    store = _store(spark, label, store_root)
    return store, f"{store.root}/_checkpoints/{label}"


def stream_refresh(spark: SparkSession, data_dir: str, as_of=None, store_root: str | None = None) -> DataFrame:
    """Keep the store current from the delivery log read as a stream."""
    t = register(spark, data_dir, as_of)
    store, ckpt = _stream_store(spark, "stream-refresh", store_root)
    source = streaming.read_delivery_stream(spark, stream_path(data_dir, "register_documents"))
    return streaming.stream_refresh(spark, source, store, ckpt, t.as_of)


def stream_canton_statistics(spark: SparkSession, data_dir: str, as_of=None,
                             store_root: str | None = None) -> DataFrame:
    """The canton mart maintained from the delivery stream."""
    t = register(spark, data_dir, as_of)
    store, ckpt = _stream_store(spark, "stream-canton", store_root)
    source = streaming.read_delivery_stream(spark, stream_path(data_dir, "register_documents"))
    streaming.stream_refresh(spark, source, store, ckpt, t.as_of, marts=["canton_statistics"])
    return store.read("canton_statistics")


def stream_company_activity(spark: SparkSession, data_dir: str, as_of=None,
                            store_root: str | None = None) -> DataFrame:
    """The activity mart maintained from the delivery stream."""
    t = register(spark, data_dir, as_of)
    store, ckpt = _stream_store(spark, "stream-activity", store_root)
    source = streaming.read_delivery_stream(spark, stream_path(data_dir, "register_documents"))
    streaming.stream_refresh(spark, source, store, ckpt, t.as_of, marts=["company_activity"])
    return store.read("company_activity")


def stream_land_files(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Land JSON files continuously; restartable without duplicates."""
    store, ckpt = _stream_store(spark, "stream-landing", store_root)
    source = streaming.read_landing_stream(spark, stream_path(data_dir, "landing_files"))
    return streaming.stream_land_files(spark, source, store, ckpt)


# -- studies of companies ----------------------------------------------------

def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company rows that are one register entry under different or missing UIDs."""
    return companies.identity_groups(register_once(spark, data_dir).companies)


def company_survival(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Share of companies still registered after each lifetime, by legal form."""
    t = register_once(spark, data_dir, as_of)
    return companies.company_survival(t.companies, t.as_of)


def monthly_company_stock(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Active companies per legal form at each month's end, with those that entered and departed."""
    t = register_once(spark, data_dir, as_of)
    return companies.monthly_stock(t.raw, t.as_of)


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of active companies whose names are equal or one character apart."""
    t = register_once(spark, data_dir)
    named = silver_plan.build_companies(t.raw, t.legal_forms, ["company_uid", "company_name", "is_active"])
    return companies.similar_names(named)


def company_search(spark: SparkSession, data_dir: str, query: str = "Entwicklung Software Informatik",
                   store_root: str | None = None) -> DataFrame:
    """Companies whose name, purpose or seat holds words of ``query``, best match first."""
    store = _store(spark, "search", store_root)
    if not store.exists("search_size"):
        search.index_companies(register_once(spark, data_dir).companies, store)
    return search.search_companies(store, query)


# -- studies of cantons ------------------------------------------------------

def canton_migration_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many companies move from one canton to another, per year."""
    return cantons.migration_flows(register_once(spark, data_dir).publications)


def canton_density_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """New companies per 1,000 residents, per canton and registration year."""
    t = register(spark, data_dir)
    return cantons.density_trend(t.companies, t.publications, spark.read.parquet(table_path(data_dir, "canton_population")))


def rolling_notice_companies(spark: SparkSession, data_dir: str, as_of=None, months: int = 12,
                             store_root: str | None = None) -> DataFrame:
    """Different companies with notices in any run of months, from summaries kept up to date batch by batch."""
    t = register(spark, data_dir, as_of)
    store = _store(spark, "rolling", store_root)
    for name, batch in zip(("initial", "next"), _split(t)):
        cantons.refresh_summaries(store, pipeline.refresh_silver(spark, store, batch, name).touched)
    return cantons.rolling_companies(store, t.as_of, months)


# -- open-ended analyses -----------------------------------------------------

def ownership_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corporate links between companies from their link fields."""
    return analyses.ownership_mapping(register(spark, data_dir).companies)


def activity_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canton-months with unusual notice activity."""
    return analyses.activity_anomaly_detection(register(spark, data_dir).publications)


def formation_forecast(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Formation notices per canton forecast for the next months."""
    t = register(spark, data_dir, as_of)
    return analyses.formation_forecast(t.publications, t.as_of)


# -- publishing --------------------------------------------------------------

def preview_datasets(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Repeatable previews of the three marts."""
    t = register(spark, data_dir, as_of)
    return publish.preview_datasets(t.company_overview, t.canton_statistics, t.company_activity)


def publish_datasets(spark: SparkSession, data_dir: str, as_of=None, target_root: str | None = None) -> DataFrame:
    """Export the marts, previews and quality summary; return the manifest."""
    t = register(spark, data_dir, as_of)
    # The marts, their previews and the summary all read these; each is computed once.
    for name in ("companies", "publications", "mutations", "company_overview", "company_activity", "canton_statistics"):
        t.keep(name, staged(getattr(t, name), name))
    root = target_root or new_store_root(spark, "published")
    return publish.publish_datasets(spark, root, publish.shared_datasets(spark, _suite_tables(t)))


def dataset_catalog(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Catalog of the eight published objects with their last update time."""
    t = register(spark, data_dir, as_of)

    def latest(df: DataFrame, col: str) -> DataFrame:
        return df.agg(F.max(col).alias("updated_at"))

    times = {
        "sem_company_overview": latest(t.companies, "_loaded_at"),
        "sem_company_types_by_canton": latest(t.companies.select("_loaded_at").union(
            t.publications.select("_loaded_at")), "_loaded_at"),
        "sem_business_changes": latest(t.mutations, "_loaded_at"),
        "sem_geographic_analysis": latest(t.companies.select("_loaded_at").union(
            t.publications.select("_loaded_at")), "_loaded_at"),
        "sem_publication_activity": latest(t.publications, "_loaded_at"),
        "gold_company_overview": latest(t.company_overview, "last_updated_at"),
        "gold_company_activity": latest(t.company_activity, "_loaded_at"),
        "gold_canton_statistics": latest(t.canton_statistics, "last_updated_at"),
    }
    return publish.dataset_catalog(spark, times)


def table_descriptions(spark: SparkSession, data_dir: str, as_of=None, store_root: str | None = None) -> DataFrame:
    """Write the eight tables with their descriptions and read the descriptions back."""
    t = register_once(spark, data_dir, as_of)
    store = _store(spark, "described", store_root)
    for name in pipeline.ALL_TABLES:
        publish.write_with_descriptions(store, {name: getattr(t, name)}, pipeline.TABLE_DESCRIPTIONS)
        t.keep(name, store.read(name))  # later tables are built from stored ones
    return publish.stored_descriptions(spark, store, pipeline.ALL_TABLES)
