"""Loading the store: full rebuild, exact incremental refresh, the reference
high-water-mark behaviour, monthly backfill and guarded appends.

The exact refresh equals a full rebuild whatever the batching: new
deliveries are identified by batch id (never by a load-time mark). Silver
tables and company marts lie in hash buckets of companies, and a batch
rewrites only the buckets that its companies fall into.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerlake.plans import gold, quality, silver
from registerlake.plans.raw import RAW_COLUMNS, build_raw_versions
from registerlake.sources.store import TableStore, merge_upsert

SILVER_TABLES = ["raw", "companies", "publications", "mutations"]
GOLD_TABLES = ["company_overview", "company_activity", "canton_statistics"]
ALL_TABLES = ["raw", "legal_forms", "companies", "publications", "mutations", "company_overview",
              "company_activity", "canton_statistics"]

#: Stored list of the files whose deliveries the last full rebuild has loaded.
REBUILT_FROM = "rebuilt_from"

TABLE_DESCRIPTIONS = {
    "raw": "Every accepted company-document delivery as typed columns; all versions and repeats.",
    "legal_forms": "The eight legal forms of the register with German and English names.",
    "companies": "Latest cleaned version of each company with version statistics.",
    "publications": "One row per company and gazette notice, deduplicated across versions.",
    "mutations": "One row per notice and mutation type of the winning notice version.",
    "company_overview": "Company profile with notice counts, dates and primary canton.",
    "company_activity": "Classified notices of active companies with their mutation summary.",
    "canton_statistics": "Company, legal-form and notice counts and ratios per registry canton.",
}


def run_together(*steps: Callable[[], object]) -> list:
    """Run independent writes as concurrent Spark jobs and wait for all.

    Spark schedules jobs submitted from several threads side by side, so
    small writes overlap instead of queueing; an error in any step is
    raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def row_counts(store: TableStore, tables: Sequence[str]) -> DataFrame:
    """Row count of each stored table, as one small DataFrame."""
    parts = [store.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(t).alias("table_name"), "row_count") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


#: Stored sums behind the canton mart, one set per bucket of companies.
CONTRIBUTIONS = "canton_contributions"


def run_checks(store: TableStore, bronze: DataFrame) -> DataFrame:
    """The quality suite over the stored tables; failures are reported, not raised."""
    tables = {name: store.read(name) for name in ALL_TABLES}
    tables["bronze"] = bronze
    return quality.run_quality_checks(tables)


def full_rebuild(spark: SparkSession, bronze: DataFrame, store: TableStore, as_of: dt.date,
                 batch_id: str = "full") -> DataFrame:
    """Rebuild every table from the whole delivery log, then run the checks.

    Raw is written once (partitioned by load month), replacing whatever
    batches the store held, and every later table reads the stored raw, so
    each document is parsed once. Every other table gets a new version too.
    The files that the log was read from are remembered, so that a stream which
    goes on into the store does not deliver them again. Returns the row count per written table; the check results
    are stored as ``quality_checks``.
    """
    store.append_batch("raw", build_raw_versions(bronze), batch_id, "_loaded_at", guard=False, replace_all=True)
    store.plan_buckets(store.read("raw").count())
    store.write(REBUILT_FROM, spark.createDataFrame([(file,) for file in bronze.inputFiles()], "file string"))
    store.write("legal_forms", silver.legal_forms(spark), description=TABLE_DESCRIPTIONS["legal_forms"])
    raw = store.read("raw").select(*RAW_COLUMNS)
    store.mark_started(batch_id)
    forms = store.read("legal_forms")
    run_together(
        lambda: _write(store, "companies", silver.build_companies(raw, forms)),
        lambda: _write(store, "publications", silver.notice_state(raw)),
    )
    _write(store, "mutations", silver.build_mutations(store.read("publications")))
    refresh_gold(store, as_of)
    store.write("quality_checks", run_checks(store, bronze))
    return row_counts(store, ALL_TABLES)


# -- exact incremental refresh ----------------------------------------------

@dataclass
class RefreshResult:
    """What a silver refresh changed: the batch id and the buckets of its companies."""

    batch_id: str
    touched: list[int]


def _write(store: TableStore, table: str, df: DataFrame, only: Sequence[int] | None = None, note: str = "") -> None:
    store.write_buckets(table, df, only, note, description=TABLE_DESCRIPTIONS.get(table))


def refresh_silver(spark: SparkSession, store: TableStore, batch: DataFrame, batch_id: str) -> RefreshResult:
    """Fold one batch of deliveries into raw, companies, publications and mutations.

    The batch is appended to raw under its own id, so a replay replaces
    its earlier rows, and companies of both count as touched. On its first
    application the batch is merged into the stored state: company and notice
    winners are maxima and version statistics add up, so only the batch and the
    touched buckets are read, never the raw history. A replayed batch (one that
    has begun before) is instead undone by building the touched buckets from
    their whole raw history, which is idempotent. Either way the result
    equals a full rebuild over all batches, and the files of other buckets
    stay as they are.
    """
    append_raw(store, batch, batch_id)
    return fold_batch(spark, store, batch_id)


def append_raw(store: TableStore, batch: DataFrame, batch_id: str) -> None:
    """The first half of ``refresh_silver``: raw rows wait in the store until ``fold_batch`` takes them up."""
    store.append_batch("raw", build_raw_versions(batch), batch_id, "_loaded_at",
                       guard=store.exists("raw"))


def fold_batch(spark: SparkSession, store: TableStore, batch_id: str) -> RefreshResult:
    """The second half of ``refresh_silver``; raw rows of batches that wait for their own turn are left out."""
    replay = store.was_started(batch_id)
    store.mark_started(batch_id)
    batch_raw = store.read_batch("raw", batch_id).select(*RAW_COLUMNS)
    first = not (store.exists("companies") and store.exists("publications") and store.exists("mutations"))
    if first:
        store.plan_buckets(store.read("raw").count())
        store.write("legal_forms", silver.legal_forms(spark), description=TABLE_DESCRIPTIONS["legal_forms"])
    elif not all(map(store.manifest, SILVER_TABLES[1:])):
        raise ValueError("the store was loaded by literal_refresh; run full_rebuild before an exact refresh")
    forms = store.read("legal_forms")
    touched = store.buckets_in(store.read_batch("raw", batch_id, replaced=replay), "uid")
    merges = not replay and not first
    if merges:
        source = batch_raw
    else:
        source = store.read_started("raw").select(*RAW_COLUMNS)
        source = source if first else source.where(store.bucket_of("uid").isin(touched))
    only = None if first else touched

    def fold_companies() -> None:
        fresh = silver.build_companies(source, forms)
        if merges:
            fresh = silver.merge_companies(store.read("companies", buckets=touched), fresh)
        _write(store, "companies", fresh, only)

    def fold_notices() -> None:
        fresh = silver.notice_state(source)
        if merges:
            fresh = silver.merge_notice_state(store.read("publications", internal=True, buckets=touched), fresh)
        _write(store, "publications", fresh, only)
        _write(store, "mutations", silver.build_mutations(store.read("publications", buckets=only)), only)

    if first or touched:
        run_together(fold_companies, fold_notices)
    return RefreshResult(batch_id, touched)


def touched_tables(store: TableStore, touched: Sequence[int] | None) -> list[DataFrame]:
    """Companies, publications and mutations of some buckets, as stored now."""
    return [store.read(table, buckets=touched) for table in SILVER_TABLES[1:]]


def refresh_gold(store: TableStore, as_of: dt.date, touched: Sequence[int] | None = None,
                 marts: Sequence[str] = GOLD_TABLES, tables: Sequence[DataFrame] | None = None) -> None:
    """Bring the marts up to date for ``as_of`` after a silver refresh.

    Overview and activity rows in the touched buckets are built anew, so a
    company that became inactive leaves the activity mart. If the marts were
    built for another date, the as-of columns of all other rows are derived
    again too. Canton statistics are summed from stored contributions, of which
    each bucket has its own: replacing those of the touched buckets takes back
    what their companies added before, first and last dates included.
    ``touched`` None builds everything anew. ``marts`` limits the refresh to
    some of the three marts. ``tables`` are the companies, publications and
    mutations of the touched buckets, by default as stored now.
    """
    def inputs(table: str) -> tuple[list[int] | None, Sequence[DataFrame]]:
        """Buckets of ``table`` to build, and what to build them from."""
        if touched is None or not store.exists(table) or not store.manifest(table):
            return None, touched_tables(store, None)
        return touched, tables or touched_tables(store, touched)

    def company_mart(table: str, build: Callable[..., DataFrame], rederive: Callable[..., DataFrame]) -> None:
        only, (companies, pubs, muts) = inputs(table)
        if only is not None and store.manifest(table)["note"] != str(as_of):
            others = [int(n) for n in store.manifest(table)["folders"] if int(n) not in only]
            fresh = rederive(store.read(table, buckets=others), as_of).unionByName(build(companies, pubs, muts))
            _write(store, table, fresh, [*only, *others], str(as_of))
        elif only != []:
            _write(store, table, build(companies, pubs, muts), only, str(as_of))

    def cantons() -> None:
        only, (companies, pubs, _) = inputs(CONTRIBUTIONS)
        if only != []:
            companies = companies.withColumn("_bucket", store.bucket_of("company_uid"))
            _write(store, CONTRIBUTIONS, gold.canton_contributions(companies, pubs, by=["_bucket"]), only)
        store.write("canton_statistics", gold.sum_canton_contributions(store.read(CONTRIBUTIONS), as_of),
                    guard=store.exists("canton_statistics"), description=TABLE_DESCRIPTIONS["canton_statistics"])

    steps = {
        "company_overview": lambda: company_mart(
            "company_overview", lambda c, p, m: gold.build_company_overview(c, p, as_of), rederive_overview),
        "company_activity": lambda: company_mart(
            "company_activity", lambda c, p, m: gold.build_company_activity(c, p, m, as_of), rederive_activity),
        "canton_statistics": cantons,
    }
    run_together(*[steps[mart] for mart in marts])


def rederive_overview(overview: DataFrame, as_of: dt.date) -> DataFrame:
    """Recompute the as-of columns (days since first and last notice)."""
    from registerlake.functions import days_since

    return overview.withColumn("days_since_first_publication", days_since("first_publication_date", as_of)) \
        .withColumn("days_since_last_publication", days_since("last_publication_date", as_of))


def rederive_activity(activity: DataFrame, as_of: dt.date) -> DataFrame:
    """Recompute the as-of column (recency bucket)."""
    from registerlake.functions import recency_bucket

    return activity.withColumn("recency_bucket", recency_bucket("shab_date", as_of))


# -- the reference's own incremental behaviour -------------------------------

def literal_refresh(spark: SparkSession, store: TableStore, bronze: DataFrame, as_of: dt.date) -> DataFrame:
    """High-water-mark filters and merges that keep old load times.

    Each table reads only source rows strictly later than its own greatest
    load time and merges them by key, keeping ``_loaded_at`` and
    ``_content_hash`` of existing rows. This reproduces the known
    differences from a full rebuild (late older versions overwrite newer
    ones, version counts restart per batch, updated notices rarely reach
    mutations); use ``refresh_silver`` for exact results. An empty target
    loads everything.
    """
    def mark(table: str, col: str):
        df = store.read(table)
        return None if df is None else df.agg(F.max(col)).scalar()

    def newer(df: DataFrame, col: str, table: str, mark_col: str) -> DataFrame:
        m = mark(table, mark_col)
        return df if m is None else df.where(F.col(col) > m)

    raw_new = newer(build_raw_versions(bronze), "_loaded_at", "raw", "_loaded_at")
    batch_id = f"literal-{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
    store.append_batch("raw", raw_new, batch_id, "_loaded_at", guard=store.exists("raw"))
    if not store.exists("legal_forms"):
        store.write("legal_forms", silver.legal_forms(spark))
    raw_all = store.read("raw").select(*RAW_COLUMNS)

    keep = ["_loaded_at", "_content_hash"]
    comp_src = silver.build_companies(newer(raw_all, "_loaded_at", "companies", "_loaded_at"),
                                      store.read("legal_forms"))
    store.write("companies", merge_upsert(store.read("companies"), comp_src, ["company_uid"], keep))
    pub_src = _one_per_key(silver.build_publications(newer(raw_all, "_loaded_at", "publications", "_loaded_at")),
                           ["company_uid", "shab_id"])
    store.write("publications", merge_upsert(store.read("publications"), pub_src, ["company_uid", "shab_id"], keep))
    mut_src = _one_per_key(silver.build_mutations(newer(store.read("publications"), "_loaded_at", "mutations",
                                                        "_loaded_at")),
                           ["company_uid", "shab_id", "mutation_type_id"])
    store.write("mutations", merge_upsert(store.read("mutations"), mut_src,
                                          ["company_uid", "shab_id", "mutation_type_id"], keep))
    store.plan_buckets(store.read("raw").count())
    refresh_gold(store, as_of)
    return row_counts(store, ALL_TABLES)


def _one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Ids such as "7" and "07" become one numeric key; keep the latest.
    from registerlake.operators.dedup import latest_per_key

    return latest_per_key(df, keys, [F.col("shab_date"), F.col("_loaded_at"), F.col("_content_hash")]) \
        .select(*df.columns)


# -- batches ------------------------------------------------------------------

def batched_backfill(spark: SparkSession, bronze: DataFrame, store: TableStore, as_of: dt.date) -> DataFrame:
    """Load the delivery log month by month, each month an exact incremental refresh.

    The list of months is small (one row per month with deliveries); each
    month's batch is processed on the cluster like any other load. Batches
    are named by month, so running the backfill again on the same store
    after a failure replays the finished months idempotently and continues.
    """
    month = F.trunc(F.col("loaded_at"), "month")
    # One pass over the log gives every month and its delivery count (one
    # row per month); each month's batch is then read with a filter on the
    # load time, which prunes when the log is partitioned by load date.
    per_month = {r[0]: r[1] for r in bronze.groupBy(month.alias("m")).count().collect()}
    store.plan_buckets(sum(per_month.values()))
    months = sorted(per_month)
    rows = []

    def extract(m: dt.date) -> None:
        start = dt.datetime(m.year, m.month, 1)
        end = dt.datetime(m.year + (m.month == 12), m.month % 12 + 1, 1)
        # A plain range on the load time is pushed to the Parquet scan
        # (row-group statistics, partition pruning); a function of the
        # column would not be.
        append_raw(store, bronze.where((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end))),
                   f"{m:%Y%m}")

    def finish(m: dt.date, touched: list[int], companies: DataFrame, tables: Sequence[DataFrame]) -> None:
        _, raw_rows, company_rows = run_together(
            lambda: refresh_gold(store, as_of, touched, tables=tables),
            store.read_batch("raw", f"{m:%Y%m}").count, companies.count)
        # Raw grows by exactly this month's batch, so a running total avoids recounting all of raw.
        rows.append((m, per_month[m], raw_rows + (rows[-1][2] if rows else 0), company_rows))

    # Three months are under way at a time: while one is folded into silver, the
    # next is extracted and the marts take up the one before. Stored versions
    # never change, so the marts read exactly their own month's state.
    with ThreadPoolExecutor(max_workers=1) as extracting, ThreadPoolExecutor(max_workers=1) as finishing:
        ahead = extracting.submit(extract, months[0]) if months else None
        marts = None
        for m, following in zip(months, [*months[1:], None]):
            ahead.result()
            ahead = following and extracting.submit(extract, following)
            touched = fold_batch(spark, store, f"{m:%Y%m}").touched
            first = marts is None
            if marts:
                marts.result()
            marts = finishing.submit(finish, m, touched, store.read("companies"), touched_tables(store, touched))
            if first:  # builds the marts from all that is stored
                marts.result()
        if marts:
            marts.result()
    return spark.createDataFrame(rows, "batch_month date, deliveries bigint, raw_rows bigint, companies bigint")


def schema_guarded_append(spark: SparkSession, store: TableStore, target: DataFrame,
                          batches: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Append each batch to a stored table in turn, refusing changed schemas.

    Returns one row per batch: whether it was accepted and the target's row
    count after the attempt. A refused batch leaves the target unchanged.
    """
    from registerlake.sources.store import SchemaMismatch

    store.append_batch("raw", target, "base", "_loaded_at", guard=False)
    results = []
    for name, df in batches:
        try:
            store.append_batch("raw", df, f"batch-{name}", "_loaded_at", guard=True)
            accepted = True
        except SchemaMismatch:
            accepted = False
        n = store.read("raw").count()
        results.append((name, accepted, n))
    return spark.createDataFrame(results, "variant string, accepted boolean, target_rows bigint")
