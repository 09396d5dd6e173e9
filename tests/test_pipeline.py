import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import bronze, doc, notice
from registerlake.plans import pipeline
from registerlake.sources.store import DuplicateKeys, SchemaMismatch, TableStore, merge_upsert

AS_OF = dt.date(2026, 12, 31)

# All deliveries below are made up for the tests.
ROWS = [
    (doc(uid="CHE1", name="A v1", shabDate="2024-01-01", status="EXISTIEREND",
         shabPub=[notice(1, "2024-01-01", "ZH", "Gründung", [{"id": 1, "key": "neueintragung"}])]),
     "2024-01-02 00:00:00"),
    (doc(uid="CHE1", name="A v3", shabDate="2024-09-01", status="GELOESCHT",
         shabPub=[notice(1, "2024-01-01", "ZH", "Gründung"), notice(3, "2024-09-01", "BE", "Auflösung")]),
     "2024-09-02 00:00:00"),
    # An older version arriving late must not replace the newer one.
    (doc(uid="CHE1", name="A v2", shabDate="2024-05-01", status="EXISTIEREND",
         shabPub=[notice(1, "2024-01-01", "ZH", "Gründung"), notice(2, "2024-05-01", "ZH", "Kapital")]),
     "2025-03-01 00:00:00"),
    (doc(uid="CHE2", name="B", shabDate="2025-02-01", status="EXISTIEREND",
         shabPub=[notice(4, "2025-02-01", "VD", "Adresse")]), "2025-02-02 00:00:00"),
    (doc(uid=None, name="No key", shabDate="2024-03-01"), "2024-03-02 00:00:00"),
    (doc(uid=None, name="No key later", shabDate="2025-03-01"), "2025-03-02 00:00:00"),
]


def tables(store):
    out = {}
    for name in ["raw", "companies", "publications", "mutations", "company_overview", "company_activity",
                 "canton_statistics"]:
        df = store.read(name)
        variants = [f.name for f in df.schema.fields if f.dataType.simpleString() == "variant"]
        df = df.drop(*variants)
        for f in df.schema.fields:
            if f.dataType.simpleString().startswith("array"):
                df = df.withColumn(f.name, F.to_json(f.name))
        out[name] = sorted((tuple(r) for r in df.collect()), key=repr)
    return out


def test_batches_equal_full_rebuild_and_replay_changes_nothing(spark, scratch):
    log = bronze(spark, ROWS)
    full = TableStore(spark, f"{scratch}/full")
    pipeline.full_rebuild(spark, log, full, AS_OF)
    inc = TableStore(spark, f"{scratch}/inc")
    cut = F.lit(dt.datetime(2025, 1, 1))
    first = pipeline.refresh_silver(spark, inc, log.where(F.col("loaded_at") < cut), "b1")
    pipeline.refresh_gold(inc, AS_OF, first.touched)
    second = pipeline.refresh_silver(spark, inc, log.where(F.col("loaded_at") >= cut), "b2")
    pipeline.refresh_gold(inc, AS_OF, second.touched)
    expected = tables(full)
    assert tables(inc) == expected
    replay = pipeline.refresh_silver(spark, inc, log.where(F.col("loaded_at") >= cut), "b2")
    pipeline.refresh_gold(inc, AS_OF, replay.touched)
    assert tables(inc) == expected
    companies = {r.company_uid: r for r in inc.read("companies").collect()}
    assert companies["CHE1"].company_name == "A v3" and companies["CHE1"].source_duplicate_count == 3
    activity_uids = {r.company_uid for r in inc.read("company_activity").collect()}
    assert activity_uids == {"CHE2"}


def test_upsert_semantics(spark):
    target = spark.createDataFrame([("a", "old", 1), (None, "null target", 2), ("b", "keep", 3)],
                                   "k string, v string, t int")
    source = spark.createDataFrame([("a", None, 9), (None, "null source", 8), ("c", "new", 7)],
                                   "k string, v string, t int")
    merged = sorted((tuple(r) for r in merge_upsert(target, source, ["k"], preserve=["t"]).collect()), key=repr)
    assert merged == sorted([("a", None, 1), (None, "null target", 2), (None, "null source", 8), ("b", "keep", 3),
                             ("c", "new", 7)], key=repr)
    dup = spark.createDataFrame([("a", "x", 1), ("a", "y", 2)], "k string, v string, t int")
    with pytest.raises(DuplicateKeys):
        merge_upsert(target, dup, ["k"])


def test_schema_guard_refuses_and_keeps_target(spark, scratch):
    store = TableStore(spark, f"{scratch}/guard")
    df = spark.createDataFrame([("a", 1, dt.datetime(2024, 1, 1))], "k string, n bigint, ts timestamp")
    store.append_batch("t", df, "1", "ts", guard=False)
    with pytest.raises(SchemaMismatch):
        store.append_batch("t", df.withColumn("extra", F.lit("x")), "2", "ts")
    with pytest.raises(SchemaMismatch):
        store.append_batch("t", df.withColumn("n", F.col("n").cast("string")), "3", "ts")
    store.append_batch("t", df, "4", "ts")
    assert store.read("t").count() == 2
    assert [f.name for f in store.read("t").schema.fields] == ["k", "n", "ts"]


def test_monthly_backfill_ends_equal_to_full_rebuild(spark, scratch):
    log = bronze(spark, ROWS)
    store = TableStore(spark, f"{scratch}/backfill")
    months = pipeline.batched_backfill(spark, log, store, AS_OF).orderBy("batch_month").collect()
    assert [r.deliveries for r in months] == [1, 1, 1, 1, 2]
    assert [r.raw_rows for r in months] == [1, 2, 3, 4, 6]
    full = TableStore(spark, f"{scratch}/full2")
    pipeline.full_rebuild(spark, log, full, AS_OF)
    assert tables(store) == tables(full)
    assert months[-1].companies == full.read("companies").count()


def names(store):
    return sorted(r.company_name for r in store.read("companies").collect())


def test_rebuild_over_a_grown_log_replaces_raw(spark, scratch):
    store = TableStore(spark, f"{scratch}/grown")
    pipeline.full_rebuild(spark, bronze(spark, ROWS[:1]), store, AS_OF)
    pipeline.full_rebuild(spark, bronze(spark, [ROWS[0], ROWS[3]]), store, AS_OF)
    assert store.read("raw").count() == 2 and names(store) == ["A v1", "B"]
    reopened = TableStore(spark, store.root)
    assert reopened.read("raw").count() == 2
    # A rebuild also replaces batches that were loaded one by one.
    pipeline.refresh_silver(spark, reopened, bronze(spark, ROWS[4:5]), "next")
    assert TableStore(spark, store.root).read("raw").count() == 3
    pipeline.full_rebuild(spark, bronze(spark, ROWS[:1]), reopened, AS_OF)
    assert TableStore(spark, store.root).read("raw").count() == 1 and names(reopened) == ["A v1"]


def test_replayed_batch_with_other_rows_replaces_them(spark, scratch):
    store = TableStore(spark, f"{scratch}/changed")
    pipeline.refresh_silver(spark, store, bronze(spark, ROWS[:1]), "202401")
    pipeline.refresh_silver(spark, store, bronze(spark, [ROWS[0], ROWS[3]]), "202401")
    assert store.read("raw").count() == 2 and names(store) == ["A v1", "B"]
    pipeline.refresh_silver(spark, store, bronze(spark, ROWS[3:4]), "202401")
    assert store.read("raw").count() == 1 and names(store) == ["B"]
    assert {r.company_uid for r in store.read("publications").collect()} == {"CHE2"}


def test_batches_without_accepted_rows_change_nothing(spark, scratch):
    store = TableStore(spark, f"{scratch}/junk")
    junk = bronze(spark, [("<html>made-up error page</html>", "2024-01-01 00:00:00")])
    for batch_id, batch in [("1", junk), ("2", bronze(spark, ROWS[:1])), ("3", junk)]:
        done = pipeline.refresh_silver(spark, store, batch, batch_id)
        pipeline.refresh_gold(store, AS_OF, done.touched)
    assert store.read("raw").count() == 1 and names(store) == ["A v1"]


def test_changed_description_replaces_the_earlier(spark, scratch):
    store = TableStore(spark, f"{scratch}/described")
    for text in ("first", "second", "second"):
        store.describe("t", text)
    assert [r.description for r in TableStore(spark, store.root).description("t").collect()] == ["second"]


def test_a_batch_writes_only_the_buckets_of_its_companies(spark, scratch):
    log = bronze(spark, ROWS)
    store = TableStore(spark, f"{scratch}/buckets", buckets=16)
    done = pipeline.refresh_silver(spark, store, bronze(spark, ROWS[:2] + ROWS[4:]), "1")
    pipeline.refresh_gold(store, AS_OF, done.touched)
    bucketed = ["companies", "publications", "mutations", "company_overview", "company_activity", pipeline.CONTRIBUTIONS]
    before = {t: store.manifest(t)["folders"] for t in bucketed}
    done = pipeline.refresh_silver(spark, store, bronze(spark, ROWS[3:4]), "2")
    pipeline.refresh_gold(store, AS_OF, done.touched)
    assert len(done.touched) == 1
    for t in bucketed:
        after = TableStore(spark, store.root).manifest(t)["folders"]
        assert {n: f for n, f in after.items() if int(n) not in done.touched} == \
            {n: f for n, f in before[t].items() if int(n) not in done.touched}
    done = pipeline.refresh_silver(spark, store, bronze(spark, ROWS[2:3]), "3")
    pipeline.refresh_gold(store, AS_OF, done.touched)
    full = TableStore(spark, f"{scratch}/full", buckets=3)
    pipeline.full_rebuild(spark, log, full, AS_OF)
    assert tables(store) == tables(full)


def test_canton_figures_take_back_what_a_company_added(spark, scratch):
    store = TableStore(spark, f"{scratch}/cantons", buckets=8)

    def load(rows, as_of=AS_OF):
        done = pipeline.refresh_silver(spark, store, bronze(spark, rows), "1")
        pipeline.refresh_gold(store, as_of, done.touched)
        return {r.canton: (r.total_companies, r.active_companies, r.total_publications, r.first_activity_date,
                           r.active_months) for r in store.read("canton_statistics").collect()}

    both = load(ROWS[:2] + ROWS[3:4])
    assert both == {"ZH": (1, 0, 1, dt.date(2024, 1, 1), 1), "BE": (1, 0, 1, dt.date(2024, 9, 1), 1),
                    "VD": (1, 1, 1, dt.date(2025, 2, 1), 1)}
    # The batch is delivered again without the first company.
    assert load(ROWS[3:4]) == {"VD": both["VD"]}


def test_marts_follow_the_reporting_date(spark, scratch):
    log = bronze(spark, ROWS)
    store = TableStore(spark, f"{scratch}/dates", buckets=8)
    done = pipeline.refresh_silver(spark, store, log, "1")
    pipeline.refresh_gold(store, dt.date(2025, 2, 10), done.touched)
    pipeline.refresh_gold(store, AS_OF, [])
    full = TableStore(spark, f"{scratch}/full", buckets=2)
    pipeline.full_rebuild(spark, log, full, AS_OF)
    assert tables(store) == tables(full)


def test_raw_rows_of_a_waiting_batch_count_once(spark, scratch):
    store = TableStore(spark, f"{scratch}/waiting", buckets=4)
    pipeline.append_raw(store, bronze(spark, ROWS[:1]), "1")
    pipeline.append_raw(store, bronze(spark, ROWS[1:2]), "2")
    for batch_id in ("1", "1", "2"):
        pipeline.fold_batch(spark, store, batch_id)
    assert [r.source_duplicate_count for r in store.read("companies").collect()] == [2]
