import datetime as dt
import os

from conftest import bronze, doc
from registerlake import jobs
from registerlake.plans import pipeline
from registerlake.sources.store import TableStore
from registerlake.streaming import refresh


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_stream_refresh_restart_adds_nothing(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    first = counts(jobs.stream_refresh(spark, data, store_root=f"{scratch}/store"))
    again = counts(jobs.stream_refresh(spark, data, store_root=f"{scratch}/store"))
    assert first == again
    full = counts(jobs.full_rebuild(spark, data, store_root=f"{scratch}/full"))
    assert first == full


def test_stream_landing_matches_batch_landing(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    streamed = jobs.stream_land_files(spark, data, store_root=f"{scratch}/landing")
    batch = jobs.land_register_files(spark, data)
    key = ["file_path", "doc_index", "loaded_at", "content"]
    assert sorted(streamed.select(*key).collect()) == sorted(batch.select(*key).collect())
    restarted = jobs.stream_land_files(spark, data, store_root=f"{scratch}/landing")
    assert restarted.count() == batch.count()


def test_continuous_refresh_stream_starts_and_stops(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, f"{scratch}/continuous")
    source = refresh.read_delivery_stream(spark, jobs.stream_path(data, "register_documents"))
    query = refresh.start_refresh_stream(spark, source, store, f"{scratch}/continuous/_ckpt", jobs.REPORT_AS_OF,
                                         every="5 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.read("companies").count() > 0


def test_stream_of_several_files_survives_junk_restarts_and_new_checkpoints(spark, scratch):
    # Made-up deliveries; the second file holds no document at all.
    files = [(doc(uid="CHE1", name="A", shabDate="2024-01-01"), "2024-01-02 00:00:00"),
             ("made-up junk", "2024-01-03 00:00:00"),
             (doc(uid="CHE2", name="B", shabDate="2024-01-03"), "2024-01-04 00:00:00")]
    store = TableStore(spark, f"{scratch}/store")
    for row in files:
        bronze(spark, [row]).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        source = refresh.read_delivery_stream(spark, f"{scratch}/log")
        refresh.stream_refresh(spark, source, store, f"{scratch}/ckpt", jobs.REPORT_AS_OF, marts=["canton_statistics"])
    full = TableStore(spark, f"{scratch}/full")
    pipeline.full_rebuild(spark, bronze(spark, files), full, jobs.REPORT_AS_OF)
    for table in ("companies", "canton_statistics"):
        rows = [s.read(table).drop(*[f.name for f in full.schema(table) if f.dataType.simpleString() == "variant"])
                for s in (store, full)]
        assert sorted(map(str, rows[0].collect())) == sorted(map(str, rows[1].collect()))
    # A second stream into the same store adds to the first one's deliveries.
    bronze(spark, [(doc(uid="CHE3", name="C", shabDate="2024-02-01"), "2024-02-02 00:00:00")]) \
        .write.parquet(f"{scratch}/other")
    refresh.stream_refresh(spark, refresh.read_delivery_stream(spark, f"{scratch}/other"), store,
                           f"{scratch}/ckpt2", jobs.REPORT_AS_OF, marts=["canton_statistics"])
    assert sorted(r.company_name for r in store.read("companies").collect()) == ["A", "B", "C"]
    assert store.read("raw").count() == 3
