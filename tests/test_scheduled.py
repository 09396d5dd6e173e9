"""The scheduled run, and a full rebuild beside a stream, on made-up deliveries."""

import datetime as dt

from conftest import bronze, doc, notice
from registerlake.plans import pipeline
from registerlake.sources.store import TableStore
from registerlake.streaming import refresh

AS_OF = dt.date(2026, 12, 31)


def company(uid, day, name="A"):
    return doc(uid=uid, name=name, status="EXISTIEREND", shabDate=day, legalFormId=3, shabPub=[notice(1, day)])


def landing(spark, rows):
    return spark.createDataFrame([(p, dt.datetime.fromisoformat(t), b) for p, t, b in rows], "file_path string, modified_at timestamp, body string")


def test_a_rebuild_beside_a_stream_counts_no_delivery_twice(spark, scratch):
    folder, store = f"{scratch}/log", TableStore(spark, f"{scratch}/store")
    bronze(spark, [(company("CHE1", "2026-12-01"), "2026-12-30 10:00:00")]).write.parquet(folder)

    def stream():
        return refresh.stream_refresh(spark, refresh.read_delivery_stream(spark, folder), store, f"{scratch}/checkpoint", AS_OF)

    stream()
    bronze(spark, [(company("CHE2", "2026-12-02"), "2026-12-30 11:00:00")]).write.mode("append").parquet(folder)
    pipeline.full_rebuild(spark, spark.read.parquet(folder), TableStore(spark, store.root), AS_OF)
    stream()
    assert store.read("raw").count() == 2
    assert {r.source_duplicate_count for r in store.read("companies").collect()} == {1}
    bronze(spark, [(company("CHE3", "2026-12-03"), "2026-12-30 12:00:00")]).write.mode("append").parquet(folder)
    stream()
    assert store.read("raw").count() == 3
