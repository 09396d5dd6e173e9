"""Keeping the store current from the delivery log read as a stream.

Each micro-batch is folded in by the exact incremental refresh under an id
made of the checkpoint's own id and the epoch. A batch replayed after a
failure so replaces its own rows instead of adding them twice, and never
those of another stream, and a restart from the checkpoint resumes after the last
committed batch. No event-time watermark is set, because arbitrarily old
documents are valid input: ordering is by business date, not arrival.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from registerlake.plans import pipeline
from registerlake.sources.landing import DOCUMENT_COLUMNS, current_documents, land_register_files
from registerlake.sources.store import TableStore

#: Column that names the file a delivery was read from.
FILE = "_file"
BRONZE_SCHEMA = "content string, loaded_at timestamp"
LANDING_SCHEMA = "file_path string, modified_at timestamp, body string"


def read_delivery_stream(spark: SparkSession, location: str, files_per_batch: int = 1000) -> DataFrame:
    """The delivery log (Parquet files) as a stream of new files, each row with its file."""
    return (spark.readStream.schema(BRONZE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(location).select("*", F.col("_metadata.file_path").alias(FILE)))


def same_path(path: Column) -> Column:
    """A file's location without the slashes that some readers add after the scheme."""
    return F.regexp_replace(path, ":/+", ":/")


def _fold_into(spark: SparkSession, store: TableStore, checkpoint: str, as_of: dt.date, marts: Sequence[str]):
    stream = store.lasting_id(checkpoint)

    def fold(batch: DataFrame, epoch_id: int) -> None:
        store.look_again()
        rebuilt = store.read(pipeline.REBUILT_FROM)
        if FILE in batch.columns:
            if rebuilt is not None:  # a full rebuild has loaded these files already
                batch = batch.join(rebuilt, same_path(F.col(FILE)) == same_path(F.col("file")), "left_anti")
            batch = batch.drop(FILE)
        result = pipeline.refresh_silver(spark, store, batch, f"{stream}-{epoch_id:09d}")
        pipeline.refresh_gold(store, as_of, result.touched, marts=marts)
    return fold


def start_refresh_stream(spark: SparkSession, source: DataFrame, store: TableStore, checkpoint: str,
                         as_of: dt.date, every: str = "1 hour",
                         marts: Sequence[str] = pipeline.GOLD_TABLES) -> StreamingQuery:
    """Start the refresh as a long-running stream with one micro-batch per ``every``.

    Returns the running query; stop it with ``query.stop()``. A restart with
    the same checkpoint resumes after the last committed batch.
    """
    return (source.writeStream.foreachBatch(_fold_into(spark, store, checkpoint, as_of, marts))
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=every)
            .start())


def stream_refresh(spark: SparkSession, source: DataFrame, store: TableStore, checkpoint: str,
                   as_of: dt.date, marts: Sequence[str] = pipeline.GOLD_TABLES) -> DataFrame:
    """Run the refresh stream until it has caught up, then return table row counts.

    Every micro-batch runs the silver refresh and then brings ``marts`` up
    to date, so the marts are current after each batch. Running the
    function again with the same checkpoint resumes where it stopped.
    """
    query = (source.writeStream.foreachBatch(_fold_into(spark, store, checkpoint, as_of, marts))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    tables = [t for t in pipeline.ALL_TABLES if t in ("raw", "legal_forms", "companies", "publications",
                                                        "mutations") or t in marts]
    return pipeline.row_counts(store, [t for t in tables if store.exists(t)])


def read_landing_stream(spark: SparkSession, location: str, files_per_batch: int = 1000) -> DataFrame:
    """The landing-file table (Parquet files of path, time and body) as a stream."""
    return (spark.readStream.schema(LANDING_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(location))


def stream_land_files(spark: SparkSession, source: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Land arriving files batch by batch; return the current landed documents.

    Each batch writes its documents and quarantined files to partitions
    named by the stream and the epoch (a replay replaces them). The returned view
    keeps, for each path, the documents of its latest file version, so a
    file rewritten later, even without documents, replaces its earlier ones
    and the same file landed twice counts once. ``current_quarantine`` gives
    the matching quarantine from the stored tables.
    """
    stream = store.lasting_id(checkpoint)

    def land(batch: DataFrame, epoch_id: int) -> None:
        docs, quarantine = land_register_files(batch)
        bid = f"{stream}-{epoch_id:09d}"
        store.append_batch("landed_files", batch.select("file_path", "modified_at"), bid, "modified_at", guard=False)
        store.append_batch("landed_documents", docs, bid, "loaded_at", guard=False)
        store.append_batch("landing_quarantine", quarantine, bid, "modified_at", guard=False)

    query = (source.writeStream.foreachBatch(land)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    landed = store.read("landed_documents")
    if landed is None:
        return spark.createDataFrame([], "file_path string, doc_index int, loaded_at timestamp, content string")
    return current_documents(landed, store.read("landed_files")).select(*DOCUMENT_COLUMNS)
