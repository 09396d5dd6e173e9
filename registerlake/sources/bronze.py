"""The delivery log (bronze): one row per delivered company document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_bronze(spark: SparkSession, location: str) -> DataFrame:
    """Read the delivery log: ``content`` (JSON text) and ``loaded_at``.

    Only the two columns are read, so a wider storage layout is pruned at
    the scan. Parsing JSON is the most CPU-heavy step of every job, so an
    input with fewer splits than task slots is spread over all of them.
    """
    df = spark.read.parquet(location).select(
        F.col("content").cast("string").alias("content"),
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
    )
    return spread_small_input(spark, df)


def spread_small_input(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Round-robin a scan over all task slots when it has fewer splits.

    A large input already has one split per file block and is returned
    unchanged; only a small input (a few row groups) pays one shuffle so
    that CPU-bound parsing runs on every core instead of a few.
    """
    try:
        slots = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (Spark Connect) keep the scan as planned.
        return df
    if splits < slots:
        return df.repartition(slots)
    return df
