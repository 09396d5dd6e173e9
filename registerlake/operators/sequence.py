"""Ordered operations within a key that stay parallel when one key is huge.

A plain window partitioned by company would put every row of the largest
company into one task. These operators split each key's rows into buckets that
follow each other in order: the per-row work runs per (key, bucket), and only
one summary row per bucket crosses bucket borders. ``in_runs`` makes buckets of
even size, whatever share of the rows a key or a moment holds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registerlake.operators.staging import staged


def in_runs(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The rows, written in the order of key and ``order``, with their place in it as ``run``.

    A run is one range of the sorted rows, so a large key is spread over as many
    runs as its share of the table asks for. (key, order) must be unique.
    """
    return staged(df.repartitionByRange(key, *order).withColumn("run", F.spark_partition_id()), "runs")


def max_of_earlier(df: DataFrame, key: str, time: str, value: str, bucket: Column,
                   out: str = "max_earlier") -> DataFrame:
    """Add the greatest ``value`` among rows of the same key with a strictly earlier ``time``.

    ``bucket`` must be a non-decreasing function of ``time`` (such as its
    hour). NULL values are ignored; the result is NULL when no earlier row
    has a value.
    """
    t = F.unix_micros(F.col(time))
    rows = df.withColumn("_bucket", bucket).withColumn("_t", t)
    # Greatest value per (key, bucket), then the running maximum over the
    # buckets strictly before each bucket: a small table per key.
    per_bucket = rows.groupBy(key, "_bucket").agg(F.max(value).alias("_bmax"))
    w_buckets = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(key, "_bucket", F.max("_bmax").over(w_buckets).alias("_prior_max"))
    # Within the bucket: rows with a strictly smaller time.
    w_inside = Window.partitionBy(key, "_bucket").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("_inside_max", F.max(value).over(w_inside))
    joined = _join_on_keys(inside, prior, [key, "_bucket"])
    result = F.greatest(F.col("_prior_max"), F.col("_inside_max"))
    return joined.withColumn(out, result).drop("_bucket", "_t", "_prior_max", "_inside_max")


def next_in_order(df: DataFrame, key: str, order: Sequence[str], value: str, bucket: Column,
                  out: str = "next_value") -> DataFrame:
    """Add ``value`` of the next row of the same key in ``order`` (NULL for the last).

    ``bucket`` must be non-decreasing in ``order``. The next row inside the
    bucket comes from a window per (key, bucket); the last row of a bucket
    takes the first row of the next non-empty bucket, found on a table of
    one row per (key, bucket).
    """
    return _neighbour(df, key, order, value, bucket, out, F.lead, F.min_by)


def previous_in_order(df: DataFrame, key: str, order: Sequence[str], value: str, bucket: Column,
                      out: str = "previous_value") -> DataFrame:
    """Add ``value`` of the row before, as ``next_in_order`` does for the next one."""
    return _neighbour(df, key, order, value, bucket, out, F.lag, F.max_by)


def _neighbour(df: DataFrame, key: str, order: Sequence[str], value: str, bucket: Column, out: str,
               step: Callable[..., Column], nearest_by: Callable[..., Column]) -> DataFrame:
    rows = df.withColumn("_bucket", bucket)
    w_inside = Window.partitionBy(key, "_bucket").orderBy(*order)
    inside = rows.withColumn("_inside", step(value).over(w_inside)) \
        .withColumn("_at_border", step(F.lit(1)).over(w_inside).isNull())
    borders = rows.groupBy(key, "_bucket").agg(nearest_by(F.col(value), F.struct(*order)).alias("_border_value"))
    w_buckets = Window.partitionBy(key).orderBy("_bucket")
    across = borders.select(key, "_bucket", step("_border_value").over(w_buckets).alias("_across"))
    joined = _join_on_keys(inside, across, [key, "_bucket"])
    result = F.when(F.col("_at_border"), F.col("_across")).otherwise(F.col("_inside"))
    return joined.withColumn(out, result).drop("_bucket", "_inside", "_at_border", "_across")


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``right`` on ``keys`` with NULL-safe equality (a NULL key is one group)."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, on=cond, how="left").drop(*[f"_r{k}" for k in keys])
