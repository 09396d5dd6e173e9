"""Tables written to the cluster's shared folder between the steps of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerlake.session import WHOLE_VARIANTS, ensure_checkpoint_dir


def staging_path(spark: SparkSession, label: str) -> str:
    """A new folder name below ``spark.checkpoint.dir``."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet and return a reader of the written rows.

    Cuts the lineage: a lost executor costs a re-read, never a recomputation,
    and every later use sees the same rows.
    """
    path = staging_path(df.sparkSession, label)
    df.write.options(compression="zstd", **WHOLE_VARIANTS).parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.staged_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``staged`` wrote in this run and nothing reads any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(table.staged_at)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
