"""Tables written to the cluster's shared folder between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerlake.operators.staging import discard, staged, staging_path

__all__ = ["ROW", "discard", "numbered", "staged", "staging_path"]

#: Column that ``numbered`` adds.
ROW = "_row"


def numbered(df: DataFrame) -> DataFrame:
    """``df``, written once, with a number in ``ROW`` that no other row has."""
    return staged(df.withColumn(ROW, F.monotonically_increasing_id()), "rows")
