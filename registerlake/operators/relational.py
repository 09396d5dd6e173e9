"""Lookup joins and shares of a total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(df: DataFrame, lookup: DataFrame, key: str, defaults: dict[str, object] | None = None) -> DataFrame:
    """Left-join a lookup table on one key and fill misses with defaults."""
    out = df.join(lookup, on=key, how="left")
    for col, value in (defaults or {}).items():
        out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
    return out


def share_of_total(df: DataFrame, count_col: str, name: str = "percentage", factor: int = 100) -> DataFrame:
    """Each group's share of the column total, rounded exactly to two decimals.

    The total is a scalar subquery (computed once, then used as a constant),
    not an unpartitioned window that would pull every group into one task.
    """
    from registerlake.functions import safe_ratio

    total = df.agg(F.sum(count_col)).scalar()
    return df.withColumn(name, safe_ratio(F.col(count_col), total, factor))
