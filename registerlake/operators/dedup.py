"""Keep-the-latest deduplication and per-key version statistics.

Both are expressed as one hash aggregation per key instead of a window:
``max_by`` is combined map-side, so a key that holds a large share of all
rows (one company can hold a tenth of the log) is reduced to one candidate
per input partition before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    stats: dict[str, Column] | None = None,
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``order`` is compared left to right, descending, with NULL lowest, so a
    NULL business date loses to any date ("latest first, nulls last"). A
    NULL key forms its own group. ``stats`` are extra aggregates over all
    rows of the key (version counts, first and last dates). ``payload``
    lists the columns carried from the winner (default: all but the keys).
    """
    keys = list(keys)
    cols = [c for c in (payload or df.columns) if c not in keys]
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_winner")
    aggs = [winner] + [expr.alias(name) for name, expr in (stats or {}).items()]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in cols], *(stats or {}).keys())
