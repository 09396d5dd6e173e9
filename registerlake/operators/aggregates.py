"""Aggregation patterns: distinct counts under conditions without row copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_count_if(df: DataFrame, group: Sequence[str], entity: str,
                      conditions: dict[str, Column | None],
                      entity_aggs: dict[str, Column] | None = None,
                      group_aggs: dict[str, Column] | None = None) -> DataFrame:
    """Per group, the number of distinct non-null entities meeting each condition.

    ``conditions`` maps an output name to a row condition (``None`` counts
    every entity). Rows are first reduced to one per (group, entity) with a
    flag per condition, then the flags are counted. Unlike several
    ``count(DISTINCT ...)`` in one aggregate this does not copy every row
    once per distinct expression, and both steps combine map-side.
    ``entity_aggs`` are computed per (group, entity) and are then available
    to ``group_aggs``, which are computed per group.
    """
    group = list(group)
    flags = [F.max((F.lit(True) if cond is None else cond).cast("int")).alias(f"_f_{name}")
             for name, cond in conditions.items()]
    extra = [expr.alias(name) for name, expr in (entity_aggs or {}).items()]
    per_entity = df.groupBy(*group, entity).agg(*flags, *extra)
    ent = F.col(entity)
    counts = [F.count(F.when(F.col(f"_f_{name}") == 1, ent)).alias(name) for name in conditions]
    more = [expr.alias(name) for name, expr in (group_aggs or {}).items()]
    return per_entity.groupBy(*group).agg(*counts, *more)
