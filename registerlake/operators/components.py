"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerlake.operators.staging import discard, staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``).

    The component is the smallest node that can be reached. Nulls and loops
    are ignored; an empty edge table gives an empty result.

    Each level lets every node point at its smallest neighbour, follows these
    pointers to their ends by repeated doubling, and contracts the graph to
    the ends. Both loops need a number of steps that is logarithmic in the
    usual case, chains included. A node with very many neighbours is only ever
    aggregated (partially, before the shuffle) or joined as the long side of a
    join of two written tables, which adaptive execution splits.
    """
    edges = staged(edges.select("a", "b").where("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        pointers = staged(
            edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
            .select("node", F.least("node", "to").alias("to")), "pointers")
        ends = _follow(pointers)
        if labels is None:
            labels, old = ends, []
        else:
            moved = ends.select(F.col("node").alias("component"), "to")
            old = [labels, ends]
            labels = staged(labels.select("node", F.col("to").alias("component"))
                            .join(moved, "component", "left")
                            .select("node", F.coalesce("to", "component").alias("to")), "labels")
        a = ends.select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        b = ends.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        contracted = staged(edges.join(a, "a").join(b, "b").where("to_a <> to_b").select(
            F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "edges")
        discard(edges, *old)
        edges = contracted
    discard(edges)
    return labels.select("node", F.col("to").alias("component"))


def _follow(pointers: DataFrame) -> DataFrame:
    """Replace each pointer by the end of its chain; pointers only go down."""
    while True:
        ahead = pointers.select(F.col("node").alias("to"), F.col("to").alias("next"))
        doubled = staged(pointers.join(ahead, "to").select(
            "node", F.col("next").alias("to"), (F.col("next") < F.col("to")).alias("moved")), "pointers")
        done = doubled.where("moved").isEmpty()
        discard(pointers)
        pointers = doubled
        if done:
            return pointers
