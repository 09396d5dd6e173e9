"""Mixing sources to target weights with a limit on repetition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registerlake.llm.staging import ROW, numbered, staged

#: Ranges of the seeded order in which the documents of a source are summed up.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight``: the given weights in turn, to sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place - 1) % len(weights) + 1))


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources (``source_size``, ``weight``): shares of ``total``.

    Targets are proportional to the weights, but stop at ``max_epochs`` times
    the size of the source; the excess goes to the other sources by weight,
    until no target is above its limit. A total beyond all limits gives every
    source its limit. Each round only moves one number to the driver.
    """
    limit = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        above = F.col("weight") * level > limit
        full, open_weight = sources.agg(F.sum(F.when(above, limit).otherwise(0.0)),
                                        F.sum(F.when(above, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight:
            return sources.withColumn("target", limit)
        if (total - full) / open_weight <= level:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level))
        level = (total - full) / open_weight


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
             max_epochs: int = 2, seed: int = 42, carried: Sequence[str] = ()) -> DataFrame:
    """(doc_id, size, source_size, target, taken, repeats, part) for every row of ``docs``.

    The mix holds ``share`` times the words of all documents. A source whose
    target is r times its size repeats every document floor(r) times as a
    whole (``repeats``). The remaining fraction goes to its documents in an
    order fixed by ``seed``: they are repeated once more until the target is
    reached, the last of them by only ``part`` of its words. ``taken`` counts
    all words taken, so each source meets its target to the word and no
    document is taken more than ``max_epochs`` times.

    A null text has size 0; documents without source form a source of their
    own; repeated rows count as separate documents; an empty table gives an
    empty plan; other columns are ignored, except that those named in
    ``carried`` come last in the plan and decide between equal rows.
    """
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *carried), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = staged(cyclic_weights(sources, weights).withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))), "sources")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (water_fill(sources, total, max_epochs).withColumn("repeats", epochs.cast("long"))
               .withColumn("rest", F.round("target").cast("long") - F.col("repeats") * F.col("source_size"))
               .withColumnRenamed("source", "of"))
    draw = F.xxhash64(F.lit(seed), "doc_id")
    rows = (sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("draw", draw)
            .withColumn("range", F.pmod(F.shiftright("draw", 40), F.lit(RANGES))))
    # Words before each range of a source; no more than RANGES rows per source.
    ranges = rows.groupBy("source_no", "range").agg(F.sum("size").alias("words"))
    so_far = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = ranges.select("source_no", "range", F.coalesce(F.sum("words").over(
        so_far.partitionBy("source_no").orderBy("range")), F.lit(0)).alias("earlier"))
    inside = F.coalesce(F.sum("size").over(
        so_far.partitionBy("source_no", "range").orderBy("draw", "doc_id", "size", *carried)), F.lit(0))
    left = F.col("rest") - F.col("earlier") - F.col("inside")
    return (rows.withColumn("inside", inside).join(earlier, ["source_no", "range"])
            .withColumn("extra", F.greatest(F.lit(0), F.least("size", left)))
            .withColumn("whole", (F.col("extra") == F.col("size")) & (F.col("size") > 0))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("repeats") * F.col("size") + F.col("extra")).alias("taken"),
                    (F.col("repeats") + F.col("whole").cast("long")).alias("repeats"),
                    F.when(F.col("whole"), 0).otherwise(F.col("extra")).alias("part"), *carried))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as ``plan_mix`` takes it.

    Documents stay whole: a part of half the words or more counts as one more
    repetition, a smaller one as none. Rows count one by one, also if they share
    a doc_id or have none. Columns stay as they are.
    """
    copies = F.col("repeats") + (F.col("part") * 2 >= F.greatest("size", F.lit(1))).cast("long")
    rows = numbered(docs)
    plan = (plan_mix(rows, **options, carried=[ROW]).select(ROW, copies.cast("int").alias("_copies"))
            .where("_copies > 0"))
    return (rows.join(plan, ROW)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns))
