"""What each of several document filters removes, in every order of applying them."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registerlake.llm.staging import staged

#: Name of the filter that fails texts which a smaller doc_id already has.
REPEATED = "E"
#: Copies of a text that are compared in one group.
TOGETHER = 1_000


def text_filters() -> dict[str, Column]:
    """Failure conditions on ``text``: short, repetitive, upper-case and symbol-laden documents."""
    # With white space at both ends there is always one empty string before and one after the words.
    marked = F.split(F.concat(F.lit(" "), "text", F.lit(" ")), r"[\x20\x09-\x0D]+")
    words, distinct = F.size(marked) - 2, F.size(F.array_distinct(marked)) - 1
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return {"A": words < 200,
            "B": 100 * distinct < 50 * words,
            "C": 100 * capitals > 3 * F.length("text"),
            "D": F.col("text").rlike(r"[#$%&*|]")}


def repeated_texts(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """(doc_id, hash) of the rows of ``texts`` whose text a smaller doc_id has too.

    ``hashes`` are the (doc_id, hash) of all rows. Only texts whose hash
    occurs again are moved and compared, and the smaller side of the
    self-join holds each of them once, with its smallest doc_id. The copies of
    a text that very many documents share are dealt into groups, each of which
    meets that one row.
    """
    again = staged(hashes.groupBy("hash").agg(F.ceil(F.count("*") / TOGETHER).alias("groups"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "hashes")
    copies = staged(texts.join(again, "hash").withColumn("group", F.pmod(F.xxhash64("doc_id"), "groups")), "copies")
    earlier = (copies.groupBy(F.col("hash").alias("h"), F.col("text").alias("t"), "groups").agg(F.min("doc_id").alias("earlier"))
               .select("h", "t", "earlier", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("g")))
    same = ((F.col("hash") == F.col("h")) & (F.col("text") == F.col("t")) & (F.col("group") == F.col("g"))
            & (F.col("earlier") < F.col("doc_id")))
    return copies.join(earlier, same, "left_semi").select("doc_id", "hash")


def failure_counts(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """(part, failed, good, toxic, n): documents by the set of filters they fail.

    ``failed`` has a bit for each of ``filters`` in order, then one for
    ``REPEATED``.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("part"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())]
    rows = staged(texts.select("doc_id", "hash", "part", sum(bits, F.lit(0)).alias("failed")), "failures")
    repeated = repeated_texts(texts.select("doc_id", "hash", "text"), rows.select("doc_id", "hash"))
    failures = (rows.where("failed > 0").select("doc_id", "hash", "failed")
                .unionAll(repeated.withColumn("failed", F.lit(1 << len(filters))))
                .groupBy(F.col("doc_id").alias("id"), F.col("hash").alias("h")).agg(F.bit_or("failed").alias("failures")))
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    return (rows.join(failures, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("h")), "left")
            .join(known, F.col("doc_id") == F.col("labelled"), "left")
            .groupBy("part", F.coalesce("failures", F.lit(0)).alias("failed"), F.coalesce("good", no).alias("good"),
                     F.coalesce("toxic", no).alias("toxic")).agg(F.count("*").alias("n")))


def audit_filters(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None) -> DataFrame:
    """What every filter removes at every place, for all orders of the filters.

    ``filters`` maps one-letter names to failure conditions on ``text``, by
    default those of ``text_filters``; the filter ``REPEATED`` comes on top.
    Returns one row per part (language), filter_order and step (from 1), with
    counts of documents: kept after the step; removed by it; redundant (failing
    its filter, but removed before); unique_fails (failing no other filter);
    good_lost and toxic_lost (removed, with that label); and shapley, its
    filter's removed summed over all orders.

    Null texts are empty, and a null language counts as the empty one. Repeated
    rows count each; only a greater doc_id makes a text a repeated one, so rows
    without doc_id never are. Labels that are null or missing lose nothing. An
    empty table has no parts and gives an empty result; other columns are ignored.
    """
    filters = text_filters() if filters is None else filters
    names = [*filters, REPEATED]
    counts = staged(failure_counts(docs, labels, filters), "combinations")
    # A row per combination that occurs: the corpus is no longer touched.
    steps = [F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(i + 1).alias("step"),
                      F.lit(sum(1 << names.index(f) for f in order[:i])).alias("before"),
                      F.lit(1 << names.index(order[i])).alias("own"))
             for order in permutations(names) for i in range(len(names))]
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    reached = F.col("failed").bitwiseAND(F.col("before")) == 0

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    # A document that fails k filters is removed by each of them in one of k orders.
    share = F.lit(factorial(len(names))) / F.greatest(F.bit_count("failed"), F.lit(1))
    return counts.select("*", F.inline(F.array(*steps))).groupBy("part", "filter_order", "step").agg(
        total(reached & ~fails).alias("kept"), total(reached & fails).alias("removed"),
        total(~reached & fails).alias("redundant"), total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(reached & fails & F.col("good")).alias("good_lost"),
        total(reached & fails & F.col("toxic")).alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * share.cast("long")).otherwise(0)).alias("shapley"))
