"""Passages of a test set inside training documents, found with a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registerlake.llm.staging import ROW, staged

#: What separates words once A-Z are lower-cased: ASCII other than letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rarest words of a passage whose lists are intersected before the others are read. A third
#: word is often a frequent one, whose list is longer than all those of the first two.
RAREST = 2


def words_between_marks(text: Column) -> Column:
    """The words of a text, with an empty string before the first and after the last."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.split(F.concat(F.lit(" "), lower, F.lit(" ")), _BETWEEN)


def passages(items: DataFrame, size: int) -> DataFrame:
    """(passage, words, items): the distinct runs of ``size`` words with the items that hold them.

    An item with fewer words is one passage, an item without words none.
    """
    marked = items.select("item_id", words_between_marks(F.col("text")).alias("w"))
    found = marked.select("item_id", F.slice("w", F.lit(2), F.size("w") - 2).alias("w")).where(F.size("w") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1))))
    return staged(found.select("item_id", "w", starts.alias("at")).select("item_id", F.slice("w", F.col("at"), size).alias("words"))
                  .groupBy("words").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
                  .withColumn("passage", F.monotonically_increasing_id()), "passages")


def index_words(docs: DataFrame, words: DataFrame) -> DataFrame:
    """The positional index (``_row``, doc_id, term, position) of some words in all documents.

    ``words`` (word, term) are those that a test item holds; no other can be
    part of a match. Positions count from 1. The end of each document stands
    in the index as the word ``''``. Every task writes its own documents'
    lists, ordered by term, so a reader skips the lists that it does not need.
    """
    keyed = words.select("word", "term", F.xxhash64("word").alias("hash"))
    rows = docs.select(F.monotonically_increasing_id().alias(ROW), "doc_id", words_between_marks(F.col("text")).alias("words"))
    said = rows.select(ROW, "doc_id", F.posexplode("words").alias("position", "said")).where("position > 0")
    match = (F.xxhash64("said") == F.col("hash")) & (F.col("said") == F.col("word"))
    return staged(said.join(keyed, match).select(ROW, "doc_id", "term", "position").sortWithinPartitions("term", ROW), "postings")


def by_rarity(found: DataFrame, words: DataFrame, index: DataFrame) -> DataFrame:
    """(passage, size, parts): each passage's words as (documents' uses, place, term), rarest first.

    Passages with a word that no document holds are left out.
    """
    uses = index.groupBy("term").agg(F.count("*").alias("uses"))
    placed = found.select("passage", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    return staged(placed.join(words, "word").join(uses, "term").groupBy("passage", "size")
                  .agg(F.sort_array(F.collect_list(F.struct("uses", "place", "term"))).alias("parts"))
                  .where(F.size("parts") == F.col("size")), "parts")


def intersect(matches: DataFrame, parts: DataFrame, index: DataFrame, rarest: int, slack: int) -> DataFrame:
    """The matches whose ``rarest`` rarest words all stand in their places.

    The list of each word is moved by the word's place in the passage, so
    that those of a match agree in ``start``; up to ``slack`` words may have
    come in between or gone. ``exact`` tells matches that need no slack.
    """
    some = parts.select("passage", F.slice("parts", 1, rarest).alias("parts"))
    lists = index.join(some.select(F.explode("parts.term").alias("term")).distinct(), "term", "left_semi")
    needed = (matches.select(ROW, "passage", "start").join(some, "passage")
              .select(ROW, "passage", "start", F.size("parts").alias("needed"), F.explode("parts").alias("part"))
              .select(ROW, "passage", "start", "needed", "part.place", "part.term",
                      F.explode(F.array(*map(F.lit, range(-slack, slack + 1)))).alias("moved"))
              .withColumn("position", F.col("start") + F.col("place") + F.col("moved")))
    places = F.count("*") if not slack else F.count_distinct("place")
    return (needed.join(lists.select(ROW, "term", "position"), [ROW, "term", "position"])
            .groupBy(ROW, "passage", "start", "needed").agg(places.alias("found"), F.count_if(F.col("moved") == 0).alias("exactly"))
            .where("found = needed").select(ROW, "passage", "start", (F.col("exactly") == F.col("needed")).alias("exact")))


def lists_of_documents(index: DataFrame, matches: DataFrame) -> DataFrame:
    """The part of the index that is about documents with matches.

    They are few, however often each of them matches. Written on their own
    first, they are sent to the index instead of the index to them.
    """
    return index.join(staged(matches.select(ROW).distinct(), "matching-rows"), ROW, "left_semi")


def find_passages(index: DataFrame, parts: DataFrame, slack: int = 0) -> DataFrame:
    """(_row, passage, start, exact): every place where a passage occurs.

    Begins with the list of each passage's rarest word and intersects it with
    the next ones. With ``slack`` it also returns proximity matches, in which
    every word is at most so many places away from where the rarest one has it.
    """
    first = parts.select("passage", F.col("parts")[0].alias("p")).select("passage", "p.term", "p.place")
    matches = index.join(first, "term").select(ROW, "passage", (F.col("position") - F.col("place")).alias("start"))
    matches = staged(intersect(matches, parts, index, RAREST, slack), "rare-matches")
    longest = parts.agg(F.max("size")).first()[0] or 1
    return staged(intersect(matches, parts, lists_of_documents(index, matches), longest, slack), "matches")


def find_contamination(docs: DataFrame, items: DataFrame, size: int = 10, slack: int = 1) -> DataFrame:
    """Which documents hold passages of test items, and how much of them.

    Returns for every row of ``docs``: doc_id; n_words; n_hit, the words inside
    any run of ``size`` words that an item holds too; n_items, the items with such
    runs; items_sha256, a digest of their ids; contaminated; and n_near_items,
    which also counts items whose runs occur with up to ``slack`` words more or
    less between two of their words.

    Null texts have no words. Items with fewer words than ``size`` are found as
    a whole; those without words never. Rows that share an item_id are one item;
    an item without id marks words, but is not counted. Repeated rows of ``docs``
    each get a row, whatever their doc_id; empty tables and further columns do
    no harm.
    """
    found = passages(items, size)
    spoken = found.select(F.explode("words").alias("word")).distinct()
    end = docs.sparkSession.range(1).select(F.lit("").alias("word"))
    words = staged(spoken.unionAll(end).withColumn("term", F.monotonically_increasing_id()), "words")
    index = index_words(docs, words)
    parts = by_rarity(found, words, index)
    matches = find_passages(index, parts, slack)
    exact = matches.where("exact")
    last = F.col("start") + F.col("size") - 1
    hits = (exact.join(parts.select("passage", "size"), "passage").select(ROW, F.explode(F.sequence("start", last)).alias("word"))
            .distinct().groupBy(ROW).agg(F.count("*").alias("hits")))
    held = (matches.join(found.select("passage", F.explode("items").alias("item")), "passage")
            .groupBy(ROW, "item").agg(F.max("exact").alias("exact")).groupBy(ROW)
            .agg(F.sort_array(F.collect_list(F.when(F.col("exact"), F.col("item")))).alias("held"), F.count("*").alias("near")))
    ends = index.join(words.where("word = ''").select("term"), "term", "left_semi")
    n_hit, none = F.coalesce("hits", F.lit(0)), F.array().cast("array<string>")
    return ends.join(hits, ROW, "left").join(held, ROW, "left").select(
        "doc_id", (F.col("position") - 1).cast("long").alias("n_words"), n_hit.cast("long").alias("n_hit"),
        F.size(F.coalesce("held", none)).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.coalesce("held", none)), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.coalesce("near", F.lit(0)).cast("long").alias("n_near_items"))
