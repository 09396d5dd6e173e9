"""Document fingerprints by consistent weighted sampling of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registerlake.llm.staging import staged

#: Samples of a fingerprint; the standard error of a likeness is 0.063 at most.
SAMPLES = 64
#: Samples that one row works out. More take fewer rows, but make code too long to be compiled.
SAMPLES_PER_ROW = 2
#: A sample is the name of the winning term and of its weight's step, from 0 to this.
NAMES = (1 << 31) - 1


def _uniform(bits: Column, shift: int) -> Column:
    """21 bits of a hash as a number between 0 and 1, both excluded."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << 21) - 1)) + 0.5) / float(1 << 21)


def _bid(log_weight: Column, k: int) -> Column:
    """A term's bid for the row's sample ``k``, as a long whose minimum over all terms wins.

    The upper half orders the bids, the lower half names the term and the step
    that its weight is on.
    """
    rate, offset = F.col(f"rate{k}"), F.col(f"offset{k}")
    step = F.floor(log_weight / rate + offset)
    bid = F.col(f"cost{k}") - rate * (step - offset + 1)
    order = ((F.greatest(F.lit(-127.0), F.least(F.lit(127.0), bid)) + 128.0) * float(1 << 22)).cast("long")
    return F.shiftleft(order, 32).bitwiseOR(F.xxhash64("term", step).bitwiseAND(F.lit(NAMES)))


def sample_words(texts: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``<column>_samples``, arrays of whole numbers, for some text columns of rows with a unique doc_id.

    Terms are lower-cased runs without ASCII white space, weighted by how often
    they occur. The chance that two documents agree in a sample is the
    generalized Jaccard likeness of their weights: the sum of the smaller
    counts over the sum of the larger ones. Texts without words have empty
    samples.
    """
    side = F.explode(F.array(*[F.struct(F.lit(i).alias("side"), F.col(c).alias("of")) for i, c in enumerate(columns)]))
    words = (texts.select("doc_id", side.alias("s")).select(
        "doc_id", "s.side", F.explode(F.split(F.lower("s.of"), r"[\x20\x09-\x0D]+")).alias("word"))
        .where("word <> ''").select("doc_id", "side", F.xxhash64("word").alias("term")))
    weights = words.groupBy("doc_id", "term").agg(
        *[F.count_if(F.col("side") == i).alias(f"w{i}") for i in range(len(columns))])
    for i in range(len(columns)):  # null without the term
        weights = weights.withColumn(f"w{i}", F.when(F.col(f"w{i}") > 0, F.log(f"w{i}")))
    # Two gamma variables and a uniform one depend on the term and the sample
    # only. Rounding the logarithm of the weight to their grid lets the same term
    # win in two documents with the likeness of their weights as chance. Few
    # samples a row keep the generated code short enough to be compiled.
    draws = weights.withColumn("sample", F.explode(F.sequence(F.lit(0), F.lit(SAMPLES - 1), F.lit(SAMPLES_PER_ROW))))
    together = range(SAMPLES_PER_ROW)
    draws = draws.withColumns({f"first{k}": F.xxhash64("term", F.col("sample") + k) for k in together}
                              | {f"second{k}": F.xxhash64(F.col("sample") + k, "term") for k in together})
    draws = draws.withColumns(
        {f"rate{k}": -F.log(_uniform(F.col(f"first{k}"), 0) * _uniform(F.col(f"first{k}"), 21)) for k in together}
        | {f"offset{k}": _uniform(F.col(f"first{k}"), 42) for k in together}
        | {f"cost{k}": F.log(-F.log(_uniform(F.col(f"second{k}"), 0) * _uniform(F.col(f"second{k}"), 21))) for k in together})
    for i in range(len(columns)):
        own = {k: F.when(F.col(f"w{i}").isNotNull(), _bid(F.col(f"w{i}"), k)) for k in together}
        same = F.col(f"w{i}") == F.col("w0")
        draws = draws.withColumns({
            f"bid{i}_{k}": F.when(same, F.col(f"bid0_{k}")).otherwise(own[k]) if i else own[k] for k in together})
    wins = draws.groupBy("doc_id", "sample").agg(*[
        F.array(*[F.min(f"bid{i}_{k}").bitwiseAND(F.lit(NAMES)).cast("int") for k in together]).alias(f"bids{i}")
        for i in range(len(columns))])
    rows = [F.sort_array(F.collect_list(F.struct("sample", F.col(f"bids{i}").alias("bids")))) for i in range(len(columns))]
    return wins.groupBy("doc_id").agg(*[
        F.flatten(F.transform(r, lambda x: x["bids"])).alias(f"{c}_samples") for r, c in zip(rows, columns)])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples; 1 for two texts without words, 0 if only one has none."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y) & x.isNotNull()), lambda e: e))
    bare_a, bare_b = F.coalesce(a[0].isNull(), F.lit(True)), F.coalesce(b[0].isNull(), F.lit(True))
    return F.when(bare_a & bare_b, 1.0).when(bare_a | bare_b, 0.0).otherwise(equal / SAMPLES)


def fingerprint_text(samples: Column) -> Column:
    """The samples in order, eight hexadecimal digits each; empty for a text without words.

    The share of equal groups of digits in two fingerprints is their likeness.
    """
    return F.concat_ws("", F.transform(samples, lambda s: F.lpad(F.hex(s), 8, "0")))


def following(ids: DataFrame) -> DataFrame:
    """(doc_id, next_id): the next greater doc_id; the greatest is followed by the smallest.

    Ids are ordered in ranges, one task each; only the first id of each range
    crosses their borders.
    """
    ranges = staged(ids.select("doc_id").repartitionByRange("doc_id")
                    .withColumn("range", F.spark_partition_id()), "order")
    firsts = ranges.groupBy("range").agg(F.min("doc_id").alias("first"))
    smallest = F.min("first").over(Window.partitionBy())
    after = firsts.select("range", F.coalesce(F.lead("first").over(Window.orderBy("range")), smallest).alias("after"))
    inside = F.lead("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    return (ranges.withColumn("inside", inside).join(after, "range")
            .select("doc_id", F.coalesce("inside", "after").alias("next_id")))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited versions, with their likeness.

    The edited text of a document ends with the beginning of the next document
    instead of its own last quarter. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (likeness to the
    edited text and to the next document).

    Null texts are empty. Rows that share a doc_id are one document, with the
    smallest of their texts; rows without doc_id have no place in the order
    and are left out. A single document is followed by itself; an empty table
    gives an empty result; other columns are ignored.
    """
    texts = (docs.where("doc_id is not null").groupBy("doc_id")
             .agg(F.min(F.coalesce("text", F.lit(""))).alias("text")))
    links = staged(following(docs.where("doc_id is not null").select("doc_id").distinct()), "next")
    own = texts.join(links, "doc_id").withColumn("cut", F.floor(F.length("text") / 4).cast("int"))
    wanted = own.select(F.col("doc_id").alias("for"), F.col("next_id").alias("doc_id"), "cut")
    heads = texts.join(wanted, "doc_id").select(
        F.col("for").alias("doc_id"), F.col("text").substr(F.lit(1), F.col("cut")).alias("head"))
    kept = F.col("text").substr(F.lit(1), F.length("text") - F.col("cut"))
    pairs = own.join(heads, "doc_id").withColumn("edited", F.concat(kept, "head"))
    facts = pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"),
                         F.sha2("edited", 256).alias("edited_sha256"))
    # Both kinds of rows come from one query, so texts are shuffled once for all steps.
    # Drawing samples needs the most memory; rebalancing puts the facts into tasks of their own.
    rows = staged(facts.hint("rebalance").unionByName(sample_words(pairs, ["text", "edited"]), allowMissingColumns=True), "samples")
    facts = rows.where("edited_sha256 is not null").select(*facts.columns)
    samples = rows.where("edited_sha256 is null").select("doc_id", "text_samples", "edited_samples")
    next_one = samples.select(F.col("doc_id").alias("next_id"), F.col("text_samples").alias("next_samples"))
    next_one = links.join(next_one, "next_id").select("doc_id", "next_samples")
    # Texts without words have no samples.
    return facts.join(samples, "doc_id", "left").join(next_one, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint_text(F.col("text_samples")).alias("fingerprint"),
        fingerprint_text(F.col("edited_samples")).alias("edited_fingerprint"),
        likeness(F.col("text_samples"), F.col("edited_samples")).alias("near_edited"),
        likeness(F.col("text_samples"), F.col("next_samples")).alias("near_next"))
