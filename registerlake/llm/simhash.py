"""SimHash near-duplicates found by multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registerlake.operators.components import connected_components
from registerlake.llm.staging import staged

SEGMENTS = 2
SEGMENT_BITS = 64 // SEGMENTS
#: Fingerprints with one value in a segment that are compared one by one.
CROWDED = 32


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a whole text; null and blank texts give zero.

    A-Z are lower-cased; words are runs without ASCII white space; a bit is
    set if it is set in over half of the shingles' XXH64 values (seed 42).
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in spans], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        block = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits): the fingerprint of each text as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            bits = np.array(prints, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, bits long")


def ball(radius: int) -> list[int]:
    """All flips of up to ``radius`` bits of one segment."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(SEGMENT_BITS), r)]


def combined_balls(radius: int) -> list[tuple[int, int]]:
    """(mask, number of flipped bits) of all flips of up to ``radius`` bits, from a small ball in each segment."""
    masks = [(0, 0)]
    for s in range(SEGMENTS):
        masks = [(m | n << s * SEGMENT_BITS, r + n.bit_count()) for m, r in masks for n in ball(radius)
                 if r + n.bit_count() <= radius]
    return masks


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints ``max_distance`` or fewer bits apart.

    Of two such fingerprints, some segment differs in no more than the distance
    divided by the number of segments. So the table of each segment is asked for
    all values in a ball of that radius around a fingerprint's own value, and
    what it returns is kept after a check of the complete distance.

    A value that more than ``CROWDED`` fingerprints share would return pairs
    without end. Such an entry is split by the other segments too
    (``links_in_crowds``). ``prints`` has distinct ``bits``.
    """
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("segment"), F.shiftrightunsigned("bits", s * SEGMENT_BITS).bitwiseAND(
        F.lit((1 << SEGMENT_BITS) - 1)).alias("value")) for s in range(SEGMENTS)])).alias("side")
    segments = prints.select("bits", sides).select("bits", "side.*")
    sizes = segments.groupBy("segment", "value").agg(F.count("*").alias("n"))
    table = staged(segments.join(sizes.hint("merge"), ["segment", "value"]).select(
        F.col("bits").alias("other"), "segment", "value", (F.col("n") > CROWDED).alias("crowded")), "segments")
    flips = F.explode(F.array(*map(F.lit, ball(max_distance // SEGMENTS)))).alias("flip")
    asked = segments.select("bits", "segment", "value", flips).select(
        "bits", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
    distance = F.bit_count(F.col("bits").bitwiseXOR(F.col("other")))
    # These tables grow with the corpus, and their files are much smaller than their rows: never broadcast them.
    pairs = (asked.join(table.where("not crowded").hint("merge"), ["segment", "value"])
             .where((F.col("bits") != F.col("other")) & (distance <= max_distance)).select("bits", "other"))
    full = table.where("crowded").select("segment", "value").distinct()
    crowd = asked.join(full.hint("merge"), ["segment", "value"], "left_semi").select("bits").distinct()
    return pairs.toDF("a", "b").unionAll(links_in_crowds(crowd, max_distance))


def links_in_crowds(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect close fingerprints of which very many share a segment.

    Two fingerprints are close exactly if flipping up to half of the distance in
    one and the other half in the other gives the same value. The table
    therefore holds each fingerprint under every value of its combined balls,
    and fingerprints that meet in an entry are linked to the entry's smallest
    one after a check of the complete distance. An entry holds no more
    fingerprints than a ball has values, so there is no list of all pairs.
    """
    near, far = max_distance // 2, max_distance - max_distance // 2
    balls = F.array(*[F.struct(F.lit(m - (1 << 64) if m >> 63 else m).cast("long").alias("mask"),
                               F.lit(r).alias("flips")) for m, r in combined_balls(far)])
    entries = (prints.select("bits", F.explode(balls).alias("ball"))
               .select("bits", F.col("bits").bitwiseXOR(F.col("ball.mask")).alias("entry"),
                       F.col("ball.flips").alias("flips")))
    hub = F.min(F.when(F.col("flips") <= near, F.col("bits"))).over(Window.partitionBy("entry"))
    return (entries.withColumn("hub", hub).where("hub <> bits")
            .where(F.bit_count(F.col("hub").bitwiseXOR(F.col("bits"))) <= max_distance)
            .select(F.col("bits").alias("a"), F.col("hub").alias("b")))


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id, kept) for every row of ``docs``.

    Texts whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest doc_id that can be reached and
    ``kept`` marks that document. Null, empty and blank texts have fingerprint
    zero and are linked like any other. Repeated rows each get a row; rows
    with a null doc_id keep their fingerprint and group. An empty table gives
    an empty result; other columns are ignored.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    first = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    groups = connected_components(fingerprint_links(first.select("bits"), max_distance))
    linked = first.join(groups.withColumnRenamed("node", "bits"), "bits", "left") \
        .select("bits", "first", F.coalesce("component", "bits").alias("component"))
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    by_bits = staged(linked.join(smallest, "component").select("bits", "component_id"), "groups")
    return prints.join(by_bits, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id",
        (F.col("doc_id") == F.col("component_id")).alias("kept"))
