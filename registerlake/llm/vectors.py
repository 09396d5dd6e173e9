"""Near-duplicate vectors found through a pivot-permutation index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerlake.operators.components import connected_components
from registerlake.llm.staging import staged

#: Nearest pivots that describe a vector, nearest first, and how many of them neighbours must share.
NEAREST, SHARED = 7, 2
#: Ranks (from 0) that the shared pivots add up to at most.
RANKS = 6
#: Pivots at most; below that, four times the square root of the number of vectors.
MAX_PIVOTS = 16_384
#: Vectors of one inverted list that are compared in one block.
BLOCK = 1024


def pivot_lists(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The inverted lists of each unit vector, in ascending order.

    A vector is described by its nearest pivots in order. It stands in a list
    for every two of them of which one is among the very nearest, or both are
    near the front, so that neighbours meet where their orders agree most.
    """
    nearest = min(NEAREST, len(pivots))
    likeness = vectors @ pivots.T
    top = np.argpartition(-likeness, nearest - 1, axis=1)[:, :nearest]
    order = np.argsort(-np.take_along_axis(likeness, top, axis=1), axis=1, kind="stable")
    top = np.take_along_axis(top, order, axis=1).astype(np.int64)
    if nearest < SHARED:
        return top
    pairs = [top[:, [a, b]] for a, b in combinations(range(nearest), SHARED) if a + b <= RANKS]
    return np.sort(np.stack([p.min(axis=1) * len(pivots) + p.max(axis=1) for p in pairs], axis=1), axis=1)


def spread_out(pivots: np.ndarray, likeness: float) -> np.ndarray:
    """The unit vectors without those that are as like as ``likeness`` to an earlier one that stays.

    A dense group then has a few pivots of its own at most, however many of its
    members were drawn, so its members agree on their nearest pivots.
    """
    kept = pivots[:0]
    for at in range(0, len(pivots), BLOCK):
        block = pivots[at:at + BLOCK]
        block = block[(block @ kept.T < likeness).all(axis=1)]
        near, stays = block @ block.T >= likeness, np.ones(len(block), dtype=bool)
        for i in range(len(block)):
            stays[i] = not (near[i, :i] & stays[:i]).any()
        kept = np.concatenate([kept, block[stays]])
    return kept


def postings(vectors: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """One row per vector and inverted list; vectors are scaled to length 1."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pa.compute.list_value_length(batch["embedding"]).to_numpy(zero_copy_only=False)
            for size in np.unique(dims).tolist():
                rows = batch.filter(pa.array(dims == size))
                units = unit_vectors(rows["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size))
                lists = pivot_lists(units, shared.value.get(size, np.zeros((1, size))))
                each = lists.shape[1]
                repeated = {c: np.repeat(rows[c].to_numpy(zero_copy_only=False), each) for c in ("rep", "copies")}
                texts = [[row.tobytes() for row in table for _ in range(each)] for table in (lists, units)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(lists.size, size, dtype=np.int32)), pa.array(lists.reshape(-1)), pa.array(repeated["rep"], pa.int64()),
                     pa.array(repeated["copies"], pa.int64()), *(pa.array(t, pa.binary()) for t in texts)],
                    ["dims", "list", "rep", "copies", "lists", "vector"])

    return vectors.select("rep", "copies", "embedding").mapInArrow(
        run, "dims int, list long, rep long, copies long, lists binary, vector binary")


def unit_vectors(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    values = values.astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)  # squares then neither overflow nor vanish
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def compare(block: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links within a block of an inverted list: (rep, links, hub).

    Each linked pair is counted in one list only, the first that it shares. ``hub`` is the smallest vector reachable by links
    inside the block, so no list of pairs leaves it.
    """
    block = block.sort_by("rep")
    rep, copies, part = (block[c].to_numpy() for c in ("rep", "copies", "part"))
    vectors = np.frombuffer(b"".join(block["vector"].to_pylist()), dtype=np.float64).reshape(len(rep), -1)
    lists = np.frombuffer(b"".join(block["lists"].to_pylist()), dtype=np.int64).reshape(len(rep), -1)
    near = np.triu(vectors @ vectors.T >= threshold, 1)
    if block["i"][0] != block["j"][0]:  # pairs inside a part are compared in its own block
        near &= part[:, None] != part
    if near.any():
        known = np.unique(lists[lists <= block["list"][0].as_py()])
        held = np.zeros((len(rep), len(known) + 1), dtype=np.float32)  # the last column is for later lists
        np.put_along_axis(held, np.searchsorted(known, lists), 1, axis=1)
        near &= held[:, :-1] @ held[:, :-1].T <= 1
    a, b = np.nonzero(near)
    links = (np.bincount(a, copies[b], len(rep)) + np.bincount(b, copies[a], len(rep))).astype(np.int64)
    hub, moved = np.arange(len(rep)), len(a) > 0
    while moved:
        before = hub.copy()
        np.minimum.at(hub, b, hub[a])
        np.minimum.at(hub, a, hub[b])
        hub = hub[hub]
        moved = bool((hub != before).any())
    return rep, links, rep[hub]


def list_links(posted: DataFrame, threshold: float) -> DataFrame:
    """(rep, links, hub) of all inverted lists.

    A list is dealt into parts of about ``BLOCK`` vectors, and every two parts
    meet in a block of their own, so a list that holds a large share of all
    vectors is spread over many tasks.
    """
    sizes = posted.groupBy("dims", "list").agg(F.ceil(F.count("*") / BLOCK).alias("parts"), F.count("*").alias("n"))
    part = F.pmod(F.xxhash64("rep"), "parts")
    dealt = (posted.join(staged(sizes.where("n > 1").drop("n"), "lists"), ["dims", "list"])
             .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other"))
             .drop("parts", "other"))
    keys = ["dims", "list", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []

        def compared(blocks: list[pa.Table]) -> pa.RecordBatch:
            found = [compare(block, threshold) for block in blocks]
            rep, links, hub = (np.concatenate(column) for column in zip(*found))
            linked = (links > 0) | (rep != hub)
            return pa.RecordBatch.from_arrays([pa.array(c[linked], pa.int64()) for c in (rep, links, hub)],
                                              ["rep", "links", "hub"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            columns = np.stack([table[k].to_numpy().astype(np.int64) for k in keys], axis=1)
            if not len(columns):
                continue
            cuts = [0, *(np.flatnonzero((columns[1:] != columns[:-1]).any(axis=1)) + 1).tolist(), len(columns)]
            pieces = [table.slice(i, j - i) for i, j in zip(cuts, cuts[1:])]
            if waiting and any(waiting[0][k][0] != pieces[0][k][0] for k in keys):
                yield compared([pa.concat_tables(waiting)])
                waiting = []
            waiting.append(pieces[0])
            if len(pieces) > 1:
                yield compared([pa.concat_tables(waiting), *pieces[1:-1]])
                waiting = [pieces[-1]]
        if waiting:
            yield compared([pa.concat_tables(waiting)])

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "rep long, links long, hub long")


def near_vectors(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings``.

    Vectors are linked if their cosine is at least ``threshold``. Each is
    described by its nearest of a set of pivots, drawn from the vectors
    themselves and not close to each other, and is compared with all vectors that share at least two of
    them; every comparison is exact. ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest vec_id that can be
    reached, ``kept`` marks that vector.

    Equal vectors are compared once and counted by their number. Vectors that
    are null, all zero, or hold null or non-finite components link with
    nothing, nor do vectors of different lengths. Repeated rows count as
    separate vectors; an empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    content = [F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")]
    rows = embeddings.select("vec_id", "embedding", *[c.alias(n) for c, n in zip(content, ("h1", "h2"))],
                             usable.alias("usable"))
    distinct = staged(rows.where("usable").groupBy("h1", "h2").agg(
        F.min("vec_id").cast("long").alias("rep"), F.count("*").alias("copies"),
        F.first("embedding").alias("embedding")), "vectors")
    count = min(MAX_PIVOTS, max(64, 4 * isqrt(distinct.count())))
    drawn = distinct.orderBy(F.xxhash64("rep"), "rep").limit(count).select("embedding").collect()
    by_size: dict[int, list] = {}
    for row in drawn:
        by_size.setdefault(len(row.embedding), []).append(row.embedding)
    # Apart by twice the squared distance of the threshold: members of a group that only partly link share pivots too.
    pivots = {size: spread_out(unit_vectors(np.array(found)), 2 * threshold - 1) for size, found in by_size.items()}
    links = staged(list_links(staged(postings(distinct, pivots), "postings"), threshold), "links")
    groups = connected_components(links.select(F.col("rep").alias("a"), F.col("hub").alias("b")))
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    known = staged(distinct.select("h1", "h2", "rep", "copies").join(counts, "rep", "left")
                   .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
                   .select("h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                           F.coalesce("component", "rep").alias("component_id")), "vector-groups")
    found = rows.select("vec_id", *[F.when(F.col("usable"), F.col(h)).alias(h) for h in ("h1", "h2")])
    component = F.coalesce("component_id", F.col("vec_id").cast("long"))
    return found.join(known, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
