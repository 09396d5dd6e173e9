"""Ranked search with upper bounds for single terms and for pairs of terms.

The index is a table of inverted lists, one row per term and segment. A segment
is some thousand documents that one task has read; segments are searched side
by side, and the best documents of each go on to the common ranking.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registerlake.llm.staging import ROW, numbered, staged

#: A-Z become small letters, and ASCII other than letters and digits spaces.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Documents of a segment at most, and entries of its lists after which it is closed.
SEGMENT_DOCUMENTS, SEGMENT_ENTRIES = 16_384, 4_000_000
#: Queries that are answered together in one pass over a segment.
QUERIES = 1_000
#: The list of a segment's documents has no term: doc_ids in ``docs``, lengths in ``times``.
INDEX = "segment long, term string, held long, total long, docs binary, times binary"


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_FOLDED).split()


class Segment:
    """Documents on their way into inverted lists."""

    def __init__(self) -> None:
        self.terms: defaultdict[bytes, int] = defaultdict()
        self.terms.default_factory = self.terms.__len__
        self.ids: list[int] = []
        self.lengths: list[int] = []
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.entries = 0

    def add(self, doc_id: int, text: str | None) -> None:
        times = Counter(terms_of(text))
        if times:
            self.ids.append(doc_id)
            self.lengths.append(times.total())
            self.parts.append((np.fromiter(map(self.terms.__getitem__, times), np.int32, len(times)),
                               np.fromiter(times.values(), np.int32, len(times))))
            self.entries += len(times)

    def lists(self, number: int) -> pa.RecordBatch:
        """One row for the documents and one for each term."""
        term, times = (np.concatenate(column) for column in zip(*self.parts))
        order = np.argsort(term, kind="stable")
        doc = np.repeat(np.arange(len(self.ids), dtype=np.int32), [len(t) for t, _ in self.parts])
        held = np.bincount(term)
        ends = np.cumsum(held) * 4
        ids, lengths = np.array(self.ids, dtype=np.int64), np.array(self.lengths, dtype=np.int32)

        def column(of_documents: np.ndarray, of_terms: np.ndarray) -> pa.Array:
            offsets = np.concatenate([[0, of_documents.nbytes], of_documents.nbytes + ends]).astype(np.int32)
            data = of_documents.tobytes() + of_terms[order].tobytes()
            return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])

        totals = np.bincount(term, times).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(held) + 1, number)), pa.array(["", *(t.decode() for t in self.terms)]),
             pa.array(np.concatenate([[len(ids)], held])), pa.array(np.concatenate([[lengths.sum()], totals])),
             column(ids, doc), column(lengths, times)], ["segment", "term", "held", "total", "docs", "times"])


def index_terms(docs: DataFrame) -> DataFrame:
    """The inverted lists of all terms in ``docs`` (doc_id, text), written once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, segment = TaskContext.get().partitionId() << 32, Segment()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                segment.add(doc_id, text.as_py())
                if len(segment.ids) >= SEGMENT_DOCUMENTS or segment.entries >= SEGMENT_ENTRIES:
                    yield segment.lists(number)
                    number, segment = number + 1, Segment()
        if segment.ids:
            yield segment.lists(number)

    return staged(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(run, INDEX), "lists")


def query_terms(queries: DataFrame) -> DataFrame:
    """(query, term, repeats, partners): the terms of each query, each with the terms that follow it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = [t.decode() for t in terms_of(text)]
                following = defaultdict(set)
                for a, b in pairwise(terms):
                    if a != b:
                        following[min(a, b)].add(max(a, b))
                times = Counter(terms)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([query] * len(times), pa.int64()), pa.array(times, pa.string()),
                     pa.array(times.values(), pa.int64()), pa.array([sorted(following[t]) for t in times], pa.list_(pa.string()))],
                    ["query", "term", "repeats", "partners"])

    return queries.select(ROW, "text").mapInArrow(run, "query long, term string, repeats long, partners array<string>")


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, list]]:
    """The columns of each run of rows with equal ``keys``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        values = np.stack([batch[k].to_numpy() for k in keys], axis=1)
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(values)]
        for i, j in pairwise(cuts):
            if waiting and any(waiting[0][k][0] != batch[k][i] for k in keys):
                yield pa.Table.from_batches(waiting).to_pydict()
                waiting = []
            if j > i:
                waiting.append(batch.slice(i, j - i))
    if waiting:
        yield pa.Table.from_batches(waiting).to_pydict()


PAIRS = pa.list_(pa.struct([("other", pa.string()), ("best", pa.int64())]))
IMPACTS = ("segment long, term string, best long, docs binary, impacts binary,"
           " pairs array<struct<other:string,best:long>>")


def impact_lists(index: DataFrame, terms: DataFrame, documents: int, length: int) -> DataFrame:
    """(segment, term, best, docs, impacts, pairs): what each term adds to its documents' scores.

    ``terms`` are (term, weight, partners). ``best`` is the greatest impact in the
    list. ``pairs`` holds for each partner the greatest sum that both terms reach
    in one document, found by intersecting their lists; it is rarely as much as
    the sum of both maxima.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, ["segment"]):
            home = group["term"].index("")
            m = 75 + 25 * np.frombuffer(group["times"][home], np.int32).astype(np.int64) * documents // length
            sums, lists = np.zeros(len(m), dtype=np.int64), {}
            for term, weight, docs, times in zip(*(group[c] for c in ("term", "weight", "docs", "times"))):
                if term:
                    held, tf = np.frombuffer(docs, np.int32), np.frombuffer(times, np.int32).astype(np.int64)
                    lists[term] = held, weight * (1_000_000_000 * tf // (1000 * tf + 12 * m[held]))
            rows = [("", 0, group["docs"][home], b"", [])]
            for term, partners in zip(group["term"], group["partners"]):
                if term:
                    docs, impacts = lists[term]
                    best, sums[docs] = int(impacts.max()), impacts
                    both = [(other, *lists[other]) for other in partners if other in lists]
                    pairs = [(other, max(best, int((sums[docs] + more).max()))) for other, docs, more in both]
                    sums[docs] = 0
                    rows.append((term, best, docs.tobytes(), impacts.tobytes(), pairs))
            kinds = (pa.string(), pa.int64(), pa.binary(), pa.binary(), PAIRS)
            yield pa.RecordBatch.from_arrays(
                [pa.array([group["segment"][0]] * len(rows), pa.int64()), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                ["segment", "term", "best", "docs", "impacts", "pairs"])

    wanted = index.join(terms, "term").select("segment", "term", "weight", "partners", "docs", "times")
    return staged(wanted.repartition("segment").sortWithinPartitions("segment").mapInArrow(run, IMPACTS), "impacts")


def bounded_units(repeats: dict[str, int], best: dict[str, int], pairs: dict[tuple[str, str], int]) -> list[tuple[int, tuple]]:
    """A query's terms, singly or in pairs, with the most that they can add to a score; greatest first.

    Terms are paired where the joint maximum saves most against the two single ones.
    """
    single = {t: n * best[t] for t, n in repeats.items()}
    savings = []
    for (a, b), joint in pairs.items():
        both = min(repeats[a], repeats[b])
        bound = both * joint + (repeats[a] - both) * best[a] + (repeats[b] - both) * best[b]
        savings.append((single[a] + single[b] - bound, bound, (a, b)))
    units, free = [], set(single)
    for _, bound, pair in sorted(savings, reverse=True):
        if free.issuperset(pair):
            units.append((bound, pair))
            free.difference_update(pair)
    return sorted(units + [(single[t], (t,)) for t in free], reverse=True)


def best_documents(units: list[tuple[int, tuple]], lists: dict[str, tuple[np.ndarray, np.ndarray]], repeats: dict[str, int],
                   ids: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of a segment's ``top`` best documents with a score of ``least`` or more.

    As soon as the terms still to come cannot lift a new document among the
    best, their lists are only looked up for documents that still can get there.
    """
    scores, left, alive = np.zeros(len(ids), dtype=np.int64), sum(bound for bound, _ in units), None
    for bound, terms in units:
        for term in terms:
            docs, impacts = lists[term]
            if alive is None:
                scores[docs] += repeats[term] * impacts
            else:
                at = np.minimum(np.searchsorted(docs, alive), len(docs) - 1)
                found = docs[at] == alive
                scores[alive[found]] += repeats[term] * impacts[at[found]]
        left -= bound
        reached = scores if alive is None else scores[alive]
        if left < max(least, reached.max(initial=0)):
            needed = max(least, np.partition(reached, -top)[-top] if len(reached) >= top else 0)
            if alive is not None or left < needed:
                alive = np.flatnonzero(scores + left >= needed) if alive is None else alive[reached + left >= needed]
    alive = np.flatnonzero(scores) if alive is None else alive
    alive = alive[scores[alive] >= max(1, least)]
    chosen = alive[np.lexsort((ids[alive], -scores[alive]))[:top]]
    return chosen, scores[chosen]


def search(docs: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents for each row of ``queries``.

    A term's weight falls with the number of documents that hold it; its share
    of a score grows with its uses in the document, less so in long ones. Scores
    are whole numbers, summed over all terms of the query, repeats included;
    equal scores rank by ascending doc_id. Documents with score 0 are not returned.

    Null and empty texts hold no terms: such documents are never found, such
    queries find nothing. Rows without doc_id are left out. Repeated rows of
    ``docs`` are ranked each; repeated rows of ``queries`` count once, while
    different texts with one item_id are ranked each. Empty tables give an empty
    result; other columns are ignored.
    """
    items = numbered(queries.select("item_id", "text").distinct())
    said = staged(query_terms(items), "query-terms")
    index = index_terms(docs)
    documents, length = index.where("term = ''").agg(F.sum("held"), F.sum("total")).first()
    documents = documents or 0
    uses = index.join(said.select("term").distinct(), "term").groupBy("term").agg(F.sum("held").alias("uses"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("uses") + 1))).cast("long")
    partners = said.groupBy("term").agg(F.array_distinct(F.flatten(F.collect_list("partners"))).alias("partners"))
    home = docs.sparkSession.range(1)
    terms = uses.join(partners, "term").select("term", weight.alias("weight"), "partners").unionAll(
        home.select(F.lit(""), F.lit(0).cast("long"), F.array().cast("array<string>")))
    impacts = impact_lists(index, staged(terms, "terms"), documents, length)

    blocks = -(-items.count() // QUERIES) or 1
    block = F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block")
    asked = said.groupBy(block, "term").agg(F.collect_list(F.struct("query", "repeats")).alias("users"))
    asked = staged(asked.unionAll(home.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))), F.lit(""),
                                              F.array().cast("array<struct<query:long,repeats:long>>"))), "queries")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached: dict[int, list[int]] = defaultdict(list)  # best scores so far, from the segments of this task
        for group in groups_of(batches, ["block", "segment"]):
            best, lists, pairs, wanted = {}, {}, {}, defaultdict(dict)
            for term, most, docs, impacts, joint, users in zip(*(group[c] for c in ("term", "best", "docs", "impacts", "pairs", "users"))):
                if term:
                    best[term], lists[term] = most, (np.frombuffer(docs, np.int32), np.frombuffer(impacts, np.int64))
                    pairs[term] = {pair["other"]: pair["best"] for pair in joint}
                    for user in users:
                        wanted[user["query"]][term] = user["repeats"]
                else:
                    ids = np.frombuffer(docs, np.int64)
            for query, repeats in wanted.items():
                own = {(a, b): pairs[a][b] for a in repeats for b in pairs[a].keys() & repeats.keys()}
                known = reached[query]
                least = known[-1] if len(known) == top else 0
                chosen, scores = best_documents(bounded_units(repeats, best, own), lists, repeats, ids, top, least)
                reached[query] = sorted(known + scores.tolist(), reverse=True)[:top]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(chosen), query)), pa.array(ids[chosen]), pa.array(scores)], ["query", "doc_id", "score"])

    found = (impacts.join(asked, "term").select("block", "segment", "term", "best", "docs", "impacts", "pairs", "users")
             .repartition("block", "segment").sortWithinPartitions("block", "segment")
             .mapInArrow(run, "query long, doc_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = staged(found.withColumn("rank", rank).where(F.col("rank") <= top), "ranked")
    return ranked.join(items.select(F.col(ROW).alias("query"), "item_id"), "query").select("item_id", "rank", "doc_id", "score")
