"""Token ids of a corpus in compact binary blocks.

A token set is a folder with three Parquet tables. ``vocabulary`` holds the
token id of each frequency rank. ``documents`` holds one row per document in
ascending doc_id order, in one folder for each range of documents (block):
``start`` (ids before it in its block), ``n_tokens``, and the ids in
byte-aligned variable-length coding. ``blocks`` holds the ids of each block, so
that a reader knows where a block begins. Each id is
replaced by its rank, which takes as many bytes as it needs (1 to 4, little
endian) in ``data``; the byte lengths stand apart in ``control``, four to a
byte, the first in the lowest bits. Frequent tokens so take one byte, and a
reader finds all lengths by table look-up without going through the data.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerlake.llm.bpe import TextEncoder, WordSplitter
from registerlake.llm.staging import discard, staged

#: Columns of the documents table; ``block`` names the folder.
STORED = "doc_id long, block int, start long, n_tokens long, control binary, data binary"
#: Byte lengths of the four values that each control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ranks."""
    ranks = np.ascontiguousarray(ranks, dtype="<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    padded[: len(ranks)] = extra
    control = padded.reshape(-1, 4) @ np.array([1, 4, 16, 64], dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks that ``pack`` wrote."""
    lengths = LENGTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    source = np.frombuffer(data + bytes(3), dtype=np.uint8)
    ranks = source[starts].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        if len(longer):
            ranks[longer] |= source[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


@lru_cache(1)
def library_encoder(config: str, kind: str) -> TextEncoder:
    """The tokenizers library behind a cache that lasts as long as the Python worker."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(config).model
    return TextEncoder(WordSplitter(json.loads(config)), lambda word: [token.id for token in model.tokenize(word)], kind=kind)


def id_kind(config: str) -> str:
    """Array type code of the shortest integers that hold all ids of a tokenizer."""
    known = json.loads(config)
    highest = max([*known["model"]["vocab"].values(), *(token["id"] for token in known["added_tokens"])])
    return "H" if highest < 1 << 16 else "I"


def encode_documents(docs: DataFrame, config: str, end_id: int, kind: str) -> DataFrame:
    """(doc_id, n_tokens, ids): whole texts encoded by the tokenizers library without
    special tokens, each followed by ``end_id``. Null texts hold only the end id.
    ``config`` is the text of a tokenizer file, ``kind`` the type code of an id."""
    source = docs.sparkSession.sparkContext.broadcast(config)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(source.value, kind)
        end = np.array([end_id], dtype=kind).tobytes()
        for batch in batches:
            ids = [encoder.encode(text.as_py()) + end for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(i) // len(end) for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def token_counts(encoded: DataFrame, kind: str) -> DataFrame:
    """(id, n): how often each token id occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_py(), dtype=kind), minlength=len(total))
                found[: len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])

    return encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2) -> None:
    """Encode every document of ``docs`` and write a token set to the new folder ``path``.

    Null texts count as empty; every document ends with ``end_id``. Repeated
    rows are written as often as they come; null doc_ids come first; an empty
    table gives an empty token set. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        config = file.read()
    kind = id_kind(config)
    encoded = staged(encode_documents(docs, config, end_id, kind), "tokens")
    # No more rows than the vocabulary has tokens.
    ids = [row.id for row in token_counts(encoded, kind).orderBy(F.desc("n"), "id").collect()]
    vocabulary = np.array(ids, dtype=np.int64)
    spark.createDataFrame([(r, i) for r, i in enumerate(ids)], "rank long, id long") \
        .coalesce(1).write.parquet(f"{path}/vocabulary")
    rank_of = np.zeros(max(ids, default=0) + 1, dtype="<u4")
    rank_of[vocabulary] = np.arange(len(ids))
    ranks = spark.sparkContext.broadcast(rank_of)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, start = ranks.value, 0
        for batch in batches:
            coded = [pack(rank[np.frombuffer(ids.as_py(), dtype=kind)]) for ids in batch.column("ids")]
            counts = batch.column("n_tokens").to_numpy()
            ends = start + np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("block"), pa.array(ends - counts), batch.column("n_tokens"),
                 pa.array([c for c, _ in coded], pa.binary()), pa.array([d for _, d in coded], pa.binary())],
                ["doc_id", "block", "start", "n_tokens", "control", "data"])
            start = int(ends[-1]) if len(ends) else start

    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .select("doc_id", F.spark_partition_id().alias("block"), "n_tokens", "ids").mapInArrow(run, STORED)
     .write.partitionBy("block").option("compression", "none").parquet(f"{path}/documents"))
    discard(encoded)
    (spark.read.schema(STORED).parquet(f"{path}/documents").groupBy("block").agg(F.sum("n_tokens").alias("n_tokens"))
     .coalesce(1).write.parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of a token set, the ids as little-endian
    unsigned 32-bit integers."""
    pairs = spark.read.schema("rank long, id long").parquet(f"{path}/vocabulary").collect()
    id_of = np.zeros(len(pairs), dtype="<u4")
    for rank, token in pairs:
        id_of[rank] = token
    ids = spark.sparkContext.broadcast(id_of)
    # One row per block: the ids in all blocks before it.
    blocks = spark.read.schema("block int, n_tokens long").parquet(f"{path}/blocks").orderBy("block").collect()
    before = dict(zip([b.block for b in blocks], np.cumsum([0] + [b.n_tokens for b in blocks]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [ids.value[unpack(control.as_py(), data.as_py(), count.as_py())].tobytes() for control, data, count
                     in zip(batch.column("control"), batch.column("data"), batch.column("n_tokens"))]
            offsets = np.array([before[b] for b in batch.column("block").to_pylist()], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(batch.column("start").to_numpy() + offsets), batch.column("n_tokens"),
                 pa.array(texts, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])

    stored = spark.read.schema(STORED).parquet(f"{path}/documents")
    return stored.select("doc_id", "block", "start", "n_tokens", "control", "data").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")
