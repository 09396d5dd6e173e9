"""From raw documents to a tokenized training mix.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before kept. Null and empty texts, ties, repeated rows, empty tables and
further columns behave as the stage's operator documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerlake.llm.bpe import tokenized, with_digests
from registerlake.llm.jobs import tokenizer_path
from registerlake.llm.language import UNKNOWN, learn_languages
from registerlake.llm.mixing import mix_documents
from registerlake.llm.simhash import simhash_groups
from registerlake.llm.staging import ROW, numbered, staged
from registerlake.llm.toxicity import learn_toxicity


def _where_text(docs: DataFrame, passes: Callable[[list[str | None]], np.ndarray]) -> DataFrame:
    """The rows whose own text passes, whatever their doc_id."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(batch.column(place).to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language; those without any letter go."""
    model = spark.sparkContext.broadcast(learn_languages(docs))
    return _where_text(docs, lambda texts: np.array([name != UNKNOWN for name in model.value.predict(texts)[0]], dtype=bool))


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = spark.sparkContext.broadcast(learn_toxicity(docs, labels))
    return _where_text(docs, lambda texts: model.value.scores(texts) < 0.5)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest doc_id.

    Rows without doc_id come last; of rows that share one, a single row stays.
    """
    rows = numbered(docs)
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW)
    groups = simhash_groups(rows.select(place.alias("doc_id"), "text"), shingle_words=3, max_distance=2)
    return rows.join(groups.where("kept").select(f"doc_id.{ROW}"), ROW, "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources meet their target weights."""
    return mix_documents(docs, weights=(5, 2, 1), share=1.5, max_epochs=2)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every document, the text they decode to, and digests of both."""
    return with_digests(tokenized(docs, tokenizer_path()))


STAGES = [
    ("language_id", identify_languages),
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each result before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
