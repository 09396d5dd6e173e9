"""Runnable jobs ``job(spark, data_dir)`` with production settings over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerlake.llm.bpe import encode_and_decode
from registerlake.llm.filter_audit import audit_filters
from registerlake.llm.fingerprints import fingerprint_edits
from registerlake.llm.language import learn_languages, predict_languages
from registerlake.llm.mixing import plan_mix
from registerlake.llm.phrases import find_contamination
from registerlake.llm.search import search
from registerlake.llm.simhash import simhash_groups
from registerlake.llm.staging import staging_path
from registerlake.llm.token_files import read_token_files, write_token_files
from registerlake.llm.toxicity import learn_toxicity, score_toxicity
from registerlake.llm.url_filter import filter_urls
from registerlake.llm.vectors import near_vectors

#: Rules of the URL filter; the longest that fits decides.
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block"))
TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors(table(spark, data_dir, "embeddings"), 0.95)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed and blocked pages."""
    return filter_urls(table(spark, data_dir, "pages"), URL_RULES)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and summarize what a reader gets back."""
    path = staging_path(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), tokenizer_path(), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits or fewer."""
    return simhash_groups(table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of 150% of all words takes."""
    return plan_mix(table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, max_epochs=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = table(spark, data_dir, "documents")
    return score_toxicity(docs, learn_toxicity(docs, table(spark, data_dir, "labels")))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encode_and_decode(table(spark, data_dir, "documents"), tokenizer_path())


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return fingerprint_edits(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document."""
    docs = table(spark, data_dir, "documents")
    return predict_languages(docs, learn_languages(docs))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, by runs of ten words."""
    return find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
