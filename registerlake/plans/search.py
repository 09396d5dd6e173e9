"""Full-text search over companies: an inverted index in the store, ranked by BM25."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from registerlake.sources.store import TableStore

#: Parts that the posting lists are dealt into by word; a search reads those of its words.
PARTS = 64
#: How fast repeated words stop counting, and how much long texts are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def normal_text(text: str) -> str:
    """Composed Unicode in lower case."""
    return unicodedata.normalize("NFC", text).lower()


@F.pandas_udf(StringType())
def normalized(texts: pd.Series) -> pd.Series:
    return texts.map(normal_text)


def _part(word):
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def index_companies(companies: DataFrame, store: TableStore) -> None:
    """Store the posting lists of company names, purposes and seats.

    ``search_postings`` has a row for each word of a company with its uses
    and the number of words in the company's text, in a folder for each part of
    the vocabulary and sorted by word. ``search_size`` has the number of
    companies and of all their words.
    """
    text = normalized(F.concat_ws(" ", "company_name", "company_purpose", "legal_seat"))
    said = companies.select("company_uid", "company_name", F.filter(
        F.split(text, r"[^\p{L}\p{Nd}]+"), lambda w: w != "").alias("words"))
    lists = (said.select("company_uid", "company_name", F.size("words").alias("length"), F.explode("words").alias("word"))
             .groupBy("word", "company_uid", "company_name", "length").agg(F.count("*").alias("uses"))
             .withColumn("part", _part("word")))
    store.write("search_postings", lists.repartition("part", F.pmod(F.xxhash64("company_uid"), F.lit(8))).sortWithinPartitions("part", "word"),
                partition_by=["part"])
    postings = store.read("search_postings")
    store.write("search_size", companies.agg(F.count("*").alias("companies")).select(
        "companies", postings.agg(F.sum("uses")).scalar().alias("words")))


def search_companies(store: TableStore, query: str) -> DataFrame:
    """(company_uid, company_name, matched_words, score) of companies with a word of ``query``, best first.

    Reads only the posting lists of the query's words. Rare words weigh more,
    repeated uses and long texts less (BM25). Case and composed or decomposed
    spelling do not matter, accents do.
    """
    words = sorted({w for w in re.split(r"[\W_]+", normal_text(query)) if w})
    spark = store.spark
    wanted = [r.part for r in spark.createDataFrame([(w,) for w in words], "word string").select(_part("word").alias("part")).collect()]
    size = store.read("search_size").first()
    found = store.read("search_postings").where(F.col("part").isin(wanted) & F.col("word").isin(words))
    holders = found.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (size.companies - F.col("n") + 0.5) / (F.col("n") + 0.5))
    mean = (size.words or 0) / max(1, size.companies) or 1.0
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean)
    score = rarity * (SATURATION + 1) * F.col("uses") / (F.col("uses") + held_back)
    # At most one row per word of the query.
    return (found.join(F.broadcast(holders), "word").groupBy("company_uid", "company_name")
            .agg(F.count("*").cast("int").alias("matched_words"), F.sum(score).alias("score")).orderBy(F.desc("score")))
