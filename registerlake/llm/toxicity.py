"""Toxicity by averaged subword embeddings under a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerlake.llm.words import Words, bounded_sample, held_out, word_totals

#: Hash buckets that words and character n-grams share.
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 8
#: Lengths of the character n-grams of a word, ends marked.
GRAMS = (3, 4, 5)
#: Toxic documents that the model is fitted on at most, and twice as many others.
TRAINING_DOCUMENTS = 1_500
#: Training documents that a bucket must occur in to count.
MIN_DOCUMENTS = 5
#: Times that training goes through its documents, however many there are.
PASSES = 28


def subwords(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of each distinct word itself and of its character n-grams."""
    parts = [(np.arange(len(words.keys)), words.keys), *(words.grams(n) for n in GRAMS)]
    word, hashes = (np.concatenate(column) for column in zip(*parts))
    return word, (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """``weights`` is each bucket's embedding seen through the softmax: how far
    it moves the log odds of label 1. ``bias`` is the log odds of an empty text."""

    weights: np.ndarray
    bias: float

    def word_weights(self, words: Words) -> np.ndarray:
        """Sum of the weights of each word's subwords, and their number."""
        word, buckets = subwords(words)
        size = len(words.keys)
        return np.stack([np.bincount(word, self.weights[buckets], size), np.bincount(word, minlength=size)], axis=1)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each text."""
        totals = word_totals(texts, self.word_weights, 2)
        odds = totals[:, 0] / np.maximum(totals[:, 1], 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's subwords, each with its share; no more than there are buckets."""
    words = Words([text.lower().encode("utf-8", "replace")])
    word, buckets = subwords(words)
    found = np.repeat(buckets, np.bincount(words.places, minlength=len(words.keys))[word])
    places, times = np.unique(found, return_counts=True)
    return places.astype(np.int32), (times / max(1, len(found))).astype(np.float32)


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: list[int], passes: int = PASSES, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax together, one document at a time.

    ``bags`` are documents as ``bag`` gives them. A document is the mean of the embeddings of all its subwords. Steps are
    scaled per bucket by the gradients seen so far, so rare words learn as
    fast as frequent ones. Without documents of both classes the model gives
    every text the share of label 1.
    """
    share = (sum(labels) + 0.5) / (len(labels) + 1)
    prior = float(np.log(share / (1 - share)))
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(BUCKETS), prior)
    documents = np.zeros(BUCKETS, dtype=np.int64)
    for places, _ in bags:
        documents[places] += 1
    common = documents >= MIN_DOCUMENTS
    row = np.cumsum(common) - 1  # training only touches the rows of common buckets
    bags = [(row[places[common[places]]], shares[common[places]]) for places, shares in bags]
    order = np.random.default_rng(seed)
    vectors = order.uniform(-0.1, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)[common]
    seen = np.full(len(vectors), 1e-8, dtype=np.float32)
    softmax = order.uniform(-0.5, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    for done in range(passes):
        rate = 0.6 * (1 - done / passes)
        for k in order.permutation(len(bags)):
            places, shares = bags[k]
            own = vectors.take(places, axis=0)
            mean = shares @ own
            logits = mean @ softmax + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[k]] -= 1
            back = softmax @ error
            gradients = seen.take(places) + shares * shares * (back @ back)
            seen[places] = gradients
            vectors[places] = own - np.outer(np.float32(rate) * shares / np.sqrt(gradients), back)
            softmax -= 0.1 * rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
    odds = softmax[:, 1] - softmax[:, 0]
    weights = np.zeros(BUCKETS)
    weights[common] = vectors @ odds
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on the text of labelled documents outside the held-out fold.

    ``labels`` has doc_id and toxic (0 or 1); null and conflicting labels are
    left out. Of each class about ``max_documents`` documents are used at most.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id")
             .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other")).where("toxic = other"))
    toxic = bounded_sample(known.where("toxic = 1"), "doc_id", max_documents)
    others = bounded_sample(known.where("toxic = 0"), "doc_id", 2 * max(MIN_DOCUMENTS, toxic.count()))
    chosen = toxic.unionAll(others).select("doc_id", "toxic")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags, labelled = [], []
        for batch in batches:
            bags += [bag(text.as_py()) for text in batch.column(1)]
            labelled += batch.column(2).to_pylist()
        model = fit(bags, labelled)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.bias])], ["weights", "bias"])

    # The sample is bounded, so one task holds it; only the weights come to the driver.
    rows = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").select("doc_id", "text", "toxic")
    model = rows.repartition(1).sortWithinPartitions("doc_id", "text").mapInArrow(run, "weights binary, bias double").first()
    return ToxicityModel(np.frombuffer(model.weights), model.bias) if model else fit([], [])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    ``score`` is the probability of label 1 for the whole text; ``predicted``
    is 1 from 0.5 on. Null texts and texts without words get the score of an
    empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        for batch in batches:
            scores = learned.scores(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        run, f"doc_id {kind}, held_out boolean, score double, predicted int")
