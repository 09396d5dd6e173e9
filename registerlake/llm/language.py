"""Language identification by known words, backing off to character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registerlake.llm.words import Words, bounded_per_group, has_letter, held_out, word_totals

#: Result for texts without any letter.
UNKNOWN = "und"
#: Lengths of the character n-grams, longest first.
LENGTHS = (6, 5, 4, 3, 2)
#: Documents of each language that the counts come from at most.
TRAINING_DOCUMENTS = 5_000
#: Words, and n-grams of each length, that the model holds at most per language.
ENTRIES = 20_000


@dataclass
class LanguageModel:
    """Log frequencies per language: ``tables[0]`` of words, ``tables[n]`` of n-grams.

    A table is a sorted array of hashes and a row of log frequencies for each.
    """

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]

    def look_up(self, n: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known, and the log frequencies of those."""
        keys, logs = self.tables[n]
        place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        known = keys[place] == hashes
        return known, logs[place[known]]

    def word_scores(self, words: Words) -> np.ndarray:
        """Scores of each word, with a one at the end.

        A known word scores its log frequencies. Any other scores the mean over
        its known n-grams of the greatest length that has any, else zeros.
        """
        scores = np.zeros((len(words.keys), len(self.languages) + 1))
        scores[:, -1] = 1
        if not self.languages:
            return scores
        known, logs = self.look_up(0, words.keys)
        scores[known, :-1] = logs
        unseen = np.flatnonzero(~known)
        for n in LENGTHS:
            word, hashes = words.grams(n, unseen)
            known, logs = self.look_up(n, hashes)
            times = np.bincount(word[known], minlength=len(scores))
            for k in range(len(self.languages)):
                total = np.bincount(word[known], logs[:, k], minlength=len(scores))
                scores[times > 0, k] = total[times > 0] / times[times > 0]
            unseen = unseen[times[unseen] == 0]
        return scores

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language of each text and its probability."""
        totals = word_totals(texts, self.word_scores, len(self.languages) + 1)
        names, scores = [], []
        for text, (*odds, words) in zip(texts, totals):
            if words and odds and has_letter(text):
                weights = np.exp(np.array(odds) - max(odds))
                names.append(self.languages[int(np.argmax(weights))])
                scores.append(float(weights.max() / weights.sum()))
            else:
                names.append(UNKNOWN)
                scores.append(0.0)
        return names, scores


def learn_languages(docs: DataFrame, max_documents: int = TRAINING_DOCUMENTS, entries: int = ENTRIES) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of documents outside the held-out fold.

    Rows with a null text or language teach nothing. At most about
    ``max_documents`` documents of each language are counted, so a rare language
    is learnt however many others there are. The most frequent ``entries`` words
    and n-grams per language and length are kept.
    """
    labelled = docs.select("doc_id", "text", "lang").where(
        F.col("text").isNotNull() & F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = np.array(batch.column(0).to_pylist(), dtype=object), np.array(batch.column(1).to_pylist())
            for lang in np.unique(langs).tolist():
                def tally(words: Words, lang: str = lang) -> np.ndarray:
                    times = np.bincount(words.places, minlength=len(words.keys))
                    found.append((lang, 0, words.keys, times))
                    for n in LENGTHS:
                        word, hashes = words.grams(n)
                        keys, place = np.unique(hashes, return_inverse=True)
                        found.append((lang, n, keys, np.bincount(place, times[word]).astype(np.int64)))
                    return np.zeros((len(times), 0))

                found: list = []
                word_totals(texts[langs == lang].tolist(), tally, 0)
                for name, n, keys, times in found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(keys), pa.string()), pa.array(np.full(len(keys), n, np.int32)),
                         pa.array(keys.view(np.int64)), pa.array(times, pa.int64())], ["lang", "n", "gram", "times"])

    sample = bounded_per_group(labelled, "lang", ["doc_id", "text"], max_documents)
    counts = (sample.select("text", "lang").mapInArrow(count, "lang string, n int, gram long, times long")
              .groupBy("lang", "n", "gram").agg(F.sum("times").alias("times")))
    rank = F.row_number().over(Window.partitionBy("lang", "n").orderBy(F.desc("times"), "gram"))
    kept = counts.withColumn("rank", rank).where(F.col("rank") <= entries)
    return language_model(kept.select("lang", "n", "gram", "times").toArrow())


def language_model(counts: pa.Table) -> LanguageModel:
    """Smoothed log frequencies from rows of (lang, n, gram, times)."""
    names = counts["lang"].combine_chunks().dictionary_encode()
    found, tables = np.array(names.dictionary.to_pylist(), dtype=object), {}
    order = np.argsort(found)
    languages, lang = found[order].tolist(), np.argsort(order)[names.indices.to_numpy()] if len(found) else []
    lengths, grams, uses = (counts[c].to_numpy() for c in ("n", "gram", "times"))
    for n in np.unique(lengths):
        rows = lengths == n
        keys, place = np.unique(grams[rows].view(np.uint64), return_inverse=True)
        times = np.zeros((len(keys), len(languages)))
        times[place, lang[rows]] = uses[rows]
        logs = np.log((times + 0.5) / (times.sum(axis=0) + 0.5 * len(keys)))
        # Relative to the mean over languages, so that only differences count.
        tables[int(n)] = keys, logs - logs.mean(axis=1, keepdims=True)
    return LanguageModel(languages if len(tables) == len(LENGTHS) + 1 else [], tables)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``docs``.

    Scores whole texts by their words. A null text, a text without letters
    and every text under a model that learned nothing are ``und`` with score
    0; ties go to the language that sorts first. ``score`` is the
    probability of the predicted language, given the scores of all words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        for batch in batches:
            names, scores = learned.predict(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "held_out", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        run, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
