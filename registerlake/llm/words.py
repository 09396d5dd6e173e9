"""Fold assignment, bounded training samples and fast sums over the words of a text."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LATIN = re.compile("[A-Za-z]")


def has_letter(text: str) -> bool:
    """Whether a text holds a letter of any script; fractions, powers and circled digits are none."""
    return bool(_LATIN.search(text)) or any(map(str.isalpha, text))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` of the rows, or all if there are fewer, chosen by a hash of ``key``."""
    share = limit / max(1, rows.count())
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000))


def bounded_per_group(rows: DataFrame, group: str, keys: list[str], limit: int) -> DataFrame:
    """About ``limit`` rows of each group, or all if it has fewer, chosen by a hash of ``keys``."""
    shares = rows.groupBy(F.col(group).alias("_group")).agg((F.lit(float(limit)) / F.count("*")).alias("_share"))
    draw = F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)
    return (rows.join(F.broadcast(shares), F.col(group) == F.col("_group")).where(draw < F.col("_share"))
            .drop("_group", "_share"))


class Words:
    """The distinct words of some lower-cased texts, with hashes of them and their n-grams.

    Words are runs of a-z and bytes beyond ASCII. ``places`` names the word of
    each token and ``owner`` its text. All hashes come from one running sum, so
    no string is ever cut out.
    """

    def __init__(self, texts: list[bytes]) -> None:
        data = _FOLDED[np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)]
        self.powers, self.inverses = _powers(len(data))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * self.powers[: len(data)])])
        borders = np.flatnonzero(np.diff(data != 32)) + 1
        starts, ends = borders[::2], borders[1::2]
        #: Where each character begins; the further bytes of a character are 128 to 191.
        self.characters = np.append(np.flatnonzero((data < 128) | (data > 191)), len(data))
        self.owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts - 1, side="right")
        self.keys, first, self.places = np.unique(self.hashes(starts, ends), return_index=True, return_inverse=True)
        self.starts, self.ends = starts[first], ends[first]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.inverses[starts]
        return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)

    def grams(self, size: int, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(word, hash) of the n-grams of ``size`` characters, the ends of a word counting as a space.

        ``chosen`` are the words to look at, by default all.
        """
        chosen = np.arange(len(self.keys)) if chosen is None else chosen
        first = np.searchsorted(self.characters, self.starts[chosen] - 1)
        count = np.maximum(np.searchsorted(self.characters, self.ends[chosen]) + 2 - first - size, 0)
        word = np.repeat(np.arange(len(chosen)), count)
        at = first[word] + np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
        return chosen[word], self.hashes(self.characters[at], self.characters[at + size])


#: A-Z and everything else that is no letter in ASCII become spaces in lower-cased text.
_FOLDED = np.array([b if b >= 128 or chr(b).islower() else 32 for b in range(256)], dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
#: Bytes of text that are hashed together at least.
WINDOW = 1 << 21


@lru_cache(1)
def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, factor, dtype=np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers))
    return both[0], both[1]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, enough for ``size`` bytes."""
    step = WINDOW // 4
    return _powers_to((max(size, WINDOW) // step + 1) * step)


def word_totals(texts: list[str | None], score: Callable[[Words], np.ndarray], width: int) -> np.ndarray:
    """For each text the sum over its words of what ``score`` gives the distinct words.

    Works through the texts in windows of about ``WINDOW`` bytes. Longer texts
    are cut at spaces, so memory does not depend on the length of a text.
    """
    totals = np.zeros((len(texts), width))
    window: list[bytes] = []
    owners: list[int] = []

    def close() -> None:
        words = Words(window)
        vectors, owner = score(words), np.array(owners)[words.owner]
        for k in range(width):
            totals[:, k] += np.bincount(owner, vectors[words.places, k], minlength=len(texts))
        window.clear()
        owners.clear()

    size = 0
    for i, text in enumerate(texts):
        data = (text or "").lower().encode("utf-8", "replace")
        at = 0
        while at < len(data):
            end = data.find(b" ", at + WINDOW)
            end = len(data) if end < 0 else end
            window.append(data[at:end])
            owners.append(i)
            size += end - at
            at = end
            if size >= WINDOW:
                close()
                size = 0
    if window:
        close()
    return totals
