"""Nearest labelled examples by the TF-IDF cosine of all words, for many texts at once.

Words that many examples have stand in a dense matrix, so their part of all cosines is one matrix
product for each group of texts. All other words have an inverted list each. Both parts together
are the whole cosine; nothing is left out for speed. Words that no example has are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection
from itertools import compress

import numpy as np
import xxhash

from ledgerflow.llm.words import ascii_words

COMMON_WORDS = 1_024
GROUP = 64
# Cosines that differ by less are equal: single-precision sums aren't more exact than this.
DIGITS = 5


class WordPlaces:
    """Places of words in a list, found by 64-bit hash.

    Long examples have very many words, and every Python worker holds them. A word takes 12 bytes
    here; in a dictionary it would take over 150.
    """

    def __init__(self, words: list[bytes]) -> None:
        hashes = self._hashes(words)
        self.places = np.argsort(hashes, kind="stable").astype(np.int32)
        self.hashes = hashes[self.places]

    def __len__(self) -> int:
        return len(self.places)

    @staticmethod
    def _hashes(words: Collection[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def find(self, words: Collection[bytes]) -> np.ndarray:
        """The place of each word, or -1 if it isn't in the list."""
        if not len(self):
            return np.full(len(words), -1, np.int32)
        hashes = self._hashes(words)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self) - 1)
        return np.where(self.hashes[at] == hashes, self.places[at], np.int32(-1))


class WordNeighbours:
    """Examples with the weights of all their words."""

    def __init__(self, words: list[bytes], idf: np.ndarray, ids: np.ndarray, labels: np.ndarray, owners: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """``ids`` and ``labels`` have one entry for each example. The last three have one for each
        word of an example: the example's place, the word's place in ``words``, and how often."""
        self.ids, self.labels = ids, labels
        # Long examples make these arrays large, so they are as narrow as their values allow.
        weights = (1 + np.log(counts)) * idf[terms]
        weights /= np.sqrt(np.bincount(owners, weights * weights, minlength=len(ids)))[owners]
        by_use = np.argsort(-np.bincount(terms, minlength=len(words)), kind="stable")
        place = np.empty(len(words), dtype=np.int32)
        place[by_use] = np.arange(len(words), dtype=np.int32)
        self.words, self.numbers = WordPlaces(words), place
        self.idf = idf[by_use]
        weights, terms = weights.astype(np.float32), place[terms]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=len(words)))])
        order = np.argsort(terms, kind="stable")
        del terms
        self.owners, self.weights = owners.astype(np.int32, copy=False)[order], weights[order]
        self._common: np.ndarray | None = None

    def common(self) -> np.ndarray:
        """Weights of the commonest words in all examples, made where they are first needed."""
        if self._common is None:
            ends = self.starts[: COMMON_WORDS + 1]
            self._common = np.zeros((len(ends) - 1, len(self.ids)), dtype=np.float32)
            for row, start, end in zip(self._common, ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                row[self.owners[start:end]] = self.weights[start:end]
            # The lists of these words aren't needed any more.
            self.owners, self.weights = self.owners[ends[-1] :].copy(), self.weights[ends[-1] :].copy()
            self.starts = self.starts - ends[-1]
        return self._common

    def weigh(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """A text's words by number, and their weights, of length 1 together."""
        counts = Counter(ascii_words(text))
        places = self.words.find(counts)
        terms = self.numbers[places[places >= 0]].astype(np.int64)
        weights = np.array([1 + math.log(n) for n in compress(counts.values(), places >= 0)]) * self.idf[terms]
        return terms, weights / math.sqrt(float(weights @ weights) or 1.0)

    def cosines(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The cosine of each weighed text (rows) with each example (columns)."""
        common = self.common()
        asked = np.zeros((len(texts), len(common)), dtype=np.float32)
        for row, (terms, weights) in zip(asked, texts, strict=True):
            row[terms[terms < len(common)]] = weights[terms < len(common)]
        found = asked @ common
        for row, (terms, weights) in zip(found, texts, strict=True):
            rare = terms >= len(common)
            lows, lengths = self.starts[terms[rare]], self.starts[terms[rare] + 1] - self.starts[terms[rare]]
            places = np.repeat(lows - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            row += np.bincount(self.owners[places], self.weights[places] * np.repeat(weights[rare], lengths), minlength=len(row))
        return found.round(DIGITS)

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each weighed text, the ``k`` most similar examples that share a word with it, and
        all that tie with the last: cosines in falling order, and places of the examples."""
        if not len(self.ids):
            return [(np.zeros(0), np.zeros(0, np.int64))] * len(texts)
        out = []
        for row in self.cosines(texts):
            lowest = np.partition(row, -k)[-k] if len(row) > k else 0
            places = np.flatnonzero((row >= lowest) & (row > 0))
            places = places[np.argsort(-row[places], kind="stable")]
            out.append((row[places].astype(np.float64), places))
        return out
