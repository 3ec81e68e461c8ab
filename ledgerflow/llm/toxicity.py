"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

The vocabulary has the terms (words, and beginnings of longer words) whose presence goes with the
label by a chi-squared test over the examples. Terms' document frequencies are counted over all
documents. A text is compared with the examples by an inverted index whose postings are cut in
blocks of examples: each block's largest weight of every term bounds the cosine of all its
examples, so only blocks that can still hold one of the nearest are scored, and the result is
exact. The neighbours vote by their similarity, and with the last of them all examples that are as
similar, so the order of the examples decides nothing. A text without any term of the vocabulary is
compared with the examples by all its words instead, and its neighbours vote by squared similarity,
since a few words in common say little. A small weight for the share of toxic examples without any
term of the vocabulary keeps scores between 0 and 1 with little evidence, and is the score of texts
that share no word with an example, empty and null ones among them.

Only the text enters a score. Labels other than 0 and 1 (null among them) are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import keep
from ledgerflow.llm.word_neighbours import GROUP, WordNeighbours, WordPlaces
from ledgerflow.llm.words import ascii_words

# Labelled documents that a model is fitted on, picked by hash where there are more.
MAX_EXAMPLES = 20_000
MAX_TERMS = 4_096
# A term with no tie to the label passes this once in about ten million times.
MIN_CHI_SQUARED = 26.0
MIN_EXAMPLES_WITH_TERM = 3
PREFIX_BYTES = (3, 7)
# Words whose terms a Python worker remembers before it starts anew.
KNOWN_WORDS = 200_000
ROWS_OUT = 500
BLOCK = 32
NEIGHBOURS = 15
FIRST_BLOCKS = 8
PRIOR_WEIGHT = 0.1


def terms_of(word: bytes) -> list[bytes]:
    """A word, and its beginnings after a caret if it is longer than they are."""
    return [word] + [b"^" + word[:n] for n in PREFIX_BYTES if len(word) > n]


class Vocabulary(dict):
    """Each word's terms by their numbers in the vocabulary, found once and then remembered."""

    def __init__(self, terms: list[bytes]) -> None:
        super().__init__()
        self.numbers = {term: i for i, term in enumerate(terms)}

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        found = self[word] = tuple(self.numbers[t] for t in terms_of(word) if t in self.numbers)
        return found

    def count(self, text: str | None) -> Counter:
        """How often each term of the vocabulary occurs in a text."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        return Counter(chain.from_iterable(filter(None, map(self.__getitem__, ascii_words(text)))))


class Neighbours:
    """Examples in an inverted index with block maxima."""

    def __init__(self, vocabulary: list[bytes], idf: np.ndarray, examples: list[tuple[int, int, dict[int, int]]], words: WordNeighbours | None = None) -> None:
        """Examples are (id, label, count by number of term); ``words`` has them with all words."""
        self.words = words
        self.vocabulary = Vocabulary(vocabulary)
        self.idf = idf
        plain = [label for _, label, counts in examples if not counts]
        self.prior = (sum(plain) + 0.5) / (len(plain) + 5)
        # Equal examples are stored once, with how many there are and how many of them are toxic.
        alike: dict[tuple, list[tuple[int, int]]] = {}
        for i, label, counts in examples:
            if counts:
                alike.setdefault(tuple(sorted(counts.items())), []).append((i, label))
        # Examples with the same leading term stand together, which keeps the blocks' bounds tight.
        weighted = sorted(((self.weigh(dict(counts)), counts) for counts in alike), key=lambda e: (max(zip(e[0][1], e[0][0])), e[1]))
        members = [sorted(alike[counts]) for _, counts in weighted]
        self.ids = [group[0][0] for group in members]
        self.evidence = [[i for i, _ in group[:NEIGHBOURS]] for group in members]
        self.sizes = [len(group) for group in members]
        self.toxic = [sum(label for _, label in group) for group in members]
        self.blocks = -(-len(weighted) // BLOCK)
        terms = np.concatenate([np.zeros(0, np.int64), *(w[0] for w, _ in weighted)])
        weights = np.concatenate([np.zeros(0), *(w[1] for w, _ in weighted)])
        owners = np.repeat(np.arange(len(weighted)), [len(w[0]) for w, _ in weighted])
        order = np.lexsort((owners, terms))
        self.owners, self.weights = owners[order], weights[order]
        place = terms[order] * self.blocks + self.owners // BLOCK
        self.starts = np.searchsorted(place, np.arange(len(vocabulary) * self.blocks + 1)).astype(np.int32)
        self.largest = np.zeros(len(vocabulary) * self.blocks)
        np.maximum.at(self.largest, place, self.weights)
        self.largest = self.largest.reshape(len(vocabulary), self.blocks)
        self.known: dict[tuple, tuple[float, list[int]]] = {}

    def weigh(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Terms' numbers and their TF-IDF weights, of length 1 together."""
        terms = np.array(sorted(counts), dtype=np.int64)
        weights = np.array([1 + math.log(counts[t]) for t in terms.tolist()]) * self.idf[terms]
        return terms, weights / math.sqrt(float(weights @ weights))

    def _rank(self, terms: np.ndarray, weights: np.ndarray, first: int, last: int, k: int, ties: bool, best: list[tuple[float, int]]) -> list[tuple[float, int]]:
        """The ``k`` best of ``best`` and the examples in a range of blocks, and those that tie with the last."""
        lows, highs = self.starts[terms * self.blocks + first], self.starts[terms * self.blocks + last]
        lengths = highs - lows
        places = np.repeat(lows - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        scores = np.bincount(self.owners[places] - first * BLOCK, self.weights[places] * np.repeat(weights, lengths), minlength=k)
        scores = scores.round(12)
        lowest = max(np.partition(scores, -k)[-k], 1e-12)
        found = [(-float(scores[i]), first * BLOCK + i) for i in np.flatnonzero(scores >= lowest).tolist()]
        best = sorted(best + found)
        return [e for e in best if e[0] <= best[k - 1][0]] if ties and len(best) > k else best[:k]

    def nearest(self, counts: dict[int, int], k: int = NEIGHBOURS, ties: bool = False) -> list[tuple[float, int]]:
        """The ``k`` most similar examples as (cosine, number); of equals, the first ones or all."""
        terms, weights = self.weigh(counts)
        bounds = weights @ self.largest[terms]
        best: list[tuple[float, int]] = []
        order = np.argsort(-bounds, kind="stable")
        for step, block in enumerate(order.tolist()):
            if bounds[block] <= 0 or len(best) >= k and bounds[block] < -best[-1][0] - 1e-9:
                break
            if step == FIRST_BLOCKS:
                # Many alike examples: one pass over the terms' whole lists costs less than blocks.
                best = self._rank(terms, weights, 0, self.blocks, k, ties, [])
                break
            best = self._rank(terms, weights, block, block + 1, k, ties, best)
        return [(-score, number) for score, number in best]

    def score(self, texts: Iterable[str | None]) -> list[tuple[float, list[int]]]:
        """Each text's toxicity from 0 to 1, and the ids of its nearest examples."""
        found: list[tuple[float, list[int]]] = []
        waiting: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def compare_words() -> None:
            for place, (similarities, examples) in zip(waiting, self.words.nearest(list(waiting.values()), NEIGHBOURS), strict=True):
                weights = similarities**2
                votes = PRIOR_WEIGHT**2 * self.prior + float(weights @ self.words.labels[examples])
                found[place] = votes / (PRIOR_WEIGHT**2 + float(weights.sum())), self.words.ids[examples[:NEIGHBOURS]].tolist()
            waiting.clear()

        for text in texts:
            counts = self.vocabulary.count(text)
            found.append(self._score_terms(counts) if counts else (self.prior, []))
            if text and not counts and self.words is not None:
                waiting[len(found) - 1] = self.words.weigh(text)
                if len(waiting) == GROUP:
                    compare_words()
        if waiting:
            compare_words()
        return found

    def _score_terms(self, counts: Counter) -> tuple[float, list[int]]:
        key = tuple(sorted(counts.items()))
        if key not in self.known:
            if len(self.known) > 50_000:
                self.known.clear()
            voters, votes, weight, heard = [], PRIOR_WEIGHT * self.prior, PRIOR_WEIGHT, 0
            for similarity, i in self.nearest(counts, ties=True):
                if heard >= NEIGHBOURS and similarity < last:
                    break
                votes += similarity * self.toxic[i]
                weight += similarity * self.sizes[i]
                heard, last = heard + self.sizes[i], similarity
                voters += self.evidence[i]
            self.known[key] = float(min(1.0, max(0.0, votes / weight))), voters[:NEIGHBOURS]
        return self.known[key]


def _pick_vocabulary(examples: DataFrame, toxic: int, clean: int) -> list[bytes]:
    """The terms that tell toxic from clean examples best, by chi-squared."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[Counter, Counter] = (Counter(), Counter())
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text"), strict=True):
                found[label].update(set(chain.from_iterable(map(terms_of, set(ascii_words(text.as_py()))))))
            terms = list(found[0] | found[1])
            columns = [pa.array(terms, pa.binary())] + [pa.array([f[t] for t in terms], pa.int64()) for f in reversed(found)]
            yield pa.RecordBatch.from_arrays(columns, names=["term", "toxic", "clean"])

    counts = examples.mapInArrow(count, "term binary, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b"))
    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    total = toxic + clean
    difference = a * (clean - b) - b * (toxic - a)
    chi = F.lit(float(total)) * difference * difference / ((a + b) * (total - a - b + 0.5) * toxic * clean)
    usable = counts.withColumn("chi", chi).where((F.col("chi") >= MIN_CHI_SQUARED) & (a + b >= MIN_EXAMPLES_WITH_TERM))
    return [bytes(r["term"]) for r in usable.orderBy(F.desc("chi"), "term").limit(MAX_TERMS).collect()]


def _document_frequencies(docs: DataFrame, vocabulary: list[bytes], words: WordPlaces) -> tuple[np.ndarray, np.ndarray]:
    """In how many of all documents each term, and each word of the examples, occurs."""
    shared = docs.sparkSession.sparkContext.broadcast((Vocabulary(vocabulary), words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, known = shared.value
        found = np.zeros(len(terms.numbers) + len(known), np.int64)
        for batch in batches:
            for text in batch.column("text"):
                text = text.as_py()
                found[list(terms.count(text))] += 1
                places = known.find(set(ascii_words(text)))
                found[len(terms.numbers) + places[places >= 0]] += 1
        places = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int32)), pa.array(found[places])], names=["place", "n"])

    frequencies = np.zeros(len(vocabulary) + len(words))
    found = docs.select("text").mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    frequencies[found["place"].to_numpy()] = found["n"].to_numpy()
    return frequencies[: len(vocabulary)], frequencies[len(vocabulary) :]


def _example_words(examples: DataFrame) -> list[bytes]:
    """All words of the examples, in order."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = set(chain.from_iterable(ascii_words(t.as_py()) for t in batch.column("text")))
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary())], names=["word"])

    return sorted(examples.mapInArrow(split, "word binary").distinct().toArrow()["word"].to_pylist())


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_examples: int = MAX_EXAMPLES) -> Neighbours:
    """A model of the labelled documents; ``labels`` has ids and labels to learn from.

    Where there are more than ``max_examples`` labels, about that many are picked by a hash of
    the id, so the examples that the driver and every task hold are bounded.
    """
    usable = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    step = 1_000_000
    share = min(step, math.ceil(step * max_examples / max(1, usable.count())))
    picked = usable.where(F.pmod(F.xxhash64("id"), F.lit(step)) < share).dropDuplicates(["id"])
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    examples = keep(rows.join(F.broadcast(picked), "id"), "examples")
    sizes = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    vocabulary = _pick_vocabulary(examples, toxic, clean) if toxic and clean else []
    words = _example_words(examples)
    places = WordPlaces(words)
    idf, word_idf = (np.log((1 + rows.count()) / (1 + n)) + 1 for n in _document_frequencies(rows, vocabulary, places))
    shared = docs.sparkSession.sparkContext.broadcast((Vocabulary(vocabulary), places))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, known = shared.value
        for batch in batches:
            texts = [t.as_py() for t in batch.column("text")]
            all_words = [Counter(ascii_words(t)) for t in texts]
            found = [terms.count(t) for t in texts] + [dict(zip(known.find(n).tolist(), n.values(), strict=True)) for n in all_words]
            lists = [pa.array([list(part) for part in parts], pa.list_(pa.int32())) for half in (found[: len(texts)], found[len(texts) :]) for parts in (half, [f.values() for f in half])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *lists], names=["id", "label", "terms", "counts", "words", "word_counts"])

    vectors = examples.mapInArrow(count, "id long, label int, terms array<int>, counts array<int>, words array<int>, word_counts array<int>").toArrow().sort_by([("id", "ascending"), ("label", "ascending")])
    counts = [dict(zip(t, n, strict=True)) for t, n in zip(vectors["terms"].to_pylist(), vectors["counts"].to_pylist(), strict=True)]
    ids, labels = vectors["id"].to_numpy(), vectors["label"].to_numpy()
    lengths = pc.list_value_length(vectors["words"]).to_numpy()
    flat = [pc.list_flatten(vectors[c]).to_numpy() for c in ("words", "word_counts")]
    del vectors
    all_words = WordNeighbours(words, word_idf, ids, labels, np.repeat(np.arange(len(ids), dtype=np.int32), lengths), *flat)
    return Neighbours(vocabulary, idf, list(zip(ids.tolist(), labels.tolist(), counts, strict=True)), all_words)


def score(docs: DataFrame, model: Neighbours, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, score, neighbours`` (ids of up to 15 examples that voted)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.score(t.as_py() for t in batch.column("text"))
            columns = [batch.column("id"), pa.array([s for s, _ in found], pa.float64()), pa.array([n for _, n in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "score", "neighbours"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(judge, "id long, score double, neighbours array<long>")


def drop_toxic(docs: DataFrame, model: Neighbours, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs``, all columns, without those that score ``threshold`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            kept = pa.array([s < threshold for s, _ in shared.value.score(t.as_py() for t in texts)], pa.bool_())
            # In small parts, so that neither side holds a second copy of all these documents.
            for start in range(0, len(kept), ROWS_OUT):
                yield batch.slice(start, ROWS_OUT).filter(kept.slice(start, ROWS_OUT))

    return docs.mapInArrow(clean, docs.schema)
