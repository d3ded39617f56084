"""Toxicity scores from the nearest labelled examples.

Texts become TF-IDF vectors over all their words.  Words that are surely more frequent in toxic or in
clean examples than chance explains weigh more, as rare names would else outweigh every insult.  All
examples, toxic and clean, lie in an inverted index that keeps each frequent word's largest weight for
every block of examples.  A search reads the postings of rare words first, and frequent words only in
blocks that can still beat the examples found, so its neighbours are exact.  Neighbours vote
with their cosine; the vote becomes a probability by a table measured on the examples themselves, each
without its own vote.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyagelens.llm import memory, sampling
from voyagelens.runtime import stage

CHANCE = 10.83  # a word's log-likelihood ratio stays below this in 99.9 % of cases without a real difference
TEXTS_AT_ONCE = 64
ONE_CORE = 1 << 18  # larger matrix products start threads, which wait busily on cores that other tasks need
_WORDS = re.compile(r"\w+")


def count_words(text: str | None) -> Counter[str]:
    return Counter(_WORDS.findall((text or "").lower()))


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` on one core."""
    out, step = np.zeros((len(a), b.shape[1])), max(1, ONE_CORE // max(b.size, 1))
    for i in range(0, len(a), step):
        np.matmul(a[i:i + step], b, out=out[i:i + step])
    return out


def _hashes(words: Iterable[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def _numbers(vocabulary: np.ndarray, words: Iterable[str]) -> np.ndarray:
    """Place of each word's hash among the sorted hashes of known words; -1 for other words."""
    hashes = _hashes(words)
    if not len(vocabulary):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, -1)


class Postings:
    """Weights of words in rows, by word for rare words and by block of rows for frequent ones.

    A frequent word is in at least one of ``frequent`` rows.  Each block keeps the largest weight of every
    frequent word in its rows.
    """

    def __init__(self, terms: np.ndarray, rows: np.ndarray, weights: np.ndarray, n_terms: int, block: int = 256, frequent: int = 12):
        self.n_rows, self.block = int(rows.max(initial=-1)) + 1, block
        found = np.bincount(terms, minlength=n_terms)
        common = found * frequent >= max(self.n_rows, 1)
        self._column = np.where(common, np.cumsum(common) - 1, -1).astype(np.int32)
        blocks = -(-self.n_rows // block)
        # four bytes a number, as every worker gets a copy
        self._frequent = np.zeros((blocks * block, int(common.sum())), dtype=np.float32)
        of_common = common[terms]
        self._frequent[rows[of_common], self._column[terms[of_common]]] = weights[of_common]
        self._frequent = self._frequent.reshape(blocks, block, int(common.sum()))
        self._most = self._frequent.max(axis=1).astype(float)
        terms, rows, weights = terms[~of_common], rows[~of_common], weights[~of_common]
        order = np.lexsort((rows, terms))
        self._begin = np.searchsorted(terms[order], np.arange(n_terms + 1)).astype(np.int32)
        self._rows, self._weights = rows[order].astype(np.int32), weights[order].astype(np.float32)

    def _rare(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sums of products over rare words, for all rows."""
        begin, end = self._begin[terms], self._begin[terms + 1]
        slices = [slice(a, b) for a, b in zip(begin.tolist(), end.tolist())]
        if not slices:
            return np.zeros(self._most.shape[0] * self.block)
        products = np.concatenate([self._weights[s] for s in slices]) * np.repeat(weights, end - begin)
        return np.bincount(np.concatenate([self._rows[s] for s in slices]), products, self._most.shape[0] * self.block)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], most: int, skip: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vector of terms and weights, the ``most`` rows with the largest sums of products above 0, and the sums.

        Ties go to the first row; ``skip`` names a row to leave out, or -1.  Rare words are read first.  They and the
        largest weights of frequent words bound what a row of each block can reach, and blocks below the
        ``most`` best rows found so far are never read for that vector.
        """
        frequent = np.zeros((len(vectors), self._most.shape[1]))
        sums = np.zeros((len(vectors), len(self._most), self.block))
        for i, (terms, weights) in enumerate(vectors):
            column = self._column[terms]
            frequent[i, column[column >= 0]] = weights[column >= 0]
            sums[i] = self._rare(terms[column < 0], weights[column < 0]).reshape(sums.shape[1:])
        bounds = sums.max(axis=2, initial=0) + _product(frequent, self._most.T)
        flat = sums.reshape(len(vectors), -1)
        skipped = [(i, row) for i, row in enumerate(skip) if row >= 0]

        def read(wanted: np.ndarray) -> np.ndarray:
            """Add frequent words in the wanted blocks; the least sum among the best ``most`` rows of each vector."""
            for at in np.flatnonzero(wanted.any(axis=0)).tolist():
                own = np.flatnonzero(wanted[:, at])
                sums[own, at] += _product(frequent[own], self._frequent[at].T.astype(float))
            for i, row in skipped:
                flat[i, row] = 0
            return np.partition(flat, -most, axis=1)[:, -most] if flat.shape[1] > most else np.zeros(len(flat))

        first = np.zeros(bounds.shape, dtype=bool)
        np.put_along_axis(first, np.argsort(-bounds, axis=1, kind="stable")[:, :1 + most // self.block], True, axis=1)
        least = read(first)
        least = read(~first & (bounds > 0) & (bounds >= least[:, None] - 1e-6))
        found = []
        for total, limit in zip(flat, least):
            rows = np.flatnonzero((total > 0) & (total >= limit - 1e-9))
            rows = rows[np.lexsort((rows, -np.round(total[rows], 9)))[:most]]
            found.append((rows, total[rows]))
        return found


@dataclass
class Examples:
    """Labelled examples with the weight of every word in them.

    Vocabulary and postings are sent to each worker once, and leave it when other work comes.
    """

    vocabulary: Broadcast[np.ndarray]
    weights: np.ndarray
    new_word: float
    keys: np.ndarray
    toxic: np.ndarray
    postings: Broadcast[Postings]
    neighbours: int = 15
    no_match: float = 0.0
    votes: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))
    chances: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))

    def _vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Known words of a text and their weights, as a part of a vector of length 1."""
        counts = count_words(text)
        terms = _numbers(self.vocabulary.value, counts)
        vector = 1 + np.log(np.fromiter(counts.values(), dtype=float, count=len(counts)))
        vector *= np.where(terms >= 0, self.weights[terms], self.new_word) if len(self.weights) else self.new_word
        known = terms >= 0
        return terms[known], vector[known] / max(np.linalg.norm(vector), 1e-300)

    def nearest(self, texts: list[str | None], skip: list[int] | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """Rows and cosines of the nearest examples with a word in common, for each text."""
        return self.postings.value.nearest([self._vector(t) for t in texts], self.neighbours, skip or [-1] * len(texts))

    def vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic neighbours weighted by cosine.

        Clean votes worth a fifth of the neighbours are always in, so that distant examples weigh little.
        """
        return float((cosines * self.toxic[rows]).sum() / (cosines.sum() + 0.2 * self.neighbours))

    def score(self, texts: list[str | None]) -> list[tuple[float, np.ndarray, np.ndarray]]:
        """For each text its chance to be toxic, and the keys and cosines of its nearest examples."""
        return [(float(np.interp(self.vote(rows, cosines), self.votes, self.chances)) if len(rows) else self.no_match,
                 self.keys[rows], cosines) for rows, cosines in self.nearest(texts)]

    def calibrate(self, votes: np.ndarray, toxic: np.ndarray) -> None:
        """Learn how often examples with a given vote are toxic, never falling with the vote."""
        edges = np.linspace(0, 1, 11)
        bins = np.clip(np.digitize(votes, edges) - 1, 0, 9)
        hits, total = np.bincount(bins, toxic, 10), np.bincount(bins, minlength=10)
        middle = (edges[:-1] + edges[1:]) / 2
        # a bin with few examples leans to its own middle
        self.votes, self.chances = middle, np.maximum.accumulate((hits + 2 * middle) / (total + 2))


def score(text: Column, examples: Examples) -> Column:
    """Struct of ``score`` (chance that the text is toxic), ``evidence`` and ``cosines``.

    ``evidence`` has the keys of the nearest labelled examples.  Null and empty texts, and texts
    without a known word, get the share of toxic examples among those without words.
    """
    @F.pandas_udf("score double, evidence array<long>, cosines array<double>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            found = [row for at in range(0, len(texts), TEXTS_AT_ONCE) for row in examples.score(texts[at:at + TEXTS_AT_ONCE])]
            yield pd.DataFrame(found, columns=["score", "evidence", "cosines"])
        memory.give_back()
    return scored(text)


def word_weights(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Weight of words found in ``toxic`` and ``clean`` of the examples.

    The inverse document frequency, times 1 plus the root of how far the log-likelihood ratio between the
    two kinds of examples exceeds ``CHANCE``.
    """
    total, found = n_toxic + n_clean, toxic + clean
    ratio = np.zeros(len(found))
    for seen, share in ((toxic, n_toxic / max(total, 1)), (clean, n_clean / max(total, 1))):
        for part, whole in ((seen, found), (share * total - seen, total - found)):
            some = part > 1e-9
            ratio[some] += 2 * part[some] * np.log(part[some] / (whole[some] * share))
    return (np.log((1 + total) / (1 + found)) + 1) * (1 + np.sqrt(np.maximum(ratio - CHANCE, 0)))


def fit(examples: DataFrame, text: str, toxic: str, key: str, most_examples: int = 12_000) -> Examples:
    """Index about ``most_examples`` labelled texts, chosen by a hash of ``key``.

    ``toxic`` is 0 or 1; rows where it is null are left out.  Without examples every text scores 0.
    """
    sample = stage(sampling.about(examples.where(F.col(toxic).isNotNull()), most_examples, key)
                   .select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")),
                   "toxicity-examples")

    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return pd.Series([list(count_words(t)) for t in texts], dtype=object)

    words = (sample.select("toxic", F.explode(distinct_words("text")).alias("word")).groupBy("word")
             .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).orderBy("word").toArrow())
    context = examples.sparkSession.sparkContext
    hashes = _hashes(words["word"].to_pylist())
    by_hash = np.argsort(hashes, kind="stable")
    # a sorted array takes a tenth of a dictionary's memory in every worker
    vocabulary = context.broadcast(hashes[by_hash])

    @F.pandas_udf("ids array<int>, counts array<int>")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [count_words(t) for t in texts]
            yield pd.DataFrame({"ids": [_numbers(vocabulary.value, f) for f in found], "counts": [list(f.values()) for f in found]})

    found = sample.select("key", "toxic", counted("text").alias("words")).select("key", "toxic", "words.*").toArrow()
    keys, labels = found["key"].to_numpy(), found["toxic"].to_numpy().astype(float)
    ids, counts = (found[c].combine_chunks().flatten().to_numpy() for c in ("ids", "counts"))
    sizes = np.array([len(x) for x in found["ids"]], dtype=np.int64)
    seen = [words[c].to_numpy()[by_hash].astype(float) for c in ("toxic", "clean")]
    weights = word_weights(*seen, int(labels.sum()), int((1 - labels).sum()))
    # examples with the same most frequent word share blocks, mostly those of one language, so that block bounds are tight
    frequent = np.full(len(keys), -1)
    row = np.repeat(np.arange(len(keys)), sizes)
    by_frequency = np.argsort(np.argsort(seen[0] + seen[1], kind="stable"), kind="stable")
    np.maximum.at(frequent, row, by_frequency[ids])
    order = np.lexsort((keys, labels, frequent))
    place = np.argsort(order)
    values = (1 + np.log(counts)) * weights[ids]
    values /= np.sqrt(np.bincount(row, values ** 2, len(keys)))[row]
    index = Examples(vocabulary, weights, float(np.log(1 + len(keys)) + 1), keys[order], labels[order],
                     context.broadcast(Postings(ids, place[row], values, len(weights))))
    index.no_match = float(labels[sizes == 0].sum() / ((sizes == 0).sum() + 1))
    own_row = {k: i for i, k in enumerate(index.keys.tolist())}

    @F.pandas_udf("double")
    def vote_of_others(texts: pd.Series, own: pd.Series) -> pd.Series:
        rows = [own_row[k] for k in own]
        texts = texts.tolist()
        return pd.Series([index.vote(*found) for at in range(0, len(texts), TEXTS_AT_ONCE)
                          for found in index.nearest(texts[at:at + TEXTS_AT_ONCE], rows[at:at + TEXTS_AT_ONCE])], dtype=float)

    if len(ids):
        votes = sample.select("toxic", vote_of_others("text", "key").alias("vote")).toArrow()
        index.calibrate(votes["vote"].to_numpy(), votes["toxic"].to_numpy())
    return index
