"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over the letters of single words.  Its
probabilities lie in sorted arrays of n-gram hashes, so a batch of new words is scored with binary
searches.  A text gets the language with the lowest cross-entropy per letter.  A text that even
this language explains much worse than its training texts is rejected.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyagelens.llm import memory, sampling
from voyagelens.runtime import stage

START, END = "\x02", "\x03"
_LETTERS = re.compile(r"[^\W\d_]+")
_UNKNOWN = 1 / 5000  # probability of a letter that no model has seen


def _gram_hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` characters that end at each position (from position order - 1)."""
    mixed = np.full(len(codes) - order + 1, order, dtype=np.uint64)
    for i in range(order):
        mixed = (mixed ^ codes[i:len(codes) - order + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)


class HashTable:
    """Rows of numbers by hash, in a sorted array; unknown hashes get the row ``default``.

    Hashes spread evenly, so their first bits lead to within a few entries of their place.
    """

    def __init__(self, grams: dict[str, np.ndarray], default: np.ndarray):
        keys = np.array([_gram_hashes(_codes(g), len(g))[0] for g in grams], dtype=np.uint64)
        order = np.argsort(keys)
        # the last entry ends every search and has the default row
        self._keys = np.append(keys[order], np.uint64(2 ** 64 - 1))
        self._rows = np.vstack([np.array(list(grams.values())).reshape(len(grams), len(default))[order], default])
        bits = len(keys).bit_length() + 1
        self._shift = np.uint64(64 - bits)
        self._starts = np.searchsorted(self._keys, np.arange(1 << bits, dtype=np.uint64) << self._shift)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        at = self._starts[hashes >> self._shift]
        behind = np.flatnonzero(self._keys[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self._keys[at[behind]] < hashes[behind]]
        return self._rows[np.where(self._keys[at] == hashes, at, -1)]


class LanguageModels:
    """Models of all languages, fitted from counts of ``order``-grams of padded words."""

    def __init__(self, counts: dict[str, dict[str, int]], order: int):
        self.languages, self.order = sorted(counts), order
        self.limits = np.full(len(counts), np.inf)
        found: list[dict[str, np.ndarray]] = [defaultdict(lambda: np.zeros(len(counts))) for _ in range(order)]
        backoff: list[dict[str, np.ndarray]] = [defaultdict(lambda: np.ones(len(counts))) for _ in range(order)]
        for at, language in enumerate(self.languages):
            grams = Counter(counts[language])
            for size in range(order, 0, -1):
                once, twice = (sum(n == k for n in grams.values()) for k in (1, 2))
                discount = once / (once + 2 * twice) if once else 0.5
                total, kinds = Counter(), Counter()
                for gram, n in grams.items():
                    total[gram[:-1]] += n
                    kinds[gram[:-1]] += 1
                for gram, n in grams.items():
                    found[size - 1][gram][at] = max(n - discount, 0) / total[gram[:-1]]
                for context, n in total.items():
                    backoff[size - 1][context][at] = discount * kinds[context] / n
                # shorter n-grams count the different characters seen before them
                grams = Counter(gram[1:] for gram in grams)
        none, whole = np.zeros(len(counts)), np.ones(len(counts))
        self._first = backoff[0].get("", whole)
        # an n-gram's own share, and what it leaves to shorter n-grams as the context of the next letter
        self._tables = [HashTable({g: np.r_[own.get(g, none), left.get(g, whole)] for g in own.keys() | left.keys()},
                                  np.r_[none, whole]) for own, left in zip(found, [*backoff[1:], {}])]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """For each word, its negative log probability by language, then its number of letters."""
        pad = START * (self.order - 1)
        codes = _codes("".join(pad + w + END for w in words) + END)
        lengths = np.array([len(w) for w in words])
        ends = np.cumsum(lengths + self.order) - 1
        chance = np.full((len(codes), len(self.languages)), _UNKNOWN) * self._first
        left = None
        for size, table in enumerate(self._tables, 1):
            rows = table.find(_gram_hashes(codes, size))
            if left is not None:
                chance[size - 1:] *= left[:-1]
            chance[size - 1:] += rows[:, :len(self.languages)]
            left = rows[:, len(self.languages):]
        summed = np.vstack([np.zeros((1, len(self.languages))), np.cumsum(-np.log(chance), axis=0)])
        return np.column_stack([summed[ends + 1] - summed[ends - lengths], lengths + 1])


def _words(token: str) -> list[str]:
    """The runs of letters in a token; signs like ½ are none."""
    found = _LETTERS.findall(token.lower())
    return found if all(map(str.isalpha, found)) else "".join(c if c.isalpha() else " " for c in token.lower()).split()


class Scorer:
    """Cross-entropies of texts; remembers about ``limit`` tokens."""

    def __init__(self, models: LanguageModels, limit: int = 200_000):
        self._models = models
        self._known: dict[str, int] = {}
        self._rows = np.zeros((limit, len(models.languages) + 1))

    def _learn(self, tokens: list[str]) -> None:
        parts = [_words(t) for t in tokens]
        words = dict.fromkeys(w for p in parts for w in p)
        start = len(self._known)
        if start + len(tokens) > len(self._rows):
            # only the tokens of a single very long text can need more than the limit
            self._rows = np.zeros((start + len(tokens), self._rows.shape[1]))
        rows = self._rows[start:start + len(tokens)]
        rows[:] = 0
        if words:
            place = {w: i for i, w in enumerate(words)}
            np.add.at(rows, np.repeat(np.arange(len(tokens)), [len(p) for p in parts]),
                      self._models.word_scores(list(words))[[place[w] for p in parts for w in p]])
        self._known.update(zip(tokens, range(start, start + len(tokens))))

    def score(self, texts: list[str | None], chars_at_once: int = 500_000) -> np.ndarray:
        """One row a text: summed negative log probability by language, then the letters scored.

        About ``chars_at_once`` characters are split into words at a time.
        """
        out = np.zeros((len(texts), self._rows.shape[1]))
        start = 0
        while start < len(texts):
            counted, size = [], 0
            while start + len(counted) < len(texts) and size < chars_at_once:
                text = texts[start + len(counted)] or ""
                counted.append(Counter(text.split()))
                size += len(text)
            new = [t for t in dict.fromkeys(t for c in counted for t in c) if t not in self._known]
            if len(self._known) + len(new) > len(self._rows):
                self._known = {}
                new = list(dict.fromkeys(t for c in counted for t in c))
            if new:
                self._learn(new)
            for i, count in enumerate(counted, start):
                if count:
                    rows = self._rows[[self._known[t] for t in count]]
                    out[i] = np.fromiter(count.values(), dtype=float, count=len(count)) @ rows
            start += len(counted)
        return out


def _slack(letters: np.ndarray) -> np.ndarray:
    """Short texts vary more: what their cross-entropy may lie above the limit for long ones."""
    return 12 / np.sqrt(np.maximum(letters, 1))


def predict(text: Column, models: LanguageModels) -> Column:
    """Struct of ``language``, ``score`` (0 to 1) and ``rejected`` for each text.

    ``score`` weighs the best language against all others and against the rejection limit.  Null
    texts and texts without a letter give ``und``, 0 and rejected.  Equal scores go to the first
    language by name.
    """
    @F.pandas_udf("language string, score double, rejected boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(models)
        names = np.array([*models.languages, "und"], dtype=object)
        for texts in batches:
            sums = scorer.score(texts.tolist())
            letters = sums[:, -1]
            entropy = sums[:, :-1] / np.maximum(letters, 1)[:, None]
            best = entropy.argmin(axis=1) if len(models.languages) else np.zeros(len(texts), dtype=int)
            lowest = entropy[np.arange(len(texts)), best] if len(models.languages) else np.zeros(len(texts))
            limit = (models.limits[best] if len(models.languages) else 0) + _slack(letters)
            known = (letters > 0) & (len(models.languages) > 0)
            rivals = np.exp(-20 * (entropy - lowest[:, None])).sum(axis=1) + np.exp(np.minimum(20 * (lowest - limit), 500))
            yield pd.DataFrame({"language": names[np.where(known, best, -1)],
                                "score": np.where(known, 1 / np.maximum(rivals, 1), 0.0),
                                "rejected": ~known | (lowest > limit)})
        del scorer
        memory.give_back()
    return predicted(text)


def own_entropies(sample: DataFrame, models: LanguageModels) -> DataFrame:
    """Mean and deviation of the cross-entropy of each language's own texts of 20 letters or more.

    Languages without such a text are left out.  Nothing filters single texts by their entropy: Spark would
    score them once for the filter and once more for the result, with a second Python worker for each task.
    """
    @F.pandas_udf("double")
    def own_entropy(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        scorer = Scorer(models)
        at = {name: i for i, name in enumerate(models.languages)}
        for texts, languages in batches:
            sums = scorer.score(texts.tolist())
            own = sums[np.arange(len(sums)), [at.get(x, -1) for x in languages]]
            yield pd.Series(np.where(sums[:, -1] >= 20, own / np.maximum(sums[:, -1], 1), np.nan))
        del scorer
        memory.give_back()

    entropy = F.nanvl(own_entropy("text", "language"), F.lit(None).cast("double"))
    return (sample.select("language", entropy.alias("entropy")).groupBy("language")
            .agg(F.avg("entropy").alias("mean"), F.stddev_pop("entropy").alias("deviation")).where("mean is not null"))


def fit(rows: DataFrame, text: str, language: str, key: str, texts_per_language: int = 3000,
        order: int = 5) -> LanguageModels:
    """Models of every non-null value of ``language``.

    About ``texts_per_language`` whole texts of each language are used, chosen by a hash of ``key``;
    the driver receives only n-gram counts, whose number the alphabet bounds.  The rejection limit
    of a language lies six standard deviations above the mean cross-entropy of its texts.
    """
    known = rows.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    totals = {r[0]: r[1] for r in known.groupBy(language).count().collect()}
    if not totals:
        return LanguageModels({}, order)
    shares = F.create_map(*[F.lit(x) for name, total in totals.items() for x in (name, min(1.0, texts_per_language / total))])
    sample = stage(known.where(sampling.drawn(key, shares[F.col(language)]))
                   .select(F.col(text).alias("text"), F.col(language).alias("language")), "language-sample")
    words = (sample.select("language", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
             .where("word != ''").groupBy("language", "word").count())
    padded = F.concat(F.lit(START * (order - 1)), "word", F.lit(END))
    grams = (words.select("language", "count", padded.alias("word"), F.length("word").alias("letters"))
             .select("language", "count", "word", F.explode(F.sequence(F.lit(1), F.col("letters") + 1)).alias("at"))
             .groupBy("language", F.substring("word", F.col("at"), F.lit(order)).alias("gram"))
             .agg(F.sum("count").alias("n")))
    counts: dict[str, dict[str, int]] = {name: {} for name in totals}
    for name, part in grams.toPandas().groupby("language"):
        counts[name] = dict(zip(part["gram"], part["n"].tolist()))
    models = LanguageModels({name: c for name, c in counts.items() if c}, order)

    for name, mean, deviation in own_entropies(sample, models).collect():
        models.limits[models.languages.index(name)] = mean + 6 * deviation
    return models
