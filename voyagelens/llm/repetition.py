"""Find every periodic run of words in a text, and drop its repeats.

A run is a stretch of words that repeats itself with a smallest period and that no neighbouring word
extends.  Two positions start equal words as far as their longest common prefix (LCP) reaches.  Positions are
sorted by the words that follow them, and neighbours are then united from the largest LCP down, in
sets ordered by position.  Two positions that become neighbours in a set, no further apart than
their LCP, begin a run with their distance as its period.  This finds each run once, at its start.

Many texts are sorted together, with words numbered for each text on its own.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def common_prefixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the order of the words that follow, with a common prefix of ``least`` or more.

    Returns first positions, second positions and LCPs.  The last word must be unlike all others.
    """
    size = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    levels = [rank]  # equal numbers at level k: the next 2**k words are equal
    open_rows = np.arange(size)
    while True:
        counts = np.bincount(rank, minlength=size)
        open_rows = open_rows[counts[rank[open_rows]] > 1]
        if not len(open_rows):
            break
        # ranks are places in the order, so a group can be sorted again within its own places
        step = 1 << (len(levels) - 1)
        if step == 1:
            starts = np.cumsum(counts) - counts
            rank = starts[rank]
            levels[0] = rank
        follow = rank[np.minimum(open_rows + step, size - 1)]
        order = np.lexsort((follow, rank[open_rows]))
        rows, group, follow = open_rows[order], rank[open_rows][order], follow[order]
        new_group = np.r_[True, group[1:] != group[:-1]]
        new_pair = new_group | np.r_[True, follow[1:] != follow[:-1]]
        at = np.arange(len(rows))
        offset = np.maximum.accumulate(np.where(new_pair, at, 0)) - np.maximum.accumulate(np.where(new_group, at, 0))
        rank = rank.copy()
        rank[rows] = group + offset
        levels.append(rank)
    order = np.argsort(rank)
    first, second = order[:-1], order[1:]
    if least > 1:
        # most neighbours differ early on
        known = levels[min(least.bit_length() - 1, len(levels) - 1)]
        alike = known[first] == known[second]
        first, second = first[alike], second[alike]
    length = np.zeros(len(first), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = np.minimum(first + length, size - 1), np.minimum(second + length, size - 1)
        length += (levels[k][a] == levels[k][b]).astype(np.int64) << k
    alike = length >= least
    return first[alike], second[alike], length[alike]


def find_runs(words: np.ndarray, least_length: int = 12) -> np.ndarray:
    """Rows of start, length and period, by start and period, for runs of ``least_length`` words or more.

    A run holds its period at least twice.  ``words`` are numbers; the last one must be unlike all others.
    """
    none = np.empty((0, 3), dtype=np.int64)
    # the LCP at a run's start is its length less its period, so half of its length or more
    first, second, lengths = common_prefixes(words, max(1, (least_length + 1) // 2))
    by_length = np.argsort(-lengths, kind="stable")
    root: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    seeds = []

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = x = root.get(up, up)
        return x

    for a, b, length in zip(first[by_length].tolist(), second[by_length].tolist(), lengths[by_length].tolist()):
        a, b = find(a), find(b)
        large, small = members.pop(a, None) or [a], members.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        root[b] = a
        for x in small:
            large.insert(bisect_left(large, x), x)
        own = set(small) if len(small) > 1 else small
        for x in small:
            at = bisect_left(large, x)
            if at and x - large[at - 1] <= length and large[at - 1] not in own:
                seeds.append((large[at - 1], length, x - large[at - 1]))
            if at + 1 < len(large) and large[at + 1] - x <= length and large[at + 1] not in own:
                seeds.append((x, length, large[at + 1] - x))
        members[a] = large
    if not seeds:
        return none
    start, length, period = np.array(seeds, dtype=np.int64).T
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # sets with one LCP are united one after another, and only the nearest neighbour in the end counts
    nearest = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])]
    begins = (start == 0) | (words[start - 1] != words[start + period - 1])
    found = nearest & begins & (length + period >= least_length)
    runs = np.column_stack([start, length + period, period])[found]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _in_texts(texts: list[str | None], least_length: int) -> Iterator[tuple[np.ndarray, str]]:
    """Runs of each text, and the text without their repeats."""
    split = [_WORDS.findall(t) if t else [] for t in texts]
    sizes = np.array([len(w) + 1 for w in split])
    starts = np.cumsum(sizes) - sizes
    numbers = pd.factorize(np.array([w for words in split for w in [*words, None]], dtype=object))[0].astype(np.int64)
    # a word of one text is unlike all words of others, and so is the mark at each end
    numbers += 1 + np.repeat(np.arange(len(texts)), sizes) * (len(numbers) + 1)
    runs = find_runs(numbers, least_length)
    text_of = np.searchsorted(starts, runs[:, 0], side="right") - 1
    edges = np.searchsorted(text_of, np.arange(len(texts) + 1))
    for at, words in enumerate(split):
        own = runs[edges[at]:edges[at + 1]] - [starts[at], 0, 0]
        if len(own):
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        yield own, " ".join(words)


def repeated_runs(text: Column, least_length: int = 12, chars_at_once: int = 2_000_000) -> Column:
    """Struct of ``runs`` (start, length and period in words, by start and period) and ``collapsed``.

    Words are split at ASCII white space and numbered from 0.  ``collapsed`` joins by one space the words
    that lie in no run behind its first period.  Null and empty texts have no runs and collapse to ''.
    Each text is searched as a whole; short ones share a search of about ``chars_at_once`` characters.
    """
    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            ends = np.cumsum([len(t or "") + 1 for t in texts])
            rows: list[tuple] = []
            while len(rows) < len(texts):
                done = ends[len(rows) - 1] if rows else 0
                until = max(len(rows) + 1, int(np.searchsorted(ends, done + chars_at_once, side="right")))
                for runs, collapsed in _in_texts(texts[len(rows):until], least_length):
                    rows.append(([dict(zip(("start", "length", "period"), r)) for r in runs.tolist()], collapsed))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])
    return found(text)
