"""Hashes of word runs, computed for many texts at once."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

_SLICE = 1 << 18
_STEP = 0x9E3779B97F4A7C15
_BREAKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    up = np.full(size, _STEP, dtype=np.uint64)
    down = np.full(size, pow(_STEP, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words of each text."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    up, down = _powers(1 << (len(data) - 1).bit_length())
    blank = _BREAKS[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])
    words = _mix((sums[ends - 1] - sums[starts - 1]) * down[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return words, np.diff(np.searchsorted(starts, text_ends, side="right"), prepend=0)


def shingle_hashes(texts: list[str | None], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of the texts in order: the hashes of all runs of ``size`` words, and how many each text has.

    Words end at ASCII white space.  A text with fewer words is one run; one without words has none.
    Memory follows the slice, which is about 256 KB or the longest text.
    """
    part, length = [], 0
    for text in texts:
        part.append((text or "").encode("utf-8", "surrogatepass"))
        length += len(part[-1])
        if length >= _SLICE:
            yield _shingles(part, size)
            part, length = [], 0
    if part:
        yield _shingles(part, size)


def _shingles(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    words, counts = _word_hashes(texts)
    short = (counts > 0) & (counts < size)
    if short.any():  # fill up short texts with a word that no text has
        missing = np.where(short, size - counts, 0)
        words = np.insert(words, np.repeat(np.cumsum(counts), missing), 0)
        counts = counts + missing
    if not len(words):
        return words, counts
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        runs = (runs ^ words[i:i + len(runs)]) * np.uint64(_STEP)
        runs ^= runs >> np.uint64(32)
    last = np.cumsum(counts)
    within = np.ones(len(words), dtype=bool)
    for i in range(1, size):  # runs that would reach into the next text
        within[(last - i)[counts > 0]] = False
    return runs[within[:len(runs)]], np.maximum(counts - size + 1, 0)
