"""Align the tokens of two tokenizers: byte-level BPE and sentencepiece BPE.

Tokens of both cover the same bytes.  Wherever a token of each ends at the same byte, a group ends; tokens
whose bytes overlap are linked.  A text is encoded as if a space came first.

A part of a text gives a fragment: an open head up to its first common end, closed groups, and an open tail.
Joining two neighbouring fragments closes the group between them.  The order in which neighbours are joined
does not matter, so very long texts are encoded in parts by many tasks and joined as a tree.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, compress, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagelens.llm.bpe import Spellings, byte_characters
from voyagelens.runtime import stage

_EMPTY = np.empty(0, dtype=np.int64)
_OPEN = np.empty((0, 3), dtype=np.int64)
# Both tokenizers begin a new token at a single space between other characters.
_CUT = re.compile(r"(?<=\S) (?=\S)")
# Arrow's expressions know only ASCII white space by name.
_WHITE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_OTHER_SPACE = f"^$|^ | $|{_WHITE} | {_WHITE}"


@dataclass
class Tokens:
    """Ids and byte ends of the tokens of both tokenizers, in one text or in several laid end to end.

    ``edges`` holds the last byte of each text; a text without tokens ends where the one before it does.
    """

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray
    edges: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, cut where both tokenizers begin anew, and how many each text has."""
    words = pc.split_pattern(texts, " ")
    other = pc.indices_nonzero(pc.match_substring_regex(texts, _OTHER_SPACE)).to_numpy()
    if len(other):
        order = np.arange(len(texts))
        order[other] = len(texts) + np.arange(len(other))
        cut = pa.array([_CUT.split(t) if t else [] for t in texts.take(pa.array(other)).to_pylist()], words.type)
        words = pa.concat_arrays([words, cut]).take(pa.array(order))
    return words.flatten(), pc.list_value_length(words).fill_null(0).to_numpy().astype(np.int64)


class Words:
    """Token ids of numbered words, end to end."""

    def __init__(self, spellings: Spellings):
        self.spellings, self.ids, self.sizes = spellings, _EMPTY, _EMPTY

    def unchanged(self, ids: list[list[int]], texts: list[str]) -> np.ndarray:
        """Which texts their ids spell out, after a space."""
        flat, sizes = np.fromiter(chain.from_iterable(ids), np.int64), np.fromiter(map(len, ids), np.int64, len(ids))
        spelled, ends = self.spellings.join(flat), np.r_[0, np.cumsum(self.spellings.lengths[flat])][np.cumsum(sizes)]
        return np.array([spelled[end - size:end] == b" " + text.encode() for text, end, size in
                         zip(texts, ends.tolist(), np.diff(ends, prepend=0).tolist())], dtype=bool)

    def add(self, ids: list[list[int]], word_bytes: np.ndarray | None = None) -> None:
        """Add the words that have these ids, or those of ``word_bytes`` bytes each that the ids spell in a row."""
        flat = np.fromiter(chain.from_iterable(ids), np.int64)
        if word_bytes is None:
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        else:
            sizes = np.diff(np.searchsorted(np.cumsum(self.spellings.lengths[flat]), np.cumsum(word_bytes), side="right"), prepend=0)
        self.ids, self.sizes = np.r_[self.ids, flat], np.r_[self.sizes, sizes]

    def keep(self, numbers: np.ndarray) -> None:
        """Forget all other words; these are numbered anew."""
        self.ids, self.sizes = self.tokens(numbers)[0], self.sizes[numbers]

    def tokens(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in a row, and how many bytes each one spells."""
        sizes, starts = self.sizes[numbers], (np.cumsum(self.sizes) - self.sizes)[numbers]
        ids = self.ids[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
        return ids, self.spellings.lengths[ids]


class Tokenizers:
    """Both tokenizers; words already encoded are looked up, about ``most_words`` of them.

    When there are more, the half used most often stays.
    """

    def __init__(self, byte_file: str, piece_file: str, most_words: int = 300_000):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_file)
        self._a.encode_special_tokens = True  # their strings are ordinary text
        self._b = SentencePieceProcessor(model_file=piece_file)
        byte_of = {c: i for i, c in enumerate(byte_characters())}
        with open(byte_file, encoding="utf-8") as file:
            special = {t["id"]: t["content"].encode() for t in json.load(file)["added_tokens"]}
        vocabulary = {i: t for t, i in self._a.get_vocab().items()}
        self._bytes_a = Spellings([special[i] if i in special else bytes(byte_of[c] for c in vocabulary.get(i, ""))
                                   for i in range(max(vocabulary) + 1)])
        self._bytes_b = Spellings([bytes([int(self._b.id_to_piece(i)[3:5], 16)]) if self._b.is_byte(i)
                                   else self._b.id_to_piece(i).replace("▁", " ").encode() for i in range(self._b.get_piece_size())])
        self._limit = most_words
        self._known: dict[str, int] = {}
        self._same, self._uses = np.empty(0, dtype=bool), _EMPTY
        self._words_a, self._words_b = Words(self._bytes_a), Words(self._bytes_b)

    def _forget(self) -> None:
        kept = np.sort(np.argsort(-self._uses, kind="stable")[:self._limit // 2])
        words = list(self._known)
        self._known = {words[i]: number for number, i in enumerate(kept.tolist())}
        self._same, self._uses = self._same[kept], self._uses[kept] // 2
        self._words_a.keep(kept)
        self._words_b.keep(kept)

    def _learn(self, words: list[str], together: int = 50) -> None:
        """Encode new words, ``together`` in a line; words of a line that does not stay the same are encoded alone."""
        plain = [w for w in words if w == w.strip()] if together > 1 else words
        lines = [plain[i:i + together] for i in range(0, len(plain), together)]
        texts = [" ".join(line) for line in lines]
        ids_a = [e.ids for e in self._a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
        ids_b = self._b.encode(texts, num_threads=1)
        same = self._words_a.unchanged(ids_a, texts) & self._words_b.unchanged(ids_b, texts)
        if together > 1:
            added = list(chain.from_iterable(compress(lines, same)))
            word_bytes = np.fromiter((len(w.encode()) + 1 for w in added), np.int64, len(added))
            self._words_a.add(list(compress(ids_a, same)), word_bytes)
            self._words_b.add(list(compress(ids_b, same)), word_bytes)
            same = np.ones(len(added), dtype=bool)
        else:
            added = words
            self._words_a.add(ids_a)
            self._words_b.add(ids_b)
        self._known.update(zip(added, range(len(self._same), len(self._same) + len(added))))
        self._same, self._uses = np.r_[self._same, same], np.r_[self._uses, np.zeros(len(added), dtype=np.int64)]
        if len(added) < len(words):
            self._learn([w for w in words if w not in self._known], together=1)

    def _find(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self._known.get, words, repeat(-1)), np.int64, len(words))

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the distinct words, their places there for all words in a row, and how many words each text has.

        Null and empty texts and those that a tokenizer changes have none.
        """
        flat, sizes = split_words(texts)
        found = flat.dictionary_encode()
        words, order = found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy()
        numbers = self._find(words)
        if len(self._known) + np.count_nonzero(numbers < 0) > self._limit:
            self._forget()
            numbers = self._find(words)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            unknown = [words[i] for i in new.tolist()]
            self._learn(unknown)
            numbers[new] = self._find(unknown)
        self._uses[numbers] += 1
        same = self._same[numbers]
        if not same.all():
            text_of = np.repeat(np.arange(len(texts)), sizes)
            sizes[text_of[~same[order]]] = 0
            numbers, order = numbers[same], (np.cumsum(same) - 1)[order[sizes[text_of] > 0]]
        return numbers, order, sizes

    def _tokens(self, numbers: np.ndarray, until: np.ndarray, start: int = 0) -> Tokens:
        """Tokens of words in a row, in texts that reach up to the words ``until``."""
        (a, a_sizes), (b, b_sizes) = self._words_a.tokens(numbers), self._words_b.tokens(numbers)
        a_ends = start + np.cumsum(a_sizes)
        last = np.r_[0, np.cumsum(self._words_a.sizes[numbers])][until]
        return Tokens(a, a_ends, b, start + np.cumsum(b_sizes), np.r_[start, a_ends][last])

    def encode(self, texts: list[str | None], start: int = 0) -> tuple[Tokens, np.ndarray]:
        """Tokens of all texts, the first of which begins at byte ``start``, and which texts stay the same.

        Null and empty texts and those that a tokenizer changes have no tokens.
        """
        numbers, order, sizes = self._words(pa.array(texts, pa.string()))
        same = np.array([n > 0 or not t for t, n in zip(texts, sizes.tolist())], dtype=bool)
        return self._tokens(numbers[order], np.cumsum(sizes), start), same

    def encode_words(self, texts: pa.Array) -> tuple[Tokens, np.ndarray, np.ndarray]:
        """Tokens of the distinct words of all texts, each word as a text of its own.

        Also gives the places there of all words in a row, and how many words each text has.
        """
        numbers, order, sizes = self._words(texts)
        return self._tokens(numbers, np.arange(1, len(numbers) + 1)), order, sizes


@functools.lru_cache(maxsize=1)
def tokenizers(byte_file: str, piece_file: str) -> Tokenizers:
    """One pair of tokenizers per worker, so that its known words serve every batch."""
    return Tokenizers(byte_file, piece_file)


@functools.lru_cache(maxsize=1)
def _decimals(size: int) -> Spellings:
    return Spellings([b"%d," % i for i in range(size)])


@dataclass
class Groups:
    """Closed groups: ``text`` (``a1,a2|b1;a3|b2``), their number, and how often each id pair is linked."""

    text: bytes = b""
    count: int = 0
    pairs: np.ndarray = field(default_factory=lambda: _EMPTY)  # first id << 32 | second id
    links: np.ndarray = field(default_factory=lambda: _EMPTY)

    def __add__(self, other: Groups) -> Groups:
        if not (self.count and other.count):
            return self if self.count else other
        pairs, at = np.unique(np.r_[self.pairs, other.pairs], return_inverse=True)
        links = np.bincount(at, np.r_[self.links, other.links]).astype(np.int64)
        return Groups(self.text + b";" + other.text, self.count + other.count, pairs, links)


@dataclass
class GroupTable:
    """Groups of several texts laid end to end, each followed by a semicolon, and their linked id pairs.

    ``..._ends`` tell where those of each text end.
    """

    text: np.ndarray
    text_ends: np.ndarray
    counts: np.ndarray
    links: np.ndarray  # first id << 32 | second id
    link_ends: np.ndarray


def group(tokens: Tokens) -> GroupTable:
    """The groups of texts at whose beginning and end both tokenizers are at a common place."""
    a, a_ends, b, b_ends, edges = tokens.a, tokens.a_ends, tokens.b, tokens.b_ends, tokens.edges
    if not len(a):
        none = np.zeros(len(edges), dtype=np.int64)
        return GroupTable(_EMPTY.astype(np.uint8), none, none, _EMPTY, none)
    # the token of the other tokenizer that has each token's last byte
    in_b, in_a = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    closes_a, closes_b = b_ends[in_b] == a_ends, a_ends[in_a] == b_ends
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    place_a = np.arange(len(a)) + np.r_[0, np.cumsum(np.bincount(group_b))][group_a]
    place_b = np.arange(len(b)) + np.cumsum(np.bincount(group_a))[group_b]
    ids = np.empty(len(a) + len(b), dtype=np.int64)
    ids[place_a], ids[place_b] = a, b
    spelled = _decimals(1 << max(16, int(ids.max()).bit_length()))
    text, ends = np.frombuffer(spelled.join(ids), dtype=np.uint8).copy(), np.cumsum(spelled.lengths[ids])
    text[ends[place_a[closes_a]] - 1] = ord("|")
    text[ends[place_b[closes_b]] - 1] = ord(";")
    until_a, until_b = np.searchsorted(a_ends, edges, side="right"), np.searchsorted(b_ends, edges, side="right")
    counts = np.diff(np.r_[0, np.cumsum(closes_a)][until_a], prepend=0)
    # each stretch between two neighbouring ends is shared by one token of each
    inside = np.r_[0, np.cumsum(~closes_b)]
    links = np.empty(len(a) + inside[-1], dtype=np.int64)
    links[np.arange(len(a)) + inside[in_b]] = a << 32 | b[in_b]
    links[(in_a + inside[:-1])[~closes_b]] = (a[in_a] << 32 | b)[~closes_b]
    return GroupTable(text, np.r_[0, ends][until_a + until_b], counts, links, until_a + inside[until_b])


def groups(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> Groups:
    """The groups of tokens that begin at one common byte and end at another."""
    found = group(Tokens(a, a_ends, b, b_ends, a_ends[-1:]))
    return Groups(found.text[:-1].tobytes(), int(found.counts.sum()), *np.unique(found.links, return_counts=True))


@dataclass
class Fragment:
    """Part of a text.  Open tokens are rows of tokenizer (0 or 1), id and byte end.

    Without a common end inside, all tokens are in ``head`` and ``tail`` is None.
    """

    head: np.ndarray
    closed: Groups
    tail: np.ndarray | None

    def __add__(self, other: Fragment) -> Fragment:
        if self.tail is None:
            return Fragment(np.concatenate([self.head, other.head]), other.closed, other.tail)
        if other.tail is None:
            return Fragment(self.head, self.closed, np.concatenate([self.tail, other.head]))
        between = np.concatenate([self.tail, other.head])
        a, b = between[between[:, 0] == 0], between[between[:, 0] == 1]
        return Fragment(self.head, self.closed + groups(a[:, 1], a[:, 2], b[:, 1], b[:, 2]) + other.closed, other.tail)


# Where a text begins, both tokenizers are at a common place.
BEGIN = Fragment(_OPEN, Groups(), _OPEN)


def fragment(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> Fragment:
    """The fragment of the tokens that end within a range of bytes."""
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)

    def rows(low: int | None, high: int | None) -> np.ndarray:
        parts = [np.column_stack([np.full(len(ids), side), ids, ends])[slice(
            0 if low is None else np.searchsorted(ends, low, "right"), None if high is None else np.searchsorted(ends, high, "right"))]
            for side, (ids, ends) in enumerate(((a, a_ends), (b, b_ends)))]
        return np.concatenate(parts)

    if not len(common):
        return Fragment(rows(None, None), Groups(), None)
    first, last = common[[0, -1]]
    inner = [part[np.searchsorted(ends, first, "right"):np.searchsorted(ends, last, "right")]
             for ends, parts in ((a_ends, (a, a_ends)), (b_ends, (b, b_ends))) for part in parts]
    return Fragment(rows(None, first), groups(*inner), rows(last, None))


_GROUPS = "n_a long, n_b long, n_groups long, groups string, pairs array<long>, links array<long>"
_NAMES = [column.split()[0] for column in _GROUPS.split(", ")]


def _table(both: Tokenizers, texts: pa.Array) -> list[pa.Array]:
    """The columns of ``_GROUPS`` with one row per text, at most 2048 of them.

    Both tokenizers are at a common place between words, so the groups of a text are those of its words in a row.
    """
    tokens, words, sizes = both.encode_words(texts)
    found, ends = group(tokens), np.cumsum(sizes)

    def total(word_ends: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(np.diff(word_ends, prepend=0)[words])][ends], prepend=0)

    def offsets(ends: np.ndarray) -> pa.Array:
        return pa.array(np.r_[0, ends].astype(np.int32))

    def strings(ends: np.ndarray, data: pa.Buffer) -> pa.Array:
        return pa.StringArray.from_buffers(len(ends), offsets(ends).buffers()[1], data)

    n_a, n_b = (total(np.searchsorted(e, tokens.edges, side="right")) for e in (tokens.a_ends, tokens.b_ends))
    text = strings(np.cumsum(total(found.text_ends)), strings(found.text_ends, pa.py_buffer(found.text)).take(pa.array(words)).buffers()[2])
    links = pa.ListArray.from_arrays(offsets(found.link_ends), pa.array(found.links)).take(pa.array(words)).flatten().to_numpy()
    keys = np.sort(np.repeat(np.arange(len(texts)) << 52, total(found.link_ends)) | links)
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    pairs, linked = keys[first], np.diff(first, append=len(keys))
    pair_ends = offsets(np.searchsorted(pairs >> 52, np.arange(len(texts)), side="right"))
    return [*map(pa.array, (n_a, n_b, total(np.cumsum(found.counts)))), pc.ascii_rtrim(text, ";"),
            pa.ListArray.from_arrays(pair_ends, pa.array(pairs & (1 << 52) - 1)), pa.ListArray.from_arrays(pair_ends, pa.array(linked))]


def parts(text: str, chars: int) -> list[tuple[int, str]]:
    """Parts of about ``chars`` characters with their first byte, cut at spaces where both tokenizers begin anew.

    A text without such a space stays whole.
    """
    out, at, byte = [], 0, 0
    while True:
        cut = _CUT.search(text, at + chars)
        part = text[at:cut.start() if cut else None]
        out.append((byte, part))
        if not cut:
            return out
        at, byte = cut.end(), byte + len(part.encode()) + 1


def align(rows: DataFrame, key: str, text: str, byte_file: str, piece_file: str, part_chars: int = 50_000) -> DataFrame:
    """One row per input row: its key, token counts, groups as text, linked id pairs and their number of links.

    Columns: ``key``, ``n_a``, ``n_b``, ``n_groups``, ``groups``, ``pairs`` (first id << 32 | second id, ascending) and
    ``links``.  Null and empty texts, and texts that a tokenizer changes, have no tokens.  Repeated rows and
    null keys stay.  Texts of more than ``part_chars`` characters are dealt out in parts.
    """
    key_type = rows.schema[key].dataType.simpleString()
    given = rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
    long = F.coalesce(F.length("text") > part_chars, F.lit(False))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(byte_file, piece_file)
        for batch in batches:
            for first in range(0, len(batch), 500):
                some = batch.slice(first, 500)
                yield pa.RecordBatch.from_arrays([some.column(0), *_table(both, some.column(1))], names=["key", *_NAMES])

    short = given.where(~long).mapInArrow(aligned, f"key {key_type}, {_GROUPS}")
    return short.unionByName(_align_long(given.where(long), key_type, byte_file, piece_file, part_chars))


_FRAGMENT = ("row long, at long, same boolean, n_a long, n_b long, head array<long>, n_groups long, groups binary, "
             "pairs array<long>, links array<long>, tail array<long>")


def _fragment_row(row: int, at: int, same: bool, n_a: int, n_b: int, f: Fragment) -> tuple:
    return (row, at, same, n_a, n_b, f.head.ravel(), f.closed.count, f.closed.text, f.closed.pairs, f.closed.links,
            None if f.tail is None else f.tail.ravel())


def _align_long(given: DataFrame, key_type: str, byte_file: str, piece_file: str, part_chars: int, fan_in: int = 8) -> DataFrame:
    """Like :func:`align`, with each part of a text encoded on its own and fragments joined as a tree."""
    names = [c.split()[0] for c in _FRAGMENT.split(", ")]

    @F.pandas_udf("array<struct<start: long, text: string>>")
    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "text": p} for s, p in parts(t, part_chars)] for t in texts], dtype=object)

    # staged, so that rows keep their numbers when a task runs again
    pieces = stage(given.select(F.monotonically_increasing_id().alias("row"), "key", cut("text").alias("parts"))
                   .select("row", "key", F.posexplode("parts").alias("at", "part")).select("row", "key", "at", "part.*"), "text-parts")

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = tokenizers(byte_file, piece_file)
        for batch in batches:
            for row, at, start, text in batch[["row", "at", "start", "text"]].itertuples(index=False):
                t, same = both.encode([text], start)
                yield pd.DataFrame([_fragment_row(row, at, bool(same[0]), len(t.a), len(t.b), fragment(t.a, t.a_ends, t.b, t.b_ends))],
                                   columns=names)

    def joined(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("at")
        total = functools.reduce(Fragment.__add__, [
            Fragment(np.asarray(r.head, dtype=np.int64).reshape(-1, 3), Groups(r.groups, r.n_groups, np.asarray(r.pairs), np.asarray(r.links)),
                     None if r.tail is None else np.asarray(r.tail, dtype=np.int64).reshape(-1, 3)) for r in batch.itertuples()])
        return pd.DataFrame([_fragment_row(batch["row"].iloc[0], batch["at"].iloc[0] // fan_in, bool(batch["same"].all()),
                                           batch["n_a"].sum(), batch["n_b"].sum(), total)], columns=names)

    found = stage(pieces.drop("key").repartition("row", "at").mapInPandas(encoded, _FRAGMENT), "text-fragments")
    last = pieces.agg(F.max("at")).first()[0] or 0
    while last:
        found = stage(found.groupBy("row", F.floor(F.col("at") / fan_in)).applyInPandas(joined, _FRAGMENT), "text-fragments")
        last //= fan_in

    def finished(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                whole = BEGIN + Fragment(np.asarray(r.head, dtype=np.int64).reshape(-1, 3), Groups(
                    r.groups, r.n_groups, np.asarray(r.pairs), np.asarray(r.links)), _OPEN)
                n_a, n_b, found = (r.n_a, r.n_b, whole.closed) if r.same else (0, 0, Groups())
                yield pd.DataFrame([(r.key, n_a, n_b, found.count, found.text.decode(), found.pairs, found.links)], columns=["key", *_NAMES])

    keys = pieces.where("at = 0").select("row", "key")
    return found.join(keys, "row").mapInPandas(finished, f"key {key_type}, {_GROUPS}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many rows each id pair is linked, and whether no pair with the same first id has more: ``pair``, ``n``, ``best``."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("most"))
    return (counts.join(highest, F.shiftright("pair", 32) == F.col("a"))
            .select("pair", "n", (F.col("n") == F.col("most")).alias("best")))


def link_support(aligned: DataFrame, row: str, most_broadcast: int = 4_000_000) -> DataFrame:
    """Per row its links whose pair is the best of its first id, and the summed counts of its links.

    ``row`` is unique.  The table of pairs is sent to all tasks if it has at most ``most_broadcast`` rows,
    else joined by shuffling.  Rows without links are left out.
    """
    counts = stage(pair_counts(aligned), "token-pairs")
    if counts.count() <= most_broadcast:
        counts = F.broadcast(counts)
    each = aligned.select(row, F.explode(F.arrays_zip("pairs", "links")).alias("own")).select(row, F.col("own.pairs").alias("pair"), "own.links")
    return (each.join(counts, "pair").groupBy(row)
            .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("n")).alias("count_sum")))
