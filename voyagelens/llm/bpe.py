"""Byte-level BPE: encode texts to token ids with character offsets, and decode ids to bytes.

The vocabulary comes from a rank file (one ``base64-token rank`` pair per line).  Encoding runs the
``tokenizers`` library over Arrow batches.  A text is first cut at single spaces, where the split
pattern always starts a new token, so that each distinct chunk is encoded once per worker and then
looked up.  Decoding joins the bytes of each id; a character split over several tokens is whole
again in the joined bytes.

Null texts encode like empty ones: no ids.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voyagelens.llm import memory

# Pieces that are merged separately: contractions, words, numbers, other marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space inside a longer run of white space belongs to that run, so no chunk may start there.
_SPACE_RUN = re.compile(r"\s (?:\s|$)")
_PIECES = regex.compile(SPLIT_PATTERN)
_CHUNK_START = re.compile(r"(?<=\S)(?= )|(?= \S)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code points from 256 up.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Spellings:
    """The bytes of each id, kept end to end so that whole id arrays are spelled out at once."""

    def __init__(self, parts: list[bytes]):
        self.lengths = np.array([len(p) for p in parts], dtype=np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._data = np.frombuffer(b"".join(parts), dtype=np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        shift = self._starts[ids] - (np.cumsum(lengths) - lengths)
        return self._data[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()


class Codec:
    """Encoder and decoder for one rank file.

    ``cached_chunks`` bounds the memory for chunks already encoded (about 250 bytes each).
    """

    def __init__(self, path: str, cached_chunks: int = 300_000):
        from tokenizers import models

        ranks = read_ranks(path)
        letters = byte_characters()
        name = {token: "".join(letters[b] for b in token) for token in ranks}
        merges = []
        for token in sorted(ranks, key=ranks.get):
            halves = [(token[:i], token[i:]) for i in range(1, len(token))]
            known = [(a, b) for a, b in halves if a in ranks and b in ranks]
            merges += [(name[a], name[b]) for a, b in sorted(known, key=lambda p: (ranks[p[0]], ranks[p[1]]))]
        self._model = models.BPE(vocab={name[t]: r for t, r in ranks.items()}, merges=merges,
                                 ignore_merges=True, cache_capacity=0)
        self._letters = dict(enumerate(letters))
        token_of = {rank: token for token, rank in ranks.items()}
        size = max(token_of) + 1
        self._bytes = Spellings([token_of.get(i, b"") for i in range(size)])
        self._decimal = Spellings([b"%d," % i for i in range(size)])
        self._limit = cached_chunks
        self._known: dict[str, bytes] = {}

    def _merged(self, piece: str) -> bytes:
        """Ids of one match of the split pattern."""
        ids = self._known.get(piece)
        if ids is None:
            shown = piece.encode().decode("latin-1").translate(self._letters)
            ids = np.array([t.id for t in self._model.tokenize(shown)], dtype=np.uint32).tobytes()
            self._known[piece] = ids
        return ids

    @staticmethod
    def _chunks(text: str) -> list[str]:
        if _SPACE_RUN.search(text):
            return _CHUNK_START.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + chunk for chunk in rest]]

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of one text."""
        if not text:
            return np.empty(0, dtype=np.uint32)
        chunks = self._chunks(text)
        known = self._known
        try:
            return np.frombuffer(b"".join([known[c] for c in chunks]), dtype=np.uint32)
        except KeyError:
            if len(known) > self._limit:
                known.clear()
        for chunk in chunks:
            if chunk not in known:
                known[chunk] = b"".join(map(self._merged, _PIECES.findall(chunk)))
        return np.frombuffer(b"".join([known[c] for c in chunks]), dtype=np.uint32)

    def forget(self) -> None:
        """Free the memory of known chunks; the worker process may go on to other work."""
        self._known.clear()

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return self._bytes.join(ids)

    def decimal(self, ids: np.ndarray) -> bytes:
        """The ids as decimal numbers joined by commas."""
        return self._decimal.join(ids)[:-1]

    def offsets(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-last character of each token.

        Tokens that share a character split between them all cover that character.
        """
        if not len(ids):
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        data = np.frombuffer(self.decode(ids), dtype=np.uint8)
        ends = np.cumsum(self._bytes.lengths[ids])
        char_of_byte = np.cumsum((data & 0xC0) != 0x80) - 1
        return char_of_byte[np.r_[0, ends[:-1]]], char_of_byte[ends - 1] + 1


@functools.lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec per worker and rank file, so its known chunks serve every batch."""
    return Codec(path)


def encode(text: Column, rank_file: str) -> Column:
    """Struct of ``ids``, ``starts`` and ``ends``: token ids and the characters each one covers."""
    @F.pandas_udf("ids array<int>, starts array<int>, ends array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokens = codec(rank_file)
        for texts in batches:
            ids = [tokens.encode(t) for t in texts]
            spans = [tokens.offsets(i) for i in ids]
            yield pd.DataFrame({"ids": [i.astype(np.int32) for i in ids],
                                "starts": [s.astype(np.int32) for s, _ in spans],
                                "ends": [e.astype(np.int32) for _, e in spans]})
    return encoded(text)


def token_ids(rows: DataFrame, text: str, rank_file: str, rows_at_once: int = 500) -> DataFrame:
    """``rows`` with the token ids of each text in place of the column ``text``.

    Ids leave a worker ``rows_at_once`` texts at a time, so whole batches of ids are never in memory.
    """
    schema = T.StructType([T.StructField(f.name, T.ArrayType(T.IntegerType())) if f.name == text else f
                           for f in rows.schema])
    at = rows.columns.index(text)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = codec(rank_file)
        for batch in batches:
            for start in range(0, len(batch), rows_at_once):
                part = batch.slice(start, rows_at_once)
                ids = [tokens.encode(t) for t in part.column(at).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                columns = part.columns
                columns[at] = pa.ListArray.from_arrays(ends, np.concatenate(ids).view(np.int32))
                yield pa.RecordBatch.from_arrays(columns, names=part.schema.names)
        tokens.forget()
        memory.give_back()

    return rows.mapInArrow(encoded, schema)


def decode(ids: Column, rank_file: str) -> Column:
    """Bytes of an array of token ids; null stays null."""
    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = codec(rank_file)
        for rows in batches:
            yield pd.Series([None if r is None else tokens.decode(np.asarray(r, dtype=np.int64)) for r in rows],
                            dtype=object)
    return decoded(ids)


def round_trip_digests(text: Column, rank_file: str) -> Column:
    """Encode each text, decode its ids again, and return the digests of both.

    Struct of ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas) and ``decoded_sha256``.
    Only digests leave the worker, so ids need no second trip through Spark.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        from hashlib import sha256

        tokens = codec(rank_file)
        for texts in batches:
            rows = []
            for t in texts:
                ids = tokens.encode(t)
                rows.append((len(ids), sha256(tokens.decimal(ids)).hexdigest(),
                             sha256(tokens.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
    return digests(text)
