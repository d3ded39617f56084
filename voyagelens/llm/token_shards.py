"""Write token ids in training order, as files of records with one fixed length.

Documents are encoded with byte-level BPE, joined to one stream with an end mark and cut into sequences
of equal length.  Every id takes the same number of bytes, so all records are equally long.  A keyed
Feistel permutation gives every sequence its place in the training order, without sorting or a
table of places.  Records lie in shards by place, so training reads the files from front to back, and
a run that stopped at place ``p`` goes on in shard ``p // shard_records`` at byte
``p % shard_records * stride``.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelens.llm import bpe
from voyagelens.runtime import fresh_path, stage

ROUNDS = 6


def end_of_text(rank_file: str) -> int:
    """The id that ends each document: the first one after the vocabulary."""
    return max(bpe.read_ranks(rank_file).values()) + 1


def id_type(rank_file: str) -> np.dtype:
    """How the files hold an id: in two bytes if every id fits, else in four; lowest byte first."""
    return np.dtype("<u2" if end_of_text(rank_file) < 1 << 16 else "<u4")


@functools.lru_cache(maxsize=1)
def encoder(rank_file: str):
    """A ``tiktoken`` encoding, one per worker; only ids are wanted here, not offsets."""
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(rank_file), special_tokens={})


def pack(records: pd.Series) -> pd.Series:
    """Each record on its own in fewer bytes: ids are not equally frequent, so they need fewer bits than they take."""
    codec = pa.Codec("zstd", compression_level=3)
    return pd.Series([codec.compress(r, asbytes=True) for r in records], dtype=object)


def unpack(packed: pd.Series, size: int) -> pd.Series:
    """The records of ``size`` bytes that :func:`pack` got."""
    codec = pa.Codec("zstd")
    return pd.Series([codec.decompress(p, size, asbytes=True) for p in packed], dtype=object)


def places(index: np.ndarray, total: int, seed: int) -> np.ndarray:
    """A permutation of 0 to ``total - 1``, applied to each index.

    The Feistel network permutes the numbers below a power of four; a result of ``total`` or more is
    permuted again until it is below.
    """
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(seed).integers(1, 1 << 63, size=ROUNDS, dtype=np.uint64)

    def permuted(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask)
        return left << np.uint64(half) | right

    out = permuted(index.astype(np.uint64))
    while (over := out >= np.uint64(total)).any():
        out[over] = permuted(out[over])
    return out.astype(np.int64)


def write_shards(texts: DataFrame, text: str, rank_file: str, length: int = 1024, shard_records: int = 8192,
                 seed: int = 0) -> tuple[str, int]:
    """Write the token ids of all texts and return the folder and the number of sequences.

    Each partition's stream ends with a sequence filled up with end marks.  Null texts are empty.  A
    record is ``length`` ids of type :func:`id_type` and a newline.
    """
    end, kind = end_of_text(rank_file), id_type(rank_file)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, partition = encoder(rank_file), TaskContext.get().partitionId()
        at, rest = 0, np.empty(0, dtype=kind)

        def records(stream: np.ndarray) -> pd.DataFrame:
            count = len(stream) // length
            return pd.DataFrame({"partition": partition, "number": np.arange(at, at + count),
                                 "ids": [stream[i * length:(i + 1) * length].tobytes() for i in range(count)]})

        for batch in batches:
            for first in range(0, len(batch), 1000):
                parts = [rest]
                for t in batch["text"].iloc[first:first + 1000]:
                    parts += [tokens.encode_to_numpy(t or "", disallowed_special=()), [end]]
                stream = np.concatenate(parts, dtype=kind, casting="unsafe")
                out = records(stream)
                at, rest = at + len(out), stream[len(out) * length:]
                yield out
        if len(rest):
            yield records(np.pad(rest, (0, length - len(rest)), constant_values=end))

    # staged, as places need the number of all sequences and texts should be encoded only once
    sequences = stage(texts.select(F.col(text).alias("text"))
                      .mapInPandas(cut, "partition int, number long, ids binary"), "token-sequences", "zstd")
    starts, total = {}, 0
    for partition, count in sorted(sequences.groupBy("partition").count().collect()):
        starts[partition] = total
        total += count

    @F.pandas_udf("place long, packed binary")
    def placed(partition: pd.Series, number: pd.Series, ids: pd.Series) -> pd.DataFrame:
        index = (partition.map(starts) + number).to_numpy(dtype=np.int64)
        return pd.DataFrame({"place": places(index, total, seed), "packed": pack(ids)})

    @F.pandas_udf("binary")
    def unpacked(packed: pd.Series) -> pd.Series:
        return unpack(packed, length * kind.itemsize)

    folder = fresh_path(texts.sparkSession, "token-shards")
    # packed on the way to their shards, as the shuffle's files lie on disk beside the sequences and the shards
    (sequences.select(placed("partition", "number", "ids").alias("placed")).select("placed.*")
     .withColumn("shard", F.floor(F.col("place") / shard_records))
     .repartition("shard").select("shard", "place", unpacked("packed").alias("ids"))
     .sortWithinPartitions("shard", "place")
     .select("shard", F.col("ids").cast("string").alias("ids"))
     .write.partitionBy("shard").option("lineSep", "\n").text(folder))
    return folder, total


def read_records(spark: SparkSession, folder: str, rank_file: str, length: int = 1024,
                 shard_records: int = 8192) -> DataFrame:
    """One row per sequence as the files hold it: ``place``, ``shard``, ``record`` and ``ids`` (binary)."""
    size = length * id_type(rank_file).itemsize
    stride = size + 1
    files = spark.read.format("binaryFile").load(folder)
    # without any record there are no folders that name shards
    files = files.select((F.col("shard") if "shard" in files.columns else F.lit(None)).cast("long").alias("shard"), "content")
    count = (F.length("content") / stride).cast("int")
    # the array of one element names the file's bytes, which are else copied for every record
    records = F.transform(F.array("content"), lambda data: F.transform(
        F.sequence(F.lit(0), count - 1), lambda i: F.struct(
            i.alias("record"), F.substring(data, i * stride + 1, F.lit(size)).alias("ids"))))[0]
    return files.select("shard", F.explode(records).alias("found")).select(
        (F.col("shard") * shard_records + F.col("found.record")).alias("place"), "shard", "found.record", "found.ids")
