"""Join texts whose sets of word runs are similar, by chosen paths.

Every set is stood for by a signature of min-hashes, each a token that similar sets probably share.
A run splits all sets by one sampled token, splits what is still crowded by another, and so on, and
compares the small buckets that are left by brute force.  Runs repeat with other samples until a
pair at the threshold is found with the wanted probability.  Sets that look similar form candidate
groups; within these, all pairs are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagelens.llm import links, shingles
from voyagelens.runtime import stage

SIGNATURE = 64
DEPTH = 4
CROWDED = 500
TILE_ROWS = 500
_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, size=(SIGNATURE, 2), dtype=np.uint64) | np.uint64(1)


def runs_for(threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``, at full depth."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold ** DEPTH)))


def signatures(texts: list[str | None], size: int) -> Iterator[bytes | None]:
    """Min-hash signature of each text's word runs; None without words."""
    for hashes, counts in shingles.shingle_hashes(texts, size):
        some = counts > 0
        starts = (np.cumsum(counts) - counts)[some]
        rows = np.empty((len(starts), SIGNATURE), dtype=np.uint16)
        if len(starts):
            for i, (flip, factor) in enumerate(_SEEDS):
                lowest = np.minimum.reduceat((hashes ^ flip) * factor, starts)
                rows[:, i] = (lowest >> np.uint64(16)).astype(np.uint16)
        filled = iter(rows)
        yield from (next(filled).tobytes() if has else None for has in some)


def _paths(signature: np.ndarray, run: int) -> np.ndarray:
    """Keys of the buckets that each set passes in a run, from the first split to the last."""
    key = np.full(len(signature), (run + 1) * 0x9E3779B97F4A7C15 % (1 << 64), dtype=np.uint64)
    out = []
    for _ in range(DEPTH):
        token = signature[np.arange(len(signature)), (key >> np.uint64(40)) % np.uint64(SIGNATURE)]
        key = (key ^ (token + np.uint64(1))) * np.uint64(0xD6E8FEB86659FD93)
        key ^= key >> np.uint64(32)
        out.append(key)
    return np.stack(out, axis=1).view(np.int64)


def _matching(least: int) -> links.Compare:
    """Signatures that agree in ``least`` places."""
    def compare(left: links.Rows, right: links.Rows) -> np.ndarray:
        a, b = (np.frombuffer(b"".join(x["signature"]), dtype=np.uint16).reshape(-1, SIGNATURE) for x in (left, right))
        if len(a) * len(b) <= 256:
            return (a[:, None] == b).sum(axis=2) >= least
        equal = np.zeros((len(a), len(b)), dtype=np.uint8)
        for i in range(SIGNATURE):
            equal += a[:, i, None] == b[None, :, i]
        return equal >= least
    return compare


def _exact(threshold: float) -> links.Compare:
    """Jaccard similarity of sets of hashes, from how many hashes two sets share."""
    def compare(left: links.Rows, right: links.Rows) -> np.ndarray:
        a, b = ([np.frombuffer(s, dtype=np.uint64) for s in x["shingles"]] for x in (left, right))
        size_a, size_b = (np.array([len(s) for s in x]) for x in (a, b))
        shared = np.zeros((len(a), len(b)), dtype=np.float32)
        common = np.intersect1d(np.concatenate(a), np.concatenate(b))
        spots = []
        for sets, sizes in ((a, size_a), (b, size_b)):
            every = np.concatenate(sets)
            at = np.minimum(np.searchsorted(common, every), max(len(common) - 1, 0))
            hit = common[at] == every if len(common) else np.zeros(len(every), dtype=bool)
            token, row = at[hit], np.repeat(np.arange(len(sets)), sizes)[hit]
            order = np.argsort(token, kind="stable")
            spots.append((token[order], row[order]))
        for start in range(0, len(common), 4096):
            filled = []
            for (token, row), count in zip(spots, (len(a), len(b))):
                low, high = np.searchsorted(token, (start, start + 4096))
                block = np.zeros((count, min(4096, len(common) - start)), dtype=np.float32)
                block[row[low:high], token[low:high] - start] = 1
                filled.append(block)
            shared += filled[0] @ filled[1].T
        return shared >= threshold * (size_a[:, None] + size_b - shared) - 1e-3
    return compare


def _candidates(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """``id`` and ``component`` of sets whose signatures look similar to another's."""
    runs = runs_for(threshold, recall)

    def walked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.iloc[start:start + 2000]
                signature = np.frombuffer(b"".join(part["signature"]), dtype=np.uint16).reshape(-1, SIGNATURE)
                for run in range(runs):
                    yield pd.DataFrame(_paths(signature, run), columns=[f"key{i}" for i in range(DEPTH)]).assign(
                        id=part["id"].to_numpy())

    keys = [f"key{i}" for i in range(DEPTH)]
    paths = stage(sets.select("id", "signature").mapInPandas(walked, ", ".join(f"{k} long" for k in keys) + ", id long"),
                  "chosen-paths")
    rest, leaves = paths, []
    for depth, key in enumerate(keys):
        counts = rest.groupBy(F.col(key).alias("bucket")).agg(F.count("*").alias("size")).where("size > 1")
        # staged first, so that the join can split a crowded bucket
        met = stage(rest.join(stage(counts, "bucket-sizes"), F.col(key) == F.col("bucket")), "chosen-buckets")
        last = depth == DEPTH - 1
        leaves.append((met if last else met.where(F.col("size") <= CROWDED)).select("id", "bucket", "size"))
        rest = met.where(F.col("size") > CROWDED).drop("bucket", "size")
        if last or rest.isEmpty():
            break
    buckets = leaves[0]
    for leaf in leaves[1:]:
        buckets = buckets.unionAll(leaf)
    # four standard deviations below the matches expected at the threshold
    least = int(SIGNATURE * threshold - 4 * math.sqrt(SIGNATURE * threshold * (1 - threshold)))
    cells = links.in_tiles(buckets, F.col("bucket"), F.col("size"), 2 * CROWDED).join(
        sets.select("id", "signature", F.lit(1).cast("long").alias("copies")), "id")
    found = links.link(cells, _matching(least))
    return links.components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), "candidate-groups")


def similar_texts(rows: DataFrame, key: str, text: str, threshold: float = 0.8, size: int = 5,
                  recall: float = 0.99) -> DataFrame:
    """One row per input row: ``id``, ``class_id`` and ``n_links``.

    Two texts are linked if the Jaccard similarity of their sets of ``size``-word runs is at least
    ``threshold``.  ``n_links`` counts the other rows linked directly, ``class_id`` is the smallest
    id reachable over links.  Equal texts are linked; they are compared once.  Null texts and texts
    without words have no links.  Keys are unique whole numbers; a row with a null key has no links and
    a null class.
    """
    unnamed = rows.where(F.col(key).isNull()).select(F.col(key).cast("long").alias("id"), F.lit(None).cast("long").alias("class_id"),
                                                     F.lit(0).cast("long").alias("n_links"))
    rows = rows.where(F.col(key).isNotNull())

    @F.pandas_udf("binary")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(signatures(texts.tolist(), size)), dtype=object)

    @F.pandas_udf("binary")
    def shingled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for hashes, counts in shingles.shingle_hashes(texts.tolist(), size):
                ends = np.cumsum(counts)
                out += [np.unique(hashes[end - n:end]).tobytes() for end, n in zip(ends, counts)]
            yield pd.Series(out, dtype=object)

    every = stage(rows.select(F.col(key).alias("id"), signed(F.col(text)).alias("signature"),
                              F.struct(F.xxhash64(text), F.hash(text), F.length(text)).alias("same")), "signatures")
    sets = stage(every.where("signature is not null").groupBy("same").agg(
        F.min_by("signature", "id").alias("signature"), F.count("*").alias("copies"), F.min("id").alias("id")), "distinct-texts")
    groups = _candidates(sets, threshold, recall)
    sized = groups.join(groups.groupBy("component").agg(F.count("*").alias("size")), "component")
    members = stage(sized.join(sets.select("id", "copies"), "id"), "candidate-members")
    exact = (rows.select(F.col(key).alias("id"), F.col(text).alias("text")).join(members, "id")
             .select("id", "component", "size", "copies", shingled("text").alias("shingles")))
    found = stage(links.link(links.in_tiles(exact, F.col("component"), F.col("size"), TILE_ROWS), _exact(threshold)),
                  "text-links")
    joined = links.components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), "text-classes")
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = sets.join(totals, "id", "left").join(joined, "id", "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("class_id"))
    has_words = F.when(F.col("signature").isNotNull(), F.col("same"))
    return (every.select("id", has_words.alias("same")).join(classes, "same", "left")
            .select("id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
            .unionByName(unnamed))
