"""Find embeddings that nearly coincide, by exact cosine.

Vectors are turned so that their first dimensions carry most of the variance.  All pairs of tiles
are compared on these dimensions first; the rest of a cosine is at most the product of the lengths
of what is left of both vectors, and only pairs that can still reach the threshold are computed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagelens.llm import links
from voyagelens.runtime import stage

TILE_ROWS = 8192


def _unit(vectors: pd.Series | np.ndarray) -> np.ndarray:
    found = np.array(vectors.tolist(), dtype=np.float64)
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the axes in order of falling variance, as columns."""
    def moments(batches):
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                unit = _unit(part["vector"])
                yield pd.DataFrame({"size": [size], "moments": [(unit.T @ unit).ravel()]})

    summed = (vectors.select("vector").mapInPandas(moments, "size int, moments array<double>")
              .select("size", F.posexplode("moments").alias("at", "value"))
              .groupBy("size", "at").agg(F.sum("value").alias("value")).orderBy("size", "at").toPandas())
    return {int(size): np.linalg.eigh(part["value"].to_numpy().reshape(size, size))[1][:, ::-1]
            for size, part in summed.groupby("size")}


def near(threshold: float, axes: dict[int, np.ndarray]) -> links.Compare:
    """Compare vectors of one length; pairs that cannot reach ``threshold`` stop after a quarter of it."""
    def compare(left: links.Rows, right: links.Rows) -> np.ndarray:
        a, b = _unit(left["vector"]), _unit(right["vector"])
        turn = axes[a.shape[1]]
        leading = max(1, a.shape[1] // 4)

        def bounded(unit: np.ndarray) -> np.ndarray:
            turned = unit @ turn[:, :leading]
            rest = np.sqrt(np.maximum(1 - (turned ** 2).sum(axis=1), 0))
            return np.column_stack([turned, rest]).astype(np.float32)

        possible = bounded(a) @ bounded(b).T >= threshold - 1e-4
        rows, columns = np.nonzero(possible)
        if len(rows) > possible.size // 50:
            return a @ b.T >= threshold
        reached = np.einsum("ij,ij->i", a[rows], b[columns]) >= threshold
        possible[rows[~reached], columns[~reached]] = False
        return possible
    return compare


def near_duplicates(rows: DataFrame, key: str, vector: str, threshold: float = 0.95,
                    tile_rows: int = TILE_ROWS) -> DataFrame:
    """One row per input row: ``id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``; ``component_id`` is
    the smallest id reachable over links, and ``kept`` marks the row that has it.  Keys are unique
    whole numbers.  Vectors that are null, empty, all zero or hold a null or non-finite number have
    no links, nor have vectors of different lengths.  Equal vectors are compared once.
    """
    every = rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = every.where(finite & F.exists("vector", lambda x: x != 0))
    distinct = stage(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    axes = principal_axes(distinct)
    sizes = {r[0]: r[1] for r in distinct.groupBy(F.size("vector")).count().collect()}
    size = F.size("vector")
    if not sizes:
        return every.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                            F.lit(True).alias("kept"))
    count = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[size]
    found = stage(links.link(links.in_tiles(distinct, size, count, tile_rows), near(threshold, axes)), "vector-links")
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = links.components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), "vector-components")
    classes = distinct.join(totals, "id", "left").join(joined, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    result = every.join(classes, "vector", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                                          F.coalesce("component_id", "id").alias("component_id"))
    return result.withColumn("kept", F.col("id") == F.col("component_id"))
