"""Exact and approximate percentiles that never gather a column into one task.

The exact method counts values in sub-ranges of a range, keeps the sub-range that holds the wanted
rank, and repeats until that holds one distinct value.  Every pass returns only counts, so memory
does not depend on the number of values or on how often one repeats.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _ranks(p: float, n: int) -> tuple[int, int, float]:
    """0-based ranks of the two values interpolated for probability ``p`` over ``n`` values."""
    pos = p * (n - 1)
    k = int(math.floor(pos))
    frac = pos - k
    return k, (k + 1 if frac > 0 else k), frac


def exact_percentiles(df: DataFrame, value: str, probs: list[float], keys: list[str] | None = None,
                      parts: int = 1024) -> list[dict]:
    """Interpolated percentiles of ``value`` (as double, NULLs skipped) per group of ``keys``.

    Returns one dict per group with the keys, ``n`` and ``p<i>`` for each probability.  Each pass
    cuts a range into ``parts``.  The number of groups must be small (they are collected).
    """
    keys = list(keys or [])
    values = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    groups = [r.asDict() for r in values.groupBy(*keys).agg(
        F.count("_v").alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")).collect() if r["n"]]
    # (group, rank) -> the range that holds the rank, and the number of values below it
    found = {(g, rank): (group["lo"], group["hi"], 0) for g, group in enumerate(groups)
             for p in probs for rank in _ranks(p, group["n"])[:2]}
    while ranges := sorted({(g, lo, hi) for (g, _), (lo, hi, _) in found.items() if lo < hi}):
        counts: dict[tuple, list] = {r: [] for r in ranges}
        conditions = [reduce(and_, [F.col(k).eqNullSafe(F.lit(groups[g][k])) for k in keys], F.col("_v").between(lo, hi))
                      for g, lo, hi in ranges]
        # halves keep the width finite for ranges as wide as all doubles
        cells = [F.when(inside, F.struct(F.lit(i).alias("range"), F.least(
            F.floor((F.col("_v") / 2 - lo / 2) / (hi / 2 - lo / 2) * parts), F.lit(parts - 1)).alias("part")))
            for i, (inside, (_, lo, hi)) in enumerate(zip(conditions, ranges))]
        cut = (values.select("_v", F.explode(F.array_compact(F.array(*cells))).alias("cell"))
               .groupBy("cell").agg(F.count("_v").alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")))
        for row in cut.collect():
            counts[ranges[row["cell"]["range"]]].append((row["lo"], row["hi"], row["n"]))
        for (g, rank), (lo, hi, below) in found.items():
            for low, high, n in sorted(counts.get((g, lo, hi), [])):
                if rank < below + n:
                    found[g, rank] = (low, high, below)
                    break
                below += n
    out = []
    for g, group in enumerate(groups):
        row = {k: group[k] for k in keys} | {"n": group["n"]}
        for i, p in enumerate(probs):
            first, second, share = _ranks(p, group["n"])
            low, high = found[g, first][0], found[g, second][0]
            row[f"p{i}"] = low + (high - low) * share
        out.append(row)
    return out


def approx_rank_percentiles(df: DataFrame, value: str, probs: list[float], rank_error: float) -> DataFrame:
    """Approximate percentiles whose returned values are input values within ``rank_error * n``
    ranks of the exact ranks, plus the exact count.  One pass, bounded memory."""
    accuracy = max(100, int(math.ceil(10.0 / rank_error)))
    v = F.col(value).cast("double")
    return df.where(v.isNotNull()).agg(
        F.percentile_approx(v, probs, accuracy).alias("_p"),
        F.count(v).alias("n_values"))


def lower_median(df: DataFrame, value: str) -> DataFrame:
    """Discrete lower median (the smaller middle value for an even count) of an integer column.

    The aggregation buffer holds one counter per distinct value, which is bounded for small
    integer measures such as nights.
    """
    return df.select(F.col(value).alias("_v")).agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _v)").cast("int").alias("median"))
