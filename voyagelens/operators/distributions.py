"""Distributions of user-level columns: equal-width histograms, data-driven bin counts,
percentiles and Gaussian kernel densities.

Columns are reshaped to a long ``(column, value)`` table so that one grouped aggregation serves
every column.  Per-column statistics are one small row per column and join back by column
name.  Kernel densities are evaluated only on the grid points within eight bandwidths of each
distinct value (a bounded explode per value, no cross join); beyond that the Gaussian weight is
below 1e-14 of its peak.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voyagelens.operators.quantiles import exact_percentiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

# Columns left out of the feature histograms: identifiers, dates, and counts or sums that are
# parts of another plotted column.
HISTOGRAM_EXCLUDE = [
    "user_id", "sign_up_date", "sessions_browsing_cnt", "sessions_canceling_cnt", "sessions_booking_cnt",
    "page_clicks_clicks_browsing", "page_clicks_canceling", "page_clicks_booking", "trips_booked_canceled",
    "flights_booked_not_canceled", "return_flights_booked_not_canceled", "hotels_booked_not_canceled",
    "sum_total_hotel_price_before_discount_before_canceled", "sum_total_hotel_price_after_discount_before_canceled",
    "cnt_weekend_trips_not_canceled", "cnt_is_during_week_trip", "cnt_hotel_booking_cheap",
    "cnt_hotel_booking_premium", "sum_total_flight_price_before_discount_before_canceled",
    "sum_total_flight_price_after_discount_before_canceled", "sum_total_trip_price_before_discount_before_cancel",
    "sum_total_trip_price_after_discount_before_cancel", "is_age_below20", "is_age_between_20_and_60",
    "is_age_above60",
]


def numeric_columns(df: DataFrame, exclude: list[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in set(exclude)]


def to_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, value)`` with values as doubles, NULLs dropped."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(F.inline(cells)).where(F.col("value").isNotNull())


def _edges(lo: F.Column, hi: F.Column, bins: F.Column, i: F.Column) -> F.Column:
    """Edge ``i`` of ``bins`` equal-width bins from ``lo`` to ``hi`` (the last edge is ``hi``)."""
    step = (hi - lo) / bins
    return F.when(i >= bins, hi).otherwise(i * step + lo)


def binned_counts(long: DataFrame, bounds: DataFrame) -> DataFrame:
    """Counts per equal-width bin, empty bins included.

    ``bounds`` has ``column``, ``lo``, ``hi`` and ``bins`` per column.  A zero range becomes
    ``lo - 0.5 .. hi + 0.5``.  Bin ``i`` holds ``edge_i <= v < edge_{i+1}``; the last bin also
    holds its upper edge.
    """
    b = bounds.select(
        "column",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
        F.col("bins").cast("int").alias("bins"))
    v = F.col("value")
    lo, hi, n = F.col("lo"), F.col("hi"), F.col("bins")
    idx = (((v - lo) / (hi - lo)) * n).cast("int")
    idx = F.when(idx >= n, n - 1).otherwise(idx)
    idx = F.when(v < _edges(lo, hi, n, idx), idx - 1).otherwise(idx)
    idx = F.when((v >= _edges(lo, hi, n, idx + 1)) & (idx != n - 1), idx + 1).otherwise(idx)
    counts = (long.join(b, "column").withColumn("bin", idx)
              .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = b.select("column", "lo", "hi", "bins", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    return (grid.join(counts, ["column", "bin"], "left")
            .select("column", "bin",
                    _edges(lo, hi, n, F.col("bin")).alias("bin_lo"),
                    _edges(lo, hi, n, F.col("bin") + 1).alias("bin_hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
            .orderBy("column", "bin"))


def feature_histograms(users: DataFrame, exclude: list[str] = HISTOGRAM_EXCLUDE, bins: int = 10) -> DataFrame:
    """Ten equal-width bins for each numeric column outside ``exclude``."""
    columns = numeric_columns(users, exclude)
    long = to_long(users, columns)
    bounds = long.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                        F.lit(bins).alias("bins"))
    return binned_counts(long, bounds)


def auto_bin_count(n: int, lo: float, hi: float, q25: float, q75: float, integer: bool) -> int:
    """Bin count of the "auto" rule: width = min(Sturges, max(Freedman-Diaconis, sqrt-rule / 2)),
    at least 1 for integer data; one bin for a constant column."""
    ptp = hi - lo
    if n == 0 or ptp == 0:
        return 1
    sturges = ptp / (math.log2(n) + 1.0)
    fd = 2.0 * (q75 - q25) * n ** (-1.0 / 3.0)
    sqrt_rule = ptp / math.sqrt(n)
    width = min(max(fd, sqrt_rule / 2), sturges)
    if integer and width < 1:
        width = 1.0
    return max(1, int(math.ceil(ptp / width))) if width else 1


def auto_histograms(users: DataFrame, columns: list[str]) -> DataFrame:
    """Histograms whose bin count follows the "auto" rule per column.

    The rule needs n, the range and the interquartile range of each column; the quartiles are
    exact (two-pass, see :mod:`voyagelens.operators.quantiles`).  The bin counts are a few
    numbers per column, decided on the driver; the data never leaves the executors.
    """
    integer = {f.name for f in users.schema.fields if isinstance(f.dataType, INTEGER_TYPES)}
    long = to_long(users, columns)
    stats = {r["column"]: r for r in exact_percentiles(long, "value", [0.25, 0.75], keys=["column"])}
    ranges = {r["column"]: r for r in long.groupBy("column").agg(F.min("value").alias("lo"),
                                                                  F.max("value").alias("hi")).collect()}
    spark = users.sparkSession
    rows = []
    for c in columns:
        if c not in ranges:
            continue
        st, rg = stats[c], ranges[c]
        rows.append((c, float(rg["lo"]), float(rg["hi"]),
                     auto_bin_count(st["n"], rg["lo"], rg["hi"], st["p0"], st["p1"], c in integer)))
    schema = "column string, lo double, hi double, bins int"
    return binned_counts(long, spark.createDataFrame(rows, schema))


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> DataFrame:
    """Interpolated percentiles per column as ``(column, p<100*prob>...)``."""
    rows = exact_percentiles(to_long(df, columns), "value", probs, keys=["column"])
    names = [f"p{round(p * 100)}" for p in probs]
    by = {r["column"]: r for r in rows}
    data = [(c, *[by[c][f"p{i}"] if c in by else None for i in range(len(probs))]) for c in columns]
    schema = "column string, " + ", ".join(f"{n} double" for n in names)
    return df.sparkSession.createDataFrame(data, schema)


def kernel_density(df: DataFrame, columns: list[str], grid: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth (sample deviation x n^(-1/5)), evaluated at
    ``grid`` evenly spaced points from each column's minimum to its maximum.

    Output ``(column, point, x, density)``.  A constant column has no bandwidth and no density.
    """
    long = to_long(df, columns)
    stats = (long.groupBy("column")
             .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("sd"),
                  F.min("value").alias("lo"), F.max("value").alias("hi"))
             .where((F.col("sd") > 0) & (F.col("hi") > F.col("lo")))
             .withColumn("bw", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
             .withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(grid - 1)))
    distinct = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("w"))
    spread = (distinct.join(stats, "column")
            .select("column", "value", "w", "n", "bw", "lo", "hi", "step",
                    F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point")))
    x = F.when(F.col("point") == grid - 1, F.col("hi")).otherwise(F.col("lo") + F.col("point") * F.col("step"))
    z = (x - F.col("value")) / F.col("bw")
    contrib = F.col("w") * F.exp(F.lit(-0.5) * z * z) / (F.col("bw") * F.lit(math.sqrt(2 * math.pi)) * F.col("n"))
    sums = spread.groupBy("column", "point").agg(F.sum(contrib).alias("density"))
    points = stats.select("column", "lo", "hi", "step",
                          F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point"))
    xs = F.when(F.col("point") == grid - 1, F.col("hi")).otherwise(F.col("lo") + F.col("point") * F.col("step"))
    return (points.join(sums, ["column", "point"], "left")
            .select("column", "point", xs.alias("x"), F.coalesce("density", F.lit(0.0)).alias("density"))
            .orderBy("column", "point"))
