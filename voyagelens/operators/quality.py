"""Data-quality profiles and a validating loader for the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagelens.functions.flags import is_true


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, rows, nulls)`` for every column, in one pass over the table."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    cells = F.array(*[F.struct(F.lit(c.lower()).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                      for i, c in enumerate(cols)])
    return wide.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(cells)).select(
        "table_name", "column_name", "rows", "nulls")


def raw_column_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [null_counts(df, name) for name, df in tables.items()])


def anomaly_audit(sessions: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Counts of known anomalies as ``(check_name, flagged, total)``.

    ``sessions`` must be de-duplicated.  NULL values are never flagged but count in totals.
    """
    stay_micros = F.timestamp_diff("MICROSECOND", F.col("check_in_time"), F.col("check_out_time"))
    out = F.col("check_out_time")
    at_eleven = (F.hour(out) == 11) & (F.minute(out) == 0) & (F.second(out) == 0) & \
        (F.date_trunc("second", out).cast("timestamp_ntz") == out)
    h = hotels.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("nights") <= 0).alias("nights_not_positive"),
        F.count_if(stay_micros < F.lit(24 * 3600 * 1_000_000)).alias("stay_under_24h"),
        F.count_if(at_eleven).alias("checkout_at_11"))
    hotel_rows = h.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.col(c).alias("flagged"), F.col("total").alias("total"))
        for c in ["nights_not_positive", "stay_under_24h", "checkout_at_11"]])))
    flight_rows = flights.agg(F.lit("zero_seat_flights").alias("check_name"),
                              F.count_if(F.col("seats") == 0).alias("flagged"),
                              F.count(F.lit(1)).alias("total"))
    cancels = sessions.where(is_true("cancellation"))
    session_rows = cancels.agg(F.lit("cancel_flags_both").alias("check_name"),
                               F.count_if(is_true("flight_booked") & is_true("hotel_booked")).alias("flagged"),
                               F.count(F.lit(1)).alias("total"))
    return hotel_rows.unionByName(flight_rows).unionByName(session_rows)
