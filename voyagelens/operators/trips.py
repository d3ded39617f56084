"""Trip-level facts: cancellation status, ownership and referential checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagelens.functions.flags import is_false, is_true


def _trip_rows(sessions: DataFrame) -> DataFrame:
    # Browsing rows have no trip; they are kept out of every trip-keyed shuffle so they cannot
    # pile up in the single partition that owns the NULL key.
    return sessions.where(F.col("trip_id").isNotNull())


def trip_cancellation_status(sessions: DataFrame) -> DataFrame:
    """Per trip: cancelled by any of its sessions, and booking / cancelling session counts.

    ``sessions`` must be de-duplicated.  NULL cancel flags count as not cancelling.
    """
    return (_trip_rows(sessions)
            .groupBy("trip_id")
            .agg(F.max(is_true("cancellation").cast("int")).alias("trip_is_canceled"),
                 F.count_if(is_false("cancellation")).alias("booking_sessions"),
                 F.count_if(is_true("cancellation")).alias("cancel_sessions")))


def trip_facts(sessions: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """One row per trip: owner, first booking and cancel times, and product-row presence."""
    trips = (_trip_rows(sessions)
             .groupBy("trip_id")
             .agg(F.min("user_id").alias("user_id"),
                  F.min(F.when(is_false("cancellation"), F.col("session_start"))).alias("booked_at"),
                  F.min(F.when(is_true("cancellation"), F.col("session_start"))).alias("canceled_at")))
    has_flight = flights.select("trip_id").distinct().withColumn("has_flight", F.lit(True))
    has_hotel = hotels.select("trip_id").distinct().withColumn("has_hotel", F.lit(True))
    return (trips
            .join(has_flight, "trip_id", "left")
            .join(has_hotel, "trip_id", "left")
            .select("trip_id", "user_id", "booked_at", "canceled_at",
                    F.col("canceled_at").isNotNull().alias("is_canceled"),
                    F.coalesce("has_flight", F.lit(False)).alias("has_flight"),
                    F.coalesce("has_hotel", F.lit(False)).alias("has_hotel")))


def orphan_trip_references(sessions: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Booking sessions whose flagged product has no row, and product rows no session names.

    Output ``kind``, ``ref`` (session id for missing products, trip id for unreferenced rows)
    and ``trip_id``.  All four checks are anti joins on ``trip_id``.
    """
    booking = _trip_rows(sessions).where(is_false("cancellation"))

    def missing(flag: str, products: DataFrame, kind: str) -> DataFrame:
        return (booking.where(is_true(flag))
                .join(products.select("trip_id"), "trip_id", "left_anti")
                .select(F.lit(kind).alias("kind"), F.col("session_id").alias("ref"), "trip_id"))

    referenced = _trip_rows(sessions).select("trip_id")

    def unreferenced(products: DataFrame, kind: str) -> DataFrame:
        return (products.select("trip_id").where(F.col("trip_id").isNotNull())
                .join(referenced, "trip_id", "left_anti")
                .select(F.lit(kind).alias("kind"), F.col("trip_id").alias("ref"), "trip_id"))

    return (missing("flight_booked", flights, "missing_flight")
            .unionByName(missing("hotel_booked", hotels, "missing_hotel"))
            .unionByName(unreferenced(flights, "unreferenced_flight"))
            .unionByName(unreferenced(hotels, "unreferenced_hotel")))
