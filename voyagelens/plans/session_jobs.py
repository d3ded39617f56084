"""Jobs over sessions and trips: cleaning, per-session features, cohort and trip facts.

Every job takes ``(spark, location)`` where ``location`` holds the input tables as
``<name>.parquet``, and returns a DataFrame.  Per-session jobs cover every de-duplicated
session of every user; cohort jobs cover all sessions of the active cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelens.config import Settings
from voyagelens.operators import cohort as C
from voyagelens.operators import sessions as SX
from voyagelens.operators import trips as TR
from voyagelens.operators.quantiles import approx_rank_percentiles
from voyagelens.plans import pipeline as P
from voyagelens.runtime import fresh_path
from voyagelens.sources.tables import scan_tables

DEFAULT = Settings()


def _sessions(spark: SparkSession, location: str, columns: list[str] | None = None) -> DataFrame:
    """De-duplicated sessions, projected to ``columns`` before the de-duplication shuffle."""
    return C.deduplicate_sessions(scan_tables(spark, location).sessions, columns)


_COHORT_COLS = ["session_id", "user_id", "session_start"]
_TRIP_COLS = ["session_id", "user_id", "trip_id", "session_start", "cancellation", "flight_booked", "hotel_booked"]


def deduplicate_sessions(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write the de-duplicated sessions table to the work folder and return it."""
    path = fresh_path(spark, "sessions-clean")
    _sessions(spark, location).write.parquet(path)
    return spark.read.parquet(path)


def active_cohort(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return C.active_cohort(_sessions(spark, location, _COHORT_COLS), settings)


def running_session_count(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return C.running_session_count(_sessions(spark, location, _COHORT_COLS), settings)


def last_session_date(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Latest session end of the cohort, from one row per user; needs no join."""
    sessions = _sessions(spark, location, ["session_id", "user_id", "trip_id", "session_start", "session_end", "cancellation"])
    return C.cohort_activity(sessions, settings).agg(F.max("last_session_end").alias("last_session_date"))


def encode_session_flags(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    flags = SX.encode_session_flags(_sessions(spark, location, ["session_id", *SX.SESSION_FLAGS]))
    return flags.select("session_id", *[f"{c}_clean" for c in SX.SESSION_FLAGS])


def session_category(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    s = SX.encode_session_flags(_sessions(spark, location, ["session_id", "trip_id", *SX.SESSION_FLAGS]))
    return s.select("session_id", SX.session_category_expr().alias("session_category"))


def session_duration(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    s = _sessions(spark, location, ["session_id", "session_start", "session_end"])
    return SX.session_duration(s).select("session_id", "session_duration_sec")


def _features(spark, location, settings, **kw) -> DataFrame:
    return P.all_session_features(scan_tables(spark, location), settings, **kw)


def booking_lead_time(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    f = _features(spark, location, settings, with_hotels=False)
    return f.select("session_id", "days_between_booking_and_departure", "is_last_minute_booking")


def travel_duration_days(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return _features(spark, location, settings, with_hotels=False).select("session_id", "travel_duration_days")


def flight_distance_km(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    f = _features(spark, location, settings, with_users=True, with_hotels=False)
    return f.select("session_id", "flight_distance_km")


def weekend_trip_flag(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return _features(spark, location, settings, with_hotels=False).select("session_id", "is_weekend_trip")


def weekday_trip_flag(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return _features(spark, location, settings, with_hotels=False).select("session_id", "is_during_week_trip")


def discounted_booking_flag(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Reads sessions only: the per-trip cancellation status comes from the sessions themselves."""
    f = _features(spark, location, settings, with_flights=False, with_hotels=False)
    return f.select("session_id", "is_booking_with_discount_offered_not_canceled")


def hotel_prices(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return _features(spark, location, settings).select(
        "session_id", "total_hotel_price_before_discount_before_canceled",
        "total_hotel_price_after_discount_before_canceled", "total_hotel_price_after_discount_after_canceled",
        "hotel_price_per_room_after_discount_after_canceled")


def flight_prices(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return _features(spark, location, settings, with_hotels=False).select(
        "session_id", "total_flight_price_before_discount_before_canceled",
        "total_flight_price_after_discount_before_canceled", "total_flight_price_after_discount_after_canceled")


def flight_unit_prices(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    f = _features(spark, location, settings, with_users=True, with_hotels=False)
    return f.select("session_id", "flight_price_per_seat_after_discount_after_canceled",
                    "flight_price_per_seat_per_km_after_discount_after_canceled")


def session_discount_amounts(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    f = SX.discount_amounts(_features(spark, location, settings), settings)
    return f.select("session_id", "total_hotel_discount_before_canceled", "total_flight_discount_before_canceled")


def median_nights_no_return(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    t = scan_tables(spark, location)
    return SX.median_nights_no_return(C.deduplicate_sessions(t.sessions, _TRIP_COLS), t.flights, t.hotels)


def impute_nights(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return _features(spark, location, settings).select("session_id", "nights", "nights_clean")


def trip_cancellation_status(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return TR.trip_cancellation_status(_sessions(spark, location, _TRIP_COLS))


def trip_facts(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    t = scan_tables(spark, location)
    return TR.trip_facts(C.deduplicate_sessions(t.sessions, _TRIP_COLS), t.flights, t.hotels)


def orphan_trip_references(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    t = scan_tables(spark, location)
    return TR.orphan_trip_references(C.deduplicate_sessions(t.sessions, _TRIP_COLS), t.flights, t.hotels)


def approx_price_thresholds(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Approximate cheap and premium discounted room prices over all kept bookings.

    One pass with a bounded-memory quantile sketch; each returned value is an input value
    within ``approx_rank_error * n`` ranks of the exact rank.
    """
    f = _features(spark, location, settings, with_flights=False, repair_nights=False)
    kept = f.where(F.col("cancellation_clean") == 0)
    probs = [settings.cheap_quantile, settings.premium_quantile]
    agg = approx_rank_percentiles(kept, "hotel_price_per_room_after_discount_after_canceled", probs,
                                  settings.approx_rank_error)
    return agg.select(F.col("_p")[0].alias("p20_room_price"), F.col("_p")[1].alias("p80_room_price"),
                      "n_values")


def session_feature_mart(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """The 67-column cohort session mart."""
    return P.build_session_mart(scan_tables(spark, location), settings).with_thresholds


def price_thresholds(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Exact interpolated cheap and premium cut points of the seat-km fare and the discounted room
    price over kept bookings of the cohort: the thresholds the user mart's price tiers use."""
    thresholds = P.build_session_mart(scan_tables(spark, location), settings).thresholds
    return spark.range(1).select(*[F.lit(v).cast("double").alias(k) for k, v in thresholds.items()])
