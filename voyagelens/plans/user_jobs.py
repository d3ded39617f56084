"""Jobs over users and the cohort user mart.

Every job takes ``(spark, location)`` (the folder holding ``<table>.parquet``) and returns a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelens.config import Settings
from voyagelens.functions.dates import completed_years
from voyagelens.operators import cohort as C
from voyagelens.operators import reports as R
from voyagelens.operators import scoring as S
from voyagelens.operators import sessions as SX
from voyagelens.operators import users as U
from voyagelens.plans import pipeline as P
from voyagelens.sources.tables import read_table, scan_tables

DEFAULT = Settings()


def user_age(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    users = read_table(spark, location, "users")
    return users.select("user_id", completed_years("birthdate", settings.as_of).alias("age"))


def age_bands(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    aged = user_age(spark, location, settings)
    return U.age_bands(aged).select("user_id", *U.AGE_BAND_COLUMNS)


def _clean_place(col: str):
    trimmed = F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))
    return F.when(trimmed != "", trimmed)


def normalize_user_places(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Home city and country trimmed of surrounding white space and lower-cased (accents kept);
    an empty result becomes NULL."""
    users = read_table(spark, location, "users")
    return users.select("user_id", _clean_place("home_city").alias("home_city"),
                        _clean_place("home_country").alias("home_country"), "home_airport")


def _lean_cohort_features(spark, location, settings, with_flights: bool) -> DataFrame:
    """Cohort session features with only the flight join (or none), for jobs that need no
    profile, hotel or price threshold."""
    t = scan_tables(spark, location)
    rows = P.cohort_session_rows(t, settings)
    flights = t.flights if with_flights else t.flights.limit(0)
    enriched = SX.enrich_sessions(rows, flights, t.hotels.limit(0), settings)
    return SX.session_features(enriched, settings, None)


def user_session_metrics(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    f = _lean_cohort_features(spark, location, settings, with_flights=True)
    return f.groupBy("user_id").agg(*U.session_metric_aggs())


def user_trip_counts(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    f = _lean_cohort_features(spark, location, settings, with_flights=False)
    return f.groupBy("user_id").agg(*U.trip_count_aggs())


def user_feature_mart(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """The 72-column user mart of the active cohort."""
    return P.build_user_mart(scan_tables(spark, location), settings)


def _mart_columns(spark, location, settings, columns) -> DataFrame:
    return user_feature_mart(spark, location, settings).select("user_id", *columns)


def user_attributes(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Profile, tenure and last booking of each cohort user; reads users and sessions only."""
    t = scan_tables(spark, location)
    sessions = P.cohort_features(t, settings, with_flights=False, with_hotels=False)
    last = sessions.frame.groupBy("user_id").agg(U.last_booking_agg(settings))
    profile = U.user_attributes(t.users, settings, sessions.last_session_date)
    return last.join(profile, "user_id", "left").select(*U.ATTRIBUTE_COLUMNS)


def _rolled_up(spark, location, settings, aggs, **products) -> DataFrame:
    """One row per cohort user with ``aggs`` over their sessions, which needs no price thresholds."""
    features = P.cohort_features(scan_tables(spark, location), settings, **products).frame
    return features.groupBy("user_id").agg(*aggs)


def user_booking_metrics(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return _rolled_up(spark, location, settings, U.booking_metric_aggs(), with_hotels=False)


def user_hotel_metrics(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Reads flights too, as the return flight repairs invalid nights."""
    return _rolled_up(spark, location, settings, U.hotel_metric_aggs())


def user_flight_metrics(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return _rolled_up(spark, location, settings, U.flight_metric_aggs(), with_hotels=False)


def user_price_tiers(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return _mart_columns(spark, location, settings, U.HOTEL_TIER_COLUMNS + U.FLIGHT_TIER_COLUMNS)


def user_total_spend(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    sums = _rolled_up(spark, location, settings, U.hotel_metric_aggs() + U.flight_metric_aggs())
    return sums.withColumns(U.spend_columns(settings)).select("user_id", *U.SPEND_COLUMNS)


def user_ratios(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return _mart_columns(spark, location, settings, U.RATIO_COLUMNS)


def spend_log_minmax(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Spend, its natural log and the log min-max scaled over the cohort."""
    users = user_feature_mart(spark, location, settings).select(
        "user_id", "sum_total_trip_price_after_discount_after_cancel")
    logged = S.log_spend(users)
    return S.minmax_scale(logged, "log_sum_total_trip_price_after_discount_after_cancel",
                          "minmax_log_sum_total_trip_price_after_discount_after_cancel")


def _cohort_users(spark, location, settings) -> DataFrame:
    t = scan_tables(spark, location)
    sessions = C.deduplicate_sessions(t.sessions, ["session_id", "user_id", "session_start"])
    members = C.active_cohort(sessions, settings).select("user_id")
    return t.users.join(members, "user_id", "left_semi")


def cohort_flag_value_counts(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return R.value_counts(_cohort_users(spark, location, settings), ["married", "has_children"])


def top_user_categories(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return R.top_categories(_cohort_users(spark, location, settings), ["gender", "home_country", "home_city"], 10)
