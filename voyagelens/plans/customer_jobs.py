"""Jobs for customer programmes: retention, win-back, loyalty levels, the perk trial and the dashboard.

Every job takes ``(spark, location)`` (the folder holding ``<table>.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelens.config import Settings
from voyagelens.operators import cohort as C
from voyagelens.operators import customers as CU
from voyagelens.operators import experiments as X
from voyagelens.operators import reports as R
from voyagelens.plans import pipeline as P
from voyagelens.plans.storage_jobs import stored
from voyagelens.plans.user_jobs import normalize_user_places
from voyagelens.runtime import stage
from voyagelens.sources.tables import TravelTables, perk_catalog, scan_tables

DEFAULT = Settings()
LOYALTY_NEEDS = {"bronze": 1000, "silver": 2500, "gold": 5000}


def _sessions(spark: SparkSession, location: str, *columns: str) -> DataFrame:
    return C.deduplicate_sessions(scan_tables(spark, location).sessions, ["session_id", *columns])


def repeat_booking_retention(spark: SparkSession, location: str) -> DataFrame:
    return CU.repeat_booking_retention(_sessions(spark, location, "user_id", "trip_id", "session_start", "cancellation"))


def booking_journeys(spark: SparkSession, location: str) -> DataFrame:
    return CU.booking_journeys(_sessions(spark, location, "user_id", "trip_id", "session_start", "cancellation", "page_clicks"))


def win_back_list(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return CU.win_back_list(P.all_session_features(scan_tables(spark, location), settings))


def loyalty_status_levels(spark: SparkSession, location: str, settings: Settings = DEFAULT,
                          needs: dict[str, int] | None = None) -> DataFrame:
    points = CU.loyalty_points(P.all_session_features(scan_tables(spark, location), settings))
    return CU.loyalty_status_levels(stage(points, "loyalty-points"), needs or LOYALTY_NEEDS)


def _segments(tables: TravelTables, settings: Settings, before: dt.datetime | None = None) -> DataFrame:
    """``user_id`` and ``final_group`` of the cohort, as of the sessions that start ``before`` a time."""
    if before is not None:
        tables = replace(tables, sessions=tables.sessions.where(F.col("session_start") < F.lit(before).cast("timestamp_ntz")))
    return P.build_scored_users(tables, settings).select("user_id", "final_group")


def pilot_group_assignment(spark: SparkSession, location: str, settings: Settings = DEFAULT, seed: int = 42,
                           before: dt.datetime | None = None) -> DataFrame:
    """A random half of each segment's users is the pilot group of the perk trial, the other half its control."""
    return X.balanced_groups(_segments(scan_tables(spark, location), settings, before), "final_group", "user_id", seed)


def pilot_trial_report(spark: SparkSession, location: str, settings: Settings = DEFAULT, seed: int = 42,
                       start: dt.datetime = dt.datetime(2023, 7, 4), days: int = 28) -> DataFrame:
    """How many users of each segment and group booked, and kept, a trip during the trial.

    Groups and segments come from the sessions before the trial only.
    """
    groups = pilot_group_assignment(spark, location, settings, seed, start)
    kept = CU.kept_booking_sessions(_sessions(spark, location, "user_id", "trip_id", "session_start", "cancellation"))
    begin, end = (F.lit(t).cast("timestamp_ntz") for t in (start, start + dt.timedelta(days=days)))
    returning = kept.where((F.col("session_start") >= begin) & (F.col("session_start") < end)).select("user_id").distinct()
    return X.trial_report(groups, returning)


def perk_change_list(spark: SparkSession, location: str, settings: Settings = DEFAULT,
                     since: dt.datetime = dt.datetime(2023, 7, 1)) -> DataFrame:
    """Customers whose segment, and so whose perk, changes once the sessions from ``since`` on are counted.

    Both assignments are stored complete or not at all, under names made of their settings and input.  A run
    that was stopped goes on from what is stored, and the next run finds this one's assignment.
    """
    tables = cache(lambda: P.with_clean_sessions(scan_tables(spark, location)))

    def assigned(name: str, before: dt.datetime | None) -> DataFrame:
        return stored(spark, location, f"segments-{name}", settings, lambda: _segments(tables(), settings, before))

    previous = assigned(f"until-{since:%Y%m%dT%H%M%S%f}", since).withColumnRenamed("final_group", "previous_group")
    changed = assigned("all", None).join(previous, "user_id", "left").where(~F.col("final_group").eqNullSafe(F.col("previous_group")))
    perks = perk_catalog(spark, location).select(F.col("segment").alias("final_group"), "perk")
    return (changed.join(perks, "final_group", "left")
            .select("user_id", F.when(F.col("previous_group").isNull(), "new").otherwise("changed").alias("change"),
                    "previous_group", "final_group", "perk"))


def performance_dashboard(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Activity, bookings, cancellations and revenue by month, segment and country, with all subtotals."""
    tables = P.with_clean_sessions(scan_tables(spark, location))
    months = R.user_months(P.all_session_features(tables, settings))
    places = normalize_user_places(spark, location).select("user_id", "home_country")
    known = (months.join(places, "user_id", "left").join(_segments(tables, settings), "user_id", "left")
             .withColumns({"home_country": F.coalesce("home_country", F.lit("unknown")), "final_group": F.coalesce("final_group", F.lit("none"))}))
    return R.performance_dashboard(stage(known, "user-months"))
