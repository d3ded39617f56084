"""Stored marts: restartable snapshots and incremental refresh of the user mart."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voyagelens import schemas
from voyagelens.config import Settings
from voyagelens.operators import cohort as C
from voyagelens.operators import sessions as SX
from voyagelens.operators import users as U
from voyagelens.plans import pipeline as P
from voyagelens.runtime import fresh_path, one_row, stage, work_dir
from voyagelens.sources.files import input_state, read_csv, snapshot, write_csv
from voyagelens.sources.tables import TravelTables, scan_tables
from voyagelens.streaming.tables import has_batch, latest_rows, write_changes

DEFAULT = Settings()


def stored(spark: SparkSession, location: str, name: str, settings: Settings, build: Callable[[], DataFrame],
           refresh: bool = False) -> DataFrame:
    """The table that ``build`` makes from the travel tables of ``location``, reused while nothing it depends on changes.

    It lies in the shared work folder under a name made of the settings and the state of the input files.
    """
    inputs = input_state(spark, [f"{location}/{table}.parquet" for table in schemas.RAW_TABLES])
    tag = hashlib.sha1(f"{location} {settings} {inputs}".encode()).hexdigest()[:16]
    return snapshot(spark, build, os.path.join(work_dir(spark), "snapshots", f"{name}-{tag}"), refresh)


def mart_snapshot_refresh(spark: SparkSession, location: str, settings: Settings = DEFAULT,
                          refresh: bool = False) -> DataFrame:
    """The user mart of ``location``, reused from its stored snapshot when one is complete.

    A rerun, or a restart after a failure, reads the stored copy instead of computing it again.  Other
    settings or changed input files give a mart of their own; ``refresh`` builds a new version.
    """
    return stored(spark, location, "user-mart", settings,
                  lambda: P.build_user_mart(scan_tables(spark, location), settings), refresh)


EXCHANGE_SCHEMA = """session_id string, user_id bigint, trip_id string, session_start timestamp_ntz, session_end timestamp_ntz,
    page_clicks int, flight_discount_amount decimal(3,2), hotel_discount_amount decimal(3,2), cancellation boolean,
    birthdate date, home_country string, home_city string, home_airport_lat double, home_airport_lon double,
    sign_up_date date, destination string, departure_time timestamp_ntz, return_time timestamp_ntz,
    base_fare_usd decimal(12,2), hotel_name string, nights int, rooms int, check_in_time timestamp_ntz,
    check_out_time timestamp_ntz, hotel_per_room_usd decimal(12,2)"""


def raw_session_mart(tables: TravelTables) -> DataFrame:
    """Every distinct session with the stored values of its user, flight and hotel.

    Sessions with a trip are dealt by it once, for their copies and for both products.  The others need only
    their copies removed.  Users come last, where a hot user's sessions can be split.
    """
    columns = T.StructType.fromDDL(EXCHANGE_SCHEMA).fieldNames()

    def wanted(table: DataFrame) -> DataFrame:
        return table.select(*[c for c in columns if c in table.columns])

    sessions, trip = wanted(tables.sessions), F.col("trip_id")
    booked = (C.deduplicate_sessions(sessions.where(trip.isNotNull()).repartition("trip_id"))
              .join(wanted(tables.flights), "trip_id", "left").join(wanted(tables.hotels), "trip_id", "left"))
    browsed = C.deduplicate_sessions(sessions.where(trip.isNull()))
    return (booked.unionByName(browsed, allowMissingColumns=True)
            .join(wanted(tables.users), "user_id", "left").select(*columns))


def mart_csv_exchange(spark: SparkSession, location: str) -> DataFrame:
    """Write the raw session mart as CSV for other tools and return the rows loaded back from it."""
    path = fresh_path(spark, "session-mart-csv")
    write_csv(raw_session_mart(scan_tables(spark, location)), path)
    return read_csv(spark, path, EXCHANGE_SCHEMA)


@dataclass(frozen=True)
class MartStatistics:
    """Global statistics a user mart was built with.  Rows of users whose sessions did not change
    stay valid as long as these are kept."""
    median_nights: int | None
    last_session_date: object
    thresholds: dict
    browsing_canceled: int


_STATISTICS = "median_nights int, last_session_date timestamp_ntz, thresholds map<string, double>, browsing_canceled int"


def user_mart_for(tables: TravelTables, settings: Settings, stats: MartStatistics, users: DataFrame) -> DataFrame:
    """User-mart rows of some ``users``, built with fixed statistics.

    A semi join on the de-duplicated sessions comes before the cohort test, so only these users' sessions are
    enriched and rolled up.
    """
    wanted = stage(users.select("user_id").distinct(), "changed-users")
    sessions = stage(C.deduplicate_sessions(tables.sessions).join(wanted, "user_id", "left_semi"), "changed-sessions")
    members = P.cohort_members(tables, settings, sessions)
    rows = C.sessions_since(sessions, settings) if settings.corrected else sessions
    enriched = SX.enrich_sessions(rows, tables.flights, tables.hotels, settings, members=members,
                                  median_nights=stats.median_nights, browsing_canceled=stats.browsing_canceled,
                                  mark_trips=True)
    features = U.measured_sessions(SX.session_features(enriched, settings, stats.last_session_date))
    return U.user_mart(features, tables.users, settings, stats.thresholds, stats.last_session_date)


def create_user_mart(spark: SparkSession, tables: TravelTables, folder: str, settings: Settings) -> None:
    """Build the refreshable user mart in ``folder`` with its statistics, unless it is there already."""
    table = os.path.join(folder, "mart")
    if has_batch(spark, table, 0):
        return
    mart = P.build_session_mart(tables, settings, for_users=True)
    row = (mart.median_nights, mart.last_session_date, dict(mart.thresholds), mart.browsing_canceled)
    # a run that stopped here before has stored the statistics of the same tables; the mart goes with these
    snapshot(spark, lambda: spark.createDataFrame([row], _STATISTICS), os.path.join(folder, "statistics"), refresh=True)
    write_changes(P.build_user_mart(tables, settings, mart), table, 0)


def refresh_user_mart(spark: SparkSession, tables: TravelTables, arrivals: DataFrame, folder: str, batch_id: int,
                      settings: Settings) -> DataFrame:
    """Bring the user mart in ``folder`` up to date with newly arrived sessions, and return it.

    Only users with new sessions are recomputed, from all their sessions; ``tables.sessions`` must
    already include the arrivals.  A batch that is already stored is not computed again, and one that was
    stopped midway leaves no trace.  Sessions only add up, so nobody leaves the cohort.  The statistics
    of the first build (median nights, price thresholds, latest session end) stay until a new mart is created.
    """
    table = os.path.join(folder, "mart")
    stats = MartStatistics(**one_row(snapshot(spark, lambda: None, os.path.join(folder, "statistics"))))
    schema = spark.read.parquet(os.path.join(table, "batch_id=0")).schema
    if not has_batch(spark, table, batch_id):
        write_changes(user_mart_for(tables, settings, stats, arrivals), table, batch_id)
    return latest_rows(spark, table, "user_id", schema)
