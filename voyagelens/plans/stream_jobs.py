"""Streaming jobs run to completion over the sessions file of a data set.

Each job streams ``<location>/sessions.parquet`` through its Structured Streaming query with an
available-now trigger and returns the table as stated once the whole input has arrived.  Table and
checkpoint lie in ``folder``: a job that was stopped, or finds new files, goes on from there.  Without a folder
a new one below the shared work folder is used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from voyagelens.runtime import fresh_path
from voyagelens.streaming import jobs as SJ


def _source(location: str) -> str:
    return os.path.join(location, "sessions.parquet")


def streaming_session_dedup(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    table, checkpoint = SJ.layout(folder or fresh_path(spark, "stream-sessions"))
    return SJ.dedup_sessions_to_table(spark, _source(location), table, checkpoint)


def streaming_user_activity(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    table, checkpoint = SJ.layout(folder or fresh_path(spark, "stream-user-activity"))
    return SJ.user_activity_to_table(spark, _source(location), table, checkpoint)


def streaming_trip_status_upsert(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    table, checkpoint = SJ.layout(folder or fresh_path(spark, "stream-trip-status"))
    return SJ.trip_status_to_table(spark, _source(location), table, checkpoint)


def streaming_monthly_sessions(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    table, checkpoint = SJ.layout(folder or fresh_path(spark, "stream-monthly"))
    return SJ.monthly_sessions_to_table(spark, _source(location), table, checkpoint)
