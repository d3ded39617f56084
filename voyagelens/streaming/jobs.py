"""Structured Streaming jobs over arriving sessions.

Sessions arrive as Parquet files, in arrival order, possibly late and possibly more than once.
Every job:

* de-duplicates without dropping late rows: the clean sessions table de-duplicates against its
  own date partitions; the aggregate jobs use streaming state (``dropDuplicates`` on a key, no
  watermark), kept in the checkpoint, so a restart neither loses nor repeats rows;
* aggregates with partial aggregation before the state shuffle, so a hot user costs one
  partial row per task;
* writes in a way that a replay does not change: each micro-batch stores the rows that it changes in a
  folder of its own (:mod:`voyagelens.streaming.tables`).

Distinct counts (trips per user, users per month) are made streamable by emitting one extra
"key" event per (user, trip) or (month, user) and de-duplicating those keys with the same
state operator, after which every measure is a plain sum.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voyagelens import schemas
from voyagelens.functions.flags import is_false, is_true
from voyagelens.streaming.tables import latest_rows, write_changes


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def session_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions read as a stream from a folder of Parquet files (or a single file)."""
    path = source
    if _is_file(spark, source):
        # The file source watches folders or glob patterns; a one-file pattern names the file.
        path = source[:-1] + f"[{source[-1]}]"
    reader = spark.readStream.schema(schemas.SESSIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer, checkpoint: str, available_now: bool = True):
    query = writer.option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="10 seconds")
    q = query.start()
    if available_now:
        q.awaitTermination()
    return q


# ------------------------------------------------------------------------------------------
# Clean sessions table


ROWS_PER_FILE = 2_000_000
CLEAN_SESSIONS_SCHEMA = T.StructType(schemas.SESSIONS.fields + [T.StructField("session_date", T.DateType())])


def read_clean_sessions(spark: SparkSession, output: str, dates: list | None = None) -> DataFrame:
    """The clean sessions table at ``output`` (empty before the first write), optionally only the
    given session dates: then only those date folders are listed and read."""
    fs, p = _file_system(spark, output)
    if not fs.exists(p):
        return spark.createDataFrame([], CLEAN_SESSIONS_SCHEMA)
    reader = spark.read.schema(CLEAN_SESSIONS_SCHEMA)
    if dates is None:
        return reader.parquet(output)
    # One listing of the date folders instead of one existence check per date.
    present = {st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()}
    names = ["session_date=" + ("__HIVE_DEFAULT_PARTITION__" if d is None else d.isoformat()) for d in dates]
    folders = [os.path.join(output, n) for n in names if n in present]
    if not folders:
        return spark.createDataFrame([], CLEAN_SESSIONS_SCHEMA)
    return reader.option("basePath", output).parquet(*folders)


def dedup_sessions_to_table(spark: SparkSession, source: str, output: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each streamed session once to the Parquet table at ``output``.

    The table is partitioned by the date of ``session_start``, and copies of a session are
    identical, so a redelivered session, however late, lands in the date partition that already
    holds it.  Each micro-batch therefore de-duplicates against the table itself: it drops the
    copies within the batch, reads only the ``session_id`` column of the date partitions the
    batch touches, and appends the sessions not yet stored.  No per-key streaming state grows
    with the stream, and no late row is dropped.  Replaying a micro-batch after a failure is
    idempotent: the anti join skips whatever an earlier attempt already committed.
    """
    stream = session_stream(spark, source, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = (batch.dropDuplicates(["session_id"])
                 .withColumn("session_date", F.to_date("session_start"))
                 .persist())
        try:
            # One row per calendar day present in the batch.
            dates = {r[0]: r[1] for r in fresh.groupBy("session_date").count().collect()}
            if not dates:
                return
            stored = read_clean_sessions(spark, output, list(dates)).select("session_date", "session_id")
            new = fresh.join(stored, ["session_date", "session_id"], "left_anti")
            # One writer per date keeps the appended files few; a crowded date gets more of them.
            writers = F.lit(1)
            for date, rows in dates.items():
                if rows > ROWS_PER_FILE:
                    writers = F.when(F.col("session_date").eqNullSafe(F.lit(date)), -(-rows // ROWS_PER_FILE)).otherwise(writers)
            (new.select(*CLEAN_SESSIONS_SCHEMA.fieldNames())
             .repartition("session_date", F.pmod(F.xxhash64("session_id"), writers))
             .write.mode("append").partitionBy("session_date").parquet(output))
        finally:
            fresh.unpersist()

    _run(stream.writeStream.foreachBatch(merge), checkpoint)
    return read_clean_sessions(spark, output).select(*schemas.SESSIONS.fieldNames())


def clean_session_stream(spark: SparkSession, source: str, clean: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the clean sessions table below ``clean`` up to date with ``source`` and return a
    stream over its files.

    The aggregate jobs read this stream, so each session reaches them exactly once without a
    per-session streaming state: the table is de-duplicated against its own date partitions
    (:func:`dedup_sessions_to_table`), and the file source's own log tracks which appended files
    an aggregate has consumed.
    """
    table, checkpoint = os.path.join(clean, "table"), os.path.join(clean, "checkpoint")
    dedup_sessions_to_table(spark, source, table, checkpoint, max_files_per_trigger)
    fs, p = _file_system(spark, table)
    if not fs.exists(p):
        fs.mkdirs(p)
    return spark.readStream.schema(CLEAN_SESSIONS_SCHEMA).parquet(table)


def _clean_folder(checkpoint: str) -> str:
    """Where an aggregate job keeps its clean sessions table: beside its checkpoint."""
    return checkpoint.rstrip("/") + "-clean-sessions"


# ------------------------------------------------------------------------------------------
# Per-user activity


USER_ACTIVITY_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("sessions_cnt", T.LongType()),
    T.StructField("trips_cnt", T.LongType()),
    T.StructField("cancel_sessions", T.LongType()),
    T.StructField("page_clicks_total", T.LongType()),
    T.StructField("first_session_start", T.TimestampNTZType()),
    T.StructField("last_session_start", T.TimestampNTZType()),
])


def _keyed_events(stream: DataFrame, second_key: F.Column, second_kind: str, keep_second: F.Column) -> DataFrame:
    """Each (already unique) session as a ``session`` event, plus one ``second_kind`` event per
    distinct ``second_key`` where ``keep_second`` holds.  Only the second keys (trips per user,
    users per month) are kept in streaming state, a set bounded by the entities, not by the
    sessions."""
    sessions = stream.select("*", F.lit("session").alias("kind"), F.col("session_id").alias("key"))
    seconds = (stream.where(keep_second)
               .select("*", F.lit(second_kind).alias("kind"), second_key.alias("key"))
               .dropDuplicates(["kind", "key"]))
    return sessions.unionByName(seconds)


def user_activity_to_table(spark: SparkSession, source: str, table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per user: distinct sessions and trips, cancelling sessions, clicks, first and last start."""
    stream = clean_session_stream(spark, source, _clean_folder(checkpoint), max_files_per_trigger)
    trip_key = F.concat_ws("|", F.col("user_id").cast("string"), F.col("trip_id"))
    events = _keyed_events(stream, trip_key, "trip", F.col("trip_id").isNotNull())
    session = F.col("kind") == "session"
    agg = events.groupBy("user_id").agg(
        F.sum(session.cast("long")).alias("sessions_cnt"),
        F.sum((F.col("kind") == "trip").cast("long")).alias("trips_cnt"),
        F.sum((session & is_true("cancellation")).cast("long")).alias("cancel_sessions"),
        F.sum(F.when(session, F.col("page_clicks")).otherwise(0)).cast("long").alias("page_clicks_total"),
        F.min(F.when(session, F.col("session_start"))).alias("first_session_start"),
        F.max(F.when(session, F.col("session_start"))).alias("last_session_start"))
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_changes(df.select(*USER_ACTIVITY_SCHEMA.fieldNames()), table, batch_id))
    _run(writer, checkpoint)
    return latest_rows(spark, table, "user_id", USER_ACTIVITY_SCHEMA)


# ------------------------------------------------------------------------------------------
# Trip status


TRIP_STATUS_SCHEMA = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("booked_at", T.TimestampNTZType()),
    T.StructField("canceled_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
])


def trip_status_to_table(spark: SparkSession, source: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per trip: owner, first booking and cancellation times and status, merged by trip id."""
    stream = clean_session_stream(spark, source, _clean_folder(checkpoint), max_files_per_trigger)
    agg = (stream.where(F.col("trip_id").isNotNull())
           .groupBy("trip_id")
           .agg(F.min("user_id").alias("user_id"),
                F.min(F.when(is_false("cancellation"), F.col("session_start"))).alias("booked_at"),
                F.min(F.when(is_true("cancellation"), F.col("session_start"))).alias("canceled_at")))

    def merge(df: DataFrame, batch_id: int) -> None:
        status = (F.when(F.col("canceled_at").isNotNull(), "canceled")
                  .when(F.col("booked_at").isNotNull(), "booked").otherwise("unknown"))
        write_changes(df.withColumn("status", status).select(*TRIP_STATUS_SCHEMA.fieldNames()), table, batch_id)

    _run(agg.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return latest_rows(spark, table, "trip_id", TRIP_STATUS_SCHEMA)


# ------------------------------------------------------------------------------------------
# Monthly counts


MONTHLY_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("sessions", T.LongType()),
    T.StructField("booking_sessions", T.LongType()),
    T.StructField("cancel_sessions", T.LongType()),
    T.StructField("active_users", T.LongType()),
])


def monthly_sessions_to_table(spark: SparkSession, source: str, table: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Per month of session start: sessions, booking and cancelling sessions, distinct users.
    A late row updates its own month's row."""
    stream = clean_session_stream(spark, source, _clean_folder(checkpoint), max_files_per_trigger).withColumn(
        "month", F.trunc(F.col("session_start").cast("date"), "month"))
    user_key = F.concat_ws("|", F.col("month").cast("string"), F.col("user_id").cast("string"))
    events = _keyed_events(stream, user_key, "user", F.lit(True))
    session = F.col("kind") == "session"
    trip = F.col("trip_id").isNotNull()
    agg = events.groupBy("month").agg(
        F.sum(session.cast("long")).alias("sessions"),
        F.sum((session & trip & is_false("cancellation")).cast("long")).alias("booking_sessions"),
        F.sum((session & trip & is_true("cancellation")).cast("long")).alias("cancel_sessions"),
        F.sum((F.col("kind") == "user").cast("long")).alias("active_users"))
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_changes(df.select(*MONTHLY_SCHEMA.fieldNames()).coalesce(1), table, batch_id))
    _run(writer, checkpoint)
    return latest_rows(spark, table, "month", MONTHLY_SCHEMA).orderBy("month")


def layout(root: str) -> tuple[str, str]:
    """Table and checkpoint folders of one streaming job below ``root``."""
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")
