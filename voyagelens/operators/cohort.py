"""Session de-duplication, the active cohort and per-user session numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyagelens.config import Settings


def deduplicate_sessions(sessions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``session_id``.

    Rows sharing a ``session_id`` are identical copies, so a plain ``distinct`` over the needed
    columns (which must include ``session_id``) removes them.  Unlike keeping the first copy per
    key, which needs a sort-based aggregate over string columns, ``distinct`` is a hash
    aggregate with map-side partial de-duplication, and its shuffle hashes whole rows, so no key
    (not even a hot user's) concentrates in one partition.
    """
    if columns is not None:
        if "session_id" not in columns:
            raise ValueError("the projection must keep session_id")
        sessions = sessions.select(*columns)
    return sessions.distinct()


def sessions_since(sessions: DataFrame, settings: Settings) -> DataFrame:
    """Sessions starting at or after the cutoff (a filter the Parquet scan can use)."""
    return sessions.where(_since_cutoff(settings))


def active_cohort(sessions: DataFrame, settings: Settings) -> DataFrame:
    """Users with more than ``min_sessions_exclusive`` distinct sessions since the cutoff.

    ``sessions`` must already be de-duplicated.  Output: ``user_id``, ``sessions_since_cutoff``
    and ``sessions_all`` (all the user's sessions, earlier ones included).  One grouped count
    with partial aggregation; a user owning a third of all rows costs one partial row per task.
    """
    return _members(sessions, settings, F.count(F.lit(1)).alias("sessions_all"))


def _since_cutoff(settings: Settings) -> Column:
    return F.col("session_start") >= F.lit(settings.cutoff).cast("timestamp_ntz")


def _members(sessions: DataFrame, settings: Settings, *measures: Column) -> DataFrame:
    return (sessions.groupBy("user_id")
            .agg(F.count_if(_since_cutoff(settings)).alias("sessions_since_cutoff"), *measures)
            .where(F.col("sessions_since_cutoff") > settings.min_sessions_exclusive))


def cohort_activity(sessions: DataFrame, settings: Settings) -> DataFrame:
    """Per cohort user, what the whole cohort's statistics need: ``last_session_end`` and
    ``browsing_canceled`` (1 if any session without a trip has a cancel flag).

    One grouped aggregate gives both together with membership, so no join with the sessions is
    needed for them.  With ``corrected`` only sessions since the cutoff count.
    """
    counted = _since_cutoff(settings) if settings.corrected else F.lit(True)
    canceled = F.col("trip_id").isNull() & F.col("cancellation").eqNullSafe(True)
    return _members(sessions, settings, F.max(F.when(counted, F.col("session_end"))).alias("last_session_end"),
                    F.max(F.when(counted, canceled.cast("int"))).alias("browsing_canceled"))


def cohort_sessions(sessions: DataFrame, cohort: DataFrame, settings: Settings) -> DataFrame:
    """All sessions of cohort users (left semi join on ``user_id``).

    By default earlier sessions of cohort users stay in, as originally defined; with
    ``corrected`` only sessions since the cutoff are kept.  ``cohort`` should be a stored table:
    adaptive execution splits a hot user's sessions only if both sides of the join come straight
    from their shuffles.
    """
    kept = sessions.join(cohort.select("user_id"), "user_id", "left_semi")
    return sessions_since(kept, settings) if settings.corrected else kept


def running_session_count(sessions: DataFrame, settings: Settings, bucket: str = "minute") -> DataFrame:
    """Number each user's sessions since the cutoff in start order; tied starts share a number.

    ``number_of_sessions`` of a row is the count of the user's sessions starting at or before it.
    A plain window partitioned by user would put every session of a hot user into one task, so
    the count is a distributed prefix sum instead:

    1. the sessions are counted per (user, start time), with partial aggregation, so any number
       of sessions sharing a start time collapses to one row;
    2. inside each (user, time bucket) slice, a window sums those counts up to each start time;
    3. per user, the sizes of earlier slices are added; that table has one row per user and
       active bucket, bounded by the time span rather than by the data volume;
    4. the counts join back to the sessions on (user, start time), a many-to-one join whose
       skewed partitions adaptive execution splits.
    """
    rows = sessions_since(sessions, settings).select("session_id", "user_id", "session_start")
    starts = (rows.groupBy("user_id", "session_start").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_bucket", F.date_trunc(bucket, "session_start")))
    local = starts.withColumn(
        "_local",
        F.sum("_n").over(Window.partitionBy("user_id", "_bucket").orderBy("session_start")))
    slice_sizes = starts.groupBy("user_id", "_bucket").agg(F.sum("_n").alias("_size"))
    offsets = slice_sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.partitionBy("user_id").orderBy("_bucket")
                                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    counts = (local.join(offsets.select("user_id", "_bucket", "_offset"), ["user_id", "_bucket"])
              .select("user_id", "session_start",
                      (F.col("_local") + F.col("_offset")).cast("long").alias("number_of_sessions")))
    return (rows.join(counts, ["user_id", "session_start"])
            .select("session_id", "user_id", "number_of_sessions"))
