"""What customers do over time: return visits, journeys to a booking, loyalty points and lost customers.

A user may own a large share of all sessions, so no window covers a user's whole history.  Running
totals add up a user's days first, at most one row per day, and then look into single days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyagelens.functions.dates import whole_days
from voyagelens.functions.flags import is_false, is_true
from voyagelens.functions.numbers import MONEY
from voyagelens.runtime import one_row


def _earlier_days(rows: DataFrame, value: str) -> DataFrame:
    """Per ``user_id`` and ``day``, the sum of ``value`` on the user's earlier days (``before``) and up to it (``until``)."""
    days = rows.groupBy("user_id", "day").agg(F.sum(value).alias("of_day"))
    total = F.sum("of_day").over(Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("until", total).select("user_id", "day", "until", (F.col("until") - F.col("of_day")).alias("before"))


def kept_booking_sessions(sessions: DataFrame) -> DataFrame:
    """Booking sessions of trips that no session cancels; ``sessions`` must be de-duplicated.

    The status is found among the few sessions of each trip.
    """
    canceled = F.max(is_true("cancellation")).over(Window.partitionBy("trip_id"))
    return (sessions.where(F.col("trip_id").isNotNull()).withColumn("_canceled", canceled)
            .where(~F.col("_canceled") & is_false("cancellation")).drop("_canceled"))


def repeat_booking_retention(sessions: DataFrame) -> DataFrame:
    """Per month of a customer's first kept booking, how many book again in each later month.

    Every month up to the last one with any session has a row, also without returning customers.
    """
    month = F.trunc(F.col("session_start").cast("date"), "month")
    months = kept_booking_sessions(sessions).select("user_id", month.alias("month")).distinct()
    customers = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    returning = (customers.select("cohort_month", F.explode("months").alias("month"))
                 .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
                 .agg(F.count(F.lit(1)).alias("returning_customers")))
    last = F.lit(one_row(sessions.agg(F.max(month).alias("month")))["month"]).cast("date")
    grid = returning.where("months_since = 0").select(
        "cohort_month", F.col("returning_customers").alias("customers"),
        F.explode(F.sequence(F.lit(0), F.months_between(last, "cohort_month").cast("int"))).alias("months_since"))
    found = F.coalesce("returning_customers", F.lit(0).cast("long"))
    return (grid.join(returning, ["cohort_month", "months_since"], "left")
            .select("cohort_month", "months_since", "customers", found.alias("returning_customers"),
                    (found / F.col("customers")).alias("retention_rate")))


def booking_journeys(sessions: DataFrame) -> DataFrame:
    """One row per journey: a user's visits up to and including the next booking, or those since the last one.

    ``sessions`` must be de-duplicated; equal start times are ordered by session id.
    """
    booked = F.col("trip_id").isNotNull() & is_false("cancellation")
    rows = sessions.select("user_id", "session_id", "session_start", "trip_id", "page_clicks",
                           F.col("session_start").cast("date").alias("day"), booked.cast("int").alias("booked"))
    in_day = Window.partitionBy("user_id", "day").orderBy("session_start", "session_id").rowsBetween(Window.unboundedPreceding, -1)
    numbered = (rows.withColumn("earlier", F.coalesce(F.sum("booked").over(in_day), F.lit(0)))
                .join(_earlier_days(rows, "booked"), ["user_id", "day"])
                .withColumn("journey", (1 + F.col("before") + F.col("earlier")).cast("int")))
    return (numbered.groupBy("user_id", "journey")
            .agg(F.min("session_start").alias("started_at"), F.max(F.when(F.col("booked") == 1, F.col("session_start"))).alias("booked_at"),
                 F.max(F.when(F.col("booked") == 1, F.col("trip_id"))).alias("trip_id"), F.count(F.lit(1)).alias("visits"),
                 F.sum("page_clicks").cast("long").alias("page_clicks"))
            .withColumn("days_to_book", whole_days("started_at", "booked_at").cast("int")))


def loyalty_points(features: DataFrame) -> DataFrame:
    """``user_id``, ``session_start`` and ``points`` of each kept booking: one point per USD paid for the trip."""
    paid = [F.coalesce(F.col(f"total_{product}_price_after_discount_after_canceled"), F.lit(0).cast(MONEY)) for product in ("flight", "hotel")]
    return (features.where(F.col("trip_id").isNotNull() & (F.col("trip_is_canceled") == 0) & (F.col("cancellation_clean") == 0))
            .select("user_id", "session_start", (paid[0] + paid[1]).cast(MONEY).alias("points")))


def loyalty_status_levels(bookings: DataFrame, needs: dict[str, int]) -> DataFrame:
    """Points, level and the booking time at which each customer reached it.

    ``bookings`` comes from :func:`loyalty_points`; store it before, as it is read several times.  ``needs`` names
    the levels with their points, lowest first.
    """
    def of_levels(points: Column, value) -> Column:
        """``value`` of the highest level whose need is at most ``points``."""
        return F.coalesce(*[F.when(points >= need, value(name, need)) for name, need in reversed(needs.items())])

    total = F.col("points")
    users = bookings.groupBy("user_id").agg(F.sum("points").cast(MONEY).alias("points")).select(
        "user_id", "points", of_levels(total, lambda name, _: F.lit(name)).alias("status_level"),
        of_levels(total, lambda _, need: F.lit(need)).alias("need"),
        F.coalesce(*[F.when(total < need, F.lit(need) - total) for need in needs.values()]).cast(MONEY).alias("points_to_next"))
    rows = bookings.withColumn("day", F.col("session_start").cast("date"))
    reached = (_earlier_days(rows, "points").join(users.select("user_id", "need"), "user_id")
               .where((F.col("before") < F.col("need")) & (F.col("until") >= F.col("need"))))
    # only the day on which a user reaches the level is looked into
    times = rows.join(reached, ["user_id", "day"]).groupBy("user_id", "need", "before", "session_start").agg(F.sum("points").alias("of_time"))
    running = F.col("before") + F.sum("of_time").over(Window.partitionBy("user_id").orderBy("session_start"))
    since = (times.withColumn("running", running).where(F.col("running") >= F.col("need"))
             .groupBy("user_id").agg(F.min("session_start").alias("level_since")))
    return users.join(since, "user_id", "left").select("user_id", "points", "status_level", "level_since", "points_to_next")


def win_back_list(features: DataFrame) -> DataFrame:
    """Users who cancelled every trip they booked, with the revenue lost and the last destination given up.

    ``last_destination`` belongs to the latest cancelling session; on equal times the smallest trip id decides.
    Users who kept a trip or only browsed are absent.
    """
    trip = features.where(F.col("trip_id").isNotNull())
    amounts = [F.coalesce(F.col(f"total_{product}_price_after_discount_before_canceled"), F.lit(0).cast(MONEY)) for product in ("flight", "hotel")]
    per_trip = trip.groupBy("user_id", "trip_id").agg(
        F.max("trip_is_canceled").alias("canceled"), F.sum(amounts[0] + amounts[1]).alias("lost"),
        F.max(F.when(F.col("cancellation_clean") == 1, F.col("session_start"))).alias("canceled_at"), F.max("destination").alias("destination"))
    # the distance to a late time orders the latest first, as trip ids are wanted smallest first
    latest = F.struct((F.to_timestamp_ntz(F.lit("9999-12-31 00:00:00")) - F.col("canceled_at")).alias("age"), "trip_id", "canceled_at", "destination")
    return (per_trip.groupBy("user_id")
            .agg(F.min("canceled").alias("all_canceled"), F.count(F.lit(1)).alias("trips_canceled"),
                 F.sum("lost").cast(MONEY).alias("lost_revenue"), F.min(F.when(F.col("canceled_at").isNotNull(), latest)).alias("last"))
            .where("all_canceled = 1")
            .select("user_id", "trips_canceled", "lost_revenue", F.col("last.canceled_at").alias("last_canceled_at"),
                    F.col("last.destination").alias("last_destination")))
