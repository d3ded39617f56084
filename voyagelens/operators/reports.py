"""Reports over sessions, users and segments.

Each report is one grouped aggregation (with partial aggregation before its shuffle) over a
per-session or per-user table; results are small.  No report loops over segments on the
driver or collects user rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyagelens.functions.flags import is_false, is_true
from voyagelens.functions.numbers import MONEY
from voyagelens.operators.scoring import SCORE_COLUMNS

# ------------------------------------------------------------------------------------------
# Monthly trend


def retained_revenue() -> Column:
    """What a booked row of a kept trip with both a hotel and a flight brings in; NULL for other rows."""
    retained = (F.col("total_hotel_price_after_discount_after_canceled")
                + F.col("total_flight_price_after_discount_after_canceled"))
    return F.when(F.col("cancellation_clean") == 0, retained)


def monthly_kpis(features: DataFrame) -> DataFrame:
    """Per calendar month of session start (all users): active users, sessions, trips, revenue.

    Revenue sums hotel + flight per row, so a row counts only when both sides are priced; an
    empty sum is 0.  Only booked rows have revenue: a kept trip's row without a cancel flag has none.  A trip booked in one month and cancelled in another counts in both.
    """
    gross = (F.col("total_hotel_price_before_discount_before_canceled")
             + F.col("total_flight_price_before_discount_before_canceled"))
    return (features
            .withColumn("month", F.trunc(F.col("session_start").cast("date"), "month"))
            .groupBy("month")
            .agg(F.count_distinct("user_id").alias("active_users"),
                 F.count(F.lit(1)).alias("sessions"),
                 F.count_distinct("trip_id").alias("trips_booked"),
                 F.coalesce(F.sum(gross), F.lit(0)).cast(MONEY).alias("gross_revenue"),
                 F.coalesce(F.sum(retained_revenue()), F.lit(0)).cast(MONEY).alias("retained_revenue"))
            .orderBy("month"))


def approx_monthly_active_users(sessions: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per month: exact sessions (input de-duplicated) and a HyperLogLog++ estimate of users."""
    return (sessions
            .withColumn("month", F.trunc(F.col("session_start").cast("date"), "month"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.approx_count_distinct("user_id", relative_error).alias("approx_active_users"))
            .orderBy("month"))


def monthly_growth_kpis(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Per calendar month: new customers (users signing up), sessions, booking and cancelling
    sessions, conversion rate (booking / all sessions) and cancellation rate (cancelling /
    booking sessions; NULL without bookings).

    ``sessions`` must be de-duplicated.  Both sides are aggregated to one row per month with
    partial aggregation before their shuffle, so the join on month is between two tables of a
    few hundred rows.  Months with sign-ups but no session (or the reverse) appear with zeros.
    """
    trip = F.col("trip_id").isNotNull()
    activity = (sessions
                .groupBy(F.trunc(F.col("session_start").cast("date"), "month").alias("month"))
                .agg(F.count(F.lit(1)).alias("sessions"),
                     F.count_if(trip & is_false("cancellation")).alias("booking_sessions"),
                     F.count_if(trip & is_true("cancellation")).alias("cancel_sessions")))
    signups = (users.where(F.col("sign_up_date").isNotNull())
               .groupBy(F.trunc("sign_up_date", "month").alias("month"))
               .agg(F.count_distinct("user_id").alias("new_customers")))
    joined = activity.join(signups, "month", "full")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("long")
              for c in ["new_customers", "sessions", "booking_sessions", "cancel_sessions"]}
    return (joined.select("month", *[v.alias(k) for k, v in counts.items()])
            .withColumn("conversion_rate", F.try_divide(F.col("booking_sessions").cast("double"),
                                                        F.when(F.col("sessions") > 0, F.col("sessions"))))
            .withColumn("cancellation_rate",
                        F.try_divide(F.col("cancel_sessions").cast("double"),
                                     F.when(F.col("booking_sessions") > 0, F.col("booking_sessions"))))
            .orderBy("month"))


# ------------------------------------------------------------------------------------------
# Cohort tiles


SUMMARY_SUMS = ["trips_booked_all", "flights_booked_not_canceled", "sum_nights_not_canceled",
                "sum_rooms_not_canceled", "sum_seats_not_canceled", "sum_checked_bags_not_canceled",
                "sum_total_trip_price_before_discount_before_cancel",
                "sum_total_trip_price_after_discount_before_cancel",
                "sum_total_trip_price_after_discount_after_cancel"]
SUMMARY_MEANS = ["page_clicks_clicks_browsing", "page_clicks_booking", "page_clicks_canceling",
                 "ratio_during_week_trip_to_all"]


def summary_statistics(users: DataFrame, sums=SUMMARY_SUMS, means=SUMMARY_MEANS) -> DataFrame:
    """Sums and means of user-mart columns as ``(metric, statistic, value)``; NULLs skipped,
    an empty sum is 0."""
    aggs = ([F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(f"sum__{c}") for c in sums]
            + [F.avg(F.col(c).cast("double")).alias(f"mean__{c}") for c in means])
    wide = users.agg(*aggs)
    cols = [f"sum__{c}" for c in sums] + [f"mean__{c}" for c in means]
    long = wide.unpivot([], cols, "key", "value")
    return long.select(F.split("key", "__")[1].alias("metric"), F.split("key", "__")[0].alias("statistic"),
                       "value")


def revenue_waterfall(users: DataFrame) -> DataFrame:
    """Cohort revenue from gross, minus discounts, minus cancellations, to retained.

    Rows ``step`` in order gross_revenue, discounts, cancellations, retained_revenue with the
    amount (discounts and cancellations as positive amounts taken away).
    """
    totals = users.agg(
        F.coalesce(F.sum("sum_total_trip_price_before_discount_before_cancel"), F.lit(0)).cast(MONEY).alias("g"),
        F.coalesce(F.sum("sum_total_trip_price_after_discount_before_cancel"), F.lit(0)).cast(MONEY).alias("n"),
        F.coalesce(F.sum("sum_total_trip_price_after_discount_after_cancel"), F.lit(0)).cast(MONEY).alias("r"))
    steps = F.array(
        F.struct(F.lit(1).alias("ord"), F.lit("gross_revenue").alias("step"), F.col("g").alias("amount")),
        F.struct(F.lit(2).alias("ord"), F.lit("discounts").alias("step"), (F.col("g") - F.col("n")).cast(MONEY).alias("amount")),
        F.struct(F.lit(3).alias("ord"), F.lit("cancellations").alias("step"), (F.col("n") - F.col("r")).cast(MONEY).alias("amount")),
        F.struct(F.lit(4).alias("ord"), F.lit("retained_revenue").alias("step"), F.col("r").alias("amount")))
    return totals.select(F.inline(steps)).orderBy("ord").select("step", "amount")


# ------------------------------------------------------------------------------------------
# Segments


def segment_sizes(assigned: DataFrame) -> DataFrame:
    """Users per segment, the cohort total and the share, largest segment first."""
    counts = assigned.groupBy("final_group").agg(F.count(F.lit(1)).alias("users"))
    # The window holds one row per segment of the model, a fixed handful.
    total = F.sum("users").over(Window.partitionBy(F.lit(1)))
    return (counts.withColumn("total", total.cast("long"))
            .withColumn("share", F.col("users") / F.col("total"))
            .orderBy(F.desc("users"), "final_group"))


PROFILE_MEANS = {
    "avg_age": "age",
    "ratio_married": "is_married",
    "ratio_has_children": "has_children_clean",
    "avg_trips_booked": "trips_booked_not_canceled",
    "avg_cancellation_rate": "cancellation_rate",
    "ratio_during_week_trips": "ratio_during_week_trip_to_all",
    "ratio_weekend_trips": "ratio_weekend_trip_to_all",
    "ratio_cheap_bookings": "ratio_cheap_hotels_flights_booked_to_all",
    "ratio_premium_bookings": "ratio_premium_hotels_flights_booked_to_all",
}


def segment_members(assigned: DataFrame, segments: list[str]) -> DataFrame:
    """Rows of users assigned to one of ``segments`` (a filter Spark pushes below the scoring
    projection), e.g. to compare a few segments side by side."""
    return assigned.where(F.col("final_group").isin(list(segments)))


def segment_profile(assigned: DataFrame) -> DataFrame:
    """Per segment: size, modal gender and country (smallest value on ties), spend sum (0 when
    all NULL) and mean, and means of age, family flags and behaviour ratios."""
    spend = F.col("sum_total_trip_price_after_discount_after_cancel")
    return assigned.groupBy("final_group").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.col("age").cast("double")).alias("avg_age"),
        F.mode("gender", deterministic=True).alias("most_common_gender"),
        F.avg(F.col("is_married").cast("double")).alias("ratio_married"),
        F.avg(F.col("has_children_clean").cast("double")).alias("ratio_has_children"),
        F.mode("home_country", deterministic=True).alias("most_common_home_country"),
        F.avg(F.col("trips_booked_not_canceled").cast("double")).alias("avg_trips_booked"),
        F.coalesce(F.sum(spend), F.lit(0)).cast(MONEY).alias("total_trip_spend"),
        F.avg(spend.cast("double")).alias("avg_trip_spend"),
        *[F.avg(F.col(src).cast("double")).alias(name) for name, src in list(PROFILE_MEANS.items())[4:]],
    ).orderBy(F.desc("users"), "final_group")


# Metric rows of the transposed report: profile column and format.
REPORT_ROWS = [("users", "int"), ("share", "pct"), ("avg_age", "num"), ("most_common_gender", "text"), ("ratio_married", "pct"),
               ("ratio_has_children", "pct"), ("most_common_home_country", "text"), ("avg_trips_booked", "num"),
               ("total_trip_spend", "num"), ("avg_trip_spend", "num"), ("avg_cancellation_rate", "pct"),
               ("ratio_during_week_trips", "pct"), ("ratio_weekend_trips", "pct"), ("ratio_cheap_bookings", "pct"),
               ("ratio_premium_bookings", "pct")]


def _fmt(col: str, kind: str):
    c = F.col(col)
    if kind == "int":
        return c.cast("string")
    if kind == "text":
        return c
    if kind == "num":
        text = F.format_string("%.2f", F.bround(c.cast("double"), 2))
    else:
        text = F.concat(F.format_string("%.1f", F.bround(c.cast("double") * 100, 1)), F.lit("%"))
    return F.when(c.isNotNull(), text)


def segment_report(profile: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """The profile transposed: one row per metric, one text column per segment, segments ordered
    by size (largest first).  Counts as integers, means as 2-place numbers, shares as 1-place
    percentages.  ``labels`` (segment, label) renames the segment columns.

    The pivot needs the segment names up front; they are read from the profile, which has one
    row per segment of the model.
    """
    everyone = Window.partitionBy()  # the profile has one row per segment
    named = profile.withColumn("share", F.col("users") / F.sum("users").over(everyone))
    if labels is not None:
        named = (named.join(labels.select(F.col("segment").alias("final_group"), "label"), "final_group", "left")
                 .withColumn("final_group", F.coalesce("label", "final_group")))
    order = [r["final_group"] for r in named.orderBy(F.desc("users"), "final_group").select("final_group").collect()]
    cells = named.select("final_group", F.array(*[
        F.struct(F.lit(i).alias("ord"), F.lit(col).alias("metric"), _fmt(col, kind).alias("value"))
        for i, (col, kind) in enumerate(REPORT_ROWS)]).alias("cells"))
    long = cells.select("final_group", F.inline("cells"))
    return (long.groupBy("ord", "metric").pivot("final_group", order).agg(F.first("value"))
            .orderBy("ord").drop("ord"))


def score_correlations(scored: DataFrame, scores: list[str] = SCORE_COLUMNS) -> DataFrame:
    """Pearson correlation of every score pair as ``(score_a, score_b, i, j, r)``.

    One aggregation of co-moments per pair; each pair drops the rows where either score is
    NULL.  A constant score gives NULL correlations instead of an error.
    """
    aggs = []
    for i, a in enumerate(scores):
        for j, b in enumerate(scores):
            if j > i:
                continue
            sxy = F.regr_sxy(F.col(a), F.col(b))
            sxx = F.regr_sxx(F.col(a), F.col(b))
            syy = F.regr_syy(F.col(a), F.col(b))
            aggs.append(F.try_divide(sxy, F.sqrt(sxx * syy)).alias(f"r_{i}_{j}"))
    wide = scored.agg(*aggs)
    cells = []
    for i, a in enumerate(scores):
        for j, b in enumerate(scores):
            src = f"r_{i}_{j}" if j <= i else f"r_{j}_{i}"
            cells.append(F.struct(F.lit(a).alias("score_a"), F.lit(b).alias("score_b"), F.lit(i).alias("i"),
                                  F.lit(j).alias("j"),
                                  F.when(~F.isnan(F.col(src)), F.col(src)).alias("r")))
    return wide.select(F.inline(F.array(*cells)))


def strong_pairs(matrix: DataFrame, threshold: float) -> DataFrame:
    """Lower-triangle pairs (row after column) with |r| above the threshold."""
    return (matrix.where((F.col("i") > F.col("j")) & (F.abs("r") > threshold))
            .select("score_a", "score_b", "r").orderBy("score_a", "score_b"))


def segment_score_means(scored: DataFrame, scores: list[str] = SCORE_COLUMNS) -> DataFrame:
    """Mean of each score within each segment, long format ``(final_group, score, mean)``."""
    wide = scored.groupBy("final_group").agg(*[F.avg(c).alias(c) for c in scores])
    return wide.unpivot(["final_group"], scores, "score", "mean").orderBy("final_group", "score")


TRIP_MEASURES = ["nights_clean", "rooms", "seats", "checked_bags"]


def kept_trips(mart_with_segment: DataFrame) -> DataFrame:
    """Rows of trips never cancelled, projected to session, segment and the four measures."""
    return (mart_with_segment.where(F.col("trip_id").isNotNull() & (F.col("trip_is_canceled") == 0))
            .select("session_id", "final_group", *TRIP_MEASURES))


def trip_measures_long(kept: DataFrame) -> DataFrame:
    """One row per kept session and measure (NULL values kept)."""
    return kept.unpivot(["session_id", "final_group"], TRIP_MEASURES, "variable", "value")


def segment_mix(long: DataFrame) -> DataFrame:
    """For each value of each measure, the number and share of kept trips per segment.

    The share window is partitioned by (measure, value) and holds one row per segment.
    """
    counts = (long.where(F.col("value").isNotNull())
              .groupBy("variable", "value", "final_group").agg(F.count(F.lit(1)).alias("n")))
    return (counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("variable", "value")))
            .orderBy("variable", "value", "final_group"))


# ------------------------------------------------------------------------------------------
# Categorical frequencies


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, n)`` for integer-coded columns; NULLs dropped."""
    long = df.select(*[F.col(c).cast("int").alias(c) for c in columns]).unpivot([], columns, "column_name", "value")
    return (long.where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("column_name", "value"))


def top_categories(df: DataFrame, columns: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of each text column, ties to the smaller value.

    The rank filter over a row-number window is planned with a partial per-task group limit
    before the shuffle, so no task ever holds all distinct values of a column.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot([], columns, "column_name", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("column_name", "value", "n", F.col("rank").cast("int").alias("rank"))
            .orderBy("column_name", "rank"))


# ------------------------------------------------------------------------------------------
# Dashboard


def user_months(features: DataFrame) -> DataFrame:
    """Sessions, bookings, cancellations and retained revenue per user and calendar month."""
    trip = F.col("trip_id").isNotNull()
    return (features.groupBy("user_id", F.trunc(F.col("session_start").cast("date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(trip & (F.col("cancellation_clean") == 0)).alias("booking_sessions"),
                 F.count_if(trip & (F.col("cancellation_clean") == 1)).alias("cancel_sessions"),
                 F.coalesce(F.sum(retained_revenue()), F.lit(0)).cast(MONEY).alias("retained_revenue")))


def performance_dashboard(months: DataFrame) -> DataFrame:
    """All subtotals over ``month``, ``final_group`` and ``home_country`` of stored user months with their user's dimensions.

    A dimension summed over is NULL.  Users are distinct rows of a user month, and of a user over all
    months, so active users are plain counts and no distinct count is expanded over the subtotals.
    """
    def subtotals(rows: DataFrame, month: list[str]) -> DataFrame:
        sums = [F.sum(c).cast(t).alias(c) for c, t in (("sessions", "long"), ("booking_sessions", "long"),
                                                       ("cancel_sessions", "long"), ("retained_revenue", MONEY))]
        sets = [[*month, *rest] for rest in (["final_group", "home_country"], ["final_group"], ["home_country"], [])]
        found = rows.groupingSets(sets, *month, "final_group", "home_country").agg(F.count(F.lit(1)).alias("active_users"), *sums)
        shown = F.col("month") if month else F.lit(None).cast("date")
        return found.select(shown.alias("month"), "final_group", "home_country", "active_users", *[c for c in rows.columns if c in MEASURES])

    users = months.groupBy("user_id", "final_group", "home_country").agg(*[F.sum(c).alias(c) for c in MEASURES])
    return subtotals(months, ["month"]).unionByName(subtotals(users, []))


MEASURES = ["sessions", "booking_sessions", "cancel_sessions", "retained_revenue"]
