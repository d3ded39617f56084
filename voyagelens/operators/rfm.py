"""Recency, frequency and monetary (RFM) scores of cohort users.

The classic RFM view of a customer base, as a second segmentation beside the weighted scores:

* recency: whole days from the user's last booking of a kept trip to the cohort's reference
  time (the latest session end); NULL without such a booking;
* frequency: trips booked and never cancelled;
* monetary: spend after discounts and cancellations.

Each measure is scored 1 to 5 by quintile over the cohort: the four cut points are exact
interpolated percentiles (20, 40, 60, 80), computed with the bounded multi-pass method of
:mod:`voyagelens.operators.quantiles`, and the scores are plain comparisons with those four
literals, so the scoring itself is a narrow projection with no shuffle.  A value equal to a cut
point takes the lower quintile.  Recency is reversed (recent users score 5); a NULL recency or
spend scores 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyagelens.functions.dates import whole_days
from voyagelens.operators.distributions import to_long
from voyagelens.operators.quantiles import exact_percentiles

QUINTILES = [0.2, 0.4, 0.6, 0.8]
RFM_MEASURES = {
    "recency_days": False,   # lower is better
    "frequency": True,
    "monetary": True,
}
RFM_COLUMNS = ["user_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
               "rfm_cell", "rfm_total"]


def last_kept_bookings(features: DataFrame) -> DataFrame:
    """``user_id`` and ``last_kept_booking``: start of the last session that booked a trip never cancelled."""
    kept = F.col("trip_id").isNotNull() & (F.col("cancellation_clean") == 0) & (F.col("trip_is_canceled") == 0)
    return features.where(kept).groupBy("user_id").agg(F.max("session_start").alias("last_kept_booking"))


def rfm_measures(users: DataFrame, reference_time) -> DataFrame:
    """``user_id, recency_days, frequency, monetary`` from the user mart with ``last_kept_booking``."""
    ref = F.lit(reference_time).cast("timestamp_ntz")
    return users.select(
        "user_id",
        whole_days(F.col("last_kept_booking").cast("timestamp_ntz"), ref).cast("long").alias("recency_days"),
        F.col("trips_booked_not_canceled").cast("long").alias("frequency"),
        F.col("sum_total_trip_price_after_discount_after_cancel").cast("double").alias("monetary"))


def quintile_score(col: str, cuts: list[float | None], higher_is_better: bool) -> Column:
    """1..5 by the four cut points (a value on a cut point takes the lower quintile)."""
    v = F.col(col).cast("double")
    if any(c is None for c in cuts):
        return F.lit(1)
    quintile = F.lit(5)
    for i in reversed(range(4)):
        quintile = F.when(v <= F.lit(float(cuts[i])), F.lit(i + 1)).otherwise(quintile)
    score = quintile if higher_is_better else F.lit(6) - quintile
    return F.when(v.isNull(), F.lit(1)).otherwise(score).cast("int")


def rfm_cut_points(measures: DataFrame) -> dict[str, list[float | None]]:
    """The four quintile cut points of each measure over the rows of ``measures``."""
    rows = {r["column"]: r for r in exact_percentiles(to_long(measures, list(RFM_MEASURES)), "value", QUINTILES,
                                                      keys=["column"])}
    return {m: [rows[m][f"p{i}"] if m in rows else None for i in range(len(QUINTILES))] for m in RFM_MEASURES}


def rfm_scores(users: DataFrame, reference_time) -> DataFrame:
    """Per user: the three measures, their 1..5 scores, the cell (``"545"``) and the total."""
    measures = rfm_measures(users, reference_time)
    cuts = rfm_cut_points(measures)
    scored = measures.withColumns({
        "r_score": quintile_score("recency_days", cuts["recency_days"], RFM_MEASURES["recency_days"]),
        "f_score": quintile_score("frequency", cuts["frequency"], RFM_MEASURES["frequency"]),
        "m_score": quintile_score("monetary", cuts["monetary"], RFM_MEASURES["monetary"]),
    })
    return scored.withColumns({
        "rfm_cell": F.concat(*[F.col(c).cast("string") for c in ["r_score", "f_score", "m_score"]]),
        "rfm_total": (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"),
    }).select(*RFM_COLUMNS)
