"""Trend, tile and distribution jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voyagelens.config import Settings
from voyagelens.operators import cohort as C
from voyagelens.operators import distributions as D
from voyagelens.operators import reports as R
from voyagelens.operators import scoring as S
from voyagelens.plans import pipeline as P
from voyagelens.plans.segment_jobs import customer_segmentation
from voyagelens.plans.user_jobs import user_feature_mart
from voyagelens.sources.tables import scan_tables

DEFAULT = Settings()

# Scores plotted with a distribution: all but the window-shopper indicator.
DISTRIBUTION_SCORES = [c for c in S.SCORE_COLUMNS if c != "score_window_shopper"]
AUTO_HISTOGRAM_COLUMNS = ["age", "trips_booked_not_canceled", "sum_total_trip_price_after_discount_after_cancel",
                          *DISTRIBUTION_SCORES]


def monthly_kpis(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly active users, sessions, trips and gross / retained revenue over all users."""
    features = P.all_session_features(scan_tables(spark, location), settings)
    return R.monthly_kpis(features)


def monthly_growth_kpis(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """New customers, sessions, bookings, cancellations and conversion / cancellation rates per month."""
    t = scan_tables(spark, location)
    sessions = C.deduplicate_sessions(t.sessions, ["session_id", "session_start", "trip_id", "cancellation"])
    return R.monthly_growth_kpis(sessions, t.users)


def approx_monthly_active_users(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    sessions = C.deduplicate_sessions(scan_tables(spark, location).sessions,
                                      ["session_id", "user_id", "session_start"])
    return R.approx_monthly_active_users(sessions)


def cohort_summary_statistics(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return R.summary_statistics(user_feature_mart(spark, location, settings))


def revenue_waterfall(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return R.revenue_waterfall(user_feature_mart(spark, location, settings))


def feature_histograms(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return D.feature_histograms(user_feature_mart(spark, location, settings))


def auto_histograms(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return D.auto_histograms(customer_segmentation(spark, location, settings), AUTO_HISTOGRAM_COLUMNS)


def score_quantiles(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    scored = customer_segmentation(spark, location, settings)
    return D.column_quantiles(scored, S.SCORE_COLUMNS, [settings.cheap_quantile, settings.premium_quantile])


def score_density(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return D.kernel_density(customer_segmentation(spark, location, settings), DISTRIBUTION_SCORES)
