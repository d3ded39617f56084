"""Jobs over scored and segmented users: scores, segments, labels, perks and segment analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelens.config import Settings
from voyagelens.operators import clustering as K
from voyagelens.operators import reports as R
from voyagelens.operators import rfm as RFM
from voyagelens.operators import scoring as S
from voyagelens.operators import sessions as SX
from voyagelens.plans import pipeline as P
from voyagelens.runtime import fresh_path, stage
from voyagelens.sources.files import read_csv, write_csv
from voyagelens.sources.tables import perk_catalog, scan_tables

DEFAULT = Settings()


def customer_segmentation(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every cohort user with the user mart, helper columns, eight scores and ``final_group``."""
    return P.build_scored_users(scan_tables(spark, location), settings)


def segment_scores(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return customer_segmentation(spark, location, settings).select("user_id", *S.SCORE_COLUMNS)


def assign_segments(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return customer_segmentation(spark, location, settings).select("user_id", *S.SCORE_COLUMNS, "final_group")


def segment_labels(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    assigned = customer_segmentation(spark, location, settings).select("user_id", "final_group")
    return S.segment_labels(assigned, perk_catalog(spark, location)).select("user_id", "final_group", "label")


def perk_assignment_export(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write ``user_id, final_group, perk`` as CSV with a header and return the written file read back."""
    assigned = customer_segmentation(spark, location, settings)
    perks = S.segment_perks(assigned, perk_catalog(spark, location))
    path = fresh_path(spark, "segment-perks-csv")
    write_csv(perks, path)
    schema = "user_id bigint, final_group string, perk string"
    return read_csv(spark, path, schema)


def segment_sizes(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return R.segment_sizes(customer_segmentation(spark, location, settings))


def segment_profile(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return R.segment_profile(customer_segmentation(spark, location, settings))


def segment_analysis_report(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    profile = R.segment_profile(customer_segmentation(spark, location, settings))
    return R.segment_report(profile, perk_catalog(spark, location))


def score_correlations(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return R.score_correlations(customer_segmentation(spark, location, settings))


def strong_score_pairs(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    matrix = R.score_correlations(customer_segmentation(spark, location, settings))
    return R.strong_pairs(matrix, settings.strong_correlation)


def segment_score_means(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return R.segment_score_means(customer_segmentation(spark, location, settings))


def _sessions_with_segment(spark, location, settings) -> DataFrame:
    """The cohort session mart with each user's segment (left join on ``user_id``)."""
    t = scan_tables(spark, location)
    mart = P.build_session_mart(t, settings)
    segments = P.build_scored_users(t, settings, mart=mart).select("user_id", "final_group")
    return mart.with_thresholds.join(segments, "user_id", "left")


def session_drilldown_by_segment(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Kept trip sessions with their user's segment, the four trip measures and the discount amounts."""
    joined = SX.discount_amounts(_sessions_with_segment(spark, location, settings), settings)
    kept = joined.where(F.col("trip_id").isNotNull() & (F.col("trip_is_canceled") == 0))
    return kept.select("session_id", "user_id", "trip_id", "final_group", *R.TRIP_MEASURES,
                       "total_hotel_discount_before_canceled", "total_flight_discount_before_canceled")


def trip_measures_long(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return R.trip_measures_long(R.kept_trips(_sessions_with_segment(spark, location, settings)))


def segment_mix(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    long = R.trip_measures_long(R.kept_trips(_sessions_with_segment(spark, location, settings)))
    return R.segment_mix(long)


def rfm_scores(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    """Recency, frequency and monetary quintile scores of every cohort user.

    The user mart is staged because the percentile passes and the scoring each read it.
    """
    t = scan_tables(spark, location)
    mart = P.build_session_mart(t, settings)
    users = P.build_user_mart(t, settings, mart).join(RFM.last_kept_bookings(mart.frame), "user_id", "left")
    users = stage(users, "user-mart")
    return RFM.rfm_scores(users, mart.last_session_date)


def kmeans_user_clusters(spark: SparkSession, location: str, settings: Settings = DEFAULT) -> DataFrame:
    return K.kmeans_clusters(customer_segmentation(spark, location, settings))

