"""Physical plans keep the properties the jobs rely on at scale: no cartesian products or
nested-loop joins, no Python UDFs, and filters and column pruning pushed into the Parquet scans."""

import os

import pytest

from voyagelens.config import Settings
from voyagelens.plans import customer_jobs, pipeline, quality_jobs, report_jobs, segment_jobs, session_jobs, user_jobs
from voyagelens.sources.tables import scan_tables

JOBS = [
    session_jobs.session_feature_mart, session_jobs.running_session_count, session_jobs.trip_facts,
    session_jobs.orphan_trip_references, session_jobs.hotel_prices, user_jobs.user_session_metrics,
    user_jobs.top_user_categories, segment_jobs.customer_segmentation, segment_jobs.segment_mix,
    segment_jobs.rfm_scores, report_jobs.monthly_kpis, report_jobs.monthly_growth_kpis,
    report_jobs.score_density, quality_jobs.anomaly_audit, customer_jobs.repeat_booking_retention,
    customer_jobs.booking_journeys, customer_jobs.win_back_list, customer_jobs.loyalty_status_levels,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tables_read(df) -> set[str]:
    """Names of the input tables that the optimised plan reads."""
    return {part.removesuffix(".parquet") for path in df.inputFiles() for part in path.split("/") if part.endswith(".parquet")}


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_pairwise_joins_or_python_in_plans(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_cutoff_and_projection_reach_the_sessions_scan(spark, data_dir):
    df = session_jobs.running_session_count(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(session_start,2023-01-05T00:00)" in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("page_clicks" not in line and "hotel_discount_amount" not in line for line in scans)


NO_HOTELS = [session_jobs.booking_lead_time, session_jobs.travel_duration_days, session_jobs.flight_distance_km,
             session_jobs.weekend_trip_flag, session_jobs.weekday_trip_flag, session_jobs.flight_prices,
             session_jobs.flight_unit_prices, user_jobs.user_booking_metrics, user_jobs.user_flight_metrics]


@pytest.mark.parametrize("job", NO_HOTELS, ids=lambda j: j.__name__)
def test_flight_features_leave_hotels_unread(spark, data_dir, job):
    assert "hotels" not in _tables_read(job(spark, os.path.join(data_dir, "sf0.001")))


def test_attributes_leave_products_unread(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    assert not {"hotels", "flights"} & _tables_read(user_jobs.user_attributes(spark, location))
    assert {"hotels", "flights"} <= _tables_read(user_jobs.user_hotel_metrics(spark, location))


# Small tables count as large ones: no broadcasts, many partitions, and a low limit for skew.
TIGHT = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
         "spark.sql.shuffle.partitions": "24", "spark.sql.adaptive.coalescePartitions.enabled": "false",
         "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
         "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}


@pytest.fixture
def tight(spark):
    before = {key: spark.conf.get(key, None) for key in TIGHT}
    for key, value in TIGHT.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_sessions_of_a_hot_user_are_split_between_tasks(tight, data_dir):
    mart = pipeline.build_session_mart(scan_tables(tight, os.path.join(data_dir, "sf0.01")), Settings(), staged=False)
    mart.frame.collect()
    plan = _plan(mart.frame)
    users = [line for line in plan.splitlines() if "SortMergeJoin" in line and "[user_id" in line]
    assert users and any("skew=true" in line for line in users), users
