"""Hand-built sessions (made up for the tests) covering the pricing, cancellation and
repair rules, including NULL flags, copies and missing product rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from voyagelens.config import Settings
from voyagelens.operators import cohort as C
from voyagelens.operators import sessions as SX
from voyagelens.operators import users as U
from voyagelens.schemas import FLIGHTS, HOTELS, SESSIONS, USERS

T = dt.datetime
D = Decimal


def sess(sid, user, trip, start, cancel=False, fd=False, fda=None, hd=False, hda=None, fb=True, hb=True, end=None):
    return (sid, user, trip, start, end or start + dt.timedelta(minutes=10), 5, fd, fda, hd, hda, fb, hb, cancel)


@pytest.fixture
def tables(spark):
    sessions = [
        # trip A: booked with both products, later cancelled
        sess("s1", 1, "A", T(2023, 2, 1, 9), fda=D("0.10"), hd=True, hda=D("0.25")),
        sess("s2", 1, "A", T(2023, 2, 5, 9), cancel=True),
        # trip B: kept, hotel nights 0 with a round-trip flight -> repaired from the flight
        sess("s3", 1, "B", T(2023, 2, 10, 9), hd=True, hda=D("0.25")),
        sess("s3", 1, "B", T(2023, 2, 10, 9), hd=True, hda=D("0.25")),   # exact copy
        # trip C: kept, nights -1, one-way flight -> median nights
        sess("s4", 2, "C", T(2023, 2, 11, 9)),
        # trip D: kept, positive nights without return -> feeds the median
        sess("s5", 2, "D", T(2023, 2, 12, 9)),
        sess("s6", 2, "E", T(2023, 2, 13, 9)),
        sess("s7", 2, "F", T(2023, 2, 14, 9)),
        # browsing rows, one with a cancel flag and one with a NULL cancel flag
        sess("s8", 2, None, T(2023, 2, 15, 9), fb=False, hb=False),
        sess("s9", 2, None, T(2023, 2, 16, 9), cancel=True, fb=False, hb=False),
        sess("s10", 3, None, T(2023, 2, 17, 9), cancel=None, fb=False, hb=False),
        # trip G: booked but has no product rows at all
        sess("s11", 3, "G", T(2023, 2, 18, 9)),
    ]
    flights = [
        ("A", "X", "paris", "CDG", 2, True, T(2023, 3, 1, 8), T(2023, 3, 4, 8), 1, "air", 0.0, 90.0, D("200.00")),
        ("B", "X", "rome", "FCO", 0, True, T(2023, 3, 3, 8), T(2023, 3, 6, 20), 0, "air", 10.0, 10.0, D("100.00")),
        ("C", "X", "oslo", "OSL", 1, False, T(2023, 3, 4, 8), None, 0, "air", 10.0, 10.0, D("50.00")),
    ]
    hotels = [
        ("A", "h", 3, 2, T(2023, 3, 1, 15), T(2023, 3, 4, 11), D("100.00")),
        ("B", "h", 0, 1, T(2023, 3, 3, 15), T(2023, 3, 6, 11), D("80.00")),
        ("C", "h", -1, 1, T(2023, 3, 4, 15), T(2023, 3, 6, 11), D("60.00")),
        ("D", "h", 4, 1, T(2023, 3, 4, 15), T(2023, 3, 8, 11), D("60.00")),
        ("E", "h", 2, 1, T(2023, 3, 4, 15), T(2023, 3, 6, 11), D("60.00")),
        ("F", "h", 7, 1, T(2023, 3, 4, 15), T(2023, 3, 11, 11), D("60.00")),
    ]
    users = [(1, dt.date(1990, 1, 1), "F", True, False, "usa", "boston", "BOS", 0.0, 0.0, dt.date(2022, 1, 1)),
             (2, None, None, None, None, "usa", "nyc", "JFK", None, None, dt.date(2022, 1, 1))]
    return (spark.createDataFrame(sessions, SESSIONS), spark.createDataFrame(users, USERS),
            spark.createDataFrame(flights, FLIGHTS), spark.createDataFrame(hotels, HOTELS))


def features(tables, settings=Settings()):
    sessions, users, flights, hotels = tables
    s = C.deduplicate_sessions(sessions)
    med = SX.median_nights_no_return(s, flights, hotels).first()[0]
    e = SX.enrich_sessions(s, flights, hotels, settings, users=users, median_nights=med)
    return {r["session_id"]: r for r in SX.session_features(e, settings, None).collect()}, med


def test_row_per_distinct_session(tables):
    rows, _ = features(tables)
    assert len(rows) == 11


def test_median_is_lower_middle_of_positive_one_way_nights(tables):
    # one-way or flightless booked trips with nights > 0: D=4, E=2, F=7 -> sorted 2, 4, 7 -> 4
    _, med = features(tables)
    assert med == 4


def test_hotel_prices_of_a_cancelled_trip(tables):
    rows, _ = features(tables)
    r = rows["s1"]
    assert r["total_hotel_price_before_discount_before_canceled"] == D("600.0000")
    assert r["total_hotel_price_after_discount_before_canceled"] == D("450.0000")
    assert r["total_hotel_price_after_discount_after_canceled"] is None
    assert r["hotel_price_per_room_after_discount_after_canceled"] is None
    assert r["total_flight_price_after_discount_before_canceled"] == D("180.0000")
    assert r["total_flight_price_after_discount_after_canceled"] is None
    assert rows["s2"]["total_hotel_price_before_discount_before_canceled"] is None


def test_nights_repair(tables):
    rows, _ = features(tables)
    assert rows["s3"]["nights_clean"] == 3           # 3 days 12 hours from departure to return
    assert rows["s4"]["nights_clean"] == 4           # the median
    assert rows["s5"]["nights_clean"] == 4           # valid nights stay


def test_zero_seats_give_null_unit_prices(tables):
    rows, _ = features(tables)
    assert rows["s3"]["flight_price_per_seat_after_discount_after_canceled"] is None


def test_unit_price_per_km_as_defined(tables):
    rows, _ = features(tables)
    # user 2 has no home coordinates, so no distance and no per-km price
    assert rows["s4"]["flight_price_per_seat_per_km_after_discount_after_canceled"] is None
    assert rows["s4"]["flight_price_per_seat_after_discount_after_canceled"] == pytest.approx(50.0)


def test_browsing_rows_share_a_cancel_status(spark, tables):
    sessions, users, flights, hotels = tables
    s = C.deduplicate_sessions(sessions)
    flag = SX.browsing_cancel_flag(s, Settings())
    assert flag == 1
    assert SX.browsing_cancel_flag(s, Settings(corrected=True)) == 0


def test_categories(tables):
    rows, _ = features(tables)
    assert rows["s1"]["session_category"] == "booking"
    assert rows["s2"]["session_category"] == "canceling"
    assert rows["s8"]["session_category"] == "browsing"
    assert rows["s9"]["session_category"] == "no category"
    assert rows["s10"]["session_category"] == "no category"


def test_lead_time_and_last_minute(tables):
    rows, _ = features(tables)
    assert rows["s1"]["days_between_booking_and_departure"] == 27
    assert rows["s1"]["is_last_minute_booking"] is None
    assert rows["s2"]["days_between_booking_and_departure"] is None


def test_missing_products_give_nulls(tables):
    rows, _ = features(tables)
    r = rows["s11"]
    assert r["total_hotel_price_before_discount_before_canceled"] is None
    assert r["flight_distance_km"] is None
    assert r["is_weekend_trip"] == 0
    assert r["is_during_week_trip"] == 0


def test_weekend_flag_is_saturday_only_unless_corrected(spark, tables):
    rows, _ = features(tables)
    # trip A leaves Wednesday; trip B leaves Friday 3 March and returns 3 days later
    assert rows["s3"]["is_weekend_trip"] == 0


def test_running_count_with_many_tied_starts(spark):
    import datetime as dt

    from voyagelens.operators.cohort import running_session_count
    from voyagelens.config import Settings

    t0 = dt.datetime(2023, 3, 1, 10, 0, 0)
    # one user with 500 sessions at the same instant, then one later; another user alone
    rows = [(f"s{i}", 1, t0) for i in range(500)] + [("late", 1, t0 + dt.timedelta(minutes=3)),
                                                     ("other", 2, t0), ("early", 1, dt.datetime(2022, 1, 1))]
    df = spark.createDataFrame(rows, "session_id string, user_id bigint, session_start timestamp_ntz")
    got = {r["session_id"]: r["number_of_sessions"] for r in running_session_count(df, Settings()).collect()}
    assert len(got) == 502
    assert {got[f"s{i}"] for i in range(500)} == {500}
    assert got["late"] == 501 and got["other"] == 1
    assert "early" not in got


def test_corrected_definitions_keep_the_cohort_and_fill_spend(spark, data_dir):
    import os

    from voyagelens.config import Settings
    from voyagelens.plans import segment_jobs

    location = os.path.join(data_dir, "odd")
    original = segment_jobs.customer_segmentation(spark, location, Settings())
    fixed = segment_jobs.customer_segmentation(spark, location, Settings(corrected=True))
    users = {r["user_id"] for r in original.select("user_id").collect()}
    assert {r["user_id"] for r in fixed.select("user_id").collect()} == users
    spend = "sum_total_trip_price_after_discount_after_cancel"
    hotel, flight = "sum_total_hotel_price_after_discount_after_canceled", "sum_total_flight_price_after_discount_after_canceled"
    # with the fix, one missing side no longer blanks the spend
    assert fixed.where(f"{spend} IS NULL AND ({hotel} IS NOT NULL OR {flight} IS NOT NULL)").count() == 0
    assert fixed.where("final_group IS NULL").count() <= original.where("final_group IS NULL").count()

def test_user_mart_sessions_roll_up_like_all_features(spark):
    """Made-up sessions: trips with several sessions, and one trip that two users share."""
    rows = [(f"s{i}", 1 + i % 2, trip, canceled) for i, (trip, canceled) in enumerate(
        [("a", False), ("b", False), ("a", True), ("b", False), ("c", False), ("c", False), (None, False), (None, None)])]
    sessions = spark.createDataFrame(rows, "session_id string, user_id long, trip_id string, cancellation boolean").select(
        *[F.col(f.name) if f.name in ("session_id", "user_id", "trip_id", "cancellation") else F.lit(None).cast(f.dataType).alias(f.name)
          for f in SESSIONS])
    flights, hotels = (spark.createDataFrame([], s) for s in (FLIGHTS, HOTELS))

    def measures(marked):
        enriched = SX.enrich_sessions(sessions, flights, hotels, Settings(), mark_trips=marked)
        features = SX.session_features(enriched, Settings())
        return U.user_measures(U.measured_sessions(features) if marked else features, {}, Settings())

    found = sorted(measures(True).collect())
    assert found == sorted(measures(False).collect())
    assert [r["trips_booked_all"] for r in found] == [2, 2]
