"""Hand-computed cases for the column functions, with odd inputs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from voyagelens.functions.dates import (completed_years, seconds_between, symbolic_interval_days,
                                        weekday_only_trip, whole_days)
from voyagelens.functions.geo import haversine_km
from voyagelens.functions.numbers import rounded_integer_ratio, rounded_ratio

T = dt.datetime


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("a,b,expected", [
    (T(2023, 3, 1), T(2023, 3, 15, 23), 14),          # 14 days 23 hours
    (T(2023, 3, 2, 12), T(2023, 3, 1), -1),           # minus 1.5 days
    (T(2023, 3, 3, 23), T(2023, 3, 5, 1), 1),         # Friday 23:00 to Sunday 01:00
    (T(2023, 3, 5, 1), T(2023, 3, 3, 23), -1),
    (None, T(2023, 3, 5), None),
])
def test_whole_days(spark, a, b, expected):
    assert one(spark, whole_days("a", "b"), "a timestamp_ntz, b timestamp_ntz", (a, b)) == expected


def test_seconds_between_keeps_fractions_and_sign(spark):
    row = (T(2023, 1, 1, 10, 0, 0, 500000), T(2023, 1, 1, 10, 0, 2))
    assert one(spark, seconds_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", row) == 1.5
    assert one(spark, seconds_between("b", "a"), "a timestamp_ntz, b timestamp_ntz", row) == -1.5


@pytest.mark.parametrize("birth,as_of,expected", [
    (dt.date(2000, 2, 29), dt.date(2025, 2, 28), 24),
    (dt.date(2000, 2, 29), dt.date(2025, 3, 1), 25),
    (dt.date(1990, 7, 9), dt.date(2025, 7, 9), 35),
    (dt.date(1990, 7, 10), dt.date(2025, 7, 9), 34),
    (dt.date(1900, 1, 1), dt.date(2025, 7, 9), 125),  # placeholder birthdates are not corrected
    (None, dt.date(2025, 7, 9), None),
])
def test_completed_years(spark, birth, as_of, expected):
    assert one(spark, completed_years("b", as_of), "b date", (birth,)) == expected


@pytest.mark.parametrize("later,signup,expected", [
    # 1 year 0 months 0 days: 365.25 days -> 365
    (T(2023, 1, 1), dt.date(2022, 1, 1), 365),
    # 2 months 0 days = 60 days although 59 days elapsed
    (T(2023, 3, 1), dt.date(2023, 1, 1), 60),
    # day borrow uses the sign-up month: Jan 31 -> Mar 1 is 1 month + (1 - 31 + 31) days = 31 days
    (T(2023, 3, 1), dt.date(2023, 1, 31), 31),
    # time of day counts: 12:00 is half a day, rounded half away from zero
    (T(2023, 1, 2, 12), dt.date(2023, 1, 1), 2),
    # 1 year 6 months: 365.25 + 180 = 545.25 -> 545
    (T(2023, 7, 1), dt.date(2022, 1, 1), 545),
])
def test_symbolic_interval_days(spark, later, signup, expected):
    expr = symbolic_interval_days("l", "s")
    assert one(spark, expr, "l timestamp_ntz, s date", (later, signup)) == expected


def test_haversine_quarter_circle(spark):
    d = one(spark, haversine_km("a", "b", "c", "d"), "a double, b double, c double, d double", (0.0, 0.0, 0.0, 90.0))
    assert d == pytest.approx(10007.543, abs=1e-3)


def test_haversine_antipodes_do_not_fail(spark):
    d = one(spark, haversine_km("a", "b", "c", "d"), "a double, b double, c double, d double",
            (45.0, 10.0, -45.0, -170.0))
    assert d == pytest.approx(6371.0 * 3.141592653589793, rel=1e-9)


@pytest.mark.parametrize("dep,ret,expected", [
    (T(2023, 3, 6, 8), T(2023, 3, 10, 18), True),     # Monday to Friday
    (T(2023, 3, 3, 8), T(2023, 3, 6, 18), False),     # Friday to Monday crosses a weekend
    (T(2023, 3, 10, 8), T(2023, 3, 6, 18), True),     # return before departure: weekday tests only
    (T(2023, 3, 4, 8), T(2023, 3, 6, 18), False),     # Saturday departure
    (None, T(2023, 3, 6), False),
])
def test_weekday_only_trip(spark, dep, ret, expected):
    assert one(spark, weekday_only_trip("a", "b"), "a timestamp_ntz, b timestamp_ntz", (dep, ret)) == expected


@pytest.mark.parametrize("n,d,expected", [
    (29, 200, Decimal("0.15")),      # half away from zero in exact decimals
    (1, 3, Decimal("0.33")),
    (2, 3, Decimal("0.67")),
    (5, 0, Decimal("0.00")),
    (None, 3, Decimal("0.00")),
    (5, None, Decimal("0.00")),
])
def test_rounded_ratio(spark, n, d, expected):
    assert one(spark, rounded_ratio("n", "d"), "n bigint, d bigint", (n, d)) == expected


def test_rounded_ratio_of_huge_divisors(spark):
    nights, rooms = 3_000_000, 1_000_000
    found = one(spark, rounded_ratio(F.col("spend"), F.col("nights").cast("decimal(19,0)") * F.col("rooms")),
                "spend bigint, nights bigint, rooms bigint", (nights * rooms * 7 // 2, nights, rooms))
    assert found == Decimal("3.50")
    assert one(spark, rounded_ratio("n", "d"), "n bigint, d bigint", (14_499_999, 100_000_000)) == Decimal("0.14")


def test_rounded_ratio_without_default_stays_null(spark):
    assert one(spark, rounded_ratio("n", "d", default=None), "n bigint, d bigint", (5, 0)) is None


def test_integer_ratio_truncates(spark):
    assert one(spark, rounded_integer_ratio("n", "d"), "n bigint, d bigint", (7, 2)) == Decimal("3.00")


def test_sizing_scales_partitions_with_input():
    from voyagelens.runtime import MIB, sizing_conf
    big = sizing_conf(100 * 1024 ** 4)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * MIB)
    assert big["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(256 * MIB)
    assert int(sizing_conf(1000)["spark.sql.shuffle.partitions"]) == 8
