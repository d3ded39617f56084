"""Approximate jobs meet their stated error bounds, checked against exact pandas computations
made straight from the raw tables."""

import os

import numpy as np
import pandas as pd
import pytest

from voyagelens.plans import report_jobs, session_jobs

FOLDERS = ["sf0.01", "odd"]


def _sessions(location):
    return pd.read_parquet(os.path.join(location, "sessions.parquet")).drop_duplicates("session_id")


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_active_users_within_five_percent(spark, data_dir, folder):
    location = os.path.join(data_dir, folder)
    s = _sessions(location)
    s["month"] = s["session_start"].dt.to_period("M").dt.to_timestamp().dt.date
    exact = s.groupby("month").agg(sessions=("session_id", "nunique"), users=("user_id", "nunique"))
    got = report_jobs.approx_monthly_active_users(spark, location).toPandas().set_index("month")
    assert list(got.columns) == ["sessions", "approx_active_users"]
    assert sorted(got.index) == sorted(exact.index)
    for month, row in exact.iterrows():
        assert got.at[month, "sessions"] == row["sessions"]
        assert abs(got.at[month, "approx_active_users"] - row["users"]) <= 0.05 * row["users"]


def _kept_room_prices(location):
    """Discounted room price of every kept booking session with a hotel row."""
    s = _sessions(location)
    hotels = pd.read_parquet(os.path.join(location, "hotels.parquet"))
    with_trip = s[s["trip_id"].notna()]
    # a NULL cancel flag neither cancels a trip nor makes a booking
    cancelled_trips = set(with_trip.loc[with_trip["cancellation"].eq(True), "trip_id"])
    kept = with_trip[with_trip["cancellation"].eq(False) & ~with_trip["trip_id"].isin(cancelled_trips)]
    joined = kept.merge(hotels[["trip_id", "hotel_per_room_usd"]], on="trip_id", how="inner")
    discount = joined["hotel_discount_amount"].astype("float64").fillna(0.0)
    values = joined["hotel_per_room_usd"].astype("float64") * (1.0 - discount)
    return np.sort(values.dropna().to_numpy())


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_room_price_thresholds_within_rank_error(spark, data_dir, folder):
    location = os.path.join(data_dir, folder)
    values = _kept_room_prices(location)
    (got,) = session_jobs.approx_price_thresholds(spark, location).collect()
    assert got["n_values"] == len(values)
    n = len(values)
    for p, v in [(0.2, got["p20_room_price"]), (0.8, got["p80_room_price"])]:
        assert np.isclose(values, v, rtol=0, atol=1e-9).any(), "not an input value"
        first = np.searchsorted(values, v - 1e-9, side="left")
        last = np.searchsorted(values, v + 1e-9, side="right")
        # some copy of v sits within 0.01 n ranks of p n
        distance = 0 if first <= p * n <= last else min(abs(first - p * n), abs(last - p * n))
        assert distance <= 0.01 * n
