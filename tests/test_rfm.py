"""RFM scores checked against a NumPy / pandas recomputation, on the data sets and on a small
hand-built table with ties on the cut points and missing values."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

from voyagelens.operators import rfm as RFM
from voyagelens.plans import segment_jobs, session_jobs, user_jobs


def _quintile(v, cuts, higher_is_better):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return 1
    q = next((i + 1 for i, c in enumerate(cuts) if v <= c), 5)
    return q if higher_is_better else 6 - q


def _cuts(values):
    values = np.array([v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v))],
                      dtype=float)
    return [float(np.percentile(values, p)) for p in (20, 40, 60, 80)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rfm_scores_match_brute_force(spark, data_dir, folder):
    location = os.path.join(data_dir, folder)
    got = {r["user_id"]: r for r in segment_jobs.rfm_scores(spark, location).collect()}
    users = user_jobs.user_feature_mart(spark, location).toPandas()
    sessions = session_jobs.session_feature_mart(spark, location).select(
        "user_id", "session_start", "trip_id", "cancellation_clean", "trip_is_canceled").toPandas()
    kept = sessions[sessions["trip_id"].notna() & (sessions["cancellation_clean"] == 0) & (sessions["trip_is_canceled"] == 0)]
    ref = session_jobs.last_session_date(spark, location).collect()[0]["last_session_date"]
    recency = [None if pd.isna(last) else math.trunc((ref - last.to_pydatetime()).total_seconds() / 86400)
               for last in users["user_id"].map(kept.groupby("user_id")["session_start"].max())]
    frequency = [int(v) for v in users["trips_booked_not_canceled"]]
    monetary = [None if pd.isna(v) else float(v) for v in users["sum_total_trip_price_after_discount_after_cancel"]]
    cuts = {"r": _cuts(recency), "f": _cuts(frequency), "m": _cuts(monetary)}
    assert set(got) == set(users["user_id"])
    for uid, r, f, m in zip(users["user_id"], recency, frequency, monetary):
        row = got[uid]
        assert row["recency_days"] == r
        assert row["frequency"] == f
        assert (row["monetary"] is None and m is None) or math.isclose(row["monetary"], m, abs_tol=1e-6)
        expected = (_quintile(r, cuts["r"], False), _quintile(f, cuts["f"], True), _quintile(m, cuts["m"], True))
        assert (row["r_score"], row["f_score"], row["m_score"]) == expected, uid
        assert row["rfm_cell"] == "".join(map(str, expected))
        assert row["rfm_total"] == sum(expected)


def test_rfm_ties_and_missing_values(spark):
    ref = dt.datetime(2024, 1, 31, 12, 0)
    rows = [
        # user, last kept booking, kept trips, spend
        (1, dt.datetime(2024, 1, 30, 13, 0), 5, 900.0),
        (2, dt.datetime(2024, 1, 1, 12, 0), 1, 100.0),
        (3, None, 0, None),
        (4, dt.datetime(2023, 6, 1), 2, 100.0),
        (5, dt.datetime(2024, 1, 20), 2, 100.0),
        (6, dt.datetime(2023, 12, 31, 12, 0), 3, 400.0),
    ]
    users = spark.createDataFrame(rows, "user_id bigint, last_kept_booking timestamp_ntz, "
                                        "trips_booked_not_canceled bigint, "
                                        "sum_total_trip_price_after_discount_after_cancel double")
    got = {r["user_id"]: r for r in RFM.rfm_scores(users, ref).collect()}
    recency = [0, 30, None, 244, 11, 31]
    assert [got[u]["recency_days"] for u in range(1, 7)] == recency
    cuts = {"r": _cuts(recency), "f": _cuts([5, 1, 0, 2, 2, 3]), "m": _cuts([900.0, 100.0, None, 100.0, 100.0, 400.0])}
    for u, (_, _, f, m) in zip(range(1, 7), rows):
        expected = (_quintile(recency[u - 1], cuts["r"], False), _quintile(f, cuts["f"], True),
                    _quintile(m, cuts["m"], True))
        assert (got[u]["r_score"], got[u]["f_score"], got[u]["m_score"]) == expected, u
    # no kept booking and no spend: the lowest recency and monetary scores
    assert got[3]["r_score"] == 1 and got[3]["m_score"] == 1
