"""Programmes for customers: pilot groups, trial report, perk changes and dashboard, by brute force and by their laws."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from voyagelens import runtime
from voyagelens.operators import experiments as X
from voyagelens.plans import customer_jobs, report_jobs, segment_jobs, storage_jobs


@pytest.fixture(scope="module")
def location(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _groups(rows):
    return {r["user_id"]: r["pilot_group"] for r in rows.collect()}


def test_halves_are_even_random_and_repeatable(spark):
    users = spark.range(3001).select(F.col("id").alias("user_id"), F.element_at(F.array(*map(F.lit, "abc")), (F.col("id") % 3 + 1).cast("int")).alias("g"))
    users = users.unionByName(spark.createDataFrame([(9000, None), (9001, None), (9002, "alone")], "user_id long, g string"))
    found = X.balanced_groups(users, "g", "user_id", 42, range_bits=3)
    sizes = Counter((r["g"], r["pilot_group"]) for r in found.collect())
    assert all(abs(sizes[g, "pilot"] - sizes[g, "control"]) <= 1 for g in ("a", "b", "c", None, "alone"))
    groups = _groups(found)
    assert len(groups) == 3004
    assert groups == _groups(X.balanced_groups(users.orderBy(F.rand()).repartition(7), "g", "user_id", 42, range_bits=12))
    other = _groups(X.balanced_groups(users, "g", "user_id", 43))
    assert 1300 < sum(groups[u] == other[u] for u in groups) < 1700
    low = sum(groups[u] == "pilot" for u in range(1500))
    assert 650 < low < 850
    # neighbours do not take turns
    assert 1300 < sum(groups[u] == groups[u + 3] for u in range(2990)) < 1700


def test_pilot_groups_cover_the_segments(spark, location):
    found = customer_jobs.pilot_group_assignment(spark, location)
    segments = {r["user_id"]: r["final_group"] for r in segment_jobs.assign_segments(spark, location).collect()}
    rows = found.collect()
    assert found.columns == ["user_id", "final_group", "pilot_group"]
    assert {r["user_id"]: r["final_group"] for r in rows} == segments and len(rows) == len(segments)


def test_trial_report_equals_brute_force(spark, location):
    start, end = dt.datetime(2023, 7, 4), dt.datetime(2023, 8, 1)
    groups = customer_jobs.pilot_group_assignment(spark, location, before=start).collect()
    sessions = {r["session_id"]: r for r in spark.read.parquet(f"{location}/sessions.parquet").collect()}.values()
    canceled = {s["trip_id"] for s in sessions if s["cancellation"]}
    back = {s["user_id"] for s in sessions if s["trip_id"] and s["cancellation"] is False and s["trip_id"] not in canceled
            and start <= s["session_start"] < end}
    users, returned = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for r in groups:
        side = r["pilot_group"] == "control"
        users[r["final_group"]][side] += 1
        returned[r["final_group"]][side] += r["user_id"] in back
    found = customer_jobs.pilot_trial_report(spark, location).collect()
    assert {r["final_group"] for r in found} == set(users)
    for r in found:
        n, k = users[r["final_group"]], returned[r["final_group"]]
        assert (r["users"], r["returning_users"]) == (sum(n), sum(k))
        assert [r["pilot_users"], r["control_users"], r["pilot_returning_users"], r["control_returning_users"]] == n + k
        if 0 in n:
            assert r["uplift"] is None and r["uplift_low"] is None
        else:
            p = [a / b for a, b in zip(k, n)]
            error = 1.96 * math.sqrt(sum(x * (1 - x) / m for x, m in zip(p, n)))
            assert [r["uplift"], r["uplift_low"], r["uplift_high"]] == pytest.approx([p[0] - p[1], p[0] - p[1] - error, p[0] - p[1] + error])


def test_perk_changes_lead_from_one_assignment_to_the_other(spark, location):
    since = dt.datetime(2023, 7, 1)
    changes = {r["user_id"]: r for r in customer_jobs.perk_change_list(spark, location).collect()}
    previous = {r["user_id"]: r["final_group"] for r in customer_jobs.pilot_group_assignment(spark, location, before=since).collect()}
    current = {r["user_id"]: r["final_group"] for r in segment_jobs.assign_segments(spark, location).collect()}
    assert previous | {u: r["final_group"] for u, r in changes.items()} == current
    perks = {r["segment"]: r["perk"] for r in spark.read.parquet(f"{location}/perk_catalog.parquet").collect()}
    for user, row in changes.items():
        assert row["previous_group"] == previous.get(user) != row["final_group"]
        assert row["change"] == ("changed" if user in previous else "new") and row["perk"] == perks[row["final_group"]]


def test_dashboard_agrees_with_monthly_kpis_and_adds_up(spark, location):
    rows = customer_jobs.performance_dashboard(spark, location).collect()
    keys = [(r["month"], r["final_group"], r["home_country"]) for r in rows]
    assert len(keys) == len(set(keys))
    table = dict(zip(keys, rows))
    kpis = {r["month"]: r for r in report_jobs.monthly_kpis(spark, location).collect()}
    assert {m for m, g, c in keys if m and not g and not c} == set(kpis)
    for month, kpi in kpis.items():
        assert [table[month, None, None][c] for c in ("active_users", "sessions", "retained_revenue")] == [
            kpi[c] for c in ("active_users", "sessions", "retained_revenue")]
    for column in ("sessions", "booking_sessions", "cancel_sessions", "retained_revenue"):
        for fixed in range(8):
            sums = Counter()
            for key in keys:
                if None not in key:
                    sums[tuple(k if fixed >> i & 1 else None for i, k in enumerate(key))] += table[key][column]
            assert all(table[key][column] == value for key, value in sums.items())
    users = spark.read.parquet(f"{location}/sessions.parquet").select("user_id").distinct().count()
    assert table[None, None, None]["active_users"] == users


@pytest.fixture
def work_folder(monkeypatch, tmp_path):
    """An empty work folder, so that nothing stored before is reused or counted."""
    for module in (runtime, storage_jobs):
        monkeypatch.setattr(module, "work_dir", lambda spark: str(tmp_path))
    return tmp_path


def test_changes_of_perks_clean_the_sessions_once(spark, location, work_folder):
    customer_jobs.perk_change_list(spark, location).collect()
    assert len(list(work_folder.glob("sessions-clean-*"))) == 1


def test_dashboard_cleans_the_sessions_once(spark, location, work_folder):
    customer_jobs.performance_dashboard(spark, location).collect()
    assert len(list(work_folder.glob("sessions-clean-*"))) == 1
