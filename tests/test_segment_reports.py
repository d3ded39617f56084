"""User-mart rollups, scores, segments and distribution reports checked against brute-force
pandas / NumPy computations over the collected (small) inputs.

These jobs have no reference SQL, so each one is recomputed here the plain way, row by row or
with a whole column in memory, from the table it is derived from: the session mart for the user
rollups, the scored users for the reports.
"""

import decimal
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from voyagelens.config import Settings
from voyagelens.operators import distributions as D
from voyagelens.operators import reports as R
from voyagelens.operators import scoring as S
from voyagelens.operators import users as U
from voyagelens.plans import report_jobs, segment_jobs, user_jobs
from voyagelens.plans import pipeline as P
from voyagelens.sources.tables import scan_tables

FOLDERS = ["sf0.001", "odd"]
_CACHE = {}


def _pandas(df) -> pd.DataFrame:
    out = df.toPandas()
    for c in out.columns:
        if out[c].dtype == object and out[c].map(lambda v: isinstance(v, decimal.Decimal)).any():
            out[c] = out[c].map(lambda v: None if v is None else float(v)).astype("float64")
    return out


@pytest.fixture(params=FOLDERS)
def built(request, spark, data_dir):
    """Session mart, thresholds, user mart and scored users of one data set, as pandas frames."""
    folder = request.param
    if folder not in _CACHE:
        location = os.path.join(data_dir, folder)
        tables = scan_tables(spark, location)
        settings = Settings()
        mart = P.build_session_mart(tables, settings)
        scored = segment_jobs.customer_segmentation(spark, location, settings)
        _CACHE[folder] = {
            "location": location,
            "sessions_df": mart.frame,
            "sessions": _pandas(mart.frame),
            "thresholds": dict(mart.thresholds),
            "scored_df": scored,
            "scored": _pandas(scored),
        }
    return _CACHE[folder]


def _close(a, b, tol=1e-6):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b)):
        na = a is None or (isinstance(a, float) and math.isnan(a))
        nb = b is None or (isinstance(b, float) and math.isnan(b))
        return na and nb
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)


def _live_sum(frame: pd.DataFrame, col: str) -> pd.Series:
    """Per user: the value on rows of never-cancelled trips, 0 on other rows, NULL if all NULL."""
    part = frame[col].astype("float64").where(frame["trip_is_canceled"] == 0, 0.0)
    return part.groupby(frame["user_id"]).sum(min_count=1)


def _plain_sum(frame: pd.DataFrame, col: str) -> pd.Series:
    return frame[col].astype("float64").groupby(frame["user_id"]).sum(min_count=1)


# ------------------------------------------------------------------------------------------
# User rollups


def test_hotel_and_flight_sums_roll_up_the_session_mart(built):
    sessions, users = built["sessions"], built["scored"].set_index("user_id")
    live = {"sum_nights_not_canceled": "nights_clean", "sum_rooms_not_canceled": "rooms",
            "sum_seats_not_canceled": "seats", "sum_checked_bags_not_canceled": "checked_bags",
            "sum_flight_distance_km_not_canceled": "flight_distance_km"}
    plain = [c for c in U.HOTEL_METRIC_COLUMNS + U.FLIGHT_METRIC_COLUMNS if c.startswith("sum_total_")]
    expected = {out: _live_sum(sessions, src) for out, src in live.items()}
    expected.update({c: _plain_sum(sessions, c[len("sum_"):]) for c in plain})
    assert set(users.index) == set(sessions["user_id"])
    for col, series in expected.items():
        for user, value in series.items():
            assert _close(users.at[user, col], value, tol=0.01), (col, user, users.at[user, col], value)


def test_booking_metrics_count_the_session_mart(built):
    s, users = built["sessions"], built["scored"].set_index("user_id")
    trip, kept = s["trip_id"].notna(), s["trip_id"].notna() & (s["trip_is_canceled"] == 0)
    offers = s[["flight_discount_clean", "hotel_discount_clean"]].astype("float64")

    def count(rows):
        return rows.astype(int).groupby(s["user_id"]).sum()

    expected = {
        "trips_booked_all": s.groupby("user_id")["trip_id"].nunique(),
        "trips_booked_canceled": count(trip & (s["cancellation_clean"] == 1)),
        "trips_booked_not_canceled": count(kept),
        "return_flights_booked_not_canceled": count((s["trip_is_canceled"] == 0) & (s["return_flight_booked_clean"] == 1)),
        "trips_booked_with_discount_not_canceled": count(kept & (offers == 1).any(axis=1)),
        "trips_booked_without_discount_not_canceled": count(kept & (offers == 0).all(axis=1)),
    }
    live = {"flights_booked_not_canceled": "flight_booked_clean", "hotels_booked_not_canceled": "hotel_booked_clean",
            "cnt_last_minute_bookings_not_canceled": "is_last_minute_booking", "cnt_weekend_trips_not_canceled": "is_weekend_trip",
            "cnt_is_during_week_trip": "is_during_week_trip", "sum_travel_duration_days_not_canceled": "travel_duration_days",
            "days_between_booking_and_departure_not_canceled": "days_between_booking_and_departure"}
    expected |= {out: _live_sum(s, src) for out, src in live.items()}
    assert set(expected) == set(U.BOOKING_METRIC_COLUMNS)
    for col, series in expected.items():
        for user, value in series.items():
            assert _close(users.at[user, col], value), (col, user, users.at[user, col], value)


def test_attributes_come_from_the_users_table(spark, built):
    users = {r["user_id"]: r for r in scan_tables(spark, built["location"]).users.collect()}
    starts = built["sessions"].where(built["sessions"]["trip_is_canceled"] == 0).groupby("user_id")["session_start"].max()
    today, flag = Settings().as_of, {True: 1, False: 0, None: None}
    found = user_jobs.user_attributes(spark, built["location"]).collect()
    assert sorted(r["user_id"] for r in found) == sorted(built["scored"]["user_id"])
    for row in found:
        user = users[row["user_id"]]
        born = user["birthdate"]
        age = None if born is None else today.year - born.year - ((today.month, today.day) < (born.month, born.day))
        assert (row["age"], row["is_married"], row["has_children_clean"]) == (age, flag[user["married"]], flag[user["has_children"]])
        for col in ["gender", "home_country", "home_city", "home_airport", "sign_up_date"]:
            assert row[col] == user[col]
        last = starts.get(row["user_id"])
        assert row["last_booking_date"] == (None if pd.isna(last) else last.to_pydatetime())


SHORT_JOBS = {user_jobs.user_attributes: U.ATTRIBUTE_COLUMNS[1:], user_jobs.user_booking_metrics: U.BOOKING_METRIC_COLUMNS,
              user_jobs.user_hotel_metrics: U.HOTEL_METRIC_COLUMNS, user_jobs.user_flight_metrics: U.FLIGHT_METRIC_COLUMNS,
              user_jobs.user_total_spend: U.SPEND_COLUMNS}


@pytest.mark.parametrize("job", SHORT_JOBS, ids=lambda j: j.__name__)
def test_jobs_that_skip_the_mart_return_its_columns(spark, built, job):
    found = job(spark, built["location"])
    assert found.columns == ["user_id", *SHORT_JOBS[job]]
    mart = built["scored_df"].select(found.columns)
    distances = [c for c in found.columns if c.endswith("_km_not_canceled")]  # sums of doubles depend on row order

    def rounded(df):
        return df.withColumns({c: F.round(c, 6) for c in distances})

    assert rounded(found).exceptAll(rounded(mart)).isEmpty() and rounded(mart).exceptAll(rounded(found)).isEmpty()


def test_total_spend_is_hotel_plus_flight(built):
    users = built["scored"]
    for trip, hotel, flight in [
        ("sum_total_trip_price_before_discount_before_cancel", "sum_total_hotel_price_before_discount_before_canceled",
         "sum_total_flight_price_before_discount_before_canceled"),
        ("sum_total_trip_price_after_discount_after_cancel", "sum_total_hotel_price_after_discount_after_canceled",
         "sum_total_flight_price_after_discount_after_canceled"),
    ]:
        expected = users[hotel] + users[flight]
        for got, exp in zip(users[trip], expected):
            assert _close(got, exp, tol=0.01)


def test_price_tiers_count_strictly_beyond_the_thresholds(built):
    sessions, users, t = built["sessions"], built["scored"].set_index("user_id"), built["thresholds"]
    room = sessions["hotel_price_per_room_after_discount_after_canceled"].astype("float64")
    seat_km = sessions["flight_price_per_seat_per_km_after_discount_after_canceled"].astype("float64")
    checks = {
        "cnt_hotel_booking_cheap": room < t["p20_hotel_price_per_room_after_discount_after_canceled"],
        "cnt_hotel_booking_premium": room > t["p80_hotel_price_per_room_after_discount_after_canceled"],
        "cnt_flight_booking_cheap": seat_km < t["p20_flight_price_per_seat_per_km_after_discount_after_canceled"],
        "cnt_flight_booking_premium": seat_km > t["p80_flight_price_per_seat_per_km_after_discount_after_canceled"],
    }
    for col, hit in checks.items():
        counts = hit.astype(int).groupby(sessions["user_id"]).sum()
        for user, n in counts.items():
            assert users.at[user, col] == n, (col, user)


def test_thresholds_are_interpolated_percentiles_of_kept_prices(built):
    sessions, t = built["sessions"], built["thresholds"]
    for measure in ["hotel_price_per_room_after_discount_after_canceled",
                    "flight_price_per_seat_per_km_after_discount_after_canceled"]:
        values = sessions[measure].astype("float64").dropna().to_numpy()
        for p, name in [(20, f"p20_{measure}"), (80, f"p80_{measure}")]:
            expected = float(np.percentile(values, p)) if len(values) else None
            assert _close(t[name], expected), (name, t[name], expected)


def test_log_and_minmax_spend(built):
    users = built["scored"]
    spend = users["sum_total_trip_price_after_discount_after_cancel"].astype("float64")
    logged = np.log(spend.where(spend > 0))
    lo, hi = logged.min(), logged.max()
    scaled = (logged - lo) / (hi - lo) if hi > lo else logged * 0.0
    for got, exp in zip(users["log_sum_total_trip_price_after_discount_after_cancel"], logged):
        assert _close(got, exp, tol=1e-9)
    for got, exp in zip(users["minmax_log_sum_total_trip_price_after_discount_after_cancel"], scaled):
        assert _close(got, exp, tol=1e-9)


# ------------------------------------------------------------------------------------------
# Scores and segments


def test_segment_is_the_first_highest_score(built):
    users = built["scored"]
    names = [seg.name for seg in S.DEFAULT_SEGMENTS]
    for _, row in users.iterrows():
        best, best_name = None, None
        for name in names:
            v = row[f"score_{name}"]
            if v is None or (isinstance(v, float) and math.isnan(v)):
                continue
            if best is None or v > best:
                best, best_name = v, name
        assert row["final_group"] == best_name, (row["user_id"], row["final_group"], best_name)


def test_segment_sizes_count_users(built):
    users = built["scored"]
    got = R.segment_sizes(built["scored_df"]).toPandas()
    counts = users["final_group"].value_counts(dropna=False)
    assert int(got["users"].sum()) == len(users)
    for _, row in got.iterrows():
        key = row["final_group"]
        n = int(counts[key]) if key is not None else int(users["final_group"].isna().sum())
        assert row["users"] == n
        assert _close(row["share"], n / len(users))
    assert list(got["users"]) == sorted(got["users"], reverse=True)


def test_score_correlations_match_pairwise_pandas(built):
    users = built["scored"][S.SCORE_COLUMNS].astype("float64")
    got = R.score_correlations(built["scored_df"]).toPandas()
    assert len(got) == len(S.SCORE_COLUMNS) ** 2
    for _, row in got.iterrows():
        pair = users[[row["score_a"], row["score_b"]]].dropna()
        a, b = pair.iloc[:, 0].to_numpy(), pair.iloc[:, 1].to_numpy()
        if len(a) < 2 or a.std() == 0 or b.std() == 0:
            expected = None
        else:
            expected = float(np.corrcoef(a, b)[0, 1])
        assert _close(row["r"], expected, tol=1e-9), (row["score_a"], row["score_b"], row["r"], expected)


def test_strong_pairs_are_the_lower_triangle_above_the_threshold(built):
    matrix = R.score_correlations(built["scored_df"])
    pairs = R.strong_pairs(matrix, 0.3).toPandas()
    full = matrix.toPandas()
    expected = full[(full["i"] > full["j"]) & (full["r"].abs() > 0.3)]
    assert sorted(zip(pairs["score_a"], pairs["score_b"])) == sorted(zip(expected["score_a"], expected["score_b"]))


def test_segment_score_means(built):
    users = built["scored"]
    got = R.segment_score_means(built["scored_df"]).toPandas()
    for _, row in got.iterrows():
        group = users[users["final_group"] == row["final_group"]] if row["final_group"] is not None \
            else users[users["final_group"].isna()]
        values = group[row["score"]].astype("float64").dropna()
        expected = float(values.mean()) if len(values) else None
        assert _close(row["mean"], expected, tol=1e-9)


def test_segment_labels_fall_back_to_the_key(spark, built):
    catalog = spark.createDataFrame([("vip", "VIP travellers", "perk")], "segment string, label string, perk string")
    got = S.segment_labels(built["scored_df"].select("user_id", "final_group"), catalog).toPandas()
    for _, row in got.iterrows():
        expected = "VIP travellers" if row["final_group"] == "vip" else row["final_group"]
        assert row["label"] == expected


def test_perk_export_round_trips_the_segments(spark, built):
    exported = segment_jobs.perk_assignment_export(spark, built["location"]).toPandas()
    users = built["scored"]
    assert sorted(zip(exported["user_id"], exported["final_group"])) == \
        sorted(zip(users["user_id"], users["final_group"]))


# ------------------------------------------------------------------------------------------
# Reports


def test_revenue_waterfall_adds_up(built):
    users = built["scored"]
    got = dict(zip(*R.revenue_waterfall(built["scored_df"]).toPandas().T.values))
    gross = users["sum_total_trip_price_before_discount_before_cancel"].sum()
    net = users["sum_total_trip_price_after_discount_before_cancel"].sum()
    kept = users["sum_total_trip_price_after_discount_after_cancel"].sum()
    assert _close(float(got["gross_revenue"]), gross, tol=0.05)
    assert _close(float(got["discounts"]), gross - net, tol=0.05)
    assert _close(float(got["cancellations"]), net - kept, tol=0.05)
    assert _close(float(got["retained_revenue"]), kept, tol=0.05)


def test_summary_statistics(built):
    users = built["scored"]
    got = R.summary_statistics(built["scored_df"]).toPandas()
    for _, row in got.iterrows():
        values = users[row["metric"]].astype("float64").dropna()
        expected = values.sum() if row["statistic"] == "sum" else (values.mean() if len(values) else None)
        assert _close(row["value"], expected, tol=0.01), (row["metric"], row["statistic"])


def test_score_quantiles_match_numpy(built):
    users = built["scored"]
    got = D.column_quantiles(built["scored_df"], S.SCORE_COLUMNS, [0.2, 0.8]).toPandas()
    for _, row in got.iterrows():
        values = users[row["column"]].astype("float64").dropna().to_numpy()
        for p in (20, 80):
            expected = float(np.percentile(values, p)) if len(values) else None
            assert _close(row[f"p{p}"], expected, tol=1e-9), (row["column"], p)


def _check_histogram(rows: pd.DataFrame, values: np.ndarray):
    lo, hi = values.min(), values.max()
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    edges = np.linspace(lo, hi, len(rows) + 1)
    counts, _ = np.histogram(values, bins=edges)
    assert list(rows.sort_values("bin")["n"]) == list(counts)
    assert np.allclose(rows.sort_values("bin")["bin_lo"], edges[:-1])


def test_feature_histograms_match_numpy(built):
    users = built["scored_df"].select(*U.USER_MART_COLUMNS)
    got = D.feature_histograms(users).toPandas()
    frame = built["scored"]
    columns = D.numeric_columns(users, D.HISTOGRAM_EXCLUDE)
    assert set(got["column"]) == {c for c in columns if frame[c].notna().any()}
    for column, rows in got.groupby("column"):
        assert len(rows) == 10
        _check_histogram(rows, frame[column].astype("float64").dropna().to_numpy())


def test_auto_histograms_match_numpy(built):
    got = D.auto_histograms(built["scored_df"], report_jobs.AUTO_HISTOGRAM_COLUMNS).toPandas()
    frame = built["scored"]
    integer = {f.name for f in built["scored_df"].schema.fields if isinstance(f.dataType, D.INTEGER_TYPES)}
    for column, rows in got.groupby("column"):
        values = frame[column].astype("float64").dropna().to_numpy()
        _check_histogram(rows, values)
        if column not in integer and values.min() < values.max():
            assert len(rows) == len(np.histogram_bin_edges(values, bins="auto")) - 1, column


def test_kernel_density_matches_brute_force(built):
    got = D.kernel_density(built["scored_df"], report_jobs.DISTRIBUTION_SCORES).toPandas()
    frame = built["scored"]
    for column, rows in got.groupby("column"):
        values = frame[column].astype("float64").dropna().to_numpy()
        bw = values.std(ddof=1) * len(values) ** (-0.2)
        xs = np.linspace(values.min(), values.max(), 200)
        z = (xs[:, None] - values[None, :]) / bw
        density = np.exp(-0.5 * z * z).sum(axis=1) / (len(values) * bw * math.sqrt(2 * math.pi))
        rows = rows.sort_values("point")
        assert len(rows) == 200
        assert np.allclose(rows["x"], xs)
        assert np.allclose(rows["density"], density, rtol=1e-9, atol=1e-12 * density.max())


def test_segment_mix_shares(built):
    with_segment = built["sessions_df"].join(built["scored_df"].select("user_id", "final_group"), "user_id", "left")
    long = R.trip_measures_long(R.kept_trips(with_segment))
    got = R.segment_mix(long).toPandas()
    frame = long.toPandas().dropna(subset=["value"])
    counts = frame.groupby(["variable", "value", "final_group"], dropna=False).size()
    for _, row in got.iterrows():
        assert row["n"] == counts[(row["variable"], row["value"], row["final_group"])]
    shares = got.groupby(["variable", "value"])["share"].sum()
    assert np.allclose(shares, 1.0)


def test_kmeans_assigns_every_user_once(built):
    got = segment_jobs.K.kmeans_clusters(built["scored_df"]).toPandas()
    assert sorted(got["user_id"]) == sorted(built["scored"]["user_id"])
    assert got["cluster"].between(0, 7).all()


def _standardised_features(users: pd.DataFrame) -> np.ndarray:
    """The clustering inputs rebuilt with pandas: features with 0 for gaps, gap indicators for
    age and spend, standardised with the sample deviation."""
    cols = []
    for c in segment_jobs.K.CLUSTER_FEATURES:
        values = users[c].astype("float64")
        cols.append(values.fillna(0.0).to_numpy())
        if c in ("age", "log_sum_total_trip_price_after_discount_after_cancel"):
            cols.append(values.isna().astype("float64").to_numpy())
    x = np.column_stack(cols)
    sd = x.std(axis=0, ddof=1)
    return (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0)


def test_kmeans_clusters_are_near_a_fixed_point_of_lloyd(built):
    users = built["scored"].sort_values("user_id").reset_index(drop=True)
    got = segment_jobs.K.kmeans_clusters(built["scored_df"]).toPandas().set_index("user_id")
    labels = got.loc[users["user_id"], "cluster"].to_numpy()
    x = _standardised_features(users)
    present = np.unique(labels)
    centroids = np.stack([x[labels == k].mean(axis=0) for k in present])
    nearest = present[np.argmin(((x[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2), axis=1)]
    # at convergence every user is nearest to the centroid of their own cluster
    assert (nearest == labels).mean() >= 0.97
    within = sum(((x[labels == k] - c) ** 2).sum() for k, c in zip(present, centroids))
    total = ((x - x.mean(axis=0)) ** 2).sum()
    assert within < 0.8 * total


# ------------------------------------------------------------------------------------------
# Ratios, profile and report


def _dec(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return decimal.Decimal(str(v))


def _ratio(n, d, default=decimal.Decimal(0)):
    """round(n / d, 2) half away from zero; ``default`` for a zero or missing divisor."""
    n, d = _dec(n), _dec(d)
    if n is None or d is None or d == 0:
        return default
    with decimal.localcontext() as ctx:
        ctx.prec = 60
        return (n / d).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def test_user_ratios_match_decimal_arithmetic(built):
    users = built["scored"]
    simple = {
        "cancellation_rate": ("trips_booked_canceled", "trips_booked_all"),
        "avg_sum_seats_not_canceled": ("sum_seats_not_canceled", "flights_booked_not_canceled"),
        "avg_sum_nights_not_canceled": ("sum_nights_not_canceled", "hotels_booked_not_canceled"),
        "avg_sum_rooms_not_canceled": ("sum_rooms_not_canceled", "hotels_booked_not_canceled"),
        "avg_flight_distance": ("sum_flight_distance_km_not_canceled", "flights_booked_not_canceled"),
        "avg_sum_days_between_booking_and_departure": ("sum_days_between_booking_and_departure",
                                                       "trips_booked_not_canceled"),
        "ratio_trips_booked_with_discount_to_total": ("trips_booked_with_discount_not_canceled",
                                                      "trips_booked_not_canceled"),
        "avg_sum_total_flight_price_per_seat_after_discount_after_canceled": (
            "sum_total_flight_price_after_discount_after_canceled", "sum_seats_not_canceled"),
        "ratio_hotel_to_flight_trips": ("hotels_booked_not_canceled", "flights_booked_not_canceled"),
        "ratio_during_week_trip_to_all": ("cnt_is_during_week_trip", "trips_booked_not_canceled"),
        "ratio_weekend_trip_to_all": ("cnt_weekend_trips_not_canceled", "trips_booked_not_canceled"),
    }
    for _, row in users.iterrows():
        for out, (n, d) in simple.items():
            assert _dec(row[out]) == _ratio(row[n], row[d]), (out, row["user_id"])
        per_booking = _ratio(row["sessions_cnt"], row["trips_booked_all"], default=None)
        assert _dec(row["sessions_per_booking"]) == per_booking
        both = row["hotels_booked_not_canceled"] + row["flights_booked_not_canceled"]
        cheap = row["cnt_hotel_booking_cheap"] + row["cnt_flight_booking_cheap"]
        premium = row["cnt_hotel_booking_premium"] + row["cnt_flight_booking_premium"]
        assert _dec(row["ratio_cheap_hotels_flights_booked_to_all"]) == _ratio(cheap, both)
        assert _dec(row["ratio_premium_hotels_flights_booked_to_all"]) == _ratio(premium, both)
        flights = row["flights_booked_not_canceled"]
        bags = row["sum_checked_bags_not_canceled"]
        expected_bags = (decimal.Decimal(int(bags) // int(flights)) if flights and not pd.isna(bags)
                         else decimal.Decimal(0))
        assert _dec(row["avg_sum_checked_bags_not_canceled"]) == expected_bags


def test_segment_profile_matches_pandas(built):
    users = built["scored"]
    got = R.segment_profile(built["scored_df"]).toPandas()
    assert int(got["users"].sum()) == len(users)
    for _, row in got.iterrows():
        g = users[users["final_group"] == row["final_group"]] if row["final_group"] is not None \
            else users[users["final_group"].isna()]
        assert row["users"] == len(g)
        for name, src in R.PROFILE_MEANS.items():
            values = g[src].astype("float64").dropna()
            assert _close(row[name], values.mean() if len(values) else None, tol=1e-9), name
        for name, src in [("most_common_gender", "gender"), ("most_common_home_country", "home_country")]:
            counts = g[src].dropna().value_counts()
            top = sorted(v for v, n in counts.items() if n == counts.max()) if len(counts) else [None]
            assert row[name] == top[0], name
        spend = g["sum_total_trip_price_after_discount_after_cancel"].astype("float64")
        assert _close(float(row["total_trip_spend"]), spend.sum(), tol=0.01)


def test_segment_report_transposes_the_profile(spark, built):
    profile = R.segment_profile(built["scored_df"])
    report = R.segment_report(profile).toPandas()
    rows = profile.toPandas().set_index("final_group")
    assert list(report["metric"]) == [name for name, _ in R.REPORT_ROWS]
    assert sorted(report.columns[1:]) == sorted(rows.index)
    users_row = report[report["metric"] == "users"].iloc[0]
    for segment in rows.index:
        assert users_row[segment] == str(rows.at[segment, "users"])
    sizes = [rows.at[c, "users"] for c in report.columns[1:]]
    assert sizes == sorted(sizes, reverse=True)


def test_drilldown_keeps_kept_trip_sessions_with_their_segment(spark, built):
    got = segment_jobs.session_drilldown_by_segment(spark, built["location"]).toPandas()
    sessions = built["sessions"]
    kept = sessions[sessions["trip_id"].notna() & (sessions["trip_is_canceled"] == 0)]
    assert sorted(got["session_id"]) == sorted(kept["session_id"])
    segment = dict(zip(built["scored"]["user_id"], built["scored"]["final_group"]))
    for _, row in got.iterrows():
        assert row["final_group"] == segment.get(row["user_id"])


def test_segment_members_keeps_only_the_named_segments(built):
    got = R.segment_members(built["scored_df"], ["vip", "groups"]).select("user_id", "final_group").toPandas()
    users = built["scored"]
    expected = users[users["final_group"].isin(["vip", "groups"])]
    assert sorted(got["user_id"]) == sorted(expected["user_id"])
