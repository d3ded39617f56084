"""Exact percentiles equal NumPy's linear interpolation, also over many passes and with heavy ties."""

import numpy as np
import pytest

from voyagelens.operators.quantiles import exact_percentiles

PROBS = [0.0, 0.2, 0.25, 0.5, 0.8, 0.999, 1.0]


def _groups():
    rng = np.random.default_rng(7)
    return {
        "spread": rng.normal(100, 30, 20_000).round(3),
        # most values are one repeated price, as with a common list price
        "ties": np.concatenate([np.full(15_000, 49.0), rng.uniform(0, 500, 5_000).round(2)]),
        "steps": rng.integers(0, 6, 8_000).astype(float),
        "negative": -rng.exponential(10, 3_000),
        "constant": np.full(500, 3.5),
        "single": np.array([42.0]),
        "pair": np.array([1.0, 2.0]),
    }


@pytest.fixture(scope="module")
def frame(spark):
    rows = [(g, float(v)) for g, values in _groups().items() for v in values]
    rows += [("spread", None), ("nulls_only", None)]
    return spark.createDataFrame(rows, "g string, v double")


@pytest.mark.parametrize("parts", [1024, 7])
def test_exact_percentiles_match_numpy(frame, parts):
    got = {r["g"]: r for r in exact_percentiles(frame, "v", PROBS, keys=["g"], parts=parts)}
    expected = _groups()
    assert set(got) == set(expected)
    for g, values in expected.items():
        assert got[g]["n"] == len(values)
        for i, p in enumerate(PROBS):
            want = float(np.percentile(values, p * 100))
            assert got[g][f"p{i}"] == pytest.approx(want, rel=1e-12, abs=1e-9), (g, p)


def test_without_groups(frame):
    values = _groups()["spread"]
    (row,) = exact_percentiles(frame.where("g = 'spread'"), "v", [0.2, 0.8], parts=16)
    assert row["p0"] == pytest.approx(float(np.percentile(values, 20)))
    assert row["p1"] == pytest.approx(float(np.percentile(values, 80)))


def test_empty_input(frame):
    assert exact_percentiles(frame.where("g = 'nulls_only'"), "v", [0.5], keys=["g"]) == []
