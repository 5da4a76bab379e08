"""Kernel density against a brute-force evaluation of every value at every grid point."""

import numpy as np
import pytest

from cellscope.operators import stats


def _brute(values, points=200):
    v = np.asarray(values, dtype=float)
    n = len(v)
    h = v.std(ddof=1) * n ** (-0.2)
    x = np.linspace(v.min(), v.max(), points)
    z = (x[:, None] - v[None, :]) / h
    return x, np.exp(-0.5 * z ** 2).sum(axis=1) / (n * h * np.sqrt(2 * np.pi))


CASES = {
    # A far outlier makes the bandwidth small next to the range, so most grid points lie
    # beyond the reach of every value and have density exactly 0.
    "outlier": [0.0] * 3000 + [float(i) for i in range(1, 2001)] + [1e9],
    "repeats_and_nulls": [1.0, 1.0, 2.0, None, 3.5, 3.5, 3.5, 10.0, None, -4.0],
    "two_values": [5.0, 7.0],
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_density_matches_brute_force(spark, name):
    values = CASES[name]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = sorted((r["x"], r["density"]) for r in stats.density(df, "v").collect())
    x, want = _brute([v for v in values if v is not None])
    assert len(got) == 200
    for (gx, gd), wx, wd in zip(got, x, want):
        assert gx == pytest.approx(wx, rel=1e-12, abs=1e-9)
        assert gd == pytest.approx(wd, rel=1e-9, abs=1e-300)
    if name == "outlier":
        assert sum(1 for _, d in got if d == 0.0) > 150


def test_no_density_without_spread(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (None,)], "v double")
    assert stats.density(df, "v").count() == 0
