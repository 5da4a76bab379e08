"""Exact quantiles against numpy's linear interpolation, with the narrowing rounds forced
by a tiny sketch accuracy and gather limit, on values with heavy ties and odd spreads."""

import numpy as np
import pytest

from cellscope.operators import stats

QS = [0.0, 0.01, 0.25, 0.5, 0.9, 0.99, 1.0]


def _values(spark, xs):
    return spark.createDataFrame([(float(x),) for x in xs], "v double").repartition(5)


CASES = {
    "distinct": np.arange(5000, dtype=float)[::-1],
    "ties": np.repeat([3.0, 7.0, 7.5, 100.0], [2000, 1500, 1, 500]),
    "one_value": np.full(1200, 42.0),
    "skewed": np.concatenate([np.zeros(3000), np.random.default_rng(7).exponential(5.0, 2000)]),
    "two": np.array([1.0, -1.0]),
    "single": np.array([5.0]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("accuracy,limit", [(100_000, 1_000_000), (10, 50), (20, 3)])
def test_exact_quantiles_match_numpy(spark, monkeypatch, name, accuracy, limit):
    monkeypatch.setattr(stats, "SKETCH_ACCURACY", accuracy)
    monkeypatch.setattr(stats, "GATHER_LIMIT", limit)
    xs = CASES[name]
    got = stats.exact_quantiles(_values(spark, xs), len(xs), QS)
    want = np.quantile(xs, QS, method="linear")
    assert got == pytest.approx(list(want), rel=1e-12, abs=1e-12)


def test_gathered_values_stay_under_the_limit(spark, monkeypatch):
    """With a small limit, no round collects more values than the limit allows."""
    monkeypatch.setattr(stats, "SKETCH_ACCURACY", 20)
    monkeypatch.setattr(stats, "GATHER_LIMIT", 100)
    sizes = []
    frame = _values(spark, [1.0])
    real_first = type(frame).first

    def spy(self):
        row = real_first(self)
        sizes.extend(len(x) for x in row if isinstance(x, list) and x and not isinstance(x[0], list))
        return row

    monkeypatch.setattr(type(frame), "first", spy)
    xs = np.random.default_rng(3).normal(size=20000)
    got = stats.exact_quantiles(_values(spark, xs), len(xs), [0.5, 0.9])
    assert got == pytest.approx(list(np.quantile(xs, [0.5, 0.9])), rel=1e-12)
    assert max(sizes) <= 100


def test_no_values(spark):
    assert stats.exact_quantiles(_values(spark, []), 0, [0.5]) == [None]


@pytest.mark.parametrize("values", [[], [None], [3], [0, 0, 1, 2, 2, 2, 9, None], list(range(50)) * 3])
def test_statistics_of_counts_equal_those_of_rows(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ops int")
    qs = (0.5, 0.9, 0.99)
    got, want = stats.describe_counts(df, "ops", qs), stats.describe(df, "ops", qs)
    assert got.dtypes == want.dtypes
    assert list(got.first()) == [None if x is None else pytest.approx(x) for x in want.first()]
