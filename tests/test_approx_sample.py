"""Jobs without an exact answer, checked against exact computations: HyperLogLog and
sketch estimates within their allowed error, and the random sample's size, rows and
repeatability."""

import math

import pytest
from pyspark.sql import functions as F

from cellscope import jobs
from cellscope.plans import corpus
from conftest import data_dir, sql_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_cardinality_estimates_within_5_percent(spark, folder):
    d = data_dir(folder)
    exact = jobs.corpus_cardinality(spark, d).first()
    approx = jobs.corpus_cardinality_approx(spark, d).first()
    assert approx["n_cell"] == exact["n_cell"]
    for c in ("n_wb", "n_ws"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]


@pytest.mark.parametrize("folder", FOLDERS)
def test_unique_formula_estimates(spark, folder):
    d = data_dir(folder)
    exact = {r["WB"]: r["unique_r1c1"] for r in jobs.workbook_unique_formulas(spark, d).collect()}
    approx = {r["WB"]: r["unique_r1c1"] for r in jobs.workbook_unique_formulas_approx(spark, d).collect()}
    assert approx.keys() == exact.keys()
    for wb, n in exact.items():
        assert abs(approx[wb] - n) <= (1 if n < 20 else 0.05 * n), wb


@pytest.mark.parametrize("folder", FOLDERS)
def test_length_quantile_estimates_are_observed_values_of_close_rank(spark, folder):
    d = data_dir(folder)
    _, lengths = sql_rows(d, "SELECT length(FormulaA1) FROM formula_cells WHERE FormulaA1 IS NOT NULL ORDER BY 1")
    values = [r[0] for r in lengths]
    n = len(values)
    row = jobs.length_quantiles_approx(spark, d).first()
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        v = row[name]
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        assert v in values
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_size_rows_and_repeatability(spark, folder):
    d = data_dir(folder)
    cells = spark.read.parquet(f"{d}/formula_cells.parquet")
    n_rows = cells.count()
    target = 5000
    p = min(1.0, target / n_rows)
    first = corpus.formula_sample(cells, target, seed=7)
    rows = first.collect()
    assert abs(len(rows) - min(target, n_rows)) <= 5 * math.sqrt(n_rows * p * (1 - p))
    assert first.columns == cells.columns
    assert sorted(map(repr, rows)) == sorted(map(repr, corpus.formula_sample(cells, target, seed=7).collect()))
    keyed = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cells.columns]
    have = cells.groupBy(*keyed).count().withColumnRenamed("count", "have")
    took = first.groupBy(*keyed).count().withColumnRenamed("count", "took")
    joined = took.join(have, [c for c in took.columns if c != "took"], "left")
    assert joined.where(F.col("have").isNull() | (F.col("took") > F.col("have"))).count() == 0


def test_sample_keeps_everything_below_target(spark):
    cells = spark.read.parquet(f"{data_dir('sf0.001')}/formula_cells.parquet")
    assert corpus.formula_sample(cells, 10 ** 9).count() == cells.count()


def test_sampled_histograms_count_the_sample(spark):
    cells = spark.read.parquet(f"{data_dir('sf0.01')}/formula_cells.parquet")
    sample = corpus.formula_sample(cells, 2000, seed=3)
    formulas = sample.where(F.col("FormulaA1").isNotNull()).count()
    hist = corpus.length_histogram(cells, sample_rows=2000, seed=3)
    assert hist.count() == 80 and hist.agg(F.sum("n")).first()[0] == formulas
    ops = corpus.op_count_histogram(cells, sample_rows=2000, seed=3).agg(F.sum("n")).first()[0]
    assert 0 < ops <= formulas
