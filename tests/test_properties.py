"""Laws the results obey on any data: independence from partitioning, totals that
agree across analyses, symmetric grids, shares that sum up and scores in range."""

import pytest
from pyspark.sql import functions as F

from cellscope.plans import corpus, risk, segment, usage, workbook, worksheet
from cellscope.sources import tables as tb
from conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def tables(spark):
    d = data_dir("odd")
    return tb.read_cells(spark, d), tb.read_meta(spark, d)


def test_results_do_not_depend_on_partitioning(tables):
    cells, meta = tables
    shuffled = cells.repartition(37)
    for fn in (risk.segment_risk, segment.segment_smell_summary, usage.top_functions):
        assert_same_rows(fn(shuffled, meta).collect(), fn(cells, meta).collect())


def test_workbook_errors_add_up_to_the_error_distribution(tables):
    cells, _ = tables
    per_wb = workbook.workbook_summary(cells).agg(F.sum("num_errors")).first()[0]
    unowned = cells.where(F.col("WB").isNull() & F.col("ErrorType").isNotNull()).count()
    assert per_wb + unowned == corpus.error_distribution(cells).agg(F.sum("count")).first()[0]


def test_grids_are_symmetric(tables):
    cells, meta = tables
    for grid, diagonal_zero in ((worksheet.worksheet_function_cooccurrence(cells), False),
                                (usage.formula_function_cooccurrence(cells, meta), True)):
        n = {(r["func_a"], r["func_b"]): r["n"] for r in grid.collect()}
        assert all(n[(a, b)] == n[(b, a)] for a, b in n)
        if diagonal_zero:
            assert all(v == 0 for (a, b), v in n.items() if a == b)


def test_histograms_hold_every_value(tables):
    cells, _ = tables
    formulas = cells.where(F.col("FormulaA1").isNotNull()).count()
    assert corpus.length_histogram(cells).agg(F.sum("n")).first()[0] == formulas
    rated = workbook.workbook_error_rate(cells).where(F.col("err_rate").isNotNull()).count()
    assert workbook.workbook_error_histogram(cells).agg(F.sum("n")).first()[0] == rated


def test_error_mix_sums_to_100(tables):
    cells, meta = tables
    sums = segment.segment_error_mix(cells, meta).groupBy("Process", "Purpose").agg(F.sum("pct").alias("s"))
    assert all(abs(r["s"] - 100.0) < 1e-9 for r in sums.collect())


def test_risk_score_lies_in_unit_interval(tables):
    cells, meta = tables
    scores = [r["risk_score"] for r in risk.segment_risk(cells, meta).collect()]
    assert scores and all(0.0 <= s <= 1.0 for s in scores)
