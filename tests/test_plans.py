"""Physical plans: no Python in the analyses, checked broadcasts of the mappings, one
scan of the cells for the risk score, filters pushed into the Parquet scan, and distinct
counts that spread a large workbook over tasks by formula."""

import re

import pytest

from cellscope import jobs
from cellscope.plans import process, risk, segment, workbook, worksheet
from cellscope.sources import tables as tb
from conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["function_usage", "segment_risk", "worksheet_function_presence",
                                  "formula_function_cooccurrence", "process_function_rates", "segment_complexity"])
def test_no_python_in_the_data_path(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("fn,dim", [(risk.segment_risk, tb.read_meta), (process.process_summary, tb.read_process_map),
                                    (segment.segment_volatile_abs, tb.read_meta)])
def test_mapping_is_broadcast(spark, fn, dim):
    d = data_dir("sf0.01")
    assert "BroadcastHashJoin" in _plan(fn(tb.read_cells(spark, d), dim(spark, d)))


def test_risk_scans_the_cells_once(spark):
    plan = _plan(jobs.segment_risk(spark, data_dir("sf0.01")))
    assert plan.count("formula_cells.parquet") == 1


def test_filters_reach_the_scan(spark):
    text = _plan(worksheet.top_error_worksheets(tb.read_cells(spark, data_dir("sf0.01"))))
    assert "IsNotNull(ErrorType)" in text.split("PushedFilters:")[1].split("]")[0]
    assert "ReadSchema: struct<WB:string,WS:string,ErrorType:string>" in text


@pytest.mark.parametrize("fn,keys", [(workbook.workbook_unique_formulas, "WB#\\d+, FormulaR1C1#\\d+"),
                                     (worksheet.worksheet_duplication, "WB#\\d+, WS#\\d+, FormulaR1C1#\\d+")])
def test_distinct_counts_shuffle_by_formula_first(spark, fn, keys):
    """A workbook holding a large share of the cells is spread over tasks by its formulas
    before the per-group count; only one partial row per group and task moves after."""
    plan = _plan(fn(tb.read_cells(spark, data_dir("sf0.01"))))
    assert re.search(r"Exchange hashpartitioning\(" + keys + ",", plan)
