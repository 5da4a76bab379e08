"""The two report jobs: what they write, their row counts against the reference SQL,
reruns that replace earlier outputs, and the stop on a failed validation check."""

import os

import pytest
from pyspark.sql import functions as F

from cellscope.plans import process, reports, risk, segment, workbook, worksheet
from cellscope.sources import sinks
from cellscope.sources import tables as tb
from conftest import assert_matches_sql, assert_same_rows, data_dir, sql_rows


def _inputs(spark, d):
    return tb.read_cells(spark, d), tb.read_process_map(spark, d), tb.read_meta(spark, d)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exploration_report(spark, folder, tmp_path):
    d = data_dir(folder)
    cells, process_map, meta = _inputs(spark, d)
    root = str(tmp_path / "exploration")
    out = os.path.join(root, "run-1")
    result = reports.exploration_report(spark, cells, process_map, meta, out)
    assert_matches_sql(result, d, reports.EXPLORATION_REPORT_SQL)
    for name, sql in (("wb_summary", workbook.WORKBOOK_SUMMARY_SQL), ("top_error_ws", worksheet.TOP_ERROR_WORKSHEETS_SQL),
                      ("process_summary", process.PROCESS_SUMMARY_SQL),
                      ("proc_purpose_smell_summary", segment.SEGMENT_SMELL_SUMMARY_SQL)):
        assert_matches_sql(spark.read.parquet(os.path.join(out, name)), d, sql)
    again = reports.exploration_report(spark, cells, process_map, meta, os.path.join(root, "run-2"))
    assert sorted(again.collect()) == sorted(result.collect())
    assert sinks.latest_run(spark, root) == os.path.join(root, "run-2")
    with pytest.raises(Exception):
        reports.exploration_report(spark, cells, process_map, meta, out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_risk_report(spark, folder, tmp_path):
    d = data_dir(folder)
    cells, _, meta = _inputs(spark, d)
    root = str(tmp_path / "risk")
    out = os.path.join(root, "run-1")
    assert sinks.latest_run(spark, root) is None
    result = reports.risk_report(spark, cells, meta, out)
    assert_matches_sql(result, d, reports.RISK_REPORT_SQL)
    counts = {r["output"]: r["n_rows"] for r in result.collect()}
    for name, sql in (("volume_stats", segment.SEGMENT_VOLUME_STATS_SQL),
                      ("duplication_stats", segment.SEGMENT_DUPLICATION_SQL),
                      ("volatile_abs_references", segment.SEGMENT_VOLATILE_ABS_SQL),
                      ("dsl_recommendations", risk.RECOMMENDATIONS_SQL)):
        assert_matches_sql(spark.read.parquet(os.path.join(out, name)), d, sql)
    jsonl = spark.read.json(os.path.join(out, "error_prone_workbooks")).select("WB", "count", "size")
    assert_same_rows([tuple(r) for r in jsonl.collect()], sql_rows(d, workbook.TOP_ERROR_WORKBOOKS_SQL)[1])
    assert spark.read.json(os.path.join(out, "error_prone_workbooks")).count() == counts["error_prone_workbooks"]
    csv = spark.read.option("header", True).csv(os.path.join(out, "high_duplication_pairs"))
    assert csv.count() == counts["high_duplication_pairs"]
    md = open(next(os.path.join(out, "hotspot_commentary", f)
                   for f in os.listdir(os.path.join(out, "hotspot_commentary")) if f.startswith("part-"))).read()
    assert md.startswith("# Top 5 Risk Hotspots\n\n**1. ")
    assert md.count("\n\n**") == counts["hotspot_commentary"]
    assert spark.read.parquet(os.path.join(out, "dsl_recommendations")).count() == counts["dsl_recommendations"]
    again = reports.risk_report(spark, cells, meta, os.path.join(root, "run-2"))
    assert sorted(again.collect()) == sorted(result.collect())
    assert sinks.latest_run(spark, root) == os.path.join(root, "run-2")


def test_risk_report_stops_on_failed_check(spark, tmp_path):
    d = data_dir("sf0.01")
    cells, _, meta = _inputs(spark, d)
    # Only formulas calling a single function: the function grid cannot have fifteen names.
    few = cells.where(F.col("FormulaA1").startswith("=SUM("))
    out = str(tmp_path / "risk")
    with pytest.raises(reports.ValidationError):
        reports.risk_report(spark, few, meta, out)
    assert not os.path.exists(out)
    assert sinks.latest_run(spark, str(tmp_path)) is None
