"""Batch jobs that compute a set of analyses and save them.

Each job writes its outputs into one new folder (a run folder of ``session.new_run``),
marks it complete when every output is written, and returns ``output, n_rows`` for every
table it wrote; the latest complete run replaces earlier ones for readers. Shared intermediate grains are
checkpointed to the cluster's shared checkpoint folder, so the cell table is scanned
once per grain and a lost executor costs a recomputation of its own partitions only.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import stats
from cellscope.plans import grain as gr
from cellscope.plans import layout, links, process, risk, segment, usage, workbook, worksheet
from cellscope.schema import HIGH_DUPLICATION
from cellscope.session import checkpoint_dir
from cellscope.sources import sinks


def _summary(spark: SparkSession, written: dict) -> DataFrame:
    rows = [(name, spark.read.parquet(path).count() if kind == "parquet" else count)
            for name, (kind, path, count) in written.items()]
    return spark.createDataFrame(rows, "output string, n_rows bigint")


def exploration_report(spark: SparkSession, cells: DataFrame, process_map: DataFrame, meta: DataFrame,
                       out_dir: str) -> DataFrame:
    """Writes ``wb_summary``, ``top_error_ws``, ``process_summary`` and
    ``proc_purpose_smell_summary`` under ``out_dir``.

    One scan of the cells builds a (workbook, sheet, R1C1 formula) grain with the counts
    every output needs; the grain is checkpointed and all four outputs derive from it."""
    checkpoint_dir(spark)
    base = gr.formula_grain(cells, ["addr", "errors", "dollar"], keys=("WB", "WS", "FormulaR1C1")).checkpoint()
    wb_summary = base.groupBy("WB").agg(F.sum("addr").cast("bigint").alias("num_rows"),
                                        F.sum("errors").cast("bigint").alias("num_errors"))
    sheets = (base.where(F.col("WS").isNotNull() & (F.col("errors") > 0)).groupBy("WB", "WS")
              .agg(F.sum("errors").cast("bigint").alias("err_rows")))
    top_ws = stats.top_k(sheets, 20, F.desc("err_rows"), "WB", "WS")
    proc = process.process_summary_from(base, process_map)
    smell = segment.segment_smell_summary_from(base, meta)
    written = {}
    for name, df in (("wb_summary", wb_summary), ("top_error_ws", top_ws), ("process_summary", proc),
                     ("proc_purpose_smell_summary", smell)):
        written[name] = ("parquet", sinks.write_table(df, os.path.join(out_dir, name)), None)
    sinks.mark_complete(spark, out_dir)
    return _summary(spark, written)


def workbook_audit(spark: SparkSession, cells: DataFrame, out_dir: str) -> DataFrame:
    """Writes ``error_regions``, ``formula_inconsistencies`` and ``workbook_link_map`` under ``out_dir`` and
    returns ``WB, n_error_regions, n_inconsistencies, n_linked_files``, the findings of every workbook."""
    findings = {"error_regions": ("n_error_regions", layout.error_regions(cells)),
                "formula_inconsistencies": ("n_inconsistencies", layout.formula_inconsistencies(cells)),
                "workbook_link_map": ("n_linked_files", links.workbook_link_map(cells))}
    counts = [count for count, _ in findings.values()]
    found = cells.where(F.col("WB").isNotNull()).select("WB", *[F.lit(0).alias(count) for count in counts])
    for name, (count, rows) in findings.items():
        saved = spark.read.parquet(sinks.write_table(rows, os.path.join(out_dir, name)))
        found = found.unionByName(saved.select("WB", *[F.lit(int(c == count)).alias(c) for c in counts]))
    sinks.mark_complete(spark, out_dir)
    return found.groupBy("WB").agg(*[F.sum(count).alias(count) for count in counts])


class ValidationError(RuntimeError):
    """A validation check of the risk report failed."""


def risk_report(spark: SparkSession, cells: DataFrame, meta: DataFrame, out_dir: str) -> DataFrame:
    """Checks the data, then writes ``volume_stats``, ``error_prone_workbooks`` (JSON
    lines), ``duplication_stats``, ``high_duplication_pairs`` (CSV),
    ``volatile_abs_references``, ``hotspot_commentary`` (Markdown) and
    ``dsl_recommendations`` under ``out_dir``.

    One scan of the cells builds a (workbook, R1C1 formula, function names) grain carrying
    rows, errors, volatile cells, absolute addresses and R1C1 counts, checkpointed; the
    formula grain behind duplication, volatility and risk and the name sets behind the
    function checks and advice both derive from it. Stops with ``ValidationError`` before
    writing anything when a check fails."""
    checkpoint_dir(spark)
    counters = ["rows", "errors", "volatile", "r1c1", "abs_addr"]
    formulas, wb_sets = gr.split_formula_name_grain(gr.formula_name_grain(cells, counters).checkpoint(), counters)
    base = formulas.checkpoint()
    sets = usage.name_sets_from(wb_sets, meta).checkpoint()
    top = [r["func"] for r in usage.top_functions_from(sets).collect()]
    duplication = segment.segment_duplication_from(base, meta).checkpoint()
    cooccurrence = usage.cooccurrence_from(sets, top)
    checks = risk.validation_checks_from(duplication, cooccurrence).collect()
    failed = [r["check_name"] for r in checks if not r["passed"]]
    if failed:
        raise ValidationError("failed validation checks: " + ", ".join(failed))
    scores = risk.segment_risk_from(base, meta).checkpoint()
    outputs = {
        "volume_stats": ("parquet", segment.segment_volume_stats(cells, meta)),
        "error_prone_workbooks": ("json", workbook.top_error_workbooks(cells, meta)),
        "duplication_stats": ("parquet", duplication),
        "high_duplication_pairs": ("csv", duplication.where(F.col("duplication_ratio") > HIGH_DUPLICATION)),
        "volatile_abs_references": ("parquet", segment.segment_volatile_abs_from(
            base.groupBy("WB").agg(*[F.sum(c).alias(c) for c in ("rows", "volatile", "abs_addr")]), meta)),
        "hotspot_commentary": ("markdown", risk.commentary_from(risk.hotspots_from(scores))),
        "dsl_recommendations": ("parquet", risk.recommendations_from(scores, "VLOOKUP" in top)),
    }
    written = {}
    for name, (kind, df) in outputs.items():
        path = os.path.join(out_dir, name)
        if kind == "parquet":
            written[name] = ("parquet", sinks.write_table(df, path), None)
        else:
            df = df.checkpoint()
            count = df.count()
            if kind == "json":
                sinks.write_json_lines(df, path)
            elif kind == "csv":
                sinks.write_csv(df, path)
            else:
                sinks.write_markdown(df, path, "Top 5 Risk Hotspots")
            written[name] = (kind, path, count)
    sinks.mark_complete(spark, out_dir)
    return _summary(spark, written)


# Reference SQL (DuckDB, over views named after the tables): the row count of each output.

EXPLORATION_REPORT_SQL = f"""
SELECT 'wb_summary' AS output, (SELECT count(*) FROM ({workbook.WORKBOOK_SUMMARY_SQL}))::BIGINT AS n_rows
UNION ALL SELECT 'top_error_ws', (SELECT count(*) FROM ({worksheet.TOP_ERROR_WORKSHEETS_SQL}))::BIGINT
UNION ALL SELECT 'process_summary', (SELECT count(*) FROM ({process.PROCESS_SUMMARY_SQL}))::BIGINT
UNION ALL SELECT 'proc_purpose_smell_summary', (SELECT count(*) FROM ({segment.SEGMENT_SMELL_SUMMARY_SQL}))::BIGINT
"""

WORKBOOK_AUDIT_SQL = f"""
SELECT WB, sum(r)::BIGINT AS n_error_regions, sum(i)::BIGINT AS n_inconsistencies, sum(l)::BIGINT AS n_linked_files FROM (
    SELECT DISTINCT WB, 0 AS r, 0 AS i, 0 AS l FROM formula_cells WHERE WB IS NOT NULL
    UNION ALL SELECT WB, 1, 0, 0 FROM ({layout.ERROR_REGIONS_SQL})
    UNION ALL SELECT WB, 0, 1, 0 FROM ({layout.FORMULA_INCONSISTENCIES_SQL})
    UNION ALL SELECT WB, 0, 0, 1 FROM ({links.WORKBOOK_LINK_MAP_SQL}))
GROUP BY WB
"""

RISK_REPORT_SQL = f"""
SELECT 'volume_stats' AS output, (SELECT count(*) FROM ({segment.SEGMENT_VOLUME_STATS_SQL}))::BIGINT AS n_rows
UNION ALL SELECT 'error_prone_workbooks', (SELECT count(*) FROM ({workbook.TOP_ERROR_WORKBOOKS_SQL}))::BIGINT
UNION ALL SELECT 'duplication_stats', (SELECT count(*) FROM ({segment.SEGMENT_DUPLICATION_SQL}))::BIGINT
UNION ALL SELECT 'high_duplication_pairs', (SELECT count(*) FROM ({segment.HIGH_DUPLICATION_SEGMENTS_SQL}))::BIGINT
UNION ALL SELECT 'volatile_abs_references', (SELECT count(*) FROM ({segment.SEGMENT_VOLATILE_ABS_SQL}))::BIGINT
UNION ALL SELECT 'hotspot_commentary', (SELECT count(*) FROM ({risk.HOTSPOT_COMMENTARY_SQL}))::BIGINT
UNION ALL SELECT 'dsl_recommendations', (SELECT count(*) FROM ({risk.RECOMMENDATIONS_SQL}))::BIGINT
"""
