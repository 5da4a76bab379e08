"""Business-process analyses over the workbook to process mapping. A workbook listed k
times counts k times; cells of unmapped workbooks and NULL processes are left out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions import features as fx
from cellscope.functions.patterns import SQL_WHITE_SPACE
from cellscope.operators import labels as lb
from cellscope.plans.grain import formula_grain, one_minus_ratio, ratio, rollup, workbook_grain
from cellscope.schema import FUNC_TOKENS


def _process_labels(process_map: DataFrame) -> DataFrame:
    return lb.labels(process_map, ("Process",))


def process_summary_from(grain: DataFrame, process_map: DataFrame) -> DataFrame:
    """Process summary from a formula grain with counters ``addr`` and ``errors``."""
    per = rollup(grain, _process_labels(process_map), ["Process"], ["addr", "errors"], "FormulaR1C1")
    return (per.select("Process", F.col("addr").alias("total_formulas"), F.col("errors").alias("error_formulas"),
                       F.col("unique").alias("unique_formulas"),
                       ratio(F.col("errors"), F.col("addr")).alias("error_rate"),
                       one_minus_ratio(F.col("unique"), F.col("addr")).alias("duplication_ratio"))
            .orderBy(F.desc("total_formulas"), "Process"))


def process_summary(cells: DataFrame, process_map: DataFrame) -> DataFrame:
    """``Process, total_formulas, error_formulas, unique_formulas, error_rate,
    duplication_ratio``, largest process first."""
    return process_summary_from(formula_grain(cells, ["addr", "errors"]), process_map)


def process_function_rates(cells: DataFrame, process_map: DataFrame, names=FUNC_TOKENS) -> DataFrame:
    """``Process, func, occurrences, rate``: calls of each function per process, and calls
    per cell with an address."""
    names = list(names)
    # One row per call, and one row for a cell without calls; the first row of each cell
    # carries its address count.
    called = cells.select("WB", "ADDR", F.posexplode_outer(fx.called_names(names)).alias("pos", "call"))
    first = F.coalesce(F.col("pos") == 0, F.lit(True))
    grain = workbook_grain(called, addr=F.count_if(first & F.col("ADDR").isNotNull()),
                           **{n: F.count_if(F.upper(F.col("call")) == n) for n in names})
    per = rollup(grain, _process_labels(process_map), ["Process"], ["addr"] + names)
    return (per.unpivot(["Process", "addr"], names, "func", "occurrences")
            .select("Process", "func", F.coalesce(F.col("occurrences"), F.lit(0)).cast("bigint").alias("occurrences"),
                    ratio(F.col("occurrences"), F.col("addr")).alias("rate")))


def process_abs_refs(cells: DataFrame, process_map: DataFrame) -> DataFrame:
    """``Process, total_formulas, error_rate, duplication_ratio, pct_absolute_refs``: the
    process summary with the share of formulas holding a ``$``."""
    grain = formula_grain(cells, ["addr", "errors", "dollar", "a1"])
    per = rollup(grain, _process_labels(process_map), ["Process"], ["addr", "errors", "dollar", "a1"], "FormulaR1C1")
    return per.select("Process", F.col("addr").alias("total_formulas"),
                      ratio(F.col("errors"), F.col("addr")).alias("error_rate"),
                      one_minus_ratio(F.col("unique"), F.col("addr")).alias("duplication_ratio"),
                      ratio(F.col("dollar"), F.col("a1")).alias("pct_absolute_refs"))


# Reference SQL (DuckDB, over views named after the tables).

_PROCESS_JOIN_SQL = ("formula_cells c LEFT JOIN workbook_process_map m ON c.WB = m.WB")

PROCESS_SUMMARY_SQL = f"""
SELECT m.Process, count(c.ADDR)::BIGINT AS total_formulas, count(c.ErrorType)::BIGINT AS error_formulas,
       count(DISTINCT c.FormulaR1C1)::BIGINT AS unique_formulas,
       (count(c.ErrorType)::DOUBLE / nullif(count(c.ADDR), 0))::DOUBLE AS error_rate,
       (1 - count(DISTINCT c.FormulaR1C1)::DOUBLE / nullif(count(c.ADDR), 0))::DOUBLE AS duplication_ratio
FROM {_PROCESS_JOIN_SQL} WHERE m.Process IS NOT NULL
GROUP BY m.Process ORDER BY total_formulas DESC, m.Process
"""

PROCESS_FUNCTION_RATES_SQL = "WITH j AS (SELECT m.Process, c.ADDR, c.FormulaA1 FROM " + _PROCESS_JOIN_SQL + \
    " WHERE m.Process IS NOT NULL) " + " UNION ALL ".join(
        f"SELECT Process, '{f}' AS func, "
        f"coalesce(sum(len(regexp_extract_all(FormulaA1, '(?i)\\b{f}{SQL_WHITE_SPACE}*\\('))), 0)::BIGINT AS occurrences, "
        f"(coalesce(sum(len(regexp_extract_all(FormulaA1, '(?i)\\b{f}{SQL_WHITE_SPACE}*\\('))), 0)::DOUBLE "
        f"/ nullif(count(ADDR), 0))::DOUBLE AS rate FROM j GROUP BY Process" for f in FUNC_TOKENS)

PROCESS_ABS_REFS_SQL = f"""
SELECT m.Process, count(c.ADDR)::BIGINT AS total_formulas,
       (count(c.ErrorType)::DOUBLE / nullif(count(c.ADDR), 0))::DOUBLE AS error_rate,
       (1 - count(DISTINCT c.FormulaR1C1)::DOUBLE / nullif(count(c.ADDR), 0))::DOUBLE AS duplication_ratio,
       avg(CASE WHEN contains(c.FormulaA1, '$') THEN 1.0 ELSE 0.0 END) FILTER (WHERE c.FormulaA1 IS NOT NULL)::DOUBLE
           AS pct_absolute_refs
FROM {_PROCESS_JOIN_SQL} WHERE m.Process IS NOT NULL GROUP BY m.Process
"""
