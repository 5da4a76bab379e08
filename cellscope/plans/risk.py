"""Risk scoring of segments, hotspot commentary, rule-based recommendations and the
validation checks of the risk report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.operators import stats
from cellscope.plans import segment, usage
from cellscope.plans.grain import (formula_grain, formula_name_grain, one_minus_ratio, ratio, rollup,
                                   split_formula_name_grain, workbook_grain)
from cellscope.schema import DSL_ADVICE, INDUSTRY_ERROR_RATE, RISK_WEIGHTS, RULE_THRESHOLDS
from cellscope.session import checkpoint_dir

SEG = segment.SEG


def segment_error_rate(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """``Process, Purpose, error_rate``: error cells over all of the segment's rows."""
    grain = workbook_grain(cells, rows=F.count("*"), errors=F.count("ErrorType"))
    per = rollup(grain, segment.segment_labels(meta), SEG, ["rows", "errors"])
    return per.select(*SEG, ratio(F.col("errors"), F.col("rows")).alias("error_rate"))


def segment_risk_from(grain: DataFrame, meta: DataFrame, volatile_scale: float = 1.0,
                      weights=RISK_WEIGHTS) -> DataFrame:
    """Segment risk from a formula grain with counters rows, errors, volatile, r1c1."""
    per = rollup(grain, segment.segment_labels(meta), SEG, ["rows", "errors", "volatile", "r1c1"], "FormulaR1C1")
    we, wd, wv = weights
    scored = per.select(
        *SEG, ratio(F.col("errors"), F.col("rows")).alias("error_rate"),
        one_minus_ratio(F.col("unique"), F.col("r1c1")).alias("duplication_ratio"),
        (stats.rint_round(ratio(F.col("volatile"), F.col("rows")), 4) * F.lit(float(volatile_scale))).alias("volatile_pct"))
    scored = scored.withColumn("risk_score", F.lit(we) * F.col("error_rate") + F.lit(wd) * F.col("duplication_ratio")
                               + F.lit(wv) * F.col("volatile_pct"))
    return scored.orderBy(F.desc_nulls_last("risk_score"), *SEG)


def risk_grain(cells: DataFrame) -> DataFrame:
    return formula_grain(cells, ["rows", "errors", "volatile", "r1c1"])


def segment_risk(cells: DataFrame, meta: DataFrame, volatile_scale: float = 1.0) -> DataFrame:
    """``Process, Purpose, error_rate, duplication_ratio, volatile_pct, risk_score``,
    riskiest first. ``volatile_pct`` is the share of cells with a volatile word, rounded to
    4 decimals, as a fraction; ``volatile_scale=100`` gives the 0 to 100 variant."""
    return segment_risk_from(risk_grain(cells), meta, volatile_scale)


def segment_risk_literal(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """Segment risk with the volatile share on the 0 to 100 scale inside the score."""
    return segment_risk(cells, meta, volatile_scale=100.0)


def hotspots_from(risk: DataFrame, k: int = 5) -> DataFrame:
    top = stats.top_k(risk, k, F.desc_nulls_last("risk_score"), *SEG)
    order = Window.orderBy(F.desc_nulls_last("risk_score"), *SEG)
    return top.select(F.row_number().over(order).cast("int").alias("rank"), *SEG,
                      "error_rate", "duplication_ratio", "volatile_pct", "risk_score")


def risk_hotspots(cells: DataFrame, meta: DataFrame, k: int = 5) -> DataFrame:
    """``rank`` and the segment risk columns of the k riskiest segments."""
    return hotspots_from(segment_risk(cells, meta), k)


def percent_text(x):
    """A fraction as a percentage with one decimal: ``0.1234`` gives ``12.3%``. The value
    is rounded half to even first, so the text does not depend on the formatter."""
    return F.format_string("%.1f%%", stats.rint_round(x * F.lit(100.0), 1))


def commentary_from(hotspots: DataFrame, industry: str = INDUSTRY_ERROR_RATE) -> DataFrame:
    text = F.format_string(
        "**%d. %s - %s**\n- Error rate: %s (Industry avg: " + industry.replace("%", "%%") + ")\n"
        "- Formula duplication: %s\n- Volatile functions: %s",
        F.col("rank"), F.col("Process"), F.col("Purpose"), percent_text(F.col("error_rate")),
        percent_text(F.col("duplication_ratio")), percent_text(F.col("volatile_pct")))
    return hotspots.select("rank", *SEG, text.alias("text"))


def hotspot_commentary(cells: DataFrame, meta: DataFrame, k: int = 5) -> DataFrame:
    """``rank, Process, Purpose, text``: one Markdown block per hotspot."""
    return commentary_from(risk_hotspots(cells, meta, k))


def recommendations_from(risk: DataFrame, vlookup_in_top: bool, thresholds=RULE_THRESHOLDS,
                         advice=DSL_ADVICE) -> DataFrame:
    e, d, v = F.col("error_rate"), F.col("duplication_ratio"), F.col("volatile_pct")
    pains = F.concat_ws(
        "; ",
        F.when(e > thresholds["error_rate"], F.concat(F.lit("Error-prone ("), percent_text(e), F.lit(" errors)"))),
        F.when(d > thresholds["duplication_ratio"], F.concat(F.lit("High duplication ("), percent_text(d), F.lit(")"))),
        F.when(v > thresholds["volatile_pct"], F.concat(F.lit("Volatile functions ("), percent_text(v), F.lit(")"))))
    features = F.concat_ws(
        "\n- ",
        F.when(e > thresholds["error_rate"], F.lit("Compile-time dependency checking")),
        F.when(d > thresholds["duplication_ratio"], F.lit("DRY components with parametrized templates")),
        F.when(v > thresholds["volatile_pct"], F.lit("Deterministic execution engine")),
        F.when(F.lit(bool(vlookup_in_top)) & (F.col("risk_score") > thresholds["risk_score"]),
               F.lit(advice["VLOOKUP"])))
    return risk.select(*SEG, pains.alias("Pain Points"), features.alias("Proposed DSL Features"))


def recommendations(cells: DataFrame, meta: DataFrame, volatile_scale: float = 1.0) -> DataFrame:
    """``Process, Purpose, Pain Points, Proposed DSL Features`` for every scored segment:
    the rules that fire on its error rate, duplication and volatility, joined with ``; ``
    and ``\\n- ``; the VLOOKUP advice applies to risky segments when VLOOKUP is among the
    top function names of the corpus. Empty strings when no rule fires.

    The risk counters and the function-name sets come from one checkpointed scan of the
    cells."""
    formulas, sets = _formulas_and_name_sets(cells, meta, ["rows", "errors", "volatile", "r1c1"])
    top = [r["func"] for r in usage.top_functions_from(sets).collect()]
    return recommendations_from(segment_risk_from(formulas, meta, volatile_scale), "VLOOKUP" in top)


def _formulas_and_name_sets(cells: DataFrame, meta: DataFrame, counters):
    """The (workbook, R1C1 formula) grain with ``counters`` and the checkpointed name sets
    of mapped cells, both from one checkpointed scan of the cells."""
    checkpoint_dir(cells.sparkSession)
    formulas, wb_sets = split_formula_name_grain(formula_name_grain(cells, counters).checkpoint(), counters)
    return formulas, usage.name_sets_from(wb_sets, meta).checkpoint()


def validation_checks_from(duplication: DataFrame, cooccurrence: DataFrame, expected: int = 15) -> DataFrame:
    nulls = duplication.agg(F.count_if(F.col("duplication_ratio").isNull()).alias("observed")).select(
        F.lit("duplication_ratio_not_null").alias("check_name"), "observed", (F.col("observed") == 0).alias("passed"))
    names = cooccurrence.agg(F.count_distinct("func_a").alias("observed")).select(
        F.lit(f"cooccurrence_functions_{expected}").alias("check_name"), "observed",
        (F.col("observed") == expected).alias("passed"))
    return nulls.unionByName(names)


def validation_checks(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """``check_name, observed, passed``: no segment has a missing duplication ratio, and the
    co-occurrence grid has fifteen names. Both inputs come from one scan of the cells."""
    formulas, sets = _formulas_and_name_sets(cells, meta, ["rows", "r1c1"])
    top = [r["func"] for r in usage.top_functions_from(sets).collect()]
    return validation_checks_from(segment.segment_duplication_from(formulas, meta), usage.cooccurrence_from(sets, top))


# Reference SQL (DuckDB, over views named after the tables).

_SEGMENT_ROWS_SQL = ("(SELECT c.*, m.Process, m.Purpose FROM formula_cells c JOIN workbook_meta m ON c.WB = m.WB "
                     "WHERE m.Process IS NOT NULL AND m.Purpose IS NOT NULL)")

SEGMENT_ERROR_RATE_SQL = f"""
SELECT Process, Purpose, (count(ErrorType)::DOUBLE / count(*))::DOUBLE AS error_rate
FROM {_SEGMENT_ROWS_SQL} GROUP BY Process, Purpose
"""


def _segment_risk_sql(volatile_scale: int) -> str:
    return f"""
WITH s AS (
  SELECT Process, Purpose, (count(ErrorType)::DOUBLE / count(*))::DOUBLE AS error_rate,
         (1 - count(DISTINCT FormulaR1C1)::DOUBLE / nullif(count(FormulaR1C1), 0))::DOUBLE AS duplication_ratio,
         (round_even((count(*) FILTER (WHERE coalesce(regexp_matches(FormulaA1,
              '(?i)\\b(NOW|TODAY|RAND|RANDBETWEEN)\\b'), false)))::DOUBLE / count(*) * 10000, 0) / 10000
          * {volatile_scale})::DOUBLE AS volatile_pct
  FROM {_SEGMENT_ROWS_SQL} GROUP BY Process, Purpose)
SELECT *, (0.4 * error_rate + 0.3 * duplication_ratio + 0.3 * volatile_pct)::DOUBLE AS risk_score
FROM s ORDER BY risk_score DESC NULLS LAST, Process, Purpose
"""


SEGMENT_RISK_SQL = _segment_risk_sql(1)

SEGMENT_RISK_LITERAL_SQL = _segment_risk_sql(100)

RISK_HOTSPOTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY risk_score DESC NULLS LAST, Process, Purpose))::INTEGER AS rank,
       Process, Purpose, error_rate, duplication_ratio, volatile_pct, risk_score
FROM ({SEGMENT_RISK_SQL}) ORDER BY rank LIMIT 5
"""


def _pct_sql(e: str) -> str:
    return f"printf('%.1f%%', round_even(({e}) * 1000, 0) / 10)"


HOTSPOT_COMMENTARY_SQL = f"""
SELECT rank, Process, Purpose,
       '**' || rank || '. ' || Process || ' - ' || Purpose || '**' || chr(10)
       || '- Error rate: ' || {_pct_sql('error_rate')} || ' (Industry avg: 8.2%)' || chr(10)
       || '- Formula duplication: ' || {_pct_sql('duplication_ratio')} || chr(10)
       || '- Volatile functions: ' || {_pct_sql('volatile_pct')} AS text
FROM ({RISK_HOTSPOTS_SQL})
"""

RECOMMENDATIONS_SQL = f"""
WITH r AS ({SEGMENT_RISK_SQL}),
v AS (SELECT count(*) FILTER (WHERE func = 'VLOOKUP') > 0 AS has_vlookup FROM ({usage.TOP_FUNCTIONS_SQL}))
SELECT Process, Purpose,
       concat_ws('; ',
           CASE WHEN error_rate > 0.15 THEN 'Error-prone (' || {_pct_sql('error_rate')} || ' errors)' END,
           CASE WHEN duplication_ratio > 0.7 THEN 'High duplication (' || {_pct_sql('duplication_ratio')} || ')' END,
           CASE WHEN volatile_pct > 0.25 THEN 'Volatile functions (' || {_pct_sql('volatile_pct')} || ')' END
       ) AS "Pain Points",
       concat_ws(chr(10) || '- ',
           CASE WHEN error_rate > 0.15 THEN 'Compile-time dependency checking' END,
           CASE WHEN duplication_ratio > 0.7 THEN 'DRY components with parametrized templates' END,
           CASE WHEN volatile_pct > 0.25 THEN 'Deterministic execution engine' END,
           CASE WHEN has_vlookup AND risk_score > 0.6 THEN 'Type-safe joins with schema validation' END
       ) AS "Proposed DSL Features"
FROM r CROSS JOIN v
"""

VALIDATION_CHECKS_SQL = f"""
SELECT 'duplication_ratio_not_null' AS check_name, count(*) FILTER (WHERE duplication_ratio IS NULL)::BIGINT AS observed,
       count(*) FILTER (WHERE duplication_ratio IS NULL) = 0 AS passed
FROM ({segment.SEGMENT_DUPLICATION_SQL})
UNION ALL
SELECT 'cooccurrence_functions_15', count(DISTINCT func_a)::BIGINT, count(DISTINCT func_a) = 15
FROM ({usage.FORMULA_FUNCTION_COOCCURRENCE_SQL})
"""
