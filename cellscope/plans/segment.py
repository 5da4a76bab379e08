"""Segment analyses: a segment is a workbook's (Process, Purpose) pair from
``workbook_meta``. A workbook listed k times counts k times; unmapped workbooks and rows
with a NULL label of the segment are left out."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions import features as fx
from cellscope.functions.patterns import SQL_WHITE_SPACE
from cellscope.operators import grid, stats
from cellscope.operators import labels as lb
from cellscope.plans.grain import formula_grain, one_minus_ratio, ratio, rollup, rollup_texts, workbook_grain
from cellscope.schema import ERRS, HIGH_DUPLICATION, SEGMENT, VOLATILE

SEG = list(SEGMENT)


def segment_labels(meta: DataFrame) -> DataFrame:
    return lb.labels(meta, SEGMENT)


def segment_volume_matrix(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """``Process, Purpose, n``: cells for every observed process with every observed
    purpose, 0 where none."""
    per = rollup(workbook_grain(cells, rows=F.count("*")), segment_labels(meta), SEG, ["rows"])
    return grid.fill_grid(per.withColumnRenamed("rows", "n"), ["Process"], "Purpose", "n", fill=0)


def segment_volume_stats(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """``Process, Purpose, total_formulas, unique_formulas, pct_total``: formulas,
    distinct A1 texts and the share of all formulas (0 to 100) per segment."""
    per = rollup_texts(cells, segment_labels(meta), SEG, "a1", "FormulaA1")
    everything = Window.partitionBy()
    return per.select(*SEG, F.col("a1").alias("total_formulas"), F.col("unique").alias("unique_formulas"),
                      (F.lit(100.0) * F.try_divide(F.col("a1"), F.sum("a1").over(everything))).cast("double")
                      .alias("pct_total"))


def segment_volume_stats_matrix(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """``Process, Purpose, total_formulas`` on the full process by purpose grid, NULL
    where a segment has no row."""
    per = rollup(workbook_grain(cells, a1=F.count("FormulaA1")), segment_labels(meta), SEG, ["a1"])
    return grid.fill_grid(per.withColumnRenamed("a1", "total_formulas"), ["Process"], "Purpose", "total_formulas", fill=None)


def segment_error_mix(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """``Process, Purpose, ErrorType, n, total, pct``: each error value's share (0 to
    100) of a segment's error cells, for every segment with errors and every value."""
    errors = cells.where(F.col("ErrorType").isNotNull())
    grain = formula_grain(errors, ["rows"], keys=("WB", "ErrorType"))
    joined = lb.attach(grain, segment_labels(meta))
    per = joined.groupBy(*SEG, "ErrorType").agg(F.sum("rows").cast("bigint").alias("n"))
    full = grid.fill_grid(per, SEG, "ErrorType", "n", fill=0)
    total = F.sum("n").over(Window.partitionBy(*SEG))
    return (full.withColumn("total", total.cast("bigint"))
            .withColumn("pct", (F.lit(100.0) * F.try_divide(F.col("n"), F.col("total"))).cast("double")))


def purpose_error_mix(cells: DataFrame, meta: DataFrame, errors=ERRS) -> DataFrame:
    """``Purpose, ErrorType, n, share``: for each listed error value (the seven classic
    ones by default), its cells and its share of the purpose's cells showing a listed
    value. Other values do not count towards the share; a purpose whose error cells all
    show other values keeps its rows, with NULL shares."""
    errors = list(errors)
    shown = cells.where(F.col("ErrorType").isNotNull())
    grain = formula_grain(shown, ["rows"], keys=("WB", "ErrorType"))
    joined = lb.attach(grain, lb.labels(meta, ("Purpose",)))
    per = joined.groupBy("Purpose", "ErrorType").agg(F.sum("rows").cast("bigint").alias("n"))
    full = grid.fill_grid(per, ["Purpose"], "ErrorType", "n", fill=0, columns=errors)
    listed = F.sum("n").over(Window.partitionBy("Purpose"))
    return full.select("Purpose", "ErrorType", "n", ratio(F.col("n"), listed).alias("share"))


def segment_complexity(cells: DataFrame, meta: DataFrame, k: int = 20, decimals: int = 1) -> DataFrame:
    """``Process, Purpose, avg_len, p90_len, avg_ops, p90_ops``, rounded, for the k
    segments with the longest formulas at the 90th percentile.

    Cells are counted per (workbook, length, operators) first; the exact percentiles take
    those counts as frequencies, holding one counter per distinct length per segment."""
    formulas = cells.where(F.col("FormulaA1").isNotNull())
    grain = (formulas.where(F.col("WB").isNotNull())
             .groupBy("WB", fx.formula_length().alias("len"), fx.operator_count().alias("ops"))
             .agg(F.count("*").alias("c")))
    joined = lb.attach(grain, segment_labels(meta))
    per = joined.groupBy(*SEG).agg(
        (F.sum(F.col("len") * F.col("c")) / F.sum("c")).alias("avg_len"),
        F.percentile("len", 0.9, F.col("c")).alias("p90_len"),
        (F.sum(F.col("ops") * F.col("c")) / F.sum("c")).alias("avg_ops"),
        F.percentile("ops", 0.9, F.col("c")).alias("p90_ops"))
    rounded = per.select(*SEG, *[stats.rint_round(F.col(c).cast("double"), decimals).alias(c)
                                 for c in ("avg_len", "p90_len", "avg_ops", "p90_ops")])
    return stats.top_k(rounded, k, F.desc_nulls_last("p90_len"), "Process", "Purpose")


def segment_volatile_rates(cells: DataFrame, meta: DataFrame, names=VOLATILE) -> DataFrame:
    """``Process, Purpose, func, n_cells, rate``: cells calling each volatile function, and
    their share of the segment's rows."""
    names = list(names)
    flagged = cells.select("WB", "FormulaA1", fx.is_volatile().alias("w"))
    grain = workbook_grain(flagged, rows=F.count("*"), **{n: F.count_if(F.col("w") & fx.is_called(n)) for n in names})
    per = rollup(grain, segment_labels(meta), SEG, ["rows"] + names)
    return (per.unpivot([*SEG, "rows"], names, "func", "n_cells")
            .select(*SEG, "func", F.col("n_cells").cast("bigint"), ratio(F.col("n_cells"), F.col("rows")).alias("rate")))


def segment_smell_summary_from(grain: DataFrame, meta: DataFrame) -> DataFrame:
    """Smell summary from a formula grain with counters ``addr``, ``errors``, ``dollar``."""
    per = rollup(grain, segment_labels(meta), SEG, ["addr", "errors", "dollar"], "FormulaR1C1")
    return per.select(*SEG, F.col("addr").alias("total"), "errors", "unique", F.col("dollar").alias("vol_count"),
                      ratio(F.col("errors"), F.col("addr")).alias("error_rate"),
                      one_minus_ratio(F.col("unique"), F.col("addr")).alias("dup_ratio"),
                      ratio(F.col("dollar"), F.col("addr")).alias("pct_abs_refs"))


def segment_smell_summary(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """``Process, Purpose, total, errors, unique, vol_count, error_rate, dup_ratio,
    pct_abs_refs``. ``vol_count`` counts formulas holding a ``$``, whatever its name says."""
    return segment_smell_summary_from(formula_grain(cells, ["addr", "errors", "dollar"]), meta)


def segment_smell_top(cells: DataFrame, meta: DataFrame, k: int = 15) -> DataFrame:
    """The k segments of the smell summary with the highest error rate."""
    return stats.top_k(segment_smell_summary(cells, meta), k, F.desc_nulls_last("error_rate"), "Process", "Purpose")


def segment_duplication_from(grain: DataFrame, meta: DataFrame) -> DataFrame:
    """Segment duplication from a formula grain with counter ``r1c1``."""
    per = rollup(grain, segment_labels(meta), SEG, ["r1c1"], "FormulaR1C1")
    return per.select(*SEG, F.col("r1c1").alias("total"), "unique",
                      one_minus_ratio(F.col("unique"), F.col("r1c1")).alias("duplication_ratio"))


def segment_duplication(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """``Process, Purpose, total, unique, duplication_ratio`` over R1C1 formulas."""
    return segment_duplication_from(formula_grain(cells, ["r1c1"]), meta)


def segment_duplication_stats(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """Summary statistics of the segment duplication ratio, unrounded."""
    return stats.describe(segment_duplication(cells, meta), "duplication_ratio", (0.25, 0.5, 0.75))


def high_duplication_segments(cells: DataFrame, meta: DataFrame, threshold: float = HIGH_DUPLICATION) -> DataFrame:
    """Segment duplication rows with a ratio above ``threshold``."""
    return segment_duplication(cells, meta).where(F.col("duplication_ratio") > threshold)


def segment_volatile_abs_from(grain: DataFrame, meta: DataFrame, absolute: str = "abs_addr") -> DataFrame:
    """Volatile and absolute-reference percentages from a workbook grain."""
    per = rollup(grain, segment_labels(meta), SEG, ["rows", "volatile", absolute])
    return per.select(*SEG, F.col("rows").alias("total"),
                      (stats.rint_round(ratio(F.col("volatile"), F.col("rows")), 4) * 100).alias("volatile_pct"),
                      (stats.rint_round(ratio(F.col(absolute), F.col("rows")), 4) * 100).alias("abs_ref_pct"))


def segment_volatile_abs(cells: DataFrame, meta: DataFrame, absolute_from: str = "ADDR") -> DataFrame:
    """``Process, Purpose, total, volatile_pct, abs_ref_pct``: percent (0 to 100, from
    shares rounded to 4 decimals) of cells with a volatile word and with a ``$``, read
    from the address by default or from the formula with ``absolute_from="FormulaA1"``."""
    absolute = "abs_addr" if absolute_from == "ADDR" else "abs_formula"
    grain = formula_grain(cells, ["rows", "volatile", absolute], keys=("WB",))
    return segment_volatile_abs_from(grain, meta, absolute)


def segment_volatile_abs_formula(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """As ``segment_volatile_abs`` with absolute references read from the formula."""
    return segment_volatile_abs(cells, meta, absolute_from="FormulaA1")


def _banded(cells: DataFrame, band, dim: DataFrame, label: str, name: str) -> DataFrame:
    banded = cells.select("WB", band.alias(name)).where(F.col(name).isNotNull())
    grain = formula_grain(banded, ["rows"], keys=("WB", name))
    joined = lb.attach(grain, lb.labels(dim, (label,)))
    return joined.groupBy(name, label).agg(F.sum("rows").cast("bigint").alias("n"))


def length_bins_by_purpose(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """``len_bin, Purpose, n``: cells per length band ``(lo, lo+20]`` labelled
    ``lo-lo+19`` up to 200, per purpose; other lengths have no band."""
    return _banded(cells, fx.length_band(fx.formula_length()), meta, "Purpose", "len_bin")


def length_bins_left_closed(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """As ``length_bins_by_purpose`` with bands ``[lo, lo+20)`` and a ``200+`` band."""
    band = fx.length_band(fx.formula_length(), closed="left", overflow=True)
    return _banded(cells, band, meta, "Purpose", "len_bin")


def op_bins_by_process(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """``op_bin, Process, n``: cells per operator band (``0-2``, ``3-5``, ``>5`` up to
    100) per process."""
    return _banded(cells, fx.operator_band(fx.operator_count()), meta, "Process", "op_bin")


# Reference SQL (DuckDB, over views named after the tables).

_INNER_SQL = ("(SELECT c.*, m.Process, m.Purpose FROM formula_cells c JOIN workbook_meta m ON c.WB = m.WB "
              "WHERE m.Process IS NOT NULL AND m.Purpose IS NOT NULL)")
_LEFT_SQL = ("(SELECT c.*, m.Process, m.Purpose FROM formula_cells c LEFT JOIN workbook_meta m ON c.WB = m.WB "
             "WHERE m.Process IS NOT NULL AND m.Purpose IS NOT NULL)")
_SQL_LEN = "length(FormulaA1)"
_SQL_OPS = "(length(FormulaA1) - length(regexp_replace(FormulaA1, '[-+*/^]', '', 'g')))"
_SQL_VOLATILE_WORD = "coalesce(regexp_matches(FormulaA1, '(?i)\\b(NOW|TODAY|RAND|RANDBETWEEN)\\b'), false)"


def _r4x100(e):
    return f"(round_even(({e})::DOUBLE * 10000, 0) / 10000 * 100)::DOUBLE"


SEGMENT_VOLUME_MATRIX_SQL = f"""
WITH j AS {_LEFT_SQL},
p AS (SELECT DISTINCT Process FROM j), u AS (SELECT DISTINCT Purpose FROM j),
n AS (SELECT Process, Purpose, count(*) AS n FROM j GROUP BY Process, Purpose)
SELECT p.Process, u.Purpose, coalesce(n.n, 0)::BIGINT AS n
FROM p CROSS JOIN u LEFT JOIN n ON n.Process = p.Process AND n.Purpose = u.Purpose
"""

SEGMENT_VOLUME_STATS_SQL = f"""
WITH s AS (SELECT Process, Purpose, count(FormulaA1) AS total_formulas,
                  count(DISTINCT FormulaA1) AS unique_formulas FROM {_INNER_SQL} GROUP BY Process, Purpose)
SELECT Process, Purpose, total_formulas::BIGINT AS total_formulas, unique_formulas::BIGINT AS unique_formulas,
       (100.0 * total_formulas / nullif(sum(total_formulas) OVER (), 0))::DOUBLE AS pct_total
FROM s
"""

SEGMENT_VOLUME_STATS_MATRIX_SQL = f"""
WITH s AS ({SEGMENT_VOLUME_STATS_SQL}),
p AS (SELECT DISTINCT Process FROM s), u AS (SELECT DISTINCT Purpose FROM s)
SELECT p.Process, u.Purpose, s.total_formulas
FROM p CROSS JOIN u LEFT JOIN s ON s.Process = p.Process AND s.Purpose = u.Purpose
"""

SEGMENT_ERROR_MIX_SQL = f"""
WITH e AS (SELECT * FROM {_INNER_SQL} WHERE ErrorType IS NOT NULL),
seg AS (SELECT Process, Purpose, count(*) AS total FROM e GROUP BY Process, Purpose),
typ AS (SELECT DISTINCT ErrorType FROM e),
n AS (SELECT Process, Purpose, ErrorType, count(*) AS n FROM e GROUP BY Process, Purpose, ErrorType)
SELECT seg.Process, seg.Purpose, typ.ErrorType, coalesce(n.n, 0)::BIGINT AS n, seg.total::BIGINT AS total,
       (100.0 * coalesce(n.n, 0) / seg.total)::DOUBLE AS pct
FROM seg CROSS JOIN typ
LEFT JOIN n ON n.Process = seg.Process AND n.Purpose = seg.Purpose AND n.ErrorType = typ.ErrorType
"""

PURPOSE_ERROR_MIX_SQL = """
WITH j AS (SELECT m.Purpose, c.ErrorType FROM formula_cells c LEFT JOIN workbook_meta m ON c.WB = m.WB
           WHERE m.Purpose IS NOT NULL AND c.ErrorType IS NOT NULL),
pur AS (SELECT Purpose, count(*) FILTER (WHERE ErrorType IN ('#DIV/0!', '#N/A', '#NAME?', '#NULL!', '#NUM!',
                                                            '#REF!', '#VALUE!')) AS listed
        FROM j GROUP BY Purpose),
typ AS (SELECT * FROM (VALUES ('#DIV/0!'), ('#N/A'), ('#NAME?'), ('#NULL!'), ('#NUM!'), ('#REF!'), ('#VALUE!')) t(ErrorType)),
n AS (SELECT Purpose, ErrorType, count(*) AS n FROM j GROUP BY Purpose, ErrorType)
SELECT pur.Purpose, typ.ErrorType, coalesce(n.n, 0)::BIGINT AS n,
       (coalesce(n.n, 0)::DOUBLE / nullif(pur.listed, 0))::DOUBLE AS share
FROM pur CROSS JOIN typ LEFT JOIN n ON n.Purpose = pur.Purpose AND n.ErrorType = typ.ErrorType
"""

SEGMENT_COMPLEXITY_SQL = f"""
WITH s AS (SELECT Process, Purpose,
                  round_even(avg({_SQL_LEN})::DOUBLE * 10, 0) / 10 AS avg_len,
                  round_even(quantile_cont({_SQL_LEN}, 0.9)::DOUBLE * 10, 0) / 10 AS p90_len,
                  round_even(avg({_SQL_OPS})::DOUBLE * 10, 0) / 10 AS avg_ops,
                  round_even(quantile_cont({_SQL_OPS}, 0.9)::DOUBLE * 10, 0) / 10 AS p90_ops
           FROM {_LEFT_SQL} WHERE FormulaA1 IS NOT NULL GROUP BY Process, Purpose)
SELECT Process, Purpose, avg_len::DOUBLE AS avg_len, p90_len::DOUBLE AS p90_len, avg_ops::DOUBLE AS avg_ops,
       p90_ops::DOUBLE AS p90_ops
FROM s ORDER BY p90_len DESC NULLS LAST, Process, Purpose LIMIT 20
"""

SEGMENT_VOLATILE_RATES_SQL = " UNION ALL ".join(
    f"SELECT Process, Purpose, '{f}' AS func, "
    f"count(*) FILTER (WHERE regexp_matches(FormulaA1, '(?i)\\b{f}{SQL_WHITE_SPACE}*\\('))::BIGINT AS n_cells, "
    f"(count(*) FILTER (WHERE regexp_matches(FormulaA1, '(?i)\\b{f}{SQL_WHITE_SPACE}*\\('))::DOUBLE / count(*))::DOUBLE"
    f" AS rate FROM {_LEFT_SQL} GROUP BY Process, Purpose" for f in VOLATILE)

SEGMENT_SMELL_SUMMARY_SQL = f"""
SELECT Process, Purpose, count(ADDR)::BIGINT AS total, count(ErrorType)::BIGINT AS errors,
       count(DISTINCT FormulaR1C1)::BIGINT AS unique,
       count(*) FILTER (WHERE contains(FormulaA1, '$'))::BIGINT AS vol_count,
       (count(ErrorType)::DOUBLE / nullif(count(ADDR), 0))::DOUBLE AS error_rate,
       (1 - count(DISTINCT FormulaR1C1)::DOUBLE / nullif(count(ADDR), 0))::DOUBLE AS dup_ratio,
       ((count(*) FILTER (WHERE contains(FormulaA1, '$')))::DOUBLE / nullif(count(ADDR), 0))::DOUBLE AS pct_abs_refs
FROM {_LEFT_SQL} GROUP BY Process, Purpose
"""

SEGMENT_SMELL_TOP_SQL = (f"SELECT * FROM ({SEGMENT_SMELL_SUMMARY_SQL}) "
                         "ORDER BY error_rate DESC NULLS LAST, Process, Purpose LIMIT 15")

SEGMENT_DUPLICATION_SQL = f"""
SELECT Process, Purpose, count(FormulaR1C1)::BIGINT AS total, count(DISTINCT FormulaR1C1)::BIGINT AS unique,
       (1 - count(DISTINCT FormulaR1C1)::DOUBLE / nullif(count(FormulaR1C1), 0))::DOUBLE AS duplication_ratio
FROM {_INNER_SQL} GROUP BY Process, Purpose
"""

SEGMENT_DUPLICATION_STATS_SQL = stats.describe_sql(
    f"SELECT duplication_ratio::DOUBLE AS v FROM ({SEGMENT_DUPLICATION_SQL}) WHERE duplication_ratio IS NOT NULL",
    (0.25, 0.5, 0.75))

HIGH_DUPLICATION_SEGMENTS_SQL = f"SELECT * FROM ({SEGMENT_DUPLICATION_SQL}) WHERE duplication_ratio > 0.9"

SEGMENT_VOLATILE_ABS_SQL = f"""
SELECT Process, Purpose, count(WB)::BIGINT AS total,
       {_r4x100(f"avg(CASE WHEN {_SQL_VOLATILE_WORD} THEN 1.0 ELSE 0.0 END)")} AS volatile_pct,
       {_r4x100("avg(CASE WHEN coalesce(contains(ADDR, '$'), false) THEN 1.0 ELSE 0.0 END)")} AS abs_ref_pct
FROM {_INNER_SQL} GROUP BY Process, Purpose
"""

SEGMENT_VOLATILE_ABS_FORMULA_SQL = f"""
SELECT Process, Purpose, count(WB)::BIGINT AS total,
       {_r4x100(f"avg(CASE WHEN {_SQL_VOLATILE_WORD} THEN 1.0 ELSE 0.0 END)")} AS volatile_pct,
       {_r4x100("avg(CASE WHEN coalesce(contains(FormulaA1, '$'), false) THEN 1.0 ELSE 0.0 END)")} AS abs_ref_pct
FROM {_INNER_SQL} GROUP BY Process, Purpose
"""

_INNER_ANY_SQL = ("(SELECT c.*, m.Process, m.Purpose FROM formula_cells c JOIN workbook_meta m ON c.WB = m.WB)")

LENGTH_BINS_BY_PURPOSE_SQL = f"""
WITH b AS (SELECT Purpose, {_SQL_LEN} AS len FROM {_INNER_ANY_SQL} WHERE Purpose IS NOT NULL)
SELECT ((ceil(len / 20) * 20 - 20)::BIGINT::VARCHAR || '-' || (ceil(len / 20) * 20 - 1)::BIGINT::VARCHAR) AS len_bin,
       Purpose, count(*)::BIGINT AS n
FROM b WHERE len > 0 AND len <= 200 GROUP BY 1, Purpose
"""

LENGTH_BINS_LEFT_CLOSED_SQL = f"""
WITH b AS (SELECT Purpose, {_SQL_LEN} AS len FROM {_INNER_ANY_SQL} WHERE Purpose IS NOT NULL AND FormulaA1 IS NOT NULL)
SELECT CASE WHEN len >= 200 THEN '200+'
            ELSE (floor(len / 20) * 20)::BIGINT::VARCHAR || '-' || (floor(len / 20) * 20 + 19)::BIGINT::VARCHAR
       END AS len_bin, Purpose, count(*)::BIGINT AS n
FROM b GROUP BY 1, Purpose
"""

OP_BINS_BY_PROCESS_SQL = f"""
WITH b AS (SELECT Process, {_SQL_OPS} AS ops FROM {_INNER_ANY_SQL} WHERE Process IS NOT NULL AND FormulaA1 IS NOT NULL)
SELECT CASE WHEN ops <= 2 THEN '0-2' WHEN ops <= 5 THEN '3-5' ELSE '>5' END AS op_bin, Process, count(*)::BIGINT AS n
FROM b WHERE ops <= 100 GROUP BY 1, Process
"""
