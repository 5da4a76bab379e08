"""Workbook-level analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions import features as fx
from cellscope.operators import labels as lb
from cellscope.operators import stats
from cellscope.schema import BAD_WORKBOOK_RATE


def _books(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("WB").isNotNull())


def workbook_summary(cells: DataFrame) -> DataFrame:
    """``WB, num_rows, num_errors``: cells with an address and error cells per workbook."""
    return _books(cells).groupBy("WB").agg(F.count("ADDR").alias("num_rows"),
                                           F.count("ErrorType").alias("num_errors"))


def workbook_abs_refs(cells: DataFrame) -> DataFrame:
    """``WB, pct_formulas_with_$``: share of formulas holding a ``$``."""
    return _books(cells).groupBy("WB").agg(
        F.avg(fx.has_dollar().cast("double")).alias("pct_formulas_with_$"))


def workbook_abs_refs_stats(cells: DataFrame, decimals: int = 3) -> DataFrame:
    """Summary statistics of the per-workbook share of formulas with ``$``."""
    return stats.describe(workbook_abs_refs(cells), "pct_formulas_with_$", (0.25, 0.5, 0.75), decimals)


def workbook_external_links(cells: DataFrame) -> DataFrame:
    """``WB, pct_ext_links``: share of formulas with a bracketed reference."""
    return _books(cells).groupBy("WB").agg(F.avg(fx.has_bracket_ref().cast("double")).alias("pct_ext_links"))


def workbook_external_links_stats(cells: DataFrame, decimals: int = 3) -> DataFrame:
    """Summary statistics of the per-workbook share of bracketed references."""
    return stats.describe(workbook_external_links(cells), "pct_ext_links", (0.25, 0.5, 0.75), decimals)


def workbook_unique_formulas(cells: DataFrame) -> DataFrame:
    """``WB, unique_r1c1``: distinct relative-notation formulas per workbook."""
    return _books(cells).groupBy("WB").agg(F.count_distinct("FormulaR1C1").alias("unique_r1c1"))


def workbook_unique_formulas_approx(cells: DataFrame) -> DataFrame:
    """As ``workbook_unique_formulas``, counting distinct 64-bit hashes, so that no formula text
    is shuffled; only texts of one workbook with equal hashes make the count too small."""
    text_hash = F.when(F.col("FormulaR1C1").isNotNull(), F.xxhash64("FormulaR1C1"))
    return (_books(cells).select("WB", text_hash.alias("text_hash")).groupBy("WB")
            .agg(F.count_distinct("text_hash").cast("bigint").alias("unique_r1c1")))


def workbook_unique_formulas_stats(cells: DataFrame, decimals: int = 0) -> DataFrame:
    """Summary statistics of distinct R1C1 formulas per workbook."""
    return stats.describe(workbook_unique_formulas(cells), "unique_r1c1", (0.5, 0.9, 0.99), decimals)


def workbook_error_rate(cells: DataFrame) -> DataFrame:
    """``WB, total, errors, err_rate``: error cells over cells with an address."""
    return (_books(cells).groupBy("WB")
            .agg(F.count("ADDR").alias("total"), F.count("ErrorType").alias("errors"))
            .withColumn("err_rate", F.try_divide(F.col("errors"), F.col("total")).cast("double")))


def workbook_error_histogram(cells: DataFrame, bins: int = 50) -> DataFrame:
    """Histogram of workbook error rates."""
    return stats.histogram(workbook_error_rate(cells), "err_rate", bins)


def workbook_error_density(cells: DataFrame, points: int = 200) -> DataFrame:
    """Kernel density of workbook error rates."""
    return stats.density(workbook_error_rate(cells), "err_rate", points)


def bad_workbook_count(cells: DataFrame, threshold: float = BAD_WORKBOOK_RATE) -> DataFrame:
    """``n``: workbooks whose error rate exceeds ``threshold``."""
    return workbook_error_rate(cells).agg(F.count_if(F.col("err_rate") > threshold).alias("n"))


def top_error_workbooks(cells: DataFrame, meta: DataFrame, k: int = 10) -> DataFrame:
    """``WB, count, size``: the k mapped workbooks with the most distinct error values;
    both numbers are that count. Distinct (WB, error) pairs are formed first, so only
    they meet the mapping, as a semi-join."""
    pairs = (_books(cells).where(F.col("ErrorType").isNotNull()).select("WB", "ErrorType").distinct())
    mapped = pairs.join(lb.mapped_workbooks(meta), "WB", "left_semi")
    per = mapped.groupBy("WB").agg(F.count("*").alias("count")).withColumn("size", F.col("count"))
    return stats.top_k(per, k, F.desc("count"), "WB")


def top_error_workbooks_by_cells(cells: DataFrame, meta: DataFrame, k: int = 10) -> DataFrame:
    """``WB, error_cells, error_types``: the k mapped workbooks with the most error
    cells, a workbook listed k times in the mapping counting k times."""
    per_type = (_books(cells).where(F.col("ErrorType").isNotNull()).groupBy("WB", "ErrorType")
                .agg(F.count("*").alias("c")))
    per = per_type.groupBy("WB").agg(F.sum("c").alias("c"), F.count("*").alias("error_types"))
    joined = lb.attach(per, lb.multiplicity(meta))
    out = joined.select("WB", (F.col("c") * F.col("k")).cast("bigint").alias("error_cells"),
                        F.col("error_types").cast("bigint"))
    return stats.top_k(out, k, F.desc("error_cells"), "WB")


# Reference SQL (DuckDB, over views named after the tables).

WORKBOOK_SUMMARY_SQL = """
SELECT WB, count(ADDR)::BIGINT AS num_rows, count(ErrorType)::BIGINT AS num_errors
FROM formula_cells WHERE WB IS NOT NULL GROUP BY WB
"""

WORKBOOK_ABS_REFS_SQL = """
SELECT WB, avg(CASE WHEN contains(FormulaA1, '$') THEN 1.0 ELSE 0.0 END
               ) FILTER (WHERE FormulaA1 IS NOT NULL)::DOUBLE AS "pct_formulas_with_$"
FROM formula_cells WHERE WB IS NOT NULL GROUP BY WB
"""

WORKBOOK_ABS_REFS_STATS_SQL = stats.describe_sql(
    f'SELECT "pct_formulas_with_$"::DOUBLE AS v FROM ({WORKBOOK_ABS_REFS_SQL}) WHERE "pct_formulas_with_$" IS NOT NULL',
    (0.25, 0.5, 0.75), 3)

WORKBOOK_EXTERNAL_LINKS_SQL = """
SELECT WB, avg(CASE WHEN regexp_matches(FormulaA1, '(?s)\\[.+\\]') THEN 1.0 ELSE 0.0 END
               ) FILTER (WHERE FormulaA1 IS NOT NULL)::DOUBLE AS pct_ext_links
FROM formula_cells WHERE WB IS NOT NULL GROUP BY WB
"""

WORKBOOK_EXTERNAL_LINKS_STATS_SQL = stats.describe_sql(
    f"SELECT pct_ext_links::DOUBLE AS v FROM ({WORKBOOK_EXTERNAL_LINKS_SQL}) WHERE pct_ext_links IS NOT NULL",
    (0.25, 0.5, 0.75), 3)

WORKBOOK_UNIQUE_FORMULAS_SQL = """
SELECT WB, count(DISTINCT FormulaR1C1)::BIGINT AS unique_r1c1 FROM formula_cells WHERE WB IS NOT NULL GROUP BY WB
"""

WORKBOOK_UNIQUE_FORMULAS_STATS_SQL = stats.describe_sql(
    f"SELECT unique_r1c1::DOUBLE AS v FROM ({WORKBOOK_UNIQUE_FORMULAS_SQL})", (0.5, 0.9, 0.99), 0)

WORKBOOK_ERROR_RATE_SQL = """
SELECT WB, count(ADDR)::BIGINT AS total, count(ErrorType)::BIGINT AS errors,
       (count(ErrorType)::DOUBLE / nullif(count(ADDR), 0))::DOUBLE AS err_rate
FROM formula_cells WHERE WB IS NOT NULL GROUP BY WB
"""

_RATES_SQL = f"SELECT err_rate::DOUBLE AS v FROM ({WORKBOOK_ERROR_RATE_SQL}) WHERE err_rate IS NOT NULL"

WORKBOOK_ERROR_HISTOGRAM_SQL = stats.histogram_sql(_RATES_SQL, 50)

WORKBOOK_ERROR_DENSITY_SQL = stats.density_sql(_RATES_SQL, 200)

BAD_WORKBOOK_COUNT_SQL = f"SELECT count(*) FILTER (WHERE err_rate > 0.10)::BIGINT AS n FROM ({WORKBOOK_ERROR_RATE_SQL})"

TOP_ERROR_WORKBOOKS_SQL = """
WITH mapped AS (SELECT DISTINCT WB FROM workbook_meta WHERE WB IS NOT NULL),
per AS (SELECT c.WB, count(DISTINCT c.ErrorType)::BIGINT AS n FROM formula_cells c JOIN mapped m ON c.WB = m.WB
        WHERE c.ErrorType IS NOT NULL GROUP BY c.WB)
SELECT WB, n AS count, n AS size FROM per ORDER BY count DESC, WB LIMIT 10
"""

TOP_ERROR_WORKBOOKS_BY_CELLS_SQL = """
SELECT c.WB, count(*)::BIGINT AS error_cells, count(DISTINCT c.ErrorType)::BIGINT AS error_types
FROM formula_cells c JOIN workbook_meta m ON c.WB = m.WB
WHERE c.ErrorType IS NOT NULL GROUP BY c.WB ORDER BY error_cells DESC, c.WB LIMIT 10
"""
