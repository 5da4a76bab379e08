"""Worksheet-level analyses. A worksheet is a (WB, WS) pair; a sheet name identifies a
sheet only together with its workbook."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions import features as fx
from cellscope.functions.patterns import SQL_WHITE_SPACE
from cellscope.operators import stats
from cellscope.schema import TOP_FUNCS


def _sheets(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("WB").isNotNull() & F.col("WS").isNotNull())


def top_error_worksheets(cells: DataFrame, k: int = 20) -> DataFrame:
    """``WB, WS, err_rows``: the k worksheets with the most error cells."""
    counts = (_sheets(cells).where(F.col("ErrorType").isNotNull()).groupBy("WB", "WS")
              .agg(F.count("*").alias("err_rows")))
    return stats.top_k(counts, k, F.desc("err_rows"), "WB", "WS")


def worksheet_duplication(cells: DataFrame) -> DataFrame:
    """``WB, WS, total, unique, dup_ratio``: cells with an address, distinct R1C1
    formulas, and 1 - unique / total."""
    return (_sheets(cells).groupBy("WB", "WS")
            .agg(F.count("ADDR").alias("total"), F.count_distinct("FormulaR1C1").alias("unique"))
            .withColumn("dup_ratio", (F.lit(1.0) - F.try_divide(F.col("unique"), F.col("total"))).cast("double")))


def worksheet_duplication_stats(cells: DataFrame, decimals: int = 3) -> DataFrame:
    """Summary statistics of the worksheet duplication ratio, each worksheet once."""
    return stats.describe(worksheet_duplication(cells), "dup_ratio", (0.25, 0.5, 0.75), decimals)


def worksheet_duplication_histogram(cells: DataFrame, bins: int = 50) -> DataFrame:
    """Histogram of worksheet duplication ratios."""
    return stats.histogram(worksheet_duplication(cells), "dup_ratio", bins)


def worksheet_duplication_density(cells: DataFrame, points: int = 200) -> DataFrame:
    """Kernel density of worksheet duplication ratios."""
    return stats.density(worksheet_duplication(cells), "dup_ratio", points)


def worksheet_function_presence(cells: DataFrame, names=TOP_FUNCS) -> DataFrame:
    """``WB, WS`` and one flag per function: whether any formula of the sheet calls it."""
    called = _sheets(cells).select("WB", "WS", F.explode_outer(fx.called_names(names)).alias("call"))
    return called.groupBy("WB", "WS").agg(
        *[F.coalesce(F.bool_or(F.upper("call") == n), F.lit(False)).alias(n) for n in names])


def worksheet_function_cooccurrence(cells: DataFrame, names=TOP_FUNCS) -> DataFrame:
    """``func_a, func_b, n``: worksheets calling both functions, for every ordered pair;
    the diagonal counts the worksheets calling one."""
    names = list(names)
    presence = worksheet_function_presence(cells, names)
    pairs = [(a, b) for a in names for b in names]
    counts = presence.agg(F.array(*[
        F.struct(F.lit(a).alias("func_a"), F.lit(b).alias("func_b"),
                 F.count_if(F.col(a) & F.col(b)).alias("n")) for a, b in pairs]).alias("g"))
    return counts.select(F.inline("g"))


# Reference SQL (DuckDB, over views named after the tables).

_WS_SQL = SQL_WHITE_SPACE

TOP_ERROR_WORKSHEETS_SQL = """
SELECT WB, WS, count(*)::BIGINT AS err_rows FROM formula_cells
WHERE WB IS NOT NULL AND WS IS NOT NULL AND ErrorType IS NOT NULL
GROUP BY WB, WS ORDER BY err_rows DESC, WB, WS LIMIT 20
"""

WORKSHEET_DUPLICATION_SQL = """
SELECT WB, WS, count(ADDR)::BIGINT AS total, count(DISTINCT FormulaR1C1)::BIGINT AS unique,
       (1 - count(DISTINCT FormulaR1C1)::DOUBLE / nullif(count(ADDR), 0))::DOUBLE AS dup_ratio
FROM formula_cells WHERE WB IS NOT NULL AND WS IS NOT NULL GROUP BY WB, WS
"""

_RATIOS_SQL = f"SELECT dup_ratio::DOUBLE AS v FROM ({WORKSHEET_DUPLICATION_SQL}) WHERE dup_ratio IS NOT NULL"

WORKSHEET_DUPLICATION_STATS_SQL = stats.describe_sql(_RATIOS_SQL, (0.25, 0.5, 0.75), 3)

WORKSHEET_DUPLICATION_HISTOGRAM_SQL = stats.histogram_sql(_RATIOS_SQL, 50)

WORKSHEET_DUPLICATION_DENSITY_SQL = stats.density_sql(_RATIOS_SQL, 200)

WORKSHEET_FUNCTION_PRESENCE_SQL = "SELECT WB, WS, " + ", ".join(
    f"coalesce(bool_or(regexp_matches(FormulaA1, '(?i)\\b{f}{_WS_SQL}*\\(')), false) AS {f}" for f in TOP_FUNCS
) + " FROM formula_cells WHERE WB IS NOT NULL AND WS IS NOT NULL GROUP BY WB, WS"

WORKSHEET_FUNCTION_COOCCURRENCE_SQL = f"WITH p AS ({WORKSHEET_FUNCTION_PRESENCE_SQL}) " + " UNION ALL ".join(
    f"SELECT '{a}' AS func_a, '{b}' AS func_b, count(*) FILTER (WHERE {a} AND {b})::BIGINT AS n FROM p"
    for a in TOP_FUNCS for b in TOP_FUNCS)
