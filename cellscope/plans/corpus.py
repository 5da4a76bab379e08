"""Whole-corpus profile: shape, NULLs, cardinality, errors, lengths, function use,
volatility, operator counts and the most frequent formulas."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions import features as fx
from cellscope.functions.patterns import SQL_WHITE_SPACE
from cellscope.operators import stats
from cellscope.schema import CELL_COLUMNS, FUNC_TOKENS, SAMPLE_ROWS, VOLATILE


def corpus_shape(cells: DataFrame) -> DataFrame:
    """``n_rows, n_cols`` of the table as stored."""
    return cells.agg(F.count("*").alias("n_rows")).select(
        "n_rows", F.lit(len(cells.columns)).cast("bigint").alias("n_cols"))


def null_profile(cells: DataFrame) -> DataFrame:
    """``column_name, n_null`` for every stored column, most NULLs first."""
    return stats.null_profile(cells)


def corpus_cardinality(cells: DataFrame) -> DataFrame:
    """``n_wb`` distinct non-NULL workbooks, ``n_ws`` distinct (WB, WS) pairs with NULL as a
    value, ``n_cell`` rows. Three chained aggregates, each smaller than the one before,
    replace two distinct counts that would double the input rows."""
    pairs = cells.groupBy("WB", "WS").agg(F.count("*").alias("c"))
    per_wb = pairs.groupBy("WB").agg(F.count("*").alias("s"), F.sum("c").alias("c"))
    return per_wb.agg(F.count("WB").alias("n_wb"),
                      F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("n_ws"),
                      F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_cell"))


def corpus_cardinality_approx(cells: DataFrame) -> DataFrame:
    """As ``corpus_cardinality``, but names are replaced by 64-bit hashes before they are counted, so only
    numbers are grouped and shuffled. Two names share a hash once in 2 ** 64 pairs, which leaves the
    estimates far below one percent off for any number of sheets."""
    name = lambda c: F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c)
    return corpus_cardinality(cells.select(name("WB"), name("WS")))


def clean_formula_table(cells: DataFrame, task_rows: int = 250_000) -> DataFrame:
    """The cell table without copies, and with length and operator count as the formula has them.

    Rows are copies if they agree in workbook, sheet, address, both formulas and error value, NULLs
    included; the stored counts don't matter. Cleaning a clean table changes nothing.

    Rows are dealt to tasks before copies are looked for, about ``task_rows`` to each, so a larger table takes more
    tasks and not more memory in one."""
    tasks = max(cells.count() // task_rows + 1, int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (cells.select(*CELL_COLUMNS[:6]).repartition(tasks, *CELL_COLUMNS[:6]).distinct()
            .withColumns({"lenA1": fx.formula_length().cast("int"), "op_count": fx.operator_count().cast("int")}))


def error_distribution(cells: DataFrame) -> DataFrame:
    """``ErrorType, count`` of every non-NULL error value, most frequent first."""
    return (cells.where(F.col("ErrorType").isNotNull()).groupBy("ErrorType")
            .agg(F.count("*").alias("count")).orderBy(F.desc("count"), "ErrorType"))


def _formulas(cells: DataFrame) -> DataFrame:
    """Cells with a formula; every formula feature is non-NULL exactly there. Filtering
    on the stored column reaches the Parquet scan and computes no feature twice."""
    return cells.where(F.col("FormulaA1").isNotNull())


def _lengths(cells: DataFrame) -> DataFrame:
    return _formulas(cells).select(fx.formula_length().alias("len"))


def length_quantiles(cells: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact ``p50, p90, p99`` of formula length. Lengths are small integers, so the
    aggregate holds one counter per distinct length, merged across tasks."""
    arr = _lengths(cells).agg(F.percentile("len", list(qs)).alias("p")).select("p")
    return arr.select(*[F.col("p")[i].cast("double").alias(f"p{int(round(q * 100))}") for i, q in enumerate(qs)])


def length_quantiles_approx(cells: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate ``p50, p90, p99`` of formula length from a mergeable sketch."""
    arr = _lengths(cells).agg(F.percentile_approx("len", list(qs), accuracy).alias("p"))
    return arr.select(*[F.col("p")[i].cast("double").alias(f"p{int(round(q * 100))}") for i, q in enumerate(qs)])


def _maybe_sampled(cells: DataFrame, sample_rows, seed: int) -> DataFrame:
    return cells if sample_rows is None else formula_sample(cells, sample_rows, seed)


def length_histogram(cells: DataFrame, bins: int = 80, sample_rows: int = None, seed: int = 42) -> DataFrame:
    """``bin, lo, hi, n`` of formula lengths in equal-width bins over all cells, or over a
    random sample of about ``sample_rows`` cells when given (for a quick chart)."""
    return stats.histogram(_lengths(_maybe_sampled(cells, sample_rows, seed)), "len", bins)


def length_density(cells: DataFrame, points: int = 200, sample_rows: int = None, seed: int = 42) -> DataFrame:
    """Gaussian kernel density of formula length, ``x, density``; over a random sample of
    about ``sample_rows`` cells when given."""
    return stats.density(_lengths(_maybe_sampled(cells, sample_rows, seed)), "len", points)


def function_usage(cells: DataFrame, names=FUNC_TOKENS) -> DataFrame:
    """``func, occurrences``: calls of each function summed over all formulas, zeros
    kept, most used first. One regex pass lists each formula's calls; one global
    aggregate, combined in each task first, counts them by upper-cased name."""
    called = cells.select(F.explode(fx.called_names(names)).alias("call"))
    sums = called.agg(*[F.count_if(F.upper("call") == n).alias(n) for n in names])
    return (sums.unpivot([], list(names), "func", "occurrences")
            .select("func", F.col("occurrences").cast("bigint"))
            .orderBy(F.desc("occurrences"), "func"))


def volatile_prevalence(cells: DataFrame, names=VOLATILE) -> DataFrame:
    """``func, n_cells, fraction``: cells calling each volatile function, and their share
    of all rows. The whole-word test runs first; only the few cells passing it are
    searched for each function's call."""
    flagged = cells.select(fx.is_volatile().alias("w"), "FormulaA1")
    counts = flagged.agg(F.count("*").alias("_rows"),
                         *[F.count_if(F.col("w") & fx.is_called(n)).alias(n) for n in names])
    return (counts.unpivot(["_rows"], list(names), "func", "n_cells")
            .select("func", F.col("n_cells").cast("bigint"),
                    F.try_divide(F.col("n_cells"), F.col("_rows")).cast("double").alias("fraction")))


def _ops(cells: DataFrame) -> DataFrame:
    return _formulas(cells).select(fx.operator_count().alias("ops"))


def op_count_stats(cells: DataFrame, percentiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Summary statistics of the arithmetic operator count per formula."""
    return stats.describe_counts(_ops(cells), "ops", percentiles)


def op_count_histogram(cells: DataFrame, top: int = 19, sample_rows: int = None, seed: int = 42) -> DataFrame:
    """Operator counts on the edges 0, 1, ..., top: bin i covers [i-1, i), the last
    [top-1, top] closed; larger counts are left out. Over a random sample of about
    ``sample_rows`` cells when given."""
    return stats.histogram(_ops(_maybe_sampled(cells, sample_rows, seed)), "ops", top, lo=0.0, hi=float(top))


def error_rate_by_length(cells: DataFrame, width: int = 20) -> DataFrame:
    """``len_bucket, total, errors, err_rate`` per length bucket of ``width`` characters."""
    length = fx.formula_length()
    return (_formulas(cells)
            .groupBy(fx.length_bucket(length, width).alias("len_bucket"))
            .agg(F.count("ADDR").alias("total"), F.count("ErrorType").alias("errors"))
            .withColumn("err_rate", F.try_divide(F.col("errors"), F.col("total")).cast("double")))


def top_formulas(cells: DataFrame, k: int = 20) -> DataFrame:
    """``formula, count``: the k most frequent exact formula texts."""
    counts = (cells.where(F.col("FormulaA1").isNotNull()).groupBy(F.col("FormulaA1").alias("formula"))
              .agg(F.count("*").alias("count")))
    return stats.top_k(counts, k, F.desc("count"), "formula")


def formula_sample(cells: DataFrame, n: int = SAMPLE_ROWS, seed: int = 42) -> DataFrame:
    """About ``n`` rows: each row kept independently with probability min(1, n / rows).

    The choice hashes the seed with the row's place in its file, so it does not depend on
    how a scan is split. Rows that do not come straight from files are told apart by their
    values alone, and equal ones are kept or left together."""
    rows = cells.count()
    if rows <= n:
        return cells
    place = ["_metadata.file_name", "_metadata.row_index"]
    try:
        cells.select(*place)
    except AnalysisException:
        place = cells.columns
    return cells.where(F.pmod(F.xxhash64(F.lit(seed), *place), F.lit(1 << 40)) < n / rows * (1 << 40))


def formula_features(cells: DataFrame, width: int = 20) -> DataFrame:
    """One row per cell with its derived formula features."""
    length = fx.formula_length()
    return cells.select(
        "WB", "WS", "ADDR", "FormulaA1", "FormulaR1C1", "ErrorType",
        length.alias("len"), fx.operator_count().alias("ops"),
        fx.has_dollar().alias("has_abs"), fx.has_bracket_ref().alias("has_ext_ref"),
        fx.is_volatile().alias("is_volatile"), fx.address_is_absolute().alias("has_abs_ref"),
        fx.length_bucket(length, width).alias("len_bucket"), fx.function_names().alias("functions"))


def stored_feature_check(cells: DataFrame) -> DataFrame:
    """Stored ``lenA1`` and ``op_count`` against the values derived from the formula:
    rows missing a value, rows disagreeing, and values set on a NULL formula. A table
    without one of the stored columns has no row for it (the analyses derive both)."""
    t = F.col("FormulaA1")
    checks = []
    for stored, derived in (("lenA1", fx.formula_length()), ("op_count", fx.operator_count())):
        if stored not in cells.columns:
            continue
        s = F.col(stored)
        checks.append(F.struct(
            F.lit(stored).alias("column_name"), F.count("*").alias("n_rows"),
            F.count_if(s.isNull() & t.isNotNull()).alias("n_missing"),
            F.count_if(s.isNotNull() & t.isNotNull() & (s != derived)).alias("n_mismatch"),
            F.count_if(s.isNotNull() & t.isNull()).alias("n_orphan")))
    if not checks:
        return cells.sparkSession.createDataFrame(
            [], "column_name string, n_rows bigint, n_missing bigint, n_mismatch bigint, n_orphan bigint")
    return cells.agg(F.array(*checks).alias("a")).select(F.inline("a"))


# Reference SQL (DuckDB, over views named after the tables) stating what each analysis
# returns. Patterns are written in RE2.

_WS = SQL_WHITE_SPACE

_CELL_COLUMNS_SQL = ("WB", "WS", "ADDR", "FormulaA1", "FormulaR1C1", "ErrorType", "lenA1", "op_count")
_LEN_SQL = "length(FormulaA1)"
_OPS_SQL = "(length(FormulaA1) - length(regexp_replace(FormulaA1, '[-+*/^]', '', 'g')))"


def _calls_sql(name: str) -> str:
    return f"regexp_extract_all(FormulaA1, '(?i)\\b{name}{_WS}*\\(')"


CORPUS_SHAPE_SQL = """
SELECT count(*)::BIGINT AS n_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'formula_cells')::BIGINT AS n_cols
FROM formula_cells
"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT AS n_null FROM formula_cells"
    for c in _CELL_COLUMNS_SQL) + " ORDER BY n_null DESC, column_name"

CORPUS_CARDINALITY_SQL = """
SELECT count(DISTINCT WB)::BIGINT AS n_wb,
       (SELECT count(*) FROM (SELECT DISTINCT WB, WS FROM formula_cells))::BIGINT AS n_ws,
       count(*)::BIGINT AS n_cell
FROM formula_cells
"""

CLEAN_FORMULA_TABLE_SQL = """
SELECT DISTINCT WB, WS, ADDR, FormulaA1, FormulaR1C1, ErrorType, length(FormulaA1)::INT AS lenA1,
       length(regexp_replace(FormulaA1, '[^-+*/^]', '', 'g'))::INT AS op_count
FROM formula_cells
"""

ERROR_DISTRIBUTION_SQL = """
SELECT ErrorType, count(*)::BIGINT AS count FROM formula_cells WHERE ErrorType IS NOT NULL
GROUP BY ErrorType ORDER BY count DESC, ErrorType
"""

LENGTH_QUANTILES_SQL = f"""
SELECT quantile_cont({_LEN_SQL}, 0.5)::DOUBLE AS p50, quantile_cont({_LEN_SQL}, 0.9)::DOUBLE AS p90,
       quantile_cont({_LEN_SQL}, 0.99)::DOUBLE AS p99
FROM formula_cells
"""

_LENGTHS_SQL = f"SELECT {_LEN_SQL}::DOUBLE AS v FROM formula_cells WHERE FormulaA1 IS NOT NULL"
_OPS_VALUES_SQL = f"SELECT {_OPS_SQL}::DOUBLE AS v FROM formula_cells WHERE FormulaA1 IS NOT NULL"

LENGTH_HISTOGRAM_SQL = stats.histogram_sql(_LENGTHS_SQL, 80)

LENGTH_DENSITY_SQL = stats.density_sql(_LENGTHS_SQL, 200)

FUNCTION_USAGE_SQL = "SELECT func, occurrences FROM (" + " UNION ALL ".join(
    f"SELECT '{f}' AS func, coalesce(sum(len({_calls_sql(f)})), 0)::BIGINT AS occurrences FROM formula_cells"
    for f in FUNC_TOKENS) + ") ORDER BY occurrences DESC, func"

VOLATILE_PREVALENCE_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS func, count(*) FILTER (WHERE regexp_matches(FormulaA1, '(?i)\\b{f}{_WS}*\\('))::BIGINT AS n_cells, "
    f"(count(*) FILTER (WHERE regexp_matches(FormulaA1, '(?i)\\b{f}{_WS}*\\(')))::DOUBLE / count(*) AS fraction "
    f"FROM formula_cells" for f in VOLATILE)

OP_COUNT_STATS_SQL = stats.describe_sql(_OPS_VALUES_SQL, (0.5, 0.9, 0.99))

OP_COUNT_HISTOGRAM_SQL = stats.histogram_sql(_OPS_VALUES_SQL, 19, 0.0, 19.0)

ERROR_RATE_BY_LENGTH_SQL = f"""
SELECT (floor({_LEN_SQL} / 20) * 20)::INTEGER AS len_bucket, count(ADDR)::BIGINT AS total,
       count(ErrorType)::BIGINT AS errors, (count(ErrorType)::DOUBLE / nullif(count(ADDR), 0))::DOUBLE AS err_rate
FROM formula_cells WHERE FormulaA1 IS NOT NULL GROUP BY 1
"""

TOP_FORMULAS_SQL = """
SELECT FormulaA1 AS formula, count(*)::BIGINT AS count FROM formula_cells WHERE FormulaA1 IS NOT NULL
GROUP BY FormulaA1 ORDER BY count DESC, formula LIMIT 20
"""

FORMULA_FEATURES_SQL = f"""
SELECT WB, WS, ADDR, FormulaA1, FormulaR1C1, ErrorType,
       {_LEN_SQL}::INTEGER AS len, {_OPS_SQL}::INTEGER AS ops,
       contains(FormulaA1, '$') AS has_abs,
       regexp_matches(FormulaA1, '(?s)\\[.+\\]') AS has_ext_ref,
       coalesce(regexp_matches(FormulaA1, '(?i)\\b(NOW|TODAY|RAND|RANDBETWEEN)\\b'), false) AS is_volatile,
       coalesce(contains(ADDR, '$'), false) AS has_abs_ref,
       (floor({_LEN_SQL} / 20) * 20)::INTEGER AS len_bucket,
       coalesce(list_sort(list_distinct(regexp_extract_all(FormulaA1, '([A-Z_]+)\\(', 1))), []::VARCHAR[]) AS functions
FROM formula_cells
"""

STORED_FEATURE_CHECK_SQL = f"""
SELECT 'lenA1' AS column_name, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE lenA1 IS NULL AND FormulaA1 IS NOT NULL)::BIGINT AS n_missing,
       count(*) FILTER (WHERE lenA1 IS NOT NULL AND FormulaA1 IS NOT NULL AND lenA1 <> {_LEN_SQL})::BIGINT AS n_mismatch,
       count(*) FILTER (WHERE lenA1 IS NOT NULL AND FormulaA1 IS NULL)::BIGINT AS n_orphan
FROM formula_cells
UNION ALL
SELECT 'op_count', count(*)::BIGINT,
       count(*) FILTER (WHERE op_count IS NULL AND FormulaA1 IS NOT NULL)::BIGINT,
       count(*) FILTER (WHERE op_count IS NOT NULL AND FormulaA1 IS NOT NULL AND op_count <> {_OPS_SQL})::BIGINT,
       count(*) FILTER (WHERE op_count IS NOT NULL AND FormulaA1 IS NULL)::BIGINT
FROM formula_cells
"""
