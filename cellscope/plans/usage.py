"""Function discovery over mapped workbooks: the most used function names, how often they share a
formula, and which of them worksheets use together."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions import features as fx
from cellscope.operators import labels as lb
from cellscope.operators import stats
from cellscope.session import checkpoint_dir


def workbook_name_sets(cells: DataFrame) -> DataFrame:
    """``WB, names, c``: the cells of each workbook naming exactly each non-empty set of
    discovered names."""
    return (cells.where(F.col("WB").isNotNull()).select("WB", fx.function_names().alias("names"))
            .where(F.size("names") > 0).groupBy("WB", "names").agg(F.count("*").alias("c")))


def name_sets_from(sets: DataFrame, meta: DataFrame) -> DataFrame:
    """``names, w`` from a ``workbook_name_sets`` grain and the mapping."""
    joined = lb.attach(sets, lb.multiplicity(meta))
    return joined.groupBy("names").agg(F.sum(F.col("c") * F.col("k")).alias("w"))


def name_sets(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """``names, w``: each distinct set of discovered names with its weight, the number of
    mapped cells naming exactly that set (a workbook listed k times in the mapping counts
    k times). Cells are grouped by workbook and set before the join, so even the hot
    workbook reaches it as a few rows, and then by set alone."""
    return name_sets_from(workbook_name_sets(cells), meta)


def top_functions_from(sets: DataFrame, k: int = 15) -> DataFrame:
    """The k names in most formulas, from a name-set grain."""
    counts = (sets.select(F.explode("names").alias("func"), "w").groupBy("func")
              .agg(F.sum("w").cast("bigint").alias("n_formulas")))
    return stats.top_k(counts, k, F.desc("n_formulas"), "func")


def top_functions(cells: DataFrame, meta: DataFrame, k: int = 15) -> DataFrame:
    """``func, n_formulas``: the k names found in most formulas of mapped workbooks, each
    counted once per formula."""
    return top_functions_from(name_sets(cells, meta), k)


def cooccurrence_from(sets: DataFrame, top) -> DataFrame:
    """The full grid of ordered pairs of ``top`` names with the weight of the formulas
    naming both; the diagonal is 0.

    Each set keeps only its top names (at most len(top)), so a formula yields a bounded
    number of pairs however long it is; the pairs of a set come from exploding it twice."""
    spark = sets.sparkSession
    top = list(top)
    if not top:
        return spark.createDataFrame([], "func_a string, func_b string, n bigint")
    vocab = F.array(*[F.lit(n) for n in top])
    kept = (sets.select(F.array_intersect("names", vocab).alias("names"), "w")
            .where(F.size("names") >= 2).groupBy("names").agg(F.sum("w").alias("w")))
    pairs = (kept.select("names", "w", F.explode("names").alias("a"))
             .select("a", "w", F.explode("names").alias("b")).where(F.col("a") != F.col("b"))
             .groupBy("a", "b").agg(F.sum("w").alias("n")))
    frame = spark.createDataFrame([(a, b) for a in top for b in top], "func_a string, func_b string")
    return (frame.join(F.broadcast(pairs), (frame.func_a == pairs.a) & (frame.func_b == pairs.b), "left")
            .select("func_a", "func_b", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def formula_function_cooccurrence(cells: DataFrame, meta: DataFrame, k: int = 15, top=None) -> DataFrame:
    """``func_a, func_b, n``: formulas naming both of two top names, for every ordered
    pair of the k top names; the diagonal is 0 and n(a, b) = n(b, a).

    The name-set grain is checkpointed, so the cells are searched for names once for both
    the top list and the pairs."""
    checkpoint_dir(cells.sparkSession)
    sets = name_sets(cells, meta).checkpoint()
    top = [r["func"] for r in top_functions_from(sets, k).collect()] if top is None else list(top)
    return cooccurrence_from(sets, top)


def function_sets(cells: DataFrame, percent: int = 5, least: int = 3) -> DataFrame:
    """``functions, n_functions, n_worksheets``: every set of ``least`` or more discovered names that at least
    ``percent`` of all worksheets hold, in one formula or spread over several.

    Names too rare for any such set are dropped before the names of a sheet are put together, which
    leaves at most a few hundred per sheet; Spark's frequent-pattern tree then counts the sets."""
    checkpoint_dir(cells.sparkSession)
    sheets = cells.where(F.col("WB").isNotNull() & F.col("WS").isNotNull())
    needed = -(-sheets.select("WB", "WS").distinct().count() * percent // 100)
    names = sheets.select("WB", "WS", F.explode(fx.function_names()).alias("name")).distinct().checkpoint()
    frequent = names.groupBy("name").agg(F.count("*").alias("n")).where(F.col("n") >= max(needed, 1)).select("name")
    baskets = names.join(frequent, "name").groupBy("WB", "WS").agg(F.collect_set("name").alias("items")).select("items").checkpoint()
    number = baskets.count()
    empty = cells.sparkSession.createDataFrame([], "items array<string>, freq long")
    # Half a sheet less than needed, so that rounding the share cannot drop a set that just has enough.
    found = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / number).fit(baskets).freqItemsets if number else empty
    return (found.where((F.size("items") >= least) & (F.col("freq") >= needed))
            .select(F.array_join(F.array_sort("items"), ",").alias("functions"), F.size("items").alias("n_functions"),
                    F.col("freq").alias("n_worksheets")))


# Reference SQL (DuckDB, over views named after the tables).

_NAMES_SQL = """
SELECT list_distinct(regexp_extract_all(c.FormulaA1, '([A-Z_]+)\\(', 1)) AS names
FROM formula_cells c JOIN workbook_meta m ON c.WB = m.WB
"""

TOP_FUNCTIONS_SQL = f"""
SELECT func, count(*)::BIGINT AS n_formulas FROM (SELECT unnest(names) AS func FROM ({_NAMES_SQL}))
GROUP BY func ORDER BY n_formulas DESC, func LIMIT 15
"""

FORMULA_FUNCTION_COOCCURRENCE_SQL = f"""
WITH top AS (SELECT func FROM ({TOP_FUNCTIONS_SQL})),
rows AS (SELECT row_number() OVER () AS id, names FROM ({_NAMES_SQL})),
hits AS (SELECT DISTINCT id, func FROM (SELECT id, unnest(names) AS func FROM rows) WHERE func IN (SELECT func FROM top)),
pairs AS (SELECT a.func AS func_a, b.func AS func_b, count(*) AS n FROM hits a JOIN hits b
          ON a.id = b.id AND a.func <> b.func GROUP BY 1, 2)
SELECT ta.func AS func_a, tb.func AS func_b, coalesce(pairs.n, 0)::BIGINT AS n
FROM top ta CROSS JOIN top tb LEFT JOIN pairs ON pairs.func_a = ta.func AND pairs.func_b = tb.func
"""

# Sets grow by one name in each step, as every part of a frequent set is frequent too.
FUNCTION_SETS_SQL = """
WITH RECURSIVE sheets AS (SELECT DISTINCT WB, WS FROM formula_cells WHERE WB IS NOT NULL AND WS IS NOT NULL),
needed AS (SELECT ceil(count(*) * 5 / 100) AS n FROM sheets),
names AS (SELECT DISTINCT WB, WS, unnest(regexp_extract_all(FormulaA1, '([A-Z_]+)\\(', 1)) AS name
          FROM formula_cells WHERE WB IS NOT NULL AND WS IS NOT NULL),
common AS (SELECT name, list((WB, WS)) AS held FROM names GROUP BY name HAVING count(*) >= (SELECT n FROM needed)),
sets AS (SELECT [name] AS items, held FROM common
         UNION ALL SELECT list_append(s.items, c.name), list_intersect(s.held, c.held) FROM sets s JOIN common c ON c.name > s.items[-1]
         WHERE len(list_intersect(s.held, c.held)) >= (SELECT n FROM needed))
SELECT array_to_string(items, ',') AS functions, len(items)::INT AS n_functions, len(held)::BIGINT AS n_worksheets FROM sets WHERE len(items) >= 3
"""
