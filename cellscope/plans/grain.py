"""Pre-aggregated grains of the cell table, and their roll-up to labelled groups.

Process and segment measures are sums and distinct counts over cells. Summing the cells
of each (workbook, R1C1 formula) first turns millions of cells of a hot workbook into
one row per distinct formula before any label join; the label join then runs on that
grain, and a second aggregate per (labels, formula) gives both the sums and the exact
distinct formula count of every labelled group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions import features as fx
from cellscope.operators import labels as lb

# Counters of the formula grain; each is a count over the cells of one group.
COUNTERS = {
    "rows": lambda: F.count("*"),
    "addr": lambda: F.count("ADDR"),
    "errors": lambda: F.count("ErrorType"),
    "a1": lambda: F.count("FormulaA1"),
    "r1c1": lambda: F.count("FormulaR1C1"),
    "dollar": lambda: F.count_if(fx.has_dollar()),
    "volatile": lambda: F.count_if(fx.is_volatile()),
    "abs_addr": lambda: F.count_if(fx.address_is_absolute()),
    "abs_formula": lambda: F.count_if(fx.formula_is_absolute()),
}


def formula_grain(cells: DataFrame, counters, keys=("WB", "FormulaR1C1")) -> DataFrame:
    """One row per non-NULL workbook and distinct value of the other ``keys`` (NULL kept
    as a group), with the named counters."""
    return (cells.where(F.col("WB").isNotNull()).groupBy(*keys)
            .agg(*[COUNTERS[c]().alias(c) for c in counters]))


def formula_name_grain(cells: DataFrame, counters) -> DataFrame:
    """One row per non-NULL workbook, R1C1 formula and set of discovered function names
    (``names``), with the named counters.

    Analyses that need both the (workbook, R1C1 formula) grain and the function-name sets
    build both from this one scan of the cells (``split_formula_name_grain``). The names
    come from the A1 text, which shares its calls with the R1C1 text, so an R1C1 formula
    nearly always keeps one name set and this grain stays about as small as the formula
    grain."""
    return formula_grain(cells, counters, keys=("WB", "FormulaR1C1", fx.function_names().alias("names")))


def split_formula_name_grain(grain: DataFrame, counters):
    """``(formulas, sets)`` from a ``formula_name_grain`` that counts ``rows``: the
    (workbook, R1C1 formula) grain with the counters summed, and ``WB, names, c``, the
    cells of each workbook naming exactly each non-empty set of names."""
    formulas = grain.groupBy("WB", "FormulaR1C1").agg(*[F.sum(c).alias(c) for c in counters])
    sets = (grain.where(F.size("names") > 0).groupBy("WB", "names")
            .agg(F.sum("rows").alias("c")))
    return formulas, sets


def workbook_grain(cells: DataFrame, **aggs) -> DataFrame:
    """One row per non-NULL workbook with the given aggregate columns."""
    return cells.where(F.col("WB").isNotNull()).groupBy("WB").agg(*[e.alias(n) for n, e in aggs.items()])


def rollup(grain: DataFrame, label_rows: DataFrame, keys, sums, distinct: str = None) -> DataFrame:
    """Sum ``sums`` of a workbook grain per label group ``keys``; with ``distinct``, also
    count the distinct non-NULL values of that grain column per group as ``unique``.

    A workbook with k label rows contributes k times to the sums, as in a row-level
    join; repeats do not change distinct counts."""
    keys = list(keys)
    joined = lb.attach(grain, label_rows)
    if distinct is None:
        return joined.groupBy(*keys).agg(*[F.sum(s).cast("bigint").alias(s) for s in sums])
    per_value = joined.groupBy(*keys, distinct).agg(*[F.sum(s).alias(s) for s in sums])
    return per_value.groupBy(*keys).agg(*[F.sum(s).cast("bigint").alias(s) for s in sums],
                                        F.count(distinct).alias("unique"))


def rollup_texts(cells: DataFrame, label_rows: DataFrame, keys, counter: str, text: str) -> DataFrame:
    """``rollup`` of the (workbook, ``text``) grain with one counter, for a text that is
    nearly unique per cell (A1 formulas, whose references change from cell to cell), where
    that grain is about as large as the cells: the labels are attached to the cells first,
    which are then aggregated once per (labels, text)."""
    keys = list(keys)
    joined = lb.attach(cells.where(F.col("WB").isNotNull()), label_rows)
    per_value = joined.groupBy(*keys, text).agg(COUNTERS[counter]().alias(counter))
    return per_value.groupBy(*keys).agg(F.sum(counter).cast("bigint").alias(counter), F.count(text).alias("unique"))


def ratio(num, den):
    return F.try_divide(num, den).cast("double")


def one_minus_ratio(num, den):
    return (F.lit(1.0) - F.try_divide(num, den)).cast("double")
