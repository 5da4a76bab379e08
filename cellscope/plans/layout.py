"""Analyses of where cells lie on their sheet: blocks of errors and breaks in a pattern.

A cell is a workbook, sheet and position (``functions.addresses``); rows that name none are left
out, and repeated rows of a cell count as one."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.addresses import LAST_COLUMN, POSITIONED_SQL, cell_name, positioned
from cellscope.operators.graph import components
from cellscope.session import checkpoint_dir

SHEET = ["WB", "WS"]
# Rows of a sheet that are compared in one task.
BAND_ROWS = 64


def error_cells(cells: DataFrame) -> DataFrame:
    """``WB, WS, col, row`` of every cell that shows an error in any of its rows."""
    return positioned(cells.where(F.col("ErrorType").isNotNull())).distinct()


def _place(col, row) -> Column:
    """Position as one number that counts along the rows of a sheet."""
    return (F.col(row).cast("long") - 1) * LAST_COLUMN + F.col(col) - 1


def error_regions(cells: DataFrame) -> DataFrame:
    """``WB, WS, first_cell, n_cells``: the blocks of error cells that touch in a row or column,
    each with its topmost, then leftmost cell.

    The errors of a column are first merged into runs without gaps. Two runs of neighbouring columns
    touch exactly where the one that starts lower starts, so only the cells beside a run's first cell
    are looked up. Touching runs are then joined to regions, however long their chain is."""
    checkpoint_dir(cells.sparkSession)
    column = Window.partitionBy(*SHEET, "col")
    run = Window.partitionBy(*SHEET, "col", "_run")
    placed = (error_cells(cells).withColumn("_run", F.col("row") - F.row_number().over(column.orderBy("row")))
              .select(*SHEET, "col", "row", F.min("row").over(run).alias("top")).checkpoint())
    beside = placed.where("row = top").select(*SHEET, F.explode(F.array(F.col("col") - 1, F.col("col") + 1)).alias("col"), "row",
                                              _place("col", "top").alias("a"))
    links = beside.join(placed, [*SHEET, "col", "row"]).select(*SHEET, "a", _place("col", "top").alias("b"))
    regions = components(links, SHEET)
    runs = placed.groupBy(*SHEET, _place("col", "top").alias("node")).agg(F.count("*").alias("n"))
    first = F.coalesce("component", "node")
    return (runs.join(regions, [*SHEET, "node"], "left").groupBy(*SHEET, first.alias("first")).agg(F.sum("n").alias("n_cells"))
            .select(*SHEET, cell_name(F.col("first") % LAST_COLUMN + 1, F.floor(F.col("first") / LAST_COLUMN) + 1).alias("first_cell"),
                    "n_cells"))


def single_formulas(cells: DataFrame) -> DataFrame:
    """``band, WB, WS, col, row, FormulaR1C1`` of every cell whose rows hold one distinct formula: its least
    and greatest are the same, which one pass over the rows of a cell tells.

    A band is ``BAND_ROWS`` rows of a sheet and meets in one task, with the row above and the row below it. Those two
    so come twice, once in their own band, ``row div BAND_ROWS``, and once beside it."""
    formula = F.col("FormulaR1C1")
    bands = F.sequence(F.floor((F.col("row") - 1) / BAND_ROWS), F.floor((F.col("row") + 1) / BAND_ROWS))
    placed = positioned(cells.where(formula.isNotNull()), formula).select(F.explode(bands).alias("band"), "*")
    # Sorting compares the hash first, and seldom needs the long names after it.
    return (placed.withColumn("_band", F.xxhash64(*SHEET, "band")).repartition("_band").groupBy("_band", "band", *SHEET, "col", "row")
            .agg(F.min(formula).alias("FormulaR1C1"), F.max(formula).alias("_last")).where("FormulaR1C1 = _last").drop("_last"))


def formula_inconsistencies(cells: DataFrame) -> DataFrame:
    """``WB, WS, ADDR, direction, FormulaR1C1, expected``: cells between two neighbours that share one
    relative formula, ``expected``, while their own differs. ``direction`` is ``column`` for the
    neighbours above and below and ``row`` for those left and right; a cell can break both patterns.

    The cells are shuffled once, to bands of a few rows that hold all neighbours of their cells. A band is then
    passed over down its columns and along its rows. No sheet or column is gathered as a whole."""
    def compared(rows: DataFrame, line: str, along: str, name: str) -> DataFrame:
        """With the formula of both direct neighbours as ``name``, NULL unless they share one that the cell lacks."""
        order = Window.partitionBy("_band", "band", *SHEET, line).orderBy(along)
        near = rows.select("*", F.lag(along).over(order).alias("_from"), F.lead(along).over(order).alias("_to"),
                           F.lag("FormulaR1C1").over(order).alias("_before"), F.lead("FormulaR1C1").over(order).alias("_after"))
        breaks = ((F.col("_from") == F.col(along) - 1) & (F.col("_to") == F.col(along) + 1)
                  & (F.col("_before") == F.col("_after")) & (F.col("_before") != F.col("FormulaR1C1")))
        return near.withColumn(name, F.when(breaks, F.col("_before"))).drop("_from", "_to", "_before", "_after")

    own = compared(single_formulas(cells), "col", "row", "above").where(F.floor(F.col("row") / BAND_ROWS) == F.col("band"))
    found = compared(own, "row", "col", "left").where(F.coalesce("above", "left").isNotNull())
    return (found.select(*SHEET, cell_name(F.col("col"), F.col("row")).alias("ADDR"), "FormulaR1C1",
                         F.stack(F.lit(2), F.lit("column"), "above", F.lit("row"), "left").alias("direction", "expected"))
            .where("expected is not null").select(*SHEET, "ADDR", "direction", "FormulaR1C1", "expected"))


# Reference SQL (DuckDB, over views named after the tables).

_NAME = "upper(replace(ADDR, '$', ''))"

ERROR_REGIONS_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT WB, WS, col, row, {_NAME} AS name, row * {LAST_COLUMN}::BIGINT + col AS place
                     FROM ({POSITIONED_SQL}) WHERE ErrorType IS NOT NULL),
near AS (SELECT a.WB, a.WS, a.place AS one, b.place AS two FROM e a JOIN e b ON a.WB = b.WB AND a.WS = b.WS
         AND (a.col = b.col AND abs(a.row - b.row) = 1 OR a.row = b.row AND abs(a.col - b.col) = 1)),
reached AS (SELECT WB, WS, place AS start, place AS here FROM e
            UNION SELECT r.WB, r.WS, r.start, n.two FROM reached r JOIN near n ON r.WB = n.WB AND r.WS = n.WS AND r.here = n.one),
region AS (SELECT WB, WS, start, min(here) AS first FROM reached GROUP BY WB, WS, start)
SELECT r.WB, r.WS, any_value(e.name) AS first_cell, count(*)::BIGINT AS n_cells
FROM region r JOIN e ON r.WB = e.WB AND r.WS = e.WS AND r.first = e.place GROUP BY r.WB, r.WS, r.first
"""

_NEAR_SQL = "{{'at': {}, 'f': FormulaR1C1}}"

FORMULA_INCONSISTENCIES_SQL = f"""
WITH f AS (SELECT WB, WS, col, row, any_value({_NAME}) AS ADDR, any_value(FormulaR1C1) AS FormulaR1C1 FROM ({POSITIONED_SQL})
           WHERE FormulaR1C1 IS NOT NULL GROUP BY WB, WS, col, row HAVING count(DISTINCT FormulaR1C1) = 1)
SELECT WB, WS, ADDR, direction, FormulaR1C1, before.f AS expected FROM (
    SELECT *, 'column' AS direction, row AS here, lag({_NEAR_SQL.format("row")}) OVER w AS before, lead({_NEAR_SQL.format("row")}) OVER w AS after
    FROM f WINDOW w AS (PARTITION BY WB, WS, col ORDER BY row)
    UNION ALL
    SELECT *, 'row', col, lag({_NEAR_SQL.format("col")}) OVER w, lead({_NEAR_SQL.format("col")}) OVER w
    FROM f WINDOW w AS (PARTITION BY WB, WS, row ORDER BY col))
WHERE before.at = here - 1 AND after.at = here + 1 AND before.f = after.f AND before.f <> FormulaR1C1
"""
