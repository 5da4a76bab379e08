"""Error blocks and broken patterns against plain Python on small made-up sheets, and on the
stored tables against their reference SQL."""

import itertools
import random

import duckdb
import pytest

from cellscope import jobs
from cellscope.plans import layout
from conftest import assert_matches_sql, assert_same_rows, data_dir
from sheet_maker import CELLS, NO_CELLS, cell, letters, written


def dense_sheets(seed, rows=40, columns=6, error=0.5):
    """Made-up sheets around the columns Z and AA, where names grow longer; some rows repeat or
    contradict others, and some name no cell."""
    rng = random.Random(seed)
    out = []
    for wb, ws, row, column in itertools.product(["w1", "W1"], ["Data", "data "], range(1, rows), range(25, 25 + columns)):
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
            out.append(cell(wb, ws, written(column, row, rng), None, rng.choices(["=RC[-1]", "=R[-1]C", "", None], [8, 1, 1, 1])[0],
                            rng.choice(["#N/A", ""]) if rng.random() < error else None))
    out += [cell(wb, "Data", address, None, "=RC[-1]", "#N/A") for wb in ("w1", None) for address in NO_CELLS]
    out += [cell("w1", None, "Z5", None, "x", "#N/A"), cell(None, "Data", "Z5", None, "x", "#N/A")]
    return out


def places(rows):
    """Rows by cell: {(wb, ws, column, row): rows}."""
    number = {letters(i): i for i in range(1, 60)}
    out = {}
    for r in rows:
        name = (r[2] or "").replace("$", "").upper()
        if r[0] is None or r[1] is None or r[2] in NO_CELLS:
            continue
        column = name.rstrip("0123456789")
        out.setdefault((r[0], r[1], number[column], int(name[len(column):])), []).append(r)
    return out


def plain_regions(rows):
    left = {at for at, found in places(rows).items() if any(r[5] is not None for r in found)}
    out = []
    while left:
        open_, region = [left.pop()], []
        while open_:
            wb, ws, column, row = at = open_.pop()
            region.append(at)
            for near in ((wb, ws, column + 1, row), (wb, ws, column - 1, row), (wb, ws, column, row + 1), (wb, ws, column, row - 1)):
                if near in left:
                    left.remove(near)
                    open_.append(near)
        row, column = min((row, column) for _, _, column, row in region)
        out.append((*region[0][:2], f"{letters(column)}{row}", len(region)))
    return out


def plain_inconsistencies(rows):
    formula = {at: found.pop() for at, own in places(rows).items() if len(found := {r[4] for r in own} - {None}) == 1}
    out = []
    for (wb, ws, column, row), own in formula.items():
        for direction, across, down in (("column", 0, 1), ("row", 1, 0)):
            before, after = (formula.get((wb, ws, column + s * across, row + s * down)) for s in (-1, 1))
            if before is not None and before == after != own:
                out.append((wb, ws, f"{letters(column)}{row}", direction, own, before))
    return out


@pytest.mark.parametrize("error", [0.3, 0.6, 1.0])
def test_error_regions(spark, error):
    rows = dense_sheets(int(10 * error), error=error)
    got = layout.error_regions(spark.createDataFrame(rows, CELLS))
    assert got.columns == ["WB", "WS", "first_cell", "n_cells"]
    assert_same_rows([tuple(r) for r in got.collect()], plain_regions(rows))


def test_formula_inconsistencies(spark):
    rows = dense_sheets(7)
    got = layout.formula_inconsistencies(spark.createDataFrame(rows, CELLS))
    want = plain_inconsistencies(rows)
    assert {r[3] for r in want} == {"column", "row"}
    assert_same_rows([tuple(r) for r in got.collect()], want)
    again = layout.formula_inconsistencies(spark.createDataFrame(rows * 2, CELLS))
    assert_same_rows([tuple(r) for r in again.collect()], want)


def test_rows_of_a_cell_are_gathered_in_one_shuffle(spark):
    formulas = layout.single_formulas(spark.createDataFrame(dense_sheets(7), CELLS))
    assert formulas._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_patterns_go_on_from_band_to_band(spark):
    """Made-up cells around the rows where one task's part of a sheet ends, and on the last row."""
    edges = [layout.BAND_ROWS * i + step for i in (1, 2, 5) for step in (-1, 0)] + [1_048_575]
    rows = [cell("w", f"s{edge}", f"{name}{edge + step}", r1c1="=other" if name == "B" and step == 0 else "=RC[-1]")
            for edge in edges for step in (-1, 0, 1) for name in "ABC"]
    want = plain_inconsistencies(rows)
    assert len(want) == 2 * len(edges)
    assert_same_rows([tuple(r) for r in layout.formula_inconsistencies(spark.createDataFrame(rows, CELLS)).collect()], want)


def test_patterns_in_both_directions_take_one_shuffle(spark):
    found = layout.formula_inconsistencies(spark.createDataFrame(dense_sheets(7), CELLS))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_one_chain_across_a_sheet_is_one_region(spark):
    """Made-up errors wind through 60 columns, up one and down the next."""
    snake = [(column, row) for column in range(1, 121, 2) for row in range(1, 30)]
    snake += [(column, 1 if column % 4 else 29) for column in range(2, 120, 2)]
    rows = [cell("w", "s", f"{letters(column)}{row}", error="#REF!") for column, row in snake]
    assert [tuple(r) for r in layout.error_regions(spark.createDataFrame(rows, CELLS)).collect()] == [("w", "s", "A1", len(snake))]


def test_sql_agrees_on_made_up_sheets(spark):
    con = duckdb.connect()
    rows = dense_sheets(3, rows=12, error=0.5)
    con.execute("CREATE TABLE formula_cells (WB TEXT, WS TEXT, ADDR TEXT, FormulaA1 TEXT, FormulaR1C1 TEXT, ErrorType TEXT, lenA1 INT, op_count INT)")
    con.executemany("INSERT INTO formula_cells VALUES (?, ?, ?, ?, ?, ?, ?, ?)", rows)
    assert_same_rows(con.execute(layout.ERROR_REGIONS_SQL).fetchall(), plain_regions(rows))
    assert_same_rows(con.execute(layout.FORMULA_INCONSISTENCIES_SQL).fetchall(), plain_inconsistencies(rows))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.error_regions, layout.ERROR_REGIONS_SQL),
                                     (jobs.formula_inconsistencies, layout.FORMULA_INCONSISTENCIES_SQL)], ids=["regions", "inconsistencies"])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, data_dir(folder)), data_dir(folder), sql)


def test_no_cells(spark):
    nothing = spark.createDataFrame([cell("w", "s", None)], CELLS)
    assert layout.error_regions(nothing).count() == layout.formula_inconsistencies(nothing).count() == 0
