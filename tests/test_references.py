"""References in formulas and the error cells they lead to, against plain Python on made-up sheets."""

import random

import pytest

from cellscope import jobs
from cellscope.session import job_root
from cellscope.sources import sinks
from conftest import assert_same_rows, data_dir
from formula_reader import areas
from sheet_maker import CELLS, cell, letters
from test_layout import places

#: Made-up formulas and the references they hold.
FORMULAS = {
    "=B2+$b$3*C$4": {(None, 2, 2, 2, 2), (None, 2, 2, 3, 3), (None, 3, 3, 4, 4)},
    "=SUM(D9:B2,A:$C,7:3)": {(None, 2, 4, 2, 9), (None, 1, 3, 1, 1048576), (None, 1, 16384, 3, 7)},
    "=LOG10(A1)+1E5+TAX_A1+A1.5+x1y+XFE1+A01+B2B": {(None, 1, 1, 1, 1)},
    "=Data!A1+'My ''own'' data'!B:B+Q1!Z9": {("Data", 1, 1, 1, 1), ("My 'own' data", 2, 2, 1, 1048576), ("Q1", 26, 26, 9, 9)},
    "='[Budget 4.xlsx]Data'!A1+[1]Data!$A$1:B2+[b.xls]S!C3+D4": {(None, 4, 4, 4, 4)},
    '=IF("see B2 ""or"" C3"=A9,Sales[A1],T[[#All],[B2]])&"D4': {(None, 1, 1, 9, 9)},
    "=A1:INDEX(B:B,3)&Übersicht!C3&ÄA1": {(None, 1, 1, 1, 1), (None, 2, 2, 1, 1048576), ("Übersicht", 3, 3, 3, 3)},
    "='A1'+A1048577+A1048576": {(None, 1, 1, 1048576, 1048576)},
    "": set(),
}


def with_formulas(rows, seed):
    """The made-up cells with formulas that refer to cells near them, in whole lines and on other sheets."""
    rng = random.Random(seed)
    near = lambda: f"{letters(rng.randint(24, 32))}{rng.randint(1, 40)}"
    kinds = [near, near, lambda: f"{near()}:{near()}", lambda: "AA:AB", lambda: "$3:4", lambda: f"'data '!{near()}", lambda: f"Data!{near()}:{near()}",
             lambda: f"[x.xlsx]Data!{near()}", lambda: "Gone!A1", lambda: '"A1"']
    return [(*r[:3], rng.choice([None, "=" + "+".join(rng.choice(kinds)() for _ in range(rng.randint(1, 2)))]), *r[4:]) for r in rows]


def referred(rows):
    """{cell: cells of its workbook that its formulas refer to}."""
    cells, out = places(rows), {}
    for (wb, ws, column, row), own in cells.items():
        found = {(sheet or ws, *area) for r in own if r[3] for sheet, *area in areas(r[3])}
        out[wb, ws, column, row] = {at for at in cells if at[0] == wb and any(
            at[1] == sheet and left <= at[2] <= right and top <= at[3] <= bottom for sheet, left, right, top, bottom in found)}
    return out


def test_every_stored_error_is_listed(spark):
    found = jobs.error_sources(spark, data_dir("odd"))
    regions = jobs.error_regions(spark, data_dir("odd"))
    assert found.select("WB", "WS", "ADDR").distinct().count() == regions.agg({"n_cells": "sum"}).first()[0]
    assert found.where("source_ADDR is not null").count() > 0


def plain_dependents(sources):
    """{origin: number of other nodes that lead to it}, from {node: its sources}."""
    counts = {node: 0 for node, own in sources.items() if not own}
    for node in sources:
        seen, open_ = {node}, [node]
        while open_:
            for source in sources[open_.pop()]:
                if source not in seen:
                    seen.add(source)
                    open_.append(source)
        for source in seen - {node}:
            if source in counts:
                counts[source] += 1
    return counts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_origins_are_the_errors_without_sources(spark, folder):
    origins = jobs.error_origins(spark, data_dir(folder))
    run = sinks.latest_run(spark, job_root(spark, "error_origins"))
    sources = spark.read.parquet(f"{run}/error_sources")
    alone = sources.where("source_ADDR is null").select("WB", "WS", "ADDR")
    assert_same_rows([tuple(r) for r in origins.select("WB", "WS", "ADDR").collect()], [tuple(r) for r in alone.collect()])
    assert 0 < origins.agg({"n_dependent": "max"}).first()[0]
