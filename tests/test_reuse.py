"""Copied workbooks, templates, sets of functions, label spellings and the streamed profile."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from cellscope import jobs
from cellscope.plans import label_variants, usage
from cellscope.streaming import profile_stream
from conftest import assert_same_rows, data_dir
from sheet_maker import CELLS, cell


#: Made-up formulas with their templates.
TEMPLATES = {
    '=IF(RC[-1]>1.5,"a",-2)': "=IF(RC[-1]>?,?,-?)", '=LOG10(R1C4)+1E-5*3e5&"say ""5"" "': "=LOG10(R1C4)+?*?&?",
    "='Q1 2024'!R2C2+Data2!RC+x_1+[3]S!R1C1": "='Q1 2024'!R2C2+Data2!RC+x_1+[3]S!R1C1", "=2^3%\n+é5": "=?^?%\n+é5", "": "",
    '="open 5': '="open ?', "=T[[#All],[Qty 5]]*10": "=T[[#All],[Qty 5]]*?",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_templates_of_stored_formulas(spark, folder):
    cells = spark.read.parquet(f"{data_dir(folder)}/formula_cells.parquet")
    got = jobs.formula_templates(spark, data_dir(folder)).collect()
    assert sum(r["n_cells"] for r in got) == cells.where("FormulaR1C1 is not null").count()
    loose = re.compile(r"(?<![\w.\[\]])\d+(?:\.\d+)?(?![\w.\]])")
    bare = [re.sub(r"\[[^\]]*\]|'[^']*'", "", r["template"]) for r in got]
    assert not [t for t in bare if loose.search(t) or t.count('"') > 1]


def test_function_sets_of_few_sheets(spark):
    """Made up: exactly 5% of 60 sheets hold a set, and one sheet less holds another."""
    rows = [cell(f"w{i}", "s", None, "=A(B(1))" if i < 3 else "=D(1)") for i in range(60)] + [cell(f"w{i}", "s", None, "=C(1)+E (2)+f(3)") for i in range(3)]
    rows += [cell(f"w{i}", "s", None, "=X(Y(Z()))") for i in range(2)] + [cell("w1", None, None, "=X(Y(Z()))")]
    frame = spark.createDataFrame(rows, CELLS)
    assert [tuple(r) for r in usage.function_sets(frame).collect()] == [("A,B,C", 3, 3)]
    for none in (frame.limit(0), frame.withColumn("FormulaA1", F.lit(None).cast("string"))):
        assert usage.function_sets(none).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_label_variants(spark):
    """Made-up labels, short and long, with letters outside ASCII and no-break spaces."""
    rng = random.Random(3)
    texts = ["", " ", "a", "B", "ab", "xyz", "Payroll", "PAYROLL ", "Pay\xa0roll", "Pay-roll", "Payrol", "Trading", "Trade", "Übersicht", "übersicht", "Ubersicht", "𝒳y"]
    for _ in range(60):
        text = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            text[rng.randint(0, len(text)):rng.randint(0, len(text))] = rng.choice(["", "x", "é"])
        texts.append("".join(text))
    rows = [(f"w{rng.randint(1, 30)}", rng.choice([*texts, None]), rng.choice([*texts, None])) for _ in range(400)]
    other = [(f"w{rng.randint(1, 30)}", rng.choice(texts)) for _ in range(100)]
    used = {}
    for label, wb, text in [("Process", r[0], r[1]) for r in rows + other] + [("Purpose", r[0], r[2]) for r in rows]:
        if text is not None:
            used.setdefault((label, text), set()).add(wb)
    plain = lambda text: re.sub(r"\s", "", text).lower()
    want = [(a[0], a[1], b[1], d, len(used[a]), len(used[b])) for a, b in itertools.combinations(sorted(used), 2)
            if a[0] == b[0] and (d := distance(plain(a[1]), plain(b[1]))) <= 2]
    got = label_variants.label_variants(spark.createDataFrame(rows * 2, "WB string, Process string, Purpose string"), spark.createDataFrame(other, "WB string, Process string"))
    assert {r[3] for r in want} == {0, 1, 2}
    assert_same_rows([tuple(r) for r in got.collect()], want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streamed_profile_matches_one_pass(spark, folder):
    cells = spark.read.parquet(f"{data_dir(folder)}/formula_cells.parquet").where("WB is not null")
    exact = cells.groupBy("WB").agg({"ADDR": "count", "ErrorType": "count"}).collect()
    unique = dict(cells.where("FormulaR1C1 is not null").select("WB", "FormulaR1C1").distinct().groupBy("WB").count().collect())
    got = {r["WB"]: r for r in jobs.corpus_profile_update(spark, data_dir(folder)).collect()}
    assert {(r["WB"], r["count(ADDR)"], r["count(ErrorType)"]) for r in exact} == {(r["WB"], r["num_rows"], r["num_errors"]) for r in got.values()}
    for wb, row in got.items():
        n = unique.get(wb, 0)
        assert abs(row["unique_r1c1"] - n) <= (1 if n < 20 else 0.05 * n)


def test_profile_goes_on_with_new_cells(spark, tmp_path):
    """Cells arrive in several files and runs; a batch whose result is written twice counts once."""
    rows = [cell(f"w{i % 3}", "s", f"A{i}" if i % 2 else None, "x" * i, f"={i}", "#N/A" if i % 5 == 0 else None) for i in range(60)]
    rows += [cell("none", "s"), cell(None, "s", "A1")]
    source, out, state = (str(tmp_path / name) for name in ("cells", "profile", "state"))
    spark.createDataFrame(rows[:20], CELLS).repartition(3).write.parquet(source)

    def update():
        profile_stream.start(profile_stream.cell_stream(spark, source, files_per_batch=1), out, state, once=True).awaitTermination()
        return sorted(map(repr, map(tuple, profile_stream.profile(spark, out).collect())))

    update()
    for part in (rows[20:45], rows[45:]):
        spark.createDataFrame(part, CELLS).coalesce(1).write.mode("append").parquet(source)
        got = update()
    assert got == sorted(map(repr, map(tuple, profile_stream.totals(spark.createDataFrame(rows, CELLS)).collect()))) == update()
    again = spark.read.parquet(f"{out}/update-*").where("batch = 2")
    again.write.parquet(f"{out}/update-000000000002-again")
    assert sorted(map(repr, map(tuple, profile_stream.profile(spark, out).collect()))) == got
