"""Per-cell formula features on small rows built here, one quirk of the text matching
per case."""

import pytest
from pyspark.sql import functions as F

from cellscope.functions import features as fx
from cellscope.operators import stats
from cellscope.plans import corpus, risk

SCHEMA = "WB string, WS string, ADDR string, FormulaA1 string, FormulaR1C1 string, ErrorType string"


def _cells(spark, formulas, addr="A1"):
    return spark.createDataFrame([("wb1", "S", addr, f, f, None) for f in formulas], SCHEMA)


def _one(spark, formula, expr):
    return _cells(spark, [formula]).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("formula,name,n", [
    ("=COUNTIF(A1,1)+IF(B1,1,2)", "IF", 1),
    ("=COUNTIF(A1,1)", "COUNT", 0),
    ("=COUNT (A1)+count(B2)", "COUNT", 2),
    ("=sum (A1)+Sum\t(B1)", "SUM", 2),
    ("=MYSUM(A1)+SUM_X(1)", "SUM", 0),
    ("=_xlfn.XLOOKUP(A1,B:B,C:C)", "XLOOKUP", 1),
    ('="SUM(" & A1', "SUM", 1),
    (None, "SUM", 0),
])
def test_call_counts(spark, formula, name, n):
    assert _one(spark, formula, fx.calls(name)) == n
    calls = _cells(spark, [formula]).select(F.explode(fx.called_names([name, "COUNTIF", "COUNT", "IF", "SUM"])))
    assert [r[0].upper() for r in calls.collect()].count(name) == n


@pytest.mark.parametrize("formula,expected", [
    ('="pay now"', True), ("=NOW()", True), ("=Today ()", True), ("=RANDBETWEEN(1,2)", True),
    ("=NOWHERE(1)", False), ("=SNOW", False), (None, False),
])
def test_volatile_words(spark, formula, expected):
    assert _one(spark, formula, fx.is_volatile()) is expected


def test_volatile_calls_need_a_bracket_and_the_whole_name(spark):
    got = _cells(spark, ['="pay now"', "=RANDBETWEEN(1,9)+rand ()"]).select(
        *[fx.is_called(n).alias(n) for n in ("NOW", "RAND", "RANDBETWEEN")])
    assert [tuple(r) for r in got.collect()] == [(False, False, False), (False, True, True)]


@pytest.mark.parametrize("formula,expected", [
    ("='[Budget 4.xlsx]Data'!A1", True), ("=Sales[Qty]", True), ("=[]", False), ("=a]b[", False),
    ("=[\r]", True), ("=[a", False), (None, None),
])
def test_bracket_references(spark, formula, expected):
    assert _one(spark, formula, fx.has_bracket_ref()) is expected


@pytest.mark.parametrize("formula,expected", [
    ("=_xlfn.XLOOKUP(A1)+STDEV.S(B1)+LOG10(3)+sum(1)+COUNT (2)+SUM(1)+SUM(2)", ["S", "SUM", "XLOOKUP"]),
    ("=1+2", []), (None, []),
])
def test_discovered_names(spark, formula, expected):
    assert _one(spark, formula, fx.function_names()) == expected


def test_lengths_operators_and_dollars(spark):
    row = corpus.formula_features(_cells(spark, ["=-A1+B2*C3/D4^2&E5>=1<>$F$1"], addr="$A$1")).first()
    assert (row["len"], row["ops"], row["has_abs"], row["has_abs_ref"], row["len_bucket"]) == (27, 5, True, True, 20)
    empty = corpus.formula_features(_cells(spark, [None], addr=None)).first()
    assert (empty["len"], empty["ops"], empty["has_abs"], empty["has_ext_ref"]) == (None, None, None, None)
    assert (empty["is_volatile"], empty["has_abs_ref"], empty["functions"]) == (False, False, [])


@pytest.mark.parametrize("length,right,left", [
    (0, None, "0-19"), (1, "0-19", "0-19"), (20, "0-19", "20-39"), (21, "20-39", "20-39"),
    (200, "180-199", "200+"), (201, None, "200+"), (None, None, None),
])
def test_length_bands(spark, length, right, left):
    df = spark.createDataFrame([(length,)], "n int")
    row = df.select(fx.length_band(F.col("n")).alias("r"),
                    fx.length_band(F.col("n"), closed="left", overflow=True).alias("l")).first()
    assert (row["r"], row["l"]) == (right, left)


@pytest.mark.parametrize("ops,band", [(0, "0-2"), (2, "0-2"), (3, "3-5"), (6, ">5"), (100, ">5"), (101, None)])
def test_operator_bands(spark, ops, band):
    assert spark.createDataFrame([(ops,)], "n int").select(fx.operator_band(F.col("n"))).first()[0] == band


def test_rounding_is_half_to_even_after_scaling(spark):
    df = spark.createDataFrame([(0.00015, 0.0625, 0.125)], "a double, b double, c double")
    row = df.select(stats.rint_round(F.col("a"), 4), risk.percent_text(F.col("b")), stats.rint_round(F.col("c"), 2)).first()
    assert tuple(row) == (0.0001, "6.2%", 0.12)


def test_stored_feature_check_without_stored_columns(spark):
    cells = _cells(spark, ["=1+2", None])
    assert corpus.stored_feature_check(cells).count() == 0
    with_len = cells.withColumn("lenA1", F.lit(4))
    row = corpus.stored_feature_check(with_len).first()
    assert (row["column_name"], row["n_rows"], row["n_missing"], row["n_mismatch"], row["n_orphan"]) == ("lenA1", 2, 0, 0, 1)
