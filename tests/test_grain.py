"""The combined (workbook, R1C1 formula, function names) grain gives the same formula grain
and name sets as building each from the cells on its own, and the report jobs that use it
scan the cells once for both."""

from cellscope.plans import grain as gr
from cellscope.plans import risk, usage
from cellscope.sources import tables as tb
from conftest import assert_same_rows, data_dir

COUNTERS = ["rows", "errors", "volatile", "r1c1", "abs_addr"]

# Made-up cells. Odd rows: NULL workbook, NULL R1C1 text, NULL A1 text, a repeated row,
# and one R1C1 formula whose A1 texts name different functions.
CELLS = [
    ("a.xlsx", "S1", "A1", "=SUM(B1:B2)", "=SUM(R[0]C[1]:R[1]C[1])", None, 11, 0),
    ("a.xlsx", "S1", "A2", "=SUM(B2:B3)", "=SUM(R[0]C[1]:R[1]C[1])", None, 11, 0),
    ("a.xlsx", "S1", "A2", "=SUM(B2:B3)", "=SUM(R[0]C[1]:R[1]C[1])", None, 11, 0),
    ("a.xlsx", "S1", "$A$3", "=NOW()+IF(B1,1,2)", "=NOW()+IF(R[-2]C[1],1,2)", "#VALUE!", 17, 1),
    ("a.xlsx", "S2", "A1", "=MAX(B1)", "=X(R[0]C[1])", None, 8, 0),
    ("a.xlsx", "S2", "A2", "=MIN(B2)", "=X(R[0]C[1])", None, 8, 0),
    ("a.xlsx", "S2", "A3", "=1+2", None, "#REF!", 4, 1),
    ("a.xlsx", "S2", "A4", None, None, None, None, None),
    ("b.xlsx", None, "C1", "=VLOOKUP(A1,T,2,0)", "=VLOOKUP(R[0]C[-2],T,2,0)", "#N/A", 18, 0),
    (None, "S1", "A1", "=SUM(A1)", "=SUM(R[0]C[0])", None, 8, 0),
]
SCHEMA = ("WB string, WS string, ADDR string, FormulaA1 string, FormulaR1C1 string, ErrorType string, "
          "lenA1 int, op_count int")


def test_split_matches_separate_grains(spark):
    cells = spark.createDataFrame(CELLS, SCHEMA)
    formulas, sets = gr.split_formula_name_grain(gr.formula_name_grain(cells, COUNTERS), COUNTERS)
    expected_formulas = gr.formula_grain(cells, COUNTERS)
    cols = ["WB", "FormulaR1C1", *COUNTERS]
    assert_same_rows([tuple(r) for r in formulas.select(*cols).collect()],
                     [tuple(r) for r in expected_formulas.select(*cols).collect()])
    expected_sets = usage.workbook_name_sets(cells)
    assert_same_rows([tuple(r) for r in sets.select("WB", "names", "c").collect()],
                     [tuple(r) for r in expected_sets.select("WB", "names", "c").collect()])


def test_advice_and_checks_scan_the_cells_once(spark):
    """The cells are scanned once, into the checkpointed combined grain; the results read
    only checkpoints and the mapping."""
    d = data_dir("sf0.01")
    for fn in (risk.recommendations, risk.validation_checks):
        result = fn(tb.read_cells(spark, d), tb.read_meta(spark, d))
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "formula_cells.parquet" not in plan


def test_text_rollup_paths_agree(spark):
    cells = spark.createDataFrame(CELLS, SCHEMA)
    # Made-up labels: b.xlsx is listed twice, one row has a NULL purpose.
    meta = spark.createDataFrame([("a.xlsx", "Finance", "Budget"), ("b.xlsx", "Sales", "Forecast"),
                                  ("b.xlsx", "Sales", "Forecast"), ("c.xlsx", "Sales", None)],
                                 "WB string, Process string, Purpose string")
    label_rows = meta.where("Process IS NOT NULL AND Purpose IS NOT NULL")
    keys = ["Process", "Purpose"]
    cols = [*keys, "a1", "unique"]
    labelled_first = gr.rollup_texts(cells, label_rows, keys, "a1", "FormulaA1")
    grain_first = gr.rollup(gr.formula_grain(cells, ["a1"], keys=("WB", "FormulaA1")), label_rows, keys, ["a1"], "FormulaA1")
    got = [tuple(r) for r in labelled_first.select(*cols).collect()]
    assert_same_rows(got, [tuple(r) for r in grain_first.select(*cols).collect()])
    assert_same_rows(got, [("Finance", "Budget", 7, 6), ("Sales", "Forecast", 2, 1)])
