"""Input columns and the analysis vocabulary.

The constants are the defaults of the analyses; every function that uses one takes it as
a parameter.
"""

# Columns of the formula cell table, in stored order.
CELL_COLUMNS = ("WB", "WS", "ADDR", "FormulaA1", "FormulaR1C1", "ErrorType", "lenA1", "op_count")

# Segment keys: a workbook's business process and purpose.
SEGMENT = ("Process", "Purpose")

# Ten common spreadsheet functions whose calls are counted.
FUNC_TOKENS = ("SUM", "IF", "VLOOKUP", "INDEX", "MATCH", "AVERAGE", "COUNT", "COUNTIF", "XLOOKUP", "FILTER")

# Six common functions whose presence per worksheet is tracked.
TOP_FUNCS = ("SUM", "IF", "VLOOKUP", "INDEX", "MATCH", "AVERAGE")

# Volatile functions: recalculated on every change of the workbook.
VOLATILE = ("NOW", "TODAY", "RAND", "RANDBETWEEN")

# The seven classic spreadsheet error values, in display order.
ERRS = ("#DIV/0!", "#N/A", "#NAME?", "#NULL!", "#NUM!", "#REF!", "#VALUE!")

# Default size of the random sample drawn for charts.
SAMPLE_ROWS = 100_000

# A workbook is "bad" when its error rate exceeds this.
BAD_WORKBOOK_RATE = 0.10

# A segment is highly duplicated when its duplication ratio exceeds this.
HIGH_DUPLICATION = 0.9

# Risk score weights of error rate, duplication ratio and volatile share.
RISK_WEIGHTS = (0.4, 0.3, 0.3)

# Recommendation rule thresholds: error rate, duplication, volatility, risk score.
RULE_THRESHOLDS = {"error_rate": 0.15, "duplication_ratio": 0.7, "volatile_pct": 0.25, "risk_score": 0.6}

# Industry error rate quoted in the hotspot commentary.
INDUSTRY_ERROR_RATE = "8.2%"

# Advice per function family, as quoted in the recommendations.
DSL_ADVICE = {
    "VLOOKUP": "Type-safe joins with schema validation",
}
