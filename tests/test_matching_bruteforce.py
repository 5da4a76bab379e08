"""Formula text matching against a brute-force Python version on generated strings:
function calls per name, volatile words, bracketed references, discovered names,
operator counts and lengths. The strings are random joins of formula pieces, odd
characters included (no-break spaces, line breaks, non-ASCII letters, emoji)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellscope.functions import features as fx
from cellscope.schema import FUNC_TOKENS, VOLATILE

PIECES = ["SUM", "sum", "Sum", "IF", "if", "COUNTIF", "COUNT", "VLOOKUP", "INDEX", "Index", "MATCH", "AVERAGE",
          "XLOOKUP", "FILTER", "NOW", "now", "TODAY", "RAND", "RANDBETWEEN", "_xlfn.", "LOG10", "STDEV.S", "(", ")",
          " ", " ", "\t", "\n", "\r", "[", "]", "'", '"', "$", "+", "-", "*", "/", "^", "&", ">", "=", "A1",
          "Ü", "é", "売", "_", "1", ",", ".", "x", "\U0001f642"]

formulas = st.lists(st.lists(st.sampled_from(PIECES), max_size=30).map("".join), min_size=50, max_size=200)


def _brute(t):
    calls = {f: len(re.findall(r"(?i)\b" + f + r"\s*\(", t)) for f in FUNC_TOKENS}
    called = {f: bool(re.search(r"(?i)\b" + f + r"\s*\(", t)) for f in VOLATILE}
    return (calls, called, bool(re.search(r"(?i)\b(NOW|TODAY|RAND|RANDBETWEEN)\b", t)),
            bool(re.search(r"\[.+\]", t, re.S)), sorted(set(re.findall(r"([A-Z_]+)\(", t))),
            sum(t.count(c) for c in "+-*/^"), len(t))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(formulas)
def test_matching_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, FormulaA1 string")
    calls = (df.select("id", F.explode(fx.called_names(FUNC_TOKENS)).alias("c"))
             .groupBy("id", F.upper("c").alias("f")).count().collect())
    got_calls = {}
    for r in calls:
        got_calls.setdefault(r["id"], {})[r["f"]] = r["count"]
    rows = df.select("id", *[fx.is_called(f).alias(f"v_{f}") for f in VOLATILE], fx.is_volatile().alias("word"),
                     fx.has_bracket_ref().alias("ext"), fx.function_names().alias("names"),
                     fx.operator_count().alias("ops"), fx.formula_length().alias("len")).collect()
    for r in rows:
        t = texts[r["id"]]
        calls_want, called_want, word, ext, names, ops, length = _brute(t)
        assert {f: got_calls.get(r["id"], {}).get(f, 0) for f in FUNC_TOKENS} == calls_want, repr(t)
        assert {f: r[f"v_{f}"] for f in VOLATILE} == called_want, repr(t)
        assert (r["word"], r["ext"], r["names"], r["ops"], r["len"]) == (word, ext, names, ops, length), repr(t)
