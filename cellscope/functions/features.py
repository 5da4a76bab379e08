"""Per-cell formula features as Spark Column expressions.

All of them are built-in expressions, so they run inside whole-stage code generation.
NULL formulas give NULL for length, operator count, ``$`` and bracket tests (so they
drop out of means) and false, zero or an empty list for calls, volatility and names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellscope.functions.patterns import FUNCTION_NAME, OPERATOR_CLASS, VOLATILE_WORD, call_pattern
from cellscope.schema import VOLATILE


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def formula_length(t="FormulaA1") -> Column:
    """Number of characters of the formula; NULL for NULL."""
    return F.length(_c(t))


def operator_count(t="FormulaA1") -> Column:
    """Number of + - * / ^ characters; NULL for NULL. A one-character class needs no
    backtracking, so the count is one linear pass over the text."""
    return F.regexp_count(_c(t), F.lit(OPERATOR_CLASS))


def has_dollar(t="FormulaA1") -> Column:
    """Whether the text holds a ``$`` (an absolute reference); NULL for NULL."""
    return _c(t).contains("$")


def has_bracket_ref(t="FormulaA1") -> Column:
    """Whether ``[`` is followed later by ``]`` with at least one character between, as
    in links to other files (``[Budget.xlsx]``) and table references (``Sales[Qty]``).

    The first ``[`` and the last ``]`` decide, which is linear in the text length."""
    t = _c(t)
    first_open = F.instr(t, "[")
    close_from_end = F.instr(F.reverse(t), "]")
    last_close = F.length(t) - close_from_end + 1
    return (first_open > 0) & (close_from_end > 0) & (last_close > first_open + 1)


def is_volatile(t="FormulaA1") -> Column:
    """Whether a volatile function name appears as a whole word, in any case, with or
    without a bracket; NULL formulas are false."""
    return F.coalesce(_c(t).rlike(VOLATILE_WORD), F.lit(False))


def address_is_absolute(addr="ADDR") -> Column:
    """Whether the cell address holds ``$``; NULL is false."""
    return F.coalesce(_c(addr).contains("$"), F.lit(False))


def formula_is_absolute(t="FormulaA1") -> Column:
    """Whether the formula holds ``$``; NULL is false."""
    return F.coalesce(_c(t).contains("$"), F.lit(False))


def length_bucket(length: Column, width: int = 20) -> Column:
    """Lower edge of the length bucket: 0, 20, 40, ... without a cap."""
    return (F.floor(length / width) * width).cast("int")


def function_names(t="FormulaA1") -> Column:
    """Distinct discovered function names, sorted; empty for NULL."""
    names = F.regexp_extract_all(_c(t), F.lit(FUNCTION_NAME), 1)
    return F.coalesce(F.array_sort(F.array_distinct(names)), F.array().cast("array<string>"))


def called_names(names, t="FormulaA1") -> Column:
    """Every call to one of ``names``, one entry per call, each name as written (any
    case); empty for NULL. One regular expression finds the calls of all names in a
    single pass; calls of different names cannot overlap, so each count equals that of
    its own pattern. Callers explode the entries and compare ``upper(entry)``, which
    stays in generated code, unlike a lambda over the array."""
    found = F.regexp_extract_all(_c(t), F.lit(call_pattern(names)), 1)
    return F.coalesce(found, F.array().cast("array<string>"))


def is_called(name: str, t="FormulaA1") -> Column:
    """Whether the formula calls ``name`` at least once; NULL formulas are false."""
    return F.coalesce(_c(t).rlike(call_pattern([name])), F.lit(False))


def calls(name: str, t="FormulaA1") -> Column:
    """Number of calls to one function; 0 for NULL."""
    return F.coalesce(F.regexp_count(_c(t), F.lit(call_pattern([name]))), F.lit(0))


def length_band(length: Column, width: int = 20, top: int = 200, closed: str = "right",
                overflow: bool = False) -> Column:
    """Band label of a formula length: ``0-19``, ``20-39``, ... ``180-199``.

    With ``closed="right"`` a band covers ``(lo, lo + width]``, so length 20 is ``0-19``
    and length 0 gets no band; with ``closed="left"`` it covers ``[lo, lo + width)``.
    Lengths above ``top`` get no band unless ``overflow`` adds a ``<top>+`` band."""
    if closed == "right":
        lo = F.ceil(length / width) * width - width
        inside = (length > 0) & (length <= top)
    else:
        lo = F.floor(length / width) * width
        inside = (length >= 0) & (length < top)
    label = F.concat(lo.cast("bigint").cast("string"), F.lit("-"), (lo + width - 1).cast("bigint").cast("string"))
    out = F.when(inside, label)
    if overflow:
        edge = (length > top) if closed == "right" else (length >= top)
        out = out.when(edge, F.lit(f"{top}+"))
    return out


def operator_band(ops: Column) -> Column:
    """Band label of an operator count: ``0-2``, ``3-5``, ``>5`` for 6 to 100; others none."""
    return (F.when((ops >= 0) & (ops <= 2), F.lit("0-2"))
            .when((ops >= 3) & (ops <= 5), F.lit("3-5"))
            .when((ops >= 6) & (ops <= 100), F.lit(">5")))
