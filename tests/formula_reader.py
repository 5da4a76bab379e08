"""A plain reader of references in formulas, one character at a time, for comparison in tests."""

import re

from sheet_maker import letters

COLUMNS = {letters(i): i for i in range(1, 16385)}
WORD = re.compile(r"[\w.$\\?]")


def _end(text):
    """(column, row) of a cell, column or row name; None for other text."""
    m = re.fullmatch(r"\$?([A-Za-z]{1,3})?(?:\$?([1-9][0-9]{0,6}))?", text)
    if not m or not (m[1] or m[2]) or (m[1] and m[1].upper() not in COLUMNS) or int(m[2] or 0) > 1048576 or text.endswith("$"):
        return None
    return COLUMNS[m[1].upper()] if m[1] else None, int(m[2]) if m[2] else None


def areas(formula):
    """Set of (sheet or None, left, right, top, bottom)."""
    tokens, i = [], 0
    while i < len(formula):
        c, start = formula[i], i
        if c in "\"'":
            i += 1
            while i < len(formula) and (formula[i] != c or formula[i:i + 2] == c * 2):
                i += 2 if formula[i] == c else 1
            i += 1
            tokens.append(("text" if c == '"' else "quoted", formula[start + 1:i - 1].replace(c * 2, c)))
        elif c == "[":
            depth = 0
            while i < len(formula):
                depth += {"[": 1, "]": -1}.get(formula[i], 0)
                i += 1
                if not depth:
                    break
            tokens.append(("brackets", ""))
        elif WORD.match(c):
            while i < len(formula) and WORD.match(formula[i]):
                i += 1
            tokens.append(("word", formula[start:i]))
        else:
            i += 1
            tokens.append(("sign", c))
    out, i = set(), 0
    at = lambda k: tokens[k] if k < len(tokens) else ("end", "")
    while i < len(tokens):
        sheet = None
        if at(i)[0] in ("quoted", "word") and at(i + 1) == ("sign", "!"):
            other_file = "[" in at(i)[1] or (i and at(i - 1)[0] == "brackets")
            sheet, i = (at(i)[1], other_file), i + 2
        one, other = (_end(at(k)[1]) if at(k)[0] == "word" else None for k in (i, i + 2))
        is_range = one and other and at(i + 1) == ("sign", ":") and [x is None for x in one] == [x is None for x in other]
        last = i + 2 if is_range else i
        if one and (is_range or None not in one) and at(last + 1)[1] not in ("(", "!"):
            ends = (one, other if is_range else one)
            columns, rows = sorted(e[0] or 0 for e in ends), sorted(e[1] or 0 for e in ends)
            if not (sheet and sheet[1]):
                out.add((sheet and sheet[0], *(columns if columns[0] else (1, 16384)), *(rows if rows[0] else (1, 1048576))))
        i = last + 1
    return out
