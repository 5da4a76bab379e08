"""Made-up formula cells for tests of analyses that look at cells' places."""

CELLS = ("WB string, WS string, ADDR string, FormulaA1 string, FormulaR1C1 string, ErrorType string, lenA1 int, op_count int")


def letters(column: int) -> str:
    out = ""
    while column:
        column, digit = divmod(column - 1, 26)
        out = chr(65 + digit) + out
    return out


def cell(wb, ws, address=None, a1=None, r1c1=None, error=None):
    return (wb, ws, address, a1, r1c1, error, None, None)


def written(column: int, row: int, rng) -> str:
    """An address in one of its spellings."""
    name = letters(column)
    return rng.choice(["", "$"]) + rng.choice([name, name.lower()]) + rng.choice(["", "$"]) + str(row)


#: Texts in the address column that name no cell.
NO_CELLS = [None, "", "A0", "A01", "XFE1", "A1048577", "AAAA1", "1A", "A1 ", "$", "A$$1", "A1:B2", "é1", "A1\n"]
