"""Decoding of mapping spreadsheets (``.xlsx``) in Spark tasks.

Spark has no spreadsheet source, so each file's bytes are read with the binary-file
source and decoded inside ``mapInPandas``: files are spread over tasks, and each task
parses its files with ``zipfile`` and ``xml.etree``. Only the sheet needed is parsed;
shared and inline strings, numbers, booleans and skipped (empty) cells are handled.
"""

import io
import posixpath
import re
import sys
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
REL_ID = "{%s}id" % NS["r"]
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


class SpreadsheetError(Exception):
    """A file that is not a readable spreadsheet, or lacks the wanted sheet."""


def _text(node) -> str:
    """Concatenated text runs of a string item, leaving out phonetic hints."""
    parts = []
    for child in node:
        tag = child.tag.split("}")[-1]
        if tag == "t":
            parts.append(child.text or "")
        elif tag == "r":
            parts.extend(t.text or "" for t in child.findall("m:t", NS))
    return "".join(parts)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def sheet_names(book: zipfile.ZipFile) -> list:
    root = ElementTree.fromstring(book.read("xl/workbook.xml"))
    return [(s.get("name"), s.get(REL_ID)) for s in root.findall("m:sheets/m:sheet", NS)]


def _sheet_path(book: zipfile.ZipFile, rel_id: str) -> str:
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise SpreadsheetError(f"sheet relation {rel_id} not found")


def _shared_strings(book: zipfile.ZipFile) -> list:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.findall("m:si", NS)]


def read_sheet(content: bytes, sheet: str = None) -> list:
    """Rows of one sheet as lists of cell texts (None for empty cells), in row order.
    ``sheet`` is a sheet name, or None for the first sheet."""
    try:
        book = zipfile.ZipFile(io.BytesIO(content))
        sheets = sheet_names(book)
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, ValueError) as e:
        raise SpreadsheetError(f"not a readable spreadsheet: {e}") from e
    if not sheets:
        raise SpreadsheetError("workbook has no sheets")
    if sheet is None:
        rel_id = sheets[0][1]
    else:
        match = [r for n, r in sheets if n == sheet]
        if not match:
            raise SpreadsheetError(f"no sheet named {sheet}")
        rel_id = match[0]
    try:
        strings = _shared_strings(book)
        root = ElementTree.fromstring(book.read(_sheet_path(book, rel_id)))
    except (KeyError, ElementTree.ParseError, zipfile.BadZipFile) as e:
        raise SpreadsheetError(f"unreadable sheet: {e}") from e
    rows = []
    for row in root.findall("m:sheetData/m:row", NS):
        values = {}
        for position, cell in enumerate(row.findall("m:c", NS)):
            ref = cell.get("r")
            m = _CELL_REF.match(ref) if ref else None
            col = _column_index(m.group(1)) if m else position
            kind = cell.get("t")
            v = cell.find("m:v", NS)
            if kind == "inlineStr":
                node = cell.find("m:is", NS)
                value = _text(node) if node is not None else None
            elif kind == "s":
                value = None
                if v is not None and v.text is not None:
                    if not 0 <= int(v.text) < len(strings):
                        raise SpreadsheetError(f"cell {ref} points to a missing shared string")
                    value = strings[int(v.text)]
            elif kind == "b":
                value = None if v is None else ("TRUE" if v.text == "1" else "FALSE")
            else:
                value = None if v is None else v.text
            if value is not None and value != "":
                values[col] = value
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def table_rows(content: bytes, columns, sheet: str = None) -> list:
    """Data rows of a sheet whose first row is a header, as tuples of ``columns`` taken by
    header name (None where the header lacks one)."""
    rows = read_sheet(content, sheet)
    if not rows:
        return []
    header = rows[0]
    where = {name: header.index(name) if name in header else None for name in columns}
    out = []
    for row in rows[1:]:
        out.append(tuple(row[where[c]] if where[c] is not None and where[c] < len(row) else None for c in columns))
    return out


def unit_of(path):
    """The unit a mapping file belongs to: its path without a ``_vN`` version suffix."""
    return F.regexp_replace(path, r"_v[0-9]+(\.[^./]*)?$", "$1")


def current_paths(files: DataFrame) -> DataFrame:
    """``path`` of the latest file of each unit; earlier versions are superseded.

    Join decoded rows with it, not the files: a listing too large to broadcast would
    otherwise send every file's content through a shuffle."""
    listing = files.select("path", "modificationTime", unit_of(F.col("path")).alias("unit"))
    latest = Window.partitionBy("unit").orderBy(F.desc("modificationTime"), F.desc("path"))
    return listing.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1).select("path")


def decode(files: DataFrame, columns, sheet: str = None, keep=()) -> DataFrame:
    """``path, <keep>..., <columns>..., error``: one row per data row of each file, or one
    row with the reason in ``error`` (and NULL columns) for a file that cannot be read.
    ``keep`` names file columns (such as ``modificationTime``) carried to every row."""
    columns, keep = list(columns), list(keep)
    # Send this module's code with the task, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    kept_types = {f.name: f.dataType.simpleString() for f in files.schema.fields if f.name in keep}
    schema = ", ".join(["path string"] + [f"`{k}` {kept_types[k]}" for k in keep]
                       + [f"`{c}` string" for c in columns] + ["error string"])

    def run(batches):
        for pdf in batches:
            out = []
            for i, (path, content) in enumerate(zip(pdf["path"], pdf["content"])):
                extra = tuple(pdf[k].iloc[i] for k in keep)
                had = len(out)
                try:
                    for row in table_rows(bytes(content), columns, sheet):
                        out.append((path, *extra, *row, None))
                except Exception as e:  # a damaged file can fail in any part of its decoding
                    del out[had:]
                    out.append((path, *extra, *([None] * len(columns)), f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(out, columns=["path", *keep, *columns, "error"])

    return files.select("path", *keep, "content").mapInPandas(run, schema)


def problems(files: DataFrame, sheets: dict) -> DataFrame:
    """``job, path, reason`` for every file and entry of ``sheets`` (job name: sheet name, or None for
    the first sheet) whose sheet cannot be read. Each file is opened once for all jobs."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def reason(content: bytes, sheet) -> str:
        try:
            read_sheet(content, sheet)
        except Exception as e:  # a damaged file can fail in any part of its decoding
            return f"{type(e).__name__}: {e}"
        return None

    def run(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                content, known = bytes(content), {}
                try:
                    first = sheet_names(zipfile.ZipFile(io.BytesIO(content)))[0][0]
                except Exception:  # every sheet then gives its own reason below
                    first = None
                for job, sheet in sheets.items():
                    sheet = None if sheet == first else sheet
                    if sheet not in known:
                        known[sheet] = reason(content, sheet)
                    if known[sheet]:
                        out.append((job, path, known[sheet]))
            yield pd.DataFrame(out, columns=["job", "path", "reason"])

    return files.select("path", "content").mapInPandas(run, "job string, path string, reason string")
