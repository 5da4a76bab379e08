"""Decoding mapping spreadsheets: the cell reader, the choice of current files, the
quarantine of unreadable files, and the ingest of the stored file table."""

import datetime as dt
import os
import random
import re
from collections import Counter

import pytest

from cellscope import jobs
from cellscope.plans import mapping
from cellscope.sources import xlsx
from conftest import assert_same_rows, data_dir
from xlsx_maker import make_xlsx

HEADER = ["WB", "Process", "Purpose"]


@pytest.mark.parametrize("shared", [True, False])
def test_read_sheet_texts_and_empty_cells(shared):
    content = make_xlsx([("Mapping", [HEADER, ["wb1", "Payroll ", None], ["wb2", None, "Model"], [None, "X", "Y"]])],
                        shared=shared)
    assert xlsx.table_rows(content, HEADER) == [("wb1", "Payroll ", None), ("wb2", None, "Model"), (None, "X", "Y")]


def test_columns_by_header_name_and_named_sheet():
    content = make_xlsx([("Notes", [["just text"]]), ("Sheet1", [["Process", "WB"], ["Budgeting", "wb9"]])])
    assert xlsx.table_rows(content, ["WB", "Process"], sheet="Sheet1") == [("wb9", "Budgeting")]
    with pytest.raises(xlsx.SpreadsheetError):
        xlsx.table_rows(content, ["WB"], sheet="Mapping")


def test_numbers_and_broken_files():
    content = make_xlsx([("Sheet1", [HEADER, ["wb1", 12, 3.5]])])
    assert xlsx.table_rows(content, HEADER) == [("wb1", "12", "3.5")]
    with pytest.raises(xlsx.SpreadsheetError):
        xlsx.table_rows(b"not a zip file", HEADER)


def _files(spark, entries):
    rows = [(p, dt.datetime(2025, 1, 1 + i, tzinfo=dt.timezone.utc), len(c), bytearray(c))
            for i, (p, c) in enumerate(entries)]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")


def test_ingest_keeps_latest_version_and_quarantines(spark, tmp_path):
    v1 = make_xlsx([("Sheet1", [HEADER, ["wb1", "Payroll", "Input"], ["wb2", "Trading", "Model"]])])
    v2 = make_xlsx([("Sheet1", [HEADER, ["wb1", "Payroll", "Report"], ["wb1", "Payroll", "Report"]])])
    other = make_xlsx([("Mapping", [HEADER, ["wb3", "Budgeting", None], [None, "Budgeting", "Input"]])])
    files = _files(spark, [("/m/p0/unit_1_v1.xlsx", v1), ("/m/p0/unit_1_v2.xlsx", v2),
                           ("/m/p0/unit_2.xlsx", other), ("/m/p0/unit_broken.xlsx", b"\x00broken")])
    out = str(tmp_path / "ingest")
    got = sorted(tuple(r) for r in mapping.mapping_ingest(spark, files, out).collect())
    assert got == [("/m/p0/unit_1_v2.xlsx", "wb1", "Payroll", "Report")] * 2 + [
        ("/m/p0/unit_2.xlsx", "wb3", "Budgeting", None)]
    bad = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [r["path"] for r in bad] == ["/m/p0/unit_broken.xlsx"]
    by_sheet = sorted(tuple(r) for r in mapping.process_map_ingest(spark, files, str(tmp_path / "pm")).collect())
    assert by_sheet == [("/m/p0/unit_1_v2.xlsx", "wb1", "Payroll")] * 2
    reasons = {r["path"] for r in spark.read.parquet(str(tmp_path / "pm" / "quarantine")).collect()}
    assert reasons == {"/m/p0/unit_2.xlsx", "/m/p0/unit_broken.xlsx"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_of_stored_files(spark, folder):
    d = data_dir(folder)
    rows = jobs.mapping_ingest(spark, d)
    assert rows.columns == ["path", "WB", "Process", "Purpose"]
    got = rows.collect()
    assert got and all(r["WB"] is not None for r in got)
    assert all("broken" not in r["path"] for r in got)
    paths = {r["path"] for r in got}
    units = {}
    for p in paths:
        units.setdefault(p.rsplit("_v", 1)[0] if "_v" in p else p, set()).add(p)
    assert all(len(v) == 1 for v in units.values())
    sheet1 = jobs.process_map_ingest(spark, d)
    assert sheet1.columns == ["path", "WB", "Process"]
    assert set(r["path"] for r in sheet1.collect()) <= paths


def _changes(entries):
    """The change log of (path, day, triples or None for an unreadable file) in plain Python."""
    out, last = [], {}
    for path, _, triples in sorted(entries, key=lambda e: (e[1], e[0])):
        if triples is None:
            continue
        unit, now = re.sub(r"_v\d+(?=\.)", "", path), {t for t in triples if t[0] is not None}
        if unit in last:
            out += [(path, *t, "added") for t in now - last[unit]] + [(path, *t, "removed") for t in last[unit] - now]
        last[unit] = now
    return out


def test_mapping_changes(spark):
    # Made-up exports with NULL labels, repeated rows, empty and unreadable versions, and equal times.
    rng = random.Random(4)
    entries = []
    for unit in range(12):
        for version in range(1, rng.randint(2, 6)):
            triples = [(rng.choice(["w1", "w2", "W2", None]), rng.choice(["Tax", "tax", None]), rng.choice(["Model", None])) for _ in range(rng.randint(0, 6))]
            suffix = "" if version == 1 else f"_v{version}"
            entries.append((f"/in/u{unit}{suffix}.xlsx", rng.randint(1, 4), None if rng.random() < 0.2 else triples))
    rows = [(path, dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc), 1,
             bytearray(b"broken" if triples is None else make_xlsx([("Mapping", [HEADER, *map(list, triples)])])))
            for path, day, triples in entries]
    files = spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")
    want = _changes(entries)
    assert {r[-1] for r in want} == {"added", "removed"}
    assert_same_rows([tuple(r) for r in mapping.mapping_changes(files).collect()], want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_of_stored_files(spark, folder):
    stored = spark.read.parquet(f"{data_dir(folder)}/meta_files.parquet").collect()
    entries = []
    for r in stored:
        try:
            triples = xlsx.table_rows(bytes(r["content"]), HEADER)
        except xlsx.SpreadsheetError:
            triples = None
        entries.append((r["path"], r["modificationTime"], triples))
    got = jobs.mapping_changes(spark, data_dir(folder))
    assert got.columns == ["path", *HEADER, "change"]
    assert_same_rows([tuple(r) for r in got.collect()], _changes(entries))


def test_no_file_content_is_shuffled(spark, tmp_path):
    """Also where the listing is too large to broadcast."""
    path = str(tmp_path / "files")
    _files(spark, [("/m/u1.xlsx", make_xlsx([("Sheet1", [HEADER, ["w", "a", "b"]])]))]).write.parquet(path)
    files = spark.read.parquet(path)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        current = xlsx.decode(files, HEADER).join(xlsx.current_paths(files), "path", "left_semi")
        for df in (current, mapping.mapping_quarantine(files)):
            plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
            shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)  # the columns that each shuffle moves
            assert shuffled and not any("content" in columns for columns in shuffled)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _labels(entries):
    """One label row per workbook from (path, day, rows or None) of current files, in plain Python."""
    rows = [(day, path, i, row) for path, day, found in entries for i, row in enumerate(found or []) if row[0] is not None]
    out = {row[0]: [None, None, False] for *_, row in rows}
    for column in (1, 2):
        spelled, newest, keys = {}, {}, {}
        for day, path, i, row in sorted(rows, key=lambda r: r[:3]):
            text = (row[column] or "").strip()
            if text:
                spelled.setdefault(text.lower(), Counter())[text] += 1
                newest[row[0]] = text.lower()
                keys.setdefault(row[0], set()).add(text.lower())
        for wb, key in newest.items():
            out[wb][column - 1] = min(spelled[key], key=lambda text: (-spelled[key][text], text))
            out[wb][2] |= len(keys[wb]) > 1
    return [(wb, *found) for wb, found in out.items()]


def test_workbook_labels(spark):
    # Made-up mapping rows with labels in several spellings, blanks and conflicts.
    rng = random.Random(9)
    texts = ["Payroll", "payroll", " Payroll", "PAYROLL\xa0", "Tax", "tax ", " ", None]
    entries = [(f"/in/u{i}.xlsx", rng.randint(1, 3), [(rng.choice(["w1", "w2", "w3", "W3", "w4", None]), rng.choice(texts), rng.choice(texts))
                                                       for _ in range(rng.randint(0, 8))]) for i in range(8)] + [("/in/bad.xlsx", 3, None)]
    rows = [(path, dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc), 1, bytearray(b"broken" if r is None else make_xlsx([("Mapping", [HEADER, *map(list, r)])])))
            for path, day, r in entries]
    files = spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")
    got = mapping.workbook_labels(files)
    assert got.columns == ["WB", "Process", "Purpose", "conflicting"]
    assert_same_rows([tuple(r) for r in got.collect()], _labels(entries))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_labels_of_stored_files(spark, folder):
    files = spark.read.parquet(f"{data_dir(folder)}/meta_files.parquet")
    times = dict(files.select("path", "modificationTime").collect())
    rows = {}
    for r in jobs.mapping_ingest(spark, data_dir(folder)).collect():
        rows.setdefault(r["path"], []).append(tuple(r)[1:])
    assert_same_rows([tuple(r) for r in jobs.workbook_labels(spark, data_dir(folder)).collect()],
                     _labels([(path, times[path], found) for path, found in rows.items()]))
