"""Saved files hold exact values, reruns share one root, grids take any number of labels,
damaged files are quarantined, and samples do not depend on the scan."""

import io
import uuid
import zipfile

import pytest

from cellscope import session
from cellscope.operators.grid import fill_grid
from cellscope.plans import corpus, mapping
from cellscope.sources import sinks
from conftest import data_dir
from xlsx_maker import make_xlsx


def test_csv_keeps_blanks(spark, tmp_path):
    # Made-up labels with blanks at their ends.
    df = spark.createDataFrame([("Payroll ", 0.95), (" Tax", 0.91)], "Process string, ratio double")
    path = sinks.write_csv(df, str(tmp_path / "pairs"))
    rows = spark.read.option("header", True).csv(path).collect()
    assert sorted(r["Process"] for r in rows) == [" Tax", "Payroll "]


def test_output_root_is_the_same_for_every_application(spark, tmp_path, monkeypatch):
    class Application:
        """What a job asks of its session; each application has a random checkpoint folder."""
        conf = {"spark.checkpoint.dir": str(tmp_path)}

    monkeypatch.setattr(session, "checkpoint_dir", lambda _: str(tmp_path / uuid.uuid4().hex))
    runs = [session.new_run(Application(), "job") for _ in range(2)]
    for run in runs:
        sinks.mark_complete(spark, run)
    assert sinks.latest_run(spark, session.job_root(Application(), "job")) == runs[1]


def test_grid_with_many_labels(spark):
    df = spark.range(10_001).selectExpr("if(id % 2 = 0, 'a', 'b') as k", "cast(id as string) as label", "id + 1 as n")
    full = fill_grid(df, ["k"], "label", "n", fill=0)
    assert full.count() == 2 * 10_001
    assert full.where("n > 0").count() == 10_001


def _damaged() -> dict:
    good = make_xlsx([("Sheet1", [["WB", "Process"], ["w1", "Tax"]])])
    book = zipfile.ZipFile(io.BytesIO(good))

    def rebuilt(change):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
            for name in book.namelist():
                z.writestr(name, change(name, book.read(name)))
        return out.getvalue()
    packed = bytearray(rebuilt(lambda name, data: data))
    at = packed.index(b"xl/worksheets/sheet1.xml") + len("xl/worksheets/sheet1.xml")
    broken = bytes(packed[:at]) + b"\xff" * 20 + bytes(packed[at + 20:])
    encrypted = bytearray(good)
    for mark, place in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        at = encrypted.find(mark)
        while at >= 0:
            encrypted[at + place] |= 1
            at = encrypted.find(mark, at + 1)
    index = rebuilt(lambda name, data: data.replace(b"<v>3</v>", b"<v>99</v>"))
    return {"good": good, "broken": broken, "encrypted": bytes(encrypted), "index": index, "text": b"no spreadsheet"}


def test_damaged_files_are_quarantined(spark):
    # Made-up files, damaged on purpose in different parts.
    files = spark.createDataFrame([(f"/in/{k}.xlsx", bytearray(v)) for k, v in _damaged().items()], "path string, content binary")
    files = files.selectExpr("path", "timestamp'2024-01-01' as modificationTime", "length(content) as length", "content")
    bad = mapping.mapping_quarantine(files).collect()
    names = ["broken", "encrypted", "index", "text"]
    assert sorted((r["job"], r["path"]) for r in bad) == sorted(
        (job, f"/in/{name}.xlsx") for job in ("mapping_ingest", "process_map_ingest") for name in names)
    assert all(r["reason"] for r in bad)


@pytest.mark.parametrize("size", ["64k", "128m"])
def test_sample_does_not_depend_on_the_split(spark, size, request):
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        cells = spark.read.parquet(f"{data_dir('sf0.01')}/formula_cells.parquet")
        rows = sorted(map(repr, corpus.formula_sample(cells, 500, seed=9).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    before = request.config.stash.setdefault(SAMPLE, rows)
    assert rows == before and rows


SAMPLE = pytest.StashKey()
