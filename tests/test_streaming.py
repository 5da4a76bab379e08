"""The streaming mapping ingest: files landing in two steps, a re-export superseding an
earlier file, and a broken file going to the quarantine."""

from cellscope.streaming import mapping_stream
from xlsx_maker import make_xlsx

HEADER = ["WB", "Process", "Purpose"]


def test_stream_ingest_supersedes_and_quarantines(spark, tmp_path):
    landing = tmp_path / "landing" / "p0"
    landing.mkdir(parents=True)
    out, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    (landing / "unit_7_v1.xlsx").write_bytes(make_xlsx([("Sheet1", [HEADER, ["wb1", "Payroll", "Input"]])]))
    (landing / "unit_broken.xlsx").write_bytes(b"\x00 not a spreadsheet")
    mapping_stream.start(spark, str(tmp_path / "landing"), out, ckpt, once=True).awaitTermination(120)
    log = spark.read.parquet(out)
    assert [tuple(r) for r in mapping_stream.current_rows(log).select("WB", "Purpose").collect()] == [("wb1", "Input")]
    assert [r["path"].endswith("unit_broken.xlsx") for r in mapping_stream.quarantine(log).collect()] == [True]

    (landing / "unit_7_v2.xlsx").write_bytes(make_xlsx([("Sheet1", [HEADER, ["wb1", "Payroll", "Model"],
                                                                    ["wb2", "Trading", None]])]))
    mapping_stream.start(spark, str(tmp_path / "landing"), out, ckpt, once=True).awaitTermination(120)
    log = spark.read.parquet(out)
    current = sorted(tuple(r) for r in mapping_stream.current_rows(log).select("WB", "Process", "Purpose").collect())
    assert current == [("wb1", "Payroll", "Model"), ("wb2", "Trading", None)]
    assert log.where("WB = 'wb1'").count() == 2
