"""The command-line entry point runs a job and writes its result."""

from cellscope.__main__ import job_names, main
from conftest import data_dir


def test_cli_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_formulas", data_dir("sf0.01"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 20
    assert "risk_report" in job_names() and "mapping_ingest" in job_names()
