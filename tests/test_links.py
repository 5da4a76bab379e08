"""Links to other files, the cleaned cell table and the audit of workbooks."""

import os

import pytest
from pyspark.sql import functions as F

from cellscope import jobs
from cellscope.plans import corpus
from cellscope.session import job_root
from cellscope.sources import sinks
from conftest import assert_same_rows, data_dir
from sheet_maker import CELLS, cell


def test_cleaning_a_clean_table_changes_nothing(spark):
    # Made up: copies with other stored counts, NULLs next to empty texts, and letters outside ASCII.
    rows = [("w", "s", "A1", "=é*-2^𝒳", "r", None, 1, 9), ("w", "s", "A1", "=é*-2^𝒳", "r", None, None, 0), ("w", "s", "A1", "", "r", None, 3, 3),
            ("w", "s", "A1", None, "r", None, 3, 3), (None,) * 8, (None,) * 8]
    clean = corpus.clean_formula_table(spark.createDataFrame(rows, CELLS))
    want = [("w", "s", "A1", "=é*-2^𝒳", "r", None, 7, 3), ("w", "s", "A1", "", "r", None, 0, 0), ("w", "s", "A1", None, "r", None, None, None), (None,) * 8]
    assert_same_rows([tuple(r) for r in clean.collect()], want)
    assert_same_rows([tuple(r) for r in corpus.clean_formula_table(clean).collect()], want)


def test_audit_counts_its_saved_tables(spark):
    found = jobs.workbook_audit(spark, data_dir("odd")).agg({"n_error_regions": "sum", "n_inconsistencies": "sum", "n_linked_files": "sum"}).first()
    run = sinks.latest_run(spark, job_root(spark, "workbook_audit"))
    for name, total in (("error_regions", found["sum(n_error_regions)"]), ("formula_inconsistencies", found["sum(n_inconsistencies)"]),
                        ("workbook_link_map", found["sum(n_linked_files)"])):
        assert spark.read.parquet(os.path.join(run, name)).count() == total


def test_cleaning_takes_more_tasks_for_more_rows(spark):
    """Made-up cells, each extracted twice; copies meet in one task, and no task gets them all."""
    rows = [cell("w", "s", f"A{i}", f"={i}", f"={i}", None) for i in range(400)] * 2
    clean = corpus.clean_formula_table(spark.createDataFrame(rows, CELLS), task_rows=50)
    sizes = [r["count"] for r in clean.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 and len(sizes) > 10 and max(sizes) < 100
