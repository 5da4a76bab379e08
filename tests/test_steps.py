"""Intermediate tables: what jobs with many steps leave on the disk, and what they compute twice."""

import glob
import os

from cellscope.llm import pitman_yor
from cellscope.session import checkpoint_dir
from cellscope.steps import Steps
from pyspark.sql import functions as F
from sheet_maker import CELLS


def _entries(folder):
    """Files and folders in a folder that may be given as a URL, and in those."""
    folder = folder.removeprefix("file:")
    return {*glob.glob(os.path.join(folder, "*")), *glob.glob(os.path.join(folder, "*", "*"))}


def _made(spark, run):
    """The tables below the shared folder that ``run`` leaves, and its result."""
    before = _entries(checkpoint_dir(spark))
    result = run()
    return {os.path.basename(x).split("-")[0] for x in _entries(checkpoint_dir(spark)) - before}, result


def test_a_table_may_be_computed_from_the_one_it_replaces(spark):
    steps = Steps(spark)
    rows = steps.keep("n", spark.range(10))
    rows = steps.keep("n", rows.where("id < 5"))
    assert steps.add("all", rows).count() == 5 and steps.add("all", rows).count() == 10
    assert {os.path.basename(x).split("-")[0] for x in glob.glob(steps.folder.removeprefix("file:") + "/*")} == {"n", "all"}
    steps.drop("n", "all", "unknown")
    assert _entries(steps.folder) == set()


def test_language_model_leaves_no_training_tables(spark):
    texts = spark.createDataFrame([(i, "the cat sat on the mat") for i in range(20)], "doc_id long, text string")
    left, found = _made(spark, lambda: pitman_yor.score(texts, F.col("doc_id") % 5 == 0))
    assert not left & {"merged", "own", "seats", "facts", "rdd"}
    assert found.count() == 20
