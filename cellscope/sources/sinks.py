"""Writers of the saved outputs.

Saved outputs are immutable: a writer never replaces or removes an existing path, and
fails if its target exists. A job writes all outputs of one run into a new run folder
(``session.new_run``) and marks the run complete last; readers take the latest complete
run (``latest_run``). A rerun so replaces the earlier outputs whole for every reader,
while nothing is deleted; old runs are left to the storage's retention.
"""

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPLETE = "_COMPLETE"


def write_table(df: DataFrame, path: str) -> str:
    """Parquet table."""
    df.write.parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """CSV with a header row; blanks at the ends of texts stay."""
    df.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def write_json_lines(df: DataFrame, path: str) -> str:
    """JSON Lines, one object per row."""
    df.write.json(path)
    return path


def write_markdown(blocks: DataFrame, path: str, title: str, order: str = "rank",
                   text: str = "text") -> str:
    """A Markdown report: the title, then the text blocks in ``order``, separated by blank
    lines, as one text file.

    The blocks are a small, already ranked result (a top-k report), so one task writes
    them in order."""
    lines = (blocks.select(F.col(order).cast("double").alias("_o"), F.col(text).alias("_t"))
             .unionByName(blocks.sparkSession.createDataFrame([(float("-inf"), f"# {title}")], "_o double, _t string"))
             .coalesce(1).sortWithinPartitions("_o").select(F.col("_t").alias("value")))
    lines.write.option("lineSep", "\n\n").text(path)
    return path


def mark_complete(spark: SparkSession, run_dir: str) -> str:
    """Mark a run folder complete; written after all of the run's outputs."""
    run = os.path.basename(os.path.normpath(run_dir))
    spark.createDataFrame([(run,)], "value string").coalesce(1).write.text(os.path.join(run_dir, COMPLETE))
    return run_dir


def latest_run(spark: SparkSession, job_dir: str):
    """The newest complete run folder under ``job_dir``, or None when there is none. Run
    folder names sort by the time they were made."""
    try:
        newest = spark.read.text(os.path.join(job_dir, "*", COMPLETE)).agg(F.max("value")).first()[0]
    except AnalysisException:
        return None
    return None if newest is None else os.path.join(job_dir, newest)
