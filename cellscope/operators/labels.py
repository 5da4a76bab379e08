"""Attaching workbook labels (process, purpose) to measures.

The mappings have one row per workbook, so they grow with the corpus. Spark broadcasts them
where their size allows, and otherwise joins by shuffle on WB, where adaptive skew-join
handling splits a hot workbook. Most analyses aggregate the cells to workbook grain (or workbook
and formula grain) before the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def labels(dim: DataFrame, keys=("Process", "Purpose"), required=None) -> DataFrame:
    """Label rows ``WB, *keys`` of a mapping, without rows whose ``required`` labels are
    NULL (all of ``keys`` by default). Repeated rows stay: a workbook listed k times
    counts k times, as in a row-level join."""
    required = keys if required is None else required
    cond = F.col("WB").isNotNull()
    for k in required:
        cond = cond & F.col(k).isNotNull()
    return dim.where(cond).select("WB", *keys)


def multiplicity(dim: DataFrame) -> DataFrame:
    """``WB, k``: how many rows each workbook has in a mapping, labels ignored."""
    return dim.where(F.col("WB").isNotNull()).groupBy("WB").agg(F.count("*").alias("k"))


def attach(keyed: DataFrame, label_rows: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows keyed by WB with label rows on WB."""
    return keyed.join(label_rows, "WB", how)


def mapped_workbooks(dim: DataFrame) -> DataFrame:
    """Distinct workbooks that a mapping lists."""
    return dim.where(F.col("WB").isNotNull()).select("WB").distinct()
