"""The training corpus: documents filtered, deduplicated, decontaminated and mixed.

``STAGES`` lists the stages in order. Each takes (spark, docs, tables_dir) and returns a
DataFrame; all but the last return the rows they keep, with the columns of ``docs``."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm import decontamination, exact_dedup, mixing, near_dedup, toxicity
from cellscope.llm.jobs import table
from cellscope.session import checkpoint_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not in ``dropped``; rows with a null id stay."""
    return docs.join(dropped.select(F.col("doc_id").alias("dropped_id")), F.col("doc_id") == F.col("dropped_id"), "left_anti")


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones calls toxic."""
    model = toxicity.fit(docs, table(spark, tables_dir, "labels"))
    return _without(docs, toxicity.score(docs, model).where("predicted = 1"))


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the largest id of those with the same text."""
    return _without(docs, exact_dedup.deduplicate(docs).where("not kept"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its runs of five words."""
    return _without(docs, near_dedup.near_duplicates(docs, size=5, similarity=0.8).where("not kept"))


def remove_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    return _without(docs, decontamination.contamination(docs, table(spark, tables_dir, "benchmark")).where("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` of the documents in the mix."""
    return mixing.mix(docs).where("copies > 0")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared folder and
    read again by the next."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
