"""Each training-data operator as a job of ``(spark, tables_dir)`` over its whole table.

``documents`` has ``doc_id, text, lang, source``, ``labels`` has ``doc_id, toxic``, ``benchmark`` has
``item_id, text``, ``embeddings`` has ``vec_id, embedding, label``. Where a model is trained, a fixed part of the documents, chosen by the
checksum of the id, is held out for judging it; the results say which."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm import decontamination, exact_dedup, language_id, mixing, near_dedup, pitman_yor, repeated_passages, sharding, token_counts, toxicity, vector_codes


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def fold(folds: int) -> Column:
    """Part of the documents that an id belongs to, from 0 on."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    return repeated_passages.remove_repeats(table(spark, tables_dir, "documents"), length=50)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold an item of the benchmark, whole or in pieces."""
    return decontamination.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their runs of four words."""
    return near_dedup.near_duplicates(table(spark, tables_dir, "documents"), size=4, similarity=0.8)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    documents = table(spark, tables_dir, "documents")
    model = language_id.fit(documents.where(fold(5) != 0))
    return language_id.identify(documents, model).select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of all with its text."""
    return exact_dedup.deduplicate(table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    documents = table(spark, tables_dir, "documents")
    model = toxicity.fit(documents.where(fold(4) != 2), table(spark, tables_dir, "labels"))
    return toxicity.score(documents, model).select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens up to every encoded length."""
    return token_counts.length_histogram(token_counts.token_counts(table(spark, tables_dir, "documents")))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, by a model learned from six sevenths of them."""
    return pitman_yor.score(table(spark, tables_dir, "documents"), fold(7) == 2)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document goes into a mix of 1.5 times all words."""
    return mixing.mix(table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over 16 shards."""
    return sharding.document_shards(table(spark, tables_dir, "documents"), shards=16)


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as 16 one-byte codes, with its error."""
    return vector_codes.compress(table(spark, tables_dir, "embeddings"), parts=16, entries=64, rounds=2)
