"""Exact deduplication with disk-backed streaming state.

Fingerprints of documents flow through a stateful stream that never forgets: for every
digest seen it keeps the largest document id, where that document's bytes lie, and how many
documents had the digest. The state lives in RocksDB on disk and in the checkpoint folder,
so a later run on the same folder also finds copies of earlier documents. Documents that hit
a digest seen before are then compared in full with the kept document, if that is in the same run."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.session import checkpoint_dir

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ROCKS_DB = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Executors close a partition's database once its changes are in the checkpoint folder, so
    # that only the partitions being worked on take local disk and memory.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
FINGERPRINT = "doc_id long, text_sha256 string, locator string"


def normal_text(text: Column) -> Column:
    """The text with A to Z lower-cased and every other character as it is; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL)


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id, text_sha256, locator`` (the file that holds the row) for batch or streaming
    documents."""
    return documents.select(F.col("doc_id").cast("long"), F.sha2(normal_text(F.col("text")), 256).alias("text_sha256"),
                            F.input_file_name().alias("locator"))


def remember(prints: DataFrame, state_dir: str):
    """Add a stream of fingerprints to the state in ``state_dir``; returns the streaming query,
    which ends when all present input is in the state."""
    seen = prints.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "locator")).alias("keep"),
                                             F.count(F.lit(1)).alias("group_size"))
    spark = prints.sparkSession
    before = {k: spark.conf.get(k, None) for k in ROCKS_DB}
    try:
        for key, value in ROCKS_DB.items():
            spark.conf.set(key, value)
        query = (seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", state_dir)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return query
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def remembered(spark: SparkSession, state_dir: str) -> DataFrame:
    """``text_sha256, keep_id, keep_locator, group_size``: one row per digest in the state."""
    state = spark.read.format("statestore").load(state_dir)
    keep, size = (F.col("value").getField(n) for n in state.schema["value"].dataType.names)
    return state.select("key.text_sha256", keep["doc_id"].alias("keep_id"), keep["locator"].alias("keep_locator"),
                        size.alias("group_size"))


def deduplicate(documents: DataFrame, state_dir: str | None = None) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row.

    Texts are equal when identical after lower-casing A to Z; null counts as empty. Of equal
    texts the row with the largest ``doc_id`` stays; a null id is smaller than any other.
    Rows that repeat a document id and its text are one document to keep or drop, but each
    counts in ``group_size``. Other columns than ``doc_id`` and ``text`` are ignored, and an
    empty table gives no rows. ``state_dir`` holds the state of earlier runs to go on with;
    by default each call starts afresh in the checkpoint folder. Documents of earlier runs are
    counted in ``group_size`` and may be the ones to stay; copies of them are known by their
    SHA-256 alone. The digests that a run adds are kept beside the state, in ``<state_dir>-input``."""
    spark = documents.sparkSession
    run = f"{checkpoint_dir(spark)}/exact-dedup-{uuid.uuid4().hex}"
    # A stream goes on only with the folder it began with, so runs that share a state share its input.
    added = f"{state_dir.rstrip('/')}-input" if state_dir else f"{run}/fingerprints"
    own = f"{added}/{uuid.uuid4().hex}" if state_dir else added
    fingerprints(documents).write.parquet(own)
    remember(spark.readStream.schema(FINGERPRINT).option("recursiveFileLookup", bool(state_dir)).parquet(added), state_dir or f"{run}/state")
    prints = spark.read.schema(FINGERPRINT).parquet(own)
    found = (prints.drop("locator").join(remembered(spark, state_dir or f"{run}/state"), "text_sha256")
             .checkpoint())
    unequal = _unequal(documents, found.where("group_size > 1"))
    own = F.col("unequal").isNotNull()
    keep = F.when(own, F.col("doc_id")).otherwise(F.col("keep_id"))
    return (found.join(unequal, ["doc_id", "text_sha256"], "left")
            .select("doc_id", keep.alias("keep_id"), F.when(own, F.lit(1)).otherwise(F.col("group_size")).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"))


def _unequal(documents: DataFrame, hits: DataFrame) -> DataFrame:
    """``doc_id, text_sha256, unequal``: documents whose bytes differ from the kept document
    of the same digest. Only documents that share a digest are read in full."""
    texts = documents.select(F.col("doc_id").cast("long"), normal_text(F.col("text")).alias("text"))
    asked = hits.select("doc_id", "text_sha256", "keep_id").distinct()
    full = texts.join(asked, "doc_id").checkpoint()
    kept = full.where("doc_id = keep_id").select("text_sha256", F.col("text").alias("kept_text"))
    return (full.where("doc_id <> keep_id").join(kept, "text_sha256").where("text <> kept_text")
            .select("doc_id", "text_sha256", F.lit(True).alias("unequal")).distinct())
