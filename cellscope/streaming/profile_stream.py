"""A profile of every workbook that is kept up to date as newly extracted cells arrive.

Spark keeps the running totals of each workbook and a sketch of its formulas as state of a streaming
aggregation, so earlier cells are never read again. After each batch the changed workbooks are appended
to the profile table with their new totals. The rows are totals and no differences: a batch that
is delivered again, as after a failure, appends the same values once more, and readers take the latest
row of each workbook.

For many workbooks, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which
keeps the state on disk."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: Sketches of 2 ** 14 registers err by 0.8% (one standard deviation); small sets are counted exactly.
SKETCH_SIZE = 14


def cell_stream(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """New files of a cell table as a stream. ``path`` is a folder, or a pattern that names files."""
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def totals(cells: DataFrame) -> DataFrame:
    """``WB, num_rows, num_errors, avg_len, unique_r1c1`` of a table or stream of cells."""
    sketch = F.hll_sketch_agg("FormulaR1C1", F.lit(SKETCH_SIZE))
    return (cells.where(F.col("WB").isNotNull()).groupBy("WB")
            .agg(F.count("ADDR").alias("num_rows"), F.count("ErrorType").alias("num_errors"),
                 F.sum(F.length("FormulaA1").cast("long")).alias("_characters"), F.count("FormulaA1").alias("_formulas"), sketch.alias("_sketch"))
            .select("WB", "num_rows", "num_errors", F.try_divide("_characters", "_formulas").alias("avg_len"),
                    F.hll_sketch_estimate("_sketch").alias("unique_r1c1")))


def start(cells: DataFrame, profile_dir: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Start updating the profile under ``profile_dir`` from a stream of cells; ``once`` takes what is there
    now and stops. A later start with the same ``checkpoint`` goes on where this one ended."""
    def append(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("long")).write.parquet(os.path.join(profile_dir, f"update-{batch:012d}-{uuid.uuid4().hex}"))

    writer = totals(cells).writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()


def profile(spark: SparkSession, profile_dir: str) -> DataFrame:
    """The current profile: the latest totals of every workbook."""
    updates = spark.read.parquet(os.path.join(profile_dir, "update-*"))
    columns = [c for c in updates.columns if c not in ("WB", "batch")]
    return updates.groupBy("WB").agg(F.max_by(F.struct(*columns), "batch").alias("latest")).select("WB", "latest.*")
