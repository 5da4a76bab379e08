"""Mapping spreadsheets decoded as they land, with Structured Streaming.

The binary-file stream source picks up new ``.xlsx`` files in a landing folder; each
micro-batch decodes its files in Python workers (``mapInPandas``) and appends the rows,
with the file's unit and modification time, to a Parquet table. The file sink and the
checkpoint make the output exactly-once: a restarted query resumes after the last
committed batch, and a lost executor only recomputes its own tasks.

Re-exports of a unit (``_v2``, ``_v3``) arrive as new files; ``current_rows`` keeps the
rows of the latest file of each unit when the table is read, so superseded rows stay in
the log but not in the mapping.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellscope.sources import xlsx

MAPPING_COLUMNS = ("WB", "Process", "Purpose")

# The binary-file source's schema; a stream source needs it stated.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def decoded_stream(spark: SparkSession, landing_dir: str, columns=MAPPING_COLUMNS, sheet: str = None,
                   max_files_per_trigger: int = 1000) -> DataFrame:
    """A stream of ``path, modificationTime, <columns>..., error, unit`` rows: one per data
    row of each new file, or one with the reason for a file that cannot be read."""
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
             .option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", max_files_per_trigger)
             .load(landing_dir))
    decoded = xlsx.decode(files, columns, sheet, keep=["modificationTime"])
    return decoded.withColumn("unit", xlsx.unit_of(F.col("path")))


def start(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, columns=MAPPING_COLUMNS,
          sheet: str = None, once: bool = False) -> StreamingQuery:
    """Start appending decoded rows under ``out_dir``; ``once`` processes the files present
    now and stops."""
    writer = (decoded_stream(spark, landing_dir, columns, sheet).writeStream
              .format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_rows(log: DataFrame, columns=MAPPING_COLUMNS) -> DataFrame:
    """The mapping rows of the latest file of each unit, rows without a WB left out."""
    current = xlsx.current_paths(log.select("path", "modificationTime").distinct())
    return (log.join(current, "path", "left_semi")
            .where(F.col("error").isNull() & F.col("WB").isNotNull())
            .select("path", *columns))


def quarantine(log: DataFrame) -> DataFrame:
    """``path, reason`` of every file that could not be decoded."""
    return log.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason")).distinct()
