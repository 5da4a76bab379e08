"""Spark session settings and the shared folder for intermediate and saved tables."""

import datetime
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the analyses rely on: adaptive execution re-plans joins and coalesces small
# shuffle partitions at run time, and splits a skewed join partition (the hot workbook)
# into several tasks.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Spreadsheet files travel to Python workers in Arrow batches; bound a batch by bytes
    # as well as rows, so a batch of large files stays small.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    # Intermediate grains are checkpointed; remove their files once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cellscope") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Where it is unset and Spark runs in local mode, a fresh folder is made and set as the
    checkpoint directory; on a cluster an unset setting is an error, because a folder on
    one machine is not visible to the executors."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    made = tempfile.mkdtemp(prefix="cellscope-ckpt-")
    sc.setCheckpointDir(made)
    return made


def job_root(spark: SparkSession, job: str) -> str:
    """The folder holding the runs of a job: under the setting ``spark.cellscope.output.dir``
    when present, otherwise under the folder that ``spark.checkpoint.dir`` names, which is the
    same for every application (Spark keeps checkpoints in a new folder below it each time)."""
    base = (spark.conf.get("spark.cellscope.output.dir", None)
            or os.path.join(spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark), "outputs"))
    return os.path.join(base.rstrip("/"), job)


def new_run(spark: SparkSession, job: str) -> str:
    """A new run folder of a job, named by the UTC time it was made and a random suffix,
    so that names sort by time and no run ever writes into another's folder."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return os.path.join(job_root(spark, job), f"run-{stamp}-{uuid.uuid4().hex[:8]}")
