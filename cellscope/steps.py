"""Intermediate tables of jobs with several steps."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cellscope.session import checkpoint_dir


def written(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept as a table in the shared checkpoint folder.

    It cuts lineage as a checkpoint does and survives lost executors alike. Spark also knows the
    table's size when it plans joins, and later steps read only the columns they use. Rows with
    long arrays are better off in a checkpoint, which is read row by row."""
    spark = rows.sparkSession
    path = f"{checkpoint_dir(spark)}/step-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.parquet(path)


def spread_join(left: DataFrame, right: DataFrame, keys: list) -> DataFrame:
    """An inner join in as many tasks as ``spark.sql.shuffle.partitions`` says, however few rows it reads. For joins
    that make far more rows than they read, which Spark would otherwise put into one task."""
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return left.repartition(tasks, *keys).join(right.repartition(tasks, *keys), keys)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries made and run in this block free the disk of their shuffles when they end, instead of
    when the driver happens to collect garbage. For steps whose result is written or checkpointed."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


class Steps:
    """Named intermediate tables of one job, in a new folder below the shared checkpoint folder.

    A table that takes the name of an earlier one may be computed from it; the earlier one is deleted
    once the new one is written, so the disk holds only what the next steps read."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.paths = spark, f"{checkpoint_dir(spark)}/steps-{uuid.uuid4().hex}", {}

    def keep(self, name: str, rows: DataFrame, large_rows: bool = False) -> DataFrame:
        """The rows, computed once and read from their table from now on; ``large_rows``, such as those with
        long arrays, are read a few at a time."""
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"
        with shuffles_freed(self.spark):
            (rows.write.option("parquet.block.row.count.limit", "4") if large_rows else rows.write).parquet(path)
        self.drop(name)
        self.paths[name] = path
        return self.spark.read.schema(rows.schema).parquet(path)

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """The rows added so far under this name, with these."""
        path = self.paths.setdefault(name, f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}")
        with shuffles_freed(self.spark):
            rows.write.mode("append").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete the tables of these names; what is still to be computed must not read them."""
        for path in [self.paths.pop(name) for name in names if name in self.paths]:
            at = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            at.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(at, True)
