"""Workbook mappings: ingest from spreadsheets and the uniqueness check of loaded ones."""

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.operators import labels as lb
from cellscope.session import checkpoint_dir
from cellscope.sources import sinks, xlsx


def mapping_uniqueness_check(meta: DataFrame, process_map: DataFrame) -> DataFrame:
    """``mapping, WB, n_rows, conflicting``: workbooks listed more than once, which
    multiply their cells in joins; conflicting when their label rows differ (a NULL
    differs from a value)."""
    def repeats(dim: DataFrame, name: str, label_cols) -> DataFrame:
        per = dim.groupBy("WB").agg(F.count("*").alias("n_rows"),
                                    F.count_distinct(F.struct(*label_cols)).alias("_variants"))
        return per.where(F.col("n_rows") > 1).select(
            F.lit(name).alias("mapping"), "WB", "n_rows", (F.col("_variants") > 1).alias("conflicting"))
    return repeats(meta, "workbook_meta", ["Process", "Purpose"]).unionByName(
        repeats(process_map, "workbook_process_map", ["Process"]))


def mapping_coverage(cells: DataFrame, meta: DataFrame, process_map: DataFrame) -> DataFrame:
    """``mapping, workbooks, unmapped_workbooks, cells, unmapped_cells, unmapped_cell_share``:
    for each mapping, the workbooks of the cells (and their cells) that it does not list.
    Inner-joined analyses leave those cells out, so this says how much of the corpus they
    cover. Cells are counted per workbook first; only that small table meets the
    mappings."""
    per_wb = cells.where(F.col("WB").isNotNull()).groupBy("WB").agg(F.count("*").alias("n"))

    def coverage(dim: DataFrame, name: str) -> DataFrame:
        listed = lb.mapped_workbooks(dim).withColumn("_listed", F.lit(True))
        joined = per_wb.join(listed, "WB", "left")
        unmapped = F.col("_listed").isNull()
        return joined.agg(
            F.count("*").alias("workbooks"), F.count_if(unmapped).alias("unmapped_workbooks"),
            F.sum("n").cast("bigint").alias("cells"),
            F.coalesce(F.sum(F.when(unmapped, F.col("n"))), F.lit(0)).cast("bigint").alias("unmapped_cells"),
        ).select(F.lit(name).alias("mapping"), "workbooks", "unmapped_workbooks", "cells", "unmapped_cells",
                 F.try_divide(F.col("unmapped_cells"), F.col("cells")).cast("double").alias("unmapped_cell_share"))

    return coverage(meta, "workbook_meta").unionByName(coverage(process_map, "workbook_process_map"))


def mapping_disagreement(cells: DataFrame, meta: DataFrame, process_map: DataFrame) -> DataFrame:
    """``WB, meta_processes, map_processes, n_cells``: workbooks listed in both mappings
    whose sets of non-NULL Process texts differ (exact text: case and blanks matter),
    with the workbook's cell count (0 when it has no cells), most cells first."""
    def processes(dim: DataFrame, name: str) -> DataFrame:
        return dim.where(F.col("WB").isNotNull()).groupBy("WB").agg(
            F.array_sort(F.collect_set("Process")).alias(name))

    both = processes(meta, "meta_processes").join(processes(process_map, "map_processes"), "WB")
    differ = both.where(F.col("meta_processes") != F.col("map_processes"))
    per_wb = cells.where(F.col("WB").isNotNull()).groupBy("WB").agg(F.count("*").alias("n_cells"))
    return (differ.join(per_wb, "WB", "left")
            .select("WB", "meta_processes", "map_processes", F.coalesce(F.col("n_cells"), F.lit(0)).alias("n_cells"))
            .orderBy(F.desc("n_cells"), "WB"))


def ingest(spark: SparkSession, files: DataFrame, out_dir: str, columns, sheet: str = None) -> dict:
    """Decode the current mapping files once and write two tables under ``out_dir`` (a new
    folder, such as a run folder of ``session.new_run``), then mark it complete:
    ``mapping`` (path and columns of every row with a WB) and ``quarantine`` (path and
    reason of every file that gave no rows because it could not be read)."""
    checkpoint_dir(spark)
    decoded = xlsx.decode(files, columns, sheet).join(xlsx.current_paths(files), "path", "left_semi").checkpoint()
    rows = decoded.where(F.col("error").isNull() & F.col("WB").isNotNull()).select("path", *columns)
    bad = decoded.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
    mapping_path = sinks.write_table(rows, os.path.join(out_dir, "mapping"))
    quarantine_path = sinks.write_table(bad, os.path.join(out_dir, "quarantine"))
    sinks.mark_complete(spark, out_dir)
    return {"mapping": mapping_path, "quarantine": quarantine_path}


def mapping_ingest(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """``path, WB, Process, Purpose`` from the first sheet of every current file, as
    written to ``<out_dir>/mapping``; unreadable files go to ``<out_dir>/quarantine``."""
    paths = ingest(spark, files, out_dir, ["WB", "Process", "Purpose"])
    return spark.read.parquet(paths["mapping"])


def process_map_ingest(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """``path, WB, Process`` from the sheet named ``Sheet1`` of every current file;
    files without it or unreadable are reported in ``<out_dir>/quarantine``."""
    paths = ingest(spark, files, out_dir, ["WB", "Process"], sheet="Sheet1")
    return spark.read.parquet(paths["mapping"])


def mapping_quarantine(files: DataFrame) -> DataFrame:
    """``job, path, reason``: the current files that ``mapping_ingest`` (which needs the first sheet)
    or ``process_map_ingest`` (which needs ``Sheet1``) cannot decode, one row per job and file."""
    found = xlsx.problems(files, {"mapping_ingest": None, "process_map_ingest": "Sheet1"})
    return found.join(xlsx.current_paths(files), "path", "left_semi").select("job", "path", "reason")


def workbook_labels(files: DataFrame) -> DataFrame:
    """``WB, Process, Purpose, conflicting``: one row per workbook of the current mapping files.

    Each label is the workbook's newest: from the file written last (of equal times, the greatest
    path), and in it from the last row that has one. Texts that differ only in case or in white space at
    their ends are one label, written as most rows have it. ``conflicting`` tells that the
    workbook's rows hold different labels in a column."""
    checkpoint_dir(files.sparkSession)
    columns = ["Process", "Purpose"]
    text = lambda c: F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "")
    # A file is decoded by one task in the order of its rows, so their ids grow within it.
    rows = (xlsx.decode(files, ["WB", *columns], keep=["modificationTime"]).withColumn("row", F.monotonically_increasing_id())
            .join(xlsx.current_paths(files), "path", "left_semi").where("error is null and WB is not null")
            .select("WB", F.struct("modificationTime", "path", "row").alias("age"), *[F.nullif(text(c), F.lit("")).alias(c) for c in columns])
            .checkpoint())
    key = {c: F.lower(c) for c in columns}
    newest = rows.groupBy("WB").agg(
        *[F.max_by(key[c], F.when(F.col(c).isNotNull(), F.col("age"))).alias(f"{c}_key") for c in columns],
        F.greatest(*[F.coalesce(F.min(key[c]) != F.max(key[c]), F.lit(False)) for c in columns]).alias("conflicting"))
    for c in columns:
        spelled = rows.where(F.col(c).isNotNull()).groupBy(key[c].alias(f"{c}_key"), c).agg((-F.count("*")).alias("n"))
        newest = newest.join(spelled.groupBy(f"{c}_key").agg(F.min(F.struct("n", c))[c].alias(c)), f"{c}_key", "left")
    return newest.select("WB", *columns, "conflicting")


def mapping_changes(files: DataFrame) -> DataFrame:
    """``path, WB, Process, Purpose, change``: the rows that each re-exported mapping file ``added`` or
    ``removed`` against the version before it.

    The versions of a unit are its readable files by modification time, then path. Rows are
    compared as sets, NULL equal to NULL. All versions are compared in one pass: a row was
    added where the version before the one that holds it lacks it, and removed where the next
    one does."""
    checkpoint_dir(files.sparkSession)
    columns = ["WB", "Process", "Purpose"]
    decoded = xlsx.decode(files, columns).distinct().checkpoint()
    unit = Window.partitionBy("unit")
    versions = (files.select("path", "modificationTime", xlsx.unit_of(F.col("path")).alias("unit"))
                .join(decoded.where("error is not null").select("path"), "path", "left_anti")
                .select("path", "unit", F.row_number().over(unit.orderBy("modificationTime", "path")).alias("version"),
                        F.count("*").over(unit).alias("versions")))
    row = Window.partitionBy("unit", *columns).orderBy("version")
    version = F.col("version")
    came = (version > 1) & (F.coalesce(F.lag("version").over(row), F.lit(0)) < version - 1)
    went = (version < F.col("versions")) & (F.coalesce(F.lead("version").over(row), version + 2) > version + 1)
    change = lambda when, at, name: F.when(when, F.struct(at.alias("version"), F.lit(name).alias("change")))
    changes = (decoded.where("error is null and WB is not null").join(versions, "path")
               .select("unit", *columns, F.array_compact(F.array(change(came, version, "added"), change(went, version + 1, "removed"))).alias("found"))
               .select("unit", *columns, F.inline("found")))
    return changes.join(versions, ["unit", "version"]).select("path", *columns, "change")


# Reference SQL (DuckDB, over views named after the tables).

MAPPING_UNIQUENESS_CHECK_SQL = """
SELECT 'workbook_meta' AS mapping, WB, count(*)::BIGINT AS n_rows,
       count(DISTINCT (Process, Purpose)) > 1 AS conflicting
FROM workbook_meta GROUP BY WB HAVING count(*) > 1
UNION ALL
SELECT 'workbook_process_map', WB, count(*)::BIGINT, count(DISTINCT (Process,)) > 1
FROM workbook_process_map GROUP BY WB HAVING count(*) > 1
"""

MAPPING_COVERAGE_SQL = " UNION ALL ".join(f"""
SELECT '{m}' AS mapping, count(*)::BIGINT AS workbooks, count(*) FILTER (WHERE l.WB IS NULL)::BIGINT AS unmapped_workbooks,
       sum(w.n)::BIGINT AS cells, coalesce(sum(w.n) FILTER (WHERE l.WB IS NULL), 0)::BIGINT AS unmapped_cells,
       (coalesce(sum(w.n) FILTER (WHERE l.WB IS NULL), 0)::DOUBLE / nullif(sum(w.n), 0))::DOUBLE AS unmapped_cell_share
FROM (SELECT WB, count(*) AS n FROM formula_cells WHERE WB IS NOT NULL GROUP BY WB) w
LEFT JOIN (SELECT DISTINCT WB FROM {m}) l ON w.WB = l.WB""" for m in ("workbook_meta", "workbook_process_map"))

MAPPING_DISAGREEMENT_SQL = """
WITH a AS (SELECT WB, list_sort(list_distinct(list(Process))) AS meta_processes FROM workbook_meta GROUP BY WB),
b AS (SELECT WB, list_sort(list_distinct(list(Process))) AS map_processes FROM workbook_process_map GROUP BY WB),
c AS (SELECT WB, count(*) AS n FROM formula_cells WHERE WB IS NOT NULL GROUP BY WB)
SELECT a.WB, a.meta_processes, b.map_processes, coalesce(c.n, 0)::BIGINT AS n_cells
FROM a JOIN b ON a.WB = b.WB LEFT JOIN c ON c.WB = a.WB
WHERE a.meta_processes <> b.map_processes
ORDER BY n_cells DESC, a.WB
"""
