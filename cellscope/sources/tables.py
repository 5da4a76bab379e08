"""Readers of the four input tables.

Each reader returns the table as stored; Catalyst prunes the columns and pushes filters
of the analyses into the Parquet scan.
"""

import os

from pyspark.sql import DataFrame, SparkSession

CELLS = "formula_cells"
META = "workbook_meta"
PROCESS_MAP = "workbook_process_map"
META_FILES = "meta_files"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formula cells: WB, WS, ADDR, FormulaA1, FormulaR1C1, ErrorType, lenA1, op_count."""
    return read_table(spark, tables_dir, CELLS)


def read_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook to business process and purpose: WB, Process, Purpose."""
    return read_table(spark, tables_dir, META)


def read_process_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook to business process: WB, Process."""
    return read_table(spark, tables_dir, PROCESS_MAP)


def read_meta_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw mapping spreadsheets as a binary-file listing: path, modificationTime, length,
    content."""
    return read_table(spark, tables_dir, META_FILES)
