"""Readers for the input tables of a data folder.

Each table is one Parquet dataset ``<root>/<name>.parquet`` read with its
declared schema, so a drifted file fails loudly instead of being re-typed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cabwise.sources.schemas import TABLES

# Dimension tables that do not grow with the data: safe to broadcast once their size is checked.
MAX_DIMENSION_ROWS = 100_000


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of folder ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def staff(spark, root):
    return read_table(spark, root, "staff")


def attendance(spark, root):
    return read_table(spark, root, "attendance")


def roster(spark, root):
    return read_table(spark, root, "roster")


def hub_sites(spark, root):
    return read_table(spark, root, "hub_sites")


def vendor_contracts(spark, root):
    return read_table(spark, root, "vendor_contracts")


def fleet_units(spark, root):
    return read_table(spark, root, "fleet_units")


def trip_sheets(spark, root):
    return read_table(spark, root, "trip_sheets")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` as a stream of arriving files, with its declared schema.

    A table folder is watched as it is; a single-file table is watched
    through its parent folder, filtered to that file name.
    """
    path = table_path(root, name)
    r = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return r.parquet(path)
    return r.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")
