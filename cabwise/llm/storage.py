"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.sources.sinks import work_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """A path of its own for this run, under the shared folder."""
    return f"{work_dir(spark).rstrip('/')}/cabwise/llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps read the files, so nothing before them runs twice and a lost
    executor costs only the step at hand.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, most: int) -> DataFrame:
    """``df``, to be broadcast if it has at most ``most`` rows; else Spark shuffles it."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def without_rows(docs: DataFrame, label: str, found: Callable[[DataFrame, str], DataFrame], most_broadcast: int = 2_000_000) -> DataFrame:
    """``docs`` without the rows that ``found`` returns, all columns as they were.

    ``found`` takes the rows and the name of a column that numbers them, and returns the
    numbers to drop as ``row_id``.  Rows are told apart by that number, so repeated rows
    and missing ids do no harm.
    """
    row = "row_id"
    while row in docs.columns:
        row += "_"
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), label)
    drop = stored(found(rows, row).select(F.col("row_id").alias(row)), f"{label}-dropped")
    return rows.join(bounded_broadcast(drop, most_broadcast), row, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
