"""Helpers shared by the jobs: broadcasts behind a check of the table's size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabwise.sources.tables import MAX_DIMENSION_ROWS


def _is_small(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_DIMENSION_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the row count; larger inputs fall
    back to a shuffle join chosen by Spark."""
    return F.broadcast(df) if _is_small(df, max_rows) else df


def broadcast_array(df: DataFrame, fields: list[Column | str], name: str, max_rows: int = MAX_DIMENSION_ROWS) -> DataFrame:
    """A dimension table as one broadcast row that holds all its rows in the array ``name``."""
    if not _is_small(df, max_rows):
        raise ValueError(f"a table of over {max_rows} rows is too large to send to every task")
    return F.broadcast(df.agg(F.collect_list(F.struct(*fields)).alias(name)))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` partitioned by ``keys`` into a fixed number of partitions.

    For steps whose work grows with the pairs of rows: Spark merges partitions of few bytes,
    which would leave the work of many pairs to one or two tasks.
    """
    spark = df.sparkSession
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(tasks, *keys)
