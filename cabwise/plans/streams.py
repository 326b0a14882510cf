"""Streaming runs over the attendance log of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabwise.plans import inputs
from cabwise.sources import tables
from cabwise.sources.sinks import output_dir
from cabwise.streaming import attendance as st


def attendance_stream_ingest(spark: SparkSession, root: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Ingest attendance arrivals as a stream into the deduplicated daily table
    (run until the available rows are processed); return the daily table."""
    out = out_dir or output_dir(spark, root, "attendance_stream")
    stream = tables.read_table_stream(spark, root, "attendance", files_per_batch)
    q = st.start_attendance_ingest(stream, f"{out}/daily", f"{out}/_checkpoint")
    q.awaitTermination()
    return st.read_daily_table(spark, f"{out}/daily")


def daily_dispatch_stream(spark: SparkSession, root: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep rider and escort counts per (date, hub, wave) up to date as
    attendance rows stream in; corrected re-sends move riders between groups."""
    out = out_dir or output_dir(spark, root, "dispatch_stream")
    staff = inputs.current(spark, root).cache()
    daily_path, counts_path = f"{out}/daily", f"{out}/counts"

    def refresh(batch, touched):
        st.refresh_dispatch_counts(spark, touched, daily_path, counts_path, staff)

    stream = tables.read_table_stream(spark, root, "attendance", files_per_batch)
    q = st.start_attendance_ingest(stream, daily_path, f"{out}/_checkpoint", on_batch=refresh)
    q.awaitTermination()
    staff.unpersist()
    return st.read_dispatch_counts(spark, counts_path)
