"""Continuous ingestion of attendance arrivals and live dispatch counts.

Each micro-batch is upserted into the date-partitioned daily table by
(date, employee_id): only the dates a batch touches are read and rewritten,
the latest arrival wins, and re-applying a batch changes nothing.  Together
with the stream checkpoint this makes a restart resume without losing or
repeating rows, whatever the batch boundaries.  No watermark drops rows: a
row arriving weeks late still replaces its key's version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabwise.operators import attendance as att_ops
from cabwise.operators.employees import security_escort
from cabwise.sources.schemas import ATTENDANCE, DAILY_ATTENDANCE
from cabwise.sources.sinks import merge_partitions, path_exists, within

DISPATCH_COUNT_COLUMNS = ["date", "hub", "dispatch_wave", "riders", "escorts"]


def upsert_batch(batch: DataFrame, table_path: str) -> None:
    """Merge a batch of arrivals into the daily table."""
    rows = att_ops.with_raw_texts(batch.select(*att_ops.ATTENDANCE_COLUMNS))
    merge_partitions(batch.sparkSession, rows, table_path, "date", att_ops.merge_arrivals, DAILY_ATTENDANCE)


def dispatch_counts(daily: DataFrame, staff_lookup: DataFrame) -> DataFrame:
    """Riders and escorts per (date, hub, night wave) from cleaned attendance days."""
    s = staff_lookup.select("employee_id", "hub", security_escort().alias("requires_security_escort"))
    a = daily.join(s, "employee_id", "left").withColumn("dispatch_wave", att_ops.dispatch_wave_rule())
    a = a.filter(att_ops.dispatch_required_rule() & F.col("dispatch_wave").isin("03:30", "04:30") & F.col("hub").isNotNull())
    return a.groupBy("date", "hub", "dispatch_wave").agg(
        F.count(F.lit(1)).alias("riders"), F.count_if(F.coalesce("requires_security_escort", F.lit(False))).alias("escorts")
    )


def refresh_dispatch_counts(spark: SparkSession, touched: DataFrame, table_path: str, counts_path: str, staff_lookup: DataFrame) -> None:
    """Recompute the counts of the touched dates and overwrite those date partitions.

    Every touched date gets a zero-rider marker row so that a date whose
    riders all moved away is overwritten too; readers skip riders = 0.
    """
    daily = spark.read.schema(ATTENDANCE).parquet(table_path).where(within(touched, "date"))
    counts = dispatch_counts(daily, staff_lookup)
    marker = touched.select("date", F.lit(None).cast("string").alias("hub"), F.lit(None).cast("string").alias("dispatch_wave"), F.lit(0).cast("long").alias("riders"), F.lit(0).cast("long").alias("escorts"))
    out = counts.select(*DISPATCH_COUNT_COLUMNS).unionByName(marker)
    out.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(counts_path)


def start_attendance_ingest(stream: DataFrame, table_path: str, checkpoint_path: str, on_batch=None, available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream; ``on_batch(batch_df, touched_dates)`` runs after each merge."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            upsert_batch(batch, table_path)
            if on_batch is not None:
                touched = batch.select("date").distinct().persist()
                on_batch(batch, touched)
                touched.unpersist()
        finally:
            batch.unpersist()

    w = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_daily_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(ATTENDANCE).parquet(table_path).select(*[f.name for f in ATTENDANCE.fields])


def read_dispatch_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    if not path_exists(spark, counts_path):
        return spark.createDataFrame([], "date date, hub string, dispatch_wave string, riders bigint, escorts bigint")
    return spark.read.parquet(counts_path).filter(F.col("riders") > 0).select(*DISPATCH_COUNT_COLUMNS)
