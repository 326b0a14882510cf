"""The streamed daily table equals the batch cleaning, whatever the batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cabwise.operators import attendance as att
from cabwise.plans import streams
from cabwise.plans.models import data_version
from cabwise.sources import sinks, tables
from cabwise.sources.schemas import ATTENDANCE, DAILY_ATTENDANCE
from cabwise.streaming import attendance as st
from tests.conftest import rows


def test_stream_ingest_equals_batch_and_replays_change_nothing(spark, small, out_dir):
    first = streams.attendance_stream_ingest(spark, small, out_dir=out_dir)
    batch = att.clean_attendance(tables.attendance(spark, small))
    assert rows(first) == rows(batch)
    # a restart from the saved progress finds nothing new and keeps the table
    again = streams.attendance_stream_ingest(spark, small, out_dir=out_dir)
    assert rows(again) == rows(batch)
    assert os.path.isdir(os.path.join(out_dir, "_checkpoint"))


def test_dispatch_stream_equals_daily_fleet_plan(spark, small, out_dir):
    from cabwise.plans import fleet

    live = streams.daily_dispatch_stream(spark, small, out_dir=out_dir)
    plan = fleet.daily_fleet_plan_frame(spark, small).select("date", "hub", "dispatch_wave", "riders", "escorts")
    assert rows(live) == rows(plan)


ARRIVAL = "date string, employee_id bigint, attendance_status string, recorded_at string"


def arrivals(spark, said):
    """Made-up arrivals with the columns of the attendance log."""
    df = spark.createDataFrame(said, ARRIVAL)
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in ATTENDANCE.fields])


TIED = [
    ("2025-03-01", 1, "half_day", "2025-03-02 01:00:00"),
    ("2025-03-01", 1, "PRESENT", "2025-03-02 01:00:00"),
    ("2025-03-02", 1, "PRESENT", "2025-03-03 01:00:00"),
    (None, 2, "PRESENT", "2025-03-03 01:00:00"),
    (None, 3, "PRESENT", "2025-03-03 01:00:00"),
]


@pytest.mark.parametrize("batches", [[[0, 1, 2, 3, 4]], [[0, 3], [1, 2, 4]], [[4], [1], [3], [0, 2]]])
def test_ties_do_not_depend_on_batches(spark, out_dir, batches):
    for batch in batches:
        st.upsert_batch(arrivals(spark, [TIED[k] for k in batch]), f"{out_dir}/daily")
    got = st.read_daily_table(spark, f"{out_dir}/daily")
    assert rows(got) == rows(att.clean_attendance(arrivals(spark, TIED)))
    assert {r["attendance_status"] for r in got.collect()} == {"PRESENT"}


def test_a_stopped_overwrite_is_finished_by_the_next_merge(spark, out_dir, monkeypatch):
    table = f"{out_dir}/daily"
    st.upsert_batch(arrivals(spark, TIED[:3]), table)
    overwrite = sinks._overwrite_partitions

    def stopped(spark, staging, path, *rest):
        # the old partition is gone and the new one not yet in its place
        os.rename(f"{path}/date=2025-03-01", f"{out_dir}/gone")
        raise RuntimeError("stopped")

    monkeypatch.setattr(sinks, "_overwrite_partitions", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        st.upsert_batch(arrivals(spark, [("2025-03-01", 7, "PRESENT", "2025-03-02 02:00:00")]), table)
    monkeypatch.setattr(sinks, "_overwrite_partitions", overwrite)
    for day in ("2025-03-05", "2025-03-06"):
        st.upsert_batch(arrivals(spark, [(day, 1, "PRESENT", f"{day} 23:00:00")]), table)
    assert sorted((str(r["date"]), r["employee_id"]) for r in st.read_daily_table(spark, table).collect()) == [
        ("2025-03-01", 1), ("2025-03-01", 7), ("2025-03-02", 1), ("2025-03-05", 1), ("2025-03-06", 1)
    ]


def test_a_merge_reads_touched_dates_only(spark, out_dir):
    st.upsert_batch(arrivals(spark, TIED[:3]), f"{out_dir}/daily")
    touched = arrivals(spark, TIED[2:3])
    read = spark.read.schema(DAILY_ATTENDANCE).parquet(f"{out_dir}/daily").where(sinks.within(touched, "date"))
    files = {r[0] for r in read.select("_metadata.file_path").collect()}
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert len(files) == 1 and "date=2025-03-02" in files.pop()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_changed_data_has_another_version(spark):
    said = spark.createDataFrame([(1, "a"), (2, None)], "n int, s string")
    assert data_version(said) == data_version(said.orderBy(F.desc("n")))
    assert len({data_version(x) for x in (said, said.limit(0), said.union(said), said.fillna("b"))}) == 4


def test_the_chosen_arrival_keeps_its_times_to_the_microsecond(spark):
    day, late = dt.date(1969, 12, 31), dt.datetime(1970, 1, 2, 3, 4, 5, 678901)
    first = (day, 1, "PRESENT", late, dt.datetime(1969, 12, 31, 23, 59, 59, 999999), -7, None, "03:30", "NONE", True, dt.datetime(1969, 12, 31, 1, 2, 3, 4))
    unknown = (day, 2, None, late, None, None, None, "03:30", "NONE", None, late)
    arrivals = spark.createDataFrame([first, unknown, unknown], ATTENDANCE)
    assert sorted(map(tuple, att.resolve_attendance(arrivals).collect()), key=lambda r: r[1]) == [first, unknown]
