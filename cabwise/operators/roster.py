"""Dispatch roster: normalised logout text, one row per rider and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.functions.text import normalize_clock_text
from cabwise.operators.employees import match_hub

ROSTER_KEY = ["date", "employee_id"]
EXTENDED_LOGOUT = "04:30:00"


def clean_roster(raw: DataFrame, hubs: DataFrame, extended_time: str = EXTENDED_LOGOUT) -> DataFrame:
    """Rows sharing (date, employee_id) are exact repeats; one is kept (the
    smallest, so the result is deterministic).  ``extended`` is 1 when the
    normalised ridden time equals ``extended_time``."""
    payload = ["actual_logout", "hub", "shift"]
    one = raw.groupBy(*ROSTER_KEY).agg(F.min(F.struct(*payload)).alias("_r"))
    one = one.select(*ROSTER_KEY, *[F.col(f"_r.{c}").alias(c) for c in payload])
    one = one.withColumn("actual_logout", normalize_clock_text("actual_logout"))
    one = match_hub(one, "hub", hubs)
    ext = F.coalesce((F.col("actual_logout") == F.lit(extended_time)).cast("int"), F.lit(0))
    return one.select(*ROSTER_KEY, "actual_logout", "hub", "shift", ext.alias("extended"))
