"""Daily overtime series, rider extension history, and time-ordered splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabwise.functions.calendar import calendar_columns, cyclical_columns
from cabwise.operators.common import bounded_broadcast

OVERTIME_FEATURES = ["Y_lag_1", "Y_lag_3", "Y_lag_7", "Y_3d_mean", "Y_7d_mean", "Y_7d_max", "Y_7d_min", "Y_7d_std", "Y_diff_1", "Y_pct_change"]
# Upper bound on distinct dates handled by an unpartitioned window (one row per date).
MAX_DATES = 200_000


def daily_overtime(roster: DataFrame) -> DataFrame:
    """Y = riders per date on the extended (04:30) wave; dates without any are absent."""
    return roster.filter(F.col("extended") == 1).groupBy("date").agg(F.count(F.lit(1)).alias("Y"))


def overtime_window_features(daily: DataFrame) -> DataFrame:
    """Lags, inclusive rolling statistics and trend of the daily series, then
    a backfill: each NULL takes the next non-NULL value later in date order,
    else 0.  The series has one row per date, so the single ordered window is
    bounded by the number of dates."""
    w = Window.orderBy("date")
    y = F.col("Y").cast("double")
    prev = F.lag(y, 1).over(w)
    out = daily.select("date", "Y").withColumns(
        {
            "Y_lag_1": prev,
            "Y_lag_3": F.lag(y, 3).over(w),
            "Y_lag_7": F.lag(y, 7).over(w),
            "Y_3d_mean": F.avg(y).over(w.rowsBetween(-2, 0)),
            "Y_7d_mean": F.avg(y).over(w.rowsBetween(-6, 0)),
            "Y_7d_max": F.max(y).over(w.rowsBetween(-6, 0)),
            "Y_7d_min": F.min(y).over(w.rowsBetween(-6, 0)),
            "Y_7d_std": F.stddev_samp(y).over(w.rowsBetween(-6, 0)),
            "Y_diff_1": y - prev,
            "Y_pct_change": (y + 1e-6) / (prev + 1e-6) - 1.0,
        }
    )
    pc = F.col("Y_pct_change")
    out = out.withColumn("Y_pct_change", F.when(pc.isNotNull() & (F.abs(pc) == F.lit(float("inf"))), 0.0).otherwise(pc))
    ahead = w.rowsBetween(0, Window.unboundedFollowing)
    return out.select(
        "date", "Y", *[F.coalesce(F.first(F.col(c), ignorenulls=True).over(ahead), F.lit(0.0)).alias(c) for c in OVERTIME_FEATURES]
    )


def split_by_rows(df: DataFrame, ratio: float = 0.8) -> DataFrame:
    """First floor(n * ratio) rows by date are 'train', the rest 'test' (one row per date)."""
    w = Window.orderBy("date")
    n = F.count(F.lit(1)).over(Window.partitionBy())
    return df.withColumn("_pos", F.row_number().over(w)).withColumn("_n", n).withColumn(
        "split", F.when(F.col("_pos") <= F.floor(F.col("_n") * ratio), "train").otherwise("test")
    ).drop("_pos", "_n")


def overtime_training_set(daily: DataFrame, ratio: float = 0.8) -> DataFrame:
    feats = overtime_window_features(daily)
    feats = feats.withColumns(calendar_columns("date")).withColumns(cyclical_columns("date"))
    return split_by_rows(feats, ratio)


def employee_history_features(roster: DataFrame) -> DataFrame:
    """Extension rate over each rider's 3 and 7 previous roster rows and count
    over 7, the current row excluded (NULL on the first row).  A rider has at
    most one row per date, so each window partition is bounded by the dates."""
    w = Window.partitionBy("employee_id").orderBy("date")
    e = F.col("extended")
    return roster.select(
        "date",
        "employee_id",
        "extended",
        F.avg(e.cast("double")).over(w.rowsBetween(-3, -1)).alias("employee_last_3d_extension_rate"),
        F.avg(e.cast("double")).over(w.rowsBetween(-7, -1)).alias("employee_last_7d_extension_rate"),
        F.sum(e.cast("long")).over(w.rowsBetween(-7, -1)).alias("employee_last_7d_extension_count"),
    )


def previous_day_load(roster: DataFrame) -> DataFrame:
    """Extensions per roster date and those of the previous roster date (0 first)."""
    daily = roster.groupBy("date").agg(F.sum(F.col("extended").cast("long")).alias("extension_load"))
    w = Window.orderBy("date")
    return daily.withColumn("previous_day_extension_load", F.coalesce(F.lag("extension_load", 1).over(w), F.lit(0).cast("long")))


def date_positions(df: DataFrame) -> DataFrame:
    """(date, position from 0, n) over the distinct dates of ``df``."""
    d = df.select("date").distinct()
    w = Window.orderBy("date")
    return d.withColumn("position", F.row_number().over(w) - 1).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy()))


def split_by_dates(df: DataFrame, ratio: float = 0.8) -> DataFrame:
    """Rows on the first floor(d * ratio) distinct dates are 'train', the rest 'test'.

    Only the distinct dates are ranked; the label goes back by a broadcast join.
    """
    pos = date_positions(df)
    lab = pos.select("date", F.when(F.col("position") < F.floor(F.col("n") * ratio), "train").otherwise("test").alias("split"))
    return df.join(bounded_broadcast(lab, MAX_DATES), "date", "left")


def expanding_folds(df: DataFrame, n_splits: int = 5) -> DataFrame:
    """Expanding-window folds over distinct dates: t = n div (n_splits + 1); fold i
    tests positions [n - (n_splits - i) t, n - (n_splits - 1 - i) t) and trains on all earlier."""
    pos = date_positions(df)
    folds = df.sparkSession.range(n_splits).select(F.col("id").cast("int").alias("fold"))
    j = pos.join(F.broadcast(folds), F.lit(True), "inner")
    t = F.floor(F.col("n") / (n_splits + 1))
    start = F.col("n") - (F.lit(n_splits) - F.col("fold")) * t
    end = F.col("n") - (F.lit(n_splits - 1) - F.col("fold")) * t
    role = F.when(F.col("position") < start, "train").when(F.col("position") < end, "test")
    return j.select("fold", "date", role.alias("role")).filter(F.col("role").isNotNull())
