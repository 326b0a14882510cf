"""Calendar and cyclical features of a date column."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def day_of_week(d) -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(_c(d))


def week_of_month(d) -> Column:
    return ((F.dayofmonth(_c(d)) - 1) / 7).cast("int") + 1


def is_weekend(d) -> Column:
    return F.weekday(_c(d)) >= 5


def is_month_end(d) -> Column:
    return _c(d) == F.last_day(_c(d))


def calendar_columns(d, as_int_flags: bool = False, day_of_month: bool = True) -> dict[str, Column]:
    """Calendar columns of date ``d``: day_of_week (Monday 0), day_of_month,
    month, ISO week_of_year, week_of_month, is_weekend, is_month_end."""
    flag = (lambda c: c.cast("int")) if as_int_flags else (lambda c: c)
    cols = {"day_of_week": day_of_week(d).cast("int")}
    if day_of_month:
        cols["day_of_month"] = F.dayofmonth(_c(d)).cast("int")
    cols.update(
        {
            "month": F.month(_c(d)).cast("int"),
            "week_of_year": F.weekofyear(_c(d)).cast("int"),
            "week_of_month": week_of_month(d),
            "is_weekend": flag(is_weekend(d)),
            "is_month_end": flag(is_month_end(d)),
        }
    )
    return cols


def cyclical_columns(d) -> dict[str, Column]:
    """sin/cos encodings of day of week (period 7) and month (period 12)."""
    dow = day_of_week(d).cast("double")
    mon = F.month(_c(d)).cast("double")
    two_pi = 2.0 * math.pi
    return {
        "dow_sin": F.sin(F.lit(two_pi) * dow / 7.0),
        "dow_cos": F.cos(F.lit(two_pi) * dow / 7.0),
        "month_sin": F.sin(F.lit(two_pi) * mon / 12.0),
        "month_cos": F.cos(F.lit(two_pi) * mon / 12.0),
    }
