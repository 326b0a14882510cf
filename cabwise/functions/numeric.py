"""Rounding and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(col: Column | str, digits: int) -> Column:
    """Round half to even at ``digits`` decimals, as ``rint(x * 10^n) / 10^n``.

    Spark's ``round`` rounds half up; this matches NumPy-style rounding of the
    scaled binary value, which is what the distance and score outputs use.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def mean_round_even(col: Column | str, in_digits: int, out_digits: int) -> Column:
    """Mean of values that carry ``in_digits`` decimals, rounded half-even to
    ``out_digits`` (an aggregate).

    The values are summed as exact integers and divided once, so a mean that
    lies exactly on a tie stays a tie whatever the summation order, instead
    of drifting a binary ulp either way.  NULL over no values.
    """
    c = F.col(col) if isinstance(col, str) else col
    units = F.sum(F.rint(c * F.lit(float(10 ** in_digits))).cast("long"))
    step = F.count(c) * F.lit(10 ** (in_digits - out_digits))
    return F.rint(units / step) / F.lit(float(10 ** out_digits))


def safe_ratio(num: Column, den: Column, default: Column | float | None = 0.0) -> Column:
    """num / den, or ``default`` when den is NULL or <= 0 (no ANSI error)."""
    d = default if isinstance(default, Column) else F.lit(default)
    return F.when(den > 0, num / den).otherwise(d)


def epoch_micros(col) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz column (order-preserving)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), c)
