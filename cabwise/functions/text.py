"""Normalisation of the text codes found in raw extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Logout waves of the transport service and the non-transport marker.
WAVE_0330 = "03:30"
WAVE_0430 = "04:30"
NON_TRANSPORT = "NON_TRANSPORT"
TRANSPORT_SHIFTS = (WAVE_0330, WAVE_0430, NON_TRANSPORT)
NIGHT_WAVES = (WAVE_0330, WAVE_0430)

# Extension plans.
NO_EXTENSION = "NO_EXTENSION"
EXTEND_TO_0430 = "EXTEND_TO_0430"
EXTEND_BEYOND_0630 = "EXTEND_BEYOND_0630"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def name_key(col) -> Column:
    """Join key for names compared ignoring case and surrounding blanks."""
    return F.lower(F.trim(_c(col)))


def normalize_gender(col) -> Column:
    """'female'/'f' -> 'Female', 'male'/'m' -> 'Male' (any case, trimmed), else NULL."""
    k = F.lower(F.trim(_c(col)))
    return F.when(k.isin("female", "f"), F.lit("Female")).when(k.isin("male", "m"), F.lit("Male"))


def normalize_shift(col) -> Column:
    """Trim, zero-pad a one-digit hour ('3:30' -> '03:30'); keep only known waves."""
    t = F.trim(_c(col))
    padded = F.when(t.rlike(r"^[0-9]:[0-9]{2}$"), F.concat(F.lit("0"), t)).otherwise(t)
    return F.when(padded.isin(*TRANSPORT_SHIFTS), padded)


def normalize_clock_text(col) -> Column:
    """Normalise 'H:MM[:SS]' text to 'HH:MM:SS'; other text is only trimmed; NULL stays NULL."""
    t = F.trim(_c(col))
    m = r"^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"
    hh = F.lpad(F.regexp_extract(t, m, 1), 2, "0")
    mm = F.regexp_extract(t, m, 2)
    ss = F.regexp_extract(t, m, 4)
    ss = F.when(ss == "", F.lit("00")).otherwise(ss)
    return F.when(t.rlike(m), F.concat_ws(":", hh, mm, ss)).otherwise(t)


def upper_trim(col) -> Column:
    return F.upper(F.trim(_c(col)))
