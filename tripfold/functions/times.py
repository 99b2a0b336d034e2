"""Trip times: strict parsing into zone-less timestamps and rounding to days.

All expressions are native Spark columns, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout of a trip time: date, a space or 'T', clock time, then an
# optional fraction of one to six digits.
TRIP_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

MICROS_PER_DAY = 86_400_000_000
HALF_DAY_MICROS = MICROS_PER_DAY // 2


def parse_trip_time(text: Column) -> Column:
    """Timestamp (no zone) for a well-formed, real calendar time; null otherwise.

    The pattern fixes the layout; the cast reads both separators and rejects
    impossible dates and hours.
    """
    return F.when(text.rlike(TRIP_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def time_status(text: Column) -> Column:
    """'null' for a missing time, 'ok' for a parseable one, else 'bad'."""
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(parse_trip_time(text).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("bad"))
    )


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts
    )


def epoch_day_nearest(ts: Column) -> Column:
    """Days since 1970-01-01 of the nearest midnight.

    Times before noon keep their date, times after noon take the next one, and
    exactly noon goes to the even day number. Integer arithmetic, so no
    floating-point rounding can move a time across noon.
    """
    us = epoch_micros(ts)
    rem = F.pmod(us, F.lit(MICROS_PER_DAY))
    base = ((us - rem) / F.lit(MICROS_PER_DAY)).cast("long")
    up = (rem > F.lit(HALF_DAY_MICROS)) | (
        (rem == F.lit(HALF_DAY_MICROS)) & (F.pmod(base, F.lit(2)) == F.lit(1))
    )
    return (base + up.cast("long")).cast("int")


def round_to_day(ts: Column) -> Column:
    """Date of the nearest midnight (see :func:`epoch_day_nearest`)."""
    return F.date_add(F.lit("1970-01-01").cast("date"), epoch_day_nearest(ts))


def day_start(day: Column) -> Column:
    """Midnight timestamp (no zone) of a date."""
    return day.cast("timestamp_ntz")
