"""Time-of-day columns.

Shift, appointment and request times arrive as wall-clock text ``HH:MM`` or
``HH:MM:SS``. Everything downstream works in integer seconds since midnight,
which keeps arithmetic, comparisons and Parquet writes inside Spark's
built-in (code-generated) expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes: two-digit hour 00-23, minutes and optional seconds 00-59.
TIME_OF_DAY_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?\z"

SECONDS_PER_DAY = 86400


def tod_seconds(col: Column | str) -> Column:
    """Seconds since midnight of ``HH:MM[:SS]`` text; NULL for anything else."""
    c = F.col(col) if isinstance(col, str) else col
    # One pattern check; the accepted shapes have fixed positions.
    seconds = (
        F.substring(c, 1, 2).cast("int") * 3600
        + F.substring(c, 4, 2).cast("int") * 60
        + F.when(F.length(c) == 8, F.substring(c, 7, 2).cast("int")).otherwise(F.lit(0))
    )
    return F.when(c.rlike(TIME_OF_DAY_PATTERN), seconds).cast("int")


def seconds_of_timestamp(col: Column | str) -> Column:
    """Seconds since midnight of a (wall-clock) timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)).cast("int")


def at_time_of_day(date_col: Column | str, seconds_col: Column | str) -> Column:
    """Local timestamp (no zone) of a date plus seconds since its midnight."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    s = F.col(seconds_col) if isinstance(seconds_col, str) else seconds_col
    return F.timestamp_add("SECOND", s, d.cast("timestamp_ntz"))


def weekday_sunday0(date_col: Column | str) -> Column:
    """Weekday of a date with Sunday 0 through Saturday 6."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.dayofweek(d) - 1).cast("int")
