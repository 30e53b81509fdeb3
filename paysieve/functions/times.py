"""Time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Sentinel upper and lower bounds for all real timestamps, in epoch microseconds.
MAX_TIME_MICROS = 1 << 60
MIN_TIME_MICROS = -MAX_TIME_MICROS


def to_micros(duration: timedelta) -> int:
    """Convert a duration to an exact number of microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def dates_between(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def add_duration(time_col: str, duration: timedelta) -> Column:
    """Add ``duration`` to a timestamp. Unlike adding calendar days, this is unaffected by daylight saving."""
    return F.col(time_col) + F.make_interval(secs=F.lit(duration.total_seconds()))


def add_micros(time_col: str, microseconds: int) -> Column:
    """Add the given number of microseconds to a timestamp."""
    return (
        F.timestamp_micros(F.unix_micros(time_col) + microseconds)
        if microseconds
        else F.col(time_col)
    )


def get_watermark_offset(step: timedelta = DAY) -> int:
    """Return about 3,000 years in microseconds, rounded up to a multiple of ``step`` to keep windows aligned."""
    alignment_micros = math.lcm(to_micros(step), 1000)
    return -(-to_micros(3000 * 365 * DAY) // alignment_micros) * alignment_micros


def with_watermark(
    df: DataFrame, time_col: str, delay: timedelta, offset_micros: int
) -> DataFrame:
    """Shift ``time_col`` forward by ``offset_micros`` and watermark it; callers must shift results back.

    Spark's initial watermark is the epoch, so it would otherwise drop on-time rows at or before the epoch.
    """
    return df.withColumn(time_col, add_micros(time_col, offset_micros)).withWatermark(
        time_col, format_interval(delay)
    )


def floor_time(time_col: Column | str, window_duration: timedelta) -> Column:
    """Floor a timestamp to the start of its epoch-aligned window. Unlike ``window``, keeps null timestamps."""
    epoch_micros = F.unix_micros(time_col)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(window_duration)))
    )


def utc_date(time_col: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time_col) / DAY.total_seconds()).cast("int")
    )


def explode_window_deltas(time_col: str, window_duration: timedelta) -> Column:
    """Explode each row into two deltas: ``_step`` 1 at its timestamp and -1 after ``window_duration``.

    ``_at`` is the time of the delta in epoch microseconds. A running sum over the deltas equals a
    sliding-window sum over the rows, at a cost independent of the window duration.
    """
    deltas = [
        F.struct(
            (F.unix_micros(time_col) + offset_micros).alias("_at"),
            F.lit(step).alias("_step"),
        )
        for offset_micros, step in ((0, 1), (to_micros(window_duration), -1))
    ]
    return F.inline(F.array(*deltas))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
