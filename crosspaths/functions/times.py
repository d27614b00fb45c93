"""Arithmetic on event timestamps, stored as integer Unix epoch seconds (UTC).

A faulty clock can put any 64-bit value in the log, so sums and differences saturate on overflow
instead of failing the job. Nothing here depends on the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    greatest,
    least,
    lit,
    pmod,
    try_add,
    try_subtract,
    try_sum,
    when,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400

MIN_TS = -(2**63)
MAX_TS = 2**63 - 1

# The first and last second of the years 2000 to 2099.
MIN_PLAUSIBLE_TS = 946_684_800
MAX_PLAUSIBLE_TS = 4_102_444_799

NIGHT_START = 22 * HOUR
NIGHT_END = 6 * HOUR


def int_div(value: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating towards zero."""
    return call_function("div", value, lit(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer division by a positive divisor, rounding towards negative infinity."""
    return int_div(value, divisor) - (value % divisor < 0).cast("bigint")


def day_number(ts: Column) -> Column:
    """Return the number of days since the Unix epoch."""
    return floor_div(ts, DAY)


def hour_number(ts: Column) -> Column:
    """Return the number of hours since the Unix epoch."""
    return floor_div(ts, HOUR)


def hour_of_day(ts: Column) -> Column:
    """Return the UTC hour, 0 to 23."""
    return int_div(pmod(ts, lit(DAY)), HOUR)


def is_plausible(ts: Column) -> Column:
    """Return true for a timestamp in the years 2000 to 2099, otherwise false (never null)."""
    return coalesce(ts.between(MIN_PLAUSIBLE_TS, MAX_PLAUSIBLE_TS), lit(False))


def utc_date(ts: Column) -> Column:
    """Return the UTC date, or null if the timestamp is outside the plausible range."""
    return when(is_plausible(ts), date_from_unix_date(int_div(ts, DAY).try_cast("int")))


def shift_timestamp(ts: Column, seconds: int) -> Column:
    """Add a signed offset to a non-null timestamp, saturating on overflow."""
    return coalesce(try_add(ts, lit(seconds)), lit(MAX_TS if seconds > 0 else MIN_TS))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the duration, assuming ``end >= start``; a null end or overflow gives ``MAX_TS``."""
    return coalesce(try_subtract(end, start), lit(MAX_TS))


def sum_seconds(duration: Column) -> Column:
    """Sum non-null, non-negative durations across rows, saturating on overflow."""
    return coalesce(try_sum(duration), lit(MAX_TS))


def night_seconds(start: Column, end: Column) -> Column:
    """Count the seconds between 22:00 and 06:00 in an interval, which may span multiple nights."""

    def cumulative_night_seconds(ts: Column) -> Column:
        second_of_day = pmod(ts, lit(DAY))
        return (
            day_number(ts) * (DAY - NIGHT_START + NIGHT_END)
            + least(second_of_day, lit(NIGHT_END))
            + greatest(second_of_day - NIGHT_START, lit(0))
        )

    return cumulative_night_seconds(end) - cumulative_night_seconds(start)
