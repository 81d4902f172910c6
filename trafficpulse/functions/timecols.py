"""Exact integer time arithmetic on timestamp columns.

Times are handled as epoch microseconds (``unix_micros``) and ticks as integer indexes
``floor(micros / tick_us)``; a tick index ``T`` labels the interval that ends at
``T * tick``.  Integer arithmetic keeps window edges exact, which floating point
seconds would not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros(ts: Column | str) -> Column:
    """Epoch microseconds of a timestamp column."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def floor_div(value: Column, divisor: int) -> Column:
    """Integer floor division, exact for negative values too."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def tick_index(ts: Column | str, tick_us: int) -> Column:
    """Index of the tick interval ``[i * tick, (i + 1) * tick)`` holding ``ts``."""
    return floor_div(micros(ts), tick_us)


def tick_to_ts(tick: Column | str, tick_seconds: int) -> Column:
    """Timestamp of tick index ``tick`` (the end of the interval it labels)."""
    t = F.col(tick) if isinstance(tick, str) else tick
    return F.timestamp_seconds(t * F.lit(tick_seconds))


def truncate_to_millis(ts: Column) -> Column:
    """Truncate a timestamp to millisecond precision."""
    return F.timestamp_millis(F.unix_millis(ts))


def utc_text(ts: Column, fraction_digits: int = 3, sep: str = "T") -> Column:
    """``yyyy-MM-dd<sep>HH:mm:ss.<fraction>`` of a timestamp in UTC, whatever the session
    time zone: the date comes from the day number and the time from integer fields of the
    epoch microseconds, so no zone rules are involved.  The fraction is truncated."""
    us = micros(ts)
    day = floor_div(us, 86_400_000_000)
    of_day = us - day * F.lit(86_400_000_000)

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    hours = floor_div(of_day, 3_600_000_000)
    minutes = floor_div(of_day, 60_000_000) - hours * 60
    seconds = floor_div(of_day, 1_000_000) - floor_div(of_day, 60_000_000) * 60
    fraction = floor_div(F.pmod(of_day, F.lit(1_000_000)), 10 ** (6 - fraction_digits))
    return F.concat(
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"), F.lit(sep),
        two(hours), F.lit(":"), two(minutes), F.lit(":"), two(seconds), F.lit("."),
        F.lpad(fraction.cast("string"), fraction_digits, "0"),
    )


def floor_to(ts: Column, seconds: int) -> Column:
    """``ts`` floored to a multiple of ``seconds`` since the epoch (UTC hours for 3600),
    independent of the session time zone."""
    return F.timestamp_seconds(floor_div(micros(ts), seconds * 1_000_000) * seconds)
