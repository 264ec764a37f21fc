"""UTC time buckets computed from epoch microseconds.

Truncating with session-time-zone functions would tie a bucket to the session
setting; epoch arithmetic gives UTC buckets under any session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_floor(ts: Column, seconds: int) -> Column:
    """Timestamp truncated to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_minute(ts: Column) -> Column:
    return utc_floor(ts, 60)


def utc_hour(ts: Column) -> Column:
    return utc_floor(ts, 3600)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
