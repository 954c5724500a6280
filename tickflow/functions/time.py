"""Time expressions that do not depend on the session time zone.

Every bucket and date here is computed from epoch milliseconds or
microseconds, so results are UTC-aligned whatever ``spark.sql.session.timeZone``
is set to.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Bucket widths in seconds, by the names the dashboard uses.
BUCKETS = {"1m": 60, "5m": 300, "1h": 3600, "1d": 86400}


def floor_div(c: Column, d: int) -> Column:
    """Integer floor division, correct for negative values too."""
    return ((c - F.pmod(c, F.lit(d))) / F.lit(d)).cast("long")


# Epoch milliseconds of the years 1 to 9999, the range of calendar dates.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def calendar_ms(ms: Column) -> Column:
    """``ms`` when it is a time of the years 1 to 9999, else null (such as nanoseconds read as milliseconds)."""
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(ms)


def ms_to_second(ms: Column) -> Column:
    """Epoch milliseconds rounded down to the whole second, as a timestamp."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(1000)))


def ms_to_date_string(ms: Column) -> Column:
    """The UTC calendar date of epoch milliseconds as ``yyyy-MM-dd``."""
    days = ((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def ts_date_string(ts: Column) -> Column:
    """The UTC calendar date of a timestamp as ``yyyy-MM-dd``."""
    return ms_to_date_string(F.unix_millis(ts))


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the UTC-aligned bucket of ``seconds`` that holds ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(seconds * 1_000_000)))


def in_range(ts: Column, start=None, end=None) -> Column:
    """``start <= ts <= end``; a missing end leaves that side open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.lit(to_timestamp(start)))
    if end is not None:
        cond = cond & (ts <= F.lit(to_timestamp(end)))
    return cond


def to_timestamp(value) -> _dt.datetime:
    """A range bound as an aware UTC datetime.

    Accepts a datetime (naive means UTC), epoch milliseconds, or ISO text.
    """
    if isinstance(value, _dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
    if isinstance(value, (int, float)):
        return _dt.datetime.fromtimestamp(value / 1000.0, tz=_dt.timezone.utc)
    parsed = _dt.datetime.fromisoformat(str(value))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=_dt.timezone.utc)


def now_ms() -> int:
    """Wall-clock epoch milliseconds, taken once on the Spark driver."""
    return int(_dt.datetime.now(tz=_dt.timezone.utc).timestamp() * 1000)
