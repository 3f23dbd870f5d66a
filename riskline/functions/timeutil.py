"""Time expressions that give the same answer in any session time zone.

Every date and hour in this library is a UTC date or hour.  Spark's
``to_date`` and ``date_trunc`` follow the session time zone, so these helpers
work on epoch microseconds instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(ts)
    start = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(F.call_function("div", start, F.lit(MICROS_PER_DAY)).cast("int"))


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the fixed ``seconds``-long UTC interval holding ``ts``."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def as_utc(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Read a time given as a datetime, a date or ISO text as an aware UTC datetime.

    Naive values are taken to be UTC already.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    instant = as_utc(value)
    micros = int((instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def cutoff_date(as_of: dt.datetime | dt.date | str, days: int) -> dt.date:
    """The UTC date ``days`` before the UTC date of ``as_of``."""
    return as_utc(as_of).date() - dt.timedelta(days=days)


def lookback_start(as_of: dt.datetime | dt.date | str, hours: float) -> dt.datetime:
    """``as_of`` minus ``hours``, cut down to whole seconds."""
    start = as_utc(as_of) - dt.timedelta(hours=hours)
    return start.replace(microsecond=0)
