"""Time bucketing by arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylayers.functions.eventtime import parse_iso_instant

MINUTE_US = 60 * 1_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def floor_time(ts: Column | str, unit_us: int) -> Column:
    """The epoch-aligned start of the bucket of ``unit_us`` microseconds holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(c)
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(DAY_US)).cast("int"))


def lag_seconds(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in fractional seconds."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000.0)


def utc_instant(value: str | datetime) -> Column:
    """A literal instant: ISO-8601 text (zone-less text is UTC) or a datetime (naive is UTC).

    Unlike casting text to a timestamp, the session time zone never applies.
    """
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
        return F.timestamp_micros(F.lit(delta // timedelta(microseconds=1)))
    return parse_iso_instant(F.lit(str(value)))
