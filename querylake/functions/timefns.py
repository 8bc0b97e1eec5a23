"""Time conversions, all independent of the session time zone.

Dates and midnights are computed from epoch milliseconds so that a non-UTC session zone
cannot move a day boundary (a shifted floor would let the upsert miss stored rows).
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# Accepted backfill periods: a whole number, one space, then day(s) or hour(s).
PERIOD_PATTERN = r"(?i)^\s*(\d+) (day|hour)s?\s*$"


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp, milliseconds kept exactly; NULL stays NULL."""
    return F.timestamp_millis(ms)


def timestamp_to_epoch_ms(ts: Column) -> Column:
    """Timestamp to whole epoch milliseconds, dropping any sub-millisecond part."""
    return F.unix_millis(ts.cast("timestamp"))


def utc_date_of_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant; midnight belongs to its own day."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return utc_date_of_ms(F.unix_millis(ts))


def utc_midnight(ts: Column) -> Column:
    """Midnight UTC that starts the day of ``ts``."""
    return F.timestamp_millis(F.floor(F.unix_millis(ts) / F.lit(MS_PER_DAY)) * F.lit(MS_PER_DAY))


def period_ms(period: Column) -> Column:
    """Length in milliseconds of a backfill period such as '7 days' or '24 hours'; else NULL."""
    n = F.regexp_extract(period, PERIOD_PATTERN, 1)
    unit = F.lower(F.regexp_extract(period, PERIOD_PATTERN, 2))
    ok = period.rlike(PERIOD_PATTERN)
    per_unit = F.when(unit == "day", F.lit(MS_PER_DAY)).otherwise(F.lit(MS_PER_HOUR))
    return F.when(ok, n.cast("long") * per_unit)


def lookback_bound(as_of: Column, period: Column) -> Column:
    """Start of a first load: midnight UTC of ``as_of``'s date minus the backfill period."""
    return F.timestamp_millis(F.unix_millis(utc_midnight(as_of)) - period_ms(period))


# Driver-side twins, for settings that must be checked before any Spark job runs.

def parse_period(period: str | None) -> timedelta | None:
    """Python twin of :func:`period_ms`: the period as a timedelta, or None if malformed."""
    if period is None:
        return None
    m = re.match(r"^\s*(\d+) (day|hour)s?\s*$", period, flags=re.IGNORECASE)
    if not m:
        return None
    n = int(m.group(1))
    return timedelta(days=n) if m.group(2).lower() == "day" else timedelta(hours=n)


def as_utc(value: datetime | str) -> datetime:
    """Read a datetime or ISO string as an aware UTC datetime (naive means UTC)."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def utc_of_micros(micros: int | None) -> datetime | None:
    """The aware UTC datetime of collected epoch microseconds.

    Timestamps are collected as integers because PySpark turns collected timestamps into
    naive datetimes in the time zone of the driver's process."""
    if micros is None:
        return None
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def to_epoch_ms(value: datetime | str) -> int:
    """Whole epoch milliseconds of an instant, truncating sub-millisecond parts."""
    dt = as_utc(value)
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000


def midnight_of(value: datetime | str) -> datetime:
    """Midnight UTC of an instant's date."""
    dt = as_utc(value)
    return dt.replace(hour=0, minute=0, second=0, microsecond=0)


def ts_literal(value: datetime | str) -> Column:
    """A timestamp literal for an instant, built from epoch milliseconds (zone-proof)."""
    return F.timestamp_millis(F.lit(to_epoch_ms(value)))
