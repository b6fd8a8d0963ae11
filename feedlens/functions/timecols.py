"""UTC calendar arithmetic on timestamp columns that does not depend on the session time zone.

Days, hours and 15-minute buckets are computed from microseconds since the epoch, so a job gives
the same UTC dates whatever ``spark.sql.session.timeZone`` the caller runs with, and every
expression stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_QUARTER_HOUR = 15 * MICROS_PER_MINUTE
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ts: Column | str, step_micros: int) -> Column:
    """The timestamp floored to a multiple of ``step_micros`` since the epoch (UTC)."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(step_micros)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    m = F.unix_micros(_col(ts))
    days = ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def hour_start(ts: Column | str) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def quarter_hour_start(ts: Column | str) -> Column:
    return floor_to(ts, MICROS_PER_QUARTER_HOUR)


def clock_label(ts: Column | str) -> Column:
    """Zero-padded 24-hour 'HH:mm' of a timestamp's UTC clock time."""
    minute_of_day = (F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)) / MICROS_PER_MINUTE).cast("int")
    return F.format_string("%02d:%02d", (minute_of_day / 60).cast("int"), F.pmod(minute_of_day, F.lit(60)))


def date_start(d: Column | str) -> Column:
    """Midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY))


def to_date(value: str | _dt.date) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def to_timestamp(value: str | _dt.datetime) -> _dt.datetime:
    """A timezone-aware UTC datetime; naive input is read as UTC."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def utc_midnight(day: _dt.date) -> _dt.datetime:
    return _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc)


def time_literal(value: _dt.datetime) -> Column:
    """A timestamp literal that means the same instant in any session time zone."""
    micros = int(to_timestamp(value).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def in_utc_days(ts: Column | str, first: _dt.date, last: _dt.date) -> Column:
    """``first <= utc_date(ts) <= last`` written on the raw timestamp, so Parquet statistics prune."""
    lo = time_literal(utc_midnight(first))
    hi = time_literal(utc_midnight(last + _dt.timedelta(days=1)))
    c = _col(ts)
    return (c >= lo) & (c < hi)


def up_to_utc_day(col: str, last: _dt.date) -> Column:
    """Rows at any time up to the end of a UTC day, however early."""
    return F.col(col) < time_literal(utc_midnight(last + _dt.timedelta(days=1)))
