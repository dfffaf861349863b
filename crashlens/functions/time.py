"""UTC calendar fields computed from absolute time, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.text import col

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
LATE_REPORT_HOURS = 720  # a report is late when it arrives more than 30 days after the crash


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / MICROS_PER_DAY).cast("int"))


def utc_hour(c: str | Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(col(c)) / MICROS_PER_HOUR), 24).cast("int")


def utc_weekday(c: str | Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(utc_date(c)) + 1).cast("int")


def utc_month(c: str | Column) -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(utc_date(c), "month")


def utc_year(c: str | Column) -> Column:
    return F.year(utc_date(c))


def micros_between(start: str | Column, end: str | Column) -> Column:
    return F.unix_micros(col(end)) - F.unix_micros(col(start))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed hours as a fraction."""
    return micros_between(start, end) / float(MICROS_PER_HOUR)


def is_late(crash_ts: str | Column, reported_ts: str | Column, hours: int = LATE_REPORT_HOURS) -> Column:
    return micros_between(crash_ts, reported_ts) > hours * MICROS_PER_HOUR


def utc_text(c: str | Column) -> Column:
    """The instant in UTC as ``yyyy-MM-dd HH:mm:ss`` with microseconds, whatever the session's time zone."""
    return F.date_format(F.to_utc_timestamp(col(c), F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")
