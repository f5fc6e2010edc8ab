"""Date keys and calendar attributes.

Days are keyed by the integer ``yyyyMMdd``; every conversion is a built-in
expression so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F


def date_key(d: Column) -> Column:
    """Date -> bigint ``yyyyMMdd``."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def key_to_date(key: Column) -> Column:
    """``yyyyMMdd`` number -> date, NULL when it is not a real calendar day."""
    text = key.cast("string")
    return F.when(F.length(text) == 8, F.try_to_date(text, "yyyyMMdd"))


def iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text, NULL when it is not a real day."""
    return F.try_to_date(text, "yyyy-MM-dd")


def day_of_week(d: Column) -> Column:
    """Monday = 1 ... Sunday = 7 (``dayofweek`` would start on Sunday)."""
    return (F.weekday(d) + 1).cast("int")


def calendar_columns(d: Column) -> list[Column]:
    """The calendar attributes of ``dim_date`` for a date column."""
    return [
        date_key(d).alias("date_id"),
        d.alias("full_date"),
        day_of_week(d).alias("day_of_week"),
        F.weekofyear(d).cast("int").alias("week_num"),
        F.month(d).cast("int").alias("month_num"),
        F.quarter(d).cast("int").alias("quarter"),
    ]


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(ts) / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def shift_days(d: Column, n) -> Column:
    return F.date_add(d, n)


def days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole second boundaries crossed between two timestamps."""
    return F.unix_seconds(end.cast("timestamp")) - F.unix_seconds(start.cast("timestamp"))


def to_date_value(day) -> dt.date:
    """Accept a date, datetime or ``yyyy-MM-dd`` text and return a date."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def day_range(start, days: int) -> list[dt.date]:
    """The ``days`` consecutive dates beginning at ``start``."""
    first = to_date_value(start)
    return [first + dt.timedelta(days=i) for i in range(days)]


def key_of(day) -> int:
    d = to_date_value(day)
    return d.year * 10000 + d.month * 100 + d.day
