"""Calendar and elapsed-time expressions over naive timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000.0
_MICROS_PER_HOUR = 3_600_000_000.0


def day_of(ts: Column) -> Column:
    """The calendar day of a timestamp (midnight truncation) as a date."""
    return ts.cast("date")


def month_start(day: Column) -> Column:
    """The first day of the month of a date."""
    return F.trunc(day, "month")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", start, end)


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, floored: 6 hours early is -1 and
    23:00 to 01:00 the next day is 0. NULL if either timestamp is NULL."""
    return F.floor(elapsed_micros(start, end) / F.lit(_MICROS_PER_DAY))


def elapsed_hours(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end`` (negative allowed)."""
    return elapsed_micros(start, end) / F.lit(_MICROS_PER_HOUR)


def calendar_columns(day: Column) -> list[Column]:
    """The calendar attributes of a date, in dimension order.

    ``week`` is the ISO-8601 week while ``year`` stays the calendar year, and
    ``day_of_week`` counts Monday 0 to Sunday 6. Names are English full names.
    """
    weekday = F.weekday(day)
    return [
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.weekofyear(day).alias("week"),
        weekday.alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        (weekday >= F.lit(5)).alias("is_weekend"),
    ]
