"""Calendar parts and English day and month names of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sale_day(ts: Column | str) -> Column:
    """The calendar day of a sale timestamp; the time of day is dropped."""
    return F.to_date(ts)


def day_name(day: Column | str) -> Column:
    """Full English weekday name, 'Monday' … 'Sunday'."""
    return F.date_format(day, "EEEE")


def month_name(day: Column | str) -> Column:
    """Full English month name, 'January' … 'December'."""
    return F.date_format(day, "MMMM")


def calendar_parts(day: Column | str) -> list[Column]:
    """The date dimension's derived columns for a day column."""
    d = F.col(day) if isinstance(day, str) else day
    return [
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        day_name(d).alias("day_name"),
        month_name(d).alias("month_name"),
    ]
