"""Calendar transform primitives.

Each maps a date or timestamp column to a calendar part of its wall-clock
date, with no zone shift. Weekday counts Monday as 0, like ISO weekdays
minus one; ``dayofweek`` would start at Sunday 1. Null gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day(c: Column) -> Column:
    return F.dayofmonth(c)


def week(c: Column) -> Column:
    """ISO 8601 week, 1 to 53."""
    return F.weekofyear(c)


def month(c: Column) -> Column:
    return F.month(c)


def weekday(c: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(c)


def weekend(c: Column) -> Column:
    return F.weekday(c) >= 5


# Name, function and whether the result is categorical (else boolean).
TRANSFORMS = {
    "DAY": (day, "categorical"),
    "WEEK": (week, "categorical"),
    "MONTH": (month, "categorical"),
    "WEEKDAY": (weekday, "categorical"),
    "WEEKEND": (weekend, "boolean"),
}


def week_start(c: Column) -> Column:
    """Monday of the ISO week holding the date of ``c``."""
    return F.date_trunc("week", c).cast("date")
