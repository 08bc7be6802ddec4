"""Date and time column expressions. All are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    floor,
    lit,
    make_date,
    pmod,
    year,
)

# A 52-week offset keeps weekdays aligned in year-over-year comparisons.
DAYS_IN_52_WEEKS = 364


def date_key(date_col: Column) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(date_col) * 10000 + F.month(date_col) * 100 + dayofmonth(date_col)


def day_of_week(date_col: Column) -> Column:
    """Return the ISO day of the week (Monday = 1, Sunday = 7)."""
    return F.weekday(date_col) + 1


def is_weekend(date_col: Column) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return day_of_week(date_col) >= 6


def month_name(month: Column) -> Column:
    """Return the full English name for a month number (1-12)."""
    return date_format(make_date(lit(2001), month, lit(1)), "MMMM")


def day_name(weekday: Column) -> Column:
    """Return the full English name for an ISO weekday. Relies on 2001-01-01 being a Monday."""
    return date_format(make_date(lit(2001), lit(1), weekday), "EEEE")


def month_index(date_col: Column) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return year(date_col) * 12 + F.month(date_col) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a :func:`month_index` value."""
    return make_date(floor(index / 12), pmod(index, lit(12)) + 1, lit(1))


def timestamp_ntz_literal(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive datetime or a date (at midnight)."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed between two ``timestamp_ntz`` columns."""
    return (end - start).cast("bigint")
