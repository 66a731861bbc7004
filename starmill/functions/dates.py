"""Column expressions for date parsing and calendar arithmetic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days per month in a non-leap year, indexed by month number.
_DAYS_IN_MONTH = "array(0, 31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)"


def date_from_int(date_int: Column) -> Column:
    """Convert a yyyymmdd integer to a date, or null if it is not a valid eight-digit date.

    Arithmetic is several times faster than casting to a string and parsing it,
    and avoids per-row exception handling for invalid values.
    """
    year = (date_int / 10000).cast("int")
    month = (date_int / 100).cast("int") % 100
    day = date_int % 100

    def is_february_29(year_divisor: int) -> Column:
        return date_int % (year_divisor * 10000) == 229

    is_leap_day = is_february_29(4) & (~is_february_29(100) | is_february_29(400))
    is_valid_day = (day > 0) & (
        (day <= F.get(F.expr(_DAYS_IN_MONTH), month)) | is_leap_day
    )
    return F.when(
        date_int.between(10000101, 99991231) & is_valid_day,
        F.make_date(year, month, day),
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of the month."""
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a month index that increases by one per calendar month, across years."""
    return F.year(date_col) * 12 + F.month(date_col)


def months_crossed(start: Column | str, end: Column | str) -> Column:
    """Count month boundaries between two dates; 31 January to 1 February counts as one."""
    return month_number(end) - month_number(start)


def years_crossed(start: Column | str, end: Column | str) -> Column:
    """Count year boundaries between two dates; 31 December to 1 January counts as one."""
    return F.year(end) - F.year(start)


def months_after(base_date: date, months: int) -> Column:
    """Add ``months`` to a literal date; negative values subtract months."""
    return F.add_months(F.lit(base_date), months)
