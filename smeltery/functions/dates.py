"""Date column expressions, all independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    dayofmonth,
    lit,
    trunc,
    try_make_timestamp_ntz,
    when,
)


def date_from_int(value: Column) -> Column:
    """Convert an eight-digit yyyyMMdd integer to a date, or null if it is invalid.

    Extracting the parts arithmetically is about three times faster than string parsing, and this
    runs three times per sales line.
    """
    year, month = (
        call_function("div", value, lit(divisor)) for divisor in (10000, 100)
    )
    zero = lit(0)
    midnight = try_make_timestamp_ntz(year, month % 100, value % 100, zero, zero, zero)
    return when(value.between(1000_01_01, 9999_12_31), midnight.cast("date"))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year zero, for computing calendar month differences."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def completed_years(start: Column | str, end: dt.date) -> Column:
    """Return the number of full years from `start` to `end`, as in an age calculation."""
    anniversary = F.month(start) * 100 + dayofmonth(start)
    is_before_anniversary = anniversary > end.month * 100 + end.day
    return end.year - F.year(start) - is_before_anniversary.cast("int")


def timestamp_ntz_literal(timestamp: dt.datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
