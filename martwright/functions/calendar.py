"""Calendar arithmetic on dates and ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date, datetime
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    trunc,
    unix_date,
    year,
)

from martwright.functions.columns import ColumnOrName, as_column

Period = Literal["day", "week", "month", "quarter", "year"]
TimestampLike = str | date | datetime

_MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}
# 1970-01-01 was a Thursday, which is weekday 3 when Monday is 0.
_EPOCH_WEEKDAY = 3


def timestamp_literal(timestamp: TimestampLike) -> Column:
    """Return a ``timestamp_ntz`` literal. A date without a time is treated as midnight."""
    return lit(str(timestamp)).cast("timestamp_ntz")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    return truncate_to_period(timestamp, "month")


def truncate_to_period(timestamp: ColumnOrName, period: Period) -> Column:
    """Return the first day of the period containing ``timestamp``. Weeks start on Monday."""
    return (
        truncate_to_day(timestamp)
        if period == "day"
        else trunc(truncate_to_day(timestamp), period)
    )


def period_index(timestamp: ColumnOrName, period: Period) -> Column:
    """Return a sequential period index, so calendar offsets can be computed with integer addition."""
    day = truncate_to_day(timestamp)
    if period == "day":
        return unix_date(day)
    if period == "week":
        return floor((unix_date(day) + _EPOCH_WEEKDAY) / 7).cast("int")
    return floor((year(day) * 12 + month(day) - 1) / _MONTHS_PER_PERIOD[period]).cast(
        "int"
    )


def period_start(index: ColumnOrName, period: Period) -> Column:
    """Return the first day of the period identified by a ``period_index`` value."""
    index = as_column(index)
    if period == "day":
        return date_from_unix_date(index)
    if period == "week":
        return date_from_unix_date(index * 7 - _EPOCH_WEEKDAY)
    return add_months(
        lit(date(1970, 1, 1)), index * _MONTHS_PER_PERIOD[period] - 1970 * 12
    )


def date_key(timestamp: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer."""
    day = truncate_to_day(timestamp)
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero and negative if ``end`` is earlier.

    Uses subtraction because ``timestampdiff`` would first convert both values to the session time zone.
    """
    return (as_column(end) - as_column(start)).cast("long")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` value to microseconds since 1970-01-01 00:00."""
    return (
        (as_column(timestamp) - timestamp_literal("1970-01-01")).cast("decimal(20, 6)")
        * 1_000_000
    ).cast("long")
