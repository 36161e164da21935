"""Date and time arithmetic on `timestamp_ntz` columns.

Spark's `date_trunc`, `timestampdiff` and `unix_micros` convert such columns through the session
time zone, which shifts values around DST transitions. These helpers do not depend on that zone.
"""

from calendar import monthrange
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, month, pmod, trunc, year

from tallymill.functions import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // MICROSECOND


def format_duration(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def timestamp_literal(value: date) -> Column:
    """Build a `timestamp_ntz` literal from a datetime, or from a date at midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return call_function("div", as_column(end) - as_column(start), lit(MICROSECOND))


def epoch_micros(time: ColumnOrName) -> Column:
    """Return the microseconds since 1970-01-01 00:00."""
    return micros_between(timestamp_literal(EPOCH), time)


def floor_time(time: ColumnOrName, interval: timedelta) -> Column:
    """Floor `time` to the start of its epoch-aligned bucket of length `interval`."""
    return as_column(time) - lit(MICROSECOND) * pmod(
        epoch_micros(time), lit(to_micros(interval))
    )


def day_of(time: ColumnOrName) -> Column:
    """Return the calendar date of `time`."""
    return as_column(time).cast("date")


def week_of(time: ColumnOrName) -> Column:
    """Return the Monday on or before `time`."""
    return trunc(day_of(time), "week")


def month_of(time: ColumnOrName) -> Column:
    """Return the first day of the month containing `time`."""
    return trunc(day_of(time), "month")


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential month number, for use in window range frames over months."""
    return year(day) * 12 + month(day)


def in_date_range(time: ColumnOrName, first_day: date, last_day: date) -> Column:
    """Check that `time` falls in the inclusive date range. Supports predicate pushdown."""
    time = as_column(time)
    return (time >= timestamp_literal(first_day)) & (
        time < timestamp_literal(last_day) + DAY
    )


def in_month(time: ColumnOrName, day: date) -> Column:
    """Check that `time` is in the same month as `day`. Supports predicate pushdown."""
    _, days_in_month = monthrange(day.year, day.month)
    return in_date_range(time, day.replace(day=1), day.replace(day=days_in_month))
