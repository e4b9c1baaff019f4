"""Date and time arithmetic on TIMESTAMP_NTZ values. Results are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnLike, as_column


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight on that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_calendar_date(timestamp: ColumnLike) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def is_on_or_before(timestamp: ColumnLike, end_date: date) -> Column:
    """Check whether a timestamp is on or before `end_date`, in a form that supports predicate pushdown."""
    return as_column(timestamp) < timestamp_ntz_literal(end_date + timedelta(days=1))


def in_date_range(timestamp: ColumnLike, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp falls between `start_date` and `end_date`, inclusive."""
    return (
        as_column(timestamp) >= timestamp_ntz_literal(start_date)
    ) & is_on_or_before(timestamp, end_date)


def month_label(timestamp: ColumnLike) -> Column:
    """Format a timestamp as year and month, such as '2025-07'."""
    return F.substring_index(to_calendar_date(timestamp).cast("string"), "-", 2)


def month_of_year(timestamp: ColumnLike) -> Column:
    """Return the zero-padded month, from '01' to '12'."""
    return F.lpad(F.month(to_calendar_date(timestamp)).cast("string"), 2, "0")


def add_seconds(timestamp: ColumnLike, seconds: ColumnLike) -> Column:
    """Add whole seconds to a timestamp. Return null if either input is null."""
    return as_column(timestamp) + as_column(seconds).cast("interval second")


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the exact seconds from `start` to `end` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")
