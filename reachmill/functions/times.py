"""Date and time expressions for timezone-naive timestamps (``TIMESTAMP_NTZ``).

``date_format``, ``date_trunc`` and ``unix_timestamp`` convert through the session time zone, which
shifts timestamps that fall in a daylight saving gap. These helpers avoid that shift.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachmill.functions import ColumnOrName, as_column


def date_literal(day: date) -> Column:
    return F.expr(f"DATE '{day.isoformat()}'")


def midnight(day: date) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def interval_sql(duration: timedelta) -> str:
    return f"INTERVAL '{duration.total_seconds():f}' SECOND"


def interval(duration: timedelta) -> Column:
    return F.expr(interval_sql(duration))


def within(column_name: str, start: date, end: date) -> Column:
    """Check whether a timestamp is in ``[start, end)``. Supports predicate pushdown."""
    return F.expr(
        f"{column_name} >= TIMESTAMP_NTZ '{start}' AND {column_name} < TIMESTAMP_NTZ '{end}'"
    )


def to_local(utc_timestamp: ColumnOrName, offset_minutes: int) -> Column:
    return as_column(utc_timestamp) + interval(timedelta(minutes=offset_minutes))


def timestamp_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


def time_of_day(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(timestamp_text(timestamp), " ", -1)


def try_parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (as midnight); otherwise return null."""
    well_formed = F.regexp_extract(text, r"^\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z", 0)
    return well_formed.try_cast("timestamp_ntz")


def month_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(F.to_date(timestamp), "month")


def month_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.date_format(F.to_date(timestamp), "yyyy-MM")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return F.trunc(F.to_date(timestamp), "week")


def hour_start(timestamp: ColumnOrName) -> Column:
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def months_apart(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar months, ignoring days: 30 April to 1 June is 2."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def whole_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("bigint")


def exact_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast("double")


def time_since_origin(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to an interval since ``date.min``, for much cheaper arithmetic."""
    return as_column(timestamp) - midnight(date.min)


def bucket_index(elapsed: Column, width: timedelta) -> Column:
    return F.call_function("div", elapsed, interval(width))


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket, numbered chronologically."""
    return bucket_index(time_since_origin(timestamp), width)
