"""Date bucketing and day counts. Every operand is a column name or an SQL expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: str = "date_day") -> Column:
    """Return the first day of the date's month, aliased as ``month_start``."""
    return F.expr(f"trunc({date_col}, 'MONTH') AS month_start")


def week_start(date_col: str = "date_day") -> Column:
    """Return the Monday on or before the date, aliased as ``week_start``."""
    return F.expr(f"trunc({date_col}, 'WEEK') AS week_start")


def is_weekend(date_col: str = "date_day") -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return F.expr(f"weekday({date_col}) >= 5")


def weekday_bitmask(date_col: str = "date_day", where: str = "true") -> Column:
    """Aggregate the dates of matching rows into a bitmask with one bit per day of the week.

    Within one week, the mask's ``bit_count`` is the number of distinct dates. Unlike a distinct
    count, it supports partial aggregation before the shuffle, and two masks can be intersected.
    """
    return F.expr(f"bit_or(if({where}, shiftleft(1, weekday({date_col})), 0))")


def to_utc_date(local_timestamp: str, time_zone: str) -> Column:
    """Convert a local timestamp in ``time_zone`` to a UTC date, ignoring the session time zone."""
    # convert_timezone would also work, but it repeats the time zone lookup for every row.
    seconds_since_year_one = (
        f"bigint({local_timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00')"
    )
    local_as_utc = f"timestamp_seconds({seconds_since_year_one} + unix_date(DATE '0001-01-01') * 86400L)"
    utc_timestamp = f"to_utc_timestamp({local_as_utc}, '{time_zone}')"
    return F.expr(f"date_from_unix_date(floor(unix_seconds({utc_timestamp}) / 86400))")
