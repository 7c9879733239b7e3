"""UTC date and time expressions, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Casting is much faster than parsing with a format string, but alone would also accept a bare year or time of day.
_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?\z"


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def period_number(timestamp_col: str, duration: timedelta) -> Column:
    """Return the index of the fixed-duration period containing each timestamp, counted from the Unix epoch."""
    micros = to_microseconds(duration)
    return F.expr(
        f"(unix_micros(`{timestamp_col}`) - pmod(unix_micros(`{timestamp_col}`), {micros})) div {micros}"
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(
        period_number(timestamp_col, timedelta(days=1)).cast("int")
    )


def utc_minute(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the minute."""
    return F.timestamp_seconds(period_number(timestamp_col, timedelta(minutes=1)) * 60)


def utc_midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time.min, UTC)


def parse_utc(text: Column | str) -> Column:
    """Read a time such as ``2025-06-30T09:15:02.120`` as UTC; null if it is no valid time."""
    return F.when(
        F.rlike(text, F.lit(_ISO_TIME)),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def month_start() -> Column:
    """Return the first day of a mart row's ``order_year`` and ``order_month``, or null for undated orders."""
    return F.make_date("order_year", "order_month", F.lit(1))
