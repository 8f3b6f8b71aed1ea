"""Date and time expressions for wall-clock timestamps.

All timestamps are ``timestamp_ntz`` and are never converted to a time-zone-aware type, so results
are independent of the session time zone, even for times inside a daylight-saving gap.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    pmod,
    replace,
    timestamp_add,
    trunc,
)

TimestampLike = str | date | datetime
ColumnLike = Column | str

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def as_column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def parse_moment(value: TimestampLike) -> datetime:
    """Parse a date or timestamp option into a naive datetime.

    Raises ``ValueError`` if the value is not in ISO 8601 format or includes a time zone.
    """
    parsed = datetime.fromisoformat(str(value))
    if parsed.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {value!r}")
    return parsed


def timestamp_ntz_literal(value: TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would read a datetime in the local time zone."""
    return lit(parse_moment(value).isoformat()).cast("timestamp_ntz")


def integer_divide(dividend: ColumnLike, divisor: int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def to_utc(local_time: ColumnLike, offset_seconds: ColumnLike) -> Column:
    """Convert a local timestamp to UTC, given its offset in seconds east of UTC."""
    return timestamp_add("SECOND", -as_column(offset_seconds).cast("long"), local_time)


def tz_offset_hours(offset_seconds: ColumnLike) -> Column:
    """Convert a UTC offset to whole hours, wrapped at the date line into the range -12..11."""
    return pmod(integer_divide(offset_seconds, SECONDS_PER_HOUR) + 12, 24) - 12


def interval_seconds(interval: ColumnLike) -> Column:
    """Convert a day-time interval to seconds, truncated toward zero."""
    return as_column(interval).cast("interval second").cast("long")


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    return interval_seconds(as_column(end) - as_column(start))


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return elapsed 24-hour days, truncated toward zero. ``datediff`` counts calendar days."""
    return integer_divide(seconds_between(start, end), SECONDS_PER_DAY)


def epoch_seconds(time: ColumnLike) -> Column:
    return seconds_between(timestamp_ntz_literal("1970-01-01"), time)


def iso_text(time: ColumnLike) -> Column:
    """Format a timestamp as ISO 8601 without a time zone, such as ``2015-10-01T00:00:00``."""
    return replace(as_column(time).cast("string"), lit(" "), lit("T"))


def truncate_to_month(time: ColumnLike) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(as_column(time).cast("date"), "month")


def truncate_to_quarter(time: ColumnLike) -> Column:
    """Return the first day of the timestamp's quarter."""
    return trunc(as_column(time).cast("date"), "quarter")
