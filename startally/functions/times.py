"""UTC date and time expressions that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(to_micros(duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")
