"""Microsecond-precision UTC timestamp arithmetic, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for `window` and `withWatermark`."""
    return f"{to_micros(duration)} microseconds"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def shift_time(ts: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed offset, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(offset))


def period_start(ts: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(period)))
    )


def period_index(ts: Column | str, period: timedelta) -> Column:
    """Return the index of a timestamp's epoch-aligned period; negative before 1970."""
    return F.call_function(
        "div", F.unix_micros(period_start(ts, period)), F.lit(to_micros(period))
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.pmod(period_index(ts, HOUR), F.lit(24)).cast("int")


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss[.fraction]` in UTC, without trailing zeros or a zone."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch).cast("string")
