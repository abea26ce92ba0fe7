"""Time buckets and calendar fields in UTC.

All functions operate on epoch microseconds, so results are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    month,
    pmod,
    quarter,
    timestamp_micros,
    unix_micros,
    weekday,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_SATURDAY = 5


def to_micros(interval: timedelta) -> int:
    """Convert `interval` to microseconds."""
    return interval // MICROSECOND


def count_whole_intervals(duration_micros: Column, interval: timedelta) -> Column:
    """Return the number of whole intervals in a duration given in microseconds."""
    return call_function("div", duration_micros, lit(to_micros(interval)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact time from `start` to `end` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def micros_since_bucket_start(stamp: Column | str, interval: timedelta) -> Column:
    """Return the timestamp's offset in microseconds within its bucket of length `interval`."""
    return pmod(unix_micros(stamp), to_micros(interval))


def floor_time(stamp: Column | str, interval: timedelta) -> Column:
    """Round the timestamp down to the start of its bucket of length `interval`."""
    return timestamp_micros(
        unix_micros(stamp) - micros_since_bucket_start(stamp, interval)
    )


def bucket_number(stamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the timestamp's bucket of length `interval`, counted from the epoch."""
    return count_whole_intervals(
        unix_micros(stamp) - micros_since_bucket_start(stamp, interval), interval
    )


def shift_time(stamp: Column | str, interval: timedelta) -> Column:
    """Add `interval` to the timestamp."""
    return timestamp_micros(unix_micros(stamp) + to_micros(interval))


def next_quarter_hour(stamp: Column | str) -> Column:
    """Return the first quarter-hour boundary strictly after the timestamp: 14:14 gives 14:15, 14:15 gives 14:30."""
    return shift_time(floor_time(stamp, QUARTER_HOUR), QUARTER_HOUR)


def utc_date(stamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(bucket_number(stamp, DAY).cast("int"))


def utc_hour(stamp: Column | str) -> Column:
    """Return the hour of the day, 0 to 23."""
    return count_whole_intervals(micros_since_bucket_start(stamp, DAY), HOUR).cast(
        "int"
    )


def utc_minute(stamp: Column | str) -> Column:
    """Return the minute of the hour, 0 to 59."""
    return count_whole_intervals(micros_since_bucket_start(stamp, HOUR), MINUTE).cast(
        "int"
    )


def utc_second(stamp: Column | str) -> Column:
    """Return the second of the minute, truncating fractional seconds."""
    return count_whole_intervals(micros_since_bucket_start(stamp, MINUTE), SECOND).cast(
        "int"
    )


def utc_weekday(stamp: Column | str) -> Column:
    """Return the day of the week, 0 for Monday to 6 for Sunday."""
    return weekday(utc_date(stamp))


def utc_month(stamp: Column | str) -> Column:
    """Return the month, 1 to 12."""
    return month(utc_date(stamp))


def utc_quarter(stamp: Column | str) -> Column:
    """Return the quarter of the year, 1 to 4."""
    return quarter(utc_date(stamp))


def weekend_flag(stamp: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (utc_weekday(stamp) >= _SATURDAY).cast("int")


_CALENDAR_FIELDS = {
    "date_utc": utc_date,
    "hour_utc": utc_hour,
    "minute_utc": utc_minute,
    "second_utc": utc_second,
    "hour": utc_hour,
    "minute": utc_minute,
    "weekday": utc_weekday,
    "dayofweek": utc_weekday,
    "day_of_week": utc_weekday,
    "month": utc_month,
    "quarter": utc_quarter,
    "is_weekend": weekend_flag,
}

STORED_CALENDAR_FIELDS = ("date_utc", "hour_utc", "minute_utc", "second_utc")


def calendar_columns(stamp: Column | str, *field_names: str) -> dict[str, Column]:
    """Return the requested calendar fields of a timestamp as a mapping for `withColumns`."""
    return {name: _CALENDAR_FIELDS[name](stamp) for name in field_names}
