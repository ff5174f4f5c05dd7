"""Timestamp arithmetic and time bucketing in server-local time.

Snapshot times have no time zone. Nothing here converts them to a zoned timestamp, so results never
depend on the session time zone or on daylight saving time.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import as_column, int_div

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Buckets align to the monitored servers' epoch. This matters for widths that do not divide a day evenly.
SQL_SERVER_EPOCH = datetime(1900, 1, 1)
UNIX_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(timestamp_ntz_sql(value))


def timestamp_ntz_sql(value: datetime) -> str:
    return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat()}'"


def elapsed_units(unit: timedelta, start: Column | str, end: Column | str) -> Column:
    """Return the number of whole units from ``start`` to ``end``, truncated toward zero."""
    return int_div(as_column(end) - as_column(start), F.lit(unit))


def time_bucket_index(unit: timedelta | Column, timestamp: Column | str) -> Column:
    """Return the number of whole units since the SQL Server epoch.

    ``unit`` must be a whole number of seconds, given as a timedelta or as a column of seconds.
    The index uses only integer arithmetic, making it the cheapest grouping or join key for time buckets.
    """
    return int_div(
        F.unix_timestamp(timestamp) + (UNIX_EPOCH - SQL_SERVER_EPOCH) // SECOND,
        _to_seconds(unit),
    )


def bucket_index_to_timestamp(unit: timedelta | Column, index: Column | str) -> Column:
    """Return the bucket start time for an index from ``time_bucket_index``."""
    return timestamp_ntz_lit(SQL_SERVER_EPOCH) + F.expr("INTERVAL '1' SECOND") * (
        as_column(index) * _to_seconds(unit)
    )


def boundaries_crossed(
    unit: timedelta, start: Column | str, end: Column | str
) -> Column:
    """Count the unit boundaries between two timestamps, e.g. 10:55 to 11:02 crosses one hour boundary."""
    return time_bucket_index(unit, end) - time_bucket_index(unit, start)


def floor_time(timestamp: Column | str, width: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its bucket of size ``width``."""
    return bucket_index_to_timestamp(width, time_bucket_index(width, timestamp))


def end_of_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the end of the bucket containing ``timestamp``. Interval reports label their rows with this time."""
    return bucket_index_to_timestamp(width, time_bucket_index(width, timestamp) + 1)


def date_of(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def width_of(minutes: int) -> timedelta:
    """Convert ``minutes``, which must be a positive integer, to a bucket width."""
    if not isinstance(minutes, int) or minutes <= 0:
        raise ValueError(
            f"a width must be a positive number of minutes, not {minutes!r}"
        )
    return minutes * MINUTE


def _to_seconds(unit: timedelta | Column) -> Column | int:
    if isinstance(unit, Column):
        return unit
    if unit % SECOND:
        raise ValueError(f"a bucket must be a whole number of seconds, not {unit}")
    return unit // SECOND
