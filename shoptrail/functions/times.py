"""Strict date parsing and epoch arithmetic.

The logs are written in UTC, and nothing here depends on the session's time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, floor, when

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
MINUTE_MILLIS = 60_000
HOUR_MILLIS = 1_000 * HOUR_SECONDS
DAY_MILLIS = 1_000 * DAY_SECONDS

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def as_date(text: Column) -> Column:
    """Strictly parse a `yyyy-MM-dd` date, returning null if it is invalid."""
    return when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def as_time(text: Column) -> Column:
    """Strictly parse a `yyyy-MM-dd HH:mm:ss` timestamp, returning null if it is invalid."""
    return when(
        text.rlike(_DATE_PATTERN + r" \d\d:\d\d:\d\d\z"), text.try_cast("timestamp_ntz")
    )


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp without time zone to epoch seconds."""
    return (timestamp - expr(_EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp without time zone. Inverse of `to_epoch_seconds`."""
    return expr(_EPOCH) + seconds * expr("INTERVAL '1' SECOND")


def time_bucket(epoch_time: Column, bucket_size: int) -> Column:
    """Return the index of the bucket containing `epoch_time`. Both arguments use the same unit."""
    return floor(epoch_time / bucket_size)


def date_from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(time_bucket(millis, DAY_MILLIS).cast("int"))


def date_from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(time_bucket(seconds, DAY_SECONDS).cast("int"))
