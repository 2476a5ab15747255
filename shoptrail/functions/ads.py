"""The ad-click line `ts,area,city,user,ad` and the keys derived from a click."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    concat_ws,
    get,
    left,
    lit,
    split,
    substr,
    substring_index,
    timestamp_millis,
    unix_millis,
    when,
)

from shoptrail.functions.text import tokens
from shoptrail.functions.times import date_from_epoch_millis, time_bucket

CLICK_FIELDS = ("ts", "area", "city", "user_id", "ad_id")

# Bans take effect at the boundaries of two-second tumbling windows over queue arrival time.
ARRIVAL_WINDOW_MILLIS = 2_000

# Trailing empty fields are ignored, so a non-comma character must appear after the fourth comma.
_VALID_LINE = r"\A[0-9]{1,13},[^,]*+,[^,]*+,[^,]*+,++[^,]"


def is_valid_line(value: Column) -> Column:
    """Check for at least five fields, starting with epoch milliseconds. Null for null input."""
    return value.rlike(_VALID_LINE)


def extract_line_field(value: Column, position: int) -> Column:
    """Extract a field from a valid line by 1-based position, without splitting the whole line."""
    return substring_index(substring_index(value, ",", position), ",", -1)


def reject_reason(value: Column) -> Column:
    """Return the reason a line fails validation, or null if it is valid."""
    return (
        when(value.isNull(), "null_value")
        .when(array_size(tokens(value)) < len(CLICK_FIELDS), "too_few_fields")
        .when(~is_valid_line(value), "bad_timestamp")
    )


def is_encodable_as_line() -> Column:
    """Check whether the click round-trips through the line format unchanged."""
    text = concat(*CLICK_FIELDS[1:])
    return col("ts").isNotNull() & (col("ad_id") != "") & ~text.rlike("[,\r\n]")


def encode_line() -> Column:
    """Encode the click as a log line without quoting. Filter by `is_encodable_as_line` first."""
    return concat_ws(",", *CLICK_FIELDS)


def click_day(ts: Column) -> Column:
    """Return the UTC date of a click's event time as `yyyy-MM-dd`."""
    return date_from_epoch_millis(ts).cast("string")


def arrival_window_start(received_at: Column) -> Column:
    """Return the start of the two-second window in which the queue received a message."""
    return timestamp_millis(
        time_bucket(unix_millis(received_at), ARRIVAL_WINDOW_MILLIS)
        * ARRIVAL_WINDOW_MILLIS
    )


def counter_key() -> Column:
    """Build the `user:day:ad` key that external stores use for a click counter."""
    return concat_ws(":", "user_id", "day", "ad_id")


def parse_counter_key(key: Column) -> dict[str, Column]:
    """Split a key at its first date so it round-trips through `counter_key`. Accepts any string."""
    parts = split(key, r":(?=\d{4}-\d\d-\d\d:)", 2)
    suffix = get(parts, 1)
    return {
        "user_id": parts[0],
        "day": left(suffix, lit(10)),
        "ad_id": substr(suffix, lit(12)),
    }


def location_key() -> Column:
    """Build the `day:area:city:ad` export key. It is unescaped, so group by the source columns."""
    return concat_ws(":", "day", "area", "city", "ad_id")
