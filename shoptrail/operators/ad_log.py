"""Conversion between ad topic messages and typed clicks, for batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.functions.ads import (
    CLICK_FIELDS,
    click_day,
    encode_line,
    is_encodable_as_line,
    is_valid_line,
    extract_line_field,
    reject_reason,
)

REJECT_SCHEMA = "message_id bigint, value string, reason string"


def parse_clicks(messages: DataFrame) -> DataFrame:
    """Parse valid messages, replacing `value` with `ts, area, city, user_id, ad_id` and `day`.

    String fields are kept verbatim and may be empty. Fields beyond the fifth are ignored.
    """
    value = col("value")
    fields = {
        name: extract_line_field(value, position)
        for position, name in enumerate(CLICK_FIELDS, start=1)
    }
    return (
        messages.filter(is_valid_line(value))
        .withColumns(fields)
        .drop("value")
        .withColumn("ts", col("ts").try_cast("bigint"))
        .withColumn("day", click_day(col("ts")))
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that `parse_clicks` drops, each with its first rejection reason."""
    value = col("value")
    return messages.filter(value.isNull() | ~is_valid_line(value)).select(
        "message_id", value, reject_reason(value).alias("reason")
    )


def encode_clicks(clicks: DataFrame) -> DataFrame:
    """Encode each click as a log line in `value`, dropping clicks that would not round-trip."""
    return clicks.filter(is_encodable_as_line()).withColumn("value", encode_line())
