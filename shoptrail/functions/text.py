"""Integer and list parsing, and percentage formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    call_function,
    lit,
    rtrim,
    split,
    transform,
    when,
)

# Published reports format rates with two decimals and no leading zero.
PERCENT_PATTERN = ".00%"


def as_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces; return null otherwise."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("bigint"))


def tokens(text: Column) -> Column:
    """Split on commas without trimming, and drop trailing empty tokens.

    `"1,,2,"` gives `["1", "", "2"]`, `",,"` gives `[]`, `""` gives `[""]` and null stays null.
    """
    stripped = rtrim(text, lit(","))
    only_commas = text.startswith(",") & (stripped == "")
    return when(only_commas, array().cast("array<string>")).otherwise(
        split(stripped, ",")
    )


def distinct_integers(token_array: Column) -> Column:
    """Return the distinct integers in an array of tokens, in order of first occurrence."""
    return array_distinct(array_compact(transform(token_array, as_integer)))


def percent(ratio: Column) -> Column:
    """Format a ratio as a percentage rounded half to even: `.50%`, `3.12%`, `100.00%`."""
    return call_function("format_number", ratio, lit(PERCENT_PATTERN))
