"""Conversion between the action log's raw string schema and its typed schema."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, col, lit

from shoptrail import schemas
from shoptrail.functions.actions import NO_CLICK, kind
from shoptrail.functions.text import as_integer, tokens
from shoptrail.functions.times import as_date, as_time

CLICK_COLUMNS = ("click_category_id", "click_product_id")
CATEGORY_COLUMNS = ("click_category_id", "order_category_ids", "pay_category_ids")
LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)

_PARSERS: dict[str, Callable[[Column], Column]] = {
    "date": as_date,
    "user_id": as_integer,
    "action_time": as_time,
    **dict.fromkeys(LIST_COLUMNS, tokens),
}


def parse_columns(actions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse any of the given columns that are still strings. Malformed values become null."""
    dtypes = dict(actions.dtypes)
    return actions.withColumns(
        {
            name: _PARSERS[name](col(name))
            for name in columns
            if dtypes.get(name) == "string"
        }
    )


def conform(actions: DataFrame) -> DataFrame:
    """Convert the action log to typed columns and add each action's `kind`.

    Malformed rows are kept and raise no errors. Missing click ids become -1. Already typed columns
    and extra columns pass through, and only the three category columns are required. Spark parses
    only the columns that are used downstream.
    """
    click_cols = [name for name in CLICK_COLUMNS if name in actions.columns]
    filled_click_ids = {name: coalesce(name, lit(NO_CLICK)) for name in click_cols}
    return parse_columns(
        actions.withColumns({"kind": kind(), **filled_click_ids}), list(_PARSERS)
    )


def encode(actions: DataFrame) -> DataFrame:
    """Convert conformed actions to the storage schema, deriving `date` from `action_time`."""
    action_time = col("action_time")
    encoded_cols = {
        "date": action_time.cast("date").cast("string"),
        "user_id": col("user_id").cast("string"),
        "action_time": action_time.cast("string"),
        **{name: array_join(name, ",") for name in LIST_COLUMNS},
    }
    return actions.withColumns(encoded_cols).select(*schemas.ACTIONS.names)


def row_weight(actions: DataFrame) -> Column:
    """Return the number of source rows each row represents: `weight` if present, otherwise 1."""
    return col("weight") if "weight" in actions.columns else lit(1).cast("bigint")
