"""Schemas of the shop's input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ACTIONS = _build_schema(
    date=_TEXT,
    user_id=_TEXT,
    session_id=_TEXT,
    page_id=_LONG,
    action_time=_TEXT,
    search_keyword=_TEXT,
    click_category_id=_LONG,
    click_product_id=_LONG,
    order_category_ids=_TEXT,
    order_product_ids=_TEXT,
    pay_category_ids=_TEXT,
    pay_product_ids=_TEXT,
    city_id=_LONG,
)
USERS = _build_schema(
    user_id=_LONG,
    username=_TEXT,
    name=_TEXT,
    age=_INT,
    professional=_TEXT,
    gender=_TEXT,
)
PRODUCTS = _build_schema(product_id=_LONG, product_name=_TEXT, extend_info=_TEXT)
CITIES = _build_schema(city_id=_LONG, city_name=_TEXT, area=_TEXT)
MESSAGES = _build_schema(message_id=_LONG, received_at=_INSTANT, value=_TEXT)
MANUAL_BANS = _build_schema(user_id=_TEXT, added_at=_INSTANT)
STORED_COUNTERS = _build_schema(counter_key=_TEXT, stored_count=_LONG)
CONDITIONS = _build_schema(
    condition_id=_LONG,
    start_date=_TEXT,
    end_date=_TEXT,
    start_age=_INT,
    end_age=_INT,
    professionals=_TEXT,
    city=_TEXT,
    gender=_TEXT,
    keywords=_TEXT,
    category_ids=_TEXT,
    target_page_flow=_TEXT,
)

TABLES = {
    "user_visit_action": ACTIONS,
    "user_info": USERS,
    "product_info": PRODUCTS,
    "city_info": CITIES,
    "ads_log": MESSAGES,
    "manual_bans": MANUAL_BANS,
    "ad_counter_store": STORED_COUNTERS,
    "report_conditions": CONDITIONS,
}


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing or has the wrong data type."""


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate `df` against `schema` and select the declared columns in order.

    Raises `SchemaMismatchError` if a column is missing or has the wrong type.
    """
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    return df.select(*schema.names)
