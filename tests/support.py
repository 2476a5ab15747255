"""Helpers for building small test datasets and comparing results."""

import io
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from shoptrail import schemas
from shoptrail.operators.actions import conform

NOON = datetime(2019, 7, 20, 12, tzinfo=UTC)
NOON_MILLIS = int(NOON.timestamp() * 1_000)


def make_action(second=0, **overrides):
    """Build a raw action with no action type, `second` seconds after `NOON`; apply `overrides`."""
    action_time = NOON + timedelta(seconds=second)
    return {
        **dict.fromkeys(schemas.ACTIONS.names),
        "date": f"{action_time:%Y-%m-%d}",
        "user_id": "1",
        "session_id": "s",
        "page_id": 1,
        "action_time": f"{action_time:%Y-%m-%d %H:%M:%S}",
        "click_category_id": -1,
        "click_product_id": -1,
        **overrides,
    }


def line(user, ad="1", millis=0, area="north", city="port"):
    """Build an ad-click log line with an event time `millis` milliseconds after `NOON`."""
    return f"{NOON_MILLIS + millis},{area},{city},{user},{ad}"


def messages(values, second=0, first_id=0):
    """Build queue messages with sequential IDs, received `second` seconds after `NOON`."""
    received_at = NOON + timedelta(seconds=second)
    return [
        {"message_id": message_id, "received_at": received_at, "value": value}
        for message_id, value in enumerate(values, first_id)
    ]


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts or tuples using the named table's schema."""
    schema = schemas.TABLES[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, table_name, rows):
    """Build a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.TABLES[table_name]
    )


def make_conformed_df(spark, rows):
    """Build a conformed DataFrame from raw actions."""
    return conform(make_df(spark, "user_visit_action", rows))


def write_shop(data_dir, **tables):
    """Write all tables to `data_dir` as Parquet and return its path; omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def plan_of(rows, mode="simple"):
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain(mode=mode)
    return buffer.getvalue()


def to_tuples(result):
    """Collect DataFrame or Arrow rows as tuples, with lists as tuples and times in naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [map(_normalize_value, column.to_pylist()) for column in table.columns]
    return list(zip(*columns))


def to_multiset(result):
    """Return a Counter of the result's rows for order-independent comparison."""
    return Counter(to_tuples(result))


def assert_rows(result, expected):
    """Assert that rows match `expected` in any order, with 1e-9 relative tolerance for floats."""
    actual_rows = sorted(to_tuples(result), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df, data_dir, query):
    """Assert that a DataFrame's column names, types and rows match a DuckDB query's result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows(actual, to_tuples(expected))


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def _sort_key(row):
    return repr(
        [f"{value:.6g}" if isinstance(value, float) else value for value in row]
    )


def _get_column_types(table):
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type):
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)
