"""Data quality checks for the raw action log: format validation and referential integrity."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    col,
    count,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from shoptrail import schemas
from shoptrail.functions.actions import is_click, is_product_click
from shoptrail.functions.text import as_integer, tokens
from shoptrail.functions.times import as_date, as_time
from shoptrail.operators.actions import LIST_COLUMNS
from shoptrail.operators.joins import join_lookup
from shoptrail.sources.scratch import materialize

DUPLICATE_ROW_RULE = "repeated_row"


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per column, reading each column once."""
    columns_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        columns_by_type[dtype].append(name)
    return reduce(
        DataFrame.union,
        (
            _profile_same_type_columns(df, columns)
            for columns in columns_by_type.values()
        ),
    )


def _profile_same_type_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Profile same-type columns by unpivoting, which is far cheaper than many distinct counts."""
    unpivoted = df.select(posexplode(array(*columns)).alias("position", "value"))
    # Add a zero-count row per column so that every column is reported even for an empty table.
    positions = df.sparkSession.range(len(columns), numPartitions=1)
    return (
        unpivoted.groupBy("position", "value")
        .count()
        .union(positions.select("id", lit(None), lit(0)))
        .groupBy("position")
        .agg(
            get(lit(columns), col("position")).alias("column_name"),
            F.sum("count").alias("row_count"),
            F.sum(when(col("value").isNull(), col("count")).otherwise(0)).alias(
                "null_count"
            ),
            count("value").alias("distinct_count"),
        )
        .drop("position")
    )


def _row_rules() -> dict[str, Column]:
    """Return the failure predicate of each row-level rule; a null result counts as a pass."""
    date = col("_date")
    time = col("_time")
    user = col("_user")
    kind_flags = [
        is_click(),
        col("order_category_ids").isNotNull(),
        col("pay_category_ids").isNotNull(),
    ]
    invalid_list_flags = [
        exists(tokens(col(name)), lambda token: as_integer(token).isNull())
        for name in LIST_COLUMNS
    ]
    return {
        "bad_date": date.isNull(),
        "bad_time": time.isNull(),
        "date_mismatch": date != time.cast("date"),
        "bad_user": user.isNull(),
        "unknown_user": user.isNotNull() & col("_stray_user"),
        "no_session": coalesce("session_id", lit("")) == "",
        "unknown_city": col("_stray_city"),
        "unknown_product": is_product_click() & col("_stray_product"),
        "mixed_kind": sum(flag.cast("int") for flag in kind_flags) >= 2,
        "bad_list": greatest(*invalid_list_flags),
    }


def validate_actions(
    raw_actions: DataFrame, users: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Add `failed_rules` (empty for valid rows) and `copies` (the input rows each row represents).

    Identical rows are validated once. The first occurrence produces one row, and its duplicates
    collapse into a second that also fails `repeated_row`, so any number of resends yields two rows.
    """
    parsed_cols = {
        "_date": as_date(col("date")),
        "_time": as_time(col("action_time")),
        "_user": as_integer(col("user_id")),
    }
    deduplicated = raw_actions.groupBy(*schemas.ACTIONS.names).agg(
        count("*").alias("_total")
    )
    deduplicated = deduplicated.withColumns(parsed_cols)
    dimensions = [
        ("_stray_user", "_user", users.select("user_id")),
        ("_stray_city", "city_id", cities.select("city_id")),
        ("_stray_product", "click_product_id", products.select("product_id")),
    ]
    # Unmatched keys are usually few enough to broadcast, which avoids shuffling the wide rows.
    for flag_col, key, dimension_keys in dimensions:
        action_keys = raw_actions.withColumns(parsed_cols).select(key).distinct()
        unmatched_keys = action_keys.join(
            dimension_keys.toDF(key), key, "left_anti"
        ).withColumn(flag_col, lit(True))
        deduplicated = join_lookup(
            deduplicated, materialize(unmatched_keys, "stray_keys"), [key], "left"
        )

    duplicate_count = col("_total") - 1
    is_duplicate = col("_part") == 1
    rules = {**_row_rules(), DUPLICATE_ROW_RULE: is_duplicate}
    failed_rules = array_remove(
        array(
            *(when(predicate, name).otherwise("") for name, predicate in rules.items())
        ),
        "",
    )
    return deduplicated.withColumn(
        "_part", explode(sequence(lit(0), least(duplicate_count, lit(1))))
    ).select(
        *schemas.ACTIONS.names,
        failed_rules.alias("failed_rules"),
        when(is_duplicate, duplicate_count).otherwise(1).alias("copies"),
    )


def count_failures_by_rule(validated: DataFrame) -> DataFrame:
    """Count failed rows per rule in `validate_actions` output, including rules with no failures."""

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("copies"))), lit(0))

    failure_counts = [
        struct(
            lit(rule).alias("rule"),
            count_rows_where(array_contains("failed_rules", rule)).alias("failed_rows"),
        )
        for rule in (*_row_rules(), DUPLICATE_ROW_RULE)
    ]
    totals = validated.agg(
        array(*failure_counts).alias("tallies"),
        count_rows_where(lit(True)).alias("total_rows"),
    )
    return totals.select(inline("tallies"), "total_rows")
