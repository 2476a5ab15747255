"""Bringing the raw tables into the warehouse, checking them and keeping them current.

Jobs that write tables take a catalog `database`. Without one they use a new database in the
cluster's shared folder.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit

from shoptrail import maintenance
from shoptrail.operators import quality, regions
from shoptrail.operators.actions import conform, encode
from shoptrail.plans.inputs import STANDARD_COHORT, Shop
from shoptrail.session import write_concurrently
from shoptrail.sources.scratch import cached, make_scratch_path, materialize
from shoptrail.sources.warehouse import Warehouse

STAR_TABLES = ("user_visit_action", "user_info", "product_info", "city_info")


def warehouse_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Overwrite the action fact table and its three dimensions, and profile the stored columns.

    Actions are clustered by date to enable data skipping for reports that filter on date.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse.open(spark, database)
    inputs = {table: shop.read_checked(table) for table in STAR_TABLES}
    clustered_actions = (
        inputs["user_visit_action"]
        .hint("rebalance", "date")
        .sortWithinPartitions("date")
    )
    inputs["user_visit_action"] = clustered_actions
    profiles = [
        quality.profile_columns(stored_df).select(lit(table).alias("table_name"), "*")
        for table, stored_df in write_concurrently(warehouse.replace, inputs).items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def conform_actions(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write the action log as a typed and classified table, partitioned by date."""
    conformed_actions = conform(Shop(spark, data_dir).read_checked("user_visit_action"))
    return Warehouse.open(spark, database).replace(
        "conformed_actions", conformed_actions, ["date"]
    )


def encode_actions(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Export the conformed actions in the 13-column text format for legacy consumers."""
    encoded_actions = encode(Shop(spark, data_dir).actions())
    return Warehouse.open(spark, database).replace("action_export", encoded_actions)


def product_click_star(
    spark: SparkSession, data_dir: str, view: str = "product_click_star"
) -> DataFrame:
    """Register a temp view of product clicks with city, area and product name, for ad hoc SQL."""
    shop = Shop(spark, data_dir)
    clicks = conform(regions.product_clicks(shop.raw_actions()))
    enriched_clicks = regions.with_city_and_product(
        clicks, shop.cities(), shop.catalogue()
    ).select(
        "date",
        "user_id",
        "city_id",
        "city_name",
        "area",
        "product_name",
        "click_product_id",
    )
    enriched_clicks.createOrReplaceTempView(view)
    return spark.table(view)


def action_quality_audit(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Split the action log into clean and quarantine tables, and count failures per rule."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse.open(spark, database)
    validated_actions = quality.validate_actions(
        shop.raw_actions(), shop.users(), shop.cities(), shop.catalogue()
    )
    is_valid = array_size("failed_rules") == 0
    with cached(validated_actions):
        tables = {
            "clean_actions": validated_actions.filter(is_valid).drop(
                "failed_rules", "copies"
            ),
            "quarantined_actions": validated_actions.filter(~is_valid),
            "action_audit": quality.count_failures_by_rule(validated_actions),
        }
        return write_concurrently(warehouse.replace, tables)["action_audit"]


def action_day_reload(
    spark: SparkSession,
    data_dir: str,
    days: tuple[date, date] = STANDARD_COHORT.dates,
    database: str | None = None,
) -> DataFrame:
    """Reload a date range with deduplicated rows, and return daily row counts before and after.

    If `actions_by_day` does not exist, it is first created with a full load.
    """
    raw_actions = Shop(spark, data_dir).raw_actions()
    warehouse = Warehouse.open(spark, database)
    table = "actions_by_day"
    if not warehouse.has(table):
        maintenance.write_partitioned_by_day(warehouse, table, raw_actions)

    def count_rows_per_day(count_col: str) -> DataFrame:
        day = col(maintenance.DAY_PARTITION).alias("date")
        return warehouse.read(table).groupBy(day).agg(count("*").alias(count_col))

    counts_before = materialize(count_rows_per_day("rows_before"), "rows_before")
    maintenance.overwrite_day_partitions(warehouse, table, raw_actions, *days)
    return (
        counts_before.unionByName(
            count_rows_per_day("rows_after"), allowMissingColumns=True
        )
        .groupBy("date")
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows_after").alias("rows_after"),
        )
        .fillna(0)
    )


def category_daily_merge(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Merge new delivery dates into daily category counts, assigning late actions by event date."""
    table = maintenance.open_daily_category_table(
        spark, table_path or make_scratch_path(spark, "daily_categories")
    )
    maintenance.merge_new_dates(table, Shop(spark, data_dir).actions(), deliveries)
    return table.read()
