"""Export jobs that each write one dataset to one type of sink and read it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.operators import bans, categories, regions
from shoptrail.operators.cohorts import CohortBounds, select_cohort
from shoptrail.plans.inputs import STANDARD_COHORT, Shop
from shoptrail.sources.report_stores import ReportStore, create_temp_store
from shoptrail.sources.scratch import checkpoint, make_scratch_path
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming import blacklist


def catalog_scan(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Read the action log through the catalog, registering the table first if it is missing."""
    warehouse = Warehouse.open(spark, database)
    table = "user_visit_action"
    if not warehouse.has(table):
        warehouse.attach(table, Shop(spark, data_dir).path(table))
    return warehouse.read(table)


def table_replace(
    spark: SparkSession,
    data_dir: str,
    table: str = "product_info",
    database: str | None = None,
) -> DataFrame:
    """Overwrite a warehouse table with the corresponding source table in `data_dir`."""
    return Warehouse.open(spark, database).replace(
        table, Shop(spark, data_dir).read_checked(table)
    )


def cohort_checkpoint(
    spark: SparkSession, data_dir: str, bounds: CohortBounds = STANDARD_COHORT
) -> DataFrame:
    """Return the cohort backed by a reliable checkpoint, for repeated interactive queries."""
    shop = Shop(spark, data_dir)
    return checkpoint(select_cohort(shop.raw_actions(), shop.users(), bounds))


def jdbc_overwrite(
    spark: SparkSession, data_dir: str, store: ReportStore | None = None
) -> DataFrame:
    """Drop and recreate the JDBC table `city_traffic` with the area and city rollup."""
    shop = Shop(spark, data_dir)
    rollup = regions.compute_traffic_rollup(shop.actions(), shop.cities())
    return (store or create_temp_store(spark)).replace("city_traffic", rollup)


def jdbc_truncate_load(
    spark: SparkSession, data_dir: str, store: ReportStore | None = None
) -> DataFrame:
    """Truncate and reload the JDBC table `category_counts`, preserving its definition."""
    counts = categories.count_by_category(Shop(spark, data_dir).actions())
    return (store or create_temp_store(spark)).refill("category_counts", counts)


def blacklist_table(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Add manual and click-threshold bans to the blacklist table and read it back."""
    shop = Shop(spark, data_dir)
    table = blacklist.blacklist_table(
        spark, table_path or make_scratch_path(spark, "blacklist")
    )
    banned_users = bans.banned_users(
        bans.count_daily_clicks(shop.ad_clicks()), shop.manual_bans()
    )
    blacklist.add_bans(
        table, banned_users.withColumn("banned_at", lit(None).cast("timestamp"))
    )
    return table.read().select("user_id", "origin")
