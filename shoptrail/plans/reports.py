"""Jobs that publish the four reports, individually or in a single run.

Each report takes a `store`, normally a `JdbcDatabase`, and returns the rows read back from it.
If no store is given, it publishes to a temporary one.
"""

import logging
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from shoptrail.functions.flows import PURCHASE_FUNNEL
from shoptrail.functions.text import percent
from shoptrail.operators import categories, conditions, regions, trails
from shoptrail.operators.actions import CATEGORY_COLUMNS, conform
from shoptrail.operators.cohorts import (
    CohortBounds,
    select_cohort,
    select_weighted_cohort,
)
from shoptrail.operators.joins import join_lookup
from shoptrail.plans.inputs import STANDARD_COHORT, Shop
from shoptrail.plans.loading import STAR_TABLES
from shoptrail.session import write_concurrently
from shoptrail.sources.report_stores import ReportStore, create_temp_store
from shoptrail.sources.scratch import materialize
from shoptrail.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

TOP_CATEGORIES = "category_top10"
TOP_SESSIONS = "category_top10_session_count"
CONVERSION = "page_conversion_rate"
AREA_PRODUCTS = "area_product_top3"
# Maps each task id in a run to its saved condition.
TASKS = "report_tasks"

# These tables keep their definitions across runs; the others are dropped and recreated.
_KEPT_TABLES = (TOP_CATEGORIES, CONVERSION)
# Cohort columns needed by the category and conversion reports, besides session_id and weight.
_FOR_CATEGORIES = ("kind", *CATEGORY_COLUMNS)
_FOR_CONVERSION = ("action_time", "page_id")


def _materialize_cohort(cohort: DataFrame, *columns: str) -> DataFrame:
    """Materialize a cohort for reuse, so that the log is parsed and joined only once."""
    return materialize(cohort.select("session_id", "weight", *columns), "cohort")


def with_task_id(df: DataFrame, task_id: str | None = None) -> DataFrame:
    """Prepend a constant `task_id` column, generating a UUID if no id is given."""
    return df.select(lit(task_id or str(uuid.uuid4())).alias("task_id"), "*")


def publish(
    store: ReportStore | None, reports: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write reports, keyed by table name, to the store and return the rows read back.

    All reports are materialized before any table is written, so a failure during computation leaves
    the previous reports in place.
    """
    materialized = write_concurrently(lambda table, df: materialize(df, table), reports)
    published = {}
    for table, df in materialized.items():
        store = store or create_temp_store(df.sparkSession)
        write = store.refill if table in _KEPT_TABLES else store.replace
        published[table] = write(table, df)
        _log.info("published %s", table)
    return published


def action_cohort(
    spark: SparkSession,
    data_dir: str,
    bounds: CohortBounds = STANDARD_COHORT,
    database: str | None = None,
) -> DataFrame:
    """Write known users' actions within `bounds` to `action_cohort`, for use by any report."""
    shop = Shop(spark, data_dir)
    cohort = select_cohort(shop.raw_actions(), shop.users(), bounds)
    return Warehouse.open(spark, database).replace("action_cohort", cohort)


def category_top10(
    spark: SparkSession,
    data_dir: str,
    bounds: CohortBounds = STANDARD_COHORT,
    store: ReportStore | None = None,
    task_id: str | None = None,
) -> DataFrame:
    """Publish the cohort's top 10 categories, ranked by clicks, then orders, then payments."""
    top_categories = categories.top_categories(Shop(spark, data_dir).cohort(bounds))
    return publish(store, {TOP_CATEGORIES: with_task_id(top_categories, task_id)})[
        TOP_CATEGORIES
    ]


def category_top_sessions(
    spark: SparkSession,
    data_dir: str,
    bounds: CohortBounds = STANDARD_COHORT,
    store: ReportStore | None = None,
    task_id: str | None = None,
) -> DataFrame:
    """Publish the 10 most active sessions for each of the cohort's top 10 categories."""
    cohort = _materialize_cohort(Shop(spark, data_dir).cohort(bounds), *_FOR_CATEGORIES)
    sessions = categories.top_sessions(cohort, categories.top_categories(cohort))
    return publish(store, {TOP_SESSIONS: with_task_id(sessions, task_id)})[TOP_SESSIONS]


def page_conversion(
    spark: SparkSession,
    data_dir: str,
    bounds: CohortBounds = STANDARD_COHORT,
    flow: Sequence[int] = PURCHASE_FUNNEL,
    store: ReportStore | None = None,
    task_id: str | None = None,
) -> DataFrame:
    """Publish the cohort's conversion rate from each funnel page to the next."""
    cohort = _materialize_cohort(Shop(spark, data_dir).cohort(bounds), *_FOR_CONVERSION)
    rates = trails.compute_flow_conversion(cohort, flow)
    return publish(store, {CONVERSION: with_task_id(rates, task_id)})[CONVERSION]


def area_product_top3(
    spark: SparkSession, data_dir: str, store: ReportStore | None = None
) -> DataFrame:
    """Publish each area's top 3 products by clicks, with a breakdown by city."""
    shop = Shop(spark, data_dir)
    by_city = regions.count_clicks_by_city(
        shop.raw_actions(), shop.cities(), shop.catalogue()
    )
    return publish(store, {AREA_PRODUCTS: regions.top_products_per_area(by_city)})[
        AREA_PRODUCTS
    ]


def run_reports(
    warehouse: Warehouse,
    store: ReportStore | None,
    bounds: CohortBounds = STANDARD_COHORT,
    flow: Sequence[int] = PURCHASE_FUNNEL,
    task_id: str | None = None,
) -> dict[str, DataFrame]:
    """Build and publish all four reports from warehouse tables.

    The first three share a task id and a materialized cohort; the area report reads all actions.
    """
    task_id = task_id or str(uuid.uuid4())
    actions = warehouse.read("user_visit_action")
    cohort = select_weighted_cohort(actions, warehouse.read("user_info"), bounds)
    cohort = _materialize_cohort(cohort, *_FOR_CATEGORIES, *_FOR_CONVERSION)
    top_categories = materialize(categories.top_categories(cohort), "top_categories")
    reports = {
        TOP_CATEGORIES: with_task_id(top_categories, task_id),
        TOP_SESSIONS: with_task_id(
            categories.top_sessions(cohort, top_categories), task_id
        ),
        CONVERSION: with_task_id(trails.compute_flow_conversion(cohort, flow), task_id),
        AREA_PRODUCTS: _build_area_report(warehouse),
    }
    return publish(store, reports)


def offline_report_run(
    spark: SparkSession,
    data_dir: str,
    bounds: CohortBounds = STANDARD_COHORT,
    flow: Sequence[int] = PURCHASE_FUNNEL,
    database: str | None = None,
    store: ReportStore | None = None,
    task_id: str | None = None,
) -> DataFrame:
    """Publish all four reports in one run and return the union of their rows.

    Input tables are read by name from `database`. If it is omitted, the tables in `data_dir` are
    registered as external tables in a new database, without copying the data.
    """
    warehouse = _prepare_warehouse(Shop(spark, data_dir), database)
    return _union_reports(run_reports(warehouse, store, bounds, flow, task_id))


def run_saved_reports(
    warehouse: Warehouse,
    store: ReportStore | None,
    saved_conditions: DataFrame,
    condition_ids: Sequence[int] | None = None,
    task_id: str | None = None,
) -> dict[str, DataFrame]:
    """Build and publish reports for some or all saved conditions, sharing passes over the data.

    Each condition's task id is `<run task id>-<condition id>`, and `TASKS` records the mapping.
    The area report is built once. An unknown condition id raises `ValueError`.
    """
    if condition_ids is not None:
        saved_conditions = saved_conditions.filter(
            col("condition_id").isin(list(condition_ids))
        )
        if unknown := set(condition_ids) - {
            row.condition_id for row in saved_conditions.collect()
        }:
            raise ValueError(f"no saved conditions with the ids {sorted(unknown)}")
    id_col = concat_ws("-", lit(task_id or str(uuid.uuid4())), "condition_id").alias(
        "task_id"
    )
    actions = warehouse.read("user_visit_action")
    inputs = conform(actions), warehouse.read("user_info"), saved_conditions
    top_categories = materialize(
        conditions.top_categories_per_condition(*inputs), "top_categories"
    )
    sessions = conditions.top_sessions_per_condition(*inputs, top_categories)
    steps = conditions.conversion_per_condition(*inputs)
    reports = {
        TASKS: saved_conditions.select(id_col, "condition_id"),
        TOP_CATEGORIES: top_categories.select(
            id_col, "category_id", *categories.COUNT_COLUMNS
        ),
        TOP_SESSIONS: sessions.select(
            id_col, "category_id", "session_id", "click_count"
        ),
        CONVERSION: steps.select(
            id_col, "page_flow", percent(steps.rate).alias("conversion_rate")
        ),
        AREA_PRODUCTS: _build_area_report(warehouse),
    }
    return publish(store, reports)


def condition_report_run(
    spark: SparkSession,
    data_dir: str,
    condition_ids: Sequence[int] | None = None,
    database: str | None = None,
    store: ReportStore | None = None,
    task_id: str | None = None,
) -> DataFrame:
    """Publish reports for saved conditions (all by default) and return the union of their rows."""
    shop = Shop(spark, data_dir)
    warehouse = _prepare_warehouse(shop, database)
    reports = run_saved_reports(
        warehouse, store, shop.conditions(), condition_ids, task_id
    )
    tasks = reports.pop(TASKS)
    df = _union_reports(reports)
    return join_lookup(df, tasks, ["task_id"], "left").select(
        "condition_id", *df.columns
    )


def _prepare_warehouse(shop: Shop, database: str | None) -> Warehouse:
    warehouse = Warehouse.open(shop.spark, database)
    if database is None:
        for table in STAR_TABLES:
            warehouse.attach(table, shop.path(table))
    return warehouse


def _build_area_report(warehouse: Warehouse) -> DataFrame:
    tables = map(warehouse.read, ("user_visit_action", "city_info", "product_info"))
    return regions.top_products_per_area(regions.count_clicks_by_city(*tables))


def _union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    column_mapping = {
        **dict.fromkeys(("category_id", "page_flow", "area"), "item"),
        **dict.fromkeys(("session_id", "product_name"), "detail"),
        **dict.fromkeys(("conversion_rate", "remark"), "note"),
    }
    report_dfs = [
        df.withColumnsRenamed(column_mapping).withColumn("report", lit(table))
        for table, df in reports.items()
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
    return unioned.select(
        "report", "task_id", "item", "detail", *categories.COUNT_COLUMNS, "note"
    )
