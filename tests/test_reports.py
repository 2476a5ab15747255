"""Test the four reports against hand-computed results for a 12-action dataset."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from shoptrail.operators.cohorts import CohortBounds, select_cohort
from shoptrail.operators.regions import build_city_remarks
from shoptrail.plans import categories, loading, reports
from shoptrail.plans.inputs import Shop
from shoptrail.sources.jdbc import JdbcDatabase
from shoptrail.sources.warehouse import Warehouse
from tests.support import make_action, make_arrow_table, assert_rows, make_df, to_tuples

AGE_BOUNDS = CohortBounds(start_age=20, end_age=50)


def test_top_categories_count_duplicate_ids_within_a_list(spark, tiny_shop):
    assert_rows(
        reports.category_top10(spark, tiny_shop, AGE_BOUNDS, task_id="t"),
        [("t", "2", 2, 2, 1), ("t", "1", 2, 1, 0), ("t", "3", 0, 0, 1)],
    )


def test_top_sessions_count_an_action_once_per_category(spark, tiny_shop):
    assert_rows(
        reports.category_top_sessions(spark, tiny_shop, AGE_BOUNDS, task_id="t").drop(
            "task_id"
        ),
        [("1", "s1", 3), ("2", "s2", 3), ("2", "s1", 1), ("3", "s2", 1)],
    )


def test_page_conversion_requires_direct_transitions_and_counts_exit_pages(
    spark, tiny_shop
):
    assert_rows(
        reports.page_conversion(spark, tiny_shop, AGE_BOUNDS, task_id="t"),
        [("t", "1->2", "66.67%"), ("t", "2->3", "50.00%")],
    )


@pytest.mark.parametrize(
    ("flow", "expected"),
    [([2, 9, 2, 9], [("2->9", "50.00%")]), ([1], []), ([], [])],
)
def test_page_conversion_accepts_custom_flow(spark, tiny_shop, flow, expected):
    assert_rows(
        reports.page_conversion(spark, tiny_shop, AGE_BOUNDS, flow).drop("task_id"),
        expected,
    )


def test_area_top_products_keep_ties_and_group_by_name(spark, tiny_shop):
    assert_rows(
        reports.area_product_top3(spark, tiny_shop),
        [
            ("北区", "pen", 5, "港城:80.00%,山城:20.00%,其他:-.00%"),
            ("北区", "cup", 1, "湖城:100.00%,其他:.00%"),
            ("北区", "ink", 1, "山城:100.00%,其他:.00%"),
            ("北区", "mug", 1, "湖城:100.00%,其他:.00%"),
        ],
    )


def test_city_remarks_list_top_two_cities_and_skip_null_names(spark):
    city_counts_df = spark.createDataFrame(
        [
            (1, "a", 2),
            (1, "c", 1),
            (1, "b", 1),
            (2, "a", 1),
            (2, None, 1),
            (3, None, 4),
        ],
        "group int, city_name string, click_count bigint",
    )
    assert_rows(
        build_city_remarks(city_counts_df, ["group"], other_label="rest"),
        [
            (1, 4, "a:50.00%,b:25.00%,rest:25.00%"),
            (2, 2, "a:100.00%,rest:.00%"),
            (3, 4, "rest:100.00%"),
        ],
    )


@pytest.mark.parametrize(
    ("bounds", "pages"),
    [
        (CohortBounds(), [1, 2, 3, 4]),
        (CohortBounds("", None, 0, 0), [1, 2, 3, 4]),
        (CohortBounds(start_date="2019-07-02"), [2, 4]),
        (CohortBounds(end_date=date(2019, 7, 1)), [1]),
        (CohortBounds(end_age=30), [1, 2, 3]),
        (CohortBounds("2019-07-02", "2019-07-01"), []),
    ],
)
def test_bounds_are_inclusive_and_optional(spark, bounds, pages):
    actions = [
        make_action(page_id=1, date="2019-07-01"),
        make_action(page_id=2, date="2019-07-02", user_id=" 01"),
        make_action(page_id=3, date="2019-06-31"),
        make_action(page_id=4, date="2019-07-02", user_id="2"),
        make_action(page_id=5, user_id="3"),
    ]
    users_df = make_df(spark, "user_info", [{"user_id": 1, "age": 30}, {"user_id": 2}])
    cohort_df = select_cohort(
        make_df(spark, "user_visit_action", actions), users_df, bounds
    )
    assert_rows(cohort_df.select("page_id"), [(page,) for page in pages])


def test_invalid_date_bound_raises_value_error(spark, tiny_shop):
    with pytest.raises(ValueError, match="last week"):
        Shop(spark, tiny_shop).cohort(CohortBounds("last week"))


@pytest.mark.parametrize("open_store", [JdbcDatabase.embedded, Warehouse.open])
def test_rerun_overwrites_reports_with_new_task_id(spark, tiny_shop, open_store):
    store = open_store(spark)
    database = Warehouse.open(spark).database
    loading.warehouse_load(spark, tiny_shop, database)

    def run_job():
        rows = to_tuples(
            reports.offline_report_run(spark, "", database=database, store=store)
        )
        task_ids = {task_id for _, task_id, *_ in rows if task_id}
        return task_ids, sorted(repr((report, *rest)) for report, _, *rest in rows)

    (first_ids, first_rows), (second_ids, second_rows) = run_job(), run_job()
    assert len(first_ids) == len(second_ids) == 1
    assert first_ids != second_ids
    assert first_rows == second_rows
    assert len(first_rows) == 13


def test_failed_publish_preserves_existing_reports(spark):
    store = JdbcDatabase.embedded(spark)
    reports.publish(
        store, {reports.TOP_CATEGORIES: spark.range(2), "other": spark.range(2)}
    )
    failing_df = spark.range(3).filter(assert_true(col("id") < 0).isNull())
    with pytest.raises(PySparkException):
        reports.publish(
            store, {reports.TOP_CATEGORIES: spark.range(9), "other": failing_df}
        )
    assert_rows(store.read(reports.TOP_CATEGORIES), [(0,), (1,)])


def test_reports_support_conformed_and_partitioned_action_table(spark, tiny_shop):
    warehouse = Warehouse.open(spark)
    loading.warehouse_load(spark, tiny_shop, warehouse.database)
    reports_from_raw = reports.run_reports(warehouse, None, task_id="t")
    warehouse.replace("user_visit_action", Shop(spark, tiny_shop).actions(), ["date"])
    for table, df in reports.run_reports(warehouse, None, task_id="t").items():
        assert_rows(df, to_tuples(reports_from_raw[table]))


@pytest.fixture
def shop_with_conditions(tiny_shop, tmp_path):
    """Copy tiny_shop with saved conditions: 1 matches users 1 and 2, 2 only user 3, 3 no dates."""
    rows = [
        {
            "condition_id": 1,
            "start_age": 20,
            "end_age": 50,
            "target_page_flow": "1,2,3",
        },
        {
            "condition_id": 2,
            "start_age": 51,
            "start_date": "0001-01-01",
            "end_date": "9999-12-31",
        },
        {"condition_id": 3, "start_date": "2019-07-21", "target_page_flow": "1,2"},
    ]
    data_dir = shutil.copytree(tiny_shop, tmp_path / "shop")
    pq.write_table(
        make_arrow_table("report_conditions", rows),
        data_dir / "report_conditions.parquet",
    )
    return str(data_dir)


def test_top_sessions_are_computed_per_saved_condition(spark, shop_with_conditions):
    assert_rows(
        categories.condition_top_sessions(spark, shop_with_conditions),
        [
            (1, "1", 1, "s1", 3),
            (1, "2", 1, "s2", 3),
            (1, "2", 2, "s1", 1),
            (1, "3", 1, "s2", 1),
            (2, "3", 1, "s3", 2),
        ],
    )


def test_condition_report_run_overwrites_previous_run(spark, shop_with_conditions):
    def run_job(*condition_ids):
        df = reports.condition_report_run(
            spark, shop_with_conditions, condition_ids, store=store
        )
        return df.dropna(subset="task_id").select(
            "condition_id", "item", "detail", "note"
        )

    store = JdbcDatabase.embedded(spark)
    rates_df = run_job(1, 3).dropna(subset="note")
    assert_rows(rates_df, [(1, "1->2", None, "66.67%"), (1, "2->3", None, "50.00%")])
    tasks = dict(to_tuples(store.read(reports.TASKS)))
    assert sorted(tasks.values()) == [1, 3]

    assert_rows(run_job(2, 3), [(2, "3", None, None), (2, "3", "s3", None)])
    assert not tasks.keys() & dict(to_tuples(store.read(reports.TASKS))).keys()
    with pytest.raises(ValueError, match="44"):
        run_job(1, 44)
