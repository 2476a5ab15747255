"""Check that query plans avoid unnecessary reads and shuffles."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from shoptrail.graphs import propagation
from shoptrail.operators import bans, categories, regions, trails
from shoptrail.operators.cohorts import filter_by_date_range
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ranking import with_row_index
from shoptrail.plans.inputs import STANDARD_COHORT, Shop
from shoptrail.session import SHUFFLE_SETTING, overridden
from shoptrail.sources.warehouse import Warehouse
from tests.support import assert_rows, plan_of

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def shop(spark, sample_shop):
    return Shop(spark, sample_shop)


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(df, "formatted"))
    return {field.split(":")[0] for schema in schemas for field in schema.split(",")}


def test_cohort_filters_are_pushed_down(shop):
    plan = plan_of(categories.top_categories(shop.cohort(STANDARD_COHORT)), "formatted")
    assert (
        "GreaterThanOrEqual(date,2019-07-17), LessThanOrEqual(date,2019-07-25)" in plan
    )
    assert "GreaterThanOrEqual(age,20), LessThanOrEqual(age,50)" in plan


def test_cohort_date_filter_prunes_partitions(spark, tiny_shop):
    df = Warehouse.open(spark).replace(
        "actions", Shop(spark, tiny_shop).actions(), ["date"]
    )
    plan = plan_of(filter_by_date_range(df, STANDARD_COHORT), "formatted")
    assert re.search(r"PartitionFilters: .*>= 2019-07-17.*<= 2019-07-25", plan)


def test_null_city_filter_is_pushed_below_star_join(shop):
    counts_df = regions.count_clicks_by_city(
        shop.raw_actions(), shop.cities(), shop.catalogue()
    )
    filters = re.findall(
        r"PushedFilters: .*click_product_id.*", plan_of(counts_df, "formatted")
    )
    assert "IsNotNull(city_id)" in filters[0]


def test_conformed_actions_allow_column_pruning(shop):
    transition_rates_df = trails.move_rates(trails.select_page_events(shop.actions()))
    assert get_scanned_columns(transition_rates_df) == {
        "session_id",
        "action_time",
        "page_id",
    }
    assert get_scanned_columns(categories.count_by_category(shop.actions())) == {
        "click_category_id",
        "order_category_ids",
        "pay_category_ids",
    }


def test_transition_counts_shuffle_once_without_session_skew(shop):
    plan = plan_of(trails.count_transitions(trails.select_page_events(shop.actions())))
    assert plan.count("Exchange") == 1


def test_top_n_limits_are_applied_before_shuffle(shop):
    assert "TakeOrderedAndProject" in plan_of(categories.top_categories(shop.actions()))
    assert re.search(
        r"WindowGroupLimit.*Partial",
        plan_of(bans.find_first_threshold_crossings(shop.ad_clicks())),
    )


def test_row_index_is_computed_across_multiple_partitions(spark):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_df = with_row_index(spark.range(500), [desc("id")], "position")
    assert len(indexed_df.inputFiles()) > 1
    assert_rows(indexed_df, [(i, 499 - i) for i in range(500)])


def test_unbounded_tables_have_no_broadcast_hints(spark, shop):
    with overridden(spark, NO_BROADCASTS):
        for df in (
            shop.cohort(STANDARD_COHORT),
            regions.count_clicks_by_city(
                shop.raw_actions(), shop.cities(), shop.catalogue()
            ),
            bans.exclude_banned_users(shop.ad_clicks(), shop.manual_bans()),
        ):
            assert "Broadcast" not in plan_of(df)


def test_aqe_skew_join_applies_with_aggregated_lookup(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000)
    skewed_df = spark.range(300_000).select(
        key.alias("key"), F.hash("id").alias("payload")
    )
    small_data_conf = {
        **NO_BROADCASTS,
        SHUFFLE_SETTING: "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with overridden(spark, small_data_conf):
        joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 300_000
    assert "skew=true" in plan_of(joined_df)


def test_propagation_step_adds_one_shuffle_without_reshuffling_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(propagation, "checkpoint", plan_of)
    edges_df = spark.range(9).selectExpr(
        "id AS source", "id % 2 AS target", "1d AS weight"
    )
    with overridden(spark, {SHUFFLE_SETTING: "200"}), propagation.propagator(
        edges_df
    ) as graph:
        state = graph.start(score=lit(1.0))
        update = {"score": col("score")}
        plan_2, plan_3 = (graph.advance(state, update, steps) for steps in (2, 3))
    assert (
        plan_3.count("ENSURE_REQUIREMENTS") - plan_2.count("ENSURE_REQUIREMENTS") == 1
    )
