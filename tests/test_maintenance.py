"""Table maintenance jobs are idempotent and resumable."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from shoptrail import maintenance
from shoptrail.operators.ad_log import parse_clicks
from shoptrail.plans import ads, ads_sql, loading, loading_sql, streams_sql
from shoptrail.plans.inputs import Shop
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.blacklist import blacklist_table
from tests.support import (
    make_action,
    assert_matches_sql,
    assert_rows,
    to_multiset,
    make_conformed_df,
    make_df,
    line,
    messages,
)


def test_reload_overwrites_only_partitions_in_date_range(spark):
    def make_actions_df(*dates):
        return make_df(
            spark, "user_visit_action", [make_action(date=day) for day in dates] * 2
        )

    def list_out_of_range_files():
        files = warehouse.read("log").inputFiles()
        return {file for file in files if "2019-07-01" in file or "DEFAULT" in file}

    warehouse = Warehouse.open(spark)
    existing_df = make_actions_df(
        "2019-07-01", "2019-07-02", "2019-07-03", "2019-07-02 "
    )
    maintenance.write_partitioned_by_day(warehouse, "log", existing_df)
    files_before = list_out_of_range_files()

    new_df = make_actions_df(
        "2019-07-01", "2019-07-02", "2019-07-02 ", "2019-07-04", "2019-07-05"
    )
    for _ in range(2):
        maintenance.overwrite_day_partitions(
            warehouse, "log", new_df, date(2019, 7, 2), date(2019, 7, 4)
        )
        assert to_multiset(warehouse.read("log").select("date")) == {
            ("2019-07-01",): 2,
            ("2019-07-02",): 1,
            ("2019-07-02 ",): 2,
            ("2019-07-04",): 1,
        }
        assert list_out_of_range_files() == files_before != set()


def test_daily_merge_is_resumable_and_idempotent(spark, hostile_shop, tmp_path):
    table = maintenance.open_daily_category_table(spark, str(tmp_path))
    initial_df = (
        Shop(spark, hostile_shop).actions().filter(col("date") <= date(2019, 7, 17))
    )
    maintenance.merge_new_dates(table, initial_df, deliveries=2)
    for _ in range(2):
        merged_df = loading.category_daily_merge(
            spark, hostile_shop, str(tmp_path), deliveries=2
        )
        assert_matches_sql(merged_df, hostile_shop, loading_sql.CATEGORY_DAILY_MERGE)
        assert len(table.batches()) == 4


def test_daily_merge_includes_late_arriving_dates(spark, tmp_path, monkeypatch):
    def merge(*dates):
        clicks = [make_action(date=day, click_category_id=1) for day in dates]
        maintenance.merge_new_dates(table, make_conformed_df(spark, clicks))

    table = maintenance.open_daily_category_table(spark, str(tmp_path))
    merge("2019-07-20", "2091-07-20")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(type(table), "upsert")
        merge("2019-07-21")
    merge("2019-07-20", "2019-07-21", "2019-07-21", "2019-07-01")
    merge("2019-07-21", "2091-07-20")
    assert_rows(table.read(), [(date(2019, 7, 20), "1", 5, 0, 0, date(2091, 7, 20))])


def test_ad_counter_upsert_is_idempotent(spark, hostile_shop, tmp_path):
    for _ in range(2):
        counters_df = ads.ad_counter_upsert(spark, hostile_shop, str(tmp_path))
        assert_matches_sql(counters_df, hostile_shop, ads_sql.AD_COUNTER_UPSERT)


def test_click_counts_accumulate_across_distinct_deliveries(spark, tmp_path):
    empty_df = make_df(spark, "ad_counter_store", [])
    store = maintenance.open_counter_store(spark, str(tmp_path), empty_df)
    clicks_df = parse_clicks(make_df(spark, "ads_log", messages([line("u")] * 2)))
    for delivery_id in (0, 1, 0):
        maintenance.upsert_click_counts(store, clicks_df, delivery_id)
    assert_rows(store.read(), [("u:2019-07-20:1", 4, "updated")])


def test_blacklist_backfill_is_idempotent(spark, hostile_shop, tmp_path):
    for _ in range(2):
        ads.blacklist_backfill(spark, hostile_shop, str(tmp_path))
    blacklist_df = blacklist_table(spark, str(tmp_path)).read().drop("banned_at")
    assert_matches_sql(blacklist_df, hostile_shop, streams_sql.AD_BLACKLIST_STREAM)
