"""Tests that streaming results are independent of arrival order, batching and failures."""

import inspect
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.plans import streams, streams_sql
from shoptrail.plans.index import all_jobs
from shoptrail.plans.inputs import Shop
from shoptrail.sources.batch_tables import AppendTable, KeyedTable
from shoptrail.streaming import ad_ingest, ad_totals, live_reports
from shoptrail.streaming.blacklist import BlacklistJob
from shoptrail.streaming.bursts import ClickBursts
from shoptrail.streaming.conversions import AdConversions
from shoptrail.streaming.lookups import join_static, build_day_overlap_filter
from tests.rehearsal import feed_with_restarts, delete_last_commits, live_feed
from tests.support import (
    NOON_MILLIS,
    make_action,
    assert_matches_sql,
    assert_rows,
    make_df,
    line,
    messages,
    plan_of,
    to_tuples,
)

ADS, ACTIONS = "ads_log", "user_visit_action"

# Reference SQL statement name -> (input logs, job factory, result reader).
JOBS = {
    "AD_BLACKLIST_STREAM": (
        [ADS],
        lambda shop, work_dir: BlacklistJob(
            shop.spark, work_dir, manual_bans=shop.manual_bans
        ),
        lambda job: job.blacklist.read().drop("banned_at"),
    ),
    "STREAM_THRESHOLD_BANS": (
        [ADS],
        lambda shop, work_dir: ad_totals.ThresholdAlerts(shop.spark, work_dir),
        lambda job: job.users.read(),
    ),
    "STREAM_AD_INGEST": (
        [ADS],
        lambda shop, work_dir: ad_ingest.ClickIngest(shop.spark, work_dir),
        lambda job: job.clicks(),
    ),
    "STREAM_AD_RESEND_FILTER": (
        [ADS],
        lambda shop, work_dir: ad_ingest.ResendFilter(shop.spark, work_dir),
        lambda job: job.clicks.read(),
    ),
    "STREAM_MANUAL_BAN_FILTER": (
        [ADS],
        lambda shop, work_dir: ad_ingest.ManualBanFilter(
            shop.spark, shop.manual_bans, work_dir
        ),
        lambda job: job.clicks.read(),
    ),
    "STREAM_DAILY_AD_COUNTS": (
        [ADS],
        lambda shop, work_dir: ad_totals.DailyClickCounts(shop.spark, work_dir),
        lambda job: job.counters.read().drop("counter_key"),
    ),
    "STREAM_CITY_AD_COUNTS": (
        [ADS],
        lambda shop, work_dir: ad_totals.CityClickCounts(
            shop.spark, shop.manual_bans(), work_dir
        ),
        lambda job: job.totals.read(),
    ),
    "STREAM_AREA_AD_TOP3": (
        [ADS],
        lambda shop, work_dir: ad_totals.AreaAdBoard(shop.spark, work_dir),
        lambda job: job.board.read(),
    ),
    "STREAM_AD_SLIDING_HOUR": (
        [ADS],
        lambda shop, work_dir: ad_totals.SlidingHourCounts(shop.spark, work_dir),
        lambda job: job.windows.read(),
    ),
    "STREAM_LATE_CLICK_ROUTING": (
        [ADS],
        lambda shop, work_dir: ad_totals.LateClickRouting(shop.spark, work_dir),
        lambda job: job.reconciliation(),
    ),
    "STREAM_AD_CLICK_BURSTS": (
        [ADS],
        lambda shop, work_dir: ClickBursts(shop.spark, work_dir),
        lambda job: job.alerts.read(),
    ),
    "STREAM_CATEGORY_TOP10": (
        [ACTIONS],
        lambda shop, work_dir: live_reports.CategoryLeaderboard(
            shop.spark, shop.users(), streams.LIVE_COHORT, work_dir
        ),
        lambda job: job.board.read(),
    ),
    "STREAM_PAGE_CONVERSION": (
        [ACTIONS],
        lambda shop, work_dir: live_reports.LivePageConversion(shop.spark, work_dir),
        lambda job: job.rates.read(),
    ),
    "STREAM_AD_CONVERSIONS": (
        [ADS, ACTIONS],
        lambda shop, work_dir: AdConversions(shop.spark, work_dir),
        lambda job: job.conversions.read(),
    ),
}


@pytest.mark.parametrize("statement", JOBS)
def test_matches_sql_after_out_of_order_events_restarts_and_replays(
    spark, hostile_shop, tmp_path, statement
):
    logs, make_job, read_result = JOBS[statement]
    source_tables = Shop(spark, str(tmp_path))
    work_dir = str(tmp_path / "job")
    num_batches = 4
    for batch_index in range(num_batches):
        for log in logs:
            rows = pq.read_table(f"{hostile_shop}/{log}.parquet")
            Path(source_tables.path(log)).mkdir(exist_ok=True)
            pq.write_table(
                rows[batch_index::num_batches],
                f"{source_tables.path(log)}/{batch_index}.parquet",
            )
        job = make_job(Shop(spark, hostile_shop), work_dir)
        job.catch_up(*map(source_tables.stream, logs))
        if batch_index == 1:
            delete_last_commits(work_dir)
    result_df = read_result(job)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, hostile_shop, getattr(streams_sql, statement))


def test_deduplicates_across_batches_with_same_timestamp(spark, tmp_path, monkeypatch):
    def failing_append(*_):
        raise OSError("the table is out of reach")

    def make_batch(*ad_ids):
        return make_df(spark, ADS, messages([line("u", ad_id) for ad_id in ad_ids]))

    job = ad_ingest.ResendFilter(spark, str(tmp_path))
    feed_with_restarts(job, [make_batch("old", "old")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "append", failing_append)
        feed_with_restarts(job, [make_batch("old", "new", "new")])

    # Spark replays the uncommitted batch with the timestamp recorded in its checkpoint.
    offsets_dir = tmp_path / "checkpoints/clicks/offsets"
    timestamp_re = re.compile(r'"batchTimestampMs":\d+')
    first_entry, second_entry = (
        (offsets_dir / batch_id).read_text() for batch_id in "01"
    )
    (offsets_dir / "1").write_text(
        timestamp_re.sub(timestamp_re.search(first_entry)[0], second_entry)
    )
    (offsets_dir / ".1.crc").unlink(missing_ok=True)
    feed_with_restarts(job, [make_batch("new")])
    assert_rows(job.clicks.read().select("ad_id"), [("old",), ("new",)])


def test_outranked_ad_is_removed_from_leaderboard(spark):
    job = ad_totals.AreaAdBoard(spark, k=1)
    with live_feed(job) as feed:
        feed(make_df(spark, ADS, messages([line("u", "old")])))
        assert_rows(job.board.read().select("ad_id"), [("old",)])
        feed(make_df(spark, ADS, messages([line("u", "new"), line("u", "tied")] * 2)))
    assert_rows(
        job.board.read().select("ad_id", "click_rank"), [("new", 1), ("tied", 1)]
    )


def test_late_click_merges_adjacent_burst_alerts(spark):
    def make_clicks(*offsets_millis):
        return make_df(
            spark,
            ADS,
            messages([line("u", str(millis), millis) for millis in offsets_millis]),
        )

    job = ClickBursts(spark, gap_millis=10, min_clicks=2)
    with live_feed(job) as feed:
        feed(make_clicks(0, 10, 30, 40, 51))
        assert job.alerts.read().count() == 2
        feed(make_clicks(20))
    assert_rows(job.alerts.read(), [("u", NOON_MILLIS, NOON_MILLIS + 40, 5, 5)])


def test_late_action_retracts_page_transition(spark):
    job = live_reports.LivePageConversion(spark)
    batches = [
        [make_action(0, page_id=1), make_action(9_000, page_id=2)],
        [make_action(4_000, page_id=9)],
    ]
    feed_with_restarts(job, [make_df(spark, ACTIONS, rows) for rows in batches])
    assert_rows(job.rates.read(before=1), [("1->2", 1, 1, 1.0)])
    assert job.rates.read().isEmpty()


def test_ingest_routes_every_message_to_exactly_one_table(spark, hostile_shop):
    shop = Shop(spark, hostile_shop)
    job = ad_ingest.ClickIngest(spark)
    job.catch_up(shop.stream(ADS))
    ingested_df = (
        job.clicks().select("message_id").union(job.quarantine().select("message_id"))
    )
    assert_rows(ingested_df, to_tuples(shop.ad_messages().select("message_id")))
    assert (Path(job.folder("clicks")) / "day=1970-01-01").is_dir()


@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_salted_join_above_broadcast_limit_matches_batch_join(
    spark, hostile_shop, tmp_path, how
):
    shop = Shop(spark, hostile_shop)
    static_df = shop.ad_messages().filter("message_id % 3 = 0").select("value")
    joined_df = join_static(
        shop.stream(ADS), static_df, "value", how, broadcast_limit=0
    )
    job = ad_ingest.MessageArchive(spark, str(tmp_path))
    job.catch_up(joined_df)
    expected_df = shop.ad_messages().join(static_df, "value", how)
    assert_rows(job.messages().select(*expected_df.columns), to_tuples(expected_df))


@pytest.mark.parametrize(
    ("ranges", "days"), [(3, [-3, 50, 51, 54]), (2, [-3, *range(50, 55)])]
)
def test_day_overlap_filter_prunes_history_with_pushdown(spark, tmp_path, ranges, days):
    table = KeyedTable(
        spark, str(tmp_path), "hour bigint, n int", ["hour"], fan_in=2, sort_by=["hour"]
    )
    for batch_id in range(3):
        table.upsert(
            spark.range(-240, 2_400).selectExpr("id AS hour", "1 AS n"), batch_id
        )
    intervals_df = spark.createDataFrame([(-60, -60), (1_223, 1_224), (1_300, 1_301)])
    filtered_df = table.read().filter(
        build_day_overlap_filter(intervals_df, "hour", "hour", 24, ranges)
    )
    assert_rows(
        filtered_df, [(24 * day + hour, 1) for day in days for hour in range(24)]
    )
    assert "PushedFilters: [Or(" in plan_of(filtered_df)


def test_all_streaming_jobs_accept_work_dir():
    jobs = [job for job in all_jobs().values() if job.__module__ == streams.__name__]
    assert all("work_dir" in inspect.signature(job).parameters for job in jobs)


@pytest.mark.parametrize("name", ["stream_ad_ingest", "stream_ad_subscribe"])
def test_rerun_with_same_work_dir_is_idempotent(spark, hostile_shop, tmp_path, name):
    for _ in range(2):
        result_df = getattr(streams, name)(spark, hostile_shop, str(tmp_path))
    assert_matches_sql(result_df, hostile_shop, getattr(streams_sql, name.upper()))


def test_batch_reranks_only_affected_day_and_area(spark):
    job = ad_totals.AreaAdBoard(spark, k=2)
    history = [
        line("u", ad_id, day * 86_400_000, area)
        for day in range(30)
        for area in "xy"
        for ad_id in "aaabbc"
    ]
    with live_feed(job) as feed:
        feed(make_df(spark, ADS, messages(history)))
        feed(make_df(spark, ADS, messages([line("u", "c", area="x")] * 3)))
    written_df = job.board.read_batch(1)
    assert_rows(
        written_df, [("2019-07-20", "x", "c", 4, 1), ("2019-07-20", "x", "a", 3, 2)]
    )
    assert job.board.read().count() == 30 * 2 * 2


@pytest.mark.parametrize("days", [3, 30])
def test_rows_read_per_batch_are_independent_of_history_size(spark, monkeypatch, days):
    def record_history_scan(stored_df, new_df):
        scans.append((stored_df.count(), "PushedFilters: [Or(" in plan_of(stored_df)))
        return original(stored_df, new_df)

    scans, original = [], live_reports._surroundings
    monkeypatch.setattr(live_reports, "_surroundings", record_history_scan)
    history = [make_action(-3_600 * hours, page_id=1) for hours in range(1, 24 * days)]
    history += [make_action(-3_600 * 50, session_id="paused", page_id=2)]
    batch = [make_action(0, page_id=2), make_action(0, session_id="paused", page_id=3)]
    job = live_reports.LivePageConversion(spark)
    feed_with_restarts(
        job, [make_df(spark, ACTIONS, rows) for rows in (history, batch)]
    )
    assert scans[-1] == (3, True)
    assert_rows(
        job.rates.read().select("page_flow", "moves"), [("1->2", 1), ("2->3", 1)]
    )
