"""Tests for the streaming blacklist job across micro-batches, restarts and crashes."""

from datetime import timedelta

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.plans import streams, streams_sql
from shoptrail.session import LARGE_STATE_SETTINGS, overridden
from shoptrail.sources.batch_tables import CounterTable
from shoptrail.sources.topics import FolderTopic
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.blacklist import BlacklistJob
from tests.rehearsal import delete_last_commits, live_feed
from tests.support import (
    NOON,
    assert_matches_sql,
    assert_rows,
    make_df,
    line,
    messages,
    write_shop,
)

TODAY, TOMORROW = "2019-07-20", "2019-07-21"
MIDNIGHT_OFFSET_MILLIS = 12 * 3_600_000


def delivery(spark, second, lines):
    return make_df(spark, "ads_log", messages(lines, second, first_id=1_000 * second))


def test_threshold_crossing_tick_is_fully_counted_and_later_ticks_are_dropped(spark):
    job = BlacklistJob(spark, threshold=3)
    with live_feed(job) as feed:
        feed(
            delivery(
                spark,
                0,
                [line("a"), line("b", millis=MIDNIGHT_OFFSET_MILLIS - 1), line("c")]
                * 2,
            )
        )
        assert job.blacklist.read().isEmpty()
        second_tick = [line("a")] * 2 + [
            line("a", "2"),
            line("b", millis=MIDNIGHT_OFFSET_MILLIS),
            line("c", "2"),
        ]
        feed(delivery(spark, 2, second_tick))
        assert_rows(job.blacklist.read().select("user_id"), [("a",)])
        # The last line is intentionally truncated.
        third_tick = [
            line("a", "3", MIDNIGHT_OFFSET_MILLIS),
            line("b"),
            line("c", millis=MIDNIGHT_OFFSET_MILLIS),
            "oops,north",
        ]
        feed(delivery(spark, 4, third_tick))

    assert_rows(
        job.blacklist.read().drop("banned_at"), [("a", "threshold"), ("b", "threshold")]
    )
    assert_rows(job.quarantine(), [(4_003, "oops,north", "too_few_fields")])
    assert_rows(
        job.counters(),
        [
            ("a", TODAY, "1", 4),
            ("a", TODAY, "2", 1),
            ("b", TODAY, "1", 3),
            ("b", TOMORROW, "1", 1),
            ("c", TODAY, "1", 2),
            ("c", TODAY, "2", 1),
            ("c", TOMORROW, "1", 1),
        ],
    )


def test_default_threshold_bans_at_exactly_100_clicks(spark):
    job = BlacklistJob(spark)
    with live_feed(job) as feed:
        feed(
            delivery(spark, 0, [line("a")] * 100 + [line("b")] * 99 + [line("b", "2")])
        )
    assert_rows(job.blacklist.read().select("user_id"), [("a",)])


def test_tick_split_across_batches_is_fully_counted(spark):
    job = BlacklistJob(spark, threshold=2)
    with live_feed(job) as feed:
        for second in [0, 1, 2]:
            feed(delivery(spark, second, [line("a")] * 2))
    assert_rows(job.user_accounts(), [("a", 4, 2, NOON.replace(tzinfo=None))])


def test_lagging_partition_does_not_restore_dropped_clicks(spark):
    job = BlacklistJob(spark, threshold=2)
    with live_feed(job) as feed:
        for second in [10, 20, 0]:
            feed(delivery(spark, second, [line("a")] * 2))
    assert_rows(job.counters(), [("a", TODAY, "1", 4)])


def test_stored_count_triggers_ban_only_on_next_click(spark):
    stored_counts = [(f"a:{TODAY}:1", 500), (f"b:{TODAY}:1", 500), (f"c:{TODAY}:1", 98)]
    job = BlacklistJob(
        spark, stored_counters=make_df(spark, "ad_counter_store", stored_counts)
    )
    with live_feed(job) as feed:
        feed(delivery(spark, 0, [line("a"), line("b", "2"), line("c")]))
        feed(delivery(spark, 3, [line("a"), line("c")]))
    assert_rows(
        job.counters().drop("day"),
        [("a", "1", 501), ("b", "1", 500), ("b", "2", 1), ("c", "1", 100)],
    )
    noon = NOON.replace(tzinfo=None)
    assert_rows(
        job.user_accounts(),
        [
            ("a", 1, 1, noon),
            ("b", 1, 0, None),
            ("c", 2, 0, noon + timedelta(seconds=2)),
        ],
    )


def test_manual_bans_take_effect_without_restart(spark):
    manual_bans = [("early", None)]
    job = BlacklistJob(
        spark,
        threshold=2,
        manual_bans=lambda: make_df(spark, "manual_bans", manual_bans),
    )
    with live_feed(job) as feed:
        feed(
            delivery(
                spark, 0, [line("early"), line("late"), line("cheat"), line("cheat")]
            )
        )
        manual_bans += [("late", NOON), ("cheat", NOON)]
        feed(delivery(spark, 2, [line("late")]))
    assert_rows(
        job.blacklist.read().drop("banned_at"),
        [("early", "manual"), ("late", "manual"), ("cheat", "threshold")],
    )
    assert_rows(job.counters(), [("late", TODAY, "1", 1), ("cheat", TODAY, "1", 2)])


def test_crash_between_table_writes_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    work_dir = str(tmp_path / "job")

    def run_job():
        job = BlacklistJob(spark, work_dir, threshold=3)
        job.catch_up(topic.subscribe(work_dir, "earliest"))
        return job

    def raise_disk_error(*_):
        raise OSError("disk failure, made up for the test")

    topic.deliver(delivery(spark, 0, [line("a"), line("b")]))
    run_job()
    topic.deliver(delivery(spark, 2, [line("a")] * 2 + [line("b"), None]))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CounterTable, "add", raise_disk_error)
        run_job()
    topic.deliver(delivery(spark, 4, [line("a")]))

    job = run_job()
    assert_rows(job.counters(), [("a", TODAY, "1", 3), ("b", TODAY, "1", 2)])
    assert_rows(job.user_accounts().drop("banned_at"), [("a", 3, 1), ("b", 2, 0)])
    assert job.blacklist.read().count() == job.quarantine().count() == 1


@pytest.mark.parametrize("deliveries", [1, 6])
def test_user_totals_are_independent_of_restart_count(spark, hostile_shop, deliveries):
    user_totals_df = streams.ad_blacklist_restart(
        spark, hostile_shop, deliveries=deliveries
    )
    assert_matches_sql(user_totals_df, hostile_shop, streams_sql.AD_BLACKLIST_RESTART)


def test_job_resumes_with_cluster_state_store(spark, hostile_shop):
    with overridden(spark, LARGE_STATE_SETTINGS):
        user_totals_df = streams.ad_blacklist_restart(spark, hostile_shop)
    assert_matches_sql(user_totals_df, hostile_shop, streams_sql.AD_BLACKLIST_RESTART)


def test_external_readers_see_one_current_row_per_key(spark):
    def read_in_new_session():
        return spark.newSession().sql(
            f"""SELECT counter_key, click_count FROM {database}.ad_counters
            UNION ALL SELECT user_id, NULL FROM {database}.ad_blacklist"""
        )

    stored_counts = [(f"a:{TODAY}:1", 50), (f"idle:{TODAY}:1", 7), ("no day", 0)]
    job = BlacklistJob(
        spark,
        threshold=80,
        stored_counters=make_df(spark, "ad_counter_store", stored_counts),
    )
    database = Warehouse.open(spark).database
    job.create_views(Warehouse(spark, database))
    assert read_in_new_session().isEmpty()
    with live_feed(job) as feed:
        for batch_index in range(40):
            feed(delivery(spark, 2 * batch_index, [line("a"), line("b")]))
            if batch_index == 1:
                interim_counts = [
                    (f"a:{TODAY}:1", 52),
                    (f"b:{TODAY}:1", 2),
                    *stored_counts[1:],
                ]
                assert_rows(read_in_new_session(), interim_counts)
    delete_last_commits(job.work_dir)
    with live_feed(BlacklistJob(spark, job.work_dir, threshold=80)) as feed:
        feed(delivery(spark, 80, [line("a", "2"), line("b")]))

    expected_counts = [(f"a:{TODAY}:1", 80), (f"b:{TODAY}:1", 41), *stored_counts[1:]]
    assert_rows(read_in_new_session(), [*expected_counts, ("a", None)])
    max_counts = duckdb.sql(
        f"""SELECT counter_key, max(click_count) FROM '{job.totals.path}/batch=*/*.parquet'
        WHERE click_count IS NOT NULL GROUP BY ALL"""
    )
    assert sorted(max_counts.fetchall()) == expected_counts


def test_clicks_with_colliding_string_keys_share_legacy_counter(spark):
    job = BlacklistJob(spark, stored_counters=make_df(spark, "ad_counter_store", []))
    with live_feed(job) as feed:
        feed(delivery(spark, 0, [line("a", f"{TOMORROW}:x")] * 60))
        feed(delivery(spark, 2, [line(f"a:{TODAY}", "x", MIDNIGHT_OFFSET_MILLIS)] * 60))
    assert_rows(job.blacklist.read().select("user_id"), [(f"a:{TODAY}",)])
    assert_rows(
        job.user_accounts().drop("banned_at"), [("a", 60, 0), (f"a:{TODAY}", 60, 0)]
    )
    assert_rows(
        job.totals.read()["counter_key", "click_count"],
        [(f"a:{TODAY}:{TOMORROW}:x", 120)],
    )


def test_removed_manual_ban_is_lifted_but_threshold_ban_persists(spark):
    manual_bans = [("typo", None)]
    job = BlacklistJob(
        spark,
        threshold=3,
        manual_bans=lambda: make_df(spark, "manual_bans", manual_bans),
    )
    with live_feed(job) as feed:
        feed(delivery(spark, 0, [line("typo"), line("cheat")] * 5))
        manual_bans[:] = [("cheat", None)]
        feed(delivery(spark, 2, [line("typo")] * 2))
        assert_rows(job.blacklist.read().drop("banned_at"), [("cheat", "threshold")])
        manual_bans.clear()
        feed(delivery(spark, 4, [line("typo"), line("cheat")]))
    assert_rows(job.counters(), [("typo", TODAY, "1", 3), ("cheat", TODAY, "1", 5)])
    assert_rows(job.blacklist.read().select("origin"), [("threshold",)] * 2)


@pytest.mark.parametrize(
    "amnesty_second", [10, 1_000], ids=["among the clicks", "after them"]
)
def test_manual_bans_apply_from_start_time_until_amnesty(
    spark, tmp_path, amnesty_second
):
    def to_timestamp(second):
        return NOON + timedelta(seconds=second)

    users = ["always", "pardoned", "later", "cheat"]
    ads_log = messages([line("cheat")] * 9)
    for second in (0, 4, 10, 14):
        ads_log += messages(map(line, users), second, first_id=100 + 10 * second)
    manual_bans = list(
        zip(users, [None, to_timestamp(3), to_timestamp(13), to_timestamp(3)])
    )
    data_dir = write_shop(tmp_path, ads_log=ads_log, manual_bans=manual_bans)
    published_df = streams.ad_blacklist_live_tables(
        spark, data_dir, threshold=10, amnesty=to_timestamp(amnesty_second)
    )
    expected_counts = {
        "pardoned": 3 if amnesty_second == 10 else 1,
        "later": 3,
        "cheat": 10,
    }
    expected_bans = [("always", "manual"), ("cheat", "threshold")]
    expected_bans += [("later", "manual")] * (amnesty_second == 10)
    assert_rows(
        published_df,
        [
            ("counter", f"{user}:{TODAY}:1", count, None)
            for user, count in expected_counts.items()
        ]
        + [("ban", user, None, origin) for user, origin in expected_bans],
    )


def test_interrupted_replay_resumes_in_same_work_dir(
    spark, hostile_shop, tmp_path, monkeypatch
):
    original_add = CounterTable.add

    def fail_on_second_batch(table, batch_df, batch_id):
        assert batch_id != 1, "failure, made up for the test"
        original_add(table, batch_df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CounterTable, "add", fail_on_second_batch)
        streams.ad_blacklist_restart(spark, hostile_shop, str(tmp_path), deliveries=3)
    user_totals_df = streams.ad_blacklist_restart(spark, hostile_shop, str(tmp_path))
    assert_matches_sql(user_totals_df, hostile_shop, streams_sql.AD_BLACKLIST_RESTART)
