"""End-to-end tests for the CLI commands, run in the shared test SparkSession."""

import json
import threading
import time

import pytest

from shoptrail.cli import main
from shoptrail.plans import categories_sql, reports_sql, streams_sql
from shoptrail.plans.index import all_jobs
from shoptrail.plans.inputs import Shop
from shoptrail.plans.inputs_sql import TASK_ID
from shoptrail.sources.jdbc import JdbcDatabase
from shoptrail.sources.topics import FolderTopic
from shoptrail.streaming.ad_totals import AreaAdBoard
from shoptrail.streaming.blacklist import BlacklistJob
from tests.support import assert_matches_sql


def run(command):
    main(command.split())


def test_loads_data_and_publishes_reports(spark, hostile_shop, tmp_path, capsys):
    database = JdbcDatabase.embedded(spark)
    options_path = tmp_path / "jdbc.json"
    options_path.write_text(json.dumps(database.options))
    run(f"load --data-dir {hostile_shop} --database from_cli")
    run(
        f"reports --database from_cli --jdbc-url {database.url} --jdbc-options {options_path}"
        " --start-date 2019-07-17 --end-date 2019-07-25 --start-age 20 --end-age 50"
        f" --flow 1,2,3,4,5,6,7 --task-id {TASK_ID}"
    )
    assert "category_top10: 10 rows" in capsys.readouterr().out
    published_df = database.read("page_conversion_rate")
    assert_matches_sql(published_df, hostile_shop, reports_sql.PAGE_CONVERSION)

    run(
        "reports --database from_cli --report-database from_cli"
        f" --conditions {hostile_shop}/report_conditions.parquet --condition-ids 1,2"
    )
    assert "report_tasks: 2 rows" in capsys.readouterr().out


def test_publishes_clicks_and_updates_blacklist(spark, hostile_shop, tmp_path):
    topic_dir = tmp_path / "topic"
    work_dir = tmp_path / "job"
    blacklist_command = (
        f"blacklist --topic-folder {topic_dir} --work-dir {work_dir} --once --database bans"
        f" --manual-bans {hostile_shop}/manual_bans.parquet"
    )
    run(blacklist_command)
    run(f"publish --data-dir {hostile_shop} --topic-folder {topic_dir}")
    run(blacklist_command)
    blacklist_df = spark.table("bans.ad_blacklist").drop("banned_at")
    assert_matches_sql(blacklist_df, hostile_shop, streams_sql.AD_BLACKLIST_STREAM)


def test_blacklist_job_runs_until_stopped(spark, hostile_shop, tmp_path):
    def is_first_batch_complete():
        queries = spark.streams.active
        return queries and all(query.lastProgress for query in queries)

    def stop_after_first_batch():
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline and not is_first_batch_complete():
            time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()

    topic_dir = tmp_path / "topic"
    work_dir = tmp_path / "job"
    run(f"publish --data-dir {hostile_shop} --topic-folder {topic_dir}")
    stop_thread = threading.Thread(target=stop_after_first_batch)
    stop_thread.start()
    run(f"blacklist --topic-folder {topic_dir} --work-dir {work_dir} --start earliest")
    stop_thread.join()
    blacklist_df = BlacklistJob(spark, str(work_dir)).blacklist.read().select("user_id")
    assert_matches_sql(blacklist_df, hostile_shop, streams_sql.STREAM_THRESHOLD_BANS)


def test_runs_job_by_name(spark, hostile_shop, tmp_path):
    run(
        f"run category_action_counts --data-dir {hostile_shop} --output {tmp_path}/counts"
    )
    output_df = spark.read.parquet(f"{tmp_path}/counts")
    assert_matches_sql(output_df, hostile_shop, categories_sql.CATEGORY_ACTION_COUNTS)


def test_stream_command_consumes_topic(spark, hostile_shop, tmp_path):
    topic_dir = tmp_path / "topic"
    work_dir = tmp_path / "job"
    FolderTopic(spark, str(topic_dir)).deliver(Shop(spark, hostile_shop).ad_messages())
    run(
        f"stream area-board --topic-folder {topic_dir} --work-dir {work_dir} --start earliest --once"
    )
    leaderboard_df = AreaAdBoard(spark, str(work_dir)).board.read()
    assert_matches_sql(leaderboard_df, hostile_shop, streams_sql.STREAM_AREA_AD_TOP3)


def test_job_table_persists_between_runs(spark, hostile_shop, tmp_path):
    def upsert_and_get_total(delivery_id, output_name):
        run(
            f"run ad_counter_upsert --data-dir {hostile_shop} --table-path {tmp_path}/counters"
            f" --delivery-id {delivery_id} --output {tmp_path}/{output_name}"
        )
        return (
            spark.read.parquet(f"{tmp_path}/{output_name}")
            .groupBy()
            .sum("click_count")
            .first()[0]
        )

    initial_total = upsert_and_get_total(1, "first")
    assert upsert_and_get_total(1, "again") == initial_total
    assert (
        upsert_and_get_total(2, "next")
        == initial_total + Shop(spark, hostile_shop).ad_clicks().count()
    )


def test_unsupported_job_parameter_is_rejected():
    with pytest.raises(SystemExit, match="takes no threshold"):
        run("run user_retention --data-dir anywhere --threshold 5")


def test_every_job_is_listed_with_a_description(capsys):
    run("jobs")
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(all_jobs())


def test_invalid_date_is_rejected_before_spark_starts():
    with pytest.raises(SystemExit):
        run("reports --database shop --report-database out --start-date 2019-13-01")
