"""Tests for appending batches to day-partitioned tables and compacting closed partitions."""

from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail.plans import ads, ads_sql
from shoptrail.sources import files
from shoptrail.sources.day_tables import DayTable
from tests.support import assert_matches_sql

OPEN_DAY = date(2019, 7, 3)


def batch(spark, batch_id):
    ids_df = spark.range(300 * batch_id, 300 * (batch_id + 1), numPartitions=1)
    return ids_df.selectExpr("id", "concat('2019-07-0', id % 3 + 1) AS day")


def assert_contains_batches(table, num_batches):
    assert sorted(pq.read_table(table.path)["id"].to_pylist()) == list(
        range(300 * num_batches)
    )


def list_partition_files(table, day):
    return set(Path(table.path, f"day=2019-07-0{day}").glob("part-*"))


@pytest.fixture
def table(spark, tmp_path):
    day_table = DayTable(
        spark, str(tmp_path / "landed clicks"), "id bigint, day string"
    )
    for batch_id in [0, 1, 1, 2, 3]:
        day_table.append(batch(spark, batch_id), batch_id)
    return day_table


@pytest.fixture
def failing_rename(monkeypatch):
    """Return a function that makes the nth subsequent rename call fail (zero-based)."""

    def fail_at(call_index):
        original_rename = files.rename
        call_counter = count()

        def flaky_rename(*args):
            if next(call_counter) == call_index:
                raise OSError("disk failure, made up for the test")
            original_rename(*args)

        monkeypatch.setattr(files, "rename", flaky_rename)

    return fail_at


def test_compaction_rewrites_only_closed_partitions_with_too_many_files(spark, table):
    open_day_files = list_partition_files(table, 3)
    table.compact(
        OPEN_DAY, target_bytes=3 * max(file.stat().st_size for file in open_day_files)
    )
    assert 1 <= len(list_partition_files(table, 1)) <= 2
    table.compact(OPEN_DAY)
    compacted_files = list_partition_files(table, 1)
    table.append(batch(spark, 3), 3)
    table.compact(OPEN_DAY)
    assert (
        list_partition_files(table, 1) == compacted_files and len(compacted_files) == 1
    )
    assert list_partition_files(table, 3) == open_day_files and len(open_day_files) == 4
    assert_contains_batches(table, 4)


@pytest.mark.parametrize("moment", [0, 4, 10, 11])
def test_interrupted_compaction_completes_on_retry(
    spark, table, failing_rename, moment
):
    failing_rename(moment)
    with pytest.raises(OSError):
        table.compact(OPEN_DAY)
    table.append(batch(spark, 4), 4)
    table.compact(OPEN_DAY)
    assert_contains_batches(table, 5)
    assert len(list_partition_files(table, 2)) == 1


def test_interrupted_append_completes_on_retry(spark, table, failing_rename):
    failing_rename(2)
    with pytest.raises(OSError):
        table.append(batch(spark, 4), 4)
    table.append(batch(spark, 4), 4)
    assert_contains_batches(table, 5)


@pytest.mark.parametrize("shop", ["hostile_shop", "sample_shop"])
def test_click_compaction_preserves_rows(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    daily_stats_df = ads.ad_click_compaction(spark, data_dir)
    assert_matches_sql(
        daily_stats_df.drop("files_before", "files_after"),
        data_dir,
        ads_sql.CLICKS_PER_DAY,
    )
    assert daily_stats_df.filter("files_after != if(closed, 1, files_before)").isEmpty()
    assert not daily_stats_df.filter("files_after < files_before").isEmpty()
