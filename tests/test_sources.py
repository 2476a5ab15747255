"""Tests for the catalog, JDBC, topics, batch tables and shared scratch storage."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from shoptrail import schemas
from shoptrail.functions.ads import CLICK_FIELDS
from shoptrail.operators.actions import conform, encode
from shoptrail.operators.ad_log import encode_clicks, parse_clicks
from shoptrail.plans import loading
from shoptrail.plans.inputs import Shop
from shoptrail.session import overridden
from shoptrail.sources import scratch
from shoptrail.sources.batch_tables import (
    AppendTable,
    HistoryTable,
    KeyedTable,
    SnapshotTable,
    CounterTable,
)
from shoptrail.sources.jdbc import JdbcDatabase
from shoptrail.sources.topics import FolderTopic, KafkaTopic, parse_kafka_records
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.ad_ingest import MessageArchive
from tests.support import assert_rows, to_multiset, to_tuples

PAIR_SCHEMA = "name string, amount bigint"


def make_pairs_df(spark, *rows):
    return spark.createDataFrame(list(rows), PAIR_SCHEMA)


def test_load_replaces_table_with_different_schema(spark, tiny_shop, tmp_path):
    warehouse = Warehouse.open(spark, "reloaded", str(tmp_path / "it's here"))
    warehouse.replace("user_info", spark.range(5))
    first_profile = to_multiset(loading.warehouse_load(spark, tiny_shop, "reloaded"))
    assert (
        to_multiset(loading.warehouse_load(spark, tiny_shop, "reloaded"))
        == first_profile
    )
    assert to_multiset(spark.sql("SELECT * FROM reloaded.user_info")) == to_multiset(
        Shop(spark, tiny_shop).users()
    )


def test_reload_succeeds_with_fresh_catalog(spark, tiny_shop, tmp_path):
    # Simulate a new session: the database has no catalog entries for the tables in its directory.
    profiles = []
    for database in ("first_session", "second_session"):
        Warehouse.open(spark, database, str(tmp_path / "the warehouse"))
        profiles.append(to_multiset(loading.warehouse_load(spark, tiny_shop, database)))
    assert profiles[0] == profiles[1]
    assert spark.catalog.getTable("second_session.user_info").tableType == "MANAGED"


def test_loaded_table_supports_row_group_pruning_by_date(spark, sample_shop):
    warehouse = Warehouse.open(spark)
    small_row_group_conf = {"parquet.block.row.count.limit": "500"}
    with overridden(spark, small_row_group_conf):
        loading.warehouse_load(spark, sample_shop, warehouse.database)
    actions_df = warehouse.read("user_visit_action")
    rows_to_scan = 0
    for file in actions_df.inputFiles():
        metadata = pq.read_metadata(file)
        for row_group in map(metadata.row_group, range(metadata.num_row_groups)):
            date_stats = row_group.column(0).statistics
            if (
                date_stats.has_min_max
                and date_stats.min <= "2019-07-25"
                and date_stats.max >= "2019-07-17"
            ):
                rows_to_scan += row_group.num_rows
    assert (
        rows_to_scan
        <= 1.2 * actions_df.filter("date BETWEEN '2019-07-17' AND '2019-07-25'").count()
    )


def test_rejects_table_with_schema_mismatch(spark, tiny_shop, tmp_path):
    invalid_df = (
        Shop(spark, tiny_shop)
        .raw_actions()
        .drop("city_id")
        .withColumn("page_id", lit("1"))
    )
    invalid_df.write.parquet(str(tmp_path / "user_visit_action.parquet"))
    with pytest.raises(
        schemas.SchemaMismatchError, match="page_id .* is string; city_id .* is missing"
    ):
        loading.conform_actions(spark, str(tmp_path))


def test_action_encoding_round_trips(spark, hostile_shop):
    export_df = loading.encode_actions(spark, hostile_shop)
    assert export_df.schema == schemas.ACTIONS
    assert to_multiset(encode(conform(export_df))) == to_multiset(export_df)


def test_audit_splits_all_rows_into_clean_and_quarantined(spark, hostile_shop):
    warehouse = Warehouse.open(spark)
    loading.action_quality_audit(spark, hostile_shop, warehouse.database)
    row_counts = to_multiset(warehouse.read("clean_actions"))
    assert set(row_counts.values()) == {1}
    for *row, failed_rules, copies in to_tuples(warehouse.read("quarantined_actions")):
        assert failed_rules
        row_counts[tuple(row)] += copies
    assert row_counts == to_multiset(Shop(spark, hostile_shop).raw_actions())


@pytest.mark.parametrize("open_store", [JdbcDatabase.embedded, Warehouse.open])
def test_refill_preserves_schema_and_replace_overwrites_it(spark, open_store):
    store = open_store(spark)
    store.replace(
        "report",
        make_pairs_df(spark, ("old", 1)).select(col("amount").cast("int"), "name"),
    )
    assert_rows(store.refill("report", make_pairs_df(spark, ("new", 2))), [("new", 2)])
    assert store.read("report").dtypes == [("amount", "int"), ("name", "string")]
    store.replace("report", make_pairs_df(spark))
    assert store.read("report").dtypes == [("name", "string"), ("amount", "bigint")]


def test_strings_round_trip_through_jdbc(spark):
    rows = [
        ("其他:-.00%", 1),
        ("长" * 70_000, 2**62),
        (None, None),
        ("", 0),
        (" 'a'\n🍵 ", -1),
    ]
    assert_rows(
        JdbcDatabase.embedded(spark).replace("report", make_pairs_df(spark, *rows)),
        rows,
    )


def test_jdbc_repr_omits_credentials(spark):
    # The URL and password are dummy values.
    database = JdbcDatabase(
        spark, "jdbc:mysql://db.invalid/?password=x1", {"password": "x1"}
    )
    assert "x1" not in repr(database).replace(repr(spark), "")


def test_clicks_round_trip_through_topic(spark, hostile_shop, tmp_path):
    clicks_df = encode_clicks(Shop(spark, hostile_shop).ad_clicks())
    topic = FolderTopic(spark, str(tmp_path))
    topic.publish(clicks_df)
    topic.publish(clicks_df)
    expected = to_tuples(clicks_df.select(*CLICK_FIELDS)) * 2
    assert_rows(parse_clicks(topic.read()).select(*CLICK_FIELDS), expected)
    assert topic.read().select("message_id").distinct().count() == len(expected)


@pytest.mark.parametrize(("start", "expected"), [("latest", "bc"), ("earliest", "abc")])
def test_starting_offset_applies_only_to_first_run(spark, tmp_path, start, expected):
    topic = FolderTopic(spark, str(tmp_path))
    job = MessageArchive(spark)
    for value in "abc":
        topic.publish(spark.createDataFrame([(value,)], "value string"))
        job.catch_up(topic.subscribe(job.work_dir, start if value == "a" else "latest"))
    assert_rows(job.messages().select("value"), [(value,) for value in expected])


def test_publish_reads_only_latest_non_empty_segment(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for values in ("a", "b", ""):
        topic.publish(
            spark.createDataFrame([(value,) for value in values], "value string")
        )
    for file in tmp_path.glob("segment=0/part-*"):
        file.write_text("deliberately corrupted for the test")
    topic.publish(spark.createDataFrame([("c",)], "value string"))
    recent_df = spark.read.parquet(f"{tmp_path}/segment=[13]").orderBy("message_id")
    assert [row.value for row in recent_df.collect()] == ["b", "c"]


def test_folder_and_kafka_topics_limit_micro_batch_size(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path), batch_bytes_per_core=1)
    job = MessageArchive(spark)
    topic.publish(spark.range(30, numPartitions=3).selectExpr("string(id) AS value"))
    job.catch_up(topic.subscribe(job.work_dir, "earliest"))
    assert job.messages().count() == 30
    assert Path(job.folder("checkpoints/messages/commits/2")).exists()
    assert "maxOffsetsPerTrigger" in KafkaTopic(
        spark, "", "clicks"
    ).subscription_options("latest")


def test_parse_kafka_records_assigns_unique_message_ids(spark):
    now = datetime(2019, 7, 20, tzinfo=UTC)
    records_df = spark.createDataFrame(
        [("茶".encode(), 0, 1, now), (None, 1, 0, now), (b"", 1, 2**40, now)],
        "value binary, partition int, offset bigint, timestamp timestamp",
    )
    messages_df = parse_kafka_records(records_df)
    assert messages_df.schema == schemas.MESSAGES
    assert_rows(
        messages_df.drop("received_at"), [(2**16, "茶"), (1, None), (2**56 + 1, "")]
    )


def test_kafka_options_are_passed_to_connector(spark):
    # The broker address is a dummy value.
    topic = KafkaTopic(
        spark, "broker.invalid:9092", "clicks", {"maxOffsetsPerTrigger": "5"}
    )
    assert topic.connector_options(subscribe=topic.name) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "clicks",
        "maxOffsetsPerTrigger": "5",
    }


@pytest.mark.parametrize("fan_in", [2, 64])
def test_keyed_table_upserts_deletes_and_ignores_replays(spark, tmp_path, fan_in):
    table = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["name"], fan_in=fan_in)
    table.upsert(make_pairs_df(spark, ("a", 1), ("b", 1), (None, 1)), 0)
    table.upsert(make_pairs_df(spark, ("a", None)), 1)
    table.upsert(
        make_pairs_df(spark, (None, 3)),
        2,
        superseded=make_pairs_df(spark, ("b", 1), (None, 1)),
    )
    table.upsert(make_pairs_df(spark, ("a", 99)), 1)
    table.upsert(make_pairs_df(spark, ("b", 4)), 3)

    assert_rows(table.read(), [("a", None), ("b", 4), (None, 3)])
    assert_rows(table.read(before=3), [("a", None), (None, 3)])
    assert_rows(table.read(before=1), [("a", 1), ("b", 1), (None, 1)])
    assert_rows(
        table.lookup(make_pairs_df(spark, (None, 0), ("z", 0)).select("name")),
        [(None, 3)],
    )
    assert any(tmp_path.glob("batch=*_2")) == (fan_in == 2)


def test_deleted_key_stays_deleted_after_partial_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["name"], fan_in=2)
    for batch_id in range(4):
        table.upsert(make_pairs_df(spark, ("old", batch_id)), batch_id)
    table.upsert(make_pairs_df(spark), 4, superseded=make_pairs_df(spark, ("old", 3)))
    table.upsert(make_pairs_df(spark, ("new", 5)), 5)
    assert (tmp_path / "batch=5_1").is_dir()
    assert_rows(table.read(), [("new", 5)])


def test_counter_table_adds_each_batch_exactly_once(spark, tmp_path):
    table = CounterTable(
        spark, str(tmp_path / "odd, name"), PAIR_SCHEMA, ["name"], fan_in=2
    )
    for batch_id in [0, 1, 1, 2, 3, 4, 4]:
        table.add(make_pairs_df(spark, ("a", 1), (None, batch_id)), batch_id)
    assert_rows(table.read(), [("a", 5), (None, 10)])
    assert_rows(table.read(before=3), [("a", 3), (None, 3)])


def test_history_table_compaction_limits_directories_scanned(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path), PAIR_SCHEMA, fan_in=3)
    for batch_id in range(9):
        table.append(make_pairs_df(spark, ("same", batch_id // 2)), batch_id)
    assert_rows(table.read(), [("same", batch_id // 2) for batch_id in range(9)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_compacted_batches_are_cleaned_up_and_view_stays_current(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), PAIR_SCHEMA, ["name"], fan_in=3, grace_batches=2
    )
    warehouse = Warehouse.open(spark)
    table.create_view(warehouse, "current")
    for batch_id in [*range(14), 3]:
        batch_df = make_pairs_df(spark, ("always", batch_id), (f"only {batch_id}", 1))
        table.upsert(
            batch_df,
            batch_id,
            superseded=make_pairs_df(spark, (f"only {batch_id - 1}", 1)),
        )
    for current_df in (table.read(), warehouse.read("current")):
        assert_rows(current_df, [("always", 13), ("only 13", 1)])
    assert len(list(tmp_path.glob("batch=*"))) <= 8


def test_append_table_is_readable_as_plain_parquet(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), PAIR_SCHEMA)
    for batch_id in [0, 1, 1, 2]:
        table.append(make_pairs_df(spark, ("same", batch_id // 2)), batch_id)
    for rows in (table.read(), pq.read_table(tmp_path, columns=["name", "amount"])):
        assert_rows(rows, [("same", 0), ("same", 0), ("same", 1)])


def test_rejects_out_of_order_batch(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path), PAIR_SCHEMA)
    table.append(make_pairs_df(spark), 5)
    with pytest.raises(ValueError, match="later one"):
        table.append(make_pairs_df(spark), 4)


def test_snapshot_write_is_atomic_and_retryable(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), PAIR_SCHEMA)
    table.replace(make_pairs_df(spark, ("old", 1)), 0)
    new_df = make_pairs_df(spark, ("new", 1), ("new", 0))
    with pytest.raises(PySparkException):
        table.replace(new_df.filter(assert_true(col("amount") > 0).isNull()), 1)
    assert_rows(table.read(), [("old", 1)])
    table.replace(new_df, 1)
    assert_rows(table.read(), [("new", 1), ("new", 0)])


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in scratch.materialize(spark.range(3), "rows").inputFiles()
    )


def test_rejects_cluster_without_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.unset.for.this.test")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_shared_folder(spark)
