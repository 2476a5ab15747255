"""Batch jobs on the stored ad log: validation, replay, counters, bans and attribution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from shoptrail import maintenance
from shoptrail.operators import ad_log, advertising, bans
from shoptrail.operators.joins import with_membership_flag
from shoptrail.plans.inputs import Shop
from shoptrail.sources.day_tables import TARGET_FILE_BYTES
from shoptrail.sources.scratch import make_scratch_path, materialize
from shoptrail.sources.topics import FolderTopic, Topic
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.ad_ingest import ClickIngest, click_table
from shoptrail.streaming.blacklist import (
    add_bans,
    blacklist_table,
    to_blacklist_entries,
)
from shoptrail.streaming.replay import Replay


def ad_log_rejects(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write invalid messages and their rejection reasons to the `quarantined_ad_messages` table."""
    rejects = ad_log.get_rejected_messages(Shop(spark, data_dir).ad_messages())
    return Warehouse.open(spark, database).replace("quarantined_ad_messages", rejects)


def ad_log_publish(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Publish the stored clicks to a topic, then read it back and count each message's copies."""
    topic = topic or FolderTopic(spark, make_scratch_path(spark, "topic"))
    topic.publish(ad_log.encode_clicks(Shop(spark, data_dir).ad_clicks()))
    return topic.read().groupBy("value").agg(count("*").alias("copies"))


def ad_click_compaction(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    first_open_day: date = date(2019, 7, 28),
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact small files in the click table's closed day partitions and report stats for all days.

    Without `table_path`, the stored ad log is first ingested in a few batches.
    """
    table = click_table(spark, table_path or _ingest_clicks(Shop(spark, data_dir)))
    files_before = table.compact(first_open_day, target_bytes)
    daily_stats = (
        table.read()
        .groupBy("day")
        .agg(
            count("*").alias("click_count"),
            count_distinct("user_id").alias("user_count"),
            F.min("message_id").alias("min_message_id"),
            F.max("message_id").alias("max_message_id"),
            (col("day") < first_open_day.isoformat()).alias("closed"),
        )
    )
    for name, files in (
        ("files_before", files_before),
        ("files_after", table.data_files()),
    ):
        daily_stats = daily_stats.join(
            files.groupBy("day").agg(count("*").alias(name)), "day"
        )
    return daily_stats


def _ingest_clicks(shop: Shop, deliveries: int = 4) -> str:
    job = ClickIngest(shop.spark)
    replay = Replay.stage(shop.ad_messages(), job.work_dir, deliveries)
    with job.kept_running(replay.stream()) as process_available:
        for _ in replay.deliveries():
            process_available()
    return job.table.path


def ad_counter_upsert(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    delivery_id: int = 0,
) -> DataFrame:
    """Upsert the ad log's click counts into the stored counters, exactly once per `delivery_id`."""
    shop = Shop(spark, data_dir)
    store = maintenance.open_counter_store(
        spark,
        table_path or make_scratch_path(spark, "counter_store"),
        shop.stored_counters(),
    )
    maintenance.upsert_click_counts(store, shop.ad_clicks(), delivery_id)
    return store.read()


def blacklist_backfill(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    threshold: int = bans.BAN_THRESHOLD,
) -> DataFrame:
    """Find each user's first click to reach the ban threshold and add them to the blacklist table."""
    shop = Shop(spark, data_dir)
    crossings = materialize(
        bans.find_first_threshold_crossings(shop.ad_clicks(), threshold), "crossings"
    )
    threshold_bans = crossings.select(
        "user_id",
        lit("threshold").alias("origin"),
        col("received_at").alias("banned_at"),
    )
    blacklist = blacklist_table(
        spark, table_path or make_scratch_path(spark, "blacklist")
    )
    add_bans(
        blacklist, to_blacklist_entries(shop.manual_bans()).unionByName(threshold_bans)
    )
    return with_membership_flag(
        crossings, shop.manual_bans().select("user_id"), "already_listed"
    )


def ad_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and buyers per ad using last-click attribution with a 24-hour lookback."""
    shop = Shop(spark, data_dir)
    return advertising.attribute_orders_to_ads(shop.ad_clicks(), shop.actions())


def ad_invalid_click_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each ad's daily clicks from users who were eventually banned."""
    shop = Shop(spark, data_dir)
    return bans.compute_suspect_click_shares(shop.ad_clicks(), shop.manual_bans())


def ad_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users, clicks and paying customers affected by each candidate ban threshold."""
    shop = Shop(spark, data_dir)
    return bans.evaluate_thresholds(shop.ad_clicks(), shop.actions())


def ad_rolling_day_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who reach the threshold in any 24 hours, flagging those the daily count misses."""
    return bans.find_rolling_day_offenders(Shop(spark, data_dir).ad_clicks())


def ad_spread_offenders(
    spark: SparkSession, data_dir: str, threshold: int = bans.BAN_THRESHOLD
) -> DataFrame:
    """Find users who evade a ban by spreading `threshold` or more daily clicks across several ads."""
    return bans.find_multi_ad_offenders(Shop(spark, data_dir).ad_clicks(), threshold)


def ad_steady_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who click at regular intervals, typical of bots staying below the ban threshold."""
    return bans.find_periodic_clickers(Shop(spark, data_dir).ad_clicks())


def ad_geo_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ad server's areas and cities against the city table."""
    shop = Shop(spark, data_dir)
    return advertising.reconcile_locations(shop.ad_clicks(), shop.cities())
