"""Run the streaming jobs over stored logs, to backfill their tables or test a change.

Each function runs real streaming queries until the log is consumed and returns the job's table.
Rerunning with the same `work_dir` resumes from the checkpoint. Most jobs read the log files in
place, in bounded micro-batches, and pick up newly added files. Order-sensitive jobs first stage a
copy of the log in arrival order. Views for downstream consumers are created in `database`, or in a
new database if it is omitted.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoptrail.operators.bans import BAN_THRESHOLD
from shoptrail.operators.cohorts import CohortBounds
from shoptrail.operators.joins import with_membership_flag
from shoptrail.plans.inputs import STANDARD_COHORT, Shop
from shoptrail.sources.scratch import make_scratch_path
from shoptrail.sources.topics import FolderTopic
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming import ad_ingest, ad_totals, live_reports
from shoptrail.streaming.blacklist import BlacklistJob
from shoptrail.streaming.bursts import ClickBursts
from shoptrail.streaming.conversions import AdConversions
from shoptrail.streaming.replay import Replay

LIVE_COHORT = CohortBounds(
    start_age=STANDARD_COHORT.start_age, end_age=STANDARD_COHORT.end_age
)


def ad_blacklist_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    threshold: int = BAN_THRESHOLD,
    database: str | None = None,
) -> DataFrame:
    """Run the blacklist job, seeded with the manual bans, and return the final blacklist."""
    shop = Shop(spark, data_dir)
    job = BlacklistJob(spark, work_dir, threshold, shop.manual_bans)
    job.create_views(Warehouse.open(spark, database))
    job.catch_up(shop.stream("ads_log"))
    return job.blacklist.read().select("user_id", "origin")


def ad_blacklist_restart(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    threshold: int = BAN_THRESHOLD,
    database: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Run the blacklist job from stored counters, with restarts, and reconcile clicks per user."""
    shop = Shop(spark, data_dir)
    job = BlacklistJob(
        spark, work_dir, threshold, shop.manual_bans, shop.stored_counters()
    )
    job.create_views(Warehouse.open(spark, database))
    replay = Replay.stage(shop.ad_messages(), job.work_dir, deliveries)
    for _ in replay.deliveries():
        job.catch_up(replay.stream())
    return job.user_accounts()


def stream_ban_feedback(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    threshold: int = BAN_THRESHOLD,
    database: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Return the blacklist job's final counters, which stop incrementing once a user is banned."""
    job = BlacklistJob(spark, work_dir, threshold)
    job.create_views(Warehouse.open(spark, database))
    replay = Replay.stage(Shop(spark, data_dir).ad_messages(), job.work_dir, deliveries)
    with job.kept_running(replay.stream()) as catch_up:
        for _ in replay.deliveries():
            catch_up()
    return with_membership_flag(
        job.counters(), job.blacklist.read().select("user_id"), "banned"
    )


def ad_blacklist_live_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    threshold: int = BAN_THRESHOLD,
    database: str | None = None,
    amnesty: datetime = datetime(2019, 7, 22, tzinfo=UTC),
) -> DataFrame:
    """Return the counters and bans visible downstream after manual bans are added and revoked.

    Each manual ban takes effect at its `added_at` time. At the `amnesty` timestamp, all manual bans
    with an earlier `added_at` are revoked; automatic click-threshold bans remain.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse.open(spark, database)
    work_dir = work_dir or make_scratch_path(spark, "live_tables")
    replay = Replay.stage(shop.ad_messages(), work_dir, 1, also_at=[amnesty])

    def load_manual_bans() -> DataFrame:
        is_revoked = (col("added_at") < amnesty) & lit(replay.has_reached(amnesty))
        return shop.manual_bans().filter(col("added_at").isNull() | ~is_revoked)

    counters = shop.stored_counters()
    job = BlacklistJob(
        spark, work_dir, threshold, load_manual_bans, counters, from_added_at=True
    )
    job.create_views(warehouse)
    with job.kept_running(replay.stream()) as catch_up:
        for _ in replay.deliveries():
            catch_up()
    return spark.sql(
        f"""SELECT 'counter' AS record, counter_key AS item, click_count, string(NULL) AS origin
        FROM {warehouse.qualified("ad_counters")}
        UNION ALL SELECT 'ban', user_id, NULL, origin FROM {warehouse.qualified("ad_blacklist")}"""
    )


def stream_threshold_bans(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    threshold: int = BAN_THRESHOLD,
) -> DataFrame:
    """Return the distinct users whose running click count reaches the threshold."""
    job = ad_totals.ThresholdAlerts(spark, work_dir, threshold)
    job.catch_up(Shop(spark, data_dir).stream("ads_log"))
    return job.users.read()


def stream_manual_ban_filter(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Filter out clicks from users on the manual blacklist, reloading it for every micro-batch."""
    shop = Shop(spark, data_dir)
    job = ad_ingest.ManualBanFilter(spark, shop.manual_bans, work_dir)
    job.catch_up(shop.stream("ads_log"))
    return job.clicks.read()


def ad_log_source(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the ad log from the beginning and archive every message."""
    job = ad_ingest.MessageArchive(spark, work_dir)
    job.catch_up(Shop(spark, data_dir).stream("ads_log"))
    return job.messages()


def stream_ad_subscribe(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_start: datetime = datetime(2019, 7, 17, tzinfo=UTC),
    outage_from: datetime = datetime(2019, 7, 22, tzinfo=UTC),
    topic: FolderTopic | None = None,
) -> DataFrame:
    """Subscribe at the latest offset, skipping the backlog but losing no messages to an outage.

    The log is published as the first three segments of `topic`, unless they already exist.
    """
    job = ad_ingest.MessageArchive(spark, work_dir)
    topic = topic or FolderTopic(spark, job.folder("topic"))
    started, stopped = (
        col("received_at") >= cutoff for cutoff in (first_start, outage_from)
    )
    for segment, predicate in enumerate(
        [~started, started & ~stopped, started & stopped]
    ):
        if topic.segment_count() == segment:
            topic.deliver(Shop(spark, data_dir).ad_messages().filter(predicate))
        job.catch_up(topic.subscribe(job.work_dir, start="latest"))
    return job.messages().select("message_id", "value")


def stream_ad_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the ad log and return the typed click table."""
    job = ad_ingest.ClickIngest(spark, work_dir)
    job.catch_up(Shop(spark, data_dir).stream("ads_log"))
    return job.clicks()


def stream_ad_resend_filter(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return billable clicks, deduplicated even if a duplicate arrives after a restart."""
    job = ad_ingest.ResendFilter(spark, work_dir)
    job.catch_up(Shop(spark, data_dir).stream("ads_log"))
    return job.clicks.read()


def _publish_daily_counts(
    shop: Shop, work_dir: str | None, database: str | None
) -> DataFrame:
    warehouse = Warehouse.open(shop.spark, database)
    job = ad_totals.DailyClickCounts(shop.spark, work_dir)
    job.create_views(warehouse)
    job.catch_up(shop.stream("ads_log"))
    return warehouse.read("daily_ad_counts")


def stream_daily_ad_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Return the running click count per user, day and ad."""
    return _publish_daily_counts(Shop(spark, data_dir), work_dir, database).drop(
        "counter_key"
    )


def ad_counter_sink(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Return running click counts keyed by `user:day:ad` for downstream consumers."""
    counters = _publish_daily_counts(Shop(spark, data_dir), work_dir, database)
    return counters.groupBy("counter_key").agg(
        F.sum("click_count").alias("click_count")
    )


def stream_city_ad_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return running daily click counts per area, city and ad, excluding manually banned users."""
    shop = Shop(spark, data_dir)
    job = ad_totals.CityClickCounts(spark, shop.manual_bans(), work_dir)
    job.catch_up(shop.stream("ads_log"))
    return job.totals.read()


def stream_area_ad_top3(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the live leaderboard of the top 3 ads by clicks per day and area."""
    job = ad_totals.AreaAdBoard(spark, work_dir)
    job.catch_up(Shop(spark, data_dir).stream("ads_log"))
    return job.board.read()


def stream_ad_sliding_hour(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count clicks per ad in one-hour windows that slide every 10 minutes."""
    job = ad_totals.SlidingHourCounts(spark, work_dir)
    job.catch_up(Shop(spark, data_dir).stream("ads_log"))
    return job.windows.read()


def stream_late_click_routing(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count on-time and late clicks per ad and day, relative to the daily cutoff."""
    job = ad_totals.LateClickRouting(spark, work_dir)
    job.catch_up(Shop(spark, data_dir).stream("ads_log"))
    return job.reconciliation()


def stream_ad_click_bursts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return alerts for bursts of 20 or more clicks by one user, with gaps of at most a minute."""
    job = ClickBursts(spark, work_dir)
    job.catch_up(Shop(spark, data_dir).stream("ads_log"))
    return job.alerts.read()


def stream_ad_conversions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return ad clicks that were followed by an order within 30 minutes."""
    shop = Shop(spark, data_dir)
    job = AdConversions(spark, work_dir)
    job.catch_up(shop.stream("ads_log"), shop.stream("user_visit_action"))
    return job.conversions.read()


def stream_category_top10(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    bounds: CohortBounds = LIVE_COHORT,
) -> DataFrame:
    """Return the live leaderboard of the top 10 categories."""
    shop = Shop(spark, data_dir)
    job = live_reports.CategoryLeaderboard(spark, shop.users(), bounds, work_dir)
    job.catch_up(shop.stream("user_visit_action"))
    return job.board.read()


def stream_page_conversion(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return live purchase funnel conversion rates, corrected for late-arriving actions."""
    job = live_reports.LivePageConversion(spark, work_dir)
    job.catch_up(Shop(spark, data_dir).stream("user_visit_action"))
    return job.rates.read()
