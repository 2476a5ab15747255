"""Streaming click totals, kept in Spark's state store and pre-aggregated before each shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    timestamp_millis,
    unix_millis,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.ads import counter_key, location_key
from shoptrail.functions.times import DAY_MILLIS, HOUR_MILLIS, time_bucket
from shoptrail.operators.ad_log import parse_clicks
from shoptrail.operators.bans import BAN_THRESHOLD, count_daily_clicks, over_threshold
from shoptrail.operators.ranking import top_k_with_ties
from shoptrail.sources.batch_tables import KeyedTable
from shoptrail.sources.scratch import cached_on_first_use
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.lookups import join_static
from shoptrail.streaming.sinks import (
    build_append_writer,
    make_idempotent_sink,
    read_appended,
    build_update_writer,
    build_upsert_writer,
)


def counter_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of click counts per user, day and ad, with string keys, sorted by day."""
    schema = "counter_key string, user_id string, day string, ad_id string, click_count bigint"
    return KeyedTable(
        spark, path, schema, ["day", "user_id", "ad_id"], sort_by=["day", "user_id"]
    )


def _count_by(clicks: DataFrame, *keys: str | Column) -> DataFrame:
    return clicks.groupBy(*keys).agg(count("*").alias("click_count"))


class DailyClickCounts(StreamJob):
    """Maintains click counts per user, day and ad in `counters`. Counters never expire."""

    def __init__(self, spark: SparkSession, work_dir: str | None = None) -> None:
        super().__init__(spark, work_dir)
        self.counters = counter_table(spark, self.folder("counters"))

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        counters = count_daily_clicks(parse_clicks(messages)).withColumn(
            "counter_key", counter_key()
        )
        return {"counters": build_upsert_writer(counters, self.counters)}

    def create_views(self, warehouse: Warehouse) -> None:
        """Create the `daily_ad_counts` SQL view, which stays current after each batch."""
        self.counters.create_view(warehouse, "daily_ad_counts")


class ThresholdAlerts(StreamJob):
    """Adds users whose counter reaches the threshold to `users`, without dropping clicks."""

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str | None = None,
        threshold: int = BAN_THRESHOLD,
    ) -> None:
        super().__init__(spark, work_dir)
        self.threshold = threshold
        self.users = KeyedTable(
            spark, self.folder("users"), "user_id string", ["user_id"]
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        writer = count_daily_clicks(parse_clicks(messages)).writeStream.outputMode(
            "update"
        )
        return {
            "users": writer.foreachBatch(
                make_idempotent_sink(self.users, self._list_new_users)
            )
        }

    def _list_new_users(self, counters: DataFrame, batch_id: int) -> None:
        flagged_users = over_threshold(counters, self.threshold)
        self.users.upsert(
            flagged_users.subtract(self.users.read(before=batch_id)), batch_id
        )


class CityClickCounts(StreamJob):
    """Maintains daily click counts per area, city and ad in `totals`, excluding banned users."""

    KEYS = ("day", "area", "city", "ad_id")

    def __init__(
        self, spark: SparkSession, banned: DataFrame, work_dir: str | None = None
    ) -> None:
        super().__init__(spark, work_dir)
        self.banned = banned.select("user_id")
        schema = (
            "day string, area string, city string, ad_id string,"
            " export_key string, click_count bigint"
        )
        self.totals = KeyedTable(spark, self.folder("totals"), schema, self.KEYS)

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        allowed_clicks = join_static(
            parse_clicks(messages), self.banned, "user_id", "left_anti"
        )
        totals = _count_by(allowed_clicks, *self.KEYS).withColumn(
            "export_key", location_key()
        )
        return {"totals": build_upsert_writer(totals, self.totals)}


class AreaAdBoard(StreamJob):
    """Maintains the top `k` ads by clicks per day and area in `board`, including ties.

    The state has one row per day, area and ad, regardless of click volume. Counts only increase, so
    each batch ranks just its updated counts against the previous top ads for their day and area.
    """

    def __init__(
        self, spark: SparkSession, work_dir: str | None = None, k: int = 3
    ) -> None:
        super().__init__(spark, work_dir)
        self.k = k
        schema = (
            "day string, area string, ad_id string, click_count bigint, click_rank int"
        )
        keys = ["day", "area", "ad_id"]
        self.board = KeyedTable(
            spark, self.folder("board"), schema, keys, sort_by=["day"]
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        totals = _count_by(parse_clicks(messages), *self.board.keys)
        return {"board": build_update_writer(totals, self._rerank)}

    def create_views(self, warehouse: Warehouse) -> None:
        """Create the `area_ad_board` SQL view, which stays current after each batch."""
        self.board.create_view(warehouse, "area_ad_board")

    def _rerank(self, updated_counts: DataFrame, batch_id: int) -> None:
        with cached_on_first_use(updated_counts):
            days = updated_counts.agg(collect_set("day")).first()[0]
            prior_top_ads = self.board.lookup(
                updated_counts.select("day", "area"), before=batch_id
            )
            prior_top_ads = prior_top_ads.filter(col("day").isin(days)).drop(
                "click_rank"
            )
            candidates = updated_counts.unionByName(prior_top_ads).groupBy(
                *self.board.keys
            )
            totals = candidates.agg(F.max("click_count").alias("click_count"))
            top_ads = top_k_with_ties(
                totals, ["day", "area"], "click_count", self.k, "click_rank"
            )
            self.board.upsert(top_ads, batch_id, superseded=prior_top_ads)


class SlidingHourCounts(StreamJob):
    """Maintains click counts per ad in `windows`, using a 1-hour window with a 10-minute slide."""

    def __init__(self, spark: SparkSession, work_dir: str | None = None) -> None:
        super().__init__(spark, work_dir)
        schema = "window_start timestamp, ad_id string, click_count bigint"
        self.windows = KeyedTable(
            spark, self.folder("windows"), schema, ["window_start", "ad_id"]
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        sliding_window = window(timestamp_millis("ts"), "1 hour", "10 minutes")
        counts = _count_by(parse_clicks(messages), sliding_window, "ad_id").select(
            col("window.start").alias("window_start"), "ad_id", "click_count"
        )
        return {"windows": build_upsert_writer(counts, self.windows)}


class LateClickRouting(StreamJob):
    """Finalizes daily `totals` at midnight plus a grace period; late clicks become corrections.

    Lateness is based on queue arrival time, so it does not depend on when the job runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str | None = None,
        grace_millis: int = HOUR_MILLIS,
    ) -> None:
        super().__init__(spark, work_dir)
        self.grace_millis = grace_millis
        schema = "day string, ad_id string, click_count bigint"
        self.totals = KeyedTable(spark, self.folder("totals"), schema, ["day", "ad_id"])

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        clicks = parse_clicks(messages)
        cutoff_millis = (
            time_bucket(col("ts"), DAY_MILLIS) + 1
        ) * DAY_MILLIS + self.grace_millis
        is_late = unix_millis("received_at") >= cutoff_millis
        late_clicks = clicks.filter(is_late).select(
            "message_id", "received_at", "day", "ad_id"
        )
        return {
            "totals": build_upsert_writer(
                _count_by(clicks.filter(~is_late), "day", "ad_id"), self.totals
            ),
            "corrections": build_append_writer(late_clicks, self.folder("corrections")),
        }

    def corrections(self) -> DataFrame:
        """Return the clicks that arrived after their day's cutoff."""
        schema = "message_id bigint, received_at timestamp, day string, ad_id string"
        return read_appended(self.spark, self.folder("corrections"), schema)

    def reconciliation(self) -> DataFrame:
        """Return the on-time and late click counts per day and ad."""
        on_time_counts = self.totals.read().withColumnRenamed(
            "click_count", "on_time_clicks"
        )
        late_counts = (
            self.corrections()
            .groupBy("day", "ad_id")
            .agg(count("*").alias("late_clicks"))
        )
        return on_time_counts.join(late_counts, ["day", "ad_id"], "full").fillna(0)
