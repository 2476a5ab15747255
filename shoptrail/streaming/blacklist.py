"""Streaming blacklist: count ad clicks, ban users at a threshold, and drop their later clicks.

A streaming plan cannot read its own output, but this job does not need it to. Spark's state store
keeps an unfiltered running count for each counter. The counter's value is that count minus the
dropped clicks, which only banned users have. Each batch therefore looks up only those users'
counters for the days in the batch, so its cost does not grow with the click history.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from shoptrail import schemas
from shoptrail.functions.ads import arrival_window_start, parse_counter_key, counter_key
from shoptrail.operators.ad_log import (
    REJECT_SCHEMA,
    parse_clicks,
    get_rejected_messages,
)
from shoptrail.operators.bans import BAN_THRESHOLD, COUNTER_KEYS, exclude_banned_users
from shoptrail.operators.joins import join_lookup
from shoptrail.session import write_concurrently
from shoptrail.sources import files
from shoptrail.sources.batch_tables import KeyedTable, CounterTable, write_atomically
from shoptrail.sources.scratch import cached_on_first_use
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.sinks import (
    build_append_writer,
    read_appended,
    build_update_writer,
)

# A counter's running total after a batch, including dropped clicks.
_TOTAL_ARRIVED_EXPR = "coalesce(inherited, 0) + arrived"
_BAN_CANDIDATE_CONDITION = "counted > 0 AND origin IS DISTINCT FROM 'threshold'"


def blacklist_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of banned users. A null `banned_at` means the ban applies at all times."""
    schema = "user_id string, origin string, banned_at timestamp"
    return KeyedTable(spark, path, schema, ["user_id"])


def to_blacklist_entries(
    manual_bans: DataFrame, from_added_at: bool = False
) -> DataFrame:
    """Convert manual bans to the blacklist schema."""
    banned_at = col("added_at") if from_added_at else lit(None).cast("timestamp")
    return manual_bans.select(
        "user_id", lit("manual").alias("origin"), banned_at.alias("banned_at")
    )


def add_bans(blacklist: KeyedTable, entries: DataFrame) -> None:
    """Insert the earliest ban for each user who is not already blacklisted.

    The table must not be owned by a streaming query.
    """
    new_bans = exclude_banned_users(entries, blacklist.read())
    earliest_bans = new_bans.groupBy("user_id").agg(
        F.min(struct("banned_at", "origin")).alias("entry")
    )
    new_entries = earliest_bans.select("user_id", "entry.origin", "entry.banned_at")
    blacklist.upsert(new_entries, blacklist.next_batch())


class BlacklistJob(StreamJob):
    """Permanently bans users who click the same ad `threshold` times in one day.

    Clicks are grouped into ticks: two-second windows of queue arrival time. All clicks in the tick
    where a user reaches the threshold are counted, and later ones are dropped, so the result does
    not depend on micro-batch boundaries.

    `manual_bans` is called for every batch, and users stay banned for as long as it returns them.
    These bans apply immediately or, with `from_added_at`, to ticks starting at or after `added_at`.

    `stored_counters` (`counter_key`, `stored_count`) seeds the counters from another system on the
    first start only. A seeded counter cannot trigger a ban until its next click. The source system
    identifies counters only by string key, so once seeded, clicks with the same key share a counter.

    The job maintains the `blacklist`, per-counter `totals`, per-user `accounts` and a quarantine.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str | None = None,
        threshold: int = BAN_THRESHOLD,
        manual_bans: Callable[[], DataFrame] | None = None,
        stored_counters: DataFrame | None = None,
        from_added_at: bool = False,
    ) -> None:
        super().__init__(spark, work_dir)
        self.threshold = threshold
        self.manual_bans = manual_bans
        self.stored_counters = stored_counters
        self.from_added_at = from_added_at
        self.blacklist = blacklist_table(spark, self.folder("blacklist"))
        self.totals = KeyedTable(
            spark,
            self.folder("counters"),
            "counter_key string, user_id string, day string, ad_id string, click_count bigint,"
            " dropped_clicks bigint",
            COUNTER_KEYS,
            sort_by=[col("dropped_clicks") > 0, "day", "user_id"],
        )
        self.accounts = CounterTable(
            spark,
            self.folder("accounts"),
            "user_id string, counted_clicks bigint, dropped_clicks bigint",
            ["user_id"],
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        clicks = parse_clicks(messages).select(
            *COUNTER_KEYS,
            col("user_id").alias("clicker"),
            arrival_window_start(col("received_at")).alias("tick"),
        )
        if (seed_counters := self._inherited()) is None:
            counter_inputs = clicks.withColumn("stored_count", lit(None).cast("bigint"))
        else:
            clicks = clicks.withColumns(parse_counter_key(counter_key()))
            counter_inputs = clicks.unionByName(seed_counters, allowMissingColumns=True)
        running_counts = counter_inputs.groupBy(*COUNTER_KEYS).agg(
            count("tick").alias("arrived"), F.max("stored_count").alias("inherited")
        )
        return {
            "bans": build_update_writer(
                clicks.unionByName(running_counts, allowMissingColumns=True),
                self._apply,
            ),
            "quarantine": build_append_writer(
                get_rejected_messages(messages), self.folder("quarantine")
            ),
        }

    def create_views(self, warehouse: Warehouse) -> None:
        """Create the `ad_counters` and `ad_blacklist` views, which stay current after each batch."""
        self.totals.create_view(warehouse, "ad_counters", "click_count IS NOT NULL")
        self.blacklist.create_view(warehouse, "ad_blacklist")

    def counters(self) -> DataFrame:
        """Return the current value of every counter that was seeded or has a counted click."""
        return (
            self.totals.read()
            .dropna(subset="click_count")
            .select(*COUNTER_KEYS, "click_count")
        )

    def user_accounts(self) -> DataFrame:
        """Return counted and dropped totals and `banned_at` for each user with a valid click."""
        threshold_bans = (
            self.blacklist.read().filter(col("origin") == "threshold").drop("origin")
        )
        return self.accounts.read().join(threshold_bans, "user_id", "left")

    def quarantine(self) -> DataFrame:
        """Return the quarantined messages with their rejection reasons."""
        return read_appended(self.spark, self.folder("quarantine"), REJECT_SCHEMA)

    def _inherited(self) -> DataFrame | None:
        """Return the seed counters, if any, as a stream that emits them all in the first batch."""
        path = self.folder("inherited")
        if not files.exists(self.spark, path):
            if self.stored_counters is None:
                return None
            if files.exists(self.spark, self.folder("checkpoints")):
                raise ValueError(
                    "stored counters can be inherited only at the first start"
                )
            write_atomically(self.stored_counters.write, self.spark, path)
        seed_counters = self.spark.readStream.schema(schemas.STORED_COUNTERS).parquet(
            path
        )
        return seed_counters.withColumns(parse_counter_key(col("counter_key"))).drop(
            "counter_key"
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached_on_first_use(self._standing_bans(batch_id)) as current_bans,
            cached_on_first_use(
                _apply_bans(_aggregate_by_tick(batch_df), current_bans)
            ) as ticks,
        ):
            manual_changes = current_bans.filter("changed")
            days, may_change_bans = (
                ticks.selectExpr(
                    "day",
                    f"{_BAN_CANDIDATE_CONDITION} AND {_TOTAL_ARRIVED_EXPR} >= {self.threshold}",
                )
                .union(manual_changes.selectExpr("NULL", "changed"))
                .toDF("day", "due")
                .selectExpr("collect_set(day)", "bool_or(due)")
                .first()
            )
            dropped_filter = expr("dropped_clicks > 0") & col("day").isin(days)
            dropped_counts = self.totals.read(batch_id, dropped_filter).drop(
                "counter_key", "click_count"
            )
            tick_counts = ticks.join(dropped_counts, list(COUNTER_KEYS), "left").fillna(
                0, "dropped_clicks"
            )
            if may_change_bans:
                threshold_bans = self._update_blacklist(
                    tick_counts, manual_changes.drop("changed"), batch_id
                )
                tick_counts = _apply_bans(
                    tick_counts.drop("origin", "banned_at"), threshold_bans
                )
            sinks = {
                "totals": lambda df: self.totals.upsert(
                    _compute_updated_counters(df), batch_id
                ),
                "accounts": lambda df: self.accounts.add(
                    _aggregate_by_user(df), batch_id
                ),
            }
            write_concurrently(
                lambda name, df: sinks[name](df), dict.fromkeys(sinks, tick_counts)
            )

    def _standing_bans(self, batch_id: int) -> DataFrame:
        """Merge the current manual bans into the blacklist, flagging differences as `changed`.

        A removed ban has a null `origin`.
        """
        existing_bans = self.blacklist.read(before=batch_id)
        if not self.manual_bans:
            return existing_bans.withColumn("changed", lit(False))
        manual_entries = to_blacklist_entries(self.manual_bans(), self.from_added_at)
        return (
            existing_bans.selectExpr(
                "user_id", "struct(origin, banned_at) AS old", "NULL AS new"
            )
            .union(
                manual_entries.selectExpr(
                    "user_id", "NULL", "struct(origin, banned_at)"
                )
            )
            .groupBy("user_id")
            .agg(
                expr("min(old) AS old"),
                expr("if(min(old).origin = 'threshold', min(old), min(new)) AS now"),
            )
            .selectExpr("user_id", "now.*", "now IS DISTINCT FROM old AS changed")
        )

    def _update_blacklist(
        self, tick_counts: DataFrame, manual_changes: DataFrame, batch_id: int
    ) -> DataFrame:
        """Write manual ban changes and new threshold bans, and return the new threshold bans."""
        counter_window = Window.partitionBy(*COUNTER_KEYS)
        count_upper_bound = expr(f"{_TOTAL_ARRIVED_EXPR} - dropped_clicks")
        count_before_batch = count_upper_bound - F.sum("clicks").over(counter_window)
        threshold_bans = (
            tick_counts.filter(count_upper_bound >= self.threshold)
            .withColumn(
                "reached",
                count_before_batch
                + F.sum("counted").over(counter_window.orderBy("tick")),
            )
            .filter(expr(_BAN_CANDIDATE_CONDITION) & (col("reached") >= self.threshold))
            .selectExpr(
                "clicker AS user_id", "'threshold' AS origin", "tick AS banned_at"
            )
        )
        highest_priority_ban = expr(
            "min(struct(origin IS DISTINCT FROM 'threshold', banned_at, origin))"
        )
        changes = (
            threshold_bans.unionByName(manual_changes)
            .groupBy("user_id")
            .agg(highest_priority_ban.alias("ban"))
        )
        entries = changes.select("user_id", "ban.origin", "ban.banned_at")
        self.blacklist.upsert_or_remove(entries, batch_id, col("origin").isNull())
        return self.blacklist.read_batch(batch_id).filter("origin = 'threshold'")


def _aggregate_by_tick(batch_df: DataFrame) -> DataFrame:
    """Aggregate a batch's clicks by counter, user and tick, and attach the running counts.

    Each counter has one row per tick regardless of click rate, or a single zero-click row if it has
    only just been seeded.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(COUNTER_KEYS)})"
    return (
        batch_df.groupBy(*batch_df.columns)
        .agg(expr("count(tick) AS clicks"))
        .selectExpr(
            "* EXCEPT (arrived, inherited)",
            f"max(arrived) {over_clause} AS arrived",
            f"max(inherited) {over_clause} AS inherited",
            "clicks AS counted",
        )
        .filter("clicks > 0 OR arrived = 0")
    )


def _apply_bans(tick_counts: DataFrame, bans: DataFrame) -> DataFrame:
    """Join each user's ban, and set `counted` to 0 for the ticks where it applies."""
    allowed_condition = (
        "origin IS NULL OR if(origin = 'manual', tick < banned_at, tick <= banned_at)"
    )
    ban_lookup = bans.selectExpr("user_id AS clicker", "origin", "banned_at")
    counted = expr(f"if({allowed_condition}, counted, 0)")
    return join_lookup(tick_counts, ban_lookup, ["clicker"], "left").withColumn(
        "counted", counted
    )


def _compute_updated_counters(tick_counts: DataFrame) -> DataFrame:
    """Compute the counters after a batch. Those with only dropped clicks get a null count."""
    has_count = expr("inherited IS NOT NULL OR arrived > dropped_clicks")
    return (
        tick_counts.groupBy(*COUNTER_KEYS, "arrived", "inherited")
        .agg(expr("max(dropped_clicks) + sum(clicks - counted) AS dropped_clicks"))
        .select(
            counter_key().alias("counter_key"),
            *COUNTER_KEYS,
            when(has_count, expr(f"{_TOTAL_ARRIVED_EXPR} - dropped_clicks")).alias(
                "click_count"
            ),
            "dropped_clicks",
        )
    )


def _aggregate_by_user(tick_counts: DataFrame) -> DataFrame:
    return (
        tick_counts.filter("clicks > 0")
        .groupBy(col("clicker").alias("user_id"))
        .agg(
            expr("sum(counted) AS counted_clicks"),
            expr("sum(clicks - counted) AS dropped_clicks"),
        )
    )
