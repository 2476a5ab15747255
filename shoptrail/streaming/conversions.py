"""Click-to-order conversion attribution over the ad click and user action streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.times import DAY_SECONDS, time_bucket, from_epoch_seconds
from shoptrail.operators.actions import conform
from shoptrail.operators.ad_log import parse_clicks
from shoptrail.operators.advertising import get_order_times, get_shopper_clicks
from shoptrail.operators.sequences import asof_join
from shoptrail.sources.batch_tables import HistoryTable, KeyedTable
from shoptrail.sources.scratch import cached
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.lookups import build_day_overlap_filter


class AdConversions(StreamJob):
    """Records a click in `conversions` if its user places an order in the next `within_seconds`.

    A stream-stream join would pair every click from a high-volume user with each nearby order.
    Instead, both streams are appended to one `events` table, and each batch as-of joins clicks to
    the next order in the time buckets it affects. Clicks and orders may arrive in either order.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str | None = None,
        within_seconds: int = 1_800,
    ) -> None:
        super().__init__(spark, work_dir)
        self.within_seconds = within_seconds
        click_schema = "message_id bigint, user_id bigint, ad_id string"
        self.events = HistoryTable(
            spark,
            self.folder("events"),
            f"{click_schema}, ts bigint, second bigint, stretch bigint",
            sort_by=["second", "message_id"],
        )
        self.conversions = KeyedTable(
            spark,
            self.folder("conversions"),
            f"{click_schema}, first_order_at timestamp_ntz",
            ["message_id"],
        )

    def writers(
        self, messages: DataFrame, raw_actions: DataFrame
    ) -> dict[str, DataStreamWriter]:
        clicks = get_shopper_clicks(parse_clicks(messages))
        events = (
            clicks.select("message_id", "user_id", "ad_id", "ts", "second")
            .unionByName(
                get_order_times(conform(raw_actions)), allowMissingColumns=True
            )
            .withColumn("stretch", time_bucket(col("second"), self.within_seconds))
        )
        return {"conversions": events.writeStream.foreachBatch(self.apply)}

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Append one micro-batch of clicks and orders, and upsert the resulting conversions."""
        self.events.append(events, batch_id)
        new_events = self.events.read_batch(batch_id)
        with cached(self._events_near(new_events, batch_id)) as prior_events:
            combined_events = new_events.withColumn("is_new", lit(True)).unionByName(
                prior_events.withColumn("is_new", lit(False))
            )
            self.conversions.upsert(self._new_conversions(combined_events), batch_id)

    def _events_near(self, new_events: DataFrame, batch_id: int) -> DataFrame:
        bucket = col("stretch")
        epoch_seconds = col("second")
        lookup_keys = new_events.select(
            "user_id", explode(sequence(bucket - 1, bucket + 1)).alias("stretch")
        )
        time_bounds = new_events.select(
            (epoch_seconds - self.within_seconds).alias("earliest"),
            (epoch_seconds + self.within_seconds).alias("latest"),
        )
        prior_events = self.events.lookup(lookup_keys.distinct(), before=batch_id)
        return prior_events.filter(
            build_day_overlap_filter(time_bounds, "second", "second", DAY_SECONDS)
        )

    def _new_conversions(self, events: DataFrame) -> DataFrame:
        is_click = col("message_id").isNotNull()
        orders = events.filter(~is_click).select("user_id", "second", "is_new")
        in_attribution_window = (
            col("match.second") * 1_000 - col("ts") <= self.within_seconds * 1_000
        )
        return (
            asof_join(
                events.filter(is_click),
                orders,
                ["user_id"],
                "second",
                direction="forward",
            )
            .filter(in_attribution_window & (col("is_new") | col("match.is_new")))
            .withColumn("first_order_at", from_epoch_seconds(col("match.second")))
            .select("message_id", "user_id", "ad_id", "first_order_at")
        )
