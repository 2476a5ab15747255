"""Row-level ad click ingestion jobs: archiving, validation, deduplication and ban filtering."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from shoptrail import schemas
from shoptrail.functions.ads import CLICK_FIELDS, arrival_window_start
from shoptrail.operators.ad_log import (
    REJECT_SCHEMA,
    parse_clicks,
    get_rejected_messages,
)
from shoptrail.operators.joins import join_lookup
from shoptrail.sources.batch_tables import AppendTable
from shoptrail.sources.day_tables import DayTable
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.sinks import (
    build_append_writer,
    make_idempotent_sink,
    read_appended,
    build_update_writer,
)

CLICK_SCHEMA = "ts bigint, area string, city string, user_id string, ad_id string"


def click_table(spark: SparkSession, path: str) -> DayTable:
    """The table of landed clicks."""
    return DayTable(spark, path, f"message_id bigint, {CLICK_SCHEMA}, day string")


class MessageArchive(StreamJob):
    """Archives every raw message from a subscription."""

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        return {"messages": build_append_writer(messages, self.folder("messages"))}

    def messages(self) -> DataFrame:
        """Return the messages archived so far."""
        return read_appended(
            self.spark, self.folder("messages"), schemas.MESSAGES.toDDL()
        )


class ClickIngest(StreamJob):
    """Writes valid clicks to a table partitioned by day and quarantines invalid messages."""

    def __init__(self, spark: SparkSession, work_dir: str | None = None) -> None:
        super().__init__(spark, work_dir)
        self.table = click_table(spark, self.folder("clicks"))

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        clicks = parse_clicks(messages).drop("received_at")
        return {
            "clicks": clicks.writeStream.foreachBatch(self.table.append),
            "quarantine": build_append_writer(
                get_rejected_messages(messages), self.folder("quarantine")
            ),
        }

    def clicks(self) -> DataFrame:
        """Return the clicks ingested so far."""
        return self.table.read()

    def quarantine(self) -> DataFrame:
        """Return the quarantined messages with their rejection reasons."""
        return read_appended(self.spark, self.folder("quarantine"), REJECT_SCHEMA)


class ResendFilter(StreamJob):
    """Appends each distinct click to `clicks` once, no matter how late its duplicates arrive."""

    def __init__(self, spark: SparkSession, work_dir: str | None = None) -> None:
        super().__init__(spark, work_dir)
        self.clicks = AppendTable(spark, self.folder("clicks"), CLICK_SCHEMA)

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        # `dropDuplicates` would send all duplicates of a hot key to one task; partial aggregation
        # combines them before the shuffle.
        clicks = parse_clicks(messages).select(*CLICK_FIELDS)
        running_counts = clicks.groupBy(*CLICK_FIELDS).agg(count("*").alias("copies"))
        signed_counts = running_counts.unionByName(clicks.withColumn("copies", lit(-1)))
        return {
            "clicks": build_update_writer(
                signed_counts, make_idempotent_sink(self.clicks, self._append_new)
            )
        }

    def _append_new(self, signed_counts: DataFrame, batch_id: int) -> None:
        """Append first-seen clicks: those whose running count equals their count in this batch."""
        prior_counts = signed_counts.groupBy(*CLICK_FIELDS).agg(
            F.sum("copies").alias("copies")
        )
        self.clicks.append(prior_counts.filter("copies = 0").drop("copies"), batch_id)


class ManualBanFilter(StreamJob):
    """Appends clicks to `clicks` unless the user was manually banned at arrival time.

    `manual_bans` is called for every batch, so new bans apply without a restart. A ban applies from
    the first two-second arrival window that starts at or after its `added_at`, or always if that is
    null, so processing a backlog gives the same result as running live.
    """

    def __init__(
        self,
        spark: SparkSession,
        manual_bans: Callable[[], DataFrame],
        work_dir: str | None = None,
    ) -> None:
        super().__init__(spark, work_dir)
        self.manual_bans = manual_bans
        schema = "message_id bigint, ts bigint, user_id string, ad_id string"
        self.clicks = AppendTable(spark, self.folder("clicks"), schema)

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        clicks = parse_clicks(messages).drop("area", "city", "day")
        return {"clicks": clicks.writeStream.foreachBatch(self.apply)}

    def apply(self, clicks: DataFrame, batch_id: int) -> None:
        """Filter one micro-batch against the current blacklist and append the remaining clicks."""
        bans = self.manual_bans().select(
            "user_id", "added_at", lit(True).alias("listed")
        )
        is_before_ban = col("added_at") > arrival_window_start(col("received_at"))
        allowed_clicks = join_lookup(clicks, bans, ["user_id"], "left").filter(
            col("listed").isNull() | is_before_ban
        )
        self.clicks.append(
            allowed_clicks.select("message_id", "ts", "user_id", "ad_id"), batch_id
        )
