"""Alerts for bursts of ad clicks from a single user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.times import DAY_MILLIS, time_bucket
from shoptrail.operators.ad_log import parse_clicks
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.sequences import sessionize
from shoptrail.sources.batch_tables import KeyedTable
from shoptrail.sources.scratch import cached
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.lookups import build_day_overlap_filter

_RUN_SCHEMA = "user_id string, start_ts bigint, end_ts bigint, click_count bigint"


class ClickBursts(StreamJob):
    """Sessionizes clicks by user and records sessions with at least `min_clicks` in `alerts`.

    A gap longer than `gap_millis` ends a session. An arbitrarily late click may extend a session or
    merge two, so Spark's session windows would have to emit all sessions after every batch and sort
    each user's clicks in one task. Instead, `runs` holds one row per session and ad, and each batch
    rewrites only the sessions close in time to its clicks.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str | None = None,
        gap_millis: int = 60_000,
        min_clicks: int = 20,
    ) -> None:
        super().__init__(spark, work_dir)
        self.gap_millis = gap_millis
        self.min_clicks = min_clicks
        session_keys = ["user_id", "start_ts"]
        self.runs = KeyedTable(
            spark,
            self.folder("runs"),
            f"{_RUN_SCHEMA}, ad_id string",
            [*session_keys, "end_ts", "ad_id"],
            sort_by=["end_ts", "user_id"],
        )
        self.alerts = KeyedTable(
            spark,
            self.folder("alerts"),
            f"{_RUN_SCHEMA}, ad_count bigint",
            session_keys,
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        clicks = parse_clicks(messages).select("user_id", "ad_id", "ts")
        return {"alerts": clicks.writeStream.foreachBatch(self.apply)}

    def apply(self, clicks: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the stored sessions and update the alerts."""
        new_intervals = (
            clicks.groupBy(
                "user_id",
                "ad_id",
                time_bucket(col("ts"), self.gap_millis).alias("cell"),
            )
            .agg(
                F.min("ts").alias("start_ts"),
                F.max("ts").alias("end_ts"),
                count("*").alias("click_count"),
            )
            .drop("cell")
        )
        with (
            cached(new_intervals),
            cached(self._runs_near(new_intervals, batch_id)) as prior_sessions,
            cached(
                self._merge(prior_sessions.unionByName(new_intervals))
            ) as merged_sessions,
        ):
            self.runs.upsert(merged_sessions, batch_id, superseded=prior_sessions)
            self.alerts.upsert(
                self._bursts(merged_sessions),
                batch_id,
                superseded=self._bursts(prior_sessions),
            )

    def _runs_near(self, intervals: DataFrame, batch_id: int) -> DataFrame:
        earliest = (col("start_ts") - self.gap_millis).alias("earliest")
        latest = (col("end_ts") + self.gap_millis).alias("latest")
        time_bounds = intervals.groupBy("user_id").agg(
            F.min(earliest).alias("earliest"), F.max(latest).alias("latest")
        )
        sessions = self.runs.lookup(
            time_bounds.select("user_id"), before=batch_id
        ).filter(
            build_day_overlap_filter(
                intervals.select(earliest, latest), "start_ts", "end_ts", DAY_MILLIS
            )
        )
        overlaps_bounds = (col("end_ts") >= col("earliest")) & (
            col("start_ts") <= col("latest")
        )
        return (
            join_lookup(sessions, time_bounds, ["user_id"])
            .filter(overlaps_bounds)
            .select(*sessions.columns)
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        return (
            sessionize(intervals, ["user_id"], "start_ts", "end_ts", self.gap_millis)
            .groupBy(
                "user_id",
                col("run_start").alias("start_ts"),
                col("run_end").alias("end_ts"),
                "ad_id",
            )
            .agg(F.sum("click_count").alias("click_count"))
        )

    def _bursts(self, sessions: DataFrame) -> DataFrame:
        return (
            sessions.groupBy("user_id", "start_ts", "end_ts")
            .agg(
                F.sum("click_count").alias("click_count"), count("*").alias("ad_count")
            )
            .filter(col("click_count") >= self.min_clicks)
        )
