"""Streaming category and page-conversion reports, computed from raw actions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.flows import PURCHASE_FUNNEL
from shoptrail.functions.times import HOUR_SECONDS, time_bucket
from shoptrail.operators.actions import CATEGORY_COLUMNS, conform, parse_columns
from shoptrail.operators.categories import (
    COUNT_COLUMNS,
    popularity_sort_order,
    count_by_category,
)
from shoptrail.operators.cohorts import (
    CohortBounds,
    compute_user_weights,
    filter_by_age_range,
    filter_by_date_range,
)
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.operators.trails import (
    compute_transition_rates,
    count_transitions,
    on_flow,
    filter_by_pages,
    select_page_events,
)
from shoptrail.sources.batch_tables import HistoryTable, SnapshotTable, CounterTable
from shoptrail.sources.scratch import cached
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.lookups import join_static, build_day_overlap_filter
from shoptrail.streaming.sinks import build_snapshot_writer, build_update_writer


class CategoryLeaderboard(StreamJob):
    """Maintains a cohort's top `k` categories by popularity in the `board` table."""

    INPUT_COLUMNS = ("date", "user_id", *CATEGORY_COLUMNS)

    def __init__(
        self,
        spark: SparkSession,
        users: DataFrame,
        bounds: CohortBounds,
        work_dir: str | None = None,
        k: int = 10,
    ) -> None:
        super().__init__(spark, work_dir)
        self.users = users
        self.bounds = bounds
        self.k = k
        counts_ddl = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
        self.board = SnapshotTable(
            spark, self.folder("board"), f"place int, category_id string, {counts_ddl}"
        )

    def writers(self, raw_actions: DataFrame) -> dict[str, DataStreamWriter]:
        actions = conform(filter_by_date_range(raw_actions, self.bounds))
        user_weights = compute_user_weights(
            filter_by_age_range(self.users, self.bounds)
        )
        cohort_actions = join_static(actions, user_weights, "user_id", "inner")
        return {
            "board": build_snapshot_writer(
                count_by_category(cohort_actions), self.board, self._leaders
            )
        }

    def _leaders(self, counts: DataFrame) -> DataFrame:
        return top_k_per_group(counts, [], popularity_sort_order(), self.k)


class LivePageConversion(StreamJob):
    """Maintains a flow's per-step conversion rates in `rates`, allowing arbitrarily late data.

    A late event that falls between two stored events invalidates the transition between them. Each
    micro-batch therefore reads the affected part of each session, counts its transitions with and
    without the new events, and adds the delta to the running counts in `tallies`.

    Page events are stored in time order, and Spark's state store tracks each session's active
    hours. A batch reads only the hours around its own events, regardless of the history size.
    """

    INPUT_COLUMNS = ("session_id", "action_time", "page_id")

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str | None = None,
        flow: Sequence[int] = PURCHASE_FUNNEL,
    ) -> None:
        super().__init__(spark, work_dir)
        self.flow = flow
        self.stops = HistoryTable(
            spark,
            self.folder("stops"),
            "session_id string, second bigint, page_id bigint, copies bigint",
            sort_by=["second", "session_id"],
        )
        self.tallies = CounterTable(
            spark,
            self.folder("tallies"),
            "page_id bigint, next_page_id bigint, rows bigint",
            ["page_id", "next_page_id"],
        )
        self.rates = SnapshotTable(
            spark,
            self.folder("rates"),
            "page_flow string, moves bigint, visits bigint, rate double",
        )

    def writers(self, raw_actions: DataFrame) -> dict[str, DataStreamWriter]:
        actions = parse_columns(
            raw_actions.select(*self.INPUT_COLUMNS), ["action_time"]
        )
        page_events = select_page_events(actions)
        hour_start = time_bucket(col("second"), HOUR_SECONDS) * HOUR_SECONDS
        active_hours = page_events.groupBy("session_id").agg(
            collect_set(hour_start).alias("hours")
        )
        return {
            "rates": build_update_writer(
                page_events.unionByName(active_hours, allowMissingColumns=True),
                self._apply,
            )
        }

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch's page events and update the rates, using each session's active `hours`."""
        with cached(batch_df):
            self.stops.append(
                batch_df.filter(col("hours").isNull()).drop("hours"), batch_id
            )
            new_events = self.stops.read_batch(batch_id)
            affected_hours = _get_affected_hours(
                new_events,
                batch_df.dropna(subset="hours").select("session_id", "hours"),
            )
            hour_filter = build_day_overlap_filter(
                affected_hours, "second", "second", HOUR_SECONDS, ranges=32
            )
        with cached(
            _surroundings(self.stops.read(batch_id, among=hour_filter), new_events)
        ) as stored_events:
            grouped_deltas = filter_by_pages(
                _compute_transition_deltas(stored_events, new_events), self.flow
            ).groupBy(*self.tallies.keys)
            self.tallies.add(grouped_deltas.agg(F.sum("rows").alias("rows")), batch_id)
        transition_counts = self.tallies.read(before=batch_id + 1).filter(
            col("rows") != 0
        )
        rates = on_flow(compute_transition_rates(transition_counts), self.flow)
        self.rates.replace(rates.drop("page_id", "next_page_id"), batch_id)


def _compute_time_spans(page_events: DataFrame) -> DataFrame:
    by_session = page_events.dropna(subset="second").groupBy("session_id")
    return by_session.agg(F.min("second").alias("first"), F.max("second").alias("last"))


def _get_affected_hours(new: DataFrame, active_hours: DataFrame) -> DataFrame:
    """Return each session's active hours in its new events' time span, plus one on each side."""
    lower_bound = col("first") - HOUR_SECONDS
    upper_bound = col("last")
    prev_hour = array_max(F.filter("hours", lambda hour: hour <= lower_bound))
    next_hour = array_min(F.filter("hours", lambda hour: hour > upper_bound))
    affected_hours = F.filter(
        "hours",
        lambda hour: hour.between(
            coalesce(prev_hour, lower_bound), coalesce(next_hour, upper_bound)
        ),
    )
    hours_with_spans = join_lookup(
        active_hours, _compute_time_spans(new), ["session_id"]
    )
    return hours_with_spans.select(explode(affected_hours).alias("start")).withColumn(
        "end", col("start")
    )


def _surroundings(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Return each session's stored events in its new events' time span, plus one on each side."""
    second = col("second")
    is_before = second < col("first")
    is_after = second > col("last")
    sort_key = struct("second", "page_id")
    nearest = when(col("before"), col("latest")).otherwise(col("earliest"))
    return (
        join_lookup(
            stored.dropna(subset="second"), _compute_time_spans(new), ["session_id"]
        )
        .groupBy(
            "session_id",
            is_before.alias("before"),
            when(~is_before & ~is_after, sort_key),
        )
        .agg(
            F.min(sort_key).alias("earliest"),
            F.max(sort_key).alias("latest"),
            F.sum("copies").alias("copies"),
        )
        .withColumn("nearest", nearest)
        .select("session_id", "nearest.*", "copies")
    )


def _compute_transition_deltas(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Return signed transition counts: stored and new events combined, minus stored events alone."""
    signed_events = stored.withColumn("sign", explode(lit([-1, 1]))).unionByName(
        new.withColumn("sign", lit(1))
    )
    return count_transitions(signed_events, ["sign"]).select(
        "page_id", "next_page_id", (col("sign") * col("rows")).alias("rows")
    )
