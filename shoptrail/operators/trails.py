"""Clickstream analysis: page transitions, paths and funnels.

A session's trail is its timestamped rows ordered by time, then page; a transition is a pair of
consecutive rows. A *page event* (a row of `stops`) represents `copies` rows with the same session,
second and page. In a hot session all duplicates are merged into one event, which limits an hour to
3,600 events per page.

All functions take conformed actions, weighted or not.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    asc,
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    get,
    inline,
    least,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from shoptrail.functions.actions import action_epoch_seconds
from shoptrail.functions.flows import STEP_SEPARATOR, step_label
from shoptrail.functions.text import percent
from shoptrail.functions.times import HOUR_SECONDS, time_bucket
from shoptrail.operators.actions import row_weight
from shoptrail.operators.ranking import top_k
from shoptrail.operators.sequences import with_lead_lag
from shoptrail.operators.skew import (
    Transform,
    transform_with_skew_split,
    merge_duplicates,
    unchanged,
)

PATH_COLUMNS = ("first_page", "second_page", "third_page")


def select_page_events(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select `session_id, second, page_id, copies`; `second` is null without a timestamp."""
    second = action_epoch_seconds().alias("second")
    copies = row_weight(actions).alias("copies")
    return actions.select(*by, "session_id", second, "page_id", copies)


def with_adjacent_events(
    stops: DataFrame,
    offset_cols: Mapping[str, tuple[str, int]],
    by: Sequence[str] = (),
    per_trail: Transform = unchanged,
) -> DataFrame:
    """Add lead and lag values from page events in the same trail; see `with_lead_lag`."""
    keys = [*by, "session_id"]
    return with_lead_lag(
        stops, keys, ["second", "page_id"], offset_cols, per_key=per_trail
    )


def count_transitions(
    stops: DataFrame, by: Sequence[str] = (), per_trail: Transform = unchanged
) -> DataFrame:
    """Count each page event's `rows` by `next_page_id`, which is null if there is no next page.

    `per_trail` is a follow-up transform on each trail's transitions, run in the task that sorted it.
    """

    def expand_transitions(events: DataFrame) -> DataFrame:
        transitions = explode_transitions(col("_following"))
        return per_trail(
            events.select(*by, "session_id", "second", "page_id", transitions)
        )

    return with_adjacent_events(
        stops, {"_following": ("page_id", 1)}, by, expand_transitions
    )


def explode_transitions(next_page: Column) -> Column:
    """Explode an event into one transition to `next_page` and self-transitions for extra copies."""
    outgoing = struct(next_page.alias("next_page_id"), lit(1).alias("rows"))
    self_transition = struct(
        when(col("second").isNotNull(), col("page_id")).alias("next_page_id"),
        (col("copies") - 1).alias("rows"),
    )
    transitions = when(col("copies") > 1, array(outgoing, self_transition)).otherwise(
        array(outgoing)
    )
    return inline(transitions)


def session_moves(stops: DataFrame) -> DataFrame:
    """Count direct page-to-page transitions per session."""

    def sum_transitions(transitions: DataFrame) -> DataFrame:
        return (
            transitions.filter(col("next_page_id").isNotNull())
            .groupBy("session_id", "page_id", "next_page_id")
            .agg(F.sum("rows").alias("moves"))
        )

    return count_transitions(stops, per_trail=sum_transitions)


def move_rates(stops: DataFrame) -> DataFrame:
    """Return each transition's share of its source page's rows, including null-timestamp rows."""
    return compute_transition_rates(count_transitions(stops))


def compute_transition_rates(
    transitions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum `count_transitions` output into `moves` per page pair, `visits` per page and `rate`."""
    page = col("page_id")
    next_page = col("next_page_id")
    return (
        transitions.groupBy(*by, page, next_page)
        .agg(F.sum("rows").alias("moves"))
        .withColumn("visits", F.sum("moves").over(Window.partitionBy(*by, page)))
        .filter(next_page.isNotNull())
        .select(
            *by,
            page,
            next_page,
            step_label(page, next_page).alias("page_flow"),
            "moves",
            "visits",
            (col("moves") / col("visits")).alias("rate"),
        )
    )


def compute_transition_probabilities(actions: DataFrame) -> DataFrame:
    """Compute page transition probabilities from timestamped rows; a null next page is an exit."""
    page_total = F.sum("rows").over(Window.partitionBy("page_id"))
    return (
        count_transitions(select_page_events(actions))
        .filter(col("second").isNotNull())
        .groupBy("page_id", "next_page_id")
        .agg(F.sum("rows").alias("rows"))
        .select("page_id", "next_page_id", (col("rows") / page_total).alias("chance"))
    )


def filter_by_pages(df: DataFrame, pages: Sequence[int]) -> DataFrame:
    """Return the rows on any of the given pages."""
    return df.filter(col("page_id").isin(*pages))


def on_flow(transitions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Filter transitions to the steps of `flow`. Pair pages first, as a detour invalidates a step."""
    steps = [f"{page}{STEP_SEPARATOR}{next_page}" for page, next_page in pairwise(flow)]
    return transitions.filter(
        step_label(col("page_id"), col("next_page_id")).isin(steps)
    )


def count_page_visits(actions: DataFrame) -> DataFrame:
    """Count actions of any kind per page."""
    return actions.groupBy("page_id").agg(F.sum(row_weight(actions)).alias("visits"))


def compute_flow_conversion(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Return the conversion rate of each observed step of `flow`, formatted as a percentage."""
    steps = on_flow(move_rates(select_page_events(actions)), flow)
    return steps.select("page_flow", percent(col("rate")).alias("conversion_rate"))


def top_paths(actions: DataFrame, k: int = 100) -> DataFrame:
    """Return the `k` most frequent paths of three consecutive pages, with their session counts."""
    lead_cols = {
        "_next": ("page_id", 1),
        "_next_copies": ("copies", 1),
        "_after": ("page_id", 2),
    }
    page = col("page_id")
    next_page = col("_next")
    copies = col("copies")

    def build_path(
        second_page: Column, third_page: Column, occurrences: Column
    ) -> Column:
        pages = (
            value.alias(name)
            for value, name in zip((page, second_page, third_page), PATH_COLUMNS)
        )
        return struct(*pages, occurrences.cast("bigint").alias("times"))

    page_after_next = when(col("_next_copies") > 1, next_page).otherwise(col("_after"))
    outgoing_path = build_path(next_page, page_after_next, lit(1))
    repeat_paths = [
        build_path(page, next_page, lit(1)),
        build_path(page, page, copies - 2),
    ]
    paths = when(copies > 1, array(outgoing_path, *repeat_paths)).otherwise(
        array(outgoing_path)
    )

    def count_paths(events: DataFrame) -> DataFrame:
        return (
            events.filter(col("second").isNotNull())
            .select("session_id", inline(paths))
            .filter(col("third_page").isNotNull() & (col("times") > 0))
            .groupBy(*PATH_COLUMNS, "session_id")
            .agg(F.sum("times").alias("times"))
        )

    counts = (
        with_adjacent_events(
            select_page_events(actions), lead_cols, per_trail=count_paths
        )
        .groupBy(*PATH_COLUMNS)
        .agg(F.sum("times").alias("path_count"), count("*").alias("session_count"))
    )
    return top_k(counts, [desc("path_count"), *map(asc, PATH_COLUMNS)], k)


def whole_trails(
    stops: DataFrame, most_copies: int, by: Sequence[Column] = ()
) -> DataFrame:
    """Collect each session's trail into a `pages` array. Hot sessions need `collect_hourly_trails`.

    Each event is repeated at most `most_copies` times, which is lossless when matching page
    sequences up to that length.
    """
    repeats = least("copies", lit(most_copies)).cast("int").alias("repeats")
    event = when(col("second").isNotNull(), struct("second", "page_id", repeats))
    pages = transform("stops", lambda event: array_repeat(event.page_id, event.repeats))
    return (
        stops.groupBy("session_id", *by)
        .agg(sort_array(collect_list(event)).alias("stops"))
        .filter(array_size("stops") > 0)
        .withColumn("pages", flatten(pages))
        .drop("stops")
    )


def collect_hourly_trails(stops: DataFrame, most_copies: int) -> DataFrame:
    """Like `whole_trails`, but with one array of bounded length per session and `hour`."""
    hour = time_bucket(col("second"), HOUR_SECONDS).alias("hour")
    return whole_trails(merge_duplicates(stops), most_copies, [hour])


def _compute_funnel_depths(stops: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Compute each session's funnel `depth`: the number of pages of `flow` it visits in order.

    Each hour of a hot session is reduced to a lookup table that maps every possible starting depth
    to the depth at the end of that hour. These tables are then applied in chronological order.
    """
    funnel_pages = lit(list(flow))

    def advance_depth(initial_depth: Column) -> Column:
        return aggregate(
            "pages",
            initial_depth,
            lambda depth, page: when(
                get(funnel_pages, depth) == page, depth + 1
            ).otherwise(depth),
        )

    def transform_regular_sessions(subset: DataFrame) -> DataFrame:
        return whole_trails(subset, len(flow)).select(
            advance_depth(lit(0)).alias("depth")
        )

    def transform_hot_sessions(subset: DataFrame) -> DataFrame:
        depth_lookup = transform(lit(list(range(len(flow) + 1))), advance_depth)
        hourly_lookups = sort_array(
            collect_list(struct("hour", depth_lookup.alias("progress")))
        )
        final_depth = aggregate(
            hourly_lookups, lit(0), lambda depth, hour: hour.progress[depth]
        )
        sessions = collect_hourly_trails(subset, len(flow)).groupBy("session_id")
        return sessions.agg(final_depth.alias("depth")).select("depth")

    return transform_with_skew_split(
        stops, ["session_id"], transform_regular_sessions, transform_hot_sessions
    )


def compute_ordered_funnel(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Count sessions that reach each stage of `flow` in order, allowing other pages in between."""
    depths = _compute_funnel_depths(
        select_page_events(filter_by_pages(actions, flow)), flow
    )
    stage_counts = [
        count_if(col("depth") > stage_index) for stage_index in range(len(flow))
    ]
    stages = [
        struct(
            lit(stage_number).alias("stage"),
            lit(page).cast("bigint").alias("page_id"),
            session_count.alias("session_count"),
            try_divide(session_count, previous_count).alias("rate"),
        )
        for stage_number, (page, session_count, previous_count) in enumerate(
            zip(flow, stage_counts, [lit(0), *stage_counts]), start=1
        )
    ]
    return depths.agg(array(*stages).alias("stages")).select(inline("stages"))
