"""Reports for all saved conditions at once.

Conditions filter only on action date and user age, so the log is read once and pre-aggregated by
date and age. Only those aggregates are replicated for each matching condition.
All functions take conformed actions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    least,
    lit,
    nullif,
    sequence,
    struct,
    unix_date,
    when,
)

from shoptrail.functions.flows import steps_of
from shoptrail.functions.times import as_date
from shoptrail.operators.categories import (
    COUNT_COLUMNS,
    top_sessions_from_counts,
    popularity_sort_order,
    count_by_category,
    count_sum_exprs,
    explode_selected_categories,
)
from shoptrail.operators.cohorts import compute_user_weights
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.operators.sequences import with_lead_lag
from shoptrail.operators.trails import (
    compute_transition_rates,
    select_page_events,
    explode_transitions,
)
from shoptrail.sources.scratch import materialize


def _within_bounds(value_col: str, lower_col: str, upper_col: str) -> Column:
    """Check an inclusive range. A null bound is unbounded; a null value fails any set bound."""
    meets_lower = col(lower_col).isNull() | (col(value_col) >= col(lower_col))
    meets_upper = col(upper_col).isNull() | (col(value_col) <= col(upper_col))
    return meets_lower & meets_upper


def _explode_condition_dates(conditions: DataFrame, df: DataFrame) -> DataFrame:
    """Explode each condition into one row per day, with its age bounds.

    Date bounds are clamped to the date range of `df`. A condition without date bounds also gets
    a row with a null date, to match undated rows.
    """
    date_range = df.agg(F.min("date"), F.max("date")).first()
    min_date, max_date = (lit(day).cast("date") for day in date_range)
    start = as_date(col("start_date"))
    end = as_date(col("end_date"))
    first_day = unix_date(greatest(start, min_date))
    last_day = unix_date(least(end, max_date))
    days_in_range = when(
        min_date.isNotNull() & (first_day <= last_day), sequence(first_day, last_day)
    )
    null_day = when(start.isNull() & end.isNull(), array(lit(None)))
    days = concat(
        *(coalesce(day_array, array()) for day_array in (days_in_range, null_day))
    )
    return conditions.withColumn("day", explode(days)).select(
        "condition_id",
        date_from_unix_date("day").alias("date"),
        *(nullif(name, lit(0)).alias(name) for name in ("start_age", "end_age")),
    )


def _with_ages(df: DataFrame, users: DataFrame) -> DataFrame:
    return join_lookup(df, compute_user_weights(users, "age"), ["user_id"])


def _join_conditions(aggregates: DataFrame, conditions: DataFrame) -> DataFrame:
    """Join each row to every condition that matches its `date` and `age`."""
    aggregates = materialize(aggregates, "shared_figures")
    condition_dates = materialize(
        _explode_condition_dates(conditions, aggregates), "covered_days"
    )
    return join_lookup(aggregates, condition_dates, ["date"]).filter(
        _within_bounds("age", "start_age", "end_age")
    )


def compute_cohort_sizes(
    actions: DataFrame, users: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Count actions, sessions and users in each condition's cohort; empty cohorts get zeros."""
    activity = actions.groupBy("user_id", "session_id", "date").agg(
        count("*").alias("rows")
    )
    sizes = (
        _join_conditions(_with_ages(activity, users), conditions)
        .groupBy("condition_id")
        .agg(
            F.sum(col("rows") * col("weight")).alias("action_count"),
            count_distinct("session_id").alias("session_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )
    return (
        conditions.select("condition_id").join(sizes, "condition_id", "left").fillna(0)
    )


def top_categories_per_condition(
    actions: DataFrame, users: DataFrame, conditions: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` categories in each condition's cohort."""
    partial_counts = count_by_category(_with_ages(actions, users), ["date", "age"])
    counts = (
        _join_conditions(partial_counts, conditions)
        .groupBy("condition_id", "category_id")
        .agg(*count_sum_exprs())
    )
    top = top_k_per_group(counts, ["condition_id"], popularity_sort_order(), k)
    return top.select("condition_id", "place", "category_id", *COUNT_COLUMNS)


def top_sessions_per_condition(
    actions: DataFrame,
    users: DataFrame,
    conditions: DataFrame,
    selected_categories: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Return the `k` most active sessions in each condition's cohort, per selected category."""
    group_keys = ["condition_id", "category_id"]
    partial_counts = (
        explode_selected_categories(_with_ages(actions, users), selected_categories)
        .groupBy("category_id", "session_id", "date", "age")
        .agg(F.sum("weight").alias("click_count"))
    )
    counts = (
        _join_conditions(partial_counts, conditions)
        .join(selected_categories, group_keys, "left_semi")
        .groupBy(*group_keys, "session_id")
        .agg(F.sum("click_count").alias("click_count"))
    )
    top = top_sessions_from_counts(counts, k, by=["condition_id"])
    return top.select(*group_keys, "place", "session_id", "click_count")


def condition_steps(conditions: DataFrame) -> DataFrame:
    """Return one row per condition and distinct step of its page flow."""
    return conditions.select("condition_id", inline(steps_of(col("target_page_flow"))))


def conversion_per_condition(
    actions: DataFrame, users: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Compute single-step conversion rates for each condition's page flow within its cohort.

    A session consists of *segments*: consecutive events with the same date and age. A condition
    matches all of a segment or none of it, so transitions within segments are counted once for all
    conditions. Only events at segment boundaries are re-sorted per condition.
    """
    aggregates = _join_conditions(
        _aggregate_segment_transitions(actions, users), conditions
    )
    order_by = ["second", "page_id", "date", "age", "leaves"]
    is_boundary = col("second").isNotNull()
    boundary_events = aggregates.filter(is_boundary).select(
        "condition_id", "session_id", *order_by, col("rows").alias("copies")
    )
    boundary_transitions = with_lead_lag(
        boundary_events,
        ["condition_id", "session_id"],
        order_by,
        {"next_page_id": ("page_id", 1)},
    )
    transition_keys = ["condition_id", "page_id", "next_page_id"]
    transitions = aggregates.filter(~col("leaves")).select(*transition_keys, "rows")
    transitions = transitions.union(
        boundary_transitions.filter("leaves").select(*transition_keys, "copies")
    )

    steps = condition_steps(conditions)
    rates = compute_transition_rates(transitions, ["condition_id"]).join(
        steps, transition_keys, "left_semi"
    )
    return rates.select("condition_id", "page_flow", "moves", "visits", "rate")


def _aggregate_segment_transitions(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate transitions by date and age, keeping session and timestamp at segment boundaries.

    Transitions out of a segment are flagged in `leaves`. Their next page is left null because it
    depends on the condition.
    """
    segmented = _with_ages(actions, users).withColumn("stretch", struct("date", "age"))
    events = with_lead_lag(
        select_page_events(segmented, ["stretch"]),
        ["session_id"],
        ["second", "page_id", "stretch"],
        {
            "before": ("stretch", -1),
            "after": ("stretch", 1),
            "following": ("page_id", 1),
        },
        sized_by=actions,
    )
    segment = col("stretch")
    starts_segment, ends_segment = (
        coalesce(adjacent, segment) != segment for adjacent in ("before", "after")
    )
    exits_segment = ends_segment & col("next_page_id").isNull()
    boundary_cols = (
        when(starts_segment | exits_segment, col(name)).alias(name)
        for name in ("session_id", "second")
    )
    return (
        events.select("*", explode_transitions(when(~ends_segment, col("following"))))
        .select(
            "stretch.*",
            *boundary_cols,
            "page_id",
            "next_page_id",
            exits_segment.alias("leaves"),
            "rows",
        )
        .groupBy(
            "date", "age", "session_id", "second", "page_id", "next_page_id", "leaves"
        )
        .agg(F.sum("rows").alias("rows"))
    )
