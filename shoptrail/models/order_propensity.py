"""Order propensity scoring from a session's early activity."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    log1p,
    struct,
    unix_date,
    when,
)

from shoptrail.functions.actions import action_epoch_seconds, is_search, count_by_kind
from shoptrail.functions.flows import PURCHASE_FUNNEL
from shoptrail.functions.times import DAY_SECONDS
from shoptrail.models.classifier import fit_score_expression
from shoptrail.operators.joins import join_lookup
from shoptrail.sources.scratch import materialize


def score_sessions(
    actions: DataFrame,
    cutoff: date,
    observation_seconds: int = 60,
    funnel: Sequence[int] = PURCHASE_FUNNEL,
) -> DataFrame:
    """Score sessions starting on or after `cutoff` with no order in the first `observation_seconds`.

    Expects conformed actions. The model is trained on earlier sessions as of the cutoff, so later
    orders do not leak into the labels. Returns `session_id`, `ordered` and `score`.
    """
    early_activity = materialize(
        _summarise_early_activity(actions, observation_seconds), "session_openings"
    )
    cutoff_seconds = unix_date(lit(cutoff)).cast("bigint") * DAY_SECONDS
    first_order = col("first_order")
    score = fit_score_expression(
        early_activity.filter(col("start") + observation_seconds < cutoff_seconds),
        _build_features(funnel),
        first_order.isNotNull() & (first_order < cutoff_seconds),
    )
    return early_activity.filter(col("start") >= cutoff_seconds).select(
        "session_id", first_order.isNotNull().alias("ordered"), score.alias("score")
    )


def _summarise_early_activity(
    actions: DataFrame, observation_seconds: int
) -> DataFrame:
    second = col("second")
    events = actions.filter(col("session_id").isNotNull()).withColumn(
        "second", action_epoch_seconds()
    )
    observation_end = col("start") + observation_seconds
    sessions = (
        events.groupBy("session_id")
        .agg(
            F.min(second).alias("start"),
            F.min(when(col("kind") == "order", second)).alias("first_order"),
        )
        .filter(col("first_order").isNull() | (col("first_order") > observation_end))
    )
    sort_key = struct(second, "page_id")
    return (
        join_lookup(events, sessions, ["session_id"])
        .filter(second <= observation_end)
        .groupBy(*sessions.columns)
        .agg(
            F.min(sort_key)["page_id"].alias("entry_page"),
            F.max(sort_key)["page_id"].alias("last_page"),
            (F.max(second) - F.min(second)).alias("active_seconds"),
            count("*").alias("action_count"),
            count_if(is_search()).alias("search_count"),
            *count_by_kind(),
        )
    )


def _build_features(funnel: Sequence[int]) -> list[Column]:
    numeric_cols = (
        "active_seconds",
        "action_count",
        "search_count",
        "click_count",
        "pay_count",
    )
    return [
        *(log1p(name) for name in numeric_cols),
        col("entry_page") == funnel[0],
        col("entry_page").isin(*funnel),
        *(col("last_page") == page for page in funnel),
    ]
