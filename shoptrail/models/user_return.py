"""User return propensity scoring."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    when,
)

from shoptrail.models.classifier import fit_score_expression
from shoptrail.operators.users import user_days
from shoptrail.sources.scratch import materialize


def score_return_propensity(
    actions: DataFrame, cutoff: date, horizon_days: int = 7
) -> DataFrame:
    """Score each user seen before `cutoff` by their likelihood of returning within `horizon_days`.

    Expects conformed actions. The model is trained on a snapshot from one horizon earlier, whose
    labels are known before the cutoff. Features are normalised by days of history so that the two
    snapshots are comparable. Returns `user_id`, `returned` and `score`.
    """
    daily_activity = materialize(user_days(actions), "user_days")
    log_start = (
        daily_activity.filter(col("date") < cutoff).agg(F.min("date")).first()[0]
        or cutoff
    )
    features = [
        col("active_days") / col("history_days"),
        log(col("active_days") / col("history_days")),
        log(col("action_count") / col("history_days")),
        log1p(col("pay_count") / col("history_days")),
        col("idle_days") / col("history_days"),
    ]
    train_df = _build_user_history(
        daily_activity, log_start, cutoff - timedelta(horizon_days), horizon_days
    )
    score = fit_score_expression(train_df, features, col("returned"))
    return _build_user_history(daily_activity, log_start, cutoff, horizon_days).select(
        "user_id", "returned", score.alias("score")
    )


def _build_user_history(
    daily_activity: DataFrame, log_start: date, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Aggregate each user's activity before `as_of_date` and add the `returned` label."""
    days_ago = datediff(lit(as_of_date), "date")
    is_past = days_ago > 0
    return (
        daily_activity.filter(days_ago > -horizon_days)
        .groupBy("user_id")
        .agg(
            count_if(is_past).alias("active_days"),
            F.min(when(is_past, days_ago)).alias("idle_days"),
            F.sum(when(is_past, col("action_count"))).alias("action_count"),
            F.sum(when(is_past, col("pay_count"))).alias("pay_count"),
            bool_or(~is_past).alias("returned"),
        )
        .filter(col("active_days") > 0)
        .withColumn("history_days", lit(max((as_of_date - log_start).days, 1)))
    )
