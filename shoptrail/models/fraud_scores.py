"""Click fraud scoring, trained on manual bans."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log, unix_millis, when

from shoptrail.functions.times import (
    DAY_MILLIS,
    HOUR_MILLIS,
    MINUTE_MILLIS,
    date_from_epoch_millis,
    time_bucket,
)
from shoptrail.models.classifier import fit_score_expression
from shoptrail.sources.scratch import materialize

# Dimensions by which each user's clicks are counted.
_CLICK_DIMENSIONS = ("ad", "city", "day", "hour", "minute")


def score_clickers(
    clicks: DataFrame, manual_bans: DataFrame, cutoff: date
) -> DataFrame:
    """Score each user not banned before `cutoff` by their similarity to those who were.

    Later bans are not used as training labels; they are reported in `banned_later` for evaluation.
    Returns `user_id`, `click_count`, `banned_later` and `score`.
    """
    ban_date = date_from_epoch_millis(unix_millis("added_at"))
    is_known = ban_date.isNull() | (ban_date < lit(cutoff))
    bans = manual_bans.select(
        "user_id", is_known.alias("known"), (~is_known).alias("banned_later")
    )
    users = (
        materialize(_build_click_features(clicks), "click_habits")
        .join(bans, "user_id", "left")
        .fillna(False)
    )

    features = [log("click_count")]
    for dimension in _CLICK_DIMENSIONS:
        features += [log(f"{dimension}_spread"), log(f"{dimension}_peak")]
    score = fit_score_expression(users, features, col("known"))
    return users.filter(~col("known")).select(
        "user_id", "click_count", "banned_later", score.alias("score")
    )


def _build_click_features(clicks: DataFrame) -> DataFrame:
    """Compute each user's total clicks, plus distinct values and peak clicks per dimension."""
    ts = col("ts")
    click_dimensions = clicks.select(
        "user_id",
        col("ad_id").alias("ad"),
        "city",
        time_bucket(ts, DAY_MILLIS).alias("day"),
        time_bucket(ts, HOUR_MILLIS).alias("hour"),
        time_bucket(ts, MINUTE_MILLIS).alias("minute"),
    )
    grouping_sets = [["user_id", dimension] for dimension in _CLICK_DIMENSIONS]
    counts = click_dimensions.groupingSets(
        grouping_sets, *click_dimensions.columns
    ).count()

    def clicks_by(dimension: str) -> Column:
        return when(col(dimension).isNotNull(), col("count"))

    return counts.groupBy("user_id").agg(
        F.sum(clicks_by("day")).alias("click_count"),
        *(
            count(dimension).alias(f"{dimension}_spread")
            for dimension in _CLICK_DIMENSIONS
        ),
        *(
            F.max(clicks_by(dimension)).alias(f"{dimension}_peak")
            for dimension in _CLICK_DIMENSIONS
        ),
    )
