"""Daily click forecasts per category."""

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    floor,
    inline,
    lit,
    struct,
)

from shoptrail.sources.scratch import materialize


def forecast_category_clicks(
    actions: DataFrame, cutoff: date, horizon_days: int = 7, decay_weeks: float = 4
) -> DataFrame:
    """Return forecast and actual daily clicks from `cutoff` on for each category seen before it.

    Expects conformed actions. The forecast is the category's click share times the site-wide
    average for that weekday, scaled to the level of the latest week. Pooling weekly seasonality
    and level across categories removes most of the noise in a single category's history. All
    earlier days contribute, with a weight that decays to a quarter after `decay_weeks`.
    """
    daily_clicks = materialize(
        actions.filter(col("kind") == "click")
        .groupBy(col("click_category_id").alias("category_id"), "date")
        .agg(count("*").alias("actual_clicks")),
        "daily_clicks",
    )
    weeks_ago = floor((datediff(lit(cutoff), "date") - 1) / 7)
    train_df = daily_clicks.filter(col("date") < lit(cutoff)).withColumn(
        "weight", F.pow(1 + weeks_ago / decay_weeks, -2)
    )
    history = (
        train_df.groupBy("date", "weight")
        .agg(F.sum("actual_clicks").alias("clicks"))
        .collect()
    )

    forecast_dates = [cutoff + timedelta(offset) for offset in range(horizon_days)]
    daily_factors = [
        struct(
            lit(day).alias("date"),
            lit(_expected_daily_share(history, day)).alias("factor"),
        )
        for day in forecast_dates
    ]
    weighted_clicks = F.sum(col("weight") * col("actual_clicks"))
    return (
        train_df.groupBy("category_id")
        .agg(weighted_clicks.alias("weighted_clicks"))
        .select("*", inline(array(*daily_factors)))
        .join(daily_clicks, ["category_id", "date"], "left")
        .select(
            "category_id",
            "date",
            coalesce("actual_clicks", lit(0)).alias("actual_clicks"),
            (col("weighted_clicks") * col("factor")).alias("forecast_clicks"),
        )
    )


def _expected_daily_share(history: list[Row], day: date) -> float:
    """Return expected site-wide clicks on `day` as a share of total weighted historical clicks."""
    if not history:
        return 0.0

    def weekday_mean(target_date: date) -> float:
        samples = [
            row for row in history if row.date.weekday() == target_date.weekday()
        ] or history
        return fmean([row.clicks for row in samples], [row.weight for row in samples])

    latest_week = sorted(history)[-7:]
    level = sum(row.clicks for row in latest_week) / sum(
        weekday_mean(row.date) for row in latest_week
    )
    return level * weekday_mean(day) / sum(row.weight * row.clicks for row in history)
