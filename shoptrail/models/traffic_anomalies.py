"""Detection of hourly click spikes per ad and area."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, sqrt, timestamp_millis, when

from shoptrail.functions.times import HOUR_MILLIS, time_bucket
from shoptrail.operators.joins import join_lookup, with_group_totals
from shoptrail.sources.scratch import materialize


def detect_traffic_spikes(
    clicks: DataFrame, min_score: float = 5.0, min_clicks: int = 10
) -> DataFrame:
    """Return the hours per ad and area with clicks at least `min_score` deviations above baseline.

    The baseline is the ad and area's usual share of all clicks times the site-wide clicks in that
    hour, so daily seasonality and site-wide peaks are not flagged. The model is fitted twice, the
    second time without the spikes found by the first, so that a sustained attack cannot inflate
    the baseline. `pattern` is `spread` if the hour is still anomalous without its most active user,
    which a per-user ban would miss, and `single_user` otherwise.
    """
    group_keys = ["ad_id", "area", "hour"]
    hourly_clicks = materialize(
        clicks.groupBy(
            "ad_id",
            "area",
            time_bucket(col("ts"), HOUR_MILLIS).alias("hour"),
            "user_id",
        )
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("click_count"),
            F.count("*").alias("user_count"),
            F.max("count").alias("top_user_clicks"),
        ),
        "hourly_ad_clicks",
    )
    observed = col("click_count")
    expected = col("expected_clicks")

    def is_spike(count: Column) -> Column:
        return (count >= min_clicks) & (
            _deviance_residual(count, expected) >= min_score
        )

    first_fit = _with_expected_clicks(
        hourly_clicks.withColumn("normal", observed.cast("double"))
    )
    adjusted_count = when(is_spike(observed), expected).otherwise(observed)
    baseline = first_fit.withColumn("normal", adjusted_count)
    final_fit = _with_expected_clicks(materialize(baseline, "normal_ad_clicks"))
    is_distributed = is_spike(observed - col("top_user_clicks"))
    return final_fit.filter(is_spike(observed)).select(
        "ad_id",
        "area",
        timestamp_millis(col("hour") * HOUR_MILLIS).alias("hour_start"),
        observed,
        expected,
        _deviance_residual(observed, expected).alias("score"),
        "user_count",
        "top_user_clicks",
        when(is_distributed, "spread").otherwise("single_user").alias("pattern"),
    )


def _with_expected_clicks(hourly_clicks: DataFrame) -> DataFrame:
    """Add `expected_clicks`, a leave-one-out estimate from `normal` with add-one smoothing."""
    row_clicks = col("normal")
    total_clicks = hourly_clicks.agg(F.sum(row_clicks)).first()[0] or 0.0
    hourly_totals = hourly_clicks.groupBy("hour").agg(
        F.sum(row_clicks).alias("hour_total")
    )
    with_totals = join_lookup(
        with_group_totals(hourly_clicks, ["ad_id", "area"], pair_total="normal"),
        hourly_totals,
        ["hour"],
    )
    same_pair = col("pair_total") - row_clicks
    same_hour = col("hour_total") - row_clicks
    other_clicks = total_clicks - same_pair - same_hour - row_clicks
    expected = (same_pair + 1) * (same_hour + 1) / (other_clicks + 1)
    return with_totals.withColumn("expected_clicks", expected).drop(
        "pair_total", "hour_total"
    )


def _deviance_residual(count: Column, expected: Column) -> Column:
    """Return the Poisson deviance residual, floored at 0; close to a z-score even at low counts."""
    deviance = 2 * (count * log(count / expected) - (count - expected))
    return when(count > expected, sqrt(greatest(deviance, lit(0.0)))).otherwise(0.0)
