"""Click fraud detection on a stored ad log. Click inputs must already be parsed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from shoptrail.functions.text import as_integer
from shoptrail.functions.times import (
    DAY_MILLIS,
    HOUR_MILLIS,
    MINUTE_MILLIS,
    time_bucket,
)
from shoptrail.operators.joins import join_lookup, with_membership_flag
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.operators.sequences import with_lead_lag, with_running_aggregate
from shoptrail.operators.skew import merge_duplicates
from shoptrail.sources.scratch import materialize

# A user is permanently banned on reaching this many clicks on one ad in one day.
BAN_THRESHOLD = 100
COUNTER_KEYS = ("user_id", "day", "ad_id")
CANDIDATE_THRESHOLDS = (10, 25, 50, 75, 100, 150, 200)


def count_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Count clicks per user, day and ad. Supports batch and streaming DataFrames."""
    return clicks.groupBy(*COUNTER_KEYS).agg(count("*").alias("click_count"))


def over_threshold(
    daily_counts: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Return the distinct users with a `click_count` of at least `threshold`."""
    return (
        daily_counts.filter(col("click_count") >= threshold)
        .select("user_id")
        .distinct()
    )


def banned_users(
    daily_counts: DataFrame, manual_bans: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Return one row per user banned manually or by the threshold, with the ban's `origin`."""
    manual_users = manual_bans.select("user_id", lit(True).alias("manual"))
    threshold_users = over_threshold(daily_counts, threshold).withColumn(
        "manual", lit(False)
    )
    origin = when(bool_or("manual"), "manual").otherwise("threshold")
    return (
        manual_users.unionByName(threshold_users)
        .groupBy("user_id")
        .agg(origin.alias("origin"))
    )


def exclude_banned_users(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Filter out clicks from blacklisted users, matching on the exact `user_id` string."""
    return join_lookup(clicks, blacklist.select("user_id"), ["user_id"], "left_anti")


def find_first_threshold_crossings(
    clicks: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Return each user's first click, by arrival, that brings a daily ad count to `threshold`."""
    arrival_order = [asc("received_at"), asc("message_id")]
    projected = clicks.select(*COUNTER_KEYS, "message_id", "received_at")
    crossings = top_k_per_group(
        projected, COUNTER_KEYS, arrival_order, threshold
    ).filter(col("place") == threshold)
    return top_k_per_group(crossings, ["user_id"], arrival_order, 1).drop("place")


def compute_suspect_click_shares(
    clicks: DataFrame, manual_bans: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Compute the count and share of clicks per day and ad from users banned at any time."""
    daily_counts = count_daily_clicks(clicks)
    banned = banned_users(daily_counts, manual_bans, threshold).select("user_id")
    suspect_clicks = when(col("banned"), col("click_count")).otherwise(0)
    return (
        with_membership_flag(daily_counts, banned, "banned")
        .groupBy("day", "ad_id")
        .agg(
            F.sum("click_count").alias("click_count"),
            F.sum(suspect_clicks).alias("suspect_clicks"),
            count_if("banned").alias("suspect_users"),
        )
        .withColumn("suspect_share", col("suspect_clicks") / col("click_count"))
    )


def evaluate_thresholds(
    clicks: DataFrame,
    actions: DataFrame,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Count the users, clicks and paying customers each threshold would affect, in one pass."""
    users = (
        count_daily_clicks(clicks)
        .groupBy("user_id")
        .agg(F.max("click_count").alias("peak"), F.sum("click_count").alias("clicks"))
        .filter(col("peak") >= min(thresholds))
        .withColumn("user_id", as_integer(col("user_id")))
    )
    paying_users = actions.filter(col("kind") == "pay").select("user_id").dropna()

    def build_metrics(threshold: int):
        is_banned = col("peak") >= threshold
        return struct(
            lit(threshold).alias("threshold"),
            count_if(is_banned).alias("banned_users"),
            coalesce(F.sum(when(is_banned, col("clicks"))), lit(0)).alias(
                "their_clicks"
            ),
            count_if(is_banned & col("pays")).alias("paying_users"),
        )

    return (
        with_membership_flag(users, paying_users, "pays")
        .agg(array(*map(build_metrics, thresholds)).alias("outcomes"))
        .select(inline("outcomes"))
    )


def find_rolling_day_offenders(
    clicks: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Find users who reach `threshold` clicks on one ad within any rolling 24-hour window.

    Only user-ad pairs with enough clicks over two consecutive days can qualify. For those, each
    click emits +1 at its timestamp and -1 a day later; the running sum is the rolling count.
    """
    keys = ["user_id", "ad_id"]
    ts = col("ts")
    two_day_window = Window.partitionBy(*keys).orderBy("day_number").rangeBetween(-1, 0)
    candidates = (
        clicks.groupBy(*keys, time_bucket(ts, DAY_MILLIS).alias("day_number"))
        .agg(count("*").alias("clicks"))
        .withColumn("two_day_clicks", F.sum("clicks").over(two_day_window))
        .groupBy(*keys)
        .agg(
            F.max("clicks").alias("peak_day_clicks"),
            F.max("two_day_clicks").alias("bound"),
        )
        .filter(col("bound") >= threshold)
    )
    increment = struct(ts.alias("moment"), lit(1).alias("change"))
    decrement = struct((ts + DAY_MILLIS).alias("moment"), lit(-1).alias("change"))
    deltas = (
        join_lookup(clicks, materialize(candidates, "suspects"), keys)
        .select(*keys, "peak_day_clicks", inline(array(increment, decrement)))
        .groupBy(*keys, "peak_day_clicks", "moment")
        .agg(F.sum("change").alias("change"))
    )
    deltas = materialize(deltas, "rolling_changes")
    hour = time_bucket(col("moment"), HOUR_MILLIS)
    return (
        with_running_aggregate(
            deltas, keys, ["moment"], hour, F.sum, "change", "rolling"
        )
        .filter(col("rolling") >= threshold)
        .groupBy(*keys)
        .agg(
            F.max("rolling").alias("peak_clicks"),
            F.min("moment").alias("crossed_ts"),
            F.max("peak_day_clicks").alias("peak_day_clicks"),
        )
        .withColumn("dodged", col("peak_day_clicks") < threshold)
    )


def find_multi_ad_offenders(
    clicks: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Find the days on which a user reached `threshold` clicks in total but not on any single ad."""
    return (
        count_daily_clicks(clicks)
        .groupBy("user_id", "day")
        .agg(
            F.sum("click_count").alias("click_count"),
            count("*").alias("ad_count"),
            F.max("click_count").alias("peak_ad_clicks"),
        )
        .filter((col("click_count") >= threshold) & (col("peak_ad_clicks") < threshold))
    )


def find_periodic_clickers(
    clicks: DataFrame, min_periodic_clicks: int = 20, jitter_percent: int = 10
) -> DataFrame:
    """Find users whose periodic clicks reach both `min_periodic_clicks` and half of their total.

    A click is periodic if the interval after it is within `jitter_percent` of the one before it.
    Clicks are deduplicated by user and millisecond, so resent messages do not break the pattern.
    """
    click_times = merge_duplicates(
        clicks.select("user_id", "ts", lit(1).alias("copies"))
    )
    offsets = {"previous": ("ts", -1), "next": ("ts", 1)}
    gap_before = col("ts") - col("previous")
    gap_after = col("next") - col("ts")
    is_periodic = F.abs(gap_after - gap_before) * 100 <= gap_before * jitter_percent
    periodic_count = col("beat_count")
    return (
        with_lead_lag(
            click_times, ["user_id"], ["ts"], offsets, MINUTE_MILLIS, sized_by=clicks
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("click_count"),
            count_if(is_periodic).alias("beat_count"),
            (avg(when(is_periodic, gap_before)) / 1_000).alias("mean_pause_seconds"),
        )
        .filter(
            (periodic_count >= min_periodic_clicks)
            & (2 * periodic_count >= col("click_count"))
        )
    )
