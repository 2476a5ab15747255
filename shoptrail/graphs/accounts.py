"""Detection of linked accounts and fraud rings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.graphs.components import find_connected_components
from shoptrail.operators.bans import BAN_THRESHOLD, COUNTER_KEYS, over_threshold
from shoptrail.operators.joins import with_membership_flag
from shoptrail.sources.scratch import materialize


def group_users_by_shared_sessions(actions: DataFrame) -> DataFrame:
    """Group users transitively linked by shared, non-empty session ids in conformed actions."""
    valid_actions = actions.filter(
        col("user_id").isNotNull() & (col("session_id") != "")
    )
    return find_connected_components(valid_actions, "user_id", ["session_id"])


def find_fraud_rings(
    clicks: DataFrame, min_clicks: int = 20, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Group users linked by having at least `min_clicks` each for the same ad, city and day.

    `over_threshold` flags members already covered by the per-user ban.
    """
    city_counts = materialize(
        clicks.groupBy(*COUNTER_KEYS, "city").count(), "clicks_per_city"
    )
    heavy_clickers = city_counts.filter(col("count") >= min_clicks)
    rings = find_connected_components(
        heavy_clickers, "user_id", ["day", "ad_id", "city"]
    )
    counters = city_counts.groupBy(*COUNTER_KEYS).agg(
        F.sum("count").alias("click_count")
    )
    offenders = over_threshold(counters, threshold)
    return with_membership_flag(
        rings.toDF("user_id", "ring_id", "ring_size"), offenders, "over_threshold"
    )
