"""Activity per user: visits, active days, retention and profiles.

All functions take conformed actions. Windows partitioned by user operate on one row per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    grouping,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from shoptrail.functions.actions import action_epoch_seconds, count_by_kind
from shoptrail.functions.times import time_bucket, from_epoch_seconds
from shoptrail.operators.categories import COUNT_COLUMNS
from shoptrail.operators.sequences import sessionize
from shoptrail.sources.scratch import materialize


def sessionize_visits(actions: DataFrame, gap_seconds: int = 1_800) -> DataFrame:
    """Split each user's timestamped actions into visits at inactivity gaps over `gap_seconds`."""
    second = col("second")
    spans = (
        actions.select("user_id", "session_id", action_epoch_seconds().alias("second"))
        .groupBy(
            "user_id", "session_id", time_bucket(second, gap_seconds).alias("interval")
        )
        .agg(
            F.min(second).alias("first"),
            F.max(second).alias("last"),
            count("*").alias("rows"),
        )
        .dropna(subset=["user_id", "first"])
        .drop("interval")
    )
    return (
        sessionize(
            materialize(spans, "visit_spans"), ["user_id"], "first", "last", gap_seconds
        )
        .groupBy(
            "user_id",
            col("run_number").alias("visit_number"),
            from_epoch_seconds(col("run_start")).alias("start_time"),
            from_epoch_seconds(col("run_end")).alias("end_time"),
        )
        .agg(
            F.sum("rows").alias("action_count"),
            count_distinct("session_id").alias("session_count"),
        )
    )


def user_days(actions: DataFrame) -> DataFrame:
    """Return one row per user and active date, with action counts by kind."""
    return (
        actions.dropna(subset=["user_id", "date"])
        .groupBy("user_id", "date")
        .agg(count("*").alias("action_count"), *count_by_kind())
    )


def compute_daily_activity(actions: DataFrame) -> DataFrame:
    """Count active, new and paying users per date, plus exact rolling 7-day active users.

    Each active day covers the user until their next active day, for at most seven days. These
    intervals never overlap, so the 7-day distinct count is a plain sum.
    """
    user_window = Window.partitionBy("user_id").orderBy("date")
    days_covered = least(datediff(lead("date").over(user_window), "date"), lit(7))
    interval_counts = (
        user_days(actions)
        .withColumns(
            {"stretch": days_covered, "is_new": lag("date").over(user_window).isNull()}
        )
        .groupBy("date", "stretch")
        .agg(
            count("*").alias("active_users"),
            count_if("is_new").alias("new_users"),
            count_if(col("pay_count") > 0).alias("paying_users"),
        )
    )
    same_day_counts = [
        F.sum(when(col("later") == 0, col(name))).alias(name)
        for name in ("active_users", "new_users", "paying_users")
    ]
    return (
        interval_counts.withColumn(
            "later", explode(sequence(lit(0), col("stretch") - 1))
        )
        .groupBy(date_add("date", "later").alias("date"))
        .agg(*same_day_counts, F.sum("active_users").alias("active_users_7d"))
        .filter(col("active_users").isNotNull())
    )


def compute_retention(actions: DataFrame) -> DataFrame:
    """Compute daily retention for each cohort of users first seen on the same date."""
    first_date = F.min("date").over(Window.partitionBy("user_id"))
    cohort_size = F.max("retained_users").over(Window.partitionBy("first_date"))
    return (
        user_days(actions)
        .withColumn("first_date", first_date)
        .groupBy("first_date", datediff("date", "first_date").alias("days_later"))
        .agg(count("*").alias("retained_users"))
        .select(
            "first_date",
            "days_later",
            cohort_size.alias("starting_users"),
            "retained_users",
            (col("retained_users") / cohort_size).alias("rate"),
        )
    )


def build_activity_profiles(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Return every registered user's recency, activity, favourite category and most frequent city.

    Grouping sets count each user's actions by date, by clicked category and by city in one scan.
    """
    dimensions = ["date", "category", "city_id"]
    counts = (
        actions.withColumn(
            "category", when(col("kind") == "click", col("click_category_id"))
        )
        .groupingSets(
            [["user_id", dimension] for dimension in dimensions], "user_id", *dimensions
        )
        .agg(
            count("*").alias("rows"),
            *count_by_kind(),
            (grouping("date") == 0).alias("by_date"),
        )
    )

    def get_most_frequent(dimension: str) -> Column:
        sort_key = struct((-col("rows")).alias("lead"), dimension)
        return F.min(when(col(dimension).isNotNull(), sort_key))[dimension]

    profiles = counts.groupBy("user_id").agg(
        F.max("date").alias("last_date"),
        count("date").alias("active_days"),
        *(F.sum(when(col("by_date"), col(name))).alias(name) for name in COUNT_COLUMNS),
        get_most_frequent("category").alias("favourite_category"),
        get_most_frequent("city_id").alias("usual_city_id"),
    )
    registered_users = users.select("user_id").distinct()
    return registered_users.join(profiles, "user_id", "left").fillna(
        0, ["active_days", *COUNT_COLUMNS]
    )
