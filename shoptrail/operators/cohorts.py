"""Cohort selection: actions of registered users, filtered by date range and user age range."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from shoptrail.operators.actions import conform, parse_columns
from shoptrail.operators.joins import join_lookup


@dataclass(frozen=True)
class CohortBounds:
    """Inclusive bounds. A date of `None` or `""`, or an age of `None` or 0, means unbounded."""

    start_date: date | str | None = None
    end_date: date | str | None = None
    start_age: int | None = None
    end_age: int | None = None

    @property
    def dates(self) -> tuple[date | None, date | None]:
        """The start and end dates. Raises `ValueError` for an invalid date string."""
        return _parse_date_bound(self.start_date), _parse_date_bound(self.end_date)

    @property
    def ages(self) -> tuple[int | None, int | None]:
        """The minimum and maximum ages."""
        return self.start_age or None, self.end_age or None


def _parse_date_bound(bound: date | str | None) -> date | None:
    return date.fromisoformat(str(bound)) if bound else None


def _between(column: Column, lower: object, upper: object) -> Column:
    meets_lower = lit(True) if lower is None else column >= lower
    meets_upper = lit(True) if upper is None else column <= upper
    return meets_lower & meets_upper


def filter_by_date_range(actions: DataFrame, bounds: CohortBounds) -> DataFrame:
    """Filter actions to the date range and parse `date`. Drop null dates if either bound is set.

    Filtering on the stored column before parsing allows partition pruning and row group skipping,
    whether the table stores dates or strings.
    """
    start, end = (day and day.isoformat() for day in bounds.dates)
    filtered = parse_columns(
        actions.filter(_between(col("date"), start, end)), ["date"]
    )
    return filtered.filter(col("date").isNotNull()) if start or end else filtered


def filter_by_age_range(users: DataFrame, bounds: CohortBounds) -> DataFrame:
    """Filter users to the age range. Drop null ages if either bound is set."""
    return users.filter(_between(col("age"), *bounds.ages))


def join_known_users(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Return each action once per matching user row, with `user_id` parsed and no columns added."""
    parsed = parse_columns(actions, ["user_id"])
    return parsed.join(users.select("user_id"), "user_id").select(*parsed.columns)


def select_cohort(
    actions: DataFrame, users: DataFrame, bounds: CohortBounds
) -> DataFrame:
    """Return the cohort's unweighted actions, with only `date` and `user_id` parsed."""
    return join_known_users(
        filter_by_date_range(actions, bounds), filter_by_age_range(users, bounds)
    )


def compute_user_weights(users: DataFrame, *attributes: str | Column) -> DataFrame:
    """Group users by `user_id` and `attributes`, with each group's row count as `weight`."""
    users_with_id = users.dropna(subset="user_id")
    return users_with_id.groupBy("user_id", *attributes).agg(count("*").alias("weight"))


def select_weighted_cohort(
    actions: DataFrame, users: DataFrame, bounds: CohortBounds
) -> DataFrame:
    """Return the cohort's conformed actions; duplicate users increase `weight`, not the row count.

    Reports sum the weights, so their results match those computed from `select_cohort`.
    """
    weights = compute_user_weights(filter_by_age_range(users, bounds))
    return join_lookup(
        conform(filter_by_date_range(actions, bounds)), weights, ["user_id"]
    )
