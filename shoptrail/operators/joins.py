"""Join helpers that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on `join_keys` that is eligible for skew join optimization.

    Spark broadcasts `lookup` if it is small enough. Otherwise it shuffles both sides and splits
    skewed partitions of `df` across tasks. Splitting requires both sides to come directly from a
    shuffle, which a plain join skips for a side that was just grouped by the same keys.
    The null-safe comparison always gets its own shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def with_group_totals(
    df: DataFrame, group_keys: Sequence[str], **totals: str
) -> DataFrame:
    """Add group totals to each row, specified as `new_name="column"`.

    Unlike a window function, this never moves an entire group into a single task.
    """
    sums = df.groupBy(*group_keys).agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    return join_lookup(df, sums, group_keys)


def with_membership_flag(df: DataFrame, members: DataFrame, flag_col: str) -> DataFrame:
    """Add a flag for whether each row has a match in `members`, joining on all its columns."""
    flagged = members.distinct().withColumn(flag_col, lit(True))
    return join_lookup(df, flagged, members.columns, "left").fillna(False, flag_col)
