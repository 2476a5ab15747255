"""Top-k selection and ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from shoptrail.operators.joins import join_lookup
from shoptrail.sources.scratch import materialize


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top `k` rows. Each task keeps a local top `k`, which avoids a global sort."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return at most `k` rows per group, with a 1-based row number in `place`.

    Spark also applies the limit before the shuffle, so a large group shuffles `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def top_k_with_ties(
    df: DataFrame, group_keys: Sequence[str], count_col: str, k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows per group by `count_col`, including ties, with their rank."""
    rank = F.rank().over(Window.partitionBy(*group_keys).orderBy(desc(count_col)))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)


def with_rank(
    df: DataFrame, group_keys: Sequence[str], count_col: str, rank_col: str
) -> DataFrame:
    """Rank all rows in each group by `count_col` descending; ties share a rank and leave gaps.

    Only the distinct counts are sorted. Counts that sum to n have fewer than sqrt(2n) distinct
    values, regardless of group size.
    """
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy(desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("_ties").over(preceding_window), lit(0)) + 1
    ranks = (
        df.groupBy(*group_keys, count_col)
        .agg(count("*").alias("_ties"))
        .select(*group_keys, count_col, rank.cast("int").alias(rank_col))
    )
    return join_lookup(df, ranks, [*group_keys, count_col])


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a global 0-based index in sort order. Only per-partition counts go to a single task."""
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
    )
    sorted_df = materialize(sorted_df, "ordered_rows")
    preceding_count = F.sum("rows").over(Window.orderBy("_part")) - col("rows")
    partition_offsets = (
        sorted_df.groupBy("_part")
        .agg(count("*").alias("rows"), F.min("_id").alias("first"))
        .select("_part", (preceding_count - col("first")).alias("_shift"))
    )
    row_index = (col("_id") + col("_shift")).alias(index_col)
    return sorted_df.join(partition_offsets, "_part").select(*df.columns, row_index)
