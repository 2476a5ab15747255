"""Streaming lookups against static tables and data stored by earlier micro-batches."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)

from shoptrail.functions.times import time_bucket

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 48


def join_static(
    stream_df: DataFrame,
    static_df: DataFrame,
    join_key: str,
    how: str,
    num_salts: int = 32,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join a stream to a static table without letting a hot key stall a micro-batch.

    Stateful queries run without adaptive query execution, so the join strategy is chosen here. The
    static table is broadcast if its estimated size is within `broadcast_limit`. Otherwise it is
    replicated `num_salts` times and the stream is salted by partition ID, which distributes even
    identical rows.
    """
    row_bytes = octet_length(concat_ws("", *static_df.columns)) + _ROW_OVERHEAD_BYTES
    if (static_df.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_limit:
        return stream_df.join(broadcast(static_df), join_key, how)
    replicated_df = static_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    salted_df = stream_df.withColumn("_salt", spark_partition_id() % num_salts)
    return salted_df.join(replicated_df.hint("merge"), [join_key, "_salt"], how).drop(
        "_salt"
    )


def build_day_overlap_filter(
    intervals: DataFrame, start_col: str, end_col: str, day_length: int, ranges: int = 8
) -> Column:
    """Build a data-skipping predicate for stored intervals from `start_col` to `end_col`.

    `intervals` must have two columns, a start and an end. The predicate matches every stored
    interval that shares a day with one of its rows, and may match others. A batch can contain very
    late data, so its days are split at the largest gaps into at most `ranges` ranges.
    """
    covered_days = sequence(
        *(time_bucket(col(name), day_length) for name in intervals.columns)
    )
    days = sorted(
        day for (day,) in intervals.select(explode(covered_days)).distinct().collect()
    )
    largest_gaps = sorted(pairwise(days), key=lambda gap: gap[0] - gap[1])[: ranges - 1]
    range_starts = days[:1] + sorted(gap_end for _, gap_end in largest_gaps)
    range_ends = sorted(gap_start for gap_start, _ in largest_gaps) + days[-1:]
    predicates = (
        (col(end_col) >= first_day * day_length)
        & (col(start_col) < (last_day + 1) * day_length)
        for first_day, last_day in zip(range_starts, range_ends)
    )
    return reduce(or_, predicates, lit(False))
