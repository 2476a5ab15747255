"""Skew handling: process the few very large sessions, users or other hot keys separately.

A window partitioned by key sorts all of a key's rows in one task, and a single bot or shared
account can produce a third of a log. Splitting a key across tasks costs about three times as much
as a plain window, so it is done only for hot keys.
"""

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, desc, xxhash64

from shoptrail.session import get_shuffle_partitions

_log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

# Fraction of rows sampled to estimate key sizes.
SAMPLE_SHARE = 0.01
# A key is hot if it would fill half an average partition; that threshold is clamped to these bounds.
NEVER_BUSY_BELOW = 2_000
ALWAYS_BUSY_FROM = 1_000_000
MOST_BUSY_KEYS = 10_000
# Target number of rows per partition for the remaining keys.
ROWS_PER_SORT = 500_000


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input unchanged (the identity transform)."""
    return rows


def transform_with_skew_split(
    rows: DataFrame,
    keys: Sequence[str],
    usual: Transform,
    busy: Transform,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply `busy` to hot keys, which are too large for one task, and `usual` to the rest.

    The two transforms must be equivalent. Every row goes through exactly one of them, so the key
    size estimates affect run time but never the result. Estimation takes one pass over the keys
    of `rows`, or of `sized_by` if that is given as a cheaper source of the same keys.
    """
    hot_key_hashes, regular_row_count = _estimate_key_skew(
        rows if sized_by is None else sized_by, keys
    )
    if not hot_key_hashes:
        return usual(_spread(rows, keys, regular_row_count))
    _log.info("splitting %d busy values of %s", len(hot_key_hashes), ", ".join(keys))
    is_hot_key = xxhash64(*keys).isin(hot_key_hashes)
    regular_rows = _spread(rows.filter(~is_hot_key), keys, regular_row_count)
    return usual(regular_rows).unionByName(busy(rows.filter(is_hot_key)))


def _spread(rows: DataFrame, keys: Sequence[str], size: float) -> DataFrame:
    """Repartition about `size` rows by key into small partitions that windows and groupBys reuse.

    By default, Spark coalesces partitions by compressed size, down to one per core, but a log
    expands to about twenty times that size when it is sorted and aggregated.
    """
    num_partitions = math.ceil(size / ROWS_PER_SORT)
    if num_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(num_partitions, *keys)


def _estimate_key_skew(rows: DataFrame, keys: Sequence[str]) -> tuple[list[int], float]:
    """Return the hashes of the hot keys and the estimated total row count of all other keys."""
    size_estimates = (
        rows.sample(SAMPLE_SHARE, seed=1)
        .select(xxhash64(*keys).alias("hash"))
        .rollup("hash")
        .agg((count("*") / SAMPLE_SHARE).alias("size"))
        .filter(col("size") >= NEVER_BUSY_BELOW)
        .orderBy(desc("size"), asc_nulls_first("hash"))
        .take(MOST_BUSY_KEYS + 1)
    )
    if not size_estimates:
        return [], 0
    total, *largest_keys = size_estimates
    threshold = min(
        total.size / get_shuffle_partitions(rows.sparkSession) / 2, ALWAYS_BUSY_FROM
    )
    busy = [key for key in largest_keys if key.size >= threshold]
    return [key.hash for key in busy], total.size - sum(key.size for key in busy)


def merge_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns except `copies`, summing their `copies`.

    Partial aggregation runs before the shuffle, so heavily duplicated rows never overload one task.
    """
    group_cols = [name for name in rows.columns if name != "copies"]
    return rows.groupBy(*group_cols).agg(F.sum("copies").alias("copies"))
