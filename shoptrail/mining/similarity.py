"""Exact Jaccard similarity self-join using prefix filtering.

Each set is sorted by ascending item frequency. Two sets with enough overlap must share items in
their prefixes, so only prefixes are joined and frequent items, which sort last, add no candidates.
See Bayardo et al., "Scaling Up All Pairs Similarity Search" (2007), and for extended prefixes
Wang et al., "Can We Beat the Prefix Filtering?" (2012). Sets are stored as one row per item, so
their size is not limited.

A small set may contain only frequent items, so it is joined on pairs of prefix items, which are
far more selective. Any join key that is still skewed is salted into blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoptrail.operators.joins import join_lookup
from shoptrail.operators.sequences import with_running_aggregate
from shoptrail.session import get_shuffle_partitions
from shoptrail.sources.scratch import materialize

LARGE_SET = 50_000
_BUCKETS = 256
# Prefix length and required prefix matches each grow by one per this many items in a set.
_ITEMS_PER_EXTRA_MATCH = 10
# Target number of sets per block when salting a join key.
_BLOCK_SETS = 128


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1, large_set: int = LARGE_SET
) -> DataFrame:
    """Find all pairs of owners whose item sets have a Jaccard similarity of at least `threshold`.

    `members` has `owner` and `item`. Returns `owner_a < owner_b`, `shared` and `similarity`.
    """
    deduplicated = members.select("owner", "item").distinct()
    set_sizes = deduplicated.groupBy("owner").agg(count("*").alias("size"))
    item_counts = deduplicated.groupBy("item").agg(count("*").alias("owners"))
    items = join_lookup(
        deduplicated, set_sizes.filter(col("size") >= min_size), ["owner"]
    )
    items = materialize(
        _rank_items_by_frequency(join_lookup(items, item_counts, ["item"]), large_set),
        "ranked_items",
    )

    pair_cols = ["small", "large", "small_size", "large_size"]
    small_items = items.select(col("owner").alias("small"), "item")
    large_items = items.select(col("owner").alias("large"), "item")
    overlap = col("shared")
    similarity = overlap / (col("small_size") + col("large_size") - overlap)
    return (
        _generate_candidate_pairs(items, threshold)
        .join(small_items, "small")
        .join(large_items, ["large", "item"], "left_semi")
        .groupBy(*pair_cols)
        .agg(count("*").alias("shared"))
        .filter(similarity >= threshold)
        .select(
            least("small", "large").alias("owner_a"),
            greatest("small", "large").alias("owner_b"),
            overlap,
            similarity.alias("similarity"),
        )
    )


def _rank_items_by_frequency(items: DataFrame, large_set: int) -> DataFrame:
    """Rank each set's items from 1, rarest first. Large sets are ranked in multiple buckets."""
    sort_key = col("owners") * _BUCKETS + pmod(xxhash64("item"), lit(_BUCKETS))
    bucket = when(col("size") > large_set, sort_key)
    with_ones = items.withColumn("one", lit(1))
    ranked = with_running_aggregate(
        with_ones, ["owner"], [sort_key, "item"], bucket, F.sum, "one", "rank"
    )
    return ranked.select("owner", "size", "item", "rank")


def _generate_candidate_pairs(items: DataFrame, threshold: float) -> DataFrame:
    """Return the (`small`, `large`) set pairs that pass the length and prefix filters."""

    def min_overlap(size: Column, other_size: Column) -> Column:
        return ceil(threshold / (1 + threshold) * (size + other_size) - 1e-9)

    def min_matches(size: Column) -> Column:
        target_matches = greatest(floor(size / _ITEMS_PER_EXTRA_MATCH) + 1, lit(2))
        return least(target_matches, min_overlap(size, size))

    def items_per_key(size: Column) -> Column:
        return when(size < _ITEMS_PER_EXTRA_MATCH, min_matches(size)).otherwise(1)

    def build_join_keys(
        side: str, min_other_size: Column, use_pair_keys: Column
    ) -> DataFrame:
        prefix_length = size - min_overlap(size, min_other_size) + min_matches(size)
        prefix = items.filter(col("rank") <= prefix_length)
        single_keys = prefix.select("owner", "size", "rank", xxhash64("item"), lit(1))
        all_keys = single_keys.union(_item_pairs(prefix.filter(use_pair_keys)))
        return all_keys.toDF(side, f"{side}_size", f"{side}_rank", "key", "items")

    size = col("size")
    small_size = col("small_size")
    large_size = col("large_size")
    prefix_offset = min_matches(small_size) - min_overlap(small_size, large_size)
    is_ordered = (small_size < large_size) | (
        (small_size == large_size) & (col("small") < col("large"))
    )
    small = build_join_keys("small", size, items_per_key(size) == 2)
    large = build_join_keys(
        "large", size * threshold, size * threshold < _ITEMS_PER_EXTRA_MATCH
    )
    return (
        _join_in_blocks(small.filter(col("items") == items_per_key(small_size)), large)
        .filter(is_ordered & (small_size >= min_overlap(small_size, large_size)))
        .filter(col("small_rank") <= small_size + prefix_offset)
        .filter(col("large_rank") <= large_size + prefix_offset)
        .groupBy("small", "large", small_size, large_size)
        .agg(F.sum("items").alias("matches"))
        .filter(col("matches") >= min_matches(small_size))
    )


def _item_pairs(prefixes: DataFrame) -> DataFrame:
    """Return a join key for each item pair in each short prefix, with the later item's rank."""
    ranked = sort_array(collect_list(struct("rank", "item"))).alias("ranked")
    return (
        prefixes.groupBy("owner", "size")
        .agg(ranked)
        .select("*", inline("ranked"))
        .withColumn(
            "earlier", explode(F.slice("ranked.item", 1, col("rank").cast("int") - 1))
        )
        .select("owner", "size", "rank", xxhash64("earlier", "item"), lit(2))
    )


def _join_in_blocks(small: DataFrame, large: DataFrame) -> DataFrame:
    """Join on `key`, salting skewed keys to distribute their quadratic output across tasks.

    Adaptive query execution would not split these keys because it only considers input size.
    """
    small = materialize(small, "prefix_keys")
    block_counts = small.groupBy("key").agg(
        ceil(count("*") / _BLOCK_SETS).alias("blocks")
    )
    salt = pmod(xxhash64("small"), "blocks")
    all_salts = explode(sequence(lit(0), col("blocks") - 1))
    join_keys = ["key", "items", "block"]
    num_partitions = get_shuffle_partitions(small.sparkSession)
    small, large = (
        join_lookup(side, block_counts, ["key"])
        .withColumn("block", block)
        .repartition(num_partitions, *join_keys)
        for side, block in ((small, salt), (large, all_salts))
    )
    return small.join(large, join_keys)
