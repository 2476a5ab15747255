"""Partitioning of products into ALS blocks to co-locate those that are browsed together.

In each iteration, ALS sends a product's vector to every block that holds one of its contexts. With
hash partitioning, that is nearly every block. Placement affects shuffle size, never training data.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, least, lit, max_by, pmod, struct, xxhash64

from shoptrail.operators.joins import join_lookup
from shoptrail.operators.products import select_clicked_products
from shoptrail.sources.scratch import materialize

# Categories are mapped to this many buckets to bound the size of the co-occurrence matrix.
CATEGORY_BUCKETS = 1_021
# Approximate number of pairs sampled to estimate bucket co-occurrence.
SAMPLED_PAIRS = 200_000


def assign_product_blocks(
    products: DataFrame, pairs: DataFrame, actions: DataFrame, num_blocks: int
) -> DataFrame:
    """Assign each product a `block`, roughly balancing the sum of `ratings` across blocks.

    Each product is bucketed by the category it is most often clicked in. Buckets are ordered so
    that those linked by many `pairs` are close, then split into equal ranges. A large bucket spans
    several blocks, so this reduces to hash partitioning when categories are uninformative.
    """
    bucketed = materialize(
        products.join(_assign_buckets(actions), "product_id"), "product_shelves"
    )
    sizes = np.zeros(CATEGORY_BUCKETS)
    for bucket, size in bucketed.groupBy("shelf").sum("ratings").collect():
        sizes[bucket] = size
    bucket_order = _order_buckets(sizes, _count_bucket_links(pairs, bucketed))
    shares = sizes / sizes.sum()
    starts = np.zeros(CATEGORY_BUCKETS)
    starts[bucket_order] = np.cumsum(shares[bucket_order]) - shares[bucket_order]

    start, share = (lit(values.tolist())[col("shelf")] for values in (starts, shares))
    hash_fraction = pmod(xxhash64("product_id"), lit(2**30)) / 2**30
    block = least(
        floor((start + share * hash_fraction) * num_blocks), lit(num_blocks - 1)
    )
    return bucketed.withColumn("block", block.cast("int")).drop("shelf")


def _assign_buckets(actions: DataFrame) -> DataFrame:
    bucket = pmod("click_category_id", lit(CATEGORY_BUCKETS)).cast("int").alias("shelf")
    click_counts = (
        select_clicked_products(actions).groupBy("product_id", bucket).count()
    )
    top_bucket = max_by("shelf", struct("count", "shelf")).alias("shelf")
    return click_counts.groupBy("product_id").agg(top_bucket)


def _count_bucket_links(pairs: DataFrame, bucketed: DataFrame) -> np.ndarray:
    """Return a symmetric matrix of sampled pair counts between buckets."""
    product_buckets = bucketed.select("product_id", "shelf")
    sample = pairs.sample(min(1.0, SAMPLED_PAIRS / pairs.count()), seed=1)
    sample = join_lookup(sample, product_buckets, ["product_id"])
    sample = join_lookup(sample, product_buckets.toDF("context", "other"), ["context"])
    links = np.zeros((CATEGORY_BUCKETS, CATEGORY_BUCKETS))
    for bucket, context_bucket, count in (
        sample.groupBy("shelf", "other").count().collect()
    ):
        links[bucket, context_bucket] = count
    return links + links.T


def _order_buckets(sizes: np.ndarray, links: np.ndarray) -> list[int]:
    """Order non-empty buckets by agglomerative clustering on size-normalised link counts."""
    non_empty = np.flatnonzero(sizes)
    sizes = sizes[non_empty]
    links = links[np.ix_(non_empty, non_empty)]
    np.fill_diagonal(links, -np.inf)
    clusters = {index: [bucket] for index, bucket in enumerate(non_empty)}
    while len(clusters) > 1:
        target, source = np.unravel_index(
            np.argmax(links / np.outer(sizes, sizes)), links.shape
        )
        clusters[target] += clusters.pop(source)
        sizes[target] += sizes[source]
        links[target] = links[:, target] = links[target] + links[source]
        links[source] = links[:, source] = -np.inf
    return clusters.popitem()[1]
