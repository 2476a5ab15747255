"""Market basket analysis: find products that are frequently ordered together."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
)

from shoptrail.functions.actions import distinct_product_ids
from shoptrail.operators.joins import join_lookup
from shoptrail.session import get_shuffle_partitions
from shoptrail.sources.scratch import materialize

BULK_SIZE = 256
# Large baskets are split into chunks of this many products to spread pair generation across tasks.
_ANCHORS_PER_CHUNK = 32


def find_product_pairs(
    actions: DataFrame, min_baskets: int = 2, bulk_size: int = BULK_SIZE
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` orders, with their lift.

    Expects conformed actions. Identical baskets are collapsed into one weighted row. Infrequent
    products are pruned before pair generation, since they cannot appear in the result.
    """
    baskets = materialize(
        actions.filter(col("kind") == "order")
        .groupBy(sort_array(distinct_product_ids()).alias("items"))
        .agg(count("*").alias("orders"))
        .withColumn("basket", monotonically_increasing_id()),
        "baskets",
    ).filter(array_size("items") > 0)
    total_baskets, max_size = baskets.agg(
        F.sum("orders"), F.max(array_size("items"))
    ).first()
    frequent_products = (
        _explode_items(baskets)
        .groupBy("product")
        .agg(F.sum("orders").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    pruned = (
        join_lookup(_explode_items(baskets), frequent_products, ["product"])
        .groupBy("basket", "orders")
        .agg(_sorted_items(), F.sum("baskets").alias("reach"))
        .filter(array_size("items") > 1)
    )
    if (max_size or 0) > bulk_size:
        candidates = _generate_candidate_pairs(
            materialize(pruned, "baskets"), min_baskets, bulk_size
        )
    else:
        candidates = _generate_pairs(pruned)

    pairs = (
        candidates.groupBy("product_a", "product_b")
        .agg(F.sum("orders").alias("together"))
        .filter(col("together") >= min_baskets)
    )
    for side in "ab":
        support_counts = frequent_products.toDF(f"product_{side}", f"baskets_{side}")
        pairs = join_lookup(pairs, support_counts, [f"product_{side}"])
    denominator = col("baskets_a").cast("double") * col("baskets_b")
    return pairs.withColumn(
        "lift", col("together") * float(total_baskets or 0) / denominator
    )


def _explode_items(baskets: DataFrame) -> DataFrame:
    return baskets.select("basket", "orders", explode("items").alias("product"))


def _sorted_items() -> Column:
    return sort_array(collect_list("product")).alias("items")


def _generate_candidate_pairs(
    baskets: DataFrame, min_baskets: int, bulk_size: int
) -> DataFrame:
    """Like `_generate_pairs`, but limit bulk orders to pairs shared with another basket.

    Finding the overlaps costs `reach` steps, the sum of the order counts of the basket's products,
    so it is only done for orders that would otherwise generate more pairs than that.
    """
    size = array_size("items").cast("bigint")
    is_bulk = (size > bulk_size) & (size * size / 2 > col("reach"))
    is_bulk &= col("orders") < min_baskets
    other_items = _explode_items(baskets).select(
        col("basket").alias("other"), "product"
    )
    overlaps = (
        _explode_items(baskets.filter(is_bulk))
        .join(other_items, "product")
        .filter(col("other") != col("basket"))
        .groupBy("basket", "orders", "other")
        .agg(_sorted_items())
        .filter(array_size("items") > 1)
    )
    return _generate_pairs(baskets.filter(~is_bulk)).unionByName(
        _generate_pairs(overlaps).distinct()
    )


def _generate_pairs(baskets: DataFrame) -> DataFrame:
    """Explode sorted `items` into `product_a < product_b` pairs, keeping `basket` and `orders`."""
    size = array_size("items")
    chunk_starts = sequence(lit(1), size - 1, lit(_ANCHORS_PER_CHUNK))
    product_a = posexplode(F.slice("items", 1, _ANCHORS_PER_CHUNK)).alias(
        "position", "product_a"
    )
    product_b = explode(F.slice("items", col("position") + 2, size)).alias("product_b")
    return (
        baskets.withColumn("start", explode(chunk_starts))
        .select("basket", "orders", F.slice("items", col("start"), size).alias("items"))
        .repartition(get_shuffle_partitions(baskets.sparkSession), "basket", "items")
        .select("*", product_a)
        .select("basket", "orders", "product_a", product_b)
    )
