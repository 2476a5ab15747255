"""Product recommendations based on each shopper's category affinity.

The model assumes a shopper picks a candidate pool (the `shelf` column), then a product from it in
proportion to its popularity. There is one pool per category, weighted by the shopper's clicks in
it, and one global pool of all products. A score reflects the likelihood of that pick. The ranking
within a pool is the same for all shoppers, so scoring only the top of each pool gives exactly the
same result as scoring every product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    mode,
    nullif,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
)

from shoptrail.functions.actions import NO_CLICK
from shoptrail.operators.joins import join_lookup, with_group_totals
from shoptrail.operators.products import select_clicked_products
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.operators.sequences import with_running_aggregate
from shoptrail.sources.scratch import materialize

# Candidate pools are joined in blocks of this many products.
_BLOCK_SIZE = 16


def recommend(actions: DataFrame, k: int = 10, global_weight: float = 5.0) -> DataFrame:
    """Recommend the top `k` products that each shopper has not clicked.

    Expects conformed actions. The global pool has the weight of `global_weight` clicked products.
    Returns `user_id`, `place`, `product_id` and `score`.
    """
    clicks = materialize(
        select_clicked_products(actions)
        .filter(col("user_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(F.max(nullif("click_category_id", lit(NO_CLICK))).alias("category")),
        "training_clicks",
    )
    pools = materialize(_build_candidate_pools(clicks), "shelves")

    is_global = col("shelf").isNull()
    affinities = (
        join_lookup(clicks, pools, ["product_id"])
        .groupBy("user_id", "shelf")
        .agg(count("*").alias("seen"))
        .withColumn("interest", when(is_global, global_weight).otherwise(col("seen")))
    )
    # A pool's top `seen + k` products include at least `k` unseen ones, or all that remain.
    max_rank = col("seen") + k
    blocks = affinities.withColumn(
        "block", explode(sequence(lit(1), ceil(max_rank / _BLOCK_SIZE)))
    )
    category_score = when(is_global, 0.0).otherwise(col("interest") * col("share"))
    candidates = (
        join_lookup(blocks, pools, ["shelf", "block"])
        .filter(col("rank") <= max_rank)
        .groupBy("user_id", "product_id")
        .agg(
            F.max(category_score + global_weight * col("general_share")).alias("score")
        )
        .join(clicks, ["user_id", "product_id"], "left_anti")
    )
    top_products = top_k_per_group(
        candidates, ["user_id"], [desc("score"), asc("product_id")], k
    )
    return top_products.select("user_id", "place", "product_id", "score")


def _build_candidate_pools(clicks: DataFrame) -> DataFrame:
    """Rank each product by popularity in its category pool and the global pool (null `shelf`)."""
    primary_category = coalesce(mode("category", deterministic=True), lit(NO_CLICK))
    pool_products = materialize(
        clicks.groupBy("product_id")
        .agg(count("*").alias("shoppers"), primary_category.alias("category"))
        .withColumn("shelf", explode(array("category", lit(None))))
        .withColumn("one", lit(1)),
        "placed_products",
    )
    popularity_desc = -col("shoppers")
    slice_key = struct(
        popularity_desc.alias("lead"), shiftright("product_id", 20).alias("range")
    )
    ranked = with_running_aggregate(
        with_group_totals(pool_products, ["shelf"], shelf_total="shoppers"),
        ["shelf"],
        [popularity_desc, "product_id"],
        slice_key,
        F.sum,
        "one",
        "rank",
    )
    return ranked.select(
        "shelf",
        ceil(col("rank") / _BLOCK_SIZE).alias("block"),
        "rank",
        "product_id",
        (col("shoppers") / col("shelf_total")).alias("share"),
        try_divide("shoppers", lit(clicks.count())).alias("general_share"),
    )
