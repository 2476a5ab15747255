"""Product embeddings learned from click co-occurrence."""

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    log1p,
    pmod,
    sqrt,
    struct,
    transform,
    when,
)

from shoptrail.models.placement import assign_product_blocks
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.products import select_click_events
from shoptrail.operators.sequences import with_lead_lag
from shoptrail.sources.scratch import enable_checkpoints, materialize

# ALS packs a rating into 12 bytes, and each extra block needs its own copies of factor vectors.
RATINGS_PER_BLOCK = 8_000_000
# Below this many ratings, co-locating related products costs more than it saves.
PLACED_FROM = 1_000_000


def embed_products(
    actions: DataFrame,
    dimensions: int = 32,
    window: int = 2,
    iterations: int = 6,
    seed: int = 1,
) -> DataFrame:
    """Return a unit-length `embedding` per clicked product; dot products give cosine similarity.

    Expects conformed actions. Products clicked within `window` clicks of each other in a session
    are each other's context, and implicit ALS factorizes the co-occurrence matrix. Unlike Word2Vec,
    ALS keeps the vectors distributed, so the catalog does not need to fit on one machine.
    `context_count` is the number of co-occurrences behind an embedding; at 0, the product is not
    similar to any other.
    """
    spark = actions.sparkSession
    pairs = materialize(_count_cooccurrences(actions, window), "product_contexts")
    products = materialize(_product_totals(pairs), "product_totals")
    rating_count = products.agg(F.sum("ratings")).first()[0]
    if not rating_count:
        null_embedding = lit(None).cast("array<float>")
        return products.select(
            "product_id", "context_count", null_embedding.alias("embedding")
        )

    num_blocks = max(
        math.ceil(rating_count / RATINGS_PER_BLOCK),
        spark.sparkContext.defaultParallelism,
    )
    if rating_count >= PLACED_FROM:
        assignments = assign_product_blocks(products, pairs, actions, num_blocks)
    else:
        assignments = products.withColumn(
            "block", pmod(F.hash("product_id"), lit(num_blocks))
        )
    vocabulary = materialize(
        _assign_als_ids(assignments, num_blocks), "product_vocabulary"
    )

    als_ids = vocabulary.select("product_id", "id")
    ratings = join_lookup(pairs, als_ids.toDF("product_id", "user"), ["product_id"])
    ratings = join_lookup(ratings, als_ids.toDF("context", "item"), ["context"])
    ratings = _symmetrize_pairs(ratings, "user", "item")
    enable_checkpoints(spark)
    model = ALS(
        rank=dimensions,
        maxIter=iterations,
        implicitPrefs=True,
        alpha=10.0,
        regParam=0.1,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=seed,
    ).fit(ratings.select("user", "item", log1p("times").alias("rating")))

    squared_norm = aggregate("features", lit(0.0), lambda acc, x: acc + x * x)
    normalized = transform("features", lambda x: (x / col("length")).cast("float"))
    return (
        model.userFactors.withColumn(
            "length", greatest(sqrt(squared_norm), lit(1e-300))
        )
        .join(vocabulary, "id")
        .select("product_id", "context_count", normalized.alias("embedding"))
    )


def _count_cooccurrences(actions: DataFrame, window: int) -> DataFrame:
    """Count product co-occurrences within `window` clicks. Self-pairs always have a count of 1.

    Co-occurrence is symmetric, so each pair appears once, with the larger id as its `context`.
    """
    lead_cols = {
        f"_ahead_{offset}": ("product_id", offset) for offset in range(1, window + 1)
    }
    order_cols = ["second", "product_id"]
    with_leads = with_lead_lag(
        select_click_events(actions),
        ["session_id"],
        order_cols,
        lead_cols,
        sized_by=actions,
        always_merge=True,
    )
    pair_cols = ("product_id", "near")
    is_self_pair = col("product_id") == col("context")
    return (
        with_leads.select(
            "product_id", explode(array("product_id", *lead_cols)).alias("near")
        )
        .dropna()
        .select(
            least(*pair_cols).alias("product_id"), greatest(*pair_cols).alias("context")
        )
        .groupBy("product_id", "context")
        .agg(when(is_self_pair, 1).otherwise(count("*")).alias("times"))
    )


def _symmetrize_pairs(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Emit each pair in both directions with its `times`. Self-pairs are emitted once."""
    forward = struct(left, right)
    reverse = struct(col(right).alias(left), col(left).alias(right))
    directions = when(col(left) == col(right), array(forward)).otherwise(
        array(forward, reverse)
    )
    return pairs.select(inline(directions), "times")


def _product_totals(pairs: DataFrame) -> DataFrame:
    """Return each product's `context_count` and its number of distinct contexts as `ratings`."""
    return (
        _symmetrize_pairs(pairs, "product_id", "context")
        .groupBy("product_id")
        .agg((F.sum("times") - 1).alias("context_count"), count("*").alias("ratings"))
    )


def _assign_als_ids(assignments: DataFrame, num_blocks: int) -> DataFrame:
    """Assign each product the 32-bit `id` ALS requires. ALS uses `id % num_blocks` as the block."""
    row_number = F.row_number().over(Window.partitionBy("block").orderBy("product_id"))
    with_ids = assignments.withColumn("id", row_number * num_blocks + col("block"))
    return with_ids.select("product_id", "context_count", "id")
