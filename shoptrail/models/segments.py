"""Shopper segmentation by the distribution of clicks across categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ranking import with_row_index
from shoptrail.session import get_partitions_for_rows
from shoptrail.sources.scratch import cached, make_scratch_path, materialize


def segment_shoppers(
    actions: DataFrame, num_segments: int = 8, min_clicks: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each user with at least `min_clicks` category clicks to a `segment` using k-means.

    Expects conformed actions. A user's feature vector holds their click share per category, and
    `distance` is its exact squared distance from the segment centroid. Vectors are sparse, with
    one dimension per category.
    """
    click_count = F.sum("clicks").over(Window.partitionBy("user_id"))
    shares = materialize(
        actions.filter((col("kind") == "click") & col("user_id").isNotNull())
        .groupBy("user_id", col("click_category_id").alias("category"))
        .agg(count("*").alias("clicks"))
        .withColumn("click_count", click_count)
        .filter(col("click_count") >= min_clicks)
        .withColumn("share", col("clicks") / col("click_count")),
        "category_shares",
    )
    assignments = _cluster(shares, num_segments, seed)
    return _with_distances(shares, assignments)


def _cluster(shares: DataFrame, num_segments: int, seed: int) -> DataFrame:
    category_indices = with_row_index(
        shares.select("category").distinct(), ["category"], "axis"
    )
    num_features = category_indices.count()
    if not num_features:
        return shares.select("user_id", lit(0).alias("segment"))

    # Match MLlib's sparse vector schema so the structs read back as vectors without a Python UDF.
    sparse_vector = struct(
        lit(0).cast("byte").alias("type"),
        lit(num_features).alias("size"),
        col("entries.axis").cast("array<int>").alias("indices"),
        col("entries.share").alias("values"),
    )
    spark = shares.sparkSession
    path = make_scratch_path(shares.sparkSession, "category_vectors")
    entries = sort_array(collect_list(struct("axis", "share"))).alias("entries")
    user_entries = (
        shares.join(category_indices, "category").groupBy("user_id").agg(entries)
    )
    user_entries.select("user_id", sparse_vector.alias("features")).write.parquet(path)
    schema = StructType().add("user_id", "long").add("features", VectorUDT())

    # K-means samples by row position, so fix the partitioning and order for reproducible segments.
    vectors = (
        spark.read.schema(schema)
        .parquet(path)
        .repartition(get_partitions_for_rows(spark, shares.count()), "user_id")
        .sortWithinPartitions("user_id")
    )
    with cached(vectors):
        model = KMeans(
            k=num_segments, seed=seed, maxIter=40, predictionCol="segment"
        ).fit(vectors)
        return materialize(model.transform(vectors).drop("features"), "segments")


def _with_distances(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each user's squared distance from their segment centroid.

    Uses |x - m|^2 = |m|^2 + sum(x * (x - 2m)), which needs only the categories the user clicked.
    """
    members = shares.join(assignments, "user_id")
    segment_sizes = assignments.groupBy("segment").count()
    centroids = (
        members.groupBy("segment", "category")
        .agg(F.sum("share").alias("total"))
        .join(segment_sizes, "segment")
        .withColumn("mean", col("total") / col("count"))
        .withColumn("norm", F.sum(F.pow("mean", 2)).over(Window.partitionBy("segment")))
    )
    share = col("share")
    distance = F.max("norm") + F.sum(share * (share - 2 * col("mean")))
    return (
        join_lookup(members, centroids, ["segment", "category"])
        .groupBy("user_id", "click_count", "segment")
        .agg(greatest(distance, lit(0.0)).alias("distance"))
    )
