"""Connected components using alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Paths shrink
geometrically and the edge count never grows. The edges of a high-degree node are only aggregated
and joined, never collected into a list in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from shoptrail.operators.joins import join_lookup
from shoptrail.sources.scratch import materialize


def find_connected_components(
    memberships: DataFrame, member_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Group members that are linked, directly or transitively, by equal values of `key_cols`.

    Returns `member_col`, `group_id` (the group's smallest member) and `group_size` for groups of
    two or more. Members are linked to the smallest member with the same key rather than pairwise.
    """
    node_keys = memberships.select(*key_cols, col(member_col).alias("node")).distinct()
    hubs = (
        node_keys.groupBy(*key_cols)
        .agg(F.min("node").alias("parent"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    edges = join_lookup(node_keys, hubs, key_cols).filter(col("node") != col("parent"))
    stars = _contract(edges.select("node", "parent").distinct())

    roots = stars.groupBy("parent").agg((count("*") + 1).alias("group_size"))
    return (
        join_lookup(stars, roots, ["parent"])
        .unionByName(roots.withColumn("node", col("parent")))
        .select(
            col("node").alias(member_col), col("parent").alias("group_id"), "group_size"
        )
    )


def _contract(edges: DataFrame) -> DataFrame:
    """Rewire edges from `node` to a smaller `parent` until all point to their component's root."""
    while True:
        edges = materialize(edges, "component_edges")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return join_lookup(edges, grandparents, ["parent"], "left").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    new_node = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    return (
        join_lookup(edges, _min_parents(edges), ["node"])
        .select(new_node.alias("node"), col("lowest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a parent has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("side", "vertex")
    )
    degrees = endpoints.groupBy("vertex").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.filter((col("side") == 0) & (col("degree") > 1)).isEmpty()
