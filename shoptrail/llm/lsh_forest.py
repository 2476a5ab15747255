"""An LSH forest (Bawa et al., 2005) stored as a sorted table, with tiled candidate generation.

A signature is split into one *path* of labels per tree. When sorted by tree and path, the leaves
under any prefix trie node form a contiguous range of rows. Two texts are candidates at a given
depth if they share a node at that depth in any tree.

Candidate pairs are never materialized. Each text is assigned to a primary bucket (`home`), its
largest node, and each bucket is split into bounded-size blocks. A *tile* pairs two blocks, or a
block with itself, and contains the texts of each that share a node with the other's bucket. Every
candidate pair therefore falls in exactly one tile, however many trees it collides in. Texts in a
known *clique* use that clique as their bucket instead and are never paired with each other.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from shoptrail.llm.frames import broadcast_if_small
from shoptrail.llm.shingles import LABEL_DTYPE
from shoptrail.operators.joins import join_lookup
from shoptrail.sources.scratch import materialize


@dataclass(frozen=True)
class ForestConfig:
    """Forest dimensions, target block size and the threshold for oversized nodes (`crowd`)."""

    trees: int = 40
    depth: int = 8
    block_texts: int = 1024
    block_shingles: int = 1_000_000
    crowd: int = 128

    def chance(self, similarity: float, depth: int) -> float:
        """Return the probability that two texts with this similarity are candidates at `depth`."""
        return 1 - (1 - similarity**depth) ** self.trees

    def depth_for(self, recall: float, similarities: Collection[float]) -> int:
        """Return the greatest depth that achieves `recall` at every similarity, or 1 if none does."""
        for depth in range(self.depth, 1, -1):
            if all(
                self.chance(similarity, depth) >= recall for similarity in similarities
            ):
                return depth
        return 1

    def plant(self, texts: DataFrame, min_depth: int) -> DataFrame:
        """Materialize the sorted tries from `text_id`, `salt`, `n_shingles` and `signature`.

        Leaves whose prefix is already unique at `min_depth` have no candidates and are dropped.
        """
        path_bytes = self.depth * LABEL_DTYPE.itemsize
        leaves = (
            texts.withColumn("tree", explode(sequence(lit(0), lit(self.trees - 1))))
            .withColumn(
                "path", substring("signature", col("tree") * path_bytes + 1, path_bytes)
            )
            .select(
                "tree", "path", "text_id", "salt", "n_shingles", _node_hash(min_depth)
            )
        )
        shared_nodes = materialize(
            _find_shared_nodes(leaves).select("node"), "shared_nodes"
        )
        candidate_leaves = leaves.join(
            broadcast_if_small(shared_nodes), "node", "semi"
        ).drop("node")
        return materialize(
            candidate_leaves.orderBy("tree", "path", "text_id"), "forest"
        )

    def anchors(self, tries: DataFrame, depth: int) -> DataFrame:
        """Map each text in nodes larger than `crowd` to the most central text in those nodes.

        Centrality is the total size of a text's oversized nodes. Near-duplicates share most nodes
        with their original, so they all select it, or the same duplicate, as their `anchor`.
        """
        leaves = tries.select("text_id", "salt", _node_hash(depth))
        oversized_nodes = _find_shared_nodes(leaves).filter(col("members") > self.crowd)
        memberships = materialize(
            join_lookup(leaves, oversized_nodes, ["node"]), "crowded_leaves"
        )
        centrality = memberships.groupBy("text_id").agg(
            F.sum("members").alias("centrality")
        )
        leaders = (
            memberships.join(centrality, "text_id")
            .groupBy("node")
            .agg(F.max(struct("centrality", "salt", "text_id")).alias("leader"))
        )
        with_leaders = join_lookup(memberships, leaders, ["node"])
        return with_leaders.groupBy("text_id").agg(
            F.max("leader").text_id.alias("anchor")
        )

    def tiles(
        self, tries: DataFrame, depth: int, texts: DataFrame, cliques: DataFrame
    ) -> DataFrame:
        """Replicate each text to its tiles (`low`, `high`), tagged with its own `block`."""
        leaves = tries.select("text_id", "salt", "n_shingles", _node_hash(depth))
        assignments = self._homes(leaves, cliques)
        memberships = leaves.select("text_id", "node").join(assignments, "text_id")
        buckets_by_node = memberships.groupBy("node").agg(
            collect_set("home").alias("homes")
        )
        candidate_buckets = (
            join_lookup(memberships, buckets_by_node, ["node"])
            .groupBy("text_id", "block", "clique")
            .agg(array_distinct(flatten(collect_set("homes"))).alias("homes"))
        )
        other_block = xxhash64("home.node", "part")
        return (
            texts.join(candidate_buckets, "text_id")
            .withColumn("home", explode("homes"))
            .filter(~col("home.node").eqNullSafe(col("clique")))
            .withColumn("part", explode(sequence(lit(0), col("home.parts") - 1)))
            .select(
                least("block", other_block).alias("low"),
                greatest("block", other_block).alias("high"),
                "block",
                *texts.columns,
            )
        )

    def _homes(self, leaves: DataFrame, cliques: DataFrame) -> DataFrame:
        """Assign each candidate a primary bucket (`home`) and a `block`.

        `cliques` maps clique members to their `root`. A primary bucket's node is at least as large
        as any other node of its texts, so apart from cliques, the number of buckets per node is
        bounded by the square root of the number of leaves.
        """
        bucketed = (
            join_lookup(leaves, _find_shared_nodes(leaves), ["node"])
            .groupBy("text_id", "salt", "n_shingles")
            .agg(F.max(struct("members", "node")).node.alias("node"))
            .join(
                cliques.select("text_id", xxhash64("root").alias("clique")),
                "text_id",
                "left",
            )
            .withColumn("node", coalesce("clique", "node"))
        )
        load = 1 / self.block_texts + col("n_shingles") / self.block_shingles
        block_counts = bucketed.groupBy("node").agg(
            ceil(F.sum(least(load, lit(1)))).alias("parts")
        )
        assignments = join_lookup(bucketed, block_counts, ["node"]).select(
            "text_id",
            "clique",
            struct("node", "parts").alias("home"),
            xxhash64("node", pmod("salt", "parts")).alias("block"),
        )
        return materialize(assignments, "homes")


def _node_hash(depth: int) -> Column:
    return xxhash64("tree", substring("path", 1, depth * LABEL_DTYPE.itemsize)).alias(
        "node"
    )


def _find_shared_nodes(leaves: DataFrame) -> DataFrame:
    return (
        leaves.groupBy("node")
        .agg(count("*").alias("members"))
        .filter(col("members") > 1)
    )
