"""Iterative sparse matrix-vector multiplication for large graphs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from shoptrail.operators.joins import join_lookup
from shoptrail.session import SHUFFLE_SETTING, overridden, get_partitions_for_rows
from shoptrail.sources.scratch import cached, checkpoint, materialize

EDGES_PER_SHARD = 100_000


@dataclass(frozen=True)
class Propagator:
    """Iteratively propagates values along weighted edges without reshuffling the edges.

    The edges are partitioned once by `keys`, normally just the source, so a step takes one shuffle.
    To handle skew, edges of high-degree sources are salted with a second key, `shard`, and their
    values are replicated to each shard. A vector is a DataFrame of `node`, `shards` and values.
    """

    links: DataFrame
    keys: list[str]
    partitions: int

    def start(self, **values: Column) -> DataFrame:
        """Create the initial vector over all nodes. The expressions may refer to `node`."""
        nodes = self.links.filter(col("shards").isNotNull())
        return nodes.select(col("target").alias("node"), "shards").withColumns(values)

    def advance(
        self, vector: DataFrame, updates: Mapping[str, Column], num_steps: int
    ) -> DataFrame:
        """Run `num_steps` steps as one job and checkpoint the result.

        Each step computes the weighted sum of every value over a node's incoming edges, then
        applies its expression in `updates`. The last step's input is kept as `previous_<name>`.
        """
        message_cols = [col("node").alias("source"), *map(col, updates)]
        if "shard" in self.keys:
            message_cols.append(
                explode(sequence(lit(0), col("shards") - 1)).alias("shard")
            )
        is_self_loop = col("shards").isNotNull()
        aggregates = [F.max("shards").alias("shards")]
        for name in updates:
            aggregates.append(F.sum(col("weight") * col(name)).alias(name))
            aggregates.append(
                F.max(when(is_self_loop, col(name))).alias(f"previous_{name}")
            )

        for _ in range(num_steps):
            vector = (
                self.links.join(
                    vector.select(*message_cols).hint("shuffle_hash"), self.keys
                )
                .groupBy(col("target").alias("node"))
                .agg(*aggregates)
                .withColumns(dict(updates))
            )
        # Disable AQE: every step has the same plan, and replanning would lose the partitioning.
        settings = {
            "spark.sql.adaptive.enabled": "false",
            SHUFFLE_SETTING: str(self.partitions),
        }
        with overridden(vector.sparkSession, settings):
            return checkpoint(vector)


@contextmanager
def propagator(
    edges: DataFrame, edges_per_shard: int = EDGES_PER_SHARD
) -> Iterator[Propagator]:
    """Partition and cache `source, target, weight` edges for the duration of a `with` block."""
    endpoints = edges.select(
        posexplode(array("source", "target")).alias("side", "source")
    )
    degrees = endpoints.groupBy("source").agg(
        count_if(col("side") == 0).alias("degree")
    )
    degrees = materialize(degrees, "degrees")
    edge_count, max_degree = degrees.agg(F.sum("degree"), F.max("degree")).first()
    num_shards = floor(col("degree") / edges_per_shard) + 1
    nodes = degrees.select("source", num_shards.alias("shards"))
    # A zero-weight self-loop keeps each node in the vector and carries its shard count.
    self_loops = nodes.withColumns({"target": col("source"), "weight": lit(0.0)})

    keys = ["source"]
    if (max_degree or 0) >= edges_per_shard:
        skewed_nodes = nodes.filter(col("shards") > 1)
        keys.append("shard")
        shard = pmod(xxhash64("target"), coalesce("shards", lit(1)))
        edges = join_lookup(edges, skewed_nodes, ["source"], "left").withColumn(
            "shard", shard
        )
        self_loops = self_loops.withColumn("shard", lit(0))

    links = edges.select(*keys, "target", "weight").unionByName(
        self_loops, allowMissingColumns=True
    )
    num_partitions = get_partitions_for_rows(edges.sparkSession, edge_count or 0)
    with cached(links.repartition(num_partitions, *keys)) as partitioned_links:
        yield Propagator(partitioned_links, keys, num_partitions)
