"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Each sweep evaluates local moves for all nodes in parallel. After a few sweeps, each community is
contracted into one node, and the process repeats on the smaller graph until modularity converges.
"""

import logging
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from shoptrail.operators.joins import join_lookup
from shoptrail.sources.scratch import materialize

_log = logging.getLogger(__name__)


def find_communities(
    edges: DataFrame, sweeps: int = 3, min_gain: float = 0.05
) -> DataFrame:
    """Assign each `node` to a community, treating the `source, target, weight` edges as undirected.

    Returns `community_id` (the community's smallest node) and `community_size`. Stops at the first
    level that improves modularity by at most `min_gain`. The result is deterministic.
    """
    both_directions = array(
        struct("source", "target"),
        struct(col("target").alias("source"), col("source").alias("target")),
    )
    graph = _sum_edge_weights(edges.select(inline(both_directions), "weight"))
    members = graph.select("source", "source").toDF("node", "vertex").distinct()
    total_weight, modularity = _compute_weight_and_modularity(graph)

    for level in count():
        labels = graph.groupBy(col("source").alias("vertex")).agg(
            F.sum("weight").alias("degree")
        )
        labels = labels.withColumn("community", col("vertex"))
        for sweep in range(sweeps):
            is_sampled = xxhash64("vertex", lit(level), lit(sweep)) % 2 == 0
            new_labels = _run_local_moves(
                graph, labels, total_weight, may_move_down=is_sampled & lit(sweep > 0)
            )
            labels = materialize(new_labels, "community_labels")
        graph = _sum_edge_weights(
            _relabel(_relabel(graph, labels, "source"), labels, "target")
        )
        previous_modularity = modularity
        modularity = _compute_weight_and_modularity(graph)[1]
        _log.info("modularity is %.3f after level %d", modularity, level)
        if modularity > previous_modularity:
            members = _relabel(members, labels, "vertex")
        if modularity - previous_modularity <= min_gain:
            break

    summary = members.groupBy("vertex").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    return join_lookup(members, summary, ["vertex"]).drop("vertex")


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    merged = edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    return materialize(merged, "community_graph")


def _relabel(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace the vertices in `column` with their community labels."""
    mapping = labels.select(col("vertex").alias(column), "community")
    joined = join_lookup(df, mapping, [column])
    return joined.withColumn(column, col("community")).drop("community")


def _compute_weight_and_modularity(graph: DataFrame) -> tuple[float, float]:
    """Return the graph's total weight and its modularity with each vertex as its own community."""
    loop_weight = when(col("source") == col("target"), col("weight")).otherwise(0)
    total_weight, internal_weight, degree_sq_sum = (
        graph.groupBy("source")
        .agg(F.sum("weight").alias("degree"), F.sum(loop_weight).alias("inside"))
        .agg(F.sum("degree"), F.sum("inside"), F.sum(F.pow("degree", 2)))
        .first()
    )
    return (
        (
            float(total_weight),
            internal_weight / total_weight - degree_sq_sum / total_weight**2,
        )
        if total_weight
        else (1.0, 0.0)
    )


def _run_local_moves(
    graph: DataFrame, labels: DataFrame, total_weight: float, may_move_down: Column
) -> DataFrame:
    """Move each vertex to the neighbouring community with the largest modularity gain, if any.

    Two neighbours moving simultaneously would just swap communities. To limit this, a vertex can
    always join a community with a higher total degree (`mass`), but one with a lower total degree
    only if `may_move_down` is true for that vertex.
    """
    masses = labels.groupBy("community").agg(F.sum("degree").alias("mass"))
    neighbours = _relabel(
        graph.filter(col("source") != col("target")), labels, "target"
    )
    candidate_weights = (
        neighbours.toDF("vertex", "option", "weight")
        .union(labels.select("vertex", "community", lit(0)))
        .groupBy("vertex", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    candidates = join_lookup(
        candidate_weights, masses.toDF("option", "option_mass"), ["option"]
    )
    candidates = join_lookup(
        candidates, join_lookup(labels, masses, ["community"]), ["vertex"]
    )

    is_current = col("option") == col("community")
    degree = col("degree")
    candidate_mass = col("option_mass")
    has_higher_mass = (candidate_mass > col("mass")) | (
        (candidate_mass == col("mass")) & (col("option") < col("community"))
    )
    mass_without_vertex = candidate_mass - when(is_current, degree).otherwise(0)
    gain = col("weight") - degree / total_weight * mass_without_vertex
    best_community = F.max(struct(gain, is_current, bitwise_not("option"), "option"))[
        "option"
    ]
    return (
        candidates.filter(is_current | has_higher_mass | may_move_down)
        .groupBy("vertex", "degree")
        .agg(best_community.alias("community"))
    )
