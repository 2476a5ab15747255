"""Weighted PageRank."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from shoptrail.graphs.propagation import EDGES_PER_SHARD, propagator
from shoptrail.operators.joins import with_group_totals
from shoptrail.sources.scratch import materialize

_log = logging.getLogger(__name__)

_STEPS_PER_CHECK = 8
# Safety margin on the remaining error, which is roughly the last change divided by (1 - damping).
_SAFETY_FACTOR = 3


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute the `score` of each `node` in the `source, target, weight` edges. Scores sum to 1.

    Iterates until every score converges within the relative `tolerance`. Dangling nodes distribute
    their score uniformly over all nodes. This only rescales the solution, so it is omitted from
    the iteration and accounted for by the final normalization.
    """
    edges_with_totals = with_group_totals(
        materialize(edges, "pagerank_edges"), ["source"], total="weight"
    )
    normalized_edges = edges_with_totals.withColumn(
        "weight", col("weight") / col("total")
    )
    score = col("score")
    updates = {"score": 1 - damping + damping * score}
    threshold = tolerance * (1 - damping) / _SAFETY_FACTOR

    with propagator(normalized_edges, edges_per_shard) as graph:
        scores = graph.start(score=lit(1.0))
        while True:
            scores = graph.advance(scores, updates, _STEPS_PER_CHECK)
            change = F.abs(score - col("previous_score")) / score
            num_unconverged, total = scores.agg(
                count_if(change > threshold), F.sum(score)
            ).first()
            _log.info("%d scores are still changing", num_unconverged)
            if not num_unconverged:
                return scores.select("node", (score / lit(total)).alias("score"))
