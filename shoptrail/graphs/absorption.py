"""Absorption probabilities of a Markov chain."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when

from shoptrail.graphs.propagation import propagator
from shoptrail.sources.scratch import materialize

_STEPS_PER_CHECK = 8


def compute_absorption_probability(
    transitions: DataFrame, goal: int, tolerance: float = 1e-6
) -> DataFrame:
    """Compute the `probability` of reaching `goal` from each `state` before exiting the chain.

    `transitions` has `state`, `next_state` (null for an exit) and `chance`. An exit must be
    reachable from every state. The iteration tracks the probabilities of reaching the goal within
    k steps (`arrived`), reaching it at exactly step k (`arriving`), and still being in a transient
    state (`walking`). The last two bound the remaining probability, and iteration stops once the
    bounds agree within the relative `tolerance`.
    """
    chain = materialize(transitions, "transitions")
    has_next_state = col("next_state").isNotNull()
    reversed_edges = chain.select(
        coalesce("next_state", "state").alias("source"),
        col("state").alias("target"),
        when(has_next_state, col("chance")).otherwise(0.0).alias("weight"),
    )
    is_goal = col("node") == goal
    arrived = col("arrived")
    updates = {
        "arrived": when(is_goal, 1.0).otherwise(arrived),
        "arriving": when(is_goal, 0.0).otherwise(col("arriving")),
        "walking": when(is_goal, 0.0).otherwise(col("walking")),
    }
    newly_reached = col("previous_arrived") == 0

    with propagator(reversed_edges) as graph:
        indicator = is_goal.cast("double")
        probabilities = graph.start(
            arrived=indicator, arriving=indicator, walking=1 - indicator
        )
        while True:
            probabilities = graph.advance(probabilities, updates, _STEPS_PER_CHECK)
            lower, upper = _remaining_probability_bounds(probabilities)
            unconverged = (arrived > 0) & (
                newly_reached | (upper - lower > tolerance * arrived)
            )
            if probabilities.filter(unconverged).isEmpty():
                probability = least(arrived + lower, lit(1.0)).alias("probability")
                return probabilities.select(col("node").alias("state"), probability)


def _remaining_probability_bounds(probabilities: DataFrame) -> tuple[Column, Column]:
    """Bound each state's probability of reaching the goal in a later step (Porteus, 1975).

    If the last step scaled every state's `arriving` by a factor within some range, so will every
    later step, so two geometric series bound the remainder. The range narrows as the chain mixes,
    which usually happens long before the walks terminate.
    """
    arriving = col("arriving")
    previous = col("previous_arriving")
    factor = when(previous > 0, arriving / previous).when(arriving > 0, math.inf)
    min_factor, max_factor = probabilities.agg(F.min(factor), F.max(factor)).first()

    def sum_tail(ratio: float | None) -> Column:
        """Sum the tail of the geometric series, or return null (no bound) if it diverges."""
        ratio = ratio or 0.0
        return arriving * lit(ratio / (1 - ratio) if ratio < 1 else None)

    return coalesce(sum_tail(min_factor), lit(0.0)), least(
        sum_tail(max_factor), "walking"
    )
