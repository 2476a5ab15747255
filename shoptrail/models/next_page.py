"""Next-page prediction from a visitor's last two pages."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    least,
    lit,
    struct,
    when,
)

from shoptrail.functions.times import date_from_epoch_seconds
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.trails import with_adjacent_events, select_page_events
from shoptrail.sources.scratch import materialize

CONTEXT_COLUMNS = ("previous_page_id", "page_id")


def predict_next_pages(
    actions: DataFrame, cutoff: date, prior_weight: float = 50.0
) -> DataFrame:
    """Train on transitions ending before `cutoff` and test each context's prediction on the rest.

    Expects conformed actions. Each context's counts are smoothed with `prior_weight` pseudo-counts
    that follow the current page's transition distribution. A rare context therefore backs off to
    its page, and an unseen page to the most common target site-wide.
    """
    transitions = materialize(_count_transitions(actions, cutoff), "page_contexts")
    train_df = transitions.filter("is_training")
    test_df = transitions.filter(~col("is_training"))

    page_total = F.sum("moves").over(Window.partitionBy("page_id"))
    page_scores = (
        train_df.groupBy("page_id", "target")
        .agg(F.sum("moves").alias("moves"))
        .select(
            "page_id",
            "target",
            (prior_weight * col("moves") / page_total).alias("belief"),
        )
    )
    context_scores = join_lookup(
        train_df, page_scores, ["page_id", "target"]
    ).withColumn("belief", col("belief") + col("moves"))
    global_scores = train_df.groupBy("target").agg(F.sum("moves").alias("belief"))
    most_common = global_scores.orderBy(desc("belief"), "target").first()

    predictions = join_lookup(
        test_df,
        _get_top_prediction(context_scores, CONTEXT_COLUMNS, "of_context"),
        CONTEXT_COLUMNS,
        "left",
    )
    predictions = join_lookup(
        predictions,
        _get_top_prediction(page_scores, ["page_id"], "of_page"),
        ["page_id"],
        "left",
    )
    predicted_page = coalesce(
        least("of_context", "of_page")["target"],
        lit(most_common and most_common.target),
    )
    correct_count = when(col("target") == predicted_page, col("moves")).otherwise(0)
    return predictions.groupBy(
        *CONTEXT_COLUMNS, predicted_page.alias("predicted_page_id")
    ).agg(
        F.sum("moves").alias("test_moves"), F.sum(correct_count).alias("correct_moves")
    )


def _get_top_prediction(
    scores: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return the most likely target per key, as a struct that sorts higher scores first."""
    prediction = struct((-col("belief")).alias("doubt"), "target")
    return scores.groupBy(*keys).agg(F.min(prediction).alias(output_col))


def _count_transitions(actions: DataFrame, cutoff: date) -> DataFrame:
    """Count transitions by context, `target` page and whether they end before the cutoff."""
    offsets = {
        "_before": ("page_id", -1),
        "_after": ("page_id", 1),
        "_arrival": ("second", 1),
    }
    page = col("page_id")
    previous_page = col("_before")
    copies = col("copies")

    def build_transition(
        previous: Column, target: Column, arrival_col: str, count: Column
    ) -> Column:
        return struct(
            previous.alias("previous_page_id"),
            target.alias("target"),
            (date_from_epoch_seconds(col(arrival_col)) < lit(cutoff)).alias(
                "is_training"
            ),
            count.cast("bigint").alias("times"),
        )

    one, next_page = lit(1), col("_after")
    duplicate_transitions = array(
        build_transition(previous_page, page, "second", one),
        build_transition(page, page, "second", copies - 2),
        build_transition(page, next_page, "_arrival", one),
    )
    transitions = when(copies > 1, duplicate_transitions).otherwise(
        array(build_transition(previous_page, next_page, "_arrival", one))
    )
    return (
        with_adjacent_events(select_page_events(actions), offsets)
        .select(page, inline(transitions))
        .filter(col("is_training").isNotNull() & (col("times") > 0))
        .groupBy(*CONTEXT_COLUMNS, "target", "is_training")
        .agg(F.sum("times").alias("moves"))
    )
