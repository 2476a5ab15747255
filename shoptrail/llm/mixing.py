"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, this selects those closest to
uniform sampling in relative entropy. The rates are exponentially tilted,

    rate = min(max_copies, scale * exp(tilt * size)),

with one tilt per source, found by Newton's method on the convex dual. A downsampled source thus
drops its long documents first and retains more distinct ones. Rates are then rounded to integer
copy counts by Pareto order sampling (Rosén, 1997), stopping at the target.

The result is a *plan*, a materialized table with one row per source, from which any task can
compute a document's copy count. Texts are never shuffled, and no task has to hold an entire source.
"""

import logging
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    desc,
    exp,
    expr,
    floor,
    inline,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shoptrail.llm.frames import (
    WORD,
    with_columns_evaluated_once,
    doc_id,
    text_or_empty,
)
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.sources.scratch import materialize

log = logging.getLogger(__name__)

# Relative tolerance for Newton's method; the rounding step absorbs the residual error.
TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 100
# Bit widths of a priority and a radix digit. Each pass resolves one digit of every threshold.
PRIORITY_BITS, DIGIT_BITS = 48, 8


def measure_documents(documents: DataFrame) -> DataFrame:
    """Materialize each row's `doc_id`, `source`, `size` in words and deterministic random `draw`.

    Null or empty texts have size 0, and a null source is treated as its own group. Rows with null
    or duplicate ids are all counted; rows with the same id and text get the same draw. Other
    columns are ignored.
    """
    return materialize(_with_size_and_draw(documents, doc_id()), "document_sizes")


def plan_mix(
    sizes: DataFrame, weights: DataFrame, scale: float = 1.5, max_copies: int = 2
) -> DataFrame:
    """Plan a mix of `scale` times the total word count, allocated to each `source` by `weight`.

    Targets are capped at `max_copies` times the source size, and the excess is redistributed to the
    other sources by weight. Sources without a positive weight get a target of 0. Each source's
    sampled word count differs from its target by at most half a document, or half a group of exact
    duplicate rows.

    Returns `source`, `source_size`, `target` and the columns required by `count_copies`. Empty
    input produces empty output.
    """
    if scale <= 0 or max_copies < 1:
        raise ValueError("scale must be positive and max_copies at least 1")
    histogram = materialize(sizes.groupBy("source", "size").count(), "size_histogram")
    totals = histogram.groupBy("source").agg(
        expr("sum(size * count)").alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        join_lookup(
            totals, source_weights.filter(col("weight") > 0), ["source"], "left"
        ),
        "sources",
    )
    targets = sources.select(
        "source",
        "source_size",
        _capped_share(sources, scale, max_copies).alias("target"),
        lit(float(scale)).alias("scale"),
        lit(max_copies).alias("max_copies"),
    )
    return _with_thresholds(sizes, _with_tilts(histogram, targets))


def count_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Join document sizes to the plan and add the sampling `rate` and integer `copies`."""
    round_up = coalesce(_rounding_priority() <= col("threshold"), lit(False))
    return _with_sampling_rate(sizes, plan).withColumn(
        "copies", floor("rate") + round_up.cast("long")
    )


def resample_documents(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row as many times as the plan specifies, preserving all columns."""
    copies = count_copies(
        _with_size_and_draw(documents, struct("*").alias("document")), plan
    )
    return copies.select(inline(array_repeat("document", col("copies").cast("int"))))


def _with_size_and_draw(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    row_hash = shiftrightunsigned(xxhash64(doc_id(), text_or_empty()), 12)
    df = documents.select(
        passthrough_col,
        col("source").cast("string").alias("source"),
        ((row_hash + 0.5) / 2**52).alias("draw"),
        text_or_empty(),
    )
    return with_columns_evaluated_once(
        df, size=regexp_count("text", lit(WORD)).cast("long")
    ).drop("text")


def _with_sampling_rate(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    tilted_rate = least("max_copies", col("scale") * exp(col("tilt") * col("size")))
    rate = (
        when(col("target") <= 0, 0.0)
        .when(
            col("target") >= col("max_copies") * col("source_size"), col("max_copies")
        )
        .otherwise(tilted_rate)
    )
    return join_lookup(sizes, plan, ["source"]).withColumn("rate", rate)


def _rounding_priority() -> Column:
    """Return the Pareto sampling priority; rows with lower values are rounded up first.

    The probability of falling in the lower half of the range equals the rate's fractional part.
    """
    fraction, draw = col("rate") % 1, col("draw")
    numerator = draw * (1 - fraction)
    normalized_priority = numerator / (numerator + fraction * (1 - draw))
    return when(fraction > 0, floor(normalized_priority * (2**PRIORITY_BITS - 1)))


def _capped_share(sources: DataFrame, scale: float, max_copies: int) -> Column:
    """Allocate targets by water-filling: raise words per unit weight until no new cap is hit."""
    weight = col("weight")
    cap = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (scale * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return least(cap, coalesce(weight, lit(0.0)) * level)
        level = next_level


def _with_tilts(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """Solve the dual for `tilt`. One aggregation per step gives the gradient and diagonal Hessian."""
    state = targets.withColumns(
        {"tilt": lit(0.0), "low": lit(-math.inf), "high": lit(math.inf)}
    )
    word_count = col("count") * col("size")
    below_cap = (col("rate") < col("max_copies")).cast("double")
    for step in range(MAX_NEWTON_STEPS):
        grouped = _with_sampling_rate(histogram, state).groupBy(*state.columns)
        derivatives = grouped.agg(
            (F.sum(col("rate") * word_count) - col("target")).alias("gradient"),
            F.sum(below_cap * col("rate") * word_count * col("size")).alias("hessian"),
            try_divide(F.sum("count"), F.sum(word_count)).alias("unit"),
        )
        evaluated = materialize(derivatives, "tilts")
        not_converged = F.abs("gradient") > TOLERANCE * col("target")
        if evaluated.filter(not_converged).isEmpty():
            log.info("entropy balancing took %d Newton steps", step)
            return evaluated.select(*targets.columns, "tilt")
        state = _newton_step(evaluated, not_converged).select(*state.columns)
    raise RuntimeError(
        f"entropy balancing did not converge in {MAX_NEWTON_STEPS} steps"
    )


def _newton_step(evaluated: DataFrame, not_converged: Column) -> DataFrame:
    """Take a bounded Newton step, or bisect if the non-smooth cap pushes it outside the bracket."""
    tilt, gradient, low, high = map(col, ("tilt", "gradient", "low", "high"))
    step_size = least(try_divide(F.abs(gradient), "hessian"), F.abs(tilt) + col("unit"))
    proposed = tilt - signum(gradient) * step_size
    next_tilt = when((low < proposed) & (proposed < high), proposed).otherwise(
        (low + high) / 2
    )
    return evaluated.withColumns(
        {
            "low": when(gradient < 0, tilt).otherwise(low),
            "high": when(gradient > 0, tilt).otherwise(high),
        }
    ).withColumn("tilt", when(not_converged, next_tilt).otherwise(tilt))


def _with_thresholds(sizes: DataFrame, tilts: DataFrame) -> DataFrame:
    """Add the priority threshold for rounding up that brings each source closest to its target.

    Uses radix selection, so only each source's per-digit sums are sorted.
    """
    prioritized = _with_sampling_rate(sizes, tilts).withColumn(
        "priority", _rounding_priority()
    )
    state = prioritized.groupBy("source").agg(
        expr("max(target) - sum(floor(rate) * size) AS missing"), lit(0).alias("prefix")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("prefix")
    ) - col("words")
    for bits in range(PRIORITY_BITS, 0, -DIGIT_BITS):
        prefixed = prioritized.withColumn("prefix", shiftright("priority", bits))
        next_prefix = shiftright("priority", bits - DIGIT_BITS).alias("prefix")
        candidates = (
            join_lookup(prefixed, state, ["source", "prefix"])
            .groupBy("source", "missing", next_prefix)
            .agg(
                F.sum("size").alias("words"),
                F.min("priority").alias("low"),
                F.max("priority").alias("high"),
            )
            .withColumn("missing", col("missing") - preceding_words)
            .filter(col("missing") > 0)
        )
        state = materialize(
            top_k_per_group(candidates, ["source"], [desc("prefix")], 1), "digits"
        )
        if state.filter(col("low") < col("high")).isEmpty():
            break
    thresholds = state.selectExpr(
        "source", "if(words / 2 < missing, low, low - 1) AS threshold"
    )
    return materialize(join_lookup(tilts, thresholds, ["source"], "left"), "mix_plan")
