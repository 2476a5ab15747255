"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Two base rules always apply: a text needs at least 20 words, and at most 30% of its words may be in
repeated 8-word windows. The other rules have cutoffs, chosen per stratum by Learn-then-Test
(Angelopoulos et al., 2021):

1. The candidates are fixed before any label is seen. A *family* is all rules, or all but one, and
   a *level* moves a family's cutoffs together from loose to strict.
2. Labelled documents form the holdout set. For each candidate, an exact binomial test checks
   whether it could be rejecting more than `risk` of the stratum's good documents.
3. Stricter levels reject supersets, so the levels form a fixed-sequence test that needs no
   correction. A Bonferroni correction splits the error probability across strata and families.
4. Among the certified candidates, the one with the highest holdout accuracy is selected.

Only DataFrame operations are used: no rows are sent to Python, and no text is shuffled.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    asc,
    broadcast,
    coalesce,
    col,
    concat_ws,
    exp,
    explode,
    get,
    least,
    length,
    lit,
    log,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shoptrail.llm.frames import (
    WORD,
    get_consistent_labels,
    with_columns_evaluated_once,
    doc_id,
    is_broadcastable,
    text_or_empty,
)
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_DOUBLINGS = 3
WINDOW_WORDS = 2**WINDOW_DOUBLINGS
LEVELS = 32

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT = ("doc_id", *MEASURES, "base_failed", "kept", "failed_rules")


@dataclass(frozen=True)
class Rule:
    """Rejects a text when `signal`, a SQL expression over its metrics, exceeds a cutoff.

    Candidate cutoffs range from `loosest` to `strictest`.
    """

    name: str
    signal: str
    loosest: float
    strictest: float

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff for a zero-based level, interpolated on a geometric scale."""
        return self.loosest * F.pow(
            lit(self.strictest / self.loosest), level / (LEVELS - 1)
        )

    def fires(self, cutoff: Column) -> Column:
        """Return whether the rule rejects a row; false if the cutoff or signal is null."""
        return coalesce(F.expr(self.signal) > cutoff, lit(False))


RULES = (
    Rule("symbols", "try_divide(n_symbols, word_chars)", 0.4, 0.01),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.8, 0.2),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.95, 0.4),
    Rule("long_words", "try_divide(word_chars, n_words)", 40, 10),
    Rule("short_words", "try_divide(n_words, word_chars)", 0.9, 0.35),
    Rule(
        "small_vocabulary",
        "try_divide(ln(n_words), ln(n_distinct_words + 1))",
        2.0,
        1.25,
    ),
)


def calibrate_cutoffs(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: float = 0.05,
    error_probability: float = 0.05,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Calibrate cutoffs per stratum on documents whose `labels.quality` is 1 (good) or 0 (bad).

    With probability 1 - `error_probability`, simultaneously across all strata, the cutoffs reject
    at most `risk` of the good documents that pass the base rules. This assumes that labelled
    documents are a random sample of their stratum; duplicate rows are counted separately.

    Returns `stratum`, `cutoffs` (per rule; null if the rule is disabled) and the test statistics:
    `n_good`, `good_rejected`, `bad_rejected` and `p_value`. Null is treated as its own stratum. A
    stratum is omitted if it has too few labels to certify a candidate or none improves accuracy.
    """
    _require_probabilities(risk, error_probability)
    valid_labels = materialize(
        get_consistent_labels(labels, "quality"), "quality_labels"
    )
    texts = documents.select(doc_id(), _stratum(stratum_col), text_or_empty())
    # Broadcast small label sets. Otherwise it is cheaper to compute all metrics and shuffle those.
    if is_broadcastable(valid_labels):
        labelled = _compute_text_metrics(texts.join(broadcast(valid_labels), "doc_id"))
    else:
        labelled = _compute_text_metrics(texts).join(valid_labels, "doc_id")
    return _certify(labelled, risk, error_probability, rules)


def evaluate_documents(
    documents: DataFrame,
    cutoffs: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return `doc_id`, the `MEASURES`, `base_failed`, `kept` and `failed_rules` per input row.

    Texts are never truncated. A null or empty text has no words and fails the base rules. A signal
    equal to its cutoff passes, and only the base rules apply to a stratum without cutoffs. Null and
    duplicate ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(doc_id(), _stratum(stratum_col), text_or_empty())
    return _apply_cutoffs(_compute_text_metrics(texts), cutoffs, rules).select(*VERDICT)


def calibrate_and_evaluate(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: float = 0.05,
    error_probability: float = 0.05,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Combine `calibrate_cutoffs` and `evaluate_documents` in one pass over the documents.

    Each text is scanned once, and both steps reuse the materialized metrics.
    """
    _require_probabilities(risk, error_probability)
    texts = documents.select(doc_id(), _stratum(stratum_col), text_or_empty())
    metrics = materialize(_compute_text_metrics(texts), "quality_measures")
    labelled = metrics.join(get_consistent_labels(labels, "quality"), "doc_id")
    cutoffs = _certify(labelled, risk, error_probability, rules)
    return _apply_cutoffs(metrics, cutoffs, rules).select(*VERDICT)


def filter_by_rules(
    documents: DataFrame,
    cutoffs: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, with all their original columns."""
    texts = documents.select(
        struct("*").alias("document"), _stratum(stratum_col), text_or_empty()
    )
    return (
        _apply_cutoffs(_compute_text_metrics(texts), cutoffs, rules)
        .filter("kept")
        .select("document.*")
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial CDF at `successes`, which must not be far above the mean.

    To avoid underflow, the sum is stored relative to its last term, which is tracked in log space.
    """

    def add_term(acc: Column, k: Column) -> Column:
        term_ratio = (trials - k + 1) / k * (probability / (1 - probability))
        return struct(
            (acc.log_term + log(term_ratio)).alias("log_term"),
            (1 + acc.relative_sum / term_ratio).alias("relative_sum"),
        )

    initial_state = struct(
        (trials * math.log1p(-probability)).alias("log_term"),
        lit(1.0).alias("relative_sum"),
    )
    success_counts = array_remove(sequence(lit(0), successes), 0)
    return aggregate(
        success_counts,
        initial_state,
        add_term,
        lambda acc: exp(acc.log_term) * acc.relative_sum,
    )


def _stratum(column: str) -> Column:
    return col(column).cast("string").alias("stratum")


def _require_probabilities(risk: float, error_probability: float) -> None:
    if not (0 < risk < 1 and 0 < error_probability < 0.5):
        raise ValueError("risk must lie in (0, 1) and error_probability in (0, 0.5)")


def _certify(
    labelled: DataFrame, risk: float, error_probability: float, rules: Sequence[Rule]
) -> DataFrame:
    """Test all candidates on labelled document metrics and materialize the best per stratum."""
    holdout = labelled.filter(~col("base_failed"))
    outcomes = materialize(_evaluate_candidates(holdout, rules), "rule_outcomes")

    n_test_sequences = outcomes.filter(col("level") == 0).count()
    gain = col("bad_rejected") - col("good_rejected")
    tested = with_columns_evaluated_once(
        # At or above the mean, the p-value is at least 0.5, so skip computing it.
        outcomes.filter((gain > 0) & (col("good_rejected") < risk * col("n_good"))),
        p_value=binomial_cdf(col("good_rejected"), col("n_good"), risk),
    )
    certified = tested.filter(col("p_value") * n_test_sequences <= error_probability)
    order_by = [gain.desc(), *map(asc, ("good_rejected", "level", "off"))]
    best = top_k_per_group(certified, ["stratum"], order_by, 1)
    cutoffs = [
        when(col("off") != rule.name, rule.cutoff(col("level"))).alias(rule.name)
        for rule in rules
    ]
    stat_cols = ("n_good", "good_rejected", "bad_rejected", "p_value")
    return materialize(
        best.select("stratum", struct(*cutoffs).alias("cutoffs"), *stat_cols),
        "rule_cutoffs",
    )


def _apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    cutoff_lookup = cutoffs.select(col("stratum").alias("calibrated"), "cutoffs")
    failed_rules = [
        when(rule.fires(col("cutoffs")[rule.name]), rule.name) for rule in rules
    ]
    return (
        metrics.join(
            cutoff_lookup, col("stratum").eqNullSafe(col("calibrated")), "left"
        )
        .withColumn("failed_rules", concat_ws(",", *failed_rules))
        .withColumn("kept", ~col("base_failed") & (col("failed_rules") == ""))
    )


def _compute_text_metrics(df: DataFrame) -> DataFrame:
    """Replace the `text` column with its quality metrics and the `base_failed` flag."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = df.withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    ).withColumn("windows", when(size(words) > WINDOW_WORDS, _window_hashes(words)))

    def count_matching_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    metric_exprs = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matching_chars("[#*$%&|<>]+"),
        "n_capitals": count_matching_chars(r"\p{Lu}+"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(col("windows")),
    }
    with_metrics = with_columns_evaluated_once(
        tokenized, **{name: expr.cast("long") for name, expr in metric_exprs.items()}
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    metrics = with_metrics.drop("text", "words", "lines", "windows")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]


def _window_hashes(words: Column) -> Column:
    """Compute a 64-bit hash per sliding window by repeatedly doubling the width from one word."""

    def make_doubling_step(width: int) -> Callable[[Column], Column]:
        return lambda hashes: transform(
            hashes,
            lambda left_hash, start: shiftleft(left_hash, width).bitwiseXOR(
                get(hashes, start + width)
            ),
        )

    hashes = transform(words, lambda word: xxhash64(word))
    for step in range(WINDOW_DOUBLINGS):
        hashes = _evaluate_once(hashes, make_doubling_step(2**step))
    return array_compact(hashes)


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by duplicate windows, sorting to make duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        duplicates = F.filter(
            sorted_windows,
            lambda entry, i: (entry.window == get(sorted_windows, i - 1).window)
            | (entry.window == get(sorted_windows, i + 1).window),
        )
        return sort_array(duplicates.start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    word_count = _evaluate_once(
        _evaluate_once(sort_array(indexed_windows), find_duplicate_starts),
        count_covered_words,
    )
    return when(size(array_distinct(windows)) < size(windows), word_count).otherwise(0)


def _evaluate_candidates(holdout: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count rejections per stratum, family and `level`; `off` names the family's disabled rule."""
    rule_flags = [
        rule.fires(rule.cutoff(col("level"))).alias(rule.name) for rule in rules
    ]
    pattern_counts = (
        holdout.withColumn("level", explode(sequence(lit(0), lit(LEVELS - 1))))
        .groupBy("stratum", "level", "label", struct(*rule_flags).alias("fired"))
        .count()
    )
    is_rejected = reduce(
        or_, (col("fired")[rule.name] & (col("off") != rule.name) for rule in rules)
    )
    is_good = col("label") == 1

    def count_documents(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        pattern_counts.withColumn(
            "off", explode(lit(["", *(rule.name for rule in rules)]))
        )
        .groupBy("stratum", "off", "level")
        .agg(
            count_documents(is_good).alias("n_good"),
            count_documents(is_good & is_rejected).alias("good_rejected"),
            count_documents(~is_good & is_rejected).alias("bad_rejected"),
        )
    )
