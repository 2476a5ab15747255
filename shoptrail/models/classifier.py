"""Logistic regression shared by the scoring jobs."""

from collections import Counter
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, exp, lit

from shoptrail.sources.scratch import materialize


def fit_score_expression(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    regularization: float = 0.01,
) -> Column:
    """Fit a model and return the probability of `label` as a column expression over `features`.

    The expression is plain arithmetic, so it works in any query plan. Null features count as 0.
    If the examples do not include both classes, the score is their smoothed base rate.
    """
    feature_cols = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    # Collapse duplicate examples into weighted rows so each iteration only scans distinct ones.
    aliased_cols = (col.alias(f"x{index}") for index, col in enumerate(feature_cols))
    weighted = materialize(
        examples.groupBy(*aliased_cols, label.alias("label")).count(), "examples"
    )
    class_counts = Counter(dict(weighted.groupBy("label").sum("count").collect()))
    if not (class_counts[True] and class_counts[False]):
        return lit((class_counts[True] + 1) / (class_counts.total() + 2))

    vector = array_to_vector(array(*weighted.columns[: len(feature_cols)]))
    training = weighted.select(
        vector.alias("features"), F.col("label").cast("double"), "count"
    )
    estimator = LogisticRegression(
        regParam=regularization, maxIter=25, tol=1e-5, weightCol="count"
    )
    model = estimator.fit(training)
    terms = (
        float(weight) * col for weight, col in zip(model.coefficients, feature_cols)
    )
    log_odds = sum(terms, lit(model.intercept))
    # Round because the last digits of floating-point sums depend on row order.
    return F.round(1 / (1 + exp(-log_odds)), 8)
