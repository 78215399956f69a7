"""Scoring with linear speed classifiers stored in a column.

A model is an array of weight vectors, one per class. Storing models as data lets a single plan score any
number of targets, each with its own model.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jamcast.functions.columns import ColumnLike
from jamcast.functions.speeds import FIRST_CLEAR_CLASS, N_CLASSES


def explode_features() -> Column:
    """Explode the ``features`` vector into ``feature_index`` and ``feature`` rows, for use in ``select``."""
    return F.posexplode_outer("features").alias("feature_index", "feature")


def class_scores(
    coefficients: str = "coefficients", feature: str = "feature"
) -> Column:
    """Aggregate the :func:`explode_features` rows of one vector into an array of per-class scores.

    These sums use whole-stage code generation, whereas the lambdas of array functions are
    interpreted. Scoring this way is about five times faster than calling :func:`dot` for each class.
    """
    score_exprs = (
        f"sum({coefficients}[{class_id}][feature_index] * {feature})"
        for class_id in range(N_CLASSES)
    )
    return F.expr(f"array({', '.join(score_exprs)})")


def best_class(scores: Column) -> Column:
    """Return the highest-scoring class, breaking ties by lowest class; null if scores are missing."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def predicted_class(
    coefficients: str = "coefficients", feature: str = "feature"
) -> Column:
    """Aggregate the :func:`explode_features` rows of one vector into its predicted class."""
    return best_class(class_scores(coefficients, feature))


def congestion_probability(scores: str) -> Column:
    """Sum the softmax probabilities of the congested classes, subtracting the max score to avoid overflow."""
    max_score = f"array_max({scores})"
    exp_scores = [
        f"if({scores}[{class_id}] = {max_score}, 1, exp({scores}[{class_id}] - {max_score}))"
        for class_id in range(N_CLASSES)
    ]
    return F.expr(
        f"({' + '.join(exp_scores[:FIRST_CLEAR_CLASS])}) / ({' + '.join(exp_scores)})"
    )


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def dot(weights: ColumnLike, features: ColumnLike) -> Column:
    """Return the dot product of ``weights`` and ``features``."""
    return array_sum(
        F.zip_with(weights, features, lambda weight, feature: weight * feature)
    )


def has_valid_coefficients(coefficients: ColumnLike, n_features: Column) -> Column:
    """Check that ``n_features`` is positive and each class has a vector of that many finite weights."""

    def is_valid_weight_vector(weights: Column) -> Column:
        all_finite = F.forall(weights, lambda weight: F.abs(weight) < float("inf"))
        return (F.size(weights) == n_features) & all_finite

    is_valid = (
        (n_features > 0)
        & (F.size(coefficients) == N_CLASSES)
        & F.forall(coefficients, is_valid_weight_vector)
    )
    return F.coalesce(is_valid, F.lit(False))
