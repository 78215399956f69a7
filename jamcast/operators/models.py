"""Model versioning: acceptance criteria, compatibility checks and selection of the current version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamcast.functions.clock import format_compact_timestamp
from jamcast.functions.scoring import has_valid_coefficients
from jamcast.operators.features import MINUTE_WINDOW, FeatureWindow
from jamcast.operators.latest import get_latest_per_key

MIN_ACCURACY = 0.6


def versioned_path() -> Column:
    """Build the model path ``models/<target_id>_<trained_at as yyyyMMddHHmmss>``."""
    return F.concat(
        F.lit("models/"),
        "target_id",
        F.lit("_"),
        format_compact_timestamp("trained_at"),
    )


def passes_accuracy_threshold(min_accuracy: float = MIN_ACCURACY) -> Column:
    """Check whether ``accuracy`` is strictly above the threshold. Null fails, as does NaN, which Spark sorts highest."""
    return F.coalesce(
        ~F.isnan("accuracy") & (F.col("accuracy") > min_accuracy), F.lit(False)
    )


def is_accepted(min_accuracy: float = MIN_ACCURACY) -> Column:
    """Check whether a candidate passes the accuracy threshold and has coefficients to publish."""
    return passes_accuracy_threshold(min_accuracy) & F.isnotnull("coefficients")


def is_compatible_with_target(window: FeatureWindow = MINUTE_WINDOW) -> Column:
    """Check whether a model can score the features built from the current ``related_ids``.

    The model needs a finite weight for every class and feature. If it has a saved feature layout, that
    must match too: reordering ``related_ids`` keeps the vector size but changes what each feature means.
    """
    layout_matches = F.isnull("feature_layout") | (
        F.col("feature_layout") == window.layout()
    )
    return (
        has_valid_coefficients("coefficients", F.size("related_ids") * window.lags)
        & layout_matches
    )


def filter_compatible_models(
    models: DataFrame, relations: DataFrame, window: FeatureWindow = MINUTE_WINDOW
) -> DataFrame:
    """Keep the saved or candidate models that are compatible with their target."""
    return (
        models.join(relations, "target_id")
        .where(is_compatible_with_target(window))
        .drop("related_ids", "feature_layout")
    )


def current_models(
    registry: DataFrame,
    saved_models: DataFrame,
    relations: DataFrame,
    window: FeatureWindow = MINUTE_WINDOW,
) -> DataFrame:
    """Return each target's registered model if it exists and is compatible, with no fallback to other versions.

    Columns: ``target_id``, ``model_path``, ``trained_at`` and ``coefficients``.
    """
    return filter_compatible_models(
        registry.join(saved_models.drop("target_id"), "model_path"), relations, window
    )


def get_accepted_versions(
    candidates: DataFrame, min_accuracy: float = MIN_ACCURACY
) -> DataFrame:
    """Return the accepted candidates with their ``model_path``, keeping the latest run for each path."""
    accepted = candidates.where(is_accepted(min_accuracy)).withColumn(
        "model_path", versioned_path()
    )
    return get_latest_per_key(
        accepted, ["model_path"], F.struct("trained_at", "run_id")
    )


def get_latest_per_target(versions: DataFrame) -> DataFrame:
    """Select the version to publish per target: the latest rather than the most accurate, since traffic patterns drift."""
    return get_latest_per_key(versions, ["target_id"], F.struct("trained_at", "run_id"))
