"""Feature profiling and lag correlations for the model inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.functions.columns import correlation
from jamcast.functions.speeds import MISSING_SPEED
from jamcast.operators.features import MINUTE_WINDOW, build_labelled_examples


def _map_feature_indices(relations: DataFrame) -> DataFrame:
    """Map each index of each target's feature vector to its monitor and lag."""
    lags = MINUTE_WINDOW.lags
    return relations.selectExpr(
        "*",
        f"posexplode(flatten(array_repeat(related_ids, {lags}))) AS (feature_index, monitor_id)",
    ).selectExpr(
        "target_id",
        "feature_index",
        f"int({lags} - feature_index div size(related_ids)) AS lag_minutes",
        "monitor_id",
        "array_position(related_ids, monitor_id) = feature_index % size(related_ids) + 1 AS is_first_listing",
    )


def _explode_features(buckets: DataFrame, relations: DataFrame) -> DataFrame:
    """Return one row per example and feature, with its ``value`` (null if missing) and the target ``speed``."""
    return (
        build_labelled_examples(buckets, relations)
        .selectExpr(
            "target_id", "speed", "posexplode_outer(features) AS (feature_index, value)"
        )
        .withColumn("value", F.nullif("value", F.lit(MISSING_SPEED)))
    )


def feature_profile(buckets: DataFrame, relations: DataFrame) -> DataFrame:
    """Compute the missing count and the mean and standard deviation of non-missing values per target and feature."""
    feature_stats = (
        _explode_features(buckets, relations)
        .groupBy("target_id", "feature_index")
        .agg(
            F.count("*").alias("n_examples"),
            F.count_if(F.isnull("value")).alias("n_missing"),
            F.avg("value").alias("mean_speed"),
            F.stddev_pop("value").alias("stddev_speed"),
        )
    )
    return (
        _map_feature_indices(relations)
        .drop("is_first_listing")
        .join(feature_stats, ["target_id", "feature_index"])
    )


def compute_lag_correlations(buckets: DataFrame, relations: DataFrame) -> DataFrame:
    """Correlate each target's speed with the speed of each of its related monitors at each lag."""
    correlations = (
        _explode_features(buckets, relations)
        .where("value IS NOT NULL")
        .groupBy("target_id", "feature_index")
        .agg(
            F.count("*").alias("n_pairs"),
            correlation("speed", "value").alias("correlation"),
        )
    )
    return (
        _map_feature_indices(relations)
        .where("is_first_listing")
        .join(correlations, ["target_id", "feature_index"], "left")
        .selectExpr(
            "target_id",
            "monitor_id",
            "lag_minutes",
            "coalesce(n_pairs, 0) AS n_pairs",
            "correlation",
        )
    )
