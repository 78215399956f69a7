"""Queries that fit and publish models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jamcast.jobs import cycle, publishing, training
from jamcast.jobs.comparison import ExperimentConfig, compare_settings
from jamcast.learning import clustering, hourly, pooled, ridge, tuning
from jamcast.operators.examples import build_report_lines
from jamcast.operators.features import (
    MINUTE_WINDOW,
    with_anchor_features,
    build_labelled_examples,
    filter_to_lookback,
)
from jamcast.operators.forecasts import build_target_anchors
from jamcast.operators.models import get_latest_per_target
from jamcast.operators.profiles import build_slow_share_profiles
from jamcast.plans.inputs import Inputs
from jamcast.sources.folders import checkpoint_dataframe
from jamcast.sources.stores import Locations, Stores
from jamcast.sources.topics import FolderTopic


def _with_registry_copy(data: Inputs, *read_only: str) -> Locations:
    locations = data.locations(*read_only)
    Stores(data.spark, locations).registry.seed(data.read("model_registry"))
    return locations


def train_monitor_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the last hour and return each target's model, accuracy, status and registry entry."""
    return training.train(
        spark, _with_registry_copy(Inputs(spark, data_dir), "buckets")
    )


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a text report of each target's examples from the last hour and its latest run's accuracy."""
    inputs = Inputs(spark, data_dir)
    recent_examples = filter_to_lookback(
        build_labelled_examples(inputs.recent_buckets, inputs.relations), inputs.now
    )
    lines = checkpoint_dataframe(
        build_report_lines(
            recent_examples, get_latest_per_target(inputs.read("candidate_models"))
        )
    )
    training.write_report(lines, inputs.workspace)
    return lines


def publish_accepted_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save candidate models that meet the accuracy threshold and publish them to a copy of the registry."""
    inputs = Inputs(spark, data_dir)
    return publishing.publish_candidates(
        inputs.read("candidate_models"), _with_registry_copy(inputs)
    )


def ingest_train_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw messages and empty stores, producing a model and stored forecast per target."""
    inputs = Inputs(spark, data_dir)
    return cycle.run_cycle(
        spark, FolderTopic(inputs.path("speed_messages")), inputs.locations()
    )


def compare_training_settings(
    spark: SparkSession,
    data_dir: str,
    settings: Sequence[ExperimentConfig] = (
        ExperimentConfig(3, 60, 11),
        ExperimentConfig(3, 60, 12),
        ExperimentConfig(3, 80, 11),
        ExperimentConfig(5, 60, 11),
    ),
) -> DataFrame:
    """Compare each target's publication status and forecast across lag counts, train/test splits and seeds."""
    inputs = Inputs(spark, data_dir)
    return compare_settings(
        spark, inputs.locations("buckets"), settings, inputs.workspace
    )


def walk_forward_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest hourly retraining, evaluating each model on the following hour."""
    return hourly.walk_forward(Inputs(spark, data_dir).examples)


def tune_monitor_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each target's classifier at three regularization strengths and flag the best on the last hour."""
    inputs = Inputs(spark, data_dir)
    return tuning.tune_penalty(inputs.examples, inputs.now)


def train_pooled_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the last hour with a single network-wide model, a fallback for targets without their own."""
    inputs = Inputs(spark, data_dir)
    return pooled.classify_pooled(
        pooled.build_pooled_examples(inputs.buckets, inputs.relations),
        inputs.now,
        inputs.workspace,
    )


def train_jam_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of next-minute congestion for each uncongested minute in the last hour."""
    inputs = Inputs(spark, data_dir)
    return pooled.predict_congestion_onset(
        pooled.build_pooled_examples(inputs.buckets, inputs.relations), inputs.now
    )


def train_speed_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each target's next-minute speed in km/h and report the model's RMSE on the last hour."""
    inputs = Inputs(spark, data_dir)
    next_anchors = build_target_anchors(
        inputs.relations, inputs.now + MINUTE_WINDOW.periods(1)
    )
    features = with_anchor_features(next_anchors, inputs.newest_frame, inputs.relations)
    predictions = ridge.predict_speeds(
        ridge.fit_speed_models(inputs.examples, inputs.now), features
    )
    return predictions.select(
        "target_id", "n_train", "n_test", "test_rmse", "next_speed"
    )


def cluster_monitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster monitors by their daily congestion profile."""
    return clustering.cluster_profiles(
        build_slow_share_profiles(Inputs(spark, data_dir).readings)
    )
