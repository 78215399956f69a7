"""Queries that evaluate models, their features and their stored forecasts."""

from pyspark.sql import DataFrame, SparkSession

from jamcast.functions.spans import MINUTES_PER_HOUR, Span
from jamcast.learning import hourly, sensitivity
from jamcast.operators import evaluation, signals
from jamcast.operators.forecasts import get_current_predictions
from jamcast.plans.inputs import Inputs
from jamcast.sources.folders import checkpoint_dataframe


def recheck_published_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each published model still meets the accuracy threshold and beats a persistence baseline."""
    inputs = Inputs(spark, data_dir)
    return evaluation.recheck_models(
        inputs.recent_buckets, inputs.relations, inputs.models, inputs.now
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each saved model's accuracy by model age, over the period when it was the latest version."""
    inputs = Inputs(spark, data_dir)
    return evaluation.backtest(
        inputs.buckets, inputs.relations, inputs.read("saved_models")
    )


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate model with its target's published model on the last hour of data."""
    inputs = Inputs(spark, data_dir)
    candidates = inputs.read("candidate_models")
    return evaluation.compare_candidates(
        candidates, inputs.recent_buckets, inputs.relations, inputs.models, inputs.now
    )


def accuracy_gate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hourly models that each accuracy threshold would publish, and measure their accuracy an hour later."""
    return evaluation.sweep_accuracy_thresholds(
        hourly.replay_training_runs(Inputs(spark, data_dir).examples)
    )


def forecast_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network-wide confusion matrix of stored forecasts against actual classes."""
    inputs = Inputs(spark, data_dir)
    return evaluation.confusion_matrix(
        get_current_predictions(inputs.read("prediction_writes")), inputs.buckets
    )


def verdict_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the false positives and false negatives of the stored congestion forecasts per target."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compute_warning_quality(
        get_current_predictions(inputs.read("prediction_writes")), inputs.buckets
    )


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published models' predicted congestion probability with the observed frequency."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compute_calibration(
        inputs.buckets, inputs.relations, inputs.models
    )


def outage_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each target's forecasts would degrade during an outage of one related monitor."""
    inputs = Inputs(spark, data_dir)
    return sensitivity.outage_sensitivity(
        inputs.examples, inputs.relations, inputs.models
    )


def class_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each target's speed class distribution since its model was trained."""
    inputs = Inputs(spark, data_dir)
    models = checkpoint_dataframe(inputs.models.select("target_id", "trained_at"))
    store = inputs.stores.buckets
    hour_ends = sorted(
        [*store.spans_near(models, "trained_at"), Span.between(inputs.now, inputs.now)]
    )
    hour_spans = [Span(span.first - MINUTES_PER_HOUR, span.last) for span in hour_ends]
    return evaluation.class_drift(
        store.within(hour_spans, models.selectExpr("target_id AS monitor_id")),
        models,
        inputs.now,
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's missing count, and the mean and standard deviation of its non-missing values."""
    inputs = Inputs(spark, data_dir)
    return signals.feature_profile(inputs.buckets, inputs.relations)


def neighbour_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each related monitor's lagged speed with its target's speed."""
    inputs = Inputs(spark, data_dir)
    return signals.compute_lag_correlations(inputs.buckets, inputs.relations)
