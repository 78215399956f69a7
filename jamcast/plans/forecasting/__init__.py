"""Queries that forecast with the published models."""

from pyspark.sql import DataFrame, SparkSession

from jamcast.functions.clock import format_minute
from jamcast.functions.zones import utc_to_local
from jamcast.jobs import prediction, training
from jamcast.operators.forecasts import forecast_ahead
from jamcast.plans.inputs import Inputs
from jamcast.sources.stores import BucketStore, PredictionStore
from jamcast.streaming.ingest import start_ingest
from jamcast.streaming.runner import DRAIN, await_queries


def predict_all_targets(
    spark: SparkSession, data_dir: str, minute: str | None = None
) -> DataFrame:
    """Run the prediction job and return each target's class and verdict for ``minute``, by default the next one."""
    return prediction.predict(
        spark,
        Inputs(spark, data_dir).locations("buckets", "models", "registry"),
        minute,
    )


def forecast_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each target's next minute, falling back to the network-wide pooled model if it has no usable model."""
    inputs = Inputs(spark, data_dir)
    locations = inputs.locations("buckets", "models", "registry")
    training.train_pooled(spark, locations, lookback=None)
    return prediction.predict_with_fallback(spark, locations)


def local_time_ingest_forecast(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Ingest the topic into a copy of a bucket store keyed by local time, then return the requested forecasts."""
    inputs = Inputs(spark, data_dir)
    locations = inputs.locations("models", "registry")
    BucketStore(spark, locations.buckets, zone).seed_from_log(inputs.writes)
    await_queries(
        start_ingest(inputs.stream("speed_messages"), locations, DRAIN, zone=zone)
    )
    forecasts = prediction.upsert_and_explain_forecasts(
        inputs.read("forecast_requests"), locations, zone=zone
    )
    request_time = format_minute(utc_to_local("anchor_ts", zone)).alias("request_time")
    return forecasts.select(
        "target_id", request_time, "anchor_ts", "features", "predicted_class", "verdict"
    )


def predict_requested_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a prediction for each forecast request, or a status explaining why it was not scored."""
    inputs = Inputs(spark, data_dir)
    locations = inputs.locations("buckets", "models", "registry")
    predictions = prediction.run_batch_prediction(
        inputs.read("forecast_requests"), locations, f"{inputs.workspace}/answers"
    )
    return predictions.select(
        "request_id",
        "target_id",
        "anchor_ts",
        "status",
        "model_path",
        "predicted_class",
        "verdict",
    )


def upsert_prediction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the forecasts for all requested minutes into a copy of the prediction store and return its entries."""
    inputs = Inputs(spark, data_dir)
    locations = inputs.locations("buckets", "models", "registry")
    store = PredictionStore(spark, locations.predictions)
    store.seed_from_log(inputs.read("prediction_writes"))
    return store.changes_since(
        prediction.upsert_requested_forecasts(
            inputs.read("forecast_requests"), locations
        )
    )


def multi_step_forecast(
    spark: SparkSession, data_dir: str, steps: int = 10
) -> DataFrame:
    """Forecast the next ``steps`` minutes recursively, using earlier forecasts as inputs to each step."""
    inputs = Inputs(spark, data_dir)
    models = inputs.models if inputs.latest_minute else inputs.models.where("false")
    return forecast_ahead(
        inputs.newest_frame, inputs.relations, models, inputs.now, steps
    )
