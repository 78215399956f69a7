"""End-to-end pipeline: ingestion, training and prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.functions.zones import UTC_ZONE
from jamcast.jobs.prediction import predict
from jamcast.jobs.training import train
from jamcast.operators.features import LOOKBACK
from jamcast.operators.models import MIN_ACCURACY
from jamcast.sources.stores import Locations
from jamcast.sources.topics import Topic
from jamcast.streaming.ingest import start_ingest
from jamcast.streaming.runner import DRAIN, await_queries


def run_cycle(
    spark: SparkSession,
    topic: Topic,
    locations: Locations,
    lookback: int = LOOKBACK,
    min_accuracy: float = MIN_ACCURACY,
    zone: str = UTC_ZONE,
) -> DataFrame:
    """Drain the topic, train on the latest lookback window and forecast the next minute for every target.

    Stages share state only through the stores and overwrite their previous output, so an interrupted
    run is safe to retry. Returns each target's evaluation and forecast.
    """
    await_queries(start_ingest(topic.stream(spark), locations, DRAIN, zone=zone))
    evaluations = train(
        spark, locations, lookback=lookback, min_accuracy=min_accuracy, zone=zone
    )
    forecasts = predict(spark, locations, zone=zone).select(
        "target_id", "anchor_ts", "predicted_class", "verdict"
    )
    n_examples = (F.col("n_train") + F.col("n_test")).alias("n_examples")
    summary = evaluations.select(
        "target_id", n_examples, "coefficients", "accuracy", "status"
    )
    return summary.join(forecasts, "target_id", "left")
