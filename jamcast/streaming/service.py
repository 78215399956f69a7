"""Run ingestion, forecasting and periodic retraining concurrently."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jamcast.functions.spans import Span
from jamcast.functions.zones import UTC_ZONE
from jamcast.jobs.training import train
from jamcast.operators.features import MINUTE_WINDOW
from jamcast.operators.forecasts import find_affected_anchors, forecast
from jamcast.parallel import run_concurrently
from jamcast.sources.folders import checkpoint_dataframe
from jamcast.sources.stores import Locations, Stores
from jamcast.streaming.ingest import Changes, start_ingest
from jamcast.streaming.runner import LIVE, BatchTrigger, running, still_running_after
from jamcast.streaming.serving import forecasts_table

_POOL_PROPERTY = "spark.scheduler.pool"


def retrain(stores: Stores) -> None:
    """Train as of the last complete minute. Under fair scheduling, a dedicated pool avoids starving the stream."""
    sc = stores.spark.sparkContext
    previous_pool = sc.getLocalProperty(_POOL_PROPERTY)
    sc.setLocalProperty(_POOL_PROPERTY, "training")
    try:
        if latest_minute := stores.buckets.latest_minute():
            train(
                stores.spark,
                stores.locations,
                latest_minute - timedelta(minutes=1),
                zone=stores.zone,
            )
    finally:
        sc.setLocalProperty(_POOL_PROPERTY, previous_pool)


def start_forecasting(
    messages: DataFrame, stores: Stores, path: str, pace: BatchTrigger = LIVE
) -> StreamingQuery:
    """Ingest messages and, after each batch, forecast the next minute for the affected targets.

    Forecasts are written to the prediction store and, with their model path, to a forecasts table at
    ``path``. Each batch reloads the registry, so a newly accepted model is used from the next batch on.
    """
    table = forecasts_table(stores.spark, path)

    def forecast_next_minute(changes: Changes) -> None:
        relations = stores.relations()
        anchors = find_affected_anchors(changes.totals, relations, max_lag=1)
        buckets = stores.listed_buckets(
            [
                Span(span.first - MINUTE_WINDOW.lags + 1, span.last)
                for span in changes.spans
            ]
        )
        scored_df = forecast(anchors, buckets, relations, stores.current_models())
        forecasts = checkpoint_dataframe(
            scored_df.where("model_path IS NOT NULL").select(*table.columns)
        )
        run_concurrently(
            stores.spark,
            lambda: table.upsert(forecasts),
            lambda: stores.predictions.put(forecasts),
        )

    return start_ingest(
        messages, stores.locations, pace, forecast_next_minute, zone=stores.zone
    )


def run_service(
    messages: DataFrame,
    locations: Locations,
    path: str,
    pace: BatchTrigger = LIVE,
    retrain_every: timedelta = timedelta(minutes=15),
    *,
    zone: str = UTC_ZONE,
) -> None:
    """Run :func:`start_forecasting` until stopped or drained, calling :func:`retrain` periodically.

    A drain ends with a final retraining, so the next run starts with models that reflect all ingested data.
    """
    stores = Stores(messages.sparkSession, locations, zone)
    query = start_forecasting(messages, stores, path, pace)
    with running(query):
        while still_running_after(retrain_every.total_seconds(), query):
            retrain(stores)
    if not pace.interval:
        retrain(stores)
