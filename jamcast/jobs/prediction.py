"""Prediction jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.functions.clock import EPOCH
from jamcast.functions.zones import UTC_ZONE, parse_local_minute
from jamcast.learning.pooled import forecast_pooled, with_fallback
from jamcast.operators.features import (
    MINUTE_WINDOW,
    FeatureWindow,
    with_anchor_features,
)
from jamcast.operators.forecasts import apply_models, build_target_anchors, forecast
from jamcast.operators.requests import (
    FORECAST_KEY,
    SCORED,
    answer_requests,
    deduplicate_requests,
    join_forecasts_to_requests,
    count_requests_per_anchor,
)
from jamcast.operators.skew import never_broadcast
from jamcast.parallel import run_concurrently
from jamcast.sources.files import replace_output
from jamcast.sources.folders import checkpoint_dataframe
from jamcast.sources.stores import Locations, Stores


def _get_next_minute(stores: Stores) -> datetime | None:
    latest = stores.buckets.latest_minute()
    return latest and latest + MINUTE_WINDOW.periods(1)


def predict(
    spark: SparkSession,
    locations: Locations,
    minute: str | None = None,
    *,
    lags: int = MINUTE_WINDOW.lags,
    zone: str = UTC_ZONE,
) -> DataFrame:
    """Forecast one minute for every target, store the predicted classes and return the forecasts.

    ``minute`` is a local ``yyyy-MM-dd HH:mm`` time in ``zone``, which is also the time zone of the store keys.
    It defaults to the minute after the latest bucket; with no buckets, the result is then empty. A target
    with no usable model for the given ``lags`` gets a row with a null class and no entry in the store.
    """
    stores = Stores(spark, locations, zone)
    feature_window = FeatureWindow(lags=lags)
    anchor = (
        _get_next_minute(stores) if minute is None else parse_local_minute(minute, zone)
    )
    relations = stores.relations()
    if anchor is None:
        # Use no targets and a placeholder anchor to get an empty result with the right schema.
        relations = relations.where("false")
        anchor = EPOCH

    buckets = stores.listed_buckets([feature_window.inputs_of(anchor)])
    results = forecast(
        build_target_anchors(relations, anchor),
        buckets,
        relations,
        stores.current_models(feature_window),
        feature_window,
    )
    forecasts = checkpoint_dataframe(
        results.select(
            *FORECAST_KEY, "n_missing", "model_path", "predicted_class", "verdict"
        )
    )
    stores.predictions.put(forecasts)
    return forecasts


def predict_with_fallback(
    spark: SparkSession,
    locations: Locations,
    minute: str | None = None,
    *,
    lags: int = MINUTE_WINDOW.lags,
    zone: str = UTC_ZONE,
) -> DataFrame:
    """Run :func:`predict`, falling back to the published pooled model for targets without their own model."""
    stores = Stores(spark, locations, zone)
    forecasts = predict(spark, locations, minute, lags=lags, zone=zone)
    relations = stores.relations()
    unscored = forecasts.where("model_path IS NULL").select(*FORECAST_KEY)
    features = with_anchor_features(
        unscored, stores.buckets_before(unscored), relations
    )
    fallbacks = checkpoint_dataframe(
        forecast_pooled(features, relations, locations.pooled_model)
    )
    stores.predictions.put(fallbacks)
    return with_fallback(forecasts, fallbacks)


def _score_requests(requests: DataFrame, stores: Stores) -> DataFrame:
    requests = checkpoint_dataframe(deduplicate_requests(requests, stores.zone))
    return answer_requests(
        requests,
        stores.buckets_before(requests),
        stores.relations(),
        stores.current_models(),
    )


def run_batch_prediction(
    requests: DataFrame, locations: Locations, output_path: str, *, zone: str = UTC_ZONE
) -> DataFrame:
    """Score requests and write them to the ``table=predictions`` and ``table=rejects`` partitions of ``output_path``.

    Rejected rows keep their raw time string and record the reason in ``status``. Returns the rows of both partitions.
    """
    table_name = F.when(F.col("status") == SCORED, "predictions").otherwise("rejects")
    results = _score_requests(requests, Stores(requests.sparkSession, locations, zone))
    return replace_output(
        results.withColumn("table", table_name), output_path, partition_by=["table"]
    )


def _write_predictions(results: DataFrame, stores: Stores) -> int:
    results, is_scored = checkpoint_dataframe(results), F.col("status") == SCORED
    forecasts = (
        results.where(is_scored).select(*FORECAST_KEY, "predicted_class").distinct()
    )
    write_id, _ = run_concurrently(
        stores.spark,
        lambda: stores.predictions.put(forecasts, clustered=True),
        lambda: replace_output(
            results.where(~is_scored),
            f"{stores.locations.quarantine}/unscored_requests",
        ),
    )
    return write_id


def upsert_requested_forecasts(
    requests: DataFrame, locations: Locations, *, zone: str = UTC_ZONE
) -> int:
    """Upsert a forecast for each requested target and minute into the prediction store and return the write ID.

    Requests that cannot be scored are quarantined under ``unscored_requests``.
    """
    stores = Stores(requests.sparkSession, locations, zone)
    return _write_predictions(_score_requests(requests, stores), stores)


def upsert_and_explain_forecasts(
    requests: DataFrame, locations: Locations, *, zone: str = UTC_ZONE
) -> DataFrame:
    """Upsert forecasts like :func:`upsert_requested_forecasts`, but return them with their input ``features``."""
    stores = Stores(requests.sparkSession, locations, zone)
    requests = checkpoint_dataframe(deduplicate_requests(requests, zone))
    requested_keys = count_requests_per_anchor(requests).select(*FORECAST_KEY)
    features = checkpoint_dataframe(
        with_anchor_features(
            requested_keys, stores.buckets_before(requests), stores.relations()
        )
    )
    forecasts = checkpoint_dataframe(apply_models(features, stores.current_models()))
    _write_predictions(join_forecasts_to_requests(requests, forecasts), stores)
    return forecasts.where("model_path IS NOT NULL").join(
        never_broadcast(features.drop("own_speeds")), list(FORECAST_KEY)
    )
