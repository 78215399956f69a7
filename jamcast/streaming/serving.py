"""Streaming jobs that produce forecasts for each new minute or on request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jamcast.functions.spans import Span
from jamcast.functions.speeds import MISSING_SPEED
from jamcast.functions.zones import UTC_ZONE
from jamcast.operators.buckets import totals_to_buckets
from jamcast.operators.features import MINUTE_WINDOW, with_anchor_features
from jamcast.operators.forecasts import find_affected_anchors, apply_models
from jamcast.operators.messages import get_received_readings
from jamcast.operators.models import filter_compatible_models
from jamcast.operators.requests import (
    FORECAST_KEY,
    answer_as_of_submission,
    deduplicate_requests,
    with_validation_error,
)
from jamcast.parallel import run_concurrently
from jamcast.sources import schemas
from jamcast.sources.folders import checkpoint_dataframe
from jamcast.sources.keyed import KeyedTable
from jamcast.sources.stores import Locations, Stores
from jamcast.streaming.corrections import drop_seen_keys
from jamcast.streaming.ingest import (
    Changes,
    upsert_arrival_totals,
    start_bucket_table,
    totals_table,
)
from jamcast.streaming.runner import LIVE, BatchTrigger, start_foreach_batch

_FORECAST_SCHEMA = "model_path STRING, predicted_class INT, verdict STRING"


def forecasts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the forecasts table, keyed by target and minute."""
    schema = f"target_id STRING, anchor_ts TIMESTAMP, n_missing INT, {_FORECAST_SCHEMA}"
    return KeyedTable(spark, path, schema, FORECAST_KEY, filed_by="anchor_ts")


def _rescore(
    table: KeyedTable,
    buckets: KeyedTable,
    changes: Changes,
    relations: DataFrame,
    models: DataFrame,
) -> None:
    """Rescore forecasts that depend on a changed bucket, and delete those whose last minute has no buckets left."""
    lags = MINUTE_WINDOW.lags
    n_monitors = (F.size("features") / lags).cast("int")
    has_last_minute_data = (
        F.array_max(F.slice("features", -n_monitors, n_monitors)) > MISSING_SPEED
    )
    # Minutes less than `lags` apart can fall in the same feature window.
    window_totals = buckets.read(
        [Span(span.first - lags + 1, span.last + lags - 1) for span in changes.spans]
    )
    features_df = with_anchor_features(
        find_affected_anchors(changes.totals, relations, lags),
        totals_to_buckets(window_totals),
        relations,
    )
    updates_df = features_df.withColumn("is_due", has_last_minute_data).where(
        "is_due OR lag = 1"
    )
    table.upsert(
        apply_models(updates_df, models),
        changes.batch_id,
        delete_where=~F.col("is_due"),
    )


def start_rolling_forecast(
    messages: DataFrame,
    relations: DataFrame,
    models: DataFrame,
    path: str,
    checkpoint: str,
    trigger: BatchTrigger = LIVE,
) -> StreamingQuery:
    """Forecast the next minute directly from the topic whenever one of a target's related monitors has a bucket.

    The ``models`` are fixed, and targets without one are skipped. Use this to backtest models on
    historical messages; :func:`start_live_forecast` reads its models from the registry instead.
    """
    spark = messages.sparkSession
    table = forecasts_table(spark, path)
    buckets = totals_table(spark, f"{checkpoint}/buckets")
    models = checkpoint_dataframe(models)
    relations_with_model = checkpoint_dataframe(
        relations.join(models, "target_id", "left_semi")
    )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        _rescore(
            table,
            buckets,
            upsert_arrival_totals(buckets, readings, batch_id),
            relations_with_model,
            models,
        )

    return start_foreach_batch(
        get_received_readings(messages), process_batch, f"{checkpoint}/query", trigger
    )


def start_live_forecast(
    messages: DataFrame,
    locations: Locations,
    path: str,
    checkpoint: str,
    trigger: BatchTrigger = LIVE,
) -> StreamingQuery:
    """Like :func:`start_rolling_forecast`, but reload the monitor relations and published models for each batch.

    The job may start before any model exists: a target without one gets rows with a null path and class.
    Publishing a model does not update earlier forecasts. Rejected messages are quarantined under ``forecasts``.
    """
    spark = messages.sparkSession
    stores = Stores(spark, locations)
    table = forecasts_table(spark, path)
    buckets = totals_table(spark, f"{checkpoint}/buckets")

    def rescore(changes: Changes) -> None:
        _rescore(table, buckets, changes, stores.relations(), stores.current_models())

    quarantine_path = f"{locations.quarantine}/forecasts"
    return start_bucket_table(
        messages,
        buckets.path,
        quarantine_path,
        f"{checkpoint}/query",
        trigger,
        on_stored=rescore,
    )


def answers_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of responses written by :func:`start_request_serving`."""
    schema = f"request_id BIGINT, target_id STRING, anchor_ts TIMESTAMP, {_FORECAST_SCHEMA}, submitted_at TIMESTAMP"
    return KeyedTable(spark, path, schema, ["request_id"], filed_by="submitted_at")


def rejected_requests_table(spark: SparkSession, locations: Locations) -> KeyedTable:
    """Return the table of requests quarantined by :func:`start_request_serving`, with the reason in ``problem``."""
    schema = f"{schemas.REQUESTS}, problem STRING"
    return KeyedTable(
        spark,
        f"{locations.quarantine}/requests",
        schema,
        ["request_id"],
        filed_by="submitted_at",
    )


def start_request_serving(
    requests: DataFrame,
    locations: Locations,
    path: str,
    trigger: BatchTrigger = LIVE,
    *,
    zone: str = UTC_ZONE,
) -> StreamingQuery:
    """Answer each request once, using the latest compatible model saved as of its submission time.

    The stores are reloaded for every batch, so new versions are served without a restart. A batch loads
    only the models for its requested targets. Requested times are interpreted in the time zone ``zone``.
    """
    spark = requests.sparkSession
    stores = Stores(spark, locations, zone)
    answers = answers_table(spark, path)
    rejected_requests = rejected_requests_table(spark, locations)

    def answer_requests(
        valid_df: DataFrame, relations: DataFrame, batch_id: int
    ) -> None:
        buckets, model_versions = run_concurrently(
            spark,
            lambda: stores.buckets_before(valid_df),
            lambda: checkpoint_dataframe(
                filter_compatible_models(
                    stores.models.read(among=valid_df.select("target_id").distinct()),
                    relations,
                )
            ),
        )
        answers.upsert(
            answer_as_of_submission(valid_df, buckets, relations, model_versions),
            batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        relations = stores.relations()
        validated_df = with_validation_error(
            checkpoint_dataframe(deduplicate_requests(batch_df, zone)), relations
        )
        new_requests = drop_seen_keys(validated_df, answers, batch_id)
        valid_df = new_requests.where("problem IS NULL").select(
            "request_id", *FORECAST_KEY, "submitted_at"
        )
        run_concurrently(
            spark,
            lambda: answer_requests(valid_df, relations, batch_id),
            lambda: rejected_requests.upsert(
                new_requests.where("problem IS NOT NULL"), batch_id
            ),
        )

    return start_foreach_batch(
        requests, process_batch, f"{locations.checkpoints}/requests", trigger
    )
