"""Queries that replay a stored table through a streaming job and return the job's output.

Stateful jobs receive the table in several chunks (deliveries) and are restarted for each one.
Jobs that track model registry updates keep running across deliveries.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.functions.clock import timestamp_literal
from jamcast.jobs.publishing import publish_candidates
from jamcast.parallel import run_concurrently
from jamcast.plans.inputs import Inputs
from jamcast.sources import schemas
from jamcast.sources.files import read_table
from jamcast.sources.stores import Stores
from jamcast.streaming import (
    alerts,
    boards,
    corrections,
    ingest,
    replay,
    service,
    serving,
    sessions,
)
from jamcast.streaming.runner import DRAIN, BatchTrigger, running, await_queries

_ARRIVAL_TIME = {"speed_messages": "received_at", "forecast_requests": "submitted_at"}
_BRISK = BatchTrigger(interval="100 milliseconds")


class _ReplayInputs(Inputs):
    """Inputs plus the output and checkpoint paths for a single streaming job."""

    @property
    def output(self) -> str:
        return f"{self.workspace}/output"

    @property
    def checkpoint(self) -> str:
        return f"{self.workspace}/checkpoint"

    def deliveries(
        self, cuts: Sequence[datetime] | int, table: str = "speed_messages"
    ) -> replay.ReplayFeed:
        """Split the table by arrival time. ``cuts`` is either the cutoff times or the number of deliveries."""
        df = self.read(table)
        arrival_col = _ARRIVAL_TIME[table]
        cutoffs = (
            replay.compute_even_cutoffs(df, arrival_col, cuts)
            if isinstance(cuts, int)
            else cuts
        )
        return replay.ReplayFeed(df, arrival_col, cutoffs, f"{self.workspace}/input")


def ingest_speed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire topic through the ingest job and return the bucket store's contents."""
    inputs = Inputs(spark, data_dir)
    await_queries(
        ingest.start_ingest(inputs.stream("speed_messages"), inputs.locations(), DRAIN)
    )
    return Stores(spark, inputs.locations()).buckets.read()


def ingest_restart_resume(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2025, 3, 11, 0, 30, 30, tzinfo=UTC),
) -> DataFrame:
    """Return the bucket table after stopping ingest mid-minute, resuming it, and restarting it with no new data."""
    inputs = _ReplayInputs(spark, data_dir)
    paths = inputs.output, f"{inputs.workspace}/quarantine", inputs.checkpoint
    for messages in inputs.deliveries([stop_at]):
        await_queries(ingest.start_bucket_table(messages, *paths, DRAIN))
    await_queries(ingest.start_bucket_table(messages, *paths, DRAIN))
    return ingest.totals_table(spark, inputs.output).read()


def stream_watermarked_buckets(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = (
        datetime(2025, 3, 11, 0, 15, tzinfo=UTC),
        datetime(2025, 3, 11, 0, 40, tzinfo=UTC),
    ),
) -> DataFrame:
    """Return finalized event-time minute buckets, dropping late readings with a one-minute watermark."""
    inputs = _ReplayInputs(spark, data_dir)
    for messages in inputs.deliveries(cuts):
        await_queries(
            ingest.start_closed_buckets(
                messages, inputs.output, inputs.checkpoint, DRAIN
            )
        )
    buckets = read_table(spark, inputs.output, schemas.BUCKETS)
    return buckets.select("monitor_id", "bucket_ts", "speed_sum", "vehicle_count")


def stream_late_corrections(
    spark: SparkSession, data_dir: str, n_deliveries: int = 3
) -> DataFrame:
    """Return event-time buckets, updated to include all late-arriving readings."""
    inputs = _ReplayInputs(spark, data_dir)
    for messages in inputs.deliveries(n_deliveries):
        await_queries(
            corrections.start_late_corrections(
                messages, inputs.output, inputs.checkpoint, DRAIN
            )
        )
    return corrections.corrected_table(spark, inputs.output).read()


def stream_deduplicated_buckets(
    spark: SparkSession, data_dir: str, n_deliveries: int = 3
) -> DataFrame:
    """Return buckets aggregated after deduplicating redelivered messages."""
    inputs = _ReplayInputs(spark, data_dir)
    for messages in inputs.deliveries(n_deliveries):
        await_queries(
            corrections.start_deduplicated_buckets(
                messages, inputs.output, inputs.checkpoint, DRAIN
            )
        )
    return ingest.totals_table(spark, inputs.output).read()


def stream_wall_clock_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw payloads by processing time and return each monitor's totals and first and last timestamps."""
    inputs = _ReplayInputs(spark, data_dir)
    await_queries(
        ingest.start_wall_clock_buckets(
            inputs.stream("speed_messages"), inputs.output, inputs.checkpoint, DRAIN
        )
    )
    return ingest.sum_totals_per_monitor(
        ingest.totals_table(spark, inputs.output).read()
    )


def stream_sliding_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitor's speed and congestion status over a five-minute window that slides every minute."""
    inputs = _ReplayInputs(spark, data_dir)
    await_queries(
        ingest.start_sliding_speed(
            inputs.stream("speed_messages"), inputs.output, inputs.checkpoint, DRAIN
        )
    )
    return ingest.sliding_table(spark, inputs.output).read().drop("speed_sum")


def stream_congestion_alerts(
    spark: SparkSession, data_dir: str, n_deliveries: int = 2
) -> DataFrame:
    """Return an alert for each minute in which congestion started or cleared at a monitor."""
    inputs = _ReplayInputs(spark, data_dir)
    for messages in inputs.deliveries(n_deliveries):
        await_queries(
            alerts.start_alerts(messages, inputs.output, inputs.checkpoint, DRAIN)
        )
    return alerts.alerts_table(spark, inputs.output).read()


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitor's continuous reporting sessions, including open sessions."""
    inputs = _ReplayInputs(spark, data_dir)
    await_queries(
        sessions.start_sessions(
            inputs.stream("speed_messages"), inputs.output, inputs.checkpoint, DRAIN
        )
    )
    return sessions.sessions_table(spark, inputs.output).read()


def stream_rolling_forecast(
    spark: SparkSession, data_dir: str, n_deliveries: int = 3
) -> DataFrame:
    """Return each target's one-minute-ahead forecast for every minute in the topic."""
    inputs = _ReplayInputs(spark, data_dir)
    for messages in inputs.deliveries(n_deliveries):
        static_dfs = inputs.relations, inputs.models
        await_queries(
            serving.start_rolling_forecast(
                messages, *static_dfs, inputs.output, inputs.checkpoint, DRAIN
            )
        )
    return serving.forecasts_table(spark, inputs.output).read().drop("model_path")


def stream_forecast_live_registry(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = tuple(
        datetime(2025, 3, 11, 0, minute, tzinfo=UTC) for minute in (15, 30, 45)
    ),
) -> DataFrame:
    """Return forecasts from a stream that starts without models while another job publishes them at each cutoff."""
    inputs = _ReplayInputs(spark, data_dir)
    feed = inputs.deliveries(cuts)
    locations = inputs.locations()
    query = serving.start_live_forecast(
        feed.stream(), locations, inputs.output, inputs.checkpoint, _BRISK
    )
    with running(query):
        feed.deliver_to(query, 0)
        for index, cutoff in enumerate(cuts, 1):
            publish_candidates(
                inputs.read("candidate_models").where(
                    F.col("trained_at") < timestamp_literal(cutoff)
                ),
                locations,
            )
            feed.deliver_to(query, index)
    return serving.forecasts_table(spark, inputs.output).read().drop("n_missing")


def stream_request_serving(
    spark: SparkSession, data_dir: str, n_deliveries: int = 2
) -> DataFrame:
    """Serve each valid request using the latest model as of its submission time."""
    inputs = _ReplayInputs(spark, data_dir)
    for requests in inputs.deliveries(n_deliveries, "forecast_requests"):
        await_queries(
            serving.start_request_serving(
                requests, inputs.locations("buckets", "models"), inputs.output, DRAIN
            )
        )
    return serving.answers_table(spark, inputs.output).read().drop("submitted_at")


def stream_forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored forecast as correct, incorrect or pending."""
    inputs = _ReplayInputs(spark, data_dir)
    write_logs = inputs.stream("prediction_writes"), inputs.stream("bucket_writes")
    await_queries(
        boards.start_outcomes(*write_logs, inputs.output, inputs.checkpoint, DRAIN)
    )
    return (
        boards.outcomes_table(spark, inputs.output)
        .read()
        .drop("prediction_id", "bucket_id")
    )


def stream_monitor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest speed and congestion status for each monitor."""
    inputs = _ReplayInputs(spark, data_dir)
    await_queries(
        boards.start_status_board(
            inputs.stream("bucket_writes"), inputs.output, inputs.checkpoint, DRAIN
        )
    )
    return boards.read_status_board(spark, inputs.output)


def stream_continuous_retraining(
    spark: SparkSession, data_dir: str, n_deliveries: int = 3
) -> DataFrame:
    """Return the service's forecasts, each with the model that produced it.

    The service is seeded with copies of the buckets, models and registry in ``data_dir``. A single
    streaming query processes all deliveries. Retraining runs concurrently with every delivery except
    the first and last, so later forecasts reflect the switch to the newly accepted models.
    """
    inputs = _ReplayInputs(spark, data_dir)
    stores = Stores(spark, inputs.locations())
    feed = inputs.deliveries(n_deliveries)
    run_concurrently(
        spark,
        lambda: stores.buckets.seed_from_log(inputs.writes),
        lambda: stores.models.seed(inputs.read("saved_models")),
        lambda: stores.registry.seed(inputs.read("model_registry")),
        *(partial(feed.prepare, index) for index in range(len(feed))),
    )
    query = service.start_forecasting(feed.stream(), stores, inputs.output, _BRISK)
    with running(query):
        for index in range(len(feed)):
            retrain_tasks = (
                [partial(service.retrain, stores)] if 0 < index < len(feed) - 1 else []
            )
            run_concurrently(
                spark, partial(feed.deliver_to, query, index), *retrain_tasks
            )
    return serving.forecasts_table(spark, inputs.output).read()
