"""Emit alerts when a monitor becomes congested or clears.

The latest minute is open: its average can still change, so it emits no alert yet. It closes when a
later minute begins, or when a run finishes draining the available input. An alert is therefore written
once, and revised only if a late reading arrives for a closed minute.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jamcast.functions.clock import (
    MAX_TIMESTAMP,
    EPOCH,
    collect_timestamp_aggregates,
    timestamp_literal,
)
from jamcast.functions.spans import MINUTES_PER_HOUR, Span
from jamcast.functions.speeds import CLEAR, CONGESTED, speed_to_congestion_status
from jamcast.operators.buckets import BUCKET_KEY, totals_to_buckets
from jamcast.operators.features import MINUTE_WINDOW
from jamcast.operators.latest import diff_by_key, get_latest_per_key
from jamcast.operators.messages import get_received_readings
from jamcast.parallel import run_concurrently
from jamcast.sources.folders import checkpoint_dataframe
from jamcast.sources.keyed import CompactingTable, KeyedTable
from jamcast.streaming.ingest import upsert_arrival_totals, totals_table
from jamcast.streaming.runner import (
    LIVE,
    FinalizingQuery,
    BatchTrigger,
    start_foreach_batch,
)

# A monitor's state is its latest alert. Monitors with no alerts default to clear.
_STATE_SCHEMA = "monitor_id STRING, bucket_ts TIMESTAMP, verdict STRING"


def alerts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`start_alerts`."""
    schema = f"{_STATE_SCHEMA}, avg_speed DOUBLE, previous_alert_ts TIMESTAMP"
    return KeyedTable(spark, path, schema, BUCKET_KEY, filed_by="bucket_ts")


def states_table(spark: SparkSession, checkpoint: str) -> CompactingTable:
    """Return the state table under ``checkpoint``, which holds each monitor's latest alert."""
    return CompactingTable(spark, f"{checkpoint}/states", _STATE_SCHEMA, ["monitor_id"])


def _reconstruct_prior_states(recent_alerts: DataFrame, states: DataFrame) -> DataFrame:
    """Roll back the monitors' ``states`` to before ``recent_alerts``.

    Verdicts alternate, so the earliest recent alert determines both the timestamp and verdict of the previous one.
    """
    prior_verdict = F.when(
        F.min_by("verdict", "bucket_ts") == CLEAR, CONGESTED
    ).otherwise(CLEAR)
    prior_states = recent_alerts.groupBy("monitor_id").agg(
        F.min_by("previous_alert_ts", "bucket_ts").alias("bucket_ts"),
        prior_verdict.alias("verdict"),
    )
    unchanged = states.join(prior_states, "monitor_id", "left_anti")
    return unchanged.unionByName(prior_states.where("bucket_ts IS NOT NULL"))


def _detect_verdict_changes(states: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the initial ``states`` (with null speed) and each later bucket that changes its monitor's verdict."""
    verdicts = buckets.select(
        *BUCKET_KEY, speed_to_congestion_status().alias("verdict"), "avg_speed"
    )
    monitor_window = Window.partitionBy("monitor_id").orderBy("bucket_ts")
    return (
        states.unionByName(verdicts, allowMissingColumns=True)
        .withColumn(
            "verdict_before", F.lag("verdict", default=CLEAR).over(monitor_window)
        )
        .where("avg_speed IS NULL OR verdict != verdict_before")
        .select(
            *verdicts.columns,
            F.lag("bucket_ts").over(monitor_window).alias("previous_alert_ts"),
        )
    )


class _AlertJob:
    """Manages an alert job's tables. Batch ``n`` uses write ID ``2n``; finalization after it uses ``2n + 1``."""

    def __init__(self, spark: SparkSession, path: str, checkpoint: str) -> None:
        self.spark = spark
        self.alerts = alerts_table(spark, path)
        self.states = states_table(spark, checkpoint)
        self.buckets = totals_table(spark, f"{checkpoint}/buckets")

    def take(self, readings: DataFrame, batch_id: int) -> None:
        """Recompute alerts for the batch's monitors and, if it closes the open minute, for that minute's monitors."""
        prev_open_minute = self._newest_minute(before=batch_id)
        affected, spans, _ = upsert_arrival_totals(self.buckets, readings, batch_id)
        if not spans:
            return
        earliest, latest = (
            EPOCH + MINUTE_WINDOW.periods(minute)
            for minute in (spans[0].first, spans[-1].last)
        )
        if prev_open_minute and prev_open_minute < latest:
            affected = affected.unionByName(self._buckets_at(prev_open_minute))
            earliest = min(earliest, prev_open_minute)
        self._reconsider(
            affected, earliest, max(latest, prev_open_minute or latest), 2 * batch_id
        )

    def close_open_minute(self) -> None:
        """Close the latest minute and emit its alerts."""
        if latest := self._newest_minute():
            self._reconsider(
                self._buckets_at(latest),
                latest,
                MAX_TIMESTAMP,
                2 * self.buckets.last_write_id() + 1,
            )

    def _newest_minute(self, before: int | None = None) -> datetime | None:
        logs = (
            self.buckets.log([Span(hour * MINUTES_PER_HOUR)], before=before)
            for hour in self.buckets.hours()[::-1]
        )
        return next(
            filter(
                None,
                (
                    collect_timestamp_aggregates(log, F.max("bucket_ts"))[0]
                    for log in logs
                ),
            ),
            None,
        )

    def _buckets_at(self, minute: datetime) -> DataFrame:
        return self.buckets.log([Span.between(minute, minute)]).select(
            *self.buckets.columns
        )

    def _reconsider(
        self,
        affected: DataFrame,
        earliest: datetime,
        open_minute: datetime,
        write_id: int,
    ) -> None:
        """Recompute each monitor's alerts from its earliest ``affected`` minute onward and write the differences."""
        monitors = checkpoint_dataframe(
            affected.groupBy("monitor_id").agg(F.min("bucket_ts").alias("since"))
        )

        def read_recent(table: KeyedTable, before: int | None = None) -> DataFrame:
            df = table.read(
                [Span.between(earliest)],
                before=before,
                among=monitors.select("monitor_id"),
            )
            return (
                df.join(monitors, "monitor_id")
                .where("bucket_ts >= since")
                .drop("since")
            )

        existing_alerts = read_recent(self.alerts, write_id)
        states = self.states.read(before=write_id, among=monitors.select("monitor_id"))
        changes = checkpoint_dataframe(
            _detect_verdict_changes(
                _reconstruct_prior_states(existing_alerts, states),
                totals_to_buckets(read_recent(self.buckets)),
            )
            .join(
                existing_alerts.select(*BUCKET_KEY, F.lit(True).alias("is_raised")),
                list(BUCKET_KEY),
                "left",
            )
            .where(
                (F.col("bucket_ts") < timestamp_literal(open_minute))
                | F.col("is_raised")
            )
            .drop("is_raised")
        )
        # Include earlier attempts with this write ID in the diff so that a retry does not write duplicates.
        revisions = diff_by_key(
            read_recent(self.alerts, write_id + 1),
            changes.where("avg_speed IS NOT NULL"),
            BUCKET_KEY,
        )
        new_states = get_latest_per_key(
            changes.select(*states.columns), ["monitor_id"], "bucket_ts"
        )
        run_concurrently(
            self.spark,
            lambda: self.alerts.apply(revisions, write_id),
            lambda: self.states.apply(
                diff_by_key(states, new_states, ["monitor_id"]), write_id
            ),
        )


def start_alerts(
    messages: DataFrame, path: str, checkpoint: str, pace: BatchTrigger = LIVE
) -> StreamingQuery:
    """Maintain one row per monitor verdict change. Monitors start clear, and gaps in data do not change the verdict."""
    job = _AlertJob(messages.sparkSession, path, checkpoint)
    query = start_foreach_batch(
        get_received_readings(messages), job.take, f"{checkpoint}/query", pace
    )
    return query if pace.interval else FinalizingQuery(query, job.close_open_minute)
