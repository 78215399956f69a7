"""Aggregate raw topic messages into speed sums per monitor and minute.

Each batch is aggregated independently and merged into the stored totals of the affected minutes.
No other state is kept between batches, so arbitrarily late messages are still counted.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jamcast.functions.clock import DAY, MINUTE, add_seconds, utc_date
from jamcast.functions.spans import Span, collect_covering_spans, covers_many_hours
from jamcast.functions.speeds import (
    average_speed,
    speed_class,
    speed_to_congestion_status,
)
from jamcast.functions.zones import UTC_ZONE, utc_to_local, expand_span_for_dst_overlap
from jamcast.operators.buckets import (
    BUCKET_KEY,
    totals_to_buckets,
    is_moving,
    speed_aggregates,
    split_incomplete,
    rollup_aggregates,
    aggregate_readings,
)
from jamcast.operators.messages import (
    get_accepted_totals,
    get_received_readings,
    encode_readings,
    get_rejected_messages,
    aggregate_messages,
    get_valid_readings,
)
from jamcast.parallel import run_concurrently
from jamcast.sources import schemas
from jamcast.sources.files import empty_dataframe, read_table
from jamcast.sources.folders import checkpoint_dataframe, create_atomically, exists
from jamcast.sources.keyed import KeyedTable
from jamcast.sources.stores import BucketStore, Locations
from jamcast.sources.topics import Topic
from jamcast.streaming.runner import (
    LIVE,
    BatchTrigger,
    start,
    start_parquet_append,
    start_foreach_batch,
)

TOTALS_SCHEMA = (
    "monitor_id STRING, bucket_ts TIMESTAMP, speed_sum BIGINT, vehicle_count BIGINT"
)

# Spark's watermark starts in 1970. Shift event times forward so that even year 1 is not treated as late.
_TIME_OFFSET = 2000 * 366 * DAY


class Changes(NamedTuple):
    """Updated ``totals`` for the monitors and minutes affected by a batch, and the ``spans`` covering those minutes."""

    totals: DataFrame
    spans: list[Span]
    batch_id: int


def totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table of typed totals keyed by monitor and minute."""
    return KeyedTable(spark, path, TOTALS_SCHEMA, BUCKET_KEY, filed_by="bucket_ts")


def ingested_totals_table(spark: SparkSession, locations: Locations) -> KeyedTable:
    """Return the typed totals table from which :func:`start_ingest` derives its store entries."""
    return totals_table(spark, f"{locations.checkpoints}/ingest/minutes")


def sliding_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`start_sliding_speed`."""
    schema = f"{TOTALS_SCHEMA.replace('bucket_ts', 'window_end')}, avg_speed DOUBLE, verdict STRING"
    return KeyedTable(
        spark, path, schema, ["monitor_id", "window_end"], filed_by="window_end"
    )


def read_quarantine(spark: SparkSession, locations: Locations) -> DataFrame:
    """Read the messages rejected by :func:`start_ingest`, with their ``reason``."""
    path = f"{locations.quarantine}/messages"
    schema = f"{schemas.MESSAGES}, reason STRING"
    return (
        read_table(spark, path, schema).drop("batch")
        if exists(spark, path)
        else empty_dataframe(spark, schema)
    )


def _merge_increments(
    table: KeyedTable, increments: DataFrame, batch_id: int
) -> Changes:
    """Merge checkpointed ``increments`` with the stored totals and return the changes without writing them."""
    spans = collect_covering_spans(increments, "bucket_ts")
    if table.exists():
        increments = checkpoint_dataframe(
            table.merged_with(
                increments, rollup_aggregates(), before=batch_id, spans=spans
            )
        )
    return Changes(increments, spans, batch_id)


def _write(table: KeyedTable, changes: Changes) -> None:
    table.upsert(
        changes.totals,
        changes.batch_id,
        delete_where=~is_moving(),
        clustered=covers_many_hours(changes.spans),
    )


def upsert_arrival_totals(
    table: KeyedTable, readings: DataFrame, batch_id: int
) -> Changes:
    """Merge a batch into the totals by arrival minute, using the end of the minute as the bucket timestamp."""
    changes = _merge_increments(
        table,
        checkpoint_dataframe(
            aggregate_readings(readings, time="received_at", stamp="end")
        ),
        batch_id,
    )
    _write(table, changes)
    return changes


def _write_quarantine(rejected: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rejected messages idempotently, so that retries do not create duplicates."""
    spark = rejected.sparkSession
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not rejected.isEmpty():
        create_atomically(
            spark,
            f"{path}/batch={query_id}-{batch_id}",
            rejected.hint("rebalance").write.parquet,
        )


def start_bucket_table(
    messages: DataFrame,
    path: str,
    quarantine_path: str,
    checkpoint: str,
    pace: BatchTrigger = LIVE,
    *,
    alongside: Callable[[Changes], object] = lambda changes: None,
    on_stored: Callable[[Changes], object] = lambda changes: None,
) -> StreamingQuery:
    """Maintain each monitor's sum and count per arrival minute in a :func:`totals_table`.

    A bucket is timestamped with the end of its minute, and is visible and updated while that minute is still
    open. It is deleted if its sum falls to zero. Every message is decoded once, and either counted or written
    to ``quarantine_path`` with a reason. Each batch's changes are passed to ``alongside`` concurrently with
    the write, and to ``on_stored`` afterwards.
    """
    spark = messages.sparkSession
    table = totals_table(spark, path)

    def upsert_totals(increments: DataFrame, batch_id: int) -> None:
        changes = _merge_increments(table, increments, batch_id)
        run_concurrently(
            spark, lambda: _write(table, changes), lambda: alongside(changes)
        )
        on_stored(changes)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        aggregated = checkpoint_dataframe(aggregate_messages(batch))
        run_concurrently(
            spark,
            lambda: upsert_totals(get_accepted_totals(aggregated), batch_id),
            lambda: _write_quarantine(
                get_rejected_messages(aggregated), quarantine_path, batch_id
            ),
        )

    return start_foreach_batch(messages, process_batch, checkpoint, pace)


def _with_dst_collisions(table: KeyedTable, changes: Changes, zone: str) -> DataFrame:
    """Return the changed totals plus any stored buckets that map to the same entry during a DST overlap."""
    if zone == UTC_ZONE:
        return changes.totals
    spans = [expand_span_for_dst_overlap(span, zone) for span in changes.spans]
    stored = table.read(spans, before=changes.batch_id).join(
        changes.totals, table.keys, "left_anti"
    )
    stored, changed = (
        df.withColumn("shown", utc_to_local("bucket_ts", zone))
        for df in (stored, changes.totals)
    )
    return changed.unionByName(
        stored.join(changed, ["monitor_id", "shown"], "left_semi")
    )


def start_ingest(
    messages: DataFrame,
    locations: Locations,
    pace: BatchTrigger = LIVE,
    on_stored: Callable[[Changes], object] = lambda changes: None,
    *,
    zone: str = UTC_ZONE,
) -> StreamingQuery:
    """Start the ingest job: run :func:`start_bucket_table` and upsert changed buckets into the bucket store.

    The store is keyed by local time in ``zone``. Rejected messages go to ``messages`` under the quarantine path.
    ``on_stored`` is called with each batch's changes once they are written to the store.
    """
    spark = messages.sparkSession
    store = BucketStore(spark, locations.buckets, zone)
    table = ingested_totals_table(spark, locations)

    def write_to_store(changes: Changes) -> None:
        store.put(_with_dst_collisions(table, changes, zone), changes.spans)
        on_stored(changes)

    quarantine_path = f"{locations.quarantine}/messages"
    checkpoint = f"{locations.checkpoints}/ingest/query"
    return start_bucket_table(
        messages,
        table.path,
        quarantine_path,
        checkpoint,
        pace,
        alongside=write_to_store,
    )


def start_publishing(
    readings: DataFrame, topic: Topic, locations: Locations, pace: BatchTrigger = LIVE
) -> list[StreamingQuery]:
    """Publish a stream of readings to the topic, quarantining those without a monitor or speed."""
    valid, invalid = split_incomplete(readings, "monitor_id", "speed")
    checkpoint = f"{locations.checkpoints}/publish"
    return [
        start(topic.publisher(encode_readings(valid)), f"{checkpoint}/messages", pace),
        start_parquet_append(
            invalid,
            f"{locations.quarantine}/readings",
            f"{checkpoint}/quarantine",
            pace,
        ),
    ]


def start_wall_clock_buckets(
    payloads: DataFrame, path: str, checkpoint: str, pace: BatchTrigger = LIVE
) -> StreamingQuery:
    """Ingest a feed without timestamps into a :func:`totals_table`, bucketed by processing-time minute.

    Every total is stored regardless of its sum; :func:`read_wall_clock_buckets` returns the valid buckets.
    Spark records each batch's timestamp in the checkpoint, so a retried batch is assigned the same minute.
    """
    table = totals_table(payloads.sparkSession, path)
    timestamped = get_valid_readings(payloads.select("payload")).withColumn(
        "processed_at", F.current_timestamp()
    )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        increments = aggregate_readings(readings, time="processed_at", stamp="end")
        table.upsert(
            table.merged_with(increments, rollup_aggregates(), before=batch_id),
            batch_id,
        )

    return start_foreach_batch(timestamped, process_batch, checkpoint, pace)


def read_wall_clock_buckets(spark: SparkSession, path: str) -> DataFrame:
    """Read the buckets (totals with a positive sum) written by :func:`start_wall_clock_buckets`."""
    return totals_to_buckets(totals_table(spark, path).read())


def sum_totals_per_monitor(totals: DataFrame) -> DataFrame:
    """Sum each monitor's totals across all stored minutes, to reconcile a table with its source feed."""
    return totals.groupBy("monitor_id").agg(
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("vehicle_count").alias("vehicle_count"),
        F.min("bucket_ts").alias("first_stamp"),
        F.max("bucket_ts").alias("last_stamp"),
    )


def start_sliding_speed(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    pace: BatchTrigger = LIVE,
    minutes: int = 5,
) -> StreamingQuery:
    """Maintain each monitor's average speed and verdict over a window of ``minutes`` that slides every minute."""
    table = sliding_table(messages.sparkSession, path)
    window_ends = F.explode(
        F.array(
            *(add_seconds("bucket_ts", offset * MINUTE) for offset in range(minutes))
        )
    )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        per_minute = aggregate_readings(readings, time="received_at", stamp="end")
        increments = (
            per_minute.withColumn("window_end", window_ends)
            .groupBy(*table.keys)
            .agg(*rollup_aggregates())
        )
        totals = table.merged_with(increments, rollup_aggregates(), before=batch_id)
        windows = totals.withColumns(
            {
                "avg_speed": average_speed(),
                "verdict": speed_to_congestion_status(average_speed()),
            }
        )
        table.upsert(windows, batch_id, delete_where=~is_moving())

    return start_foreach_batch(
        get_received_readings(messages), process_batch, checkpoint, pace
    )


def start_closed_buckets(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    pace: BatchTrigger = LIVE,
    wait: str = "1 minute",
) -> StreamingQuery:
    """Append each finalized one-minute event-time bucket exactly once to a Parquet bucket table.

    ``wait`` is the watermark delay: a minute closes once the maximum event time across all senders is
    that far past its end. Readings that arrive for a closed minute are dropped.
    """
    shifted = get_valid_readings(messages.where("ts IS NOT NULL")).withColumn(
        "ahead", add_seconds("ts", _TIME_OFFSET)
    )
    grouped = shifted.withWatermark("ahead", wait).groupBy(
        "monitor_id", F.window("ahead", "1 minute")
    )
    totals = grouped.agg(*speed_aggregates())
    timestamped = totals.withColumn(
        "bucket_ts", add_seconds("window.start", -_TIME_OFFSET)
    ).drop("window")
    closed = totals_to_buckets(timestamped).withColumns(
        {"speed_class": speed_class("avg_speed"), "bucket_date": utc_date("bucket_ts")}
    )
    return start_parquet_append(closed, path, checkpoint, pace, "bucket_date")
