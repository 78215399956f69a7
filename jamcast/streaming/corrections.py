"""Bucket tables that remain exact with late or duplicate messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jamcast.functions.clock import MINUTE, period_start, add_seconds
from jamcast.functions.spans import collect_covering_spans
from jamcast.operators.buckets import (
    BUCKET_KEY,
    is_moving,
    rollup_aggregates,
    aggregate_readings,
)
from jamcast.operators.messages import get_received_readings, get_valid_readings
from jamcast.operators.skew import never_broadcast
from jamcast.parallel import run_concurrently
from jamcast.sources.folders import checkpoint_dataframe
from jamcast.sources.keyed import KeyedTable
from jamcast.streaming.ingest import TOTALS_SCHEMA, upsert_arrival_totals, totals_table
from jamcast.streaming.runner import LIVE, BatchTrigger, start_foreach_batch

LATENESS_THRESHOLD = 2 * MINUTE


def corrected_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`start_late_corrections`."""
    schema = f"{TOTALS_SCHEMA}, n_late BIGINT, last_received_at TIMESTAMP"
    return KeyedTable(spark, path, schema, BUCKET_KEY, filed_by="bucket_ts")


def start_late_corrections(
    messages: DataFrame, path: str, checkpoint: str, pace: BatchTrigger = LIVE
) -> StreamingQuery:
    """Maintain event-time buckets, updating past minutes as late readings arrive.

    ``n_late`` counts the readings received two minutes or more after the bucket's start.
    """
    table = corrected_table(messages.sparkSession, path)
    is_late = F.col("received_at") >= add_seconds(
        period_start("ts", MINUTE), LATENESS_THRESHOLD
    )
    lateness_aggs = [
        F.count_if(is_late).alias("n_late"),
        F.max("received_at").alias("last_received_at"),
    ]
    merge_aggs = [
        *rollup_aggregates(),
        F.sum("n_late").alias("n_late"),
        F.max("last_received_at").alias("last_received_at"),
    ]

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        totals = table.merged_with(
            aggregate_readings(readings, *lateness_aggs), merge_aggs, before=batch_id
        )
        table.upsert(totals, batch_id, delete_where=~is_moving())

    timestamped = messages.select("payload", "ts", "received_at").where(
        "ts IS NOT NULL"
    )
    return start_foreach_batch(
        get_valid_readings(timestamped), process_batch, checkpoint, pace
    )


def drop_seen_keys(df: DataFrame, seen_keys: KeyedTable, batch_id: int) -> DataFrame:
    """Drop rows whose key an earlier batch wrote to ``seen_keys``. Expects one row per key.

    Duplicates share the original's timestamp, so only the matching time ranges of ``seen_keys`` are read.
    """
    df = checkpoint_dataframe(df)
    if not seen_keys.exists():
        return df
    previously_seen = seen_keys.log(
        collect_covering_spans(df, seen_keys.filed_by), before=batch_id
    )
    return checkpoint_dataframe(
        df.join(never_broadcast(previously_seen), seen_keys.keys, "left_anti")
    )


def start_deduplicated_buckets(
    messages: DataFrame, path: str, checkpoint: str, pace: BatchTrigger = LIVE
) -> StreamingQuery:
    """Maintain totals by arrival minute, deduplicated by ``message_id``.

    Spark's streaming ``dropDuplicates`` would keep every ID in state indefinitely and send all duplicates
    of a message to one task. This job deduplicates before the shuffle and persists seen IDs in a table.
    """
    spark = messages.sparkSession
    table = totals_table(spark, path)
    schema = "message_id BIGINT, received_at TIMESTAMP"
    seen_ids = KeyedTable(
        spark, f"{checkpoint}/counted", schema, ["message_id"], filed_by="received_at"
    )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        deduped = drop_seen_keys(readings.distinct(), seen_ids, batch_id)
        run_concurrently(
            spark,
            lambda: upsert_arrival_totals(table, deduped, batch_id),
            lambda: seen_ids.upsert(deduped, batch_id),
        )

    return start_foreach_batch(
        get_received_readings(messages, "message_id"),
        process_batch,
        f"{checkpoint}/query",
        pace,
    )
