"""Sessionize monitor readings into periods of continuous reporting.

Spark's built-in session windows emit a session only after it has closed, which omits the monitors
that are currently reporting. This job merges each batch into a table that also includes open sessions.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jamcast.functions.clock import MINUTE, period_index
from jamcast.functions.spans import Span, collect_covering_spans
from jamcast.operators.latest import diff_by_key
from jamcast.operators.messages import get_received_readings
from jamcast.operators.series import merge_runs
from jamcast.sources.folders import checkpoint_dataframe
from jamcast.sources.keyed import KeyedTable
from jamcast.streaming.runner import LIVE, BatchTrigger, start_foreach_batch


def sessions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the :func:`start_sessions` table, partitioned by end time so a batch can find the sessions it may extend."""
    schema = (
        "monitor_id STRING, first_at TIMESTAMP, last_at TIMESTAMP, n_messages BIGINT"
    )
    return KeyedTable(
        spark, path, schema, ["monitor_id", "last_at"], filed_by="last_at"
    )


def start_sessions(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    pace: BatchTrigger = LIVE,
    max_pause: int = 2 * MINUTE,
) -> StreamingQuery:
    """Maintain each monitor's sessions; a gap of more than ``max_pause`` seconds starts a new one."""
    table = sessions_table(messages.sparkSession, path)
    aggregations = [F.sum("n_messages").alias("n_messages")]

    def merge_sessions(readings: DataFrame, batch_id: int) -> None:
        # A period of `max_pause` seconds cannot contain a session gap, so pre-aggregate by period before sorting.
        partial_sessions = checkpoint_dataframe(
            readings.groupBy("monitor_id", period_index("received_at", max_pause))
            .agg(
                F.min("received_at").alias("first_at"),
                F.max("received_at").alias("last_at"),
                F.count("*").alias("n_messages"),
            )
            .select(*table.columns)
        )
        batch_spans = collect_covering_spans(partial_sessions, "first_at")
        lookup_spans = (
            [Span(batch_spans[0].first - math.ceil(max_pause / MINUTE))]
            if batch_spans
            else []
        )
        existing_sessions = table.read(
            lookup_spans, before=batch_id, among=partial_sessions.select("monitor_id")
        )
        merged_sessions = merge_runs(
            partial_sessions.unionByName(existing_sessions),
            ["monitor_id"],
            max_pause,
            aggregations,
        )
        table.apply(
            diff_by_key(existing_sessions, merged_sessions, table.keys), batch_id
        )

    return start_foreach_batch(
        get_received_readings(messages), merge_sessions, checkpoint, pace
    )
