"""Tables maintained incrementally from the write logs of the bucket and prediction stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jamcast.functions.clock import (
    EPOCH,
    collect_timestamp_aggregates,
    timestamp_literal,
    periods_between,
)
from jamcast.functions.spans import MINUTES_PER_HOUR, Span, collect_covering_spans
from jamcast.functions.speeds import (
    average_speed,
    speed_class,
    speed_to_congestion_status,
)
from jamcast.functions.zones import UTC_ZONE, known_zone
from jamcast.operators.buckets import BUCKET_KEY, is_moving, parse_writes
from jamcast.operators.forecasts import parse_prediction_writes
from jamcast.operators.latest import diff_by_key, get_latest_per_key
from jamcast.sources.folders import checkpoint_dataframe
from jamcast.sources.keyed import CompactingTable, KeyedTable
from jamcast.streaming.ingest import TOTALS_SCHEMA, totals_table
from jamcast.streaming.runner import LIVE, BatchTrigger, start_foreach_batch


def status_table(spark: SparkSession, path: str) -> CompactingTable:
    """Return the output table of :func:`start_status_board`."""
    return CompactingTable(spark, path, TOTALS_SCHEMA, ["monitor_id"])


def _get_latest_buckets(entries: DataFrame) -> DataFrame:
    """Return each monitor's latest valid bucket from the current entries."""
    return get_latest_per_key(entries.where(is_moving()), ["monitor_id"], "bucket_ts")


def _find_fallback_buckets(invalidated: DataFrame, history: KeyedTable) -> DataFrame:
    """Return the latest remaining bucket for each monitor in ``invalidated``.

    There is almost always one in the preceding hour; the full history is scanned only if there is not.
    """
    lookback_spans = [
        Span(span.first - MINUTES_PER_HOUR)
        for span in collect_covering_spans(invalidated, "bucket_ts")[:1]
    ]
    fallbacks = _get_latest_buckets(
        history.read(lookback_spans).join(invalidated, "monitor_id", "left_semi")
    )
    if (
        not lookback_spans
        or invalidated.join(fallbacks, "monitor_id", "left_anti").isEmpty()
    ):
        return fallbacks
    return _get_latest_buckets(
        history.read().join(invalidated, "monitor_id", "left_semi")
    )


def _upsert_board(
    board: DataFrame, updates: DataFrame, history: KeyedTable
) -> DataFrame:
    """Return the board after applying ``updates``, which must already be in ``history``.

    An update older than its monitor's bucket on the board has no effect, so its minute is not read.
    """
    board_timestamps = board.select("monitor_id", F.col("bucket_ts").alias("shown_ts"))
    relevant = updates.join(board_timestamps, "monitor_id", "left").where(
        "shown_ts IS NULL OR bucket_ts >= shown_ts"
    )
    current_entries = checkpoint_dataframe(
        history.read(
            collect_covering_spans(relevant, "bucket_ts"),
            among=relevant.select(*BUCKET_KEY),
        )
    )
    unchanged = board.join(current_entries, list(BUCKET_KEY), "left_anti")
    invalidated = board.join(
        current_entries.where("speed_sum IS NULL"), list(BUCKET_KEY), "left_semi"
    )
    return _get_latest_buckets(
        current_entries.unionByName(unchanged).unionByName(
            _find_fallback_buckets(invalidated, history)
        )
    )


def start_status_board(
    writes: DataFrame,
    path: str,
    checkpoint: str,
    pace: BatchTrigger = LIVE,
    *,
    zone: str = UTC_ZONE,
) -> StreamingQuery:
    """Maintain each monitor's latest current bucket from the bucket store's write log.

    Each batch processes only the monitors it contains and upserts the rows that changed.
    """
    spark = writes.sparkSession
    board = status_table(spark, path)
    history = totals_table(spark, f"{checkpoint}/history")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updates = checkpoint_dataframe(
            get_latest_per_key(batch, BUCKET_KEY, "write_id")
        )
        history.append(updates)
        existing = board.read(before=batch_id, among=updates.select("monitor_id"))
        latest = (
            _upsert_board(existing, updates, history)
            if batch_id
            else _get_latest_buckets(updates.drop("write_id"))
        )
        board.apply(diff_by_key(existing, latest, board.keys), batch_id)

    return start_foreach_batch(
        parse_writes(writes, zone=known_zone(zone)),
        process_batch,
        f"{checkpoint}/query",
        pace,
    )


def read_status_board(spark: SparkSession, path: str) -> DataFrame:
    """Read the board, adding each monitor's verdict and its lag in minutes behind the latest bucket."""
    board = status_table(spark, path).read()
    latest_ts = collect_timestamp_aggregates(board, F.max("bucket_ts"))[0] or EPOCH
    return board.select(
        *BUCKET_KEY,
        "vehicle_count",
        average_speed().alias("avg_speed"),
        speed_to_congestion_status(average_speed()).alias("verdict"),
        periods_between("bucket_ts", timestamp_literal(latest_ts)).alias(
            "minutes_stale"
        ),
    )


def outcomes_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`start_outcomes`. Rows record their latest prediction and bucket write IDs."""
    schema = (
        "target_id STRING, anchor_ts TIMESTAMP, predicted_class INT, actual_speed DOUBLE, actual_class INT, "
        "status STRING, prediction_id BIGINT, bucket_id BIGINT"
    )
    return KeyedTable(
        spark, path, schema, ["target_id", "anchor_ts"], filed_by="anchor_ts"
    )


def start_outcomes(
    prediction_writes: DataFrame,
    bucket_writes: DataFrame,
    path: str,
    checkpoint: str,
    pace: BatchTrigger = LIVE,
    *,
    zone: str = UTC_ZONE,
) -> StreamingQuery:
    """Match each current forecast to the actual speed and mark it ``right``, ``wrong`` or ``pending``.

    A stream-stream join could neither wait indefinitely nor retract a match. Instead, both logs are
    merged into one row per monitor and minute, which is soft-deleted while it has no forecast.
    """
    table = outcomes_table(prediction_writes.sparkSession, path)
    forecasts = parse_prediction_writes(prediction_writes, known_zone(zone))
    forecasts = forecasts.withColumnRenamed("write_id", "prediction_id")
    speeds = parse_writes(bucket_writes, zone=zone).select(
        F.col("monitor_id").alias("target_id"),
        F.col("bucket_ts").alias("anchor_ts"),
        average_speed().alias("actual_speed"),
        F.col("write_id").alias("bucket_id"),
    )
    latest_value_aggs = [
        F.max_by("predicted_class", "prediction_id").alias("predicted_class"),
        F.max("prediction_id").alias("prediction_id"),
        F.max_by("actual_speed", "bucket_id").alias("actual_speed"),
        F.max("bucket_id").alias("bucket_id"),
    ]
    actual_class = speed_class("actual_speed")
    status = F.when(actual_class.isNull(), "pending").when(
        actual_class == F.col("predicted_class"), "right"
    )

    def process_batch(writes: DataFrame, batch_id: int) -> None:
        updates = writes.groupBy(*table.keys).agg(*latest_value_aggs)
        merged = table.merged_with(updates, latest_value_aggs, before=batch_id)
        outcomes = merged.withColumns(
            {"actual_class": actual_class, "status": status.otherwise("wrong")}
        )
        table.upsert(outcomes, batch_id, delete_where=F.isnull("predicted_class"))

    return start_foreach_batch(
        forecasts.unionByName(speeds, allowMissingColumns=True),
        process_batch,
        checkpoint,
        pace,
    )
