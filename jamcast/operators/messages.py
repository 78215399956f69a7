"""Convert between raw topic messages and typed readings. All functions also support streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.functions.clock import MINUTE, period_end
from jamcast.functions.columns import block_filter_pushdown
from jamcast.functions.payloads import (
    STATUS_OK,
    parse_canonical_payload,
    encode_payload,
    is_canonical_payload,
    parse_payload,
)
from jamcast.operators.buckets import speed_aggregates


def decode_messages(messages: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add ``status``, ``monitor_id`` and ``speed``, as defined by :func:`~jamcast.functions.payloads.parse_payload`.

    Nearly all payloads are canonical and skip the full parser. With ``strict``, the first invalid
    payload fails the job instead of being flagged in ``status``.
    """
    parsed = F.col("parsed")
    df = messages.withColumn(
        "parsed", F.when(~is_canonical_payload("payload"), parse_payload("payload"))
    )
    if strict:
        error_message = F.format_string(
            "invalid message (%s): %s", parsed["status"], "payload"
        )
        df = df.withColumn(
            "parsed",
            F.when(
                parsed["status"] != STATUS_OK, F.raise_error(error_message)
            ).otherwise(parsed),
        )
    canonical_id, canonical_speed = parse_canonical_payload("payload")
    canonical_fields = {
        "status": STATUS_OK,
        "monitor_id": canonical_id,
        "speed": canonical_speed,
    }
    fields = (
        F.when(parsed.isNull(), value).otherwise(parsed[name]).alias(name)
        for name, value in canonical_fields.items()
    )
    return block_filter_pushdown(df, "parsed").select(*messages.columns, *fields)


def get_valid_readings(messages: DataFrame) -> DataFrame:
    """Return the readings decoded from valid messages."""
    return (
        decode_messages(messages)
        .where(F.col("status") == STATUS_OK)
        .drop("status", "payload", "message_key")
    )


def get_received_readings(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the valid readings that have an arrival time, keeping ``received_at`` and ``extra_cols``."""
    return get_valid_readings(
        messages.select("payload", "received_at", *extra_cols).where(
            "received_at IS NOT NULL"
        )
    )


def get_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages with their original columns and a ``reason``. Canonical payloads skip decoding."""
    decoded = decode_messages(messages.where(~is_canonical_payload("payload")))
    return decoded.where(F.col("status") != STATUS_OK).select(
        *messages.columns, F.col("status").alias("reason")
    )


def aggregate_messages(messages: DataFrame) -> DataFrame:
    """Aggregate all messages in one pass, as input for :func:`get_accepted_totals` and :func:`get_rejected_messages`.

    Each distinct rejected message forms its own group, so a large volume of rejects does not cause skew.
    """
    reason = F.when(F.col("status") != STATUS_OK, F.col("status")).when(
        F.isnull("received_at"), "no_time"
    )
    rejected = F.when(
        reason.isNotNull(), F.struct(*messages.columns, reason.alias("reason"))
    ).alias("rejected")
    bucket_ts = period_end("received_at", MINUTE).alias("bucket_ts")
    return (
        decode_messages(messages)
        .groupBy("monitor_id", bucket_ts, rejected)
        .agg(*speed_aggregates())
    )


def get_accepted_totals(aggregated: DataFrame) -> DataFrame:
    """Return the accepted totals per monitor and arrival minute. ``bucket_ts`` is the end of the minute."""
    return aggregated.where("rejected IS NULL").drop("rejected")


def get_rejected_messages(aggregated: DataFrame) -> DataFrame:
    """Return the original rejected messages with a ``reason``: their error status, or ``no_time`` for a null arrival time."""
    copies = F.explode(F.sequence(F.lit(1), "vehicle_count"))
    return (
        aggregated.where("rejected IS NOT NULL")
        .select("rejected", copies)
        .select("rejected.*")
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Encode readings as messages with a null key. ``monitor_id`` and ``speed`` must not be null.

    ``received_at`` is set to the event time, so a replay fills the original minute buckets. A reading
    with a null ``ts`` gets a null ``received_at`` and is rejected during ingestion.
    """
    return readings.select(
        F.col("reading_id").alias("message_id"),
        F.lit(None).cast("string").alias("message_key"),
        encode_payload("monitor_id", "speed").alias("payload"),
        "ts",
        F.col("ts").alias("received_at"),
    )
