"""Queries that audit the topic, the archive, the stores and the monitor relations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.functions.clock import (
    MAX_TIMESTAMP,
    EPOCH,
    MINUTE,
    collect_timestamp_aggregates,
    timestamp_literal,
    period_end,
    add_seconds,
)
from jamcast.functions.spans import Span
from jamcast.operators import audits
from jamcast.operators.buckets import (
    totals_to_buckets,
    get_earliest_minute,
    aggregate_readings,
)
from jamcast.operators.messages import get_valid_readings
from jamcast.plans.inputs import Inputs


def relation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the relations for missing targets, duplicate entries and monitors that never report."""
    inputs = Inputs(spark, data_dir)
    return audits.relation_audit(inputs.relations, inputs.buckets)


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the model registry with the saved models."""
    inputs = Inputs(spark, data_dir)
    return audits.registry_audit(
        inputs.read("model_registry"), inputs.read("saved_models"), inputs.relations
    )


def bucket_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overwritten store entries and report what the last write changed."""
    return audits.find_overwritten_entries(
        Inputs(spark, data_dir).read("bucket_writes")
    )


def reconcile_bucket_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the store and the topic in their shared time range, to decide on a backfill."""
    inputs = Inputs(spark, data_dir)
    messages = inputs.read("speed_messages")
    bucket_ts = period_end("received_at", MINUTE)
    min_bucket_ts, max_bucket_ts = collect_timestamp_aggregates(
        messages, F.min(bucket_ts), F.max(bucket_ts)
    )
    start = max(
        ts or MAX_TIMESTAMP
        for ts in (min_bucket_ts, get_earliest_minute(inputs.writes))
    )
    end = min(max_bucket_ts or EPOCH, inputs.now)
    received_at = F.col("received_at")
    messages_in_range = messages.where(
        (received_at >= add_seconds(timestamp_literal(start), -MINUTE))
        & (received_at < timestamp_literal(end))
    )
    topic_buckets = totals_to_buckets(
        aggregate_readings(
            get_valid_readings(messages_in_range), time="received_at", stamp="end"
        )
    )
    return audits.find_store_mismatches(
        topic_buckets, inputs.buckets_within(Span.between(start, end))
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic offset ranges that were never received and need a replay."""
    return audits.find_offset_gaps(Inputs(spark, data_dir).read("speed_messages"))


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message delivery delays, to choose how long ingestion should wait for late data."""
    return audits.compute_delivery_delays(
        Inputs(spark, data_dir).read("speed_messages")
    )


def standstill_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes that produce no bucket even though vehicles were detected."""
    return audits.standstill_minutes(Inputs(spark, data_dir).readings)


def monitor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a monitor produced no buckets, and count the targets that depend on it."""
    inputs = Inputs(spark, data_dir)
    return audits.monitor_outages(inputs.buckets, inputs.relations, inputs.now)


def monitor_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, incomplete, zero and negative readings per monitor."""
    return audits.compute_monitor_quality(Inputs(spark, data_dir).readings)
