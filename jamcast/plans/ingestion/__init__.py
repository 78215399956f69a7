"""Queries that convert between messages, readings and store entries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.functions.clock import timestamp_literal
from jamcast.jobs import archive
from jamcast.jobs.replay import replay_archive
from jamcast.plans.inputs import Inputs
from jamcast.sources.stores import BucketStore
from jamcast.sources.topics import FolderTopic


def decode_speed_messages(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Decode each message into a typed reading, or report why it is invalid."""
    inputs = Inputs(spark, data_dir)
    decoded = archive.decode_topic(
        inputs.read("speed_messages"), inputs.workspace, strict=strict
    )
    return decoded.select("message_id", "ts", "status", "monitor_id", "speed")


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive as keyless JSON messages for replay, and return the messages."""
    inputs = Inputs(spark, data_dir)
    topic = FolderTopic(f"{inputs.workspace}/topic")
    archive.publish_archive(
        inputs.read("speed_readings"), topic, f"{inputs.workspace}/set_aside"
    )
    return topic.read(spark).selectExpr(
        "message_id AS reading_id", "message_key", "payload", "ts"
    )


def replay_archive_through_ingest(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = datetime(2025, 3, 8, 12, 0, 30, tzinfo=UTC),
) -> DataFrame:
    """Publish and ingest the archive, readings from ``cut`` onwards first, and reconcile vehicle counts per monitor."""
    inputs = Inputs(spark, data_dir)
    is_later = (F.col("ts") >= timestamp_literal(cut)).eqNullSafe(True)
    batches = inputs.readings.where(is_later), inputs.readings.where(~is_later)
    return replay_archive(
        batches, FolderTopic(f"{inputs.workspace}/topic"), inputs.locations()
    )


def minute_speed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the archive into one-minute buckets with average speeds and speed classes."""
    inputs = Inputs(spark, data_dir)
    buckets = archive.aggregate_archive(
        inputs.readings, f"{inputs.workspace}/buckets", f"{inputs.workspace}/set_aside"
    )
    return buckets.select(
        "monitor_id",
        "bucket_ts",
        "bucket_date",
        "speed_sum",
        "vehicle_count",
        "avg_speed",
        "speed_class",
    )


def import_bucket_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the bucket store's write log as a typed bucket table, with last-write-wins deduplication."""
    inputs = Inputs(spark, data_dir)
    buckets = archive.import_store(
        inputs.writes, f"{inputs.workspace}/buckets", f"{inputs.workspace}/quarantine"
    )
    return buckets.select(
        "monitor_id", "bucket_ts", "speed_sum", "vehicle_count", "avg_speed", "write_id"
    )


def export_bucket_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as bucket store hashes, one per day and monitor."""
    inputs = Inputs(spark, data_dir)
    return archive.export_hashes(inputs.readings, inputs.workspace)


def bulk_load_bucket_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the archive's exported hashes into a new bucket store and return its entries."""
    inputs = Inputs(spark, data_dir)
    store = BucketStore(spark, f"{inputs.workspace}/buckets")
    archive.export_hashes(inputs.readings, f"{inputs.workspace}/hashes")
    archive.load_hashes(f"{inputs.workspace}/hashes", store)
    return store.read()


def backfill_bucket_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the bucket store from the topic and return each entry with its change type."""
    inputs = Inputs(spark, data_dir)
    store = BucketStore(spark, f"{inputs.workspace}/buckets")
    store.seed_from_log(inputs.writes)
    write_id = archive.backfill(
        inputs.read("speed_messages"), store, f"{inputs.workspace}/quarantine"
    )
    return store.changes_since(write_id)
