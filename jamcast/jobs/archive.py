"""Jobs that move readings and buckets between the topic, the archive, tables and the bucket store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.functions.clock import MINUTE, utc_date
from jamcast.functions.payloads import STATUS_OK
from jamcast.functions.speeds import speed_class
from jamcast.operators import buckets, messages
from jamcast.parallel import run_concurrently
from jamcast.sources import schemas
from jamcast.sources.files import read_output, replace_output
from jamcast.sources.folders import checkpoint_dataframe
from jamcast.sources.stores import BucketStore
from jamcast.sources.topics import Topic

_MIN_FILES_PER_DAY = 8


def decode_topic(
    raw_messages: DataFrame, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Decode messages in one pass into the ``table=readings`` and ``table=quarantine`` partitions of ``output_path``.

    Quarantined rows keep their payload and record the reason in ``status``. With ``strict``, any
    invalid message fails the job and leaves existing output intact. Returns the rows of both partitions.
    """
    is_valid = F.col("status") == STATUS_OK
    routed = messages.decode_messages(raw_messages, strict=strict).withColumns(
        {
            "table": F.when(is_valid, "readings").otherwise("quarantine"),
            "payload": F.when(~is_valid, F.col("payload")),
        }
    )
    return replace_output(routed, output_path, partition_by=["table"])


def publish_archive(
    readings: DataFrame, topic: Topic, quarantine_path: str
) -> DataFrame:
    """Publish a message for each reading with a monitor ID and a speed. Quarantine and return the rest."""
    complete, incomplete = buckets.split_incomplete(readings, "monitor_id", "speed")
    _, quarantined = run_concurrently(
        readings.sparkSession,
        lambda: topic.publish(messages.encode_readings(complete)),
        lambda: replace_output(incomplete, quarantine_path),
    )
    return quarantined


def _write_bucket_table(df: DataFrame, output_path: str) -> DataFrame:
    """Write buckets partitioned by date, with a few files per day rather than one per task. AQE splits large days."""
    bucket_date = F.when(buckets.is_moving(), utc_date("bucket_ts"))
    enriched = df.withColumns(
        {"bucket_date": bucket_date, "speed_class": speed_class("avg_speed")}
    )
    salted = enriched.withColumn(
        "file", F.pmod(F.hash("monitor_id"), _MIN_FILES_PER_DAY)
    )
    rebalanced = salted.hint("rebalance", "bucket_date", "file").drop("file")
    return replace_output(rebalanced, output_path, partition_by=["bucket_date"])


def read_bucket_table(
    spark: SparkSession,
    path: str,
    start_date: date,
    end_date: date,
    monitors: DataFrame | None = None,
) -> DataFrame:
    """Read an inclusive date range from a bucket table, optionally filtered to the IDs in ``monitors``."""
    df = read_output(spark, path, schemas.BUCKETS).where(
        F.col("bucket_date").between(start_date, end_date)
    )
    return df if monitors is None else df.join(monitors, "monitor_id", "left_semi")


def aggregate_archive(
    readings: DataFrame, output_path: str, quarantine_path: str, width: int = MINUTE
) -> DataFrame:
    """Aggregate archived readings into a bucket table, quarantining incomplete ones. Returns the table."""
    _, incomplete = buckets.split_incomplete(readings, "monitor_id", "speed", "ts")
    table, _ = run_concurrently(
        readings.sparkSession,
        lambda: _write_bucket_table(
            buckets.build_speed_buckets(readings, width=width), output_path
        ),
        lambda: replace_output(incomplete, quarantine_path),
    )
    return table


def import_store(
    writes: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Convert the bucket store's write log to a bucket table, quarantining malformed entries. Returns the table.

    The log is parsed and written only once. Malformed entries go to the null ``bucket_date`` partition,
    which date-range reads prune, and are copied from there to the quarantine.
    """
    written = _write_bucket_table(buckets.get_latest_entries(writes), output_path)
    replace_output(
        buckets.get_malformed_entries(written.where("bucket_date IS NULL")),
        quarantine_path,
    )
    return written.where("bucket_date IS NOT NULL").drop("malformed")


def export_hashes(readings: DataFrame, output_path: str) -> DataFrame:
    """Export archived readings as complete bucket store hashes, in JSON Lines format for bulk loading."""
    hashes = buckets.pack_hashes(buckets.build_speed_buckets(readings, stamp="end"))
    return replace_output(hashes, output_path, file_format="json")


def load_hashes(export_path: str, store: BucketStore) -> int:
    """Upsert the output of :func:`export_hashes` into a bucket store and return the write ID."""
    hashes = read_output(store.spark, export_path, schemas.HASHES, file_format="json")
    return store.upsert(buckets.unpack_hashes(hashes), clustered=True)


def backfill(raw_messages: DataFrame, store: BucketStore, quarantine_path: str) -> int:
    """Replay messages into the bucket store and return the write ID.

    Each minute's total overwrites the stored one, so ``raw_messages`` must contain all messages for the
    minutes it covers. If a minute produces no bucket, its stored entry is left unchanged.
    """
    aggregated = checkpoint_dataframe(messages.aggregate_messages(raw_messages))
    write_id, _ = run_concurrently(
        raw_messages.sparkSession,
        lambda: store.put(
            messages.get_accepted_totals(aggregated).where(buckets.is_moving())
        ),
        lambda: replace_output(
            messages.get_rejected_messages(aggregated), quarantine_path
        ),
    )
    return write_id
