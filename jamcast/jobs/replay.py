"""Replay the archive through the topic into the bucket store and reconcile the row counts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.functions.payloads import normalize_monitor_id
from jamcast.jobs.archive import publish_archive
from jamcast.operators.buckets import get_current_buckets
from jamcast.operators.messages import decode_messages
from jamcast.sources.stores import Locations, Stores
from jamcast.sources.topics import Topic
from jamcast.streaming.ingest import (
    ingested_totals_table,
    read_quarantine,
    start_ingest,
)
from jamcast.streaming.runner import DRAIN, await_queries

_COUNT_COLUMNS = (
    "n_rows",
    "n_set_aside",
    "n_dropped",
    "n_stored",
    "n_buckets",
    "speed_sum",
)


def replay_archive(
    batches: Sequence[DataFrame], topic: Topic, locations: Locations
) -> DataFrame:
    """Publish batches of readings in order, draining the topic into initially empty stores after each batch.

    Returns one row per normalised ``monitor_id``. Each of its ``n_rows`` readings was quarantined as
    incomplete, dropped because its minute's speeds sum to zero or less, or stored. These three counts are
    read back from the outputs, so comparing their sum with ``n_rows`` verifies that no rows were lost.
    """
    spark, count_dfs = batches[0].sparkSession, []
    for batch_idx, readings in enumerate(batches):
        quarantined = publish_archive(
            readings, topic, f"{locations.quarantine}/archive/part={batch_idx}"
        )
        await_queries(start_ingest(topic.stream(spark), locations, DRAIN))
        for df, count_col in ((readings, "n_rows"), (quarantined, "n_set_aside")):
            count_dfs.append(
                df.select(
                    normalize_monitor_id("monitor_id").alias("monitor_id"),
                    F.lit(1).alias(count_col),
                )
            )

    stored = get_current_buckets(Stores(spark, locations).buckets.writes())
    count_dfs += [
        decode_messages(read_quarantine(spark, locations)).selectExpr(
            "monitor_id", "1 AS n_set_aside"
        ),
        ingested_totals_table(spark, locations)
        .removed()
        .selectExpr("monitor_id", "vehicle_count AS n_dropped"),
        stored.selectExpr(
            "monitor_id",
            "vehicle_count AS n_stored",
            "1 AS n_buckets",
            "speed_sum",
            "bucket_ts",
        ),
    ]
    all_counts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    return all_counts.groupBy("monitor_id").agg(
        *(
            F.coalesce(F.sum(count_col), F.lit(0)).alias(count_col)
            for count_col in _COUNT_COLUMNS
        ),
        F.min("bucket_ts").alias("first_stamp"),
        F.max("bucket_ts").alias("last_stamp"),
    )
