"""Data quality audits for the topic, the archive, the stores and the relation lists."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.functions import entries
from jamcast.functions.clock import (
    DAY,
    MINUTE,
    timestamp_literal,
    period_index,
    period_start,
    periods_between,
    add_seconds,
)
from jamcast.functions.speeds import average_speed, is_congested
from jamcast.operators.buckets import (
    BUCKET_KEY,
    filter_complete_readings,
    is_moving,
    aggregate_readings,
)
from jamcast.operators.latest import group_by_hashed
from jamcast.operators.models import is_compatible_with_target
from jamcast.operators.relations import (
    OWN,
    get_distinct_related_monitors,
    explode_relations_with_self,
)
from jamcast.operators.series import with_previous_non_null
from jamcast.operators.skew import find_hot_keys_from_counts, salted_join
from jamcast.sources.folders import checkpoint_dataframe

_OFFSETS_PER_SLICE = 32_768


def relation_audit(relations: DataFrame, buckets: DataFrame) -> DataFrame:
    """Audit each target's list of related monitors.

    Counts duplicate and non-reporting entries, the other targets that list this target, and the
    target's own buckets.
    """
    bucket_counts = buckets.groupBy("monitor_id").agg(F.count("*").alias("n_buckets"))
    coverage = (
        salted_join(
            explode_relations_with_self(relations),
            bucket_counts,
            ["monitor_id"],
            "left",
            spread_by="target_id",
        )
        .groupBy("target_id")
        .agg(
            F.expr(f"int(count_if(pos != {OWN} AND n_buckets IS NULL)) AS n_silent"),
            F.expr(f"max(n_buckets) FILTER (WHERE pos = {OWN}) AS n_own_buckets"),
        )
    )
    reference_counts = (
        get_distinct_related_monitors(relations)
        .where("monitor_id != target_id")
        .groupBy(F.col("monitor_id").alias("target_id"))
        .agg(F.count("*").alias("n_listed_by"))
    )
    return (
        relations.join(coverage, "target_id")
        .join(reference_counts, "target_id", "left")
        .selectExpr(
            "target_id",
            "size(related_ids) AS list_length",
            "array_contains(related_ids, target_id) IS TRUE AS lists_itself",
            "size(array_compact(related_ids)) - size(array_distinct(array_compact(related_ids))) AS n_repeated",
            "n_silent",
            "coalesce(n_listed_by, 0) AS n_listed_by",
            "coalesce(n_own_buckets, 0) AS n_own_buckets",
        )
    )


def registry_audit(
    registry: DataFrame, saved_models: DataFrame, relations: DataFrame
) -> DataFrame:
    """Return the ``status`` of every registered or saved model.

    A registered model is ``dangling`` (never saved), ``retired`` (no longer a target), ``unfit``
    (incompatible with its target) or ``current``. A saved but unregistered model is ``superseded``
    if the registered version is at least as new. Otherwise it is ``unpublished``, which indicates
    an interrupted publish.
    """
    registered = registry.join(saved_models.drop("target_id"), "model_path", "left")
    registered_status = (
        F.when(F.isnull("trained_at"), "dangling")
        .when(F.isnull("related_ids"), "retired")
        .when(is_compatible_with_target(), "current")
        .otherwise("unfit")
    )
    active_models = registered.selectExpr(
        "target_id", "model_path AS registered_path", "trained_at AS registered_at"
    )
    unregistered_status = F.when(
        F.col("registered_at") >= F.col("trained_at"), "superseded"
    ).otherwise("unpublished")
    unregistered = saved_models.join(active_models, "target_id", "left").where(
        "model_path IS DISTINCT FROM registered_path"
    )
    columns = ["target_id", "model_path", "trained_at"]
    return (
        registered.join(relations, "target_id", "left")
        .select(*columns, registered_status.alias("status"))
        .unionByName(unregistered.select(*columns, unregistered_status.alias("status")))
    )


def find_overwritten_entries(writes: DataFrame) -> DataFrame:
    """Find bucket store entries written more than once and report what the last write overwrote.

    Overwrites are rare, so they are detected by counting key hashes, and only the matching writes
    are parsed and compared.
    """
    hashed = writes.withColumn("entry", F.xxhash64(*entries.ENTRY_KEY))
    duplicates = checkpoint_dataframe(
        hashed.groupBy("entry").count().where("count > 1")
    )
    rewrites = salted_join(
        hashed,
        duplicates.select("entry"),
        ["entry"],
        spread_by="write_id",
        hot=find_hot_keys_from_counts(duplicates),
    )

    speed_sum, vehicle_count = entries.entry_totals()
    valid_vehicle_count = F.when(entries.entry_minute().isNotNull(), vehicle_count)
    value_stats = rewrites.groupBy(*entries.ENTRY_KEY, "hash_value").agg(
        F.count("*").alias("n_writes"),
        F.min("write_id").alias("first_id"),
        F.max("write_id").alias("last_id"),
        F.coalesce(valid_vehicle_count, F.lit(0)).alias("vehicles"),
        is_congested(average_speed(speed_sum, valid_vehicle_count)).alias("congested"),
    )
    entry_stats = group_by_hashed(value_stats, entries.ENTRY_KEY).agg(
        F.expr("sum(n_writes) AS n_writes"),
        F.expr("count(*) AS n_values"),
        F.expr("min_by(hash_value, first_id) AS initial_value"),
        F.expr("max_by(hash_value, last_id) AS final_value"),
        F.expr(
            "sum(vehicles * n_writes) - max_by(vehicles, last_id) AS overwritten_vehicles"
        ),
        F.expr(
            "min_by(congested, first_id) != max_by(congested, last_id) AS verdict_changed"
        ),
    )
    return entry_stats.where("n_writes > 1").drop("key_hash")


def find_store_mismatches(received: DataFrame, stored: DataFrame) -> DataFrame:
    """Reconcile the buckets ``received`` from the topic with the ``stored`` buckets and return the mismatches.

    ``finding`` is ``not_stored``, ``not_received`` or ``differs``.
    """

    def select_totals(buckets: DataFrame, prefix: str) -> DataFrame:
        return buckets.selectExpr(
            *BUCKET_KEY,
            f"speed_sum AS {prefix}_sum",
            f"vehicle_count AS {prefix}_count",
        )

    finding = (
        F.when(F.isnull("stored_sum"), "not_stored")
        .when(F.isnull("received_sum"), "not_received")
        .when(
            F.expr("received_sum != stored_sum OR received_count != stored_count"),
            "differs",
        )
    )
    joined = select_totals(received, "received").join(
        select_totals(stored, "stored"), list(BUCKET_KEY), "full"
    )
    return joined.withColumn("finding", finding).where("finding IS NOT NULL")


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges in each topic partition, with the arrival times before and after each gap."""
    arrivals = messages.groupBy("topic_partition", "topic_offset").agg(
        F.min("received_at").alias("received_at")
    )
    return with_previous_non_null(
        arrivals,
        ["topic_partition"],
        F.col("topic_offset"),
        F.struct("topic_offset", "received_at"),
        keep=F.expr("previous.topic_offset + 1 < topic_offset"),
        slice_length=_OFFSETS_PER_SLICE,
    ).selectExpr(
        "topic_partition",
        "previous.topic_offset + 1 AS first_missing",
        "topic_offset - 1 AS last_missing",
        "topic_offset - previous.topic_offset - 1 AS n_missing",
        "previous.received_at AS before_at",
        "received_at AS after_at",
    )


def compute_delivery_delays(
    messages: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Compute delivery latency per arrival minute: exact counts and approximate percentiles in milliseconds."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("ts")
    delays = messages.where("ts IS NOT NULL").select(
        period_start("received_at", MINUTE).alias("minute_ts"),
        F.unix_millis(F.timestamp_micros(delay_micros)).alias("delay"),
    )
    percentiles = F.percentile_approx("delay", [0.5, 0.95, 0.99], round(1 / rank_error))
    return delays.groupBy("minute_ts").agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("delay") > MINUTE * 1000).alias("n_over_minute"),
        F.count_if(F.col("delay") < 0).alias("n_ahead"),
        *(
            percentiles[i].alias(name)
            for i, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])
        ),
    )


def standstill_minutes(readings: DataFrame) -> DataFrame:
    """Find minutes that have readings but no bucket, with the cause and the last minute with moving traffic."""
    totals = aggregate_readings(
        filter_complete_readings(readings),
        F.bool_and(F.col("speed") == 0).alias("all_zero"),
    )
    return with_previous_non_null(
        totals,
        ["monitor_id"],
        period_index("bucket_ts", MINUTE),
        F.when(is_moving(), F.struct("bucket_ts", average_speed().alias("speed"))),
        keep=~is_moving(),
        slice_length=DAY // MINUTE,
    ).selectExpr(
        "* EXCEPT (all_zero, previous)",
        "if(all_zero, 'standstill', 'negative_speeds') AS cause",
        "previous.bucket_ts AS last_moving_ts",
        "previous.speed AS last_moving_speed",
    )


def monitor_outages(
    buckets: DataFrame, relations: DataFrame, latest: datetime, min_minutes: int = 5
) -> DataFrame:
    """Find gaps of at least ``min_minutes`` without a bucket, between a monitor's first bucket and ``latest``."""
    resumed_at = F.coalesce(
        "previous", timestamp_literal(latest + timedelta(minutes=1))
    )
    n_minutes = periods_between("bucket_ts", resumed_at) - 1
    # Negate the time index so that `previous` refers to the monitor's next bucket.
    last_before_outage = with_previous_non_null(
        buckets.select("monitor_id", "bucket_ts"),
        ["monitor_id"],
        -period_index("bucket_ts", MINUTE),
        F.col("bucket_ts"),
        keep=n_minutes >= min_minutes,
        slice_length=DAY // MINUTE,
    )
    target_counts = (
        get_distinct_related_monitors(relations)
        .groupBy("monitor_id")
        .agg(F.count("*").alias("n_targets"))
    )
    return last_before_outage.join(target_counts, "monitor_id", "left").select(
        "monitor_id",
        add_seconds("bucket_ts", MINUTE).alias("start_ts"),
        add_seconds(resumed_at, -MINUTE).alias("end_ts"),
        n_minutes.alias("n_minutes"),
        F.isnull("previous").alias("ongoing"),
        F.coalesce("n_targets", F.lit(0)).alias("n_targets"),
    )


def compute_monitor_quality(readings: DataFrame) -> DataFrame:
    """Count duplicate rows and incomplete, zero and negative readings per monitor ID, including the null ID."""
    deduplicated = readings.groupBy(
        "reading_id", "monitor_id", "speed", F.isnull("ts").alias("untimed")
    ).agg(F.count("*").alias("copies"))
    speed = F.col("speed")
    return deduplicated.groupBy("monitor_id").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
        F.count_if(speed.isNull()).alias("n_no_speed"),
        F.count_if("untimed").alias("n_no_time"),
        F.count_if(speed == 0).alias("n_zero"),
        F.count_if(speed < 0).alias("n_negative"),
        F.min(speed).alias("min_speed"),
        F.max(speed).alias("max_speed"),
    )
