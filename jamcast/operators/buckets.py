"""Buckets: the speed sum and vehicle count of one monitor in one period, usually a minute.

A bucket table has one row per ``monitor_id`` and ``bucket_ts``, with ``speed_sum``,
``vehicle_count`` and ``avg_speed``. Sums and counts are stored because, unlike averages, they are
additive. Each monitor has at most one bucket per period regardless of traffic volume, so bucketing
removes the data skew in the readings for all downstream steps.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamcast.functions import clock, entries
from jamcast.functions.columns import block_filter_pushdown
from jamcast.functions.spans import Span, matches_any_span
from jamcast.functions.speeds import average_speed
from jamcast.functions.zones import UTC_ZONE, to_local_span
from jamcast.operators.latest import get_latest_per_key
from jamcast.parallel import repartition_by_input_size

BUCKET_KEY = ("monitor_id", "bucket_ts")
PeriodLabel = Literal["start", "end"]

_PERIOD_LABELS = {"start": clock.period_start, "end": clock.period_end}


def split_incomplete(
    readings: DataFrame, *required_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split readings into complete rows and rows with a null in any of ``required_cols``.

    Incomplete rows get a ``reason`` such as ``no_speed``.
    """
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in required_cols)
    reason = F.coalesce(
        *(F.when(F.isnull(name), f"no_{name}") for name in required_cols)
    )
    return readings.where(is_complete), readings.where(
        f"NOT ({is_complete})"
    ).withColumn("reason", reason)


def filter_complete_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null monitor ID, speed and timestamp."""
    return readings.where(
        "monitor_id IS NOT NULL AND speed IS NOT NULL AND ts IS NOT NULL"
    )


def speed_aggregates() -> list[Column]:
    """Return expressions that aggregate readings into ``speed_sum`` and ``vehicle_count``."""
    return [F.sum("speed").alias("speed_sum"), F.count("*").alias("vehicle_count")]


def rollup_aggregates() -> list[Column]:
    """Return expressions that roll up ``speed_sum`` and ``vehicle_count`` from pre-aggregated rows."""
    return [
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("vehicle_count").alias("vehicle_count"),
    ]


def aggregate_readings(
    readings: DataFrame,
    *extra_aggs: Column,
    time: str = "ts",
    width: int = clock.MINUTE,
    stamp: PeriodLabel = "start",
) -> DataFrame:
    """Compute the speed sum, vehicle count and any ``extra_aggs`` per monitor and period.

    ``stamp`` selects the period boundary used as ``bucket_ts``. The bucket store uses ``end``.
    """
    bucket_ts = _PERIOD_LABELS[stamp](time, width).alias("bucket_ts")
    return readings.groupBy("monitor_id", bucket_ts).agg(
        *speed_aggregates(), *extra_aggs
    )


def is_moving() -> Column:
    """Return whether ``speed_sum`` is positive.

    Only positive sums produce a bucket, so a standstill is indistinguishable from missing data.
    """
    return F.col("speed_sum") > 0


def totals_to_buckets(totals: DataFrame) -> DataFrame:
    """Keep totals with a positive speed sum and add ``avg_speed``."""
    return totals.where(is_moving()).withColumn("avg_speed", average_speed())


def build_speed_buckets(
    readings: DataFrame, *, width: int = clock.MINUTE, stamp: PeriodLabel = "start"
) -> DataFrame:
    """Aggregate archived readings into buckets, including duplicate rows and zero or negative speeds."""
    return totals_to_buckets(
        aggregate_readings(filter_complete_readings(readings), width=width, stamp=stamp)
    )


def parse_writes(
    writes: DataFrame, *passthrough_cols: str, zone: str = UTC_ZONE
) -> DataFrame:
    """Parse bucket store writes into typed columns, retaining ``passthrough_cols``.

    A write with a malformed value is kept with null totals, because it still overwrites the previous
    value. A write with a malformed key or field cannot overwrite a bucket and is dropped.
    """
    speed_sum, vehicle_count = entries.entry_totals(
        entries.COMPUTED_COLUMN in writes.columns
    )
    parsed = writes.select(
        entries.parse_entry_monitor_id().alias("monitor_id"),
        entries.entry_minute(zone).alias("bucket_ts"),
        speed_sum.alias("speed_sum"),
        vehicle_count.alias("vehicle_count"),
        "write_id",
        *passthrough_cols,
    )
    return block_filter_pushdown(parsed, "bucket_ts").where("bucket_ts IS NOT NULL")


def get_current_buckets(writes: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    """Return the current buckets: the latest write per key and field, if it is well-formed."""
    # Overwrites are rare, so map-side aggregation would hold a whole file split in memory for little gain.
    parsed = repartition_by_input_size(parse_writes(writes, zone=zone), *BUCKET_KEY)
    return totals_to_buckets(get_latest_per_key(parsed, BUCKET_KEY, "write_id"))


def filter_writes_by_spans(writes: DataFrame, spans: Sequence[Span]) -> DataFrame:
    """Filter writes to the given minute spans, comparing raw strings to allow Parquet predicate pushdown."""

    def build_span_predicate(span: Span) -> str:
        (first_day, first_time), (last_day, last_time) = (
            (text[:8], text[8:]) for text in span.digits()
        )
        # All keys for a day sort between its date prefix and that prefix followed by '~'.
        lower_bound = f"hash_key > '{first_day}~' OR hash_key > '{first_day}' AND hash_field >= '{first_time}'"
        upper_bound = f"hash_key < '{last_day}' OR hash_key < '{last_day}~' AND hash_field <= '{last_time}'"
        return f"({lower_bound}) AND ({upper_bound})"

    return writes.where(matches_any_span(spans, build_span_predicate))


def _find_boundary_minute(
    writes: DataFrame, zone: str, agg_func: Callable, limit: datetime
) -> datetime | None:
    """Find the earliest or latest minute that has a current bucket.

    ``agg_func`` is ``F.min`` or ``F.max``, and ``limit`` is the timestamp bound in that direction.

    The last write for a minute is never overwritten, so the minute has a bucket if that write is
    well-formed. Checking one row per minute is therefore almost always enough. Otherwise, current
    buckets are computed only for the span between the confirmed boundary and ``limit``.
    """
    day_prefix = F.substring("hash_key", 1, entries.DAY_PREFIX_LENGTH).alias("hash_key")
    is_last_write_valid = F.max_by(
        entries.is_valid_bucket_value(entries.COMPUTED_COLUMN in writes.columns),
        "write_id",
    )
    minutes = writes.groupBy(day_prefix, "hash_field").agg(
        is_last_write_valid.alias("sure")
    )
    minute = entries.entry_minute(zone)
    written_ts, confirmed_ts = clock.collect_timestamp_aggregates(
        minutes, agg_func(minute), agg_func(F.when(F.col("sure"), minute))
    )
    if written_ts == confirmed_ts:
        return confirmed_ts
    candidate_writes = (
        filter_writes_by_spans(
            writes, [to_local_span(Span.between(*sorted([confirmed_ts, limit])), zone)]
        )
        if confirmed_ts
        else writes
    )
    return clock.collect_timestamp_aggregates(
        get_current_buckets(candidate_writes, zone), agg_func("bucket_ts")
    )[0]


def latest_minute(writes: DataFrame, zone: str = UTC_ZONE) -> datetime | None:
    """Return the latest minute of any current bucket, or None if there are no buckets."""
    return _find_boundary_minute(writes, zone, F.max, clock.MAX_TIMESTAMP)


def get_earliest_minute(writes: DataFrame, zone: str = UTC_ZONE) -> datetime | None:
    """Return the earliest minute of any current bucket, or None if there are no buckets."""
    return _find_boundary_minute(writes, zone, F.min, clock.MIN_TIMESTAMP)


def get_latest_entries(writes: DataFrame) -> DataFrame:
    """Return the latest write per key and field, parsed into bucket columns.

    Entries that fail to parse keep their raw text in the ``malformed`` struct.
    """
    speed_sum, vehicle_count = entries.entry_totals()
    typed_cols = {
        "bucket_ts": entries.entry_minute(),
        "speed_sum": speed_sum,
        "vehicle_count": vehicle_count,
    }
    # Entries without a valid minute are deduplicated on their full key and field.
    has_minute = F.isnotnull("bucket_ts")
    full_key = F.to_json(F.array(*entries.ENTRY_KEY))
    parsed = writes.withColumns(typed_cols).select(
        F.when(has_minute, entries.parse_entry_monitor_id())
        .otherwise(full_key)
        .alias("monitor_id"),
        *typed_cols,
        "write_id",
        F.when(
            ~has_minute | F.isnull("speed_sum"),
            F.struct(*entries.ENTRY_KEY, "hash_value"),
        ).alias("malformed"),
    )
    return get_latest_per_key(parsed, BUCKET_KEY, "write_id").withColumn(
        "avg_speed", average_speed()
    )


def get_malformed_entries(latest_entries: DataFrame) -> DataFrame:
    """Return the malformed entries from :func:`get_latest_entries`, each with a ``reason``."""
    raw_entries = latest_entries.where("malformed IS NOT NULL").select(
        "malformed.*", "write_id"
    )
    return raw_entries.withColumn("reason", entries.bucket_defect())


def pack_hashes(buckets: DataFrame) -> DataFrame:
    """Pack buckets into one row per store hash, serializing up to 1,440 fields as a time-ordered JSON object."""
    json_member = F.concat(
        F.lit('"'), "hash_field", F.lit('":"'), "hash_value", F.lit('"')
    )
    json_members = F.array_join(F.sort_array(F.collect_list(json_member)), ",")
    day = clock.period_start("bucket_ts", clock.DAY).alias("day")
    return (
        buckets.select("monitor_id", day, *entries.bucket_entry())
        .repartition("monitor_id", "day")
        .groupBy("monitor_id", "day")
        .agg(
            F.count("*").cast("int").alias("n_fields"),
            F.concat(F.lit("{"), json_members, F.lit("}")).alias("entries"),
        )
        .select(entries.bucket_hash_key("day"), "n_fields", "entries")
    )


def unpack_hashes(hashes: DataFrame) -> DataFrame:
    """Explode the output of :func:`pack_hashes` into one row per key and field."""
    fields = F.explode(F.from_json("entries", "MAP<STRING, STRING>"))
    return hashes.select("hash_key", fields.alias("hash_field", "hash_value"))
