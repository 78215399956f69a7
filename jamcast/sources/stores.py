"""Stores shared by the ingest, training and prediction jobs."""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import datetime
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.functions.clock import parse_minute
from jamcast.functions.columns import ColumnLike
from jamcast.functions.entries import (
    COMPUTED_COLUMN,
    DAY_PREFIX_LENGTH,
    ENTRY_KEY,
    bucket_entry,
    parse_entry_date,
    entry_minute,
    prediction_entry,
)
from jamcast.functions.spans import (
    MINUTES_PER_HOUR,
    Span,
    collect_covering_spans,
    covers_many_hours,
)
from jamcast.functions.zones import UTC_ZONE, known_zone, to_local_span
from jamcast.operators import buckets
from jamcast.operators.features import MINUTE_WINDOW, FeatureWindow
from jamcast.operators.latest import group_by_hashed, get_latest_per_key
from jamcast.operators.models import current_models
from jamcast.operators.relations import explode_relations_with_self
from jamcast.parallel import repartition_by_input_size
from jamcast.sources import schemas
from jamcast.sources.files import read_table, stream_table
from jamcast.sources.keyed import KeyedTable


def _nullify_deleted_values(log: DataFrame) -> DataFrame:
    return log.withColumn("hash_value", F.expr("if(deleted, NULL, hash_value)"))


class EntryStore(KeyedTable):
    """A key-value store of hashes, keyed and partitioned by local time in ``zone``."""

    def __init__(
        self, spark: SparkSession, path: str, minute: Column, zone: str
    ) -> None:
        super().__init__(
            spark,
            path,
            f"{schemas.ENTRIES}, {COMPUTED_COLUMN} BOOLEAN",
            ENTRY_KEY,
            filed_by=minute,
        )
        self.zone = known_zone(zone)

    def upsert(
        self, df: DataFrame, write_id: int | None = None, **options: object
    ) -> int:
        """See :meth:`KeyedTable.upsert`. Entries are treated as externally loaded text unless flagged as computed."""
        flagged = (
            df
            if COMPUTED_COLUMN in df.columns
            else df.withColumn(COMPUTED_COLUMN, F.lit(False))
        )
        return super().upsert(flagged, write_id, **options)

    def read(self, spans: Sequence[Span] | None = None, **options: object) -> DataFrame:
        """Return the key, field and value of each current entry; see :meth:`KeyedTable.read`."""
        return super().read(spans, **options).drop(COMPUTED_COLUMN)

    def writes(self, spans: Sequence[Span] | None = None) -> DataFrame:
        """Return the write log, with deletes represented as null values."""
        return _nullify_deleted_values(self.log(spans))

    def stream_writes(self) -> DataFrame:
        """Return the write log as a streaming DataFrame."""
        log = stream_table(
            self.spark,
            self.path,
            f"{schemas.WRITES}, deleted BOOLEAN, {COMPUTED_COLUMN} BOOLEAN",
        )
        return _nullify_deleted_values(log)

    def seed_from_log(self, writes: DataFrame) -> None:
        """Seed the store with the latest entry per key from another store's write log, including malformed entries."""
        log = repartition_by_input_size(
            writes.select("write_id", *self.keys, "hash_value"), *self.keys
        )
        self.seed(get_latest_per_key(log, self.keys, "write_id"))

    def changes_since(self, write_id: int) -> DataFrame:
        """Return each current entry with its ``previous_value`` from before ``write_id``.

        ``action`` is ``inserted``, ``replaced`` (even by an equal value) or ``kept``.
        """
        entries = group_by_hashed(self.writes(), self.keys).agg(
            F.expr("max_by(hash_value, write_id) AS hash_value"),
            F.expr(
                f"max_by(hash_value, write_id) FILTER (WHERE write_id < {write_id}) AS previous_value"
            ),
            F.expr(f"max(write_id) >= {write_id} AS written"),
        )
        action = (
            F.when(~F.col("written"), "kept")
            .when(F.isnull("previous_value"), "inserted")
            .otherwise("replaced")
        )
        current_entries = entries.where("hash_value IS NOT NULL")
        return current_entries.select(
            *self.keys, "hash_value", "previous_value", action.alias("action")
        )


class BucketStore(EntryStore):
    """Speed sums and vehicle counts, stored as one hash per day and monitor with one field per minute."""

    def __init__(self, spark: SparkSession, path: str, zone: str = UTC_ZONE) -> None:
        super().__init__(spark, path, entry_minute(), zone)

    def _shown(self, spans: Sequence[Span]) -> list[Span]:
        return [to_local_span(span, self.zone) for span in spans]

    def put(self, totals: DataFrame, spans: Sequence[Span] | None = None) -> int:
        """Upsert entries for per-minute totals, which must fall within ``spans`` if provided.

        A total that is not a valid bucket retracts the computed entry for its minute, restoring any externally
        loaded value. If two minutes map to the same local time (DST overlap), the later bucket takes precedence.
        """
        entries = totals.select(
            *bucket_entry(self.zone),
            buckets.is_moving().alias(COMPUTED_COLUMN),
            "bucket_ts",
        )
        if self.zone != UTC_ZONE:
            entries = get_latest_per_key(
                entries, self.keys, F.struct(COMPUTED_COLUMN, "bucket_ts")
            )
        changes = entries.where(COMPUTED_COLUMN)
        clustered = spans is None or covers_many_hours(spans)
        if spans is None:
            spans = collect_covering_spans(
                totals.where(~buckets.is_moving()), "bucket_ts"
            )
        if spans:
            changes = changes.unionByName(
                self._as_loaded(entries.where(f"NOT {COMPUTED_COLUMN}"), spans)
            )
        return self.upsert(
            changes, delete_where=F.isnull("hash_value"), clustered=clustered
        )

    def _as_loaded(self, entries: DataFrame, spans: Sequence[Span]) -> DataFrame:
        """Replace each entry's value with its latest externally loaded value, or null if there is none."""
        loaded = self.writes(self._shown(spans)).where(
            f"{COMPUTED_COLUMN} IS NOT TRUE AND NOT deleted"
        )
        entry_keys = entries.drop("hash_value")
        # Build a shuffle hash join on the entries to avoid sorting the much larger set of loaded writes.
        joined = entry_keys.hint("shuffle_hash").join(
            loaded.select(*self.keys, "hash_value", "write_id"), self.keys, "left"
        )
        return joined.groupBy(*entry_keys.columns).agg(
            F.max_by("hash_value", "write_id").alias("hash_value")
        )

    def within(
        self, spans: Sequence[Span], monitors: DataFrame | None = None
    ) -> DataFrame:
        """Return the current buckets within ``spans``, optionally filtered to ``monitors``."""
        local_spans = self._shown(spans)
        current = buckets.get_current_buckets(
            buckets.filter_writes_by_spans(self.writes(local_spans), local_spans),
            self.zone,
        )
        return (
            current
            if monitors is None
            else current.join(monitors.select("monitor_id"), "monitor_id", "left_semi")
        )

    def spans_near(self, df: DataFrame, time_col: ColumnLike) -> list[Span]:
        """Return spans covering ``time_col``, ignoring timestamps that are days away from any stored entry.

        This bounds the number of spans by the store's history, regardless of the input timestamps.
        """
        if hours := self.hours():
            days = self.spark.sql(
                f"SELECT explode(array({', '.join({str(hour // 24) for hour in hours})})) AS day"
            )
        else:
            prefixes = (
                self.writes()
                .select(F.substring("hash_key", 1, DAY_PREFIX_LENGTH).alias("hash_key"))
                .distinct()
            )
            days = prefixes.select(F.unix_date(parse_entry_date()).alias("day"))
        return collect_covering_spans(
            df, time_col, days.selectExpr("explode(sequence(day - 2, day + 2)) AS day")
        )

    def latest_minute(self) -> datetime | None:
        """Return the latest minute with a current bucket, using a full scan only if the latest hour has none."""
        if hours := self.hours():
            latest_hour = Span(hours[-1] * MINUTES_PER_HOUR)
            if latest := buckets.latest_minute(self.writes([latest_hour]), self.zone):
                return latest
        return buckets.latest_minute(self.writes(), self.zone)


class PredictionStore(EntryStore):
    """Predicted classes, stored as one hash per minute with one field per target."""

    def __init__(self, spark: SparkSession, path: str, zone: str = UTC_ZONE) -> None:
        super().__init__(spark, path, parse_minute("hash_key"), zone)

    def put(self, forecasts: DataFrame, *, clustered: bool = False) -> int:
        """Upsert entries for forecasts with a non-null predicted class."""
        entries = forecasts.where("predicted_class IS NOT NULL").select(
            *prediction_entry(self.zone)
        )
        return self.upsert(entries, clustered=clustered)


@dataclass(frozen=True)
class Locations:
    """Storage paths for a deployment's tables."""

    relations: str
    buckets: str
    models: str
    registry: str
    pooled_model: str
    report: str
    predictions: str
    quarantine: str
    checkpoints: str

    @classmethod
    def under(cls, root: str, **overrides: str) -> Self:
        """Build locations with one directory per table under ``root``, unless overridden by name."""
        return cls(
            **{field.name: f"{root}/{field.name}" for field in fields(cls)} | overrides
        )


@dataclass(frozen=True)
class Stores:
    """The tables at ``locations``, keyed by local time in ``zone``. Each read reflects the state at call time."""

    spark: SparkSession
    locations: Locations
    zone: str = UTC_ZONE

    def __post_init__(self) -> None:
        known_zone(self.zone)

    @cached_property
    def buckets(self) -> BucketStore:
        """The output store of the ingest job."""
        return BucketStore(self.spark, self.locations.buckets, self.zone)

    @cached_property
    def predictions(self) -> PredictionStore:
        """The output store of the prediction job."""
        return PredictionStore(self.spark, self.locations.predictions, self.zone)

    @cached_property
    def models(self) -> KeyedTable:
        """All saved model versions, keyed by model path."""
        return KeyedTable(
            self.spark, self.locations.models, schemas.MODELS, ["model_path"]
        )

    @cached_property
    def registry(self) -> KeyedTable:
        """The path of the latest published model for each target."""
        return KeyedTable(
            self.spark, self.locations.registry, schemas.REGISTRY, ["target_id"]
        )

    def relations(self) -> DataFrame:
        """Read the targets and their related monitors from Parquet or a manually maintained ``.jsonl`` file."""
        path = self.locations.relations
        if path.endswith(".jsonl"):
            return self.spark.read.json(path, schemas.RELATIONS, mode="FAILFAST")
        return read_table(self.spark, path, schemas.RELATIONS)

    def listed_buckets(self, spans: Sequence[Span]) -> DataFrame:
        """Return the current buckets within ``spans`` for the targets and their related monitors."""
        return self.buckets.within(spans, explode_relations_with_self(self.relations()))

    def buckets_before(self, anchors: DataFrame) -> DataFrame:
        """Return the current buckets needed for the features of ``anchors``; may include others from the same hours."""
        spans = self.buckets.spans_near(anchors, "anchor_ts")
        return self.listed_buckets(
            [Span(span.first - MINUTE_WINDOW.lags, span.last - 1) for span in spans]
        )

    def current_models(
        self, feature_window: FeatureWindow = MINUTE_WINDOW
    ) -> DataFrame:
        """Load each target's usable published model through the registry."""
        # List the registry first so that a concurrent publish cannot reference a model missing from this read.
        return current_models(
            self.registry.read(), self.models.read(), self.relations(), feature_window
        )
