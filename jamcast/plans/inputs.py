"""Access to the input tables in a data directory."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from jamcast.functions.clock import EPOCH
from jamcast.functions.spans import Span
from jamcast.operators import buckets, models
from jamcast.operators.features import MINUTE_WINDOW, build_labelled_examples
from jamcast.sources import schemas
from jamcast.sources.files import read_table, stream_table
from jamcast.sources.folders import new_workspace
from jamcast.sources.stores import Locations, Stores

TABLES = {
    "speed_readings": schemas.READINGS,
    "speed_messages": schemas.MESSAGES,
    "bucket_writes": schemas.WRITES,
    "monitor_relations": schemas.RELATIONS,
    "saved_models": schemas.MODELS,
    "model_registry": schemas.REGISTRY,
    "candidate_models": schemas.CANDIDATES,
    "forecast_requests": schemas.REQUESTS,
    "prediction_writes": schemas.WRITES,
}

_TABLE_OF_STORE = {
    "relations": "monitor_relations",
    "buckets": "bucket_writes",
    "models": "saved_models",
    "registry": "model_registry",
}


class Inputs:
    """The input tables of a data directory, and the derived DataFrames that most queries start from."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark, self.data_dir = spark, data_dir

    def path(self, table: str) -> str:
        """Return a table's Parquet path."""
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, self.path(table), TABLES[table])

    def stream(self, table: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return stream_table(self.spark, self.path(table), TABLES[table])

    @cached_property
    def workspace(self) -> str:
        """A new directory for all of the query's output."""
        return new_workspace(self.spark)

    def locations(self, *read_only: str) -> Locations:
        """Return store locations in the workspace; relations and ``read_only`` stores point to the data directory."""
        overrides = {
            store: self.path(_TABLE_OF_STORE[store])
            for store in ("relations", *read_only)
        }
        return Locations.under(self.workspace, **overrides)

    @cached_property
    def stores(self) -> Stores:
        """The stores in the data directory, for read-only use."""
        return Stores(self.spark, self.locations(*_TABLE_OF_STORE))

    @cached_property
    def readings(self) -> DataFrame:
        """The archived speed readings."""
        return self.read("speed_readings")

    @cached_property
    def relations(self) -> DataFrame:
        """The targets and their related monitors."""
        return self.read("monitor_relations")

    @cached_property
    def writes(self) -> DataFrame:
        """The bucket store's write log."""
        return self.read("bucket_writes")

    @cached_property
    def buckets(self) -> DataFrame:
        """All current buckets."""
        return buckets.get_current_buckets(self.writes)

    @cached_property
    def latest_minute(self) -> datetime | None:
        """The latest minute of any current bucket, or ``None`` if there are no buckets."""
        return buckets.latest_minute(self.read("bucket_writes"))

    @property
    def now(self) -> datetime:
        """The latest minute, or the epoch if there are no buckets (any time works, as there are no examples either)."""
        return self.latest_minute or EPOCH

    def buckets_within(self, span: Span) -> DataFrame:
        """Return the current buckets within ``span``."""
        return buckets.get_current_buckets(
            buckets.filter_writes_by_spans(self.read("bucket_writes"), [span])
        )

    @property
    def recent_buckets(self) -> DataFrame:
        """The current buckets in the latest lookback window."""
        return self.buckets_within(MINUTE_WINDOW.history(self.now))

    @property
    def newest_frame(self) -> DataFrame:
        """The current buckets needed to forecast the next minute."""
        return self.buckets_within(
            MINUTE_WINDOW.inputs_of(self.now + MINUTE_WINDOW.periods(1))
        )

    @cached_property
    def examples(self) -> DataFrame:
        """The labelled examples built from the full history."""
        return build_labelled_examples(self.buckets, self.relations)

    @cached_property
    def models(self) -> DataFrame:
        """Each target's usable published model."""
        return models.current_models(
            self.read("model_registry"), self.read("saved_models"), self.relations
        )
