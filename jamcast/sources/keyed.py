"""Merge-on-read upserts on plain Parquet: writes are append-only, with last-write-wins semantics per key.

Write cost scales with the number of changed rows, not the table size. Existing files are never
modified, so a failed job cannot corrupt earlier rows, and writes are idempotent from a reader's
perspective. Writes are ordered by table-assigned IDs rather than timestamps, and concurrent
writers are supported.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jamcast.functions.clock import MINUTE, period_index
from jamcast.functions.columns import ColumnLike
from jamcast.functions.spans import (
    MINUTES_PER_HOUR,
    Span,
    matches_any_span,
    collect_covering_spans,
)
from jamcast.operators.latest import get_latest_per_key
from jamcast.sources import folders
from jamcast.sources.files import empty_dataframe

SEED_WRITE_ID = -1

# Each write creates an empty marker file. Grouping them into directories lets two small listings find the latest.
_COMMIT_MARKERS_PER_FOLDER = 1000


class KeyedTable:
    """A table with ``keys`` as its primary key.

    ``filed_by`` is a timestamp column that must be constant across all writes of a key. It partitions
    the table by hour, so reads that specify time ``spans`` scan only the overlapping partitions.

    Reads accept ``before``, a write ID, to get a snapshot of the table before that write. A stream that
    uses its batch IDs as write IDs therefore never sees an earlier attempt of a retried batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        filed_by: ColumnLike | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.filed_by = filed_by
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._log_schema = f"{schema}, write_id BIGINT, deleted BOOLEAN"

    def exists(self) -> bool:
        """Return whether the table has ever been written to."""
        return folders.exists(self.spark, self.path)

    def hours(self) -> list[int]:
        """List the table's partitions as hours since the epoch."""
        return folders.list_folder_numbers(self.spark, self.path, "epoch_hour")

    def last_write_id(self) -> int:
        """Return the highest ID of any started write, falling back to a table scan if there are no marker files."""
        markers_dir = f"{self.path}/_receipts"
        for group in reversed(
            folders.list_folder_numbers(self.spark, markers_dir, "group")
        ):
            if write_ids := folders.list_folder_numbers(
                self.spark, f"{markers_dir}/group={group}", "write"
            ):
                return write_ids[-1]
        max_write_id = (
            self.log().agg(F.max("write_id")).first()[0] if self.exists() else None
        )
        return SEED_WRITE_ID if max_write_id is None else max_write_id

    def _claim(self, write_id: int) -> bool:
        group = write_id // _COMMIT_MARKERS_PER_FOLDER
        return folders.try_create_marker(
            self.spark, f"{self.path}/_receipts/group={group}/write={write_id}"
        )

    def upsert(
        self,
        df: DataFrame,
        write_id: int | None = None,
        *,
        delete_where: Column | None = None,
        clustered: bool = False,
    ) -> int:
        """Upsert ``df``, which must have one row per key. Rows matching ``delete_where`` delete their keys instead.

        Set ``clustered`` when the data spans many hours. It adds a shuffle but prevents every task from
        writing a small file to every partition. Avoid it for a single hour, where it reduces write parallelism.

        Returns the ``write_id`` that orders this write, which defaults to the next ID after all earlier writes.
        """
        last_id = self.last_write_id()
        if write_id is None:
            write_id = next(filter(self._claim, count(last_id + 1)))
        elif write_id >= last_id:
            self._claim(write_id)
        metadata_cols = {
            "write_id": F.lit(write_id).cast("long"),
            "deleted": F.lit(delete_where).cast("boolean"),
        }
        self._write(df.withColumns(metadata_cols), self.path, clustered)
        return write_id

    def apply(self, changes: DataFrame, write_id: int | None = None) -> None:
        """Apply the upserts and deletes produced by :func:`~jamcast.operators.latest.diff_by_key`."""
        self.upsert(changes, write_id, delete_where=F.col("action") == "deleted")

    def seed(self, df: DataFrame) -> None:
        """Load initial rows. They are ordered before all upserts, so reseeding never overwrites later changes."""
        self.upsert(df, SEED_WRITE_ID)

    def append(self, writes: DataFrame) -> None:
        """Append rows that already have a ``write_id``. Do not mix with other kinds of write on the same table."""
        self._write(writes.withColumn("deleted", F.lit(False)), self.path)

    def compact_into(self, path: str) -> None:
        """Compact into a new table with fewer, larger files, keeping only the latest write per key."""
        if folders.exists(self.spark, path):
            raise FileExistsError(
                f"{path} exists; a table is compacted into a new folder"
            )
        self._write(
            get_latest_per_key(self.log(), self.keys, "write_id"), path, clustered=True
        )

    def _write(self, writes: DataFrame, path: str, clustered: bool = False) -> None:
        df = writes.select(*self.columns, "write_id", "deleted")
        partition_cols = []
        if self.filed_by is not None:
            # Unlike timestamps, integers have Parquet column statistics regardless of session configuration.
            df = df.withColumn(
                "epoch_minute",
                F.coalesce(period_index(self.filed_by, MINUTE), F.lit(0)),
            )
            df = df.withColumn(
                "epoch_hour", F.floor(F.col("epoch_minute") / MINUTES_PER_HOUR)
            )
            partition_cols = ["epoch_hour"]
        if clustered:
            df = df.hint("rebalance", *partition_cols)
        folders.append_files(
            self.spark, path, df.write.partitionBy(*partition_cols).parquet
        )

    def log(
        self, spans: Sequence[Span] | None = None, *, before: int | None = None
    ) -> DataFrame:
        """Read the write log, including the ``write_id`` and ``deleted`` columns.

        If ``spans`` is given, the result covers those time ranges but may include other rows.
        A plain Parquet table with the declared columns, such as an export, is read in full as seed data.
        """
        hours = [] if spans is None else self.hours()
        if hours:
            hour_ranges = [span.hours() for span in spans]
            paths = [
                f"{self.path}/epoch_hour={hour}"
                for hour in hours
                if any(hour in hour_range for hour_range in hour_ranges)
            ]
        else:
            paths = [self.path] if self.exists() else []
        if not paths:
            return empty_dataframe(self.spark, self._log_schema)

        writes = self.spark.read.schema(
            f"{self._log_schema}, epoch_minute BIGINT"
        ).parquet(*paths)
        if hours:
            writes = writes.where(
                matches_any_span(
                    spans,
                    lambda span: f"epoch_minute BETWEEN {span.first} AND {span.last}",
                )
            )
        writes = writes.selectExpr(
            *self.columns,
            f"coalesce(write_id, {SEED_WRITE_ID}) AS write_id",
            "deleted IS TRUE AS deleted",
        )
        return writes if before is None else writes.where(f"write_id < {before}")

    def read(
        self,
        spans: Sequence[Span] | None = None,
        *,
        before: int | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row per key, excluding deleted keys.

        If ``spans`` is given, the result covers those time ranges but may include other rows.
        ``among`` filters the result with a semi join on all its columns, which must be immutable for each key.
        """
        writes = self.log(spans, before=before)
        if among is not None:
            writes = writes.join(among, among.columns, "left_semi")
        return (
            get_latest_per_key(writes, self.keys, "write_id")
            .where("NOT deleted")
            .select(*self.columns)
        )

    def removed(self) -> DataFrame:
        """Return the latest tombstone row for each currently deleted key."""
        return (
            get_latest_per_key(self.log(), self.keys, "write_id")
            .where("deleted")
            .select(*self.columns)
        )

    def merged_with(
        self,
        increments: DataFrame,
        agg_exprs: Sequence[Column],
        *,
        before: int,
        spans: Sequence[Span] | None = None,
    ) -> DataFrame:
        """Merge ``increments`` (one row per key) with the latest stored values for those keys using ``agg_exprs``.

        Tombstone values are included, so a soft-deleted row can be restored. Callers that have already
        checkpointed ``increments`` can pass ``spans`` to skip both checkpointing and computing the spans.
        """
        if not self.exists():
            return increments
        if spans is None:
            increments = folders.checkpoint_dataframe(increments)
            spans = collect_covering_spans(increments, self.filed_by)
        writes = self.log(spans, before=before).join(increments, self.keys, "left_semi")
        existing_df = get_latest_per_key(writes, self.keys, "write_id").select(
            *increments.columns
        )
        return increments.unionByName(existing_df).groupBy(*self.keys).agg(*agg_exprs)


class CompactingTable:
    """A keyed table for a single stream that repeatedly updates the same keys, such as per-monitor state.

    Each upsert writes only the changed rows. To bound read amplification, the current rows are compacted
    into a new generation every ``interval`` write IDs. A generation becomes active once fully written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        interval: int = 24,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.interval = interval

    def _first_id(self, before: int | None) -> int:
        start_ids = folders.list_folder_numbers(self.spark, self.path, "generation")
        return max(
            (
                start_id
                for start_id in start_ids
                if before is None or start_id <= before
            ),
            default=0,
        )

    def generation(self, before: int | None = None) -> KeyedTable:
        """Return the generation that write ID ``before`` belongs to, or the latest generation by default."""
        return KeyedTable(
            self.spark,
            f"{self.path}/generation={self._first_id(before)}",
            self.schema,
            self.keys,
        )

    def read(
        self, *, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """See :meth:`KeyedTable.read`."""
        return self.generation(before).read(before=before, among=among)

    def apply(self, changes: DataFrame, write_id: int) -> None:
        """See :meth:`KeyedTable.apply`."""
        if write_id - self._first_id(write_id) >= self.interval:
            snapshot_df = self.read(before=write_id)
            folders.create_atomically(
                self.spark,
                f"{self.path}/generation={write_id}",
                snapshot_df.write.parquet,
            )
        self.generation(write_id).apply(changes, write_id)
