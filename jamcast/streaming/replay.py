"""Replay a stored table through a streaming job in arrival order."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jamcast.functions.clock import collect_timestamp_aggregates, timestamp_literal
from jamcast.sources.files import stream_table
from jamcast.sources.folders import create_atomically, exists, move
from jamcast.streaming.runner import catch_up

# Small row groups let multiple tasks decode one delivered file in parallel.
_ROW_GROUP_BYTES = 4 << 20


def compute_even_cutoffs(
    df: DataFrame, time_column: str, n_batches: int
) -> list[datetime]:
    """Return the cutoffs that split the time range of ``df`` into batches of equal duration."""
    min_ts, max_ts = collect_timestamp_aggregates(
        df, F.min(time_column), F.max(time_column)
    )
    if min_ts is None:
        return []
    return [min_ts + (max_ts - min_ts) * i / n_batches for i in range(1, n_batches)]


@dataclass(frozen=True)
class ReplayFeed:
    """Deliver ``rows`` to ``folder`` in batches split at ``cuts``. Every row must have a non-null timestamp."""

    rows: DataFrame
    time_column: str
    cuts: Sequence[datetime]
    folder: str

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def __iter__(self) -> Iterator[DataFrame]:
        """Yield the stream after each delivery. Draining each with the same checkpoint simulates a restart per batch."""
        for batch_index in range(len(self)):
            self.deliver(batch_index)
            yield self.stream()

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all past and future deliveries."""
        return stream_table(
            self.rows.sparkSession, self.folder, self.rows.schema, max_batch_bytes=None
        )

    def prepare(self, batch_index: int) -> str:
        """Stage a batch in a directory hidden from the stream, unless already staged, and return its path."""
        start, end = [None, *self.cuts, None][batch_index : batch_index + 2]
        arrival_time = F.col(self.time_column)
        batch_df = (
            self.rows.where(arrival_time >= timestamp_literal(start))
            if start
            else self.rows
        )
        batch_df = (
            batch_df.where(arrival_time < timestamp_literal(end)) if end else batch_df
        )
        writer = batch_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        staging_path = f"{self.folder}/_prepared-{batch_index}"
        create_atomically(batch_df.sparkSession, staging_path, writer.parquet)
        return staging_path

    def deliver(self, batch_index: int) -> None:
        """Atomically make a batch visible to the stream."""
        spark = self.rows.sparkSession
        delivery_path = f"{self.folder}/delivery-{batch_index}"
        if not exists(spark, delivery_path):
            move(spark, self.prepare(batch_index), delivery_path)

    def deliver_to(self, query: StreamingQuery, batch_index: int) -> None:
        """Deliver a batch and wait until the running query has processed it."""
        self.deliver(batch_index)
        catch_up(query)
