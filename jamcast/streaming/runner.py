"""Helpers for starting and awaiting streaming queries."""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_LOG = logging.getLogger(__name__)
_SECONDS_BETWEEN_CHECKS = 60


@dataclass(frozen=True)
class BatchTrigger:
    """The micro-batch trigger. Without an ``interval``, the job processes all available data and stops."""

    interval: str | None


LIVE = BatchTrigger(interval="5 seconds")
DRAIN = BatchTrigger(interval=None)


class FinalizingQuery(StreamingQuery):
    """A query that runs a finalizer once, when ``awaitTermination`` finds that it terminated without an error."""

    def __init__(self, query: StreamingQuery, finalizer: Callable[[], object]) -> None:
        super().__init__(query._jsq)
        self._steps = [finalizer]

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        terminated = super().awaitTermination(timeout)
        if terminated is not False and self._steps:
            self._steps.pop()()
        return terminated


def start(
    writer: DataStreamWriter, checkpoint: str, trigger: BatchTrigger
) -> StreamingQuery:
    """Start a stream writer with the given checkpoint location and trigger."""
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
        .start()
    )


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    trigger: BatchTrigger,
) -> StreamingQuery:
    """Pass each micro-batch to ``process_batch``, which must be idempotent because batches can be retried."""
    return start(df.writeStream.foreachBatch(process_batch), checkpoint, trigger)


def start_parquet_append(
    df: DataFrame, path: str, checkpoint: str, trigger: BatchTrigger, *partition_by: str
) -> StreamingQuery:
    """Append every row exactly once to a Parquet table."""
    writer = df.writeStream.format("parquet").option("path", path)
    return start(writer.partitionBy(*partition_by), checkpoint, trigger)


def _all_end_within(timeout_seconds: float, queries: Sequence[StreamingQuery]) -> bool:
    deadline = time.monotonic() + timeout_seconds
    while not all([query.awaitTermination(1) for query in queries]):
        if time.monotonic() >= deadline:
            return False
    return True


def _warn_of_late_rows(
    query: StreamingQuery, reported_batches: set[tuple[str, int]]
) -> None:
    """Warn about each recent batch with rows dropped by the watermark, skipping those in ``reported_batches``."""
    for progress in query.recentProgress:
        batch_key = query.id, progress.batchId
        n_late = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if n_late and batch_key not in reported_batches:
            reported_batches.add(batch_key)
            _LOG.warning(
                "query %s, batch %d: left out %d totals as too late", *batch_key, n_late
            )


def still_running_after(timeout_seconds: float, *queries: StreamingQuery) -> bool:
    """Await the queries up to the timeout and return whether any is still running. Failures are raised immediately."""
    deadline = time.monotonic() + timeout_seconds
    reported_batches = set()
    while True:
        all_terminated = _all_end_within(
            min(deadline - time.monotonic(), _SECONDS_BETWEEN_CHECKS), queries
        )
        for query in queries:
            _warn_of_late_rows(query, reported_batches)
        if all_terminated or time.monotonic() >= deadline:
            return not all_terminated


@contextmanager
def running(*queries: StreamingQuery) -> Iterator[None]:
    """Stop the queries when the context exits, even on an exception."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. A failure or an interrupt stops the remaining ones."""
    with running(*queries):
        still_running_after(float("inf"), *queries)


def catch_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all data that has arrived so far."""
    # The first call can return after a source poll that started before the latest data arrived.
    query.processAllAvailable()
    query.processAllAvailable()
