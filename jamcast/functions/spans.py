"""Time spans that jobs use to limit how much of a table's history is scanned."""

import re
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamcast.functions.clock import (
    DAY,
    MAX_TIMESTAMP,
    EPOCH,
    HOUR,
    MINUTE,
    to_utc,
    period_index,
)
from jamcast.functions.columns import ColumnLike

MINUTES_PER_HOUR = HOUR // MINUTE
MINUTES_PER_DAY = DAY // MINUTE

# More range predicates than this make the generated scan code too large for the JVM to compile.
_MAX_RANGES = 3

# A task can write one file per hour for up to this many hours before the files become too small.
_MANY_HOURS_THRESHOLD = 4


def _to_epoch_minute(dt: datetime) -> int:
    return (to_utc(dt) - EPOCH) // timedelta(minutes=1)


class Span(NamedTuple):
    """An inclusive range of epoch minutes from ``first`` to ``last``."""

    first: int
    last: int = _to_epoch_minute(MAX_TIMESTAMP)

    @classmethod
    def between(cls, first: datetime, last: datetime = MAX_TIMESTAMP) -> Self:
        """Create an inclusive span between two datetimes, each truncated to the minute."""
        return cls(_to_epoch_minute(first), _to_epoch_minute(last))

    def hours(self) -> range:
        """Return the epoch hours that the span overlaps."""
        return range(self.first // MINUTES_PER_HOUR, self.last // MINUTES_PER_HOUR + 1)

    def digits(self) -> tuple[str, str]:
        """Format the first and last minute as ``yyyyMMddHHmm``."""
        first, last = (
            re.sub(r"\D", "", str(np.datetime64(minute, "m"))) for minute in self
        )
        return first, last


def collect_covering_spans(
    df: DataFrame, ts: ColumnLike, days_df: DataFrame | None = None
) -> list[Span]:
    """Collect sorted spans covering every ``ts`` value in ``df``, with at most one span per clock hour.

    External timestamps can cover an unbounded number of hours, so they must be restricted with
    ``days_df``, whose ``day`` column lists the relevant epoch days.
    """
    minutes_df = df.select(period_index(ts, MINUTE).alias("minute")).dropna()
    grouped_by_hour = minutes_df.groupBy(F.floor(F.col("minute") / MINUTES_PER_HOUR))
    bounds_df = grouped_by_hour.agg(F.min("minute").alias("first"), F.max("minute"))
    if days_df is not None:
        bounds_df = bounds_df.join(
            days_df,
            F.floor(F.col("first") / MINUTES_PER_DAY) == F.col("day"),
            "left_semi",
        )
    return _merge_spans(Span(first, last) for _, first, last in bounds_df.collect())


def covers_many_hours(spans: Sequence[Span]) -> bool:
    """Check whether the spans overlap more than ``_MANY_HOURS_THRESHOLD`` distinct clock hours."""
    return (
        len(
            {
                hour
                for span in spans
                for hour in span.hours()[: _MANY_HOURS_THRESHOLD + 1]
            }
        )
        > _MANY_HOURS_THRESHOLD
    )


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for span in sorted(spans):
        if merged and span.first <= merged[-1].last + 1:
            merged[-1] = Span(merged[-1].first, max(merged[-1].last, span.last))
        else:
            merged.append(span)
    return merged


def _coarsen_spans(spans: Sequence[Span]) -> list[Span]:
    """Merge the input into at most ``_MAX_RANGES`` covering spans, preserving the widest gaps."""
    if len(spans := _merge_spans(spans)) <= _MAX_RANGES:
        return spans
    gaps = sorted(
        pairwise(spans), key=lambda gap: gap[1].first - gap[0].last, reverse=True
    )
    widest_gaps = sorted(gaps[: _MAX_RANGES - 1])
    starts = [spans[0].first, *(after.first for _, after in widest_gaps)]
    ends = [*(before.last for before, _ in widest_gaps), spans[-1].last]
    return list(map(Span, starts, ends))


def matches_any_span(spans: Sequence[Span], condition: Callable[[Span], str]) -> Column:
    """Check whether the SQL ``condition`` holds for any span. With many spans, rows in narrow gaps also match."""
    return F.expr(
        " OR ".join(f"({condition(span)})" for span in _coarsen_spans(spans)) or "false"
    )
