"""Conversions between UTC and local time.

A local (wall-clock) time is represented as the UTC timestamp with the same date and time, so the formatters
and parsers in :mod:`jamcast.functions.clock` work for any zone. Results do not depend on the session or
system time zone.
"""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

from jamcast.functions.clock import (
    DAY,
    EPOCH,
    MIN_TIMESTAMP,
    minute_from_text,
    add_seconds,
)
from jamcast.functions.columns import ColumnLike, as_column, bind_once
from jamcast.functions.spans import MINUTES_PER_DAY, Span

UTC_ZONE = "UTC"


def known_zone(zone: str) -> str:
    """The name itself if it is that of a time zone, such as ``Asia/Shanghai``."""
    try:
        ZoneInfo(zone)
    except (ZoneInfoNotFoundError, ValueError, OSError) as error:
        raise ValueError(f"unknown time zone {zone!r}") from error
    return zone


def utc_to_local(ts: ColumnLike, zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return as_column(ts) if zone == UTC_ZONE else F.from_utc_timestamp(ts, zone)


def local_to_utc(local_ts: Column, zone: str) -> Column:
    """Convert a local time to UTC, returning null in a DST gap and the later instant in a DST overlap."""

    def resolve(ts: Column) -> Column:
        # Spark resolves an ambiguous time with the pre-transition offset. Shift by a day to get the new offset.
        later = add_seconds(F.to_utc_timestamp(add_seconds(ts, DAY), zone), -DAY)
        earlier = F.to_utc_timestamp(ts, zone)
        return F.when(utc_to_local(later, zone) == ts, later).when(
            utc_to_local(earlier, zone) == ts, earlier
        )

    return local_ts if zone == UTC_ZONE else bind_once(local_ts, resolve)


def parse_local_minute(text: str, zone: str) -> datetime:
    """The instant of a ``yyyy-MM-dd HH:mm`` argument, by the rules of :func:`instant_of`."""
    local_dt = minute_from_text(text)
    tz = ZoneInfo(known_zone(zone))
    utc_dt = local_dt.replace(tzinfo=tz, fold=1).astimezone(UTC)
    if utc_dt.astimezone(tz).replace(tzinfo=UTC) != local_dt:
        raise ValueError(f"the clocks of {zone} skip {text}")
    return utc_dt


def _get_nearby_utc_offsets(minute: int, zone: str) -> list[int]:
    """Return the zone's UTC offsets, in minutes, at ``minute`` and one day either side of it."""
    first, last = Span.between(MIN_TIMESTAMP)
    clamped_minute = min(
        max(minute, first + 2 * MINUTES_PER_DAY), last - 2 * MINUTES_PER_DAY
    )
    sample_times = (
        EPOCH + timedelta(minutes=clamped_minute, days=days) for days in (-1, 0, 1)
    )
    return [
        dt.astimezone(ZoneInfo(zone)).utcoffset() // timedelta(minutes=1)
        for dt in sample_times
    ]


def to_local_span(span: Span, zone: str) -> Span:
    """Return a span covering every local time during ``span``, clamped to the supported timestamp range."""
    bounds = Span.between(MIN_TIMESTAMP)
    first = span.first + min(_get_nearby_utc_offsets(span.first, zone))
    last = span.last + max(_get_nearby_utc_offsets(span.last, zone))
    return Span(max(first, bounds.first), min(last, bounds.last))


def expand_span_for_dst_overlap(span: Span, zone: str) -> Span:
    """Widen ``span`` to include UTC minutes that map to the same local times during a DST overlap."""
    dst_shift = max(
        max(offsets) - min(offsets)
        for offsets in (_get_nearby_utc_offsets(minute, zone) for minute in span)
    )
    return Span(span.first - dst_shift, span.last + dst_shift)
