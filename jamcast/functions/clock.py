"""UTC date arithmetic and timestamp formatting.

All calculations use epoch offsets, so results are independent of the session time zone.
"""

import re
from datetime import UTC, datetime, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamcast.functions.columns import ColumnLike

# Period lengths in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)
MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)

# Minute format used in requests and prediction store keys: yyyy-MM-dd HH:mm.
# Year 0 is not a valid calendar year.
_MINUTE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive datetimes as UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def minute_from_text(text: str) -> datetime:
    """Read a ``yyyy-MM-dd HH:mm`` argument, refusing anything that is not exactly a real minute."""
    if not re.fullmatch(_MINUTE_PATTERN, text):
        raise ValueError(f"expected a minute as yyyy-MM-dd HH:mm, got {text!r}")
    return to_utc(datetime.fromisoformat(text))


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit((to_utc(dt) - EPOCH) // timedelta(microseconds=1)))


def collect_timestamp_aggregates(
    df: DataFrame, *aggregates: Column
) -> list[datetime | None]:
    """Collect timestamp aggregates, such as a maximum, as UTC datetimes. Nulls become None."""
    (row,) = df.agg(*map(F.unix_micros, aggregates)).collect()
    return [
        None if micros is None else EPOCH + timedelta(microseconds=micros)
        for micros in row
    ]


def period_index(ts: ColumnLike, seconds: int) -> Column:
    """Return the index, counted from the epoch, of the period of length ``seconds`` containing ``ts``."""
    return F.floor(F.unix_seconds(ts) / seconds)


def period_start(ts: ColumnLike, seconds: int) -> Column:
    """Truncate ``ts`` to the start of its minute, hour, day or other period."""
    return F.timestamp_seconds(period_index(ts, seconds) * seconds)


def period_end(ts: ColumnLike, seconds: int) -> Column:
    """Return the exclusive end of the period containing ``ts``."""
    return F.timestamp_seconds((period_index(ts, seconds) + 1) * seconds)


def add_seconds(ts: ColumnLike, seconds: Column | int) -> Column:
    """Add a number of seconds to ``ts``."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(seconds).cast("long") * 1_000_000
    )


def periods_between(
    start: ColumnLike, end: ColumnLike, seconds: int = MINUTE
) -> Column:
    """Return the number of whole periods from ``start`` to ``end``."""
    elapsed_micros = F.unix_micros(end) - F.unix_micros(start)
    return period_index(F.timestamp_micros(elapsed_micros), seconds)


def utc_date(ts: ColumnLike) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def hour_of_day(ts: ColumnLike) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return F.pmod(period_index(ts, HOUR), 24).cast("int")


def _minute_of_hour(ts: ColumnLike) -> Column:
    return F.pmod(period_index(ts, MINUTE), 60)


def _zero_pad(number: Column, length: int) -> Column:
    return F.lpad(number.cast("string"), length, "0")


def format_compact_date(ts: ColumnLike) -> Column:
    """Format ``ts`` as ``yyyyMMdd``."""
    day = utc_date(ts)
    return _zero_pad(
        F.year(day).cast("long") * 10_000 + F.month(day) * 100 + F.day(day), 8
    )


def format_compact_time(ts: ColumnLike) -> Column:
    """Format ``ts`` as ``HHmm``."""
    return _zero_pad(hour_of_day(ts) * 100 + _minute_of_hour(ts), 4)


def format_compact_timestamp(ts: ColumnLike) -> Column:
    """Format ``ts`` as ``yyyyMMddHHmmss``."""
    return F.concat(
        format_compact_date(ts),
        format_compact_time(ts),
        _zero_pad(F.pmod(F.unix_seconds(ts), 60), 2),
    )


def format_minute(ts: ColumnLike) -> Column:
    """``yyyy-MM-dd HH:mm``."""
    time_of_day = F.concat_ws(
        ":", _zero_pad(hour_of_day(ts), 2), _zero_pad(_minute_of_hour(ts), 2)
    )
    return F.concat(utc_date(ts).cast("string"), F.lit(" "), time_of_day)


def make_utc_timestamp(day: Column, hour: Column, minute: Column) -> Column:
    """Build a timestamp from a UTC date, hour and minute."""
    return F.timestamp_seconds(
        F.unix_date(day).cast("long") * DAY + hour * HOUR + minute * MINUTE
    )


@cache
def parse_minute(column: str) -> Column:
    """The minute that ``yyyy-MM-dd HH:mm`` text names, else null. Nothing is trimmed or rolled over."""
    text = F.col(column)
    day = text.substr(1, 10).try_cast("date")
    minute_ts = make_utc_timestamp(
        day, text.substr(12, 2).try_cast("int"), text.substr(15, 2).try_cast("int")
    )
    return F.when(text.rlike(rf"\A{_MINUTE_PATTERN}\z"), minute_ts)
