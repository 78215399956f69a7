"""Serialization and parsing of entries in the two key-value stores.

=========== ==================== ========= =================
store       key                  field     value
=========== ==================== ========= =================
buckets     ``yyyyMMdd_<id>``    ``HHmm``  ``<sum>_<count>``
predictions ``yyyy-MM-dd HH:mm`` target id class, as ``2.0``
=========== ==================== ========= =================

The parsers read the columns ``hash_key``, ``hash_field`` and ``hash_value`` and return null for
malformed input. Stored dates and times are local to the time zone ``zone``.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from jamcast.functions.clock import (
    make_utc_timestamp,
    format_compact_date,
    format_minute,
    format_compact_time,
)
from jamcast.functions.columns import ColumnLike
from jamcast.functions.speeds import N_CLASSES
from jamcast.functions.zones import UTC_ZONE, local_to_utc, utc_to_local

ENTRY_KEY = ("hash_key", "hash_field")
DAY_PREFIX_LENGTH = len("yyyyMMdd_")

# Validation patterns for bucket entries. Sum and count must be nonzero and have at most twelve digits.
_BUCKET_KEY_PATTERN = r"\A(?!0000)[0-9]{8}_"
_BUCKET_FIELD_PATTERN = r"\A(?:[01][0-9]|2[0-3])[0-5][0-9]\z"
_BUCKET_VALUE_PATTERN = r"\A(?!0+_)[0-9]{1,12}_(?!0+\z)[0-9]{1,12}\z"

# Flag column for entries serialized from internally computed totals. Their values are valid at any size.
COMPUTED_COLUMN = "computed"


def bucket_hash_key(ts: ColumnLike = "bucket_ts") -> Column:
    """Build the hash key for a monitor's buckets on the date of ``ts``."""
    return F.concat_ws("_", format_compact_date(ts), "monitor_id").alias("hash_key")


@cache
def bucket_entry(zone: str = UTC_ZONE) -> tuple[Column, Column, Column]:
    """Serialize a typed bucket to key, field and value columns."""
    return (
        bucket_hash_key(utc_to_local("bucket_ts", zone)),
        format_compact_time(utc_to_local("bucket_ts", zone)).alias("hash_field"),
        F.concat_ws("_", "speed_sum", "vehicle_count").alias("hash_value"),
    )


@cache
def prediction_entry(zone: str = UTC_ZONE) -> tuple[Column, Column, Column]:
    """Serialize a prediction to key, field and value columns."""
    return (
        format_minute(utc_to_local("anchor_ts", zone)).alias("hash_key"),
        F.col("target_id").alias("hash_field"),
        F.col("predicted_class").cast("double").cast("string").alias("hash_value"),
    )


def parse_entry_monitor_id() -> Column:
    """Extract the monitor id from a bucket key: everything after the date prefix, including any underscores."""
    return F.substr("hash_key", F.lit(DAY_PREFIX_LENGTH + 1))


def parse_entry_date() -> Column:
    """Parse the date from a bucket key."""
    key = F.col("hash_key")
    date_text = F.concat_ws("-", key.substr(1, 4), key.substr(5, 2), key.substr(7, 2))
    return F.when(key.rlike(_BUCKET_KEY_PATTERN), date_text.try_cast("date"))


@cache
def entry_minute(zone: str = UTC_ZONE) -> Column:
    """Parse the minute timestamp from a bucket entry's key and field."""
    field = F.col("hash_field")
    hhmm = field.try_cast("int")
    local_ts = F.when(
        field.rlike(_BUCKET_FIELD_PATTERN),
        make_utc_timestamp(parse_entry_date(), F.floor(hhmm / 100), hhmm % 100),
    )
    return local_to_utc(local_ts, zone)


def is_valid_bucket_value(marked: bool = False) -> Column:
    """Check whether a bucket value is well-formed. Set ``marked`` if the input has ``COMPUTED_COLUMN``."""
    well_formed = F.col("hash_value").rlike(_BUCKET_VALUE_PATTERN)
    return (
        (F.col(COMPUTED_COLUMN) & F.isnotnull("hash_value")) | well_formed
        if marked
        else well_formed
    ).eqNullSafe(True)


@cache
def entry_totals(marked: bool = False) -> tuple[Column, Column]:
    """Parse the speed sum and vehicle count from a bucket entry."""
    value = F.when(is_valid_bucket_value(marked), F.col("hash_value"))
    return F.substring_index(value, "_", 1).cast("long"), F.substring_index(
        value, "_", -1
    ).cast("long")


@cache
def bucket_defect() -> Column:
    """Return the first validation error (``bad_key``, ``bad_field`` or ``bad_value``), or null for a valid entry."""
    return (
        F.when(parse_entry_date().isNull(), "bad_key")
        .when(
            ~F.col("hash_field").rlike(_BUCKET_FIELD_PATTERN).eqNullSafe(True),
            "bad_field",
        )
        .when(~is_valid_bucket_value(), "bad_value")
    )


def parse_predicted_class() -> Column:
    """Parse the class from a prediction entry."""
    value = F.col("hash_value")
    return F.when(
        value.isin([f"{class_id}.0" for class_id in range(N_CLASSES)]),
        value.substr(1, 1).try_cast("int"),
    )
