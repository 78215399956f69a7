"""Tests for minute buckets, speed classes and the stores' string serialization."""

import pytest

from jamcast.functions.clock import minute_from_text, format_minute, parse_minute
from jamcast.functions.entries import bucket_entry
from jamcast.functions.spans import Span, collect_covering_spans
from jamcast.functions.speeds import class_to_congestion_status, speed_class
from jamcast.jobs.archive import import_store
from jamcast.operators import buckets
from jamcast.sources import schemas
from jamcast.sources.files import read_output
from tests.compare import assert_rows, select
from tests.tables import at, bucket_writes, create_df, minutes


def test_buckets_aggregate_complete_readings_and_drop_non_positive_sums(spark):
    readings = [
        ("a", 38, at("10:00:00")),
        ("a", 48, at("10:00:59.999999")),
        ("a", 15, at("10:01:00")),
        *[("still", 0, at("10:00:10"))] * 2,
        ("mixed", -5, at("10:00:10")),
        ("mixed", 20, at("10:00:10")),
        *[("fast", 2**31 - 1, at("10:00:10"))] * 2,
        (None, 50, at("10:00")),
        ("a", None, at("10:00")),
        ("a", 50, None),
    ]
    assert_rows(
        buckets.build_speed_buckets(
            create_df(spark, "monitor_id STRING, speed INT, ts TIMESTAMP", readings)
        ),
        [
            ("a", at("10:00"), 86, 2, 43.0),
            ("a", at("10:01"), 15, 1, 15.0),
            ("mixed", at("10:00"), 15, 2, 7.5),
            ("fast", at("10:00"), 2**32 - 2, 2, 2.0**31 - 1),
        ],
    )


def test_speed_class_boundaries_and_congestion_threshold(spark):
    expected = [
        (9.9, 0, "congested"),
        (10.0, 1, "congested"),
        (39.9, 3, "congested"),
        (40.0, 4, "clear"),
        (59.9, 5, "clear"),
        (60.0, 6, "clear"),
        (1e12, 6, "clear"),
        (None, None, None),
    ]
    speeds_df = create_df(spark, "speed DOUBLE", [row[:1] for row in expected])
    assert_rows(
        speeds_df.select(
            "speed",
            speed_class("speed"),
            class_to_congestion_status(speed_class("speed")),
        ),
        expected,
    )


def test_last_write_wins_and_malformed_write_drops_bucket(spark):
    writes_df = create_df(
        spark,
        schemas.WRITES,
        [
            (2, "20240603_00_3 ", "0901", "90_3"),
            (1, "20240603_00_3 ", "0901", "100_2"),
            (3, "20240603_0004", "0901", "100_2"),
            (4, "20240603_0004", "0901", "100_0"),
        ],
    )
    current_df = buckets.get_current_buckets(writes_df)
    assert_rows(current_df, [("00_3 ", at("09:01"), 90, 3, 2, 30.0)])
    assert_rows(
        current_df.select(*bucket_entry()), [("20240603_00_3 ", "0901", "90_3")]
    )


def test_import_store_quarantines_malformed_current_entries(
    spark, awkward_dir, tmp_path
):
    writes_df = spark.read.parquet(f"{awkward_dir}/bucket_writes.parquet")
    import_store(writes_df, f"{tmp_path}/table", f"{tmp_path}/quarantine")
    malformed_df = read_output(spark, f"{tmp_path}/quarantine")
    expected = select(
        awkward_dir, "SELECT write_id FROM standing_buckets WHERE avg_speed IS NULL"
    )
    assert_rows(malformed_df.select("write_id"), expected)
    assert_rows(
        malformed_df.select("reason").distinct(),
        [("bad_key",), ("bad_field",), ("bad_value",)],
    )


@pytest.mark.parametrize(
    ("totals", "expected"),
    [
        ([("a", at("10:00"), 50, 1), ("a", at("09:00"), 50, 1)], at("10:00")),
        ([("a", at("10:00"), 50, 1), ("b", at("10:00"), 0, 1)], at("10:00")),
        (
            [
                ("a", at("09:00"), 50, 1),
                ("a", at("10:00"), 50, 1),
                ("a", at("10:00"), 0, 1),
            ],
            at("09:00"),
        ),
        ([("a", at("10:00"), 0, 1)], None),
        ([], None),
    ],
)
def test_latest_minute_requires_valid_current_bucket(spark, totals, expected):
    assert (
        buckets.latest_minute(create_df(spark, schemas.WRITES, bucket_writes(totals)))
        == expected
    )


def test_filters_writes_by_span_across_midnight(spark):
    timestamps = [
        at("00:00") + minutes(offset) for offset in (-1441, -3, -2, -1, 0, 1, 2, 1439)
    ]
    writes_df = create_df(
        spark,
        schemas.WRITES,
        bucket_writes(
            (monitor, ts, 50, 1) for ts in timestamps for monitor in ("", "😀")
        ),
    )
    filtered_df = buckets.filter_writes_by_spans(
        writes_df, [Span.between(timestamps[2], timestamps[5])]
    )
    assert_rows(
        buckets.parse_writes(filtered_df).select("bucket_ts"), zip(timestamps[2:6] * 2)
    )


def test_filter_with_many_spans_keeps_matching_writes_and_skips_widest_gaps(spark):
    included_timestamps = [
        at("00:10") + minutes(offset) for offset in (0, 70, 140, 1000, 1070, 3000, 3070)
    ]
    spans = collect_covering_spans(
        create_df(spark, "ts TIMESTAMP", zip([*included_timestamps, None])), "ts"
    )
    excluded_ts = at("00:10") + minutes(2000)
    writes_df = create_df(
        spark,
        schemas.WRITES,
        bucket_writes(("a", ts, 50, 1) for ts in [*included_timestamps, excluded_ts]),
    )
    assert len(spans) == len(included_timestamps)
    assert_rows(
        buckets.parse_writes(buckets.filter_writes_by_spans(writes_df, spans)).select(
            "bucket_ts"
        ),
        zip(included_timestamps),
    )


def test_minute_parsing_requires_valid_timestamp_in_exact_format(spark):
    valid = ["2024-02-29 23:59", "0001-01-01 00:00", "1969-12-31 23:59"]
    invalid = [
        "2023-02-29 10:00",
        "2024-05-32 10:29",
        "2024-06-03 24:00",
        "2024-6-3 10:00",
        "2024-06-03 10:00\n",
        "",
    ]
    text_df = create_df(spark, "text STRING", zip(valid + invalid))
    round_trip_df = text_df.select("text", format_minute(parse_minute("text")))
    assert_rows(
        round_trip_df,
        [(text, text if text in valid else None) for text in valid + invalid],
    )
    for text in invalid:
        with pytest.raises(ValueError):
            minute_from_text(text)
