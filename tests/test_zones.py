"""Tests for local-time stores and requests across both daylight saving time (DST) transitions."""

from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from jamcast import cli
from jamcast.functions.spans import Span
from jamcast.functions.zones import local_to_utc, parse_local_minute
from jamcast.jobs import prediction, training
from jamcast.sources import schemas
from jamcast.sources.stores import Locations, Stores
from jamcast.sources.topics import FolderTopic
from jamcast.streaming.ingest import start_ingest
from jamcast.streaming.runner import DRAIN, await_queries
from tests.compare import assert_rows
from tests.tables import (
    add_file_atomically,
    create_arrow_table,
    at,
    bucket_writes,
    create_df,
    make_message,
    minutes,
)

NEW_YORK = "America/New_York"
SPRING, AUTUMN = "2025-03-09", "2025-11-02"


@pytest.fixture
def stores(spark, tmp_path):
    add_file_atomically(
        tmp_path / "relations", create_arrow_table(schemas.RELATIONS, [("a", ["a"])])
    )
    return Stores(spark, Locations.under(str(tmp_path)), NEW_YORK)


@pytest.mark.parametrize("zone", [NEW_YORK, "Australia/Lord_Howe", "Asia/Shanghai"])
def test_local_to_utc_returns_latest_matching_instant(spark, zone):
    timestamps = [
        datetime(2025, 1, 1, tzinfo=UTC) + minutes(15 * n) for n in range(365 * 96)
    ]
    utc_by_local_time = {
        ts.astimezone(ZoneInfo(zone)).replace(tzinfo=UTC): ts for ts in timestamps
    }
    local_times = timestamps[96:-96]
    actual_df = create_df(spark, "shown TIMESTAMP", zip(local_times)).withColumn(
        "meant", local_to_utc(F.col("shown"), zone)
    )
    assert_rows(actual_df, [(ts, utc_by_local_time.get(ts)) for ts in local_times])


def test_parse_local_minute_resolves_ambiguous_and_rejects_nonexistent_times():
    assert parse_local_minute(f"{AUTUMN} 01:30", NEW_YORK) == at("06:30", AUTUMN)
    with pytest.raises(ValueError, match="skip"):
        parse_local_minute(f"{SPRING} 02:30", NEW_YORK)


def test_rejects_unknown_time_zone(spark, stores):
    with pytest.raises(ValueError, match="Mars/Olympus"):
        training.train(spark, stores.locations, zone="Mars/Olympus")
    with pytest.raises(SystemExit):
        cli.main(["predict", "--root", "unused", "--zone", "America"])


def test_dst_overlap_keeps_later_bucket_regardless_of_arrival_order(
    spark, stores, tmp_path
):
    earlier_ts = at("05:29:30", AUTUMN)
    later_ts = at("06:29:30", AUTUMN)
    for speed, received_at, expected_value in [
        (70, later_ts, "70_1"),
        (20, earlier_ts, "70_1"),
        (-70, later_ts, "20_1"),
    ]:
        batch = create_arrow_table(
            schemas.MESSAGES, [make_message(0, "a", speed, received_at)]
        )
        topic = FolderTopic(add_file_atomically(tmp_path / "topic", batch))
        await_queries(
            start_ingest(topic.stream(spark), stores.locations, DRAIN, zone=NEW_YORK)
        )
        assert_rows(stores.buckets.read(), [("20251102_a", "0130", expected_value)])
    expected_ts = at("06:30", AUTUMN)
    assert_rows(
        stores.buckets.within([Span.between(expected_ts, expected_ts)]).select(
            "bucket_ts"
        ),
        [(expected_ts,)],
    )


def test_training_and_prediction_use_elapsed_minutes_across_dst_gap(spark, stores):
    local_times = [
        at(start_time, SPRING) + minutes(n)
        for start_time in ("01:30", "03:00")
        for n in range(30)
    ]
    totals = [
        ("a", local_time, 45 if n % 2 else 15, 1)
        for n, local_time in enumerate(local_times)
    ]
    totals.append(("a", at("02:30", SPRING), 99, 1))
    stores.buckets.seed_from_log(
        create_df(spark, schemas.WRITES, bucket_writes(totals))
    )
    training_results_df = training.train(spark, stores.locations, zone=NEW_YORK)
    assert_rows(
        training_results_df.selectExpr("n_train + n_test", "model_path"),
        [(58, "models/a_20250309072900")],
    )
    forecast_df = prediction.predict(
        spark, stores.locations, f"{SPRING} 03:00", zone=NEW_YORK
    )
    assert_rows(
        forecast_df.select("anchor_ts", "n_missing"), [(at("07:00", SPRING), 0)]
    )
    assert_rows(stores.predictions.read(), [(f"{SPRING} 03:00", "a", "1.0")])
