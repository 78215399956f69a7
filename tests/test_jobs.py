"""Tests for the batch jobs and CLI: persisted output, failure recovery and idempotency."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from jamcast import cli
from jamcast.jobs import archive, examples, prediction, publishing, training
from jamcast.operators.buckets import get_current_buckets
from jamcast.operators.examples import EXAMPLE_COLUMNS
from jamcast.plans import training as training_queries
from jamcast.plans.inputs import Inputs
from jamcast.sources import schemas
from jamcast.sources.files import get_current_edition_path, read_output
from jamcast.sources.keyed import KeyedTable
from jamcast.sources.stores import BucketStore, Locations, Stores
from jamcast.streaming import alerts, boards, ingest, serving
from tests.compare import assert_rows, to_sorted_rows, select
from tests.tables import (
    add_file_atomically,
    create_arrow_table,
    at,
    create_buckets_df,
    create_df,
    make_message,
    minutes,
    write_tables,
)

ROAD_MONITOR_IDS = ["r3", "r4", "r5", "r6", "r7"]
START, END = at("09:29"), at("10:29")
MONITOR_RELATIONS = [
    ("r5", ROAD_MONITOR_IDS),
    ("erratic", ["r3"]),
    ("silent", ROAD_MONITOR_IDS),
    ("bare", []),
]


def _generate_speeds():
    """Yield speeds for a road that is congested every other minute, and for one unpredictable monitor."""
    for j in range(61):
        yield from (
            (f"r{m}", START + minutes(j), (40 if j % 2 else 10) + m)
            for m in range(3, 8)
        )
        yield "erratic", START + minutes(j), 5 + 10 * (j % 7)


@pytest.fixture
def stores(spark, tmp_path):
    locations = Locations.under(str(tmp_path))
    add_file_atomically(
        Path(locations.relations),
        create_arrow_table(schemas.RELATIONS, MONITOR_RELATIONS),
    )
    return Stores(spark, locations)


@pytest.fixture
def filled(spark, stores):
    stores.buckets.put(
        create_buckets_df(spark, [(*row, 1) for row in _generate_speeds()])
    )
    return stores


def _read_report_lines(spark, path):
    content = b"".join(
        file.read_bytes()
        for file in sorted(Path(get_current_edition_path(spark, path)).glob("part-*"))
    )
    assert content.endswith(b"\r\n") and content.count(b"\n") == content.count(b"\r\n")
    return content.decode().splitlines()


def test_models_above_accuracy_threshold_are_published_and_used_for_prediction(
    spark, filled
):
    filled.registry.seed(
        create_df(
            spark, schemas.REGISTRY, [("r5", "models/old"), ("erratic", "models/kept")]
        )
    )
    for _ in range(2):
        result_df = training.train(spark, filled.locations)
    assert_rows(
        result_df.selectExpr(
            "target_id", "n_train + n_test", "status", "model_path", "accuracy = 1"
        ),
        [
            ("r5", 58, "published", "models/r5_20240603102900", True),
            ("erratic", 58, "rejected", "models/kept", False),
            ("silent", 0, "skipped", None, None),
            ("bare", 0, "skipped", None, None),
        ],
    )
    published_df = result_df.where("status = 'published'").select(
        "model_path", "coefficients"
    )
    assert_rows(
        filled.models.read().select(*published_df.columns), to_sorted_rows(published_df)
    )
    lines = _read_report_lines(spark, f"{filled.locations.report}/text")
    assert [line.startswith("(") for line in lines] == ([True] * 58 + [False]) * 2

    prediction.predict(spark, filled.locations, "2024-06-03 10:29")
    assert prediction.predict(spark, filled.locations).count() == len(MONITOR_RELATIONS)
    assert_rows(
        filled.predictions.read(),
        [("2024-06-03 10:29", "r5", "1.0"), ("2024-06-03 10:30", "r5", "4.0")],
    )


def test_training_respects_time_lookback_and_threshold_arguments(spark, filled):
    result_df = training.train(
        spark, filled.locations, at("10:00"), lookback=20, min_accuracy=1.0
    )
    assert_rows(
        result_df.where("target_id = 'r5'").selectExpr("n_train + n_test", "status"),
        [(18, "rejected")],
    )
    assert_rows(filled.registry.read(), [])
    with pytest.raises(ValueError, match="lookback"):
        training.train(spark, filled.locations, lookback=1)


def test_reordering_related_ids_invalidates_model(spark, filled, tmp_path):
    training.train(spark, filled.locations)
    relations_path = tmp_path / "lists.jsonl"
    updated_stores = Stores(
        spark, Locations.under(str(tmp_path), relations=str(relations_path))
    )
    for related_ids, n_usable in [(ROAD_MONITOR_IDS, 1), (ROAD_MONITOR_IDS[::-1], 0)]:
        relations_path.write_text(
            json.dumps({"target_id": "r5", "related_ids": related_ids})
        )
        assert updated_stores.current_models().count() == n_usable


def test_prediction_rejects_invalid_minute(spark, stores):
    with pytest.raises(ValueError):
        prediction.predict(spark, stores.locations, "2024-05-32 10:29")
    assert not stores.predictions.exists()


def test_failure_before_registry_upsert_keeps_previous_model_active(
    spark, stores, monkeypatch
):
    runs = [
        ("r5", "08:00", 0.9),
        ("r5", "09:00", 0.61),
        ("r5", "10:00", 0.6),
        ("erratic", "10:00", 0.4),
    ]
    candidates_df = create_df(
        spark,
        schemas.CANDIDATES,
        [
            (run_id, target, at(time), accuracy, [[accuracy]])
            for run_id, (target, time, accuracy) in enumerate(runs)
        ],
    )
    stores.registry.seed(create_df(spark, schemas.REGISTRY, [("r5", "models/old")]))
    original_upsert = KeyedTable.upsert

    def fail_on_registry_upsert(table, *args):
        if table.path == stores.locations.registry:
            raise InterruptedError
        return original_upsert(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_registry_upsert)
        publishing.publish_candidates(candidates_df, stores.locations)
    assert_rows(stores.registry.read(), [("r5", "models/old")])

    publishing.publish_candidates(candidates_df, stores.locations)
    assert_rows(stores.registry.read(), [("r5", "models/r5_20240603090000")])
    assert_rows(
        stores.models.read().select("model_path", "coefficients"),
        [("models/r5_20240603080000", [[0.9]]), ("models/r5_20240603090000", [[0.61]])],
    )


def test_training_report_round_trips_examples_and_accuracies(spark, awkward_dir):
    lines = (
        training_queries.training_report(spark, awkward_dir)
        .orderBy("target_id", "line_no")
        .collect()
    )
    expected = select(
        awkward_dir,
        """SELECT target_id, list([[label], features] ORDER BY anchor_ts),
                  (SELECT arg_max(coalesce(accuracy, 'NaN'), (trained_at, run_id))
                   FROM candidate_models c WHERE c.target_id = e.target_id)
           FROM examples e WHERE in_lookback GROUP BY target_id""",
    )
    assert {line.target_id for line in lines} == {target for target, *_ in expected}
    for target, expected_examples, accuracy in expected:
        target_lines = [line for line in lines if line.target_id == target]
        assert [line.line_no for line in target_lines] == list(
            range(1, len(target_lines) + 1)
        )
        parsed = [
            json.loads(f"[{line.line[1:-1]}]")
            for line in target_lines[: len(expected_examples)]
        ]
        assert [[[label], features] for label, features in parsed] == expected_examples
        assert [
            str(float(line.line)) for line in target_lines[len(expected_examples) :]
        ] == [str(accuracy)] * (accuracy is not None)


def test_decode_topic_quarantines_invalid_messages(spark, awkward_dir, tmp_path):
    archive.decode_topic(
        Inputs(spark, awkward_dir).read("speed_messages"), str(tmp_path)
    )
    quarantine_df = spark.read.parquet(
        f"{get_current_edition_path(spark, str(tmp_path))}/table=quarantine"
    )
    expected = select(
        awkward_dir,
        "SELECT message_id, payload, status FROM decoded_messages WHERE status != 'ok'",
    )
    assert_rows(quarantine_df.select("message_id", "payload", "status"), expected)


def test_read_bucket_table_filters_by_day_and_monitor(spark, tmp_path):
    rows = [
        (1, "a", 50, at("23:59")),
        (2, "b", 50, at("23:59")),
        (3, "a", 70, at("00:00", "2024-06-04")),
    ]
    readings_df = create_df(
        spark, schemas.READINGS, [*rows, (4, "a", None, at("10:00"))]
    )
    archive.aggregate_archive(readings_df, f"{tmp_path}/table", f"{tmp_path}/aside")
    day = date(2024, 6, 3)
    monitors_df = create_df(spark, "monitor_id STRING", [("a",)])
    assert_rows(
        archive.read_bucket_table(spark, f"{tmp_path}/table", day, day, monitors_df),
        [("a", at("23:59"), 50, 1, 50.0, 5, day)],
    )
    assert_rows(
        read_output(spark, f"{tmp_path}/aside").select("reading_id", "reason"),
        [(4, "no_speed")],
    )


def test_store_upserts_are_idempotent(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    stores = Stores(spark, inputs.locations("buckets", "models", "registry"))
    bucket_store = BucketStore(spark, f"{tmp_path}/buckets")
    snapshots = []
    for _ in range(2):
        bucket_store.seed_from_log(inputs.writes)
        archive.backfill(
            inputs.read("speed_messages"), bucket_store, f"{tmp_path}/quarantine"
        )
        prediction.upsert_requested_forecasts(
            inputs.read("forecast_requests"), stores.locations
        )
        quarantine_paths = (
            f"{tmp_path}/quarantine",
            f"{stores.locations.quarantine}/unscored_requests",
        )
        tables = [
            bucket_store.read(),
            stores.predictions.read(),
            *(read_output(spark, path) for path in quarantine_paths),
        ]
        snapshots.append([to_sorted_rows(table) for table in tables])
    assert all(snapshots[0]) and snapshots[0] == snapshots[1]


def test_incremental_examples_refresh_matches_full_rebuild(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    built_at = at("23:55", "2025-03-10")
    table = examples.examples_table(spark, f"{tmp_path}/examples")
    examples.build_examples(table, inputs.writes, inputs.relations, before=built_at)
    assert not examples.refresh_examples(
        table, inputs.writes, inputs.relations, since=built_at
    ).isEmpty()
    assert_rows(table.read(), to_sorted_rows(inputs.examples.select(*EXAMPLE_COLUMNS)))
    assert examples.refresh_examples(
        table, inputs.writes, inputs.relations, since=built_at
    ).isEmpty()


def test_cli_runs_pipeline_end_to_end(spark, stores, tmp_path, capsys):
    def run_cli(command, *options):
        cli.main([command, "--root", str(tmp_path), *map(str, options)])

    readings = [
        (n, monitor, speed, ts - minutes(0.5))
        for n, (monitor, ts, speed) in enumerate(_generate_speeds())
    ]
    add_file_atomically(
        tmp_path / "readings",
        create_arrow_table(schemas.READINGS, [*readings, (-1, None, 50, START)]),
    )
    request_rows = [(1, "r5", "2024-06-03 10:29", END), (2, "r5", "soon", END)]
    add_file_atomically(
        tmp_path / "requests", create_arrow_table(schemas.REQUESTS, request_rows)
    )
    topic_args = ["--topic", tmp_path / "topic"]
    request_args = ["--requests", tmp_path / "requests"]

    run_cli("publish", *topic_args, "--readings", tmp_path / "readings", "--drain")
    run_cli("ingest", *topic_args, "--drain")
    run_cli("train", "--at", "2024-06-03 10:29")
    run_cli("predict", "--minute", "2024-06-03 10:30")
    run_cli("backfill", *topic_args)
    run_cli("cycle", *topic_args)
    run_cli("answer", *request_args, "--output", tmp_path / "answers")
    run_cli("serve", *request_args, "--output", tmp_path / "served", "--drain")
    run_cli("predict", "--minute", "2024-06-03 10:29")
    run_cli("stream", "alerts", *topic_args, "--output", tmp_path / "alerts", "--drain")
    run_cli(
        "stream",
        "forecasts",
        *topic_args,
        "--output",
        tmp_path / "forecasts",
        "--drain",
    )
    run_cli("board", "status", "--output", tmp_path / "status", "--drain")
    run_cli("board", "outcomes", "--output", tmp_path / "outcomes", "--drain")
    run_cli("compact", "buckets", "--output", tmp_path / "compact")

    assert "published" in capsys.readouterr().out
    assert spark.read.parquet(f"{stores.locations.quarantine}/readings").count() == 1
    assert stores.models.read().count() == 1
    assert_rows(
        stores.predictions.read(),
        [("2024-06-03 10:29", "r5", "1.0"), ("2024-06-03 10:30", "r5", "4.0")],
    )
    assert (
        alerts.alerts_table(spark, f"{tmp_path}/alerts")
        .read()
        .where("monitor_id = 'r5'")
        .count()
        == 61
    )
    assert (
        serving.forecasts_table(spark, f"{tmp_path}/forecasts")
        .read()
        .where("model_path IS NOT NULL")
        .count()
        == 61
    )
    assert boards.read_status_board(spark, f"{tmp_path}/status").count() == 6
    assert_rows(
        boards.outcomes_table(spark, f"{tmp_path}/outcomes").read().select("status"),
        zip(["right", "pending"]),
    )
    responses_df = read_output(spark, f"{tmp_path}/answers").select(
        "request_id", "table", "verdict"
    )
    assert_rows(responses_df, [(1, "predictions", "congested"), (2, "rejects", None)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/served").select("request_id", "verdict"),
        [(1, "congested")],
    )
    assert BucketStore(spark, f"{tmp_path}/compact").log().count() == len(readings)


def test_reverse_order_replay_with_default_settings_accounts_for_all_readings(
    spark, stores, sample_dir, tmp_path
):
    reversed_readings = pq.read_table(f"{sample_dir}/speed_readings.parquet").sort_by(
        [("reading_id", "descending")]
    )
    options = ["--root", str(tmp_path), "--topic", f"{tmp_path}/topic", "--drain"]
    for batch in (
        reversed_readings[: len(reversed_readings) // 2],
        reversed_readings[len(reversed_readings) // 2 :],
    ):
        cli.main(
            [
                "publish",
                *options,
                "--readings",
                add_file_atomically(tmp_path / "readings", batch),
            ]
        )
        cli.main(["ingest", *options])

    stored_df = get_current_buckets(stores.buckets.writes())
    dropped_df = ingest.ingested_totals_table(spark, stores.locations).removed()
    n_aggregated = sum(
        df.groupBy().sum("vehicle_count").first()[0] for df in (stored_df, dropped_df)
    )
    n_missing_ts = (
        ingest.read_quarantine(spark, stores.locations)
        .where("reason = 'no_time'")
        .count()
    )
    n_incomplete = spark.read.parquet(f"{stores.locations.quarantine}/readings").count()
    assert n_missing_ts > 0 and n_aggregated + n_missing_ts + n_incomplete == len(
        reversed_readings
    )
    assert stores.buckets.latest_minute() <= max(
        reversed_readings["ts"].drop_null().to_pylist()
    ) + minutes(1)


def test_pipeline_handles_thirteen_digit_speed_sum(spark, tmp_path):
    messages = [make_message(0, "a", 50, at("00:00") + minutes(n)) for n in range(5)]
    messages += [make_message(0, "a", 2**31 - 1, at("00:05"))] * 466
    data_dir = write_tables(
        tmp_path, speed_messages=messages, monitor_relations=[("a", ["a"])]
    )
    summary_df = training_queries.ingest_train_forecast(spark, data_dir)
    assert_rows(summary_df.select("n_examples", "anchor_ts"), [(6, at("00:07"))])


def test_cli_runs_query(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "query",
            "forecast_confusion_matrix",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert read_output(spark, str(tmp_path)).count() == 49


def test_cli_rejects_invalid_minute(capsys):
    with pytest.raises(SystemExit):
        cli.main(["predict", "--root", "unused", "--minute", "2024-06-03 24:00"])
    assert "yyyy-MM-dd HH:mm" in capsys.readouterr().err
