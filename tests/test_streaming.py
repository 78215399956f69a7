"""Tests for streaming jobs with restarts, replayed micro-batches and out-of-order input."""

import time
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path
from threading import Thread
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from jamcast.plans import streams
from jamcast.plans.catalog import sql_definitions
from jamcast.plans.inputs import TABLES, Inputs
from jamcast.sources import schemas
from jamcast.sources.files import stream_table
from jamcast.sources.stores import Locations, Stores
from jamcast.streaming import (
    alerts,
    boards,
    corrections,
    ingest,
    service,
    serving,
    sessions,
)
from jamcast.streaming.runner import (
    DRAIN,
    BatchTrigger,
    catch_up,
    running,
    await_queries,
)
from tests.compare import (
    assert_rows,
    assert_same_table,
    to_sorted_rows,
    run_sql,
    select,
)
from tests.overlap import submit_for_selected_tests
from tests.tables import (
    add_file_atomically,
    create_arrow_table,
    at,
    bucket_writes,
    make_message,
    minutes,
)

N_PARTS = 3


class StreamingJobHarness:
    """Manage a streaming job's directories, write its input and simulate failures."""

    def __init__(self, spark, base_dir: Path) -> None:
        self.spark, self.folder = spark, base_dir
        self.output = f"{base_dir}/output"
        self.checkpoint = f"{base_dir}/checkpoints"
        self.locations = Locations.under(str(base_dir))

    def stream(self, table_name: str = "speed_messages"):
        return stream_table(
            self.spark, f"{self.folder}/{table_name}", TABLES[table_name]
        )

    def deliver(self, rows: list[tuple], table_name: str = "speed_messages") -> None:
        add_file_atomically(
            self.folder / table_name, create_arrow_table(TABLES[table_name], rows)
        )

    def drain(self, start_query: Callable, table_name: str = "speed_messages") -> None:
        await_queries(
            start_query(self.stream(table_name), self.output, self.checkpoint, DRAIN)
        )

    def forget_last_batch(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash between a batch's writes and its commit."""
        for commits_dir in self.folder.rglob("commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for file in [
                commits_dir / str(last_batch_id),
                *commits_dir.glob(f".{last_batch_id}.*"),
            ]:
                file.unlink()

    def feed_in_parts(
        self,
        data_dir: str,
        table_names: Sequence[str],
        run_job: Callable,
        sort_column: str | None = None,
    ) -> object:
        """Write tables in chunks, call ``run_job`` after each, replay the middle batch and return the last result."""
        tables = {
            name: pq.read_table(f"{data_dir}/{name}.parquet") for name in table_names
        }
        for chunk_index in range(N_PARTS):
            for name, table in tables.items():
                chunk_size = table.num_rows // N_PARTS + 1
                add_file_atomically(
                    self.folder / name,
                    (table.sort_by(sort_column) if sort_column else table).slice(
                        chunk_index * chunk_size, chunk_size
                    ),
                )
            result = run_job()
            if chunk_index == 1:
                self.forget_last_batch()
                run_job()
        return result


@pytest.fixture
def job(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def _wait_until(condition: Callable[[], object]) -> None:
    deadline = time.monotonic() + 300
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def _run_ingest(job: StreamingJobHarness, _: Inputs) -> DataFrame:
    await_queries(ingest.start_ingest(job.stream(), job.locations, DRAIN))
    return Stores(job.spark, job.locations).buckets.read()


def _run_rolling_forecast(job: StreamingJobHarness, data: Inputs) -> DataFrame:
    job.drain(
        lambda messages_df, *args: serving.start_rolling_forecast(
            messages_df, data.relations, data.models, *args
        )
    )
    return serving.forecasts_table(job.spark, job.output).read()


def _run_request_serving(job: StreamingJobHarness, data: Inputs) -> DataFrame:
    table_by_store = {
        "relations": "monitor_relations",
        "buckets": "bucket_writes",
        "models": "saved_models",
    }
    locations = replace(
        job.locations,
        **{
            store: data.path(table_name) for store, table_name in table_by_store.items()
        },
    )
    await_queries(
        serving.start_request_serving(
            job.stream("forecast_requests"), locations, job.output, DRAIN
        )
    )
    return serving.answers_table(job.spark, job.output).read()


def _run_outcomes(job: StreamingJobHarness, _: Inputs) -> DataFrame:
    job.drain(
        partial(boards.start_outcomes, job.stream("prediction_writes")), "bucket_writes"
    )
    return boards.outcomes_table(job.spark, job.output).read()


def _run_status_board(job: StreamingJobHarness, _: Inputs) -> DataFrame:
    job.drain(boards.start_status_board, "bucket_writes")
    return boards.read_status_board(job.spark, job.output)


def _make_topic_runner(start_query: Callable, get_output_table: Callable) -> Callable:
    def run_job(job: StreamingJobHarness, _: Inputs) -> DataFrame:
        job.drain(start_query)
        return get_output_table(job.spark, job.output).read()

    return run_job


class StreamingScenario(NamedTuple):
    """A job runner, its reference SQL query and its input tables. Input order is random unless ``order`` is set."""

    run: Callable[[StreamingJobHarness, Inputs], DataFrame]
    query: str
    tables: tuple[str, ...] = ("speed_messages",)
    order: str | None = None


_run_alerts = _make_topic_runner(alerts.start_alerts, alerts.alerts_table)
_run_sessions = _make_topic_runner(sessions.start_sessions, sessions.sessions_table)
_run_corrections = _make_topic_runner(
    corrections.start_late_corrections, corrections.corrected_table
)
_run_deduplication = _make_topic_runner(
    corrections.start_deduplicated_buckets, ingest.totals_table
)

SCENARIOS = {
    "requests": StreamingScenario(
        _run_request_serving, "stream_request_serving", ("forecast_requests",)
    ),
    "forecasts": StreamingScenario(_run_rolling_forecast, "stream_rolling_forecast"),
    "forecasts in order": StreamingScenario(
        _run_rolling_forecast, "stream_rolling_forecast", order="received_at"
    ),
    "alerts": StreamingScenario(_run_alerts, "stream_congestion_alerts"),
    "alerts in order": StreamingScenario(
        _run_alerts, "stream_congestion_alerts", order="received_at"
    ),
    "sessions": StreamingScenario(_run_sessions, "stream_reporting_sessions"),
    "sessions in order": StreamingScenario(
        _run_sessions, "stream_reporting_sessions", order="received_at"
    ),
    "status": StreamingScenario(
        _run_status_board, "stream_monitor_status", ("bucket_writes",)
    ),
    "status in order": StreamingScenario(
        _run_status_board, "stream_monitor_status", ("bucket_writes",), "write_id"
    ),
    "outcomes": StreamingScenario(
        _run_outcomes,
        "stream_forecast_outcomes",
        ("prediction_writes", "bucket_writes"),
    ),
    "corrections": StreamingScenario(_run_corrections, "stream_late_corrections"),
    "deduplication": StreamingScenario(
        _run_deduplication, "stream_deduplicated_buckets"
    ),
    "sliding": StreamingScenario(
        _make_topic_runner(ingest.start_sliding_speed, ingest.sliding_table),
        "stream_sliding_speed",
    ),
    "ingest": StreamingScenario(_run_ingest, "ingest_speed_stream"),
}


class TestRestartsAndReplays:
    @pytest.fixture(scope="class")
    @classmethod
    def finished(cls, request, spark, awkward_dir, tmp_path_factory):
        """Run each scenario on chunks of the edge-case tables and provide its harness and final output."""
        root_dir = tmp_path_factory.mktemp("scenarios")

        def run_scenario(name):
            job = StreamingJobHarness(spark, root_dir / name)
            scenario = SCENARIOS[name]
            run_job = partial(scenario.run, job, Inputs(spark, awkward_dir))
            return job, job.feed_in_parts(
                awkward_dir, scenario.tables, run_job, scenario.order
            )

        yield from submit_for_selected_tests(request, run_scenario)

    @pytest.mark.parametrize("name", SCENARIOS)
    def test_batch_boundaries_do_not_change_the_result(
        self, name, finished, awkward_dir
    ):
        _, actual_df = finished[name].result()
        expected = run_sql(awkward_dir, sql_definitions()[SCENARIOS[name].query])
        assert_same_table(actual_df.select(*expected.column_names), expected)

    @pytest.mark.parametrize("name", ["ingest"])
    def test_restart_without_new_input_writes_nothing(self, name, finished):
        job, _ = finished[name].result()
        files_before = set(job.folder.rglob("*.parquet"))
        await_queries(ingest.start_ingest(job.stream(), job.locations, DRAIN))
        assert set(job.folder.rglob("*.parquet")) == files_before

    @pytest.mark.parametrize("name", ["ingest"])
    def test_each_invalid_message_is_quarantined_once(
        self, name, finished, spark, awkward_dir
    ):
        job, _ = finished[name].result()
        assert_rows(
            spark.read.parquet(f"{job.locations.quarantine}/messages").select(
                "message_id", "payload", "reason"
            ),
            select(
                awkward_dir,
                "SELECT message_id, payload, status FROM decoded_messages WHERE status != 'ok'",
            ),
        )

    @pytest.mark.parametrize("name", ["requests"])
    def test_requests_are_answered_once_and_invalid_requests_quarantined(
        self, name, finished, spark, awkward_dir
    ):
        job, answers_df = finished[name].result()
        writes_df = serving.answers_table(spark, job.output).log()
        assert (
            writes_df.select("request_id", "write_id").distinct().count()
            == answers_df.count()
        )
        assert_rows(
            serving.rejected_requests_table(spark, job.locations)
            .read()
            .select("request_id", "problem"),
            select(
                awkward_dir,
                """SELECT request_id, if(anchor_ts IS NULL, 'bad_time', 'unknown_target')
                   FROM requests LEFT JOIN monitor_relations USING (target_id)
                   WHERE anchor_ts IS NULL OR related_ids IS NULL""",
            ),
        )


def test_status_board_falls_back_to_latest_valid_bucket_regardless_of_age(spark, job):
    earlier_buckets = [("near", at("09:58"), 20, 1), ("far", at("02:00"), 30, 1)]
    latest_buckets = [
        (monitor_id, at("10:00"), 50, 1)
        for monitor_id in ("near", "far", "gone", "fine")
    ]
    zeroed_buckets = [
        (monitor_id, at("10:00"), 0, 0) for monitor_id in ("near", "far", "gone")
    ]
    writes = bucket_writes(earlier_buckets + latest_buckets + zeroed_buckets)
    for batch in (writes[: -len(zeroed_buckets)], writes[-len(zeroed_buckets) :]):
        job.deliver(batch, "bucket_writes")
        job.drain(boards.start_status_board, "bucket_writes")
    assert_rows(
        boards.read_status_board(spark, job.output).select(
            "monitor_id", "verdict", "minutes_stale"
        ),
        [("near", "congested", 2), ("far", "congested", 480), ("fine", "clear", 0)],
    )
    updated_df = (
        boards.status_table(spark, job.output).generation().log().where("write_id = 1")
    )
    assert_rows(updated_df.select("monitor_id"), zip(["near", "far", "gone"]))


def test_alert_persists_across_reporting_gaps_and_is_written_once(spark, job):
    for message_id, (speed, received_time) in enumerate(
        [(10, "10:00"), ("fog", "11:00"), (20, "12:00"), (60, "15:00")]
    ):
        job.deliver([make_message(message_id, "a", speed, at(received_time))])
        job.drain(alerts.start_alerts)
    assert_rows(
        alerts.alerts_table(spark, job.output)
        .log()
        .select("bucket_ts", "verdict", "previous_alert_ts"),
        [(at("10:01"), "congested", None), (at("15:01"), "clear", at("10:01"))],
    )


def test_bucket_updated_across_batches_emits_one_alert(spark, job):
    query = alerts.start_alerts(
        job.stream(), job.output, job.checkpoint, BatchTrigger("100 milliseconds")
    )
    with running(query):
        for readings in [[("a", 10), ("b", 10)], [("a", 20), ("b", 90)], [("a", 30)]]:
            job.deliver(
                [make_message(0, *reading, at("10:00:30")) for reading in readings]
            )
            catch_up(query)
        job.deliver([make_message(0, "c", 10, at("10:01"))])
        catch_up(query)
    output_table = alerts.alerts_table(spark, job.output)
    assert_rows(output_table.log().select("monitor_id", "avg_speed"), [("a", 20.0)])

    for _ in range(2):
        job.drain(alerts.start_alerts)
    assert_rows(
        output_table.log().select("monitor_id", "avg_speed"), [("a", 20.0), ("c", 10.0)]
    )
    state_log_df = alerts.states_table(spark, job.checkpoint).generation().log()
    assert_rows(
        state_log_df.select("monitor_id", "write_id").distinct().drop("write_id"),
        zip("ac"),
    )


def test_first_batch_keeps_readings_regardless_of_event_time(spark, job):
    event_times = [at("23:59:30", "1969-12-31"), at("10:00", "1901-01-01"), at("10:00")]
    job.deliver(
        [
            make_message(0, "a", 50, at("10:00"), sent=event_time)
            for event_time in event_times
        ]
    )
    job.drain(ingest.start_closed_buckets)
    closed_buckets_df = (
        spark.read.schema(schemas.BUCKETS).parquet(job.output).select("bucket_ts")
    )
    assert_rows(closed_buckets_df, [(at("23:59", "1969-12-31"),), (event_times[1],)])


def test_closed_buckets_are_appended_once_and_late_readings_dropped(spark, job, caplog):
    batches = [
        ([(38, "10:00:00"), (48, "10:00:59"), (15, "10:01:59.999")], []),
        (
            [(10, "10:00:30"), (20, "10:03:00")],
            [(at("10:00"), 96, 3), (at("10:01"), 15, 1)],
        ),
        ([(99, "10:01:59"), (7, "10:02:00"), ("fog", "23:00:00")], []),
        (
            [(99, "10:00:40"), (30, "10:10:00")],
            [(at("10:02"), 7, 1), (at("10:03"), 20, 1)],
        ),
    ]
    expected_rows = []
    for readings, newly_closed in batches:
        job.deliver(
            [
                make_message(0, "a", speed, at("12:00"), sent=at(event_time))
                for speed, event_time in readings
            ]
        )
        job.drain(ingest.start_closed_buckets)
        expected_rows += newly_closed
        closed_buckets_df = spark.read.schema(schemas.BUCKETS).parquet(job.output)
        assert_rows(
            closed_buckets_df.select("bucket_ts", "speed_sum", "vehicle_count"),
            expected_rows,
        )
    assert caplog.text.count("too late") == 2


def test_wall_clock_buckets_preserve_totals_across_batches(spark, job, awkward_dir):
    start_time = datetime.now(UTC)
    job.feed_in_parts(
        awkward_dir,
        ["speed_messages"],
        lambda: job.drain(ingest.start_wall_clock_buckets),
    )
    totals_df = ingest.sum_totals_per_monitor(
        ingest.totals_table(spark, job.output).read()
    )
    assert_rows(
        totals_df.select("monitor_id", "speed_sum", "vehicle_count"),
        select(
            awkward_dir,
            "SELECT monitor_id, sum(speed)::BIGINT, count(*) FROM valid_messages GROUP BY ALL",
        ),
    )
    for timestamps in to_sorted_rows(totals_df.select("first_stamp", "last_stamp")):
        for ts in timestamps:
            assert (
                start_time < ts.replace(tzinfo=UTC) <= datetime.now(UTC) + minutes(1)
                and ts.second == 0
            )
    assert (
        ingest.read_wall_clock_buckets(spark, job.output)
        .where("speed_sum <= 0")
        .isEmpty()
    )


def test_service_replay_uses_registered_then_retrained_models(spark, sample_dir):
    forecasts_df = streams.stream_continuous_retraining(spark, sample_dir)
    registered_paths = {
        path for (path,) in select(sample_dir, "SELECT model_path FROM model_registry")
    }
    forecast_rows = to_sorted_rows(forecasts_df.select("anchor_ts", "model_path"))
    assert forecast_rows[0][1] in registered_paths
    assert any(path not in registered_paths for _, path in forecast_rows)


def test_live_service_loads_new_model_without_restart(spark, job):
    def write_messages(minute_offsets):
        job.deliver(
            [
                make_message(
                    offset, "a", 45 if offset % 2 else 15, at("09:00") + minutes(offset)
                )
                for offset in minute_offsets
            ]
        )

    stores = Stores(spark, job.locations)
    add_file_atomically(
        Path(stores.locations.relations),
        create_arrow_table(schemas.RELATIONS, [("a", ["a"])]),
    )
    write_messages(range(62))
    settings = BatchTrigger(interval="200 milliseconds"), timedelta(seconds=1)
    service_thread = Thread(
        target=service.run_service,
        args=(job.stream(), stores.locations, job.output, *settings),
    )
    service_thread.start()
    try:
        _wait_until(lambda: stores.registry.read().count())
        run_ids = {query.runId for query in spark.streams.active}
        write_messages([62])
        _wait_until(
            lambda: ("2024-06-03 10:04", "a", "4.0")
            in to_sorted_rows(stores.predictions.read())
        )
        assert {query.runId for query in spark.streams.active} == run_ids
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        service_thread.join()
