"""Tests for skew handling, partitioning and physical query plans."""

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from jamcast import parallel
from jamcast.functions.spans import Span
from jamcast.jobs import archive
from jamcast.operators.components import connected_components
from jamcast.operators.series import as_of_join, with_previous_non_null
from jamcast.operators.skew import find_hot_keys, salt_join_sides, salted_join
from jamcast.plans import evaluation, features, roads
from jamcast.plans.catalog import all_queries, sql_definitions
from jamcast.plans.inputs import Inputs
from jamcast.sources.folders import estimate_input_bytes
from jamcast.sources.stores import BucketStore
from jamcast.streaming.replay import ReplayFeed
from jamcast.streaming.runner import DRAIN, start_foreach_batch, await_queries
from tests.compare import assert_rows, assert_same_table, to_sorted_rows, run_sql
from tests.tables import (
    at,
    create_buckets_df,
    bucket_writes,
    create_df,
    minutes,
    write_tables,
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def crowded(spark):
    """Return a skewed DataFrame where a third of the rows share one key and another third have a null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, crowded, how):
    right_df = spark.range(40).selectExpr("nullif(id div 2, 9) AS key", "id AS partner")
    joined_df = salted_join(
        crowded,
        right_df,
        ["key"],
        how,
        spread_by="id",
        hot=find_hot_keys(crowded, ["key"], 100),
    )
    assert_rows(joined_df, to_sorted_rows(crowded.join(right_df, "key", how)))


def test_salting_shards_hot_and_null_keys_and_replicates_only_hot_keys(spark, crowded):
    right_df = spark.range(20).selectExpr("id AS key")
    salted_df, replicated_df = salt_join_sides(
        crowded, right_df, ["key"], "id", find_hot_keys(crowded, ["key"], 200)
    )
    assert (
        salted_df.groupBy("key", "shard").count().agg(F.max("count")).first()[0] < 300
    )
    assert_rows(replicated_df.groupBy("key").count().where("count > 1"), [(0, 5)])


def test_previous_non_null_is_found_across_multiple_slices(spark):
    rng = Random(4)
    rows = [
        (key, position, rng.choice([None] * 5 + [position]))
        for key in "ab"
        for position in range(-60, 60, 2)
    ]
    result_df = with_previous_non_null(
        create_df(spark, "key STRING, place INT, value INT", rows),
        ["key"],
        F.col("place"),
        F.col("value"),
        keep=F.isnull("value"),
        slice_length=7,
    )

    def get_previous_value(key, position):
        return max(
            (v for k, p, v in rows if k == key and p < position and v is not None),
            default=None,
        )

    assert_rows(
        result_df,
        [(*row, get_previous_value(*row[:2])) for row in rows if row[2] is None],
    )


@pytest.mark.parametrize("sliced", [False, True])
def test_as_of_join_returns_max_event_up_to_probe_time(spark, sliced):
    rng = Random(6)

    def generate_rows(keys):
        return [
            (rng.choice(keys), at("10:00") + minutes(rng.randrange(30) / 120), n)
            for n in range(80)
        ]

    probes = generate_rows(["a", "a", "b", "c", None])
    events = generate_rows("aaab")
    probes_df = create_df(spark, "key STRING, looked TIMESTAMP, number INT", probes)
    events_df = create_df(
        spark, "key STRING, ts TIMESTAMP, rank INT", events
    ).withColumn("event", F.struct("rank"))
    hot_keys = find_hot_keys(events_df, ["key"], 30) if sliced else None
    joined_df = as_of_join(
        probes_df, events_df, ["key"], at="looked", happened="ts", hot=hot_keys
    )

    def get_max_rank(key, cutoff_ts):
        return max(
            (rank for k, ts, rank in events if k == key and ts <= cutoff_ts),
            default=None,
        )

    assert_rows(
        joined_df.select("number", "known.rank", "final.rank"),
        [
            (probe_id, get_max_rank(key, ts), get_max_rank(key, at("23:00")))
            for key, ts, probe_id in probes
        ],
    )


def test_connected_components_merges_chains_and_stars_across_tasks(spark):
    chain = [f"n{i}" for i in Random(7).sample(range(10_000), 300)]
    star = [f"s{i}" for i in range(150)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        ("x", "y"),
        ("y", "x"),
    ]
    components_df = connected_components(
        create_df(spark, "node STRING, other STRING", edges), edges_per_task=60
    )
    members_df = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert_rows(members_df, [(sorted(nodes),) for nodes in (chain, star, "xy")])


@pytest.mark.parametrize("name", ["congestion_clusters", "estimate_silent_monitors"])
def test_iterative_queries_recover_from_executor_loss(
    spark, awkward_dir, monkeypatch, name
):
    spark_env = spark._jsc.sc().env()
    dataframe_cls = type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_simulate_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().removeRdd(rdd_id)
        return checkpointed_df

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", checkpoint_and_simulate_executor_loss
    )
    assert_same_table(
        all_queries()[name](spark, awkward_dir),
        run_sql(awkward_dir, sql_definitions()[name]),
    )


def test_reading_one_day_of_buckets_prunes_partitions(
    spark, awkward_dir, tmp_path, plan_of
):
    archive.aggregate_archive(
        Inputs(spark, awkward_dir).readings, f"{tmp_path}/table", f"{tmp_path}/aside"
    )
    day_df = archive.read_bucket_table(
        spark, f"{tmp_path}/table", date(2025, 3, 10), date(2025, 3, 10)
    )
    assert "PartitionFilters: [isnotnull(bucket_date" in plan_of(day_df)


def test_minute_range_filter_is_pushed_down_to_write_log_scan(
    spark, awkward_dir, plan_of
):
    plan = plan_of(features.related_monitor_series(spark, awkward_dir))
    assert "GreaterThan(hash_key,20250310" in plan
    assert "written_at" not in plan


@pytest.mark.parametrize("query", [features.request_features, evaluation.class_drift])
def test_hour_range_filter_is_pushed_down_to_write_log_scan(
    spark, awkward_dir, plan_of, query
):
    assert "GreaterThan(hash_key,202503" in plan_of(query(spark, awkward_dir))


def test_scoring_avoids_python_udfs_and_cross_joins(spark, awkward_dir, plan_of):
    plan = plan_of(evaluation.forecast_backtest(spark, awkward_dir))
    assert not any(
        operator in plan for operator in ("Python", "Pandas", "Cartesian", "NestedLoop")
    )


def test_aggregating_examples_per_target_adds_no_shuffle(spark, awkward_dir, plan_of):
    examples_df = Inputs(spark, awkward_dir).examples
    per_target_df = examples_df.groupBy("target_id", "label").agg(
        F.max(F.size("features"))
    )
    assert plan_of(per_target_df).count("Exchange") == plan_of(examples_df).count(
        "Exchange"
    )


def test_hourly_ranking_applies_limit_before_shuffle(spark, awkward_dir, plan_of):
    assert "10, Partial" in plan_of(roads.worst_monitors_per_hour(spark, awkward_dir))


@pytest.fixture
def small_and_large(spark, tmp_path, monkeypatch):
    """Return inputs for networks of 100 and 600 monitors, with input bytes per task scaled down to match."""
    monkeypatch.setattr(parallel, "INPUT_BYTES_PER_TASK", 8 << 10, raising=False)

    def make_inputs(n_monitors):
        totals = [
            (monitor, at("10:00") + minutes(n), 50, 1)
            for monitor in range(n_monitors)
            for n in range(30)
        ]
        return Inputs(
            spark,
            write_tables(
                tmp_path / str(n_monitors), bucket_writes=bucket_writes(totals)
            ),
        )

    return make_inputs(100), make_inputs(600)


def _assert_load_stays_bounded(small_df, large_df, task_col):
    small_counts, large_counts = (
        [n for _, n in to_sorted_rows(df.groupBy(task_col).count())]
        for df in (small_df, large_df)
    )
    assert (sum(small_counts), sum(large_counts)) == (3000, 18_000)
    assert max(large_counts) < 2 * max(small_counts)


def test_bucket_partition_size_stays_bounded_as_write_log_grows(small_and_large):
    _assert_load_stays_bounded(
        *(inputs.buckets for inputs in small_and_large), F.spark_partition_id()
    )


def test_seeded_file_size_stays_bounded_as_write_log_grows(spark, small_and_large):
    def seed_and_read_store(inputs):
        BucketStore(spark, inputs.workspace, "America/New_York").seed_from_log(
            inputs.writes
        )
        return spark.read.parquet(inputs.workspace)

    _assert_load_stays_bounded(
        *map(seed_and_read_store, small_and_large), F.input_file_name()
    )


def test_estimate_input_bytes_handles_special_characters_in_path(spark, tmp_path):
    folder = tmp_path / "100% of the roads"
    writes_df = Inputs(spark, write_tables(folder)).writes
    assert (
        estimate_input_bytes(writes_df)
        == (folder / "bucket_writes.parquet").stat().st_size
    )
    assert estimate_input_bytes(spark.range(3)) == 0


@pytest.mark.parametrize(("n_hours", "files_per_hour"), [(1, 4), (5, 1)])
def test_put_writes_one_file_per_task_unless_batch_spans_many_hours(
    spark, tmp_path, n_hours, files_per_hour
):
    timestamps = [at("10:00") + minutes(n) for n in range(60 * n_hours)]
    buckets_df = create_buckets_df(
        spark, [("a", ts, 50, 1) for ts in timestamps]
    ).repartition(4)
    store = BucketStore(spark, str(tmp_path / "store"))
    store.put(buckets_df, [Span.between(timestamps[0], timestamps[-1])])
    assert store.read().count() == len(timestamps)
    assert len(store.log().inputFiles()) == n_hours * files_per_hour


def test_staged_replay_batch_is_processed_exactly_once_after_delivery(spark, tmp_path):
    events_df = create_df(
        spark,
        "number INT, ts TIMESTAMP",
        [(n, at("10:00") + minutes(n)) for n in range(4)],
    )
    feed = ReplayFeed(events_df, "ts", [at("10:02")], f"{tmp_path}/input")
    batches = []
    for batch_index in range(len(feed)):
        feed.prepare(batch_index)

    def collect_batch(batch_df, _):
        batches.append(to_sorted_rows(batch_df.select("number")))

    for batch_index in (0, 0, 1):
        feed.deliver(batch_index)
        await_queries(
            start_foreach_batch(
                feed.stream(), collect_batch, f"{tmp_path}/checkpoint", DRAIN
            )
        )
    assert batches == [[(0,), (1,)], [(2,), (3,)]]


def test_smoothing_partition_size_stays_bounded_as_network_grows(
    spark, small_and_large
):
    smoothed_dfs = (
        roads.smoothed_speed_series(spark, inputs.data_dir)
        for inputs in small_and_large
    )
    _assert_load_stays_bounded(*smoothed_dfs, F.spark_partition_id())
