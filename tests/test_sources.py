"""Tests for keyed tables, atomic output replacement and the shared checkpoint directory."""

from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from jamcast.functions.clock import DAY, timestamp_literal, add_seconds
from jamcast.functions.spans import Span
from jamcast.parallel import run_concurrently
from jamcast.sources import folders, schemas
from jamcast.sources.files import read_output, replace_output
from jamcast.sources.keyed import CompactingTable, KeyedTable
from jamcast.sources.stores import BucketStore
from tests.compare import assert_rows, to_sorted_rows
from tests.tables import (
    add_file_atomically,
    create_arrow_table,
    at,
    create_buckets_df,
    bucket_writes,
    create_df,
)

SCHEMA = "name STRING, ts TIMESTAMP, total BIGINT"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["name", "ts"], filed_by="ts"
    )


def _upsert(table, rows, write_id=None):
    return table.upsert(
        create_df(table.spark, SCHEMA, rows), write_id, delete_where=F.col("total") <= 0
    )


def test_upsert_updates_and_deletes_only_matching_keys(table):
    assert_rows(table.read(), [])
    initial_rows = [("a", at("10:00"), 1), ("b", at("10:00"), 2), ("c", at("10:01"), 3)]
    _upsert(table, initial_rows)
    second_write_id = _upsert(table, [("a", at("10:00"), 9), ("b", at("10:00"), 0)])
    assert_rows(table.read(), [("a", at("10:00"), 9), ("c", at("10:01"), 3)])
    assert_rows(table.read(before=second_write_id), initial_rows)


def test_last_write_wins_despite_clock_skew(spark, table):
    _upsert(table, [("a", at("10:00"), 1)], write_id=2**62)
    compacted_table = KeyedTable(
        spark, f"{table.path}-compact", SCHEMA, table.keys, filed_by="ts"
    )
    table.compact_into(compacted_table.path)
    for target_table in (table, compacted_table):
        _upsert(target_table, [("a", at("10:00"), 2)])
        assert_rows(target_table.read(), [("a", at("10:00"), 2)])


def test_concurrent_upserts_lose_no_rows(spark, table):
    rows = [(name, at("10:00"), 1) for name in "abcdef"]
    write_ids = run_concurrently(
        spark, *(partial(_upsert, table, [row]) for row in rows)
    )
    assert sorted(write_ids) == list(range(len(rows)))
    assert_rows(table.read(), rows)


def test_compacting_table_reads_latest_generation_and_retries_are_idempotent(
    spark, tmp_path
):
    table = CompactingTable(
        spark, str(tmp_path), "name STRING, total INT", ["name"], interval=2
    )
    changes = [
        (0, "a", "inserted"),
        (1, "b", "inserted"),
        *[(2, "a", "deleted")] * 2,
        (3, "b", "updated"),
    ]
    for write_id, name, action in changes:
        table.apply(
            create_df(
                spark,
                "name STRING, total INT, action STRING",
                [(name, write_id, action)],
            ),
            write_id,
        )
    assert_rows(table.read(), [("b", 3)])
    assert_rows(table.read(before=2), [("a", 0), ("b", 1)])
    assert all("generation=2" in path for path in table.read().inputFiles())


def test_seed_does_not_overwrite_existing_rows(spark, table):
    _upsert(table, [("a", at("10:00"), 2)])
    table.seed(create_df(spark, SCHEMA, [("a", at("10:00"), 1)]))
    assert_rows(table.read(), [("a", at("10:00"), 2)])


def test_time_range_read_prunes_hourly_partitions(table):
    pre_epoch_ts = at("23:59", "1969-12-31")
    _upsert(
        table,
        [
            ("a", ts, 1)
            for ts in (pre_epoch_ts, at("09:59"), at("10:00"), at("10:02"), at("11:00"))
        ],
    )
    result_df = table.read([Span.between(at("10:00"), at("10:01"))])
    assert_rows(result_df, [("a", at("10:00"), 1)])
    assert len({path.split("/")[-2] for path in result_df.inputFiles()}) == 1
    assert_rows(
        table.read([Span.between(pre_epoch_ts, pre_epoch_ts)]), [("a", pre_epoch_ts, 1)]
    )


def test_increments_merge_with_soft_deleted_rows_and_are_idempotent(spark, table):
    _upsert(table, [("a", at("10:00"), -5)], write_id=0)
    for _ in range(2):
        increments_df = create_df(spark, SCHEMA, [("a", at("10:00"), 7)])
        table.upsert(
            table.merged_with(increments_df, [F.sum("total").alias("total")], before=1),
            1,
        )
        assert_rows(table.read(), [("a", at("10:00"), 2)])


def test_compaction_preserves_current_rows_and_drops_history(spark, table, tmp_path):
    for total in (1, 2, 3):
        _upsert(table, [("a", at("10:00"), total), ("b", at("11:00"), 3 - total)])
    compacted_table = KeyedTable(
        spark, str(tmp_path / "compact"), SCHEMA, table.keys, filed_by="ts"
    )
    table.compact_into(compacted_table.path)
    assert_rows(compacted_table.read(), to_sorted_rows(table.read()))
    assert compacted_table.log().count() == 2
    with pytest.raises(FileExistsError):
        table.compact_into(table.path)


def test_latest_minute_skips_hours_with_only_deleted_buckets(spark, tmp_path):
    store = BucketStore(spark, str(tmp_path / "store"))
    assert store.latest_minute() is None
    store.put(
        create_buckets_df(spark, [("a", at("08:15"), 50, 1), ("a", at("10:00"), 50, 1)])
    )
    assert store.latest_minute() == at("10:00")
    store.put(create_buckets_df(spark, [("a", at("10:00"), -1, 2)]))
    assert store.latest_minute() == at("08:15")


@pytest.mark.parametrize("n_listings", [2, 300_000])
def test_store_returns_only_requested_monitors_without_duplicates(
    spark, tmp_path, n_listings
):
    store = BucketStore(spark, str(tmp_path / "store"))
    store.put(
        create_buckets_df(
            spark,
            [(id_, at(time), 50, 1) for id_ in "abc" for time in ("10:00", "10:01")],
        )
    )
    requested_df = spark.range(n_listings).selectExpr(
        "if(id % 2 = 0, 'a', 'b') AS monitor_id"
    )
    assert_rows(
        store.within([Span.between(at("10:01"))], requested_df).select("monitor_id"),
        zip("ab"),
    )


def test_store_reads_large_upserted_sums_and_preserves_seeded_buckets(spark, tmp_path):
    store = BucketStore(spark, str(tmp_path / "store"))
    large_sum = 10**12
    seed_writes = bucket_writes(
        [("a", at("10:00"), 40, 1), ("b", at("10:00"), large_sum, 1)]
    )
    store.seed_from_log(create_df(spark, schemas.WRITES, seed_writes))
    store.put(
        create_buckets_df(
            spark, [("a", at("10:00"), 50, 1), ("c", at("10:01"), large_sum, 1)]
        )
    )
    store.put(create_buckets_df(spark, [("a", at("10:00"), 0, 2)]))
    store.compact_into(str(tmp_path / "compact"))
    for store_under_test in (store, BucketStore(spark, str(tmp_path / "compact"))):
        buckets_df = store_under_test.within([Span.between(at("10:00"))])
        assert_rows(
            buckets_df.select("monitor_id", "speed_sum"), [("a", 40), ("c", large_sum)]
        )
    assert store.latest_minute() == at("10:01")


@pytest.mark.parametrize("is_filed", [True, False])
def test_spans_near_ignores_timestamps_far_outside_stored_range(
    spark, tmp_path, is_filed
):
    store = BucketStore(spark, str(tmp_path / "store"))
    totals = [("a", at("10:00"), 50, 1)]
    if is_filed:
        store.put(create_buckets_df(spark, totals))
    else:
        add_file_atomically(
            tmp_path / "store",
            create_arrow_table(schemas.WRITES, bucket_writes(totals)),
        )
    timestamps_df = spark.range(-100_000, 100_000).select(
        add_seconds(timestamp_literal(at("10:01")), F.col("id") * DAY).alias("ts")
    )
    spans = store.spans_near(timestamps_df, "ts")
    assert len(spans) == 5 and Span.between(at("10:01"), at("10:01")) in spans


def test_replace_output_is_atomic(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not ours")
    with pytest.raises(FileNotFoundError):
        read_output(spark, str(tmp_path))
    replace_output(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="disk full"):
        replace_output(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('disk full')) AS id"),
            str(tmp_path),
        )
    assert read_output(spark, str(tmp_path)).count() == 3
    replace_output(spark.range(1), str(tmp_path))
    assert read_output(spark, str(tmp_path)).count() == 1
    assert unrelated_file.exists()


def test_new_workspace_is_under_configured_checkpoint_dir(spark):
    assert folders.new_workspace(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
