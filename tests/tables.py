"""Helpers for building small input tables in tests."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from jamcast.plans.inputs import TABLES

BUCKETS_SCHEMA = "monitor_id STRING, bucket_ts TIMESTAMP, speed_sum BIGINT, vehicle_count BIGINT, avg_speed DOUBLE"

_ARROW_TYPES = {
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
    "ARRAY<ARRAY<DOUBLE>>": pa.list_(pa.list_(pa.float64())),
}


def at(time: str, day: str = "2024-06-03") -> datetime:
    """Return the UTC timestamp for the given time and day."""
    return datetime.fromisoformat(f"{day} {time}").replace(tzinfo=UTC)


def minutes(count: float) -> timedelta:
    return timedelta(minutes=count)


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table with the given DDL schema. Rows may omit trailing columns, which become null."""
    fields = [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(", "))
    ]
    column_names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(column_names, row)) for row in rows], pa.schema(fields)
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def create_buckets_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a buckets DataFrame from (monitor_id, bucket_ts, speed_sum, vehicle_count) rows."""
    return create_df(spark, BUCKETS_SCHEMA, [(*row, row[2] / row[3]) for row in rows])


def bucket_writes(rows: Iterable[tuple]) -> list[tuple]:
    """Build write log records from (monitor_id, bucket_ts, speed_sum, vehicle_count) rows."""
    return [
        (
            sequence_number,
            f"{bucket_ts:%Y%m%d}_{monitor_id}",
            f"{bucket_ts:%H%M}",
            f"{speed_sum}_{vehicle_count}",
            bucket_ts,
        )
        for sequence_number, (
            monitor_id,
            bucket_ts,
            speed_sum,
            vehicle_count,
        ) in enumerate(rows)
    ]


def make_message(
    sequence_number: int,
    monitor_id: str,
    speed: int | str,
    received: datetime,
    sent: datetime | None = None,
) -> tuple:
    payload = f'{{"monitor_id":"{monitor_id}","speed":"{speed}"}}'
    return (
        sequence_number,
        0,
        sequence_number,
        None,
        payload,
        sent or received,
        received,
    )


def write_tables(data_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables that are not specified are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def add_file_atomically(directory: Path, table: pa.Table) -> str:
    """Atomically add ``table`` to ``directory`` as a new Parquet part file."""
    directory.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(directory.iterdir()))}.parquet"
    pq.write_table(table, directory / f"_{file_name}")
    (directory / f"_{file_name}").rename(directory / file_name)
    return str(directory)
