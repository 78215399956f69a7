"""Helpers for distributing work across the cluster."""

import math
import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from jamcast.sources.folders import estimate_input_bytes

# Roughly the size of half a million buckets in Parquet.
INPUT_BYTES_PER_TASK = 4 << 20


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so its functions are serialised with the tasks that use them.

    Executors then need NumPy, pandas and Arrow, but not this package. For that to hold, those
    functions may reference only constants and functions from the package, not whole modules, and
    any referenced functions must come from modules that are also pickled by value.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_cpu(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count for CPU-bound work.

    Otherwise, adaptive query execution would coalesce the partitions into a few tasks based on their byte size.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def repartition_by_input_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` in proportion to input size, for work that holds a whole partition in memory.

    Spark sizes tasks by compressed bytes, but buckets take over ten times as much space in a sort or a hash table.
    DataFrames that are not backed by files use the session's shuffle partition count.
    """
    if n_tasks := math.ceil(estimate_input_bytes(df) / INPUT_BYTES_PER_TASK):
        return df.repartition(
            max(n_tasks, df.sparkSession.sparkContext.defaultParallelism), *keys
        )
    return repartition_for_cpu(df, *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
