"""Salted joins for skewed data, where one key holds a large share of the rows.

Adaptive query execution splits a join partition only if its *input* is large and neither side is
already partitioned by the key. That does not cover a junction related to thousands of targets, or
requests joined to an aggregate, so those joins are salted explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.parallel import get_shuffle_partitions

ROWS_PER_SHARD = 50_000

# Caps the size of the broadcast hot key table. Any key beyond the limit holds less than
# 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000

# More shards than this per shuffle partition would only add replication without reducing skew.
_SHARDS_PER_PARTITION = 4


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a join side that grows with the data.

    Spark estimates sizes from the compressed input files, so it greatly underestimates the size
    of parsed, exploded or fitted rows.
    """
    return df.hint("merge")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_shard: int | None = None
) -> DataFrame:
    """Return the keys with more than ``rows_per_shard`` rows, with each key's shard count in ``n_shards``."""
    return find_hot_keys_from_counts(df.groupBy(*keys).count(), rows_per_shard)


def find_hot_keys_from_counts(
    counts: DataFrame, rows_per_shard: int | None = None
) -> DataFrame:
    """Find hot keys as in :func:`find_hot_keys`, using a precomputed ``count`` per key."""
    rows_per_shard = rows_per_shard or ROWS_PER_SHARD
    max_shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(counts.sparkSession)
    keys = [name for name in counts.columns if name != "count"]
    top_keys = (
        counts.where(f"count > {rows_per_shard}")
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    return top_keys.selectExpr(
        *keys, f"least(ceil(count / {rows_per_shard}), {max_shards}) AS n_shards"
    )


def with_shard_count(df: DataFrame, hot: DataFrame) -> DataFrame:
    """Add the ``n_shards`` of each row's key from :func:`find_hot_keys`; it is null unless the key is hot."""
    return df.join(
        F.broadcast(hot), [name for name in hot.columns if name != "n_shards"], "left"
    )


def salt_join_sides(
    skewed: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    spread_by: str,
    hot: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, ``shard``, to both sides of a join to split the ``hot`` keys.

    A hot key's rows in ``skewed`` are assigned to shards by the hash of ``spread_by``, and its rows
    in ``other`` are replicated to every shard. Null keys never match, so their salt is the unbounded hash.
    """
    has_null_key = " OR ".join(f"{name} IS NULL" for name in on)
    salt_expr = f"if({has_null_key}, xxhash64({spread_by}), pmod(xxhash64({spread_by}), coalesce(n_shards, 1)))"
    replicate_expr = "explode(sequence(0, coalesce(n_shards, 1) - 1))"
    return (
        with_shard_count(skewed, hot)
        .withColumn("shard", F.expr(salt_expr))
        .drop("n_shards"),
        with_shard_count(other, hot)
        .withColumn("shard", F.expr(replicate_expr))
        .drop("n_shards"),
    )


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Return the same rows as ``skewed.join(other, on, how)``, salting hot keys to spread them across tasks.

    ``hot`` comes from :func:`find_hot_keys` on a subset of the join keys; by default it is computed from ``skewed``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    salted, replicated = salt_join_sides(
        skewed, other, on, spread_by, find_hot_keys(skewed, on) if hot is None else hot
    )
    return salted.join(never_broadcast(replicated), [*on, "shard"], how).drop("shard")
