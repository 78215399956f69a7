"""Helpers for materializing intermediate results and joining them to DataFrames with arbitrary column names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.llm.bloom import split_by_bloom_filter
from jamcast.operators.skew import never_broadcast, salted_join
from jamcast.sources.folders import new_workspace


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared directory and read it back.

    Unlike a checkpoint, this gives Spark size statistics and enables column pruning.
    """
    path = new_workspace(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk space used by shuffles whose results have been materialized.

    Spark deletes shuffle files only after a garbage collection, which may otherwise not run for 30 minutes.
    """
    spark._jvm.System.gc()


def left_join_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    *,
    hot: DataFrame | None = None,
    spread_by: Column | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Left join ``df`` to ``lookup`` on ``key``, adding the lookup's non-key columns (null for unmatched rows).

    ``lookup`` must have at most one row per ``key``. Its columns replace input columns of the same name. Rows
    with ``hot`` keys, from :func:`~jamcast.operators.skew.find_hot_keys`, are salted by ``spread_by``. If matches
    are ``sparse``, the input is scanned twice so that unmatched rows can bypass the shuffle.
    """
    lookup_cols = [name for name in lookup.columns if name != "key"]
    temp_names = [f"own_{i}" for i in range(len(df.columns))]
    keyed = df.select("*", key, F.lit(0) if spread_by is None else spread_by).toDF(
        *temp_names, "key", "spread"
    )
    candidates, unmatched = (
        split_by_bloom_filter(keyed, lookup, "xxhash64(key)")
        if sparse
        else (keyed, None)
    )
    if hot is None:
        joined = candidates.join(lookup, "key", "left")
    else:
        joined = salted_join(
            candidates, lookup, ["key"], "left", spread_by="spread", hot=hot
        )
    if sparse:
        joined = joined.unionByName(unmatched, allowMissingColumns=True)
    replaced = {name.lower() for name in lookup_cols}
    input_cols = [
        F.col(alias).alias(name)
        for alias, name in zip(temp_names, df.columns)
        if name.lower() not in replaced
    ]
    return joined.select(*input_cols, *lookup_cols)


def filter_and_deduplicate(
    df: DataFrame, key: Column, keys_to_keep: DataFrame
) -> DataFrame:
    """Return one row of ``df`` per value of the struct ``key`` found in the ``key`` column of ``keys_to_keep``."""
    # Joining on the struct itself would cast it, forcing a second shuffle to deduplicate.
    key_fields = keys_to_keep.select("key.*")
    temp_names = [f"own_{i}" for i in range(len(df.columns))]
    keyed = df.select("*", key).toDF(*temp_names, "key").select(*temp_names, "key.*")
    deduped = keyed.join(
        never_broadcast(key_fields), key_fields.columns, "left_semi"
    ).dropDuplicates(key_fields.columns)
    return deduped.select(*temp_names).toDF(*df.columns)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
