"""Deduplicate versioned rows by key and detect changes between snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from jamcast.functions.columns import ColumnLike, as_column


def group_by_hashed(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by a leading ``key_hash`` column and ``keys``, to speed up aggregates over strings, arrays or structs.

    Spark uses sort-based aggregation for these types and compares an eight-byte prefix of the first key
    before comparing full rows. Store keys and model paths share common prefixes, but their hashes do not.
    """
    return df.groupBy(F.hash(*keys).alias("key_hash"), *keys)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnLike
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key. Tied rows must be identical.

    Uses an aggregate rather than a ranking window, so frequently updated keys are reduced
    before the shuffle.
    """
    value_fields = [field for field in df.schema if field.name not in keys]
    latest_values = [
        F.expr(f"max_by({field.name}, recency) AS {field.name}")
        for field in value_fields
    ]
    with_recency = df.withColumn("recency", as_column(order_by))
    if any(
        isinstance(field.dataType, StringType | ArrayType | StructType)
        for field in value_fields
    ):
        return group_by_hashed(with_recency, keys).agg(*latest_values).drop("key_hash")
    return with_recency.groupBy(*keys).agg(*latest_values)


def diff_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the changes from ``old`` to ``new``, each of which must have one row per key.

    Returns the keys, an ``action`` (``inserted``, ``updated`` or ``deleted``) and the new values,
    which are null for deletions. Unchanged rows are omitted.
    """
    values = F.struct(*(name for name in new.columns if name not in keys))
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .otherwise("updated")
    )
    return (
        old.select(*keys, values.alias("old"))
        .join(new.select(*keys, values.alias("new")), list(keys), "full")
        .where("old IS DISTINCT FROM new")
        .select(*keys, action.alias("action"), "new.*")
    )
