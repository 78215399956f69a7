"""Relations between targets and the ordered lists of monitors used to forecast them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.operators.skew import find_hot_keys, salt_join_sides

# Each target-monitor edge joins to the monitor's full time series, so a few hundred edges are enough for one task.
LISTINGS_PER_SHARD = 256

# Sentinel position for the target itself, ordered just before its related monitors.
OWN = -1


def filter_nonempty_relations(relations: DataFrame) -> DataFrame:
    """Keep targets with at least one related monitor, since only those can be modelled."""
    return relations.where("size(related_ids) > 0")


def explode_relations(relations: DataFrame) -> DataFrame:
    """Explode ``related_ids`` into one edge per element, with ``target_id``, ``pos`` and ``monitor_id``."""
    return relations.select(
        "target_id", F.posexplode("related_ids").alias("pos", "monitor_id")
    )


def explode_relations_with_self(targets: DataFrame) -> DataFrame:
    """Like :func:`explode_relations`, plus a self-edge at position ``OWN``. Adds ``list_length`` and keeps extra columns."""
    edges = targets.selectExpr(
        "*", "posexplode(array_prepend(related_ids, target_id)) AS (pos, monitor_id)"
    )
    return edges.withColumns(
        {"pos": F.col("pos") + OWN, "list_length": F.size("related_ids")}
    ).drop("related_ids")


def get_distinct_related_monitors(relations: DataFrame) -> DataFrame:
    """Deduplicate each target's related monitors, keeping the ``pos`` of the first occurrence."""
    distinct_ids = F.array_distinct(F.array_compact("related_ids"))
    exploded = relations.select(
        "target_id", "related_ids", F.explode(distinct_ids).alias("monitor_id")
    )
    return exploded.selectExpr(
        "target_id",
        "int(array_position(related_ids, monitor_id) - 1) AS pos",
        "monitor_id",
    )


def get_neighbours(relations: DataFrame) -> DataFrame:
    """Return the distinct (``target_id``, ``monitor_id``) edges in both directions, excluding self-edges."""
    edges = explode_relations(relations).where("monitor_id != target_id")
    bidirectional_expr = "stack(2, target_id, monitor_id, monitor_id, target_id) AS (target_id, monitor_id)"
    return edges.selectExpr(bidirectional_expr).distinct()


def find_hot_monitors(edges: DataFrame) -> DataFrame:
    """Find the monitors that appear in so many edges that joins on them need salting."""
    return find_hot_keys(edges, ["monitor_id"], LISTINGS_PER_SHARD)


def join_related_monitors(edges: DataFrame, monitor_rows: DataFrame) -> DataFrame:
    """Join each monitor's rows to every target that references it in ``edges``.

    Both sides are shuffled. ``edges`` is smaller and evenly distributed once hot keys are salted, so it
    is the build side of a shuffle hash join, which avoids sorting ``monitor_rows``.
    """
    salted, replicated = salt_join_sides(
        edges, monitor_rows, ["monitor_id"], "target_id", find_hot_monitors(edges)
    )
    return (
        salted.hint("shuffle_hash")
        .join(replicated, ["monitor_id", "shard"])
        .drop("shard")
    )


def get_related_series(buckets: DataFrame, relations: DataFrame) -> DataFrame:
    """Return the bucket time series for every element of each target's ``related_ids``."""
    series = join_related_monitors(explode_relations(relations), buckets)
    return series.select(
        "target_id", "pos", "monitor_id", "bucket_ts", "vehicle_count", "avg_speed"
    )
