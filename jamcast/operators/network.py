"""Graph operations on the road network derived from monitor relations."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamcast.functions.clock import HOUR, MINUTE, period_index
from jamcast.operators.buckets import BUCKET_KEY
from jamcast.operators.components import connected_components
from jamcast.operators.relations import (
    find_hot_monitors,
    join_related_monitors,
    get_neighbours,
)
from jamcast.operators.skew import salted_join
from jamcast.sources.folders import checkpoint_dataframe

# Broadcast an imputation frontier if it has at most this many rows (a few megabytes).
MAX_BROADCAST_WAVE = 50_000


def find_road_networks(relations: DataFrame) -> DataFrame:
    """Assign each monitor to its road network: a connected component identified by its smallest monitor id."""
    edges = relations.selectExpr(
        "explode(array_compact(related_ids)) AS node", "target_id AS other"
    )
    monitors = (
        relations.selectExpr(
            "posexplode(array_prepend(array_compact(related_ids), target_id)) AS (place, node)"
        )
        .groupBy("node")
        .agg(F.expr("bool_or(place = 0) AS is_target"))
    )
    members = checkpoint_dataframe(
        monitors.join(connected_components(edges), "node", "left").selectExpr(
            "node AS monitor_id", "is_target", "coalesce(component, node) AS component"
        )
    )
    networks = members.groupBy("component").agg(
        F.min("monitor_id").alias("network_id"),
        F.count("*").alias("n_monitors"),
        F.count_if("is_target").alias("n_targets"),
    )
    return salted_join(members, networks, ["component"], spread_by="monitor_id").drop(
        "component", "is_target"
    )


def expand_relations(relations: DataFrame, max_hops: int = 3) -> DataFrame:
    """Find the monitors reachable from each target within ``max_hops``, numbered by hop count and then id."""
    adjacency = relations.selectExpr(
        "target_id AS monitor_id", "array_compact(related_ids) AS onward"
    )
    visited = relations.selectExpr(
        "target_id",
        "explode(array_union(array(target_id), array_compact(related_ids))) AS monitor_id",
    ).selectExpr("*", "if(monitor_id = target_id, 0, 1) AS hops")
    for hops in range(2, max_hops + 1):
        visited = checkpoint_dataframe(visited)
        frontier = visited.where(F.col("hops") == hops - 1)
        next_hop = salted_join(
            frontier, adjacency, ["monitor_id"], spread_by="target_id"
        ).selectExpr("target_id", "explode(onward) AS monitor_id", f"{hops} AS hops")
        visited = (
            visited.unionByName(next_hop)
            .groupBy("target_id", "monitor_id")
            .agg(F.min("hops").alias("hops"))
        )
    distance_window = Window.partitionBy("target_id").orderBy("hops", "monitor_id")
    return visited.where(F.col("hops") <= max_hops).withColumn(
        "pos", F.row_number().over(distance_window) - 1
    )


def _minute_bit() -> Column:
    """Return the bit for a bucket's minute in an hourly bitmask."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(period_index("bucket_ts", MINUTE), 60),
    )


def _aggregate_reported_hours(buckets: DataFrame) -> DataFrame:
    """Collect the ``speeds`` and a bitmask of ``reported`` minutes per monitor and ``hour``."""
    return (
        buckets.withColumn("hour", period_index("bucket_ts", HOUR))
        .repartition("monitor_id", "hour")
        .groupBy("monitor_id", "hour")
        .agg(
            F.collect_list(
                F.struct("bucket_ts", F.col("avg_speed").alias("offer"))
            ).alias("speeds"),
            F.bit_or(_minute_bit()).alias("reported"),
        )
    )


def _next_frontier(candidates: DataFrame, frontiers: list[DataFrame]) -> DataFrame:
    """Average the candidate speeds (``offer``) for each monitor and minute that has not been imputed yet.

    Candidates are one hop from the latest frontier, so they can only overlap the last two frontiers.
    """
    visited = [
        frontier.selectExpr(*BUCKET_KEY, "NULL AS offer") for frontier in frontiers[-2:]
    ]
    grouped = reduce(
        DataFrame.unionByName, visited, candidates.select(*BUCKET_KEY, "offer")
    ).groupBy(*BUCKET_KEY)
    estimates = grouped.agg(
        F.avg("offer").alias("estimated_speed"),
        F.lit(len(frontiers) + 1).alias("hops"),
        F.count("offer").alias("n_sources"),
        F.bool_or(F.isnull("offer")).alias("is_taken"),
    )
    return checkpoint_dataframe(estimates.where("NOT is_taken").drop("is_taken"))


def impute_missing_speeds(buckets: DataFrame, relations: DataFrame) -> DataFrame:
    """Impute missing speeds by breadth-first propagation from reporting monitors, independently for each minute.

    In each iteration, a monitor without a value gets the mean of its neighbours' known values. Reported
    speeds are joined to neighbours as one row per hour, then exploded and kept only where they fill a gap.
    Later iterations scale with the remaining gaps rather than with the whole table.
    """
    edges = checkpoint_dataframe(get_neighbours(relations))
    hot_monitors = find_hot_monitors(edges)
    hourly = checkpoint_dataframe(_aggregate_reported_hours(buckets))

    def rekey_by_neighbour(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("monitor_id", "sender_id").withColumnRenamed(
            "target_id", "monitor_id"
        )

    def with_reported_mask(df: DataFrame) -> DataFrame:
        masks = hourly.drop("speeds")
        return salted_join(
            df,
            masks,
            ["monitor_id", "hour"],
            "left",
            spread_by="sender_id",
            hot=hot_monitors,
        )

    is_missing = F.coalesce("reported", F.lit(0)).bitwiseAND(_minute_bit()) == 0
    candidates = with_reported_mask(
        rekey_by_neighbour(join_related_monitors(edges, hourly.drop("reported")))
    )
    frontiers = [
        _next_frontier(candidates.select("*", F.inline("speeds")).where(is_missing), [])
    ]
    while frontier_size := frontiers[-1].count():
        frontier = frontiers[-1].select(
            *BUCKET_KEY, F.col("estimated_speed").alias("offer")
        )
        if frontier_size <= MAX_BROADCAST_WAVE:
            candidates = rekey_by_neighbour(
                edges.join(F.broadcast(frontier), "monitor_id")
            )
        else:
            candidates = rekey_by_neighbour(join_related_monitors(edges, frontier))
        if len(frontiers) == 1:
            # Only the first frontier is adjacent to reporting monitors.
            candidates = with_reported_mask(
                candidates.withColumn("hour", period_index("bucket_ts", HOUR))
            ).where(is_missing)
        frontiers.append(_next_frontier(candidates, frontiers))
    return reduce(DataFrame.unionByName, frontiers)
