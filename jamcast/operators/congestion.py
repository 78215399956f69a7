"""Congestion location, timing and duration metrics, computed from minute buckets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamcast.functions.clock import (
    HOUR,
    MINUTE,
    period_index,
    period_start,
    periods_between,
    add_seconds,
)
from jamcast.functions.speeds import is_congested, weighted_average_speed, speed_class
from jamcast.operators.buckets import rollup_aggregates
from jamcast.operators.components import connected_components
from jamcast.operators.latest import group_by_hashed
from jamcast.operators.relations import (
    find_hot_monitors,
    join_related_monitors,
    get_distinct_related_monitors,
    get_neighbours,
)
from jamcast.operators.series import (
    merge_daily_runs,
    with_day_overlap,
    with_previous_speed,
    drop_day_overlap,
)
from jamcast.operators.skew import never_broadcast, salted_join
from jamcast.sources.folders import checkpoint_dataframe


def _is_onset() -> Column:
    """Return whether a bucket is congested and the previous minute is known to have been clear."""
    return is_congested() & ~is_congested("previous_speed")


def compute_network_index(buckets: DataFrame) -> DataFrame:
    """Compute the number of congested monitors and the share of vehicles in congestion per minute."""
    total_vehicles = F.sum("vehicle_count")
    congested_vehicles = F.sum(
        F.when(is_congested(), F.col("vehicle_count")).otherwise(0)
    )
    return (
        with_previous_speed(buckets)
        .groupBy("bucket_ts")
        .agg(
            F.count("*").alias("n_monitors"),
            F.count_if(is_congested()).alias("n_congested"),
            F.count_if(_is_onset()).alias("n_new_jams"),
            total_vehicles.alias("vehicle_count"),
            (congested_vehicles / total_vehicles).alias("congested_vehicle_share"),
            weighted_average_speed().alias("avg_speed"),
        )
    )


def find_episodes(buckets: DataFrame) -> DataFrame:
    """Find each monitor's runs of consecutive congested minutes.

    ``cleared`` is false if there is no bucket for the minute after the run.
    """
    time_window = Window.partitionBy("monitor_id", "day").orderBy("bucket_ts")
    has_next_minute = (
        F.lead("bucket_ts")
        .over(time_window)
        .eqNullSafe(add_seconds("bucket_ts", MINUTE))
    )
    flagged = drop_day_overlap(
        with_day_overlap(buckets, ahead=MINUTE).withColumn("cleared", has_next_minute)
    )
    congested_minutes = flagged.where(is_congested()).selectExpr(
        "*", "bucket_ts AS first_at", "bucket_ts AS last_at", "avg_speed AS min_speed"
    )
    aggregates = [
        *rollup_aggregates(),
        F.min("min_speed").alias("min_speed"),
        F.max_by("cleared", "last_at").alias("cleared"),
        weighted_average_speed().alias("avg_speed"),
    ]
    return merge_daily_runs(
        congested_minutes, ["monitor_id"], MINUTE, aggregates
    ).select(
        "monitor_id",
        F.col("first_at").alias("start_ts"),
        F.col("last_at").alias("end_ts"),
        (periods_between("first_at", "last_at") + 1).alias("n_minutes"),
        "vehicle_count",
        "avg_speed",
        "min_speed",
        "cleared",
    )


def find_jams(buckets: DataFrame, relations: DataFrame) -> DataFrame:
    """Merge episodes into jams wherever neighbouring monitors are congested in the same minute.

    The graph has one node per episode rather than per minute. Two episodes overlap if and only if one
    contains the other's start minute, so only start minutes are joined to the neighbours.
    """
    node_id = F.concat_ws("@", "monitor_id", period_index("start_ts", MINUTE))
    nodes = checkpoint_dataframe(find_episodes(buckets).withColumn("node", node_id))
    episode_minutes = nodes.selectExpr(
        "monitor_id AS target_id",
        "node AS other",
        "start_ts",
        "explode(sequence(0, n_minutes - 1)) AS minute",
    ).withColumn("start_ts", add_seconds("start_ts", F.col("minute") * MINUTE))
    neighbour_starts = join_related_monitors(
        get_neighbours(relations), nodes.select("monitor_id", "start_ts", "node")
    )
    overlaps = neighbour_starts.join(
        never_broadcast(episode_minutes), ["target_id", "start_ts"]
    )
    return (
        nodes.join(
            connected_components(overlaps.select("node", "other")), "node", "left"
        )
        .groupBy(F.coalesce("component", "node").alias("jam"))
        .agg(
            F.min(F.struct("start_ts", "monitor_id"))["monitor_id"].alias("origin_id"),
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.count_distinct("monitor_id").alias("n_monitors"),
            F.sum("n_minutes").alias("n_buckets"),
            F.sum("vehicle_count").alias("vehicle_count"),
            F.min("min_speed").alias("min_speed"),
        )
        .drop("jam")
    )


def rank_congested_monitors(buckets: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` monitors per hour, ranked by the number of vehicles in congestion.

    Spark applies the rank limit within each task before the shuffle, so the full set of monitors
    for an hour is never shuffled to a single partition.
    """
    hourly = (
        buckets.where(is_congested())
        .groupBy(period_start("bucket_ts", HOUR).alias("hour_ts"), "monitor_id")
        .agg(
            F.count("*").alias("congested_minutes"),
            F.sum("vehicle_count").alias("congested_vehicles"),
            weighted_average_speed().alias("jam_speed"),
        )
    )
    rank_window = Window.partitionBy("hour_ts").orderBy(
        F.desc("congested_vehicles"), F.desc("congested_minutes"), "monitor_id"
    )
    rank = F.row_number().over(rank_window).alias("place")
    return hourly.select("hour_ts", rank, *hourly.columns[1:]).where(
        F.col("place") <= top_n
    )


def compute_corridor_speeds(buckets: DataFrame, relations: DataFrame) -> DataFrame:
    """Compute the average speed across related monitors and find the slowest one, per target and minute.

    Ties for the slowest monitor are broken by list order.
    """
    slowest = F.min(F.struct("avg_speed", "pos", "monitor_id"))
    # A corridor's monitors are in different partitions, so map-side aggregation would not reduce the shuffle.
    related_buckets = join_related_monitors(
        get_distinct_related_monitors(relations), buckets
    ).repartition("target_id", "bucket_ts")
    return (
        group_by_hashed(related_buckets, ["target_id", "bucket_ts"])
        .agg(
            F.count("*").alias("n_reporting"),
            F.count_if(is_congested()).alias("n_congested"),
            weighted_average_speed().alias("corridor_speed"),
            slowest["monitor_id"].alias("slowest_id"),
            slowest["avg_speed"].alias("slowest_speed"),
        )
        .drop("key_hash")
    )


def smooth_series(
    buckets: DataFrame, max_gap: int = 5, window_minutes: int = 5
) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_gap`` minutes, then compute a trailing moving average."""
    series_window = Window.partitionBy("monitor_id", "day")
    time_window = series_window.orderBy("bucket_ts")
    with_deltas = with_day_overlap(
        buckets, back=(max_gap + window_minutes) * MINUTE, ahead=max_gap * MINUTE
    ).withColumns(
        {
            "distance": periods_between(
                "bucket_ts", F.lead("bucket_ts").over(time_window)
            ),
            "rise": F.lead("avg_speed").over(time_window) - F.col("avg_speed"),
        }
    )
    step_expr = (
        f"explode(sequence(0, if(distance <= {max_gap + 1}, distance - 1, 0))) AS step"
    )
    interpolated = with_deltas.selectExpr("*", step_expr).select(
        "monitor_id",
        "day",
        add_seconds("bucket_ts", F.col("step") * MINUTE).alias("bucket_ts"),
        F.expr("if(step = 0, avg_speed, avg_speed + rise * step / distance) AS speed"),
        F.expr("step > 0 AS filled"),
    )
    trailing_window = series_window.orderBy(
        period_index("bucket_ts", MINUTE)
    ).rangeBetween(1 - window_minutes, 0)
    return drop_day_overlap(
        interpolated.withColumn("smoothed_speed", F.avg("speed").over(trailing_window))
    ).drop("day")


def class_transitions(buckets: DataFrame) -> DataFrame:
    """Compute counts and probabilities of minute-to-minute speed class transitions per monitor."""
    speed_pairs = with_previous_speed(buckets).where("previous_speed IS NOT NULL")
    transition_counts = speed_pairs.groupBy(
        "monitor_id",
        speed_class("previous_speed").alias("from_class"),
        speed_class("avg_speed").alias("to_class"),
    ).agg(F.count("*").alias("n_transitions"))
    from_class_total = F.sum("n_transitions").over(
        Window.partitionBy("monitor_id", "from_class")
    )
    return transition_counts.withColumn(
        "probability", F.col("n_transitions") / from_class_total
    )


def compute_propagation(
    buckets: DataFrame, relations: DataFrame, max_lead: int = 10
) -> DataFrame:
    """Measure how congestion propagates from each related monitor to its target.

    Counts the target's onsets that occur up to ``max_lead`` minutes after an onset at that monitor.
    """
    onsets = checkpoint_dataframe(
        with_previous_speed(buckets)
        .where(_is_onset())
        .select("monitor_id", "bucket_ts")
    )
    # Explode each onset over the next `max_lead` minutes to turn a range join into an equi-join.
    lead_times = (
        onsets.selectExpr("*", f"explode(sequence(1, {max_lead})) AS lead")
        .groupBy(
            "monitor_id",
            add_seconds("bucket_ts", F.col("lead") * MINUTE).alias("bucket_ts"),
        )
        .agg(F.min("lead").alias("lead"))
    )
    related_monitors = get_distinct_related_monitors(relations).where(
        "monitor_id != target_id"
    )
    target_onsets = onsets.withColumnRenamed("monitor_id", "target_id").join(
        related_monitors, "target_id"
    )
    return (
        salted_join(
            target_onsets,
            lead_times,
            ["monitor_id", "bucket_ts"],
            "left",
            spread_by="target_id",
            hot=find_hot_monitors(related_monitors),
        )
        .groupBy("target_id", "monitor_id")
        .agg(
            F.count("*").alias("n_onsets"),
            F.count("lead").alias("n_preceded"),
            F.avg("lead").alias("mean_lead_minutes"),
        )
    )
