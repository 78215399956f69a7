"""Descriptive queries for traffic speeds, congestion and the road network."""

from pyspark.sql import DataFrame, SparkSession

from jamcast.operators import congestion, network, profiles
from jamcast.operators.buckets import build_speed_buckets
from jamcast.plans.inputs import Inputs


def speed_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speeds and volumes by hour and day, per monitor and network-wide."""
    return profiles.rollup(build_speed_buckets(Inputs(spark, data_dir).readings))


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitor's typical volume and speeds by hour of day."""
    return profiles.time_of_day_profile(Inputs(spark, data_dir).readings)


def unusual_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours much slower than the same hour on other days, to distinguish incidents from rush hour."""
    return profiles.unusual_slowdowns(Inputs(spark, data_dir).readings)


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed percentiles per monitor and day."""
    return profiles.compute_daily_percentiles(Inputs(spark, data_dir).readings)


def approx_reporting_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting monitors per hour and trailing day."""
    return profiles.estimate_fleet_coverage(Inputs(spark, data_dir).readings)


def network_congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the congested share of the network for each minute."""
    return congestion.compute_network_index(Inputs(spark, data_dir).buckets)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitor's congestion episodes with start time, duration and severity."""
    return congestion.find_episodes(Inputs(spark, data_dir).buckets)


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spatiotemporal congestion clusters with their origin, extent and duration."""
    inputs = Inputs(spark, data_dir)
    return congestion.find_jams(inputs.buckets, inputs.relations)


def worst_monitors_per_hour(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the ``top`` monitors per hour, ranked by number of vehicles in congestion."""
    return congestion.rank_congested_monitors(Inputs(spark, data_dir).buckets, top)


def corridor_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corridor speed and bottleneck monitor for each target and minute."""
    inputs = Inputs(spark, data_dir)
    return congestion.compute_corridor_speeds(inputs.buckets, inputs.relations)


def smoothed_speed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitor's smoothed per-minute speed series, with short gaps filled."""
    return congestion.smooth_series(Inputs(spark, data_dir).buckets)


def class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute transition probabilities between speed classes for each monitor."""
    return congestion.class_transitions(Inputs(spark, data_dir).buckets)


def jam_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find related monitors that become congested before their target, with their lead times."""
    inputs = Inputs(spark, data_dir)
    return congestion.compute_propagation(inputs.buckets, inputs.relations)


def relation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the road network's connected components, which can be ingested and trained independently."""
    return network.find_road_networks(Inputs(spark, data_dir).relations)


def widen_relations(spark: SparkSession, data_dir: str, max_hops: int = 3) -> DataFrame:
    """Expand each target's related monitors transitively, up to ``max_hops``, for longer forecast horizons."""
    return network.expand_relations(Inputs(spark, data_dir).relations, max_hops)


def estimate_silent_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute speeds for non-reporting monitors from their reporting neighbours to fill coverage gaps."""
    inputs = Inputs(spark, data_dir)
    return network.impute_missing_speeds(inputs.buckets, inputs.relations)
