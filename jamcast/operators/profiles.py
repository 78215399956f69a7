"""Baseline traffic statistics per monitor and for the network, computed from archived readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamcast.functions.clock import (
    DAY,
    HOUR,
    hour_of_day,
    period_start,
    add_seconds,
    utc_date,
)
from jamcast.functions.columns import fraction_where
from jamcast.functions.speeds import average_speed, is_congested, weighted_average_speed
from jamcast.operators.buckets import filter_complete_readings, aggregate_readings

HOURS_PER_DAY = DAY // HOUR

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def rollup(buckets: DataFrame) -> DataFrame:
    """Roll up minute buckets to hourly and daily totals, per monitor and for the network.

    The four grouping sets are expanded from hourly pre-aggregates per monitor rather than from minute buckets.
    """
    count_cols = ["n_buckets", "n_congested", "vehicle_count"]
    hourly = buckets.groupBy(
        "monitor_id", period_start("bucket_ts", HOUR).alias("hour")
    ).agg(
        F.count("*").alias("n_buckets"),
        F.count_if(is_congested()).alias("n_congested"),
        F.sum("vehicle_count").alias("vehicle_count"),
        F.sum("speed_sum").alias("speed_sum"),
    )
    grains = [["monitor_id", "hour"], ["monitor_id", "day"], ["hour"], ["day"]]
    return (
        hourly.withColumn("day", period_start("hour", DAY))
        .groupingSets(grains, "monitor_id", "hour", "day")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            weighted_average_speed().alias("avg_speed"),
        )
        .selectExpr(
            "concat(nvl2(monitor_id, 'monitor', 'network'), nvl2(hour, '_hour', '_day')) AS grain",
            "monitor_id",
            "coalesce(hour, day) AS period_start",
            *count_cols,
            "avg_speed",
        )
    )


def time_of_day_profile(readings: DataFrame) -> DataFrame:
    """Compute traffic volume, share of slow vehicles and exact speed percentiles per monitor and hour of day.

    Speeds are integers, so the percentiles come from a histogram that is partially aggregated before
    the shuffle. The same pass finds the distinct days.
    """
    group_cols = ["monitor_id", "hour_of_day"]
    histogram = (
        filter_complete_readings(readings)
        .withColumns({"hour_of_day": hour_of_day("ts"), "day": utc_date("ts")})
        .groupingSets(
            [[*group_cols, "speed"], [*group_cols, "day"]], *group_cols, "speed", "day"
        )
        .agg(
            F.when(F.grouping("speed") == 0, F.count("*"))
            .otherwise(0)
            .alias("vehicles")
        )
    )
    speed_window = Window.partitionBy(*group_cols).orderBy("speed")
    full_window = speed_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("vehicles").over(speed_window),
            "total": F.sum("vehicles").over(full_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.expr(f"min(speed) FILTER (WHERE up_to * 100 >= total * {percent})")

    return cumulative.groupBy(*group_cols).agg(
        F.count("day").alias("n_days"),
        F.sum("vehicles").alias("vehicle_count"),
        (
            F.sum(F.when(is_congested("speed"), F.col("vehicles")).otherwise(0))
            / F.sum("vehicles")
        ).alias("slow_share"),
        percentile(50).alias("median_speed"),
        percentile(85).alias("p85_speed"),
    )


def build_slow_share_profiles(readings: DataFrame) -> DataFrame:
    """Build a ``profile`` array per monitor with the share of slow vehicles by hour of day, or 0 for hours without data."""
    hourly = (
        filter_complete_readings(readings)
        .groupBy("monitor_id", hour_of_day("ts").alias("hour"))
        .agg(fraction_where(is_congested("speed")).alias("slow_share"))
    )
    hour_exprs = (
        f"max(if(hour = {hour}, slow_share, 0))" for hour in range(HOURS_PER_DAY)
    )
    return hourly.groupBy("monitor_id").agg(
        F.expr(f"array({', '.join(hour_exprs)}) AS profile")
    )


def unusual_slowdowns(readings: DataFrame, min_vehicles: int = 5) -> DataFrame:
    """Find hours when a normally uncongested monitor averaged under half its speed for that hour on other days."""
    hourly = aggregate_readings(filter_complete_readings(readings), width=HOUR)
    hour_of_day_window = Window.partitionBy("monitor_id", hour_of_day("bucket_ts"))

    def sum_other_days(col_name: str) -> Column:
        return F.sum(col_name).over(hour_of_day_window) - F.col(col_name)

    with_baseline = hourly.select(
        "monitor_id",
        F.col("bucket_ts").alias("hour_ts"),
        "vehicle_count",
        average_speed().alias("avg_speed"),
        sum_other_days("vehicle_count").alias("usual_count"),
        average_speed(
            sum_other_days("speed_sum"), sum_other_days("vehicle_count")
        ).alias("usual_speed"),
    )
    has_min_vehicles = F.least("vehicle_count", "usual_count") >= min_vehicles
    return with_baseline.where(
        has_min_vehicles
        & ~is_congested("usual_speed")
        & (F.col("avg_speed") < F.col("usual_speed") / 2)
    )


def compute_daily_percentiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Approximate the 15th, 50th and 85th percentile speeds per monitor and day using a mergeable sketch."""
    percentiles = F.percentile_approx("speed", [0.15, 0.5, 0.85], round(1 / rank_error))
    return (
        filter_complete_readings(readings)
        .groupBy("monitor_id", utc_date("ts").alias("reading_date"))
        .agg(
            F.count("*").alias("vehicle_count"),
            *(
                percentiles[i].alias(name)
                for i, name in enumerate(["p15_speed", "p50_speed", "p85_speed"])
            ),
        )
    )


def estimate_fleet_coverage(readings: DataFrame) -> DataFrame:
    """For each hour with readings, estimate the distinct monitor count for that hour and the trailing 24 hours.

    The archive is scanned once to build hourly HyperLogLog sketches, which are merged for the trailing count.
    """
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("monitor_id"), _SKETCH_BITS)
    hourly = (
        filter_complete_readings(readings)
        .groupBy(period_start("ts", HOUR).alias("hour"))
        .agg(F.count("*").alias("n_readings"), sketch.alias("monitors"))
    )
    return (
        hourly.selectExpr("*", f"explode(sequence(0, {HOURS_PER_DAY - 1})) AS age")
        .groupBy(add_seconds("hour", F.col("age") * HOUR).alias("hour_ts"))
        .agg(
            F.expr("max(n_readings) FILTER (WHERE age = 0) AS n_readings"),
            F.expr(
                "max(hll_sketch_estimate(monitors)) FILTER (WHERE age = 0) AS monitors_hour"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(monitors)) AS monitors_24h"),
        )
        .where("n_readings IS NOT NULL")
    )
