"""Window operations on long time series that avoid processing a whole series in one task.

A window partitioned only by monitor sorts that monitor's entire history in a single partition.
These helpers split each series into slices, process the slices independently, and exchange only
the boundary data that each slice needs from its neighbours.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamcast.functions.clock import DAY, MINUTE, period_index, add_seconds
from jamcast.operators.skew import with_shard_count
from jamcast.parallel import repartition_by_input_size


def with_day_overlap(buckets: DataFrame, *, back: int = 0, ahead: int = 0) -> DataFrame:
    """Add ``day`` and replicate the buckets near midnight into the adjacent day.

    A window partitioned by monitor and ``day`` can then look ``back`` and ``ahead`` by that many
    seconds without another shuffle. :func:`drop_day_overlap` removes the replicated rows.
    """
    first_day, last_day = (
        period_index(add_seconds("bucket_ts", seconds), DAY)
        for seconds in (-ahead, back)
    )
    return repartition_by_input_size(
        buckets.withColumn("day", F.explode(F.sequence(first_day, last_day))),
        "monitor_id",
        "day",
    )


def drop_day_overlap(buckets: DataFrame) -> DataFrame:
    """Drop the replicated rows, keeping each bucket only in its own ``day``."""
    return buckets.where(F.col("day") == period_index("bucket_ts", DAY))


def with_previous_speed(buckets: DataFrame) -> DataFrame:
    """Add ``previous_speed``: the monitor's average exactly one minute earlier, or null if that bucket is missing."""
    window = Window.partitionBy("monitor_id", "day").orderBy("bucket_ts")
    is_consecutive = F.lag("bucket_ts").over(window) == add_seconds(
        "bucket_ts", -MINUTE
    )
    previous = F.when(is_consecutive, F.lag("avg_speed").over(window))
    return drop_day_overlap(
        with_day_overlap(buckets, back=MINUTE).withColumn("previous_speed", previous)
    ).drop("day")


def with_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    value: Column,
    *,
    keep: Column,
    slice_length: int,
) -> DataFrame:
    """Add ``previous``, the last non-null ``value`` in any preceding row of the key, and filter by ``keep``.

    ``position`` is an integer that is unique per key. ``keep`` may reference ``previous``, but must
    not evaluate to false for a required row while ``previous`` is still null.

    The first pass runs within slices of ``slice_length`` positions. Only each slice's last row and
    the required rows that are still unresolved share a per-key window in the second pass.
    """
    window = Window.partitionBy(*keys, "slice").orderBy("position")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    previous = F.col("previous")
    ends_slice = F.col("ends_slice")

    sliced = df.withColumns(
        {"position": position, "slice": F.floor(position / slice_length)}
    )
    within_slices = sliced.withColumns(
        {
            "previous": F.last(value, ignorenulls=True).over(preceding_window),
            "ends_slice": F.lead("position").over(window).isNull(),
        }
    ).where(ends_slice | F.coalesce(keep, F.lit(True)))

    # A null slice puts the unresolved rows and each slice's last row into the same window partition.
    regrouped = within_slices.withColumn(
        "slice", F.when(previous.isNotNull() & ~ends_slice, F.col("slice"))
    )
    cross_slice_previous = F.last(F.coalesce(value, previous), ignorenulls=True).over(
        preceding_window
    )
    filled = regrouped.withColumn(
        "previous", F.coalesce(previous, cross_slice_previous)
    )
    return filled.where(keep).drop("position", "slice", "ends_slice")


def merge_runs(
    runs: DataFrame, keys: Sequence[str], max_gap: int, aggregates: Sequence[Column]
) -> DataFrame:
    """Merge runs (``first_at`` to ``last_at``) that overlap or are at most ``max_gap`` seconds apart.

    ``aggregates`` combine the remaining columns and must preserve their names.
    """
    window = Window.partitionBy(*keys).orderBy("first_at")
    merge_cutoff = F.max(add_seconds("last_at", max_gap)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("breaks", F.col("first_at") > merge_cutoff)
        .withColumn("run", F.count_if("breaks").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *aggregates,
        )
        .drop("run")
    )


def merge_daily_runs(
    runs: DataFrame, keys: Sequence[str], max_gap: int, aggregates: Sequence[Column]
) -> DataFrame:
    """Apply :func:`merge_runs` to many short, single-day runs: first per ``day``, then across day boundaries."""
    daily_runs = merge_runs(runs, [*keys, "day"], max_gap, aggregates)
    padded_start = add_seconds("first_at", -max_gap)
    padded_end = add_seconds("last_at", max_gap)
    is_within_day = period_index(padded_start, DAY) == period_index(padded_end, DAY)
    regrouped = daily_runs.withColumn("day", F.when(is_within_day, F.col("day")))
    return merge_runs(regrouped, [*keys, "day"], max_gap, aggregates).drop("day")


def _get_prior_slice_events(timeline: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each slice with probes, return the key's maximum ``event`` in earlier slices and overall (``final``)."""
    slices = timeline.groupBy(*keys, "slice").agg(
        F.max("event").alias("event"), F.max("is_probe").alias("probed")
    )
    window = Window.partitionBy(*keys).orderBy("slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summaries = slices.withColumns(
        {
            "event": F.max("event").over(preceding_window),
            "final": F.max("event").over(full_window),
        }
    )
    return summaries.where("probed").drop("probed")


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    happened: str,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join each probe row to the maximum ``event`` of its key where ``happened`` is no later than ``at``.

    ``event`` is a struct that sorts by precedence. The match is added as ``known``, and the key's
    overall maximum as ``final``. The join keys of ``events`` must not be null.

    Probes and events are unioned and sorted rather than joined pairwise, so the cost per key scales
    with the sum of their row counts instead of the product. The ``hot`` keys, from
    :func:`~jamcast.operators.skew.find_hot_keys`, are split into one-second slices, each of which
    gets a single summary row for the rest of its key's history.
    """
    timeline = (
        probes.withColumn("moment", F.col(at))
        .unionByName(
            events.select(*keys, "event", F.col(happened).alias("moment")),
            allowMissingColumns=True,
        )
        .withColumns(
            {"is_probe": F.isnull("event"), "slice": F.lit(0), "final": F.lit(None)}
        )
    )
    if hot is not None:
        hot_key_columns = [name for name in keys if name in hot.columns]
        epoch_second = F.unix_seconds("moment")
        hot_rows = timeline.join(
            F.broadcast(hot), hot_key_columns, "left_semi"
        ).withColumn("slice", epoch_second)
        # Slice null keys too: they have no events to summarise, but may have many probes.
        needs_slicing = F.expr(
            " OR ".join(["n_shards IS NOT NULL", *(f"{name} IS NULL" for name in keys)])
        )
        sliced = with_shard_count(timeline, hot).withColumn(
            "slice", F.when(needs_slicing, epoch_second)
        )
        timeline = sliced.unionByName(
            _get_prior_slice_events(hot_rows, keys), allowMissingColumns=True
        )

    # Summary rows have a null timestamp and so sort first; on a tie, events sort before probes.
    window = Window.partitionBy(F.hash(*keys, "slice"), *keys, "slice").orderBy(
        "moment", "is_probe"
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    final_event = F.max(F.coalesce("final", "event")).over(full_window)
    resolved = timeline.withColumns(
        {"known": F.max("event").over(running_window), "final": final_event}
    )
    return resolved.where("is_probe").select(*probes.columns, "known", "final")
