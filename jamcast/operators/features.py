"""Build feature vectors from the speeds at a target's related monitors in the periods before an anchor.

Vectors are ordered by period, oldest first, then by position in ``related_ids``. Lookups match the
exact period, including across midnight. Missing buckets are filled with ``MISSING_SPEED``, never
forward-filled, and no data at or after the anchor is used. Training and prediction share this
module, so a model is always scored with the feature layout it was trained on.

Joining on every element of every vector would shuffle each bucket once per lag and relation.
Instead, anchors are processed in *blocks* of 60:

1. A monitor's speeds for one block are collected into a speed array (the ``strip`` column).
2. The speed arrays of a target's related monitors are interleaved into a single array, its *panel*.
3. Each feature vector in the block is then a contiguous slice of the panel.

Group size is bounded by one target's related monitors times one block. Each target has only one
panel per block regardless of traffic or fan-out, so panels can be partitioned by target without
skew. Downstream joins to models and per-target aggregations then need no further shuffle.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamcast.functions.clock import MINUTE, timestamp_literal, period_index
from jamcast.functions.columns import ColumnLike, bind_once
from jamcast.functions.spans import Span
from jamcast.functions.speeds import MISSING_SPEED, fill_missing_speed, speed_class
from jamcast.operators.relations import (
    OWN,
    find_hot_monitors,
    explode_relations,
    explode_relations_with_self,
    filter_nonempty_relations,
)
from jamcast.operators.skew import salted_join
from jamcast.parallel import repartition_for_cpu

BLOCK_SIZE = 60

# Number of periods of history used by a training run.
LOOKBACK = 60


@dataclass(frozen=True)
class FeatureWindow:
    """The time window of a feature vector: ``lags`` periods of ``width`` seconds each."""

    width: int = MINUTE
    lags: int = 3

    def __post_init__(self) -> None:
        if self.width < 1 or self.lags < 1:
            raise ValueError("a frame needs a positive width and at least one lag")

    def periods(self, count: int) -> timedelta:
        """Return the duration of ``count`` periods."""
        return timedelta(seconds=count * self.width)

    def inputs_of(self, anchor: datetime) -> Span:
        """Return the time range needed to build the features at ``anchor``."""
        return Span.between(anchor - self.periods(self.lags), anchor - self.periods(1))

    def history(self, latest: datetime, lookback: int = LOOKBACK) -> Span:
        """Return the time range read by a training run at ``latest``."""
        return Span.between(latest - self.periods(lookback), latest)

    def block_of(self, anchor: ColumnLike) -> Column:
        """Return the index of the block containing ``anchor``."""
        return period_index(anchor, self.width * BLOCK_SIZE)

    def blocks_fed_by(self, bucket_ts: ColumnLike) -> Column:
        """Return the indices of the blocks that use a bucket as a label or a feature."""
        period = period_index(bucket_ts, self.width)
        return F.sequence(
            F.floor(period / BLOCK_SIZE), F.floor((period + self.lags) / BLOCK_SIZE)
        )

    def layout(self) -> Column:
        """Serialize a target's feature layout as JSON, to be saved with its model."""
        settings = {"width": self.width, "lags": self.lags, "missing": MISSING_SPEED}
        return F.to_json(
            F.struct(
                "related_ids",
                *(F.lit(value).alias(name) for name, value in settings.items()),
            )
        )


MINUTE_WINDOW = FeatureWindow()


def _array_positions(window: FeatureWindow) -> Column:
    """Return the zero-based indices of a speed array."""
    return F.sequence(F.lit(0), F.lit(BLOCK_SIZE + window.lags - 1))


def build_speed_arrays(buckets: DataFrame, window: FeatureWindow) -> DataFrame:
    """Build a speed array (``strip``) per monitor and ``block``, covering the block and the ``lags`` periods before it."""
    slot = (
        period_index("bucket_ts", window.width)
        - F.col("block") * BLOCK_SIZE
        + window.lags
    ).cast("int")
    indexed = buckets.withColumn(
        "block", F.explode(window.blocks_fed_by("bucket_ts"))
    ).withColumn("slot", slot)
    speeds_by_slot = F.map_from_entries(F.collect_list(F.struct("slot", "avg_speed")))
    speed_array = bind_once(
        speeds_by_slot,
        lambda speeds: F.transform(
            _array_positions(window), lambda i: fill_missing_speed(speeds[i])
        ),
    )
    # Each task holds only scattered minutes of a monitor, so map-side aggregation would not reduce the shuffle.
    return (
        indexed.repartition("monitor_id", "block")
        .groupBy("monitor_id", "block")
        .agg(speed_array.alias("strip"))
    )


def _interleave_arrays(arrays_by_pos: Column, window: FeatureWindow) -> Column:
    """Flatten a map of position to speed array into one array, ordered by period and then position."""
    positions = F.array_repeat(F.lit(None), F.col("list_length"))
    ordered_arrays = bind_once(
        arrays_by_pos, lambda lookup: F.transform(positions, lambda _, pos: lookup[pos])
    )

    def transpose(arrays: Column) -> Column:
        return F.transform(
            _array_positions(window),
            lambda slot: F.transform(
                arrays, lambda speeds: fill_missing_speed(speeds[slot])
            ),
        )

    return F.flatten(bind_once(ordered_arrays, transpose))


def _assemble_panels(
    edges: DataFrame,
    buckets: DataFrame,
    relations: DataFrame,
    window: FeatureWindow,
    *extra_aggs: Column,
) -> DataFrame:
    """Join target-monitor ``edges`` to speed arrays, also on ``block`` if present, and aggregate them into panels."""
    join_keys, how = (
        (["monitor_id", "block"], "left")
        if "block" in edges.columns
        else (["monitor_id"], "inner")
    )
    speed_arrays = build_speed_arrays(buckets, window)
    joined = salted_join(
        edges,
        speed_arrays,
        join_keys,
        how,
        spread_by="target_id",
        hot=find_hot_monitors(explode_relations(relations)),
    )
    arrays_by_pos = F.map_from_entries(F.collect_list(F.struct("pos", "strip")))
    return (
        repartition_for_cpu(joined, "target_id")
        .groupBy("target_id", "block", "list_length")
        .agg(
            arrays_by_pos[OWN].alias("own_strip"),
            _interleave_arrays(arrays_by_pos, window).alias("panel"),
            *extra_aggs,
        )
        .drop("list_length")
    )


def _feature_columns(window: FeatureWindow) -> dict[str, Column]:
    """Return expressions that slice out ``features`` and the target's ``own_speeds`` for the anchor at ``offset``."""
    list_length = f"int(size(panel) div {BLOCK_SIZE + window.lags})"
    return {
        "features": F.expr(
            f"slice(panel, offset * {list_length} + 1, {window.lags} * {list_length})"
        ),
        "own_speeds": F.expr(f"slice(own_strip, offset + 1, {window.lags})"),
    }


def build_speed_panels(
    buckets: DataFrame,
    relations: DataFrame,
    window: FeatureWindow = MINUTE_WINDOW,
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Build one panel per ``target_id`` and ``block`` for which the target has its own speed array.

    If ``blocks`` is given, only its ``target_id`` and ``block`` pairs are included.
    """
    targets = filter_nonempty_relations(relations)
    if blocks is not None:
        targets = blocks.join(targets, "target_id")
    return _assemble_panels(
        explode_relations_with_self(targets), buckets, relations, window
    ).where("own_strip IS NOT NULL")


def extract_examples(
    panels: DataFrame, window: FeatureWindow = MINUTE_WINDOW
) -> DataFrame:
    """Explode the output of :func:`build_speed_panels` into labelled examples, preserving any extra columns."""
    anchors = F.posexplode(F.slice("own_strip", window.lags + 1, BLOCK_SIZE)).alias(
        "offset", "speed"
    )
    return (
        panels.select("*", anchors)
        .where(F.col("speed") != MISSING_SPEED)
        .withColumns(
            {
                "anchor_ts": F.timestamp_seconds(
                    (F.col("block") * BLOCK_SIZE + F.col("offset")) * window.width
                ),
                "label": speed_class("speed"),
                **_feature_columns(window),
            }
        )
        .drop("block", "own_strip", "panel", "offset")
    )


def build_labelled_examples(
    buckets: DataFrame, relations: DataFrame, window: FeatureWindow = MINUTE_WINDOW
) -> DataFrame:
    """Build one example per bucket for each target with related monitors, which need not include the target.

    Columns: ``target_id``, ``anchor_ts``, ``speed`` (the target's speed at the anchor), ``label``
    (its speed class), ``features`` and ``own_speeds`` (the target's speeds over the feature window).
    """
    return extract_examples(build_speed_panels(buckets, relations, window), window)


def with_anchor_features(
    anchors: DataFrame,
    buckets: DataFrame,
    relations: DataFrame,
    window: FeatureWindow = MINUTE_WINDOW,
) -> DataFrame:
    """Add ``features`` and ``own_speeds`` to ``anchors``, which has one row per ``target_id`` and ``anchor_ts``.

    Anchors of unknown targets are dropped. An anchor with no data in its window gets a vector of
    ``MISSING_SPEED``, and a target with no related monitors gets an empty vector.
    """
    anchor = F.struct(*(name for name in anchors.columns if name != "target_id"))
    blocks = anchors.groupBy("target_id", window.block_of("anchor_ts").alias("block"))
    targets = blocks.agg(F.collect_list(anchor).alias("anchors")).join(
        relations, "target_id"
    )
    # Keep a block's anchors only on the target's OWN row, to avoid shuffling a copy per related monitor.
    edges = explode_relations_with_self(targets).withColumn(
        "anchors", F.when(F.col("pos") == OWN, F.col("anchors"))
    )
    return (
        _assemble_panels(
            edges,
            buckets,
            relations,
            window,
            F.first("anchors", ignorenulls=True).alias("anchors"),
        )
        .select("*", F.inline("anchors"))
        .withColumn(
            "offset",
            F.pmod(period_index("anchor_ts", window.width), BLOCK_SIZE).cast("int"),
        )
        .withColumns(_feature_columns(window))
        .select(*anchors.columns, "features", "own_speeds")
    )


def filter_to_lookback(
    examples: DataFrame,
    latest: datetime,
    lookback: int = LOOKBACK,
    window: FeatureWindow = MINUTE_WINDOW,
) -> DataFrame:
    """Keep examples whose feature window lies within the lookback: for one hour, the 58 anchors through ``latest``."""
    first_anchor = latest - window.periods(lookback - window.lags)
    return examples.where(
        F.col("anchor_ts").between(
            timestamp_literal(first_anchor), timestamp_literal(latest)
        )
    )
