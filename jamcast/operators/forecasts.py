"""Forecasting with the published models."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamcast.functions.clock import timestamp_literal, parse_minute, add_seconds
from jamcast.functions.columns import bind_once, block_filter_pushdown
from jamcast.functions.entries import parse_predicted_class
from jamcast.functions.scoring import best_class, dot, explode_features, predicted_class
from jamcast.functions.speeds import (
    MISSING_SPEED,
    class_midpoint,
    class_to_congestion_status,
)
from jamcast.functions.zones import UTC_ZONE, local_to_utc
from jamcast.operators.features import (
    MINUTE_WINDOW,
    FeatureWindow,
    with_anchor_features,
)
from jamcast.operators.latest import get_latest_per_key
from jamcast.operators.relations import (
    OWN,
    find_hot_monitors,
    join_related_monitors,
    explode_relations,
    explode_relations_with_self,
)
from jamcast.operators.skew import never_broadcast, salted_join
from jamcast.sources.folders import checkpoint_dataframe

_STEPS_PER_CHECKPOINT = 3


def classify(vectors: DataFrame, *key_cols: str) -> DataFrame:
    """Score each row's ``features`` with its ``coefficients``.

    Returns ``key_cols``, which must uniquely identify a row, plus ``n_missing``,
    ``predicted_class`` and ``verdict``. The last two are null for rows without coefficients.
    """
    return (
        vectors.select("*", explode_features())
        .groupBy(*key_cols)
        .agg(
            F.count_if(F.col("feature") == MISSING_SPEED)
            .cast("int")
            .alias("n_missing"),
            predicted_class().alias("predicted_class"),
        )
        .withColumn("verdict", class_to_congestion_status())
    )


def apply_models(vectors: DataFrame, models: DataFrame) -> DataFrame:
    """Score each vector with its target's model, replacing the speeds with ``model_path`` and the :func:`classify` output."""
    key_cols = [
        name for name in vectors.columns if name not in ("features", "own_speeds")
    ]
    return classify(
        vectors.join(never_broadcast(models), "target_id", "left"),
        *key_cols,
        "model_path",
    )


def forecast(
    anchors: DataFrame,
    buckets: DataFrame,
    relations: DataFrame,
    models: DataFrame,
    window: FeatureWindow = MINUTE_WINDOW,
) -> DataFrame:
    """Forecast each row of ``anchors``, one per ``target_id`` and ``anchor_ts``, with its target's model.

    Adds ``model_path``, ``n_missing``, ``predicted_class`` and ``verdict``. A target is scored even if
    every feature is missing. Targets without a model get only ``n_missing``; unknown targets are dropped.
    """
    return apply_models(
        with_anchor_features(anchors, buckets, relations, window), models
    )


def build_target_anchors(relations: DataFrame, anchor: datetime) -> DataFrame:
    """Build one anchor row per target at the given time."""
    return relations.select("target_id", timestamp_literal(anchor).alias("anchor_ts"))


def find_affected_anchors(
    changed_buckets: DataFrame, relations: DataFrame, max_lag: int
) -> DataFrame:
    """Find the anchors that depend on a changed minute bucket within ``max_lag`` periods, with the minimum ``lag``."""
    affected = join_related_monitors(
        explode_relations(relations), changed_buckets.select("monitor_id", "bucket_ts")
    )
    return (
        affected.select("target_id", "bucket_ts")
        .repartition("target_id")
        .distinct()
        .withColumn("lag", F.explode(F.sequence(F.lit(1), F.lit(max_lag))))
        .groupBy(
            "target_id",
            add_seconds("bucket_ts", F.col("lag") * MINUTE_WINDOW.width).alias(
                "anchor_ts"
            ),
        )
        .agg(F.min("lag").alias("lag"))
    )


def _with_next_class(targets: DataFrame, features: Column) -> DataFrame:
    """Replace each target's ``features``, score them and append the predicted class to ``classes``."""
    scores = F.transform("coefficients", lambda weights: dot(weights, "features"))
    updated = targets.withColumn("features", features)
    classes = F.array_append("classes", bind_once(scores, best_class)).alias("classes")
    return updated.select("target_id", "coefficients", "features", classes)


def _forecast_next_period(
    targets: DataFrame, edges: DataFrame, hot_monitors: DataFrame
) -> DataFrame:
    """Join each target's latest forecast to the targets that depend on it, then forecast the next period."""
    latest_forecasts = targets.select(
        F.col("target_id").alias("monitor_id"),
        class_midpoint(F.element_at("classes", -1)).alias("speed"),
        F.struct("coefficients", "features", "classes").alias("state"),
    )
    # Each target recovers its state through its OWN row, so the plan reads `targets` only once.
    joined = salted_join(
        edges,
        latest_forecasts,
        ["monitor_id"],
        "left",
        spread_by="target_id",
        hot=hot_monitors,
    )
    aggregated = joined.groupBy("target_id").agg(
        F.expr(f"first(state) FILTER (WHERE pos = {OWN}) AS state"),
        F.expr(
            f"sort_array(collect_list(struct(pos, speed)) FILTER (WHERE pos != {OWN})).speed AS forecasts"
        ),
    )
    n_related = F.size("forecasts")
    n_features = F.size("features")
    next_speeds = F.zip_with(
        "forecasts",
        F.slice("features", -n_related, n_related),
        lambda new, previous: F.coalesce(new, previous),
    )
    features = F.slice(F.concat("features", next_speeds), n_related + 1, n_features)
    return _with_next_class(aggregated.select("*", "state.*"), features)


def forecast_ahead(
    buckets: DataFrame,
    relations: DataFrame,
    models: DataFrame,
    latest: datetime,
    steps: int = 10,
    window: FeatureWindow = MINUTE_WINDOW,
) -> DataFrame:
    """Recursively forecast ``steps`` periods past ``latest``, using each step's forecasts as the next step's inputs.

    All targets advance together. Each predicted class is converted to the midpoint of its speed
    range, and monitors without a model are forward-filled with their last value.
    """
    if steps < 1:
        raise ValueError(f"there must be at least one step, not {steps}")
    vectors = with_anchor_features(
        build_target_anchors(relations, latest + window.periods(1)),
        buckets,
        relations,
        window,
    )
    initial_state = vectors.join(never_broadcast(models), "target_id").withColumn(
        "classes", F.array().cast("ARRAY<INT>")
    )
    targets = checkpoint_dataframe(_with_next_class(initial_state, F.col("features")))
    edges = checkpoint_dataframe(
        explode_relations_with_self(relations.join(targets, "target_id", "left_semi"))
    )
    hot_monitors = checkpoint_dataframe(find_hot_monitors(edges))
    for completed_steps in range(1, steps):
        targets = _forecast_next_period(targets, edges, hot_monitors)
        if completed_steps % _STEPS_PER_CHECKPOINT == 0:
            targets = checkpoint_dataframe(targets)

    step = F.col("pos") + 1
    return targets.select(
        "target_id", F.posexplode("classes").alias("pos", "predicted_class")
    ).select(
        "target_id",
        step.alias("step"),
        add_seconds(timestamp_literal(latest), step * window.width).alias("anchor_ts"),
        "predicted_class",
        class_to_congestion_status().alias("verdict"),
    )


def parse_prediction_writes(writes: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    """Parse prediction store writes into typed columns. Rows with a malformed value are kept with a null class."""
    parsed = writes.select(
        F.col("hash_field").alias("target_id"),
        local_to_utc(parse_minute("hash_key"), zone).alias("anchor_ts"),
        parse_predicted_class().alias("predicted_class"),
        "write_id",
    )
    return block_filter_pushdown(parsed, "anchor_ts").where("anchor_ts IS NOT NULL")


def get_current_predictions(writes: DataFrame) -> DataFrame:
    """Return the latest prediction per target and minute, omitting keys whose latest write is malformed."""
    latest_writes = get_latest_per_key(
        parse_prediction_writes(writes), ["target_id", "anchor_ts"], "write_id"
    )
    return latest_writes.where("predicted_class IS NOT NULL").drop("write_id")
