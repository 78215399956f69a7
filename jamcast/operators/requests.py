"""Operators for forecast requests, each of which specifies a target and a minute.

Many requests share the same forecast key, and the data is skewed towards popular targets. Features
and predictions are therefore computed once per distinct key and joined back with a salted join.

The operators take the output of :func:`deduplicate_requests`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.functions.clock import parse_minute, add_seconds
from jamcast.functions.entries import parse_entry_monitor_id
from jamcast.functions.speeds import average_speed, count_missing, fill_missing_speed
from jamcast.functions.zones import UTC_ZONE, local_to_utc
from jamcast.operators.buckets import BUCKET_KEY, parse_writes
from jamcast.operators.features import MINUTE_WINDOW, with_anchor_features
from jamcast.operators.forecasts import classify, forecast
from jamcast.operators.relations import filter_nonempty_relations
from jamcast.operators.series import as_of_join
from jamcast.operators.skew import find_hot_keys, never_broadcast, salted_join
from jamcast.sources.folders import checkpoint_dataframe

FORECAST_KEY = ("target_id", "anchor_ts")
SCORED = "scored"


def deduplicate_requests(requests: DataFrame, zone: str = UTC_ZONE) -> DataFrame:
    """Drop duplicate requests and add ``anchor_ts``: the requested minute in ``zone`` as UTC, or null if invalid."""
    return requests.distinct().withColumn(
        "anchor_ts", local_to_utc(parse_minute("request_time"), zone)
    )


def count_requests_per_anchor(requests: DataFrame) -> DataFrame:
    """Count the requests per target and valid minute as ``n_requests``."""
    return (
        requests.dropna(subset=FORECAST_KEY)
        .groupBy(*FORECAST_KEY)
        .agg(F.count("*").alias("n_requests"))
    )


def with_validation_error(requests: DataFrame, relations: DataFrame) -> DataFrame:
    """Add ``problem``: the first applicable error of ``bad_time`` and ``unknown_target``, or null if valid."""
    targets = relations.select("target_id", F.lit(True).alias("is_target"))
    validation_error = F.when(F.isnull("anchor_ts"), "bad_time").when(
        F.isnull("is_target"), "unknown_target"
    )
    joined = salted_join(
        requests, targets, ["target_id"], "left", spread_by="request_id"
    )
    return joined.withColumn("problem", validation_error).drop("is_target")


def build_request_features(
    requests: DataFrame, buckets: DataFrame, relations: DataFrame
) -> DataFrame:
    """Build a feature vector for each valid forecast key whose target has related monitors."""
    vectors = with_anchor_features(
        count_requests_per_anchor(requests),
        buckets,
        filter_nonempty_relations(relations),
    )
    return vectors.drop("own_speeds").withColumn("n_missing", count_missing())


def answer_requests(
    requests: DataFrame, buckets: DataFrame, relations: DataFrame, models: DataFrame
) -> DataFrame:
    """Score each request with its target's current model, even if it was trained after the requested minute.

    ``status`` is the first applicable value of ``bad_time``, ``unknown_target``, ``no_model`` and
    ``scored``. Only scored requests have a ``model_path``, ``predicted_class`` and ``verdict``.
    """
    return join_forecasts_to_requests(
        requests,
        forecast(
            count_requests_per_anchor(requests).select(*FORECAST_KEY),
            buckets,
            relations,
            models,
        ),
    )


def join_forecasts_to_requests(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join per-key ``forecasts`` back to the requests. See :func:`answer_requests` for the output columns."""
    predictions = forecasts.select(
        *FORECAST_KEY,
        F.when(F.isnull("model_path"), "no_model").otherwise(SCORED).alias("status"),
        "model_path",
        "predicted_class",
        "verdict",
    )
    unmatched_status = F.when(F.isnull("anchor_ts"), "bad_time").otherwise(
        "unknown_target"
    )
    joined = salted_join(
        requests, predictions, FORECAST_KEY, "left", spread_by="request_id"
    )
    return joined.withColumn("status", F.coalesce("status", unmatched_status))


def answer_as_of_submission(
    requests: DataFrame, buckets: DataFrame, relations: DataFrame, versions: DataFrame
) -> DataFrame:
    """Score each valid request with the latest of the compatible model ``versions`` as of its submission time."""
    releases = versions.select(
        "target_id", "trained_at", F.struct("trained_at", "model_path").alias("event")
    )
    hot_keys = find_hot_keys(
        requests.select("target_id").union(versions.select("target_id")), ["target_id"]
    )
    with_model = as_of_join(
        requests,
        releases,
        ["target_id"],
        at="submitted_at",
        happened="trained_at",
        hot=hot_keys,
    )
    assigned = checkpoint_dataframe(
        with_model.select(*requests.columns, "known.model_path")
    )

    scoring_key = [*FORECAST_KEY, "model_path"]
    vectors = with_anchor_features(
        count_requests_per_anchor(assigned).select(*FORECAST_KEY), buckets, relations
    )
    model_inputs = (
        assigned.select(*scoring_key)
        .distinct()
        .join(never_broadcast(vectors), list(FORECAST_KEY))
    )
    predictions = classify(
        model_inputs.join(never_broadcast(versions.drop("target_id")), "model_path"),
        *scoring_key,
    )
    return salted_join(
        assigned,
        predictions.drop("n_missing"),
        scoring_key,
        "left",
        spread_by="request_id",
    )


def _build_feature_lookups(requests: DataFrame) -> DataFrame:
    """Return one row per request and ``feature_index``, with the ``monitor_id`` and ``bucket_ts`` to look up."""
    lags = MINUTE_WINDOW.lags
    width = MINUTE_WINDOW.width
    explode_expr = f"posexplode(flatten(array_repeat(related_ids, {lags}))) AS (feature_index, monitor_id)"
    lag = F.expr(f"{lags} - feature_index div size(related_ids)")
    bucket_ts = add_seconds("anchor_ts", -lag * width).alias("bucket_ts")
    return requests.selectExpr("*", explode_expr).select(
        "request_id", "submitted_at", "feature_index", "monitor_id", bucket_ts
    )


def build_point_in_time_features(
    requests: DataFrame, writes: DataFrame, relations: DataFrame
) -> DataFrame:
    """Build each valid request's features as of its submission time.

    Only writes made at or before ``submitted_at`` are used. ``n_changed`` counts the features
    that differ when built from all writes.
    """
    non_null_requests = requests.dropna(subset=FORECAST_KEY)
    valid_requests = checkpoint_dataframe(
        salted_join(
            non_null_requests,
            filter_nonempty_relations(relations),
            ["target_id"],
            spread_by="request_id",
        )
    )
    lookups = _build_feature_lookups(valid_requests)
    event = F.struct("write_id", average_speed().alias("speed"))
    history = parse_writes(writes, "written_at").withColumn("event", event)
    hot_keys = find_hot_keys(
        lookups.select("monitor_id").union(writes.select(parse_entry_monitor_id())),
        ["monitor_id"],
    )
    joined = as_of_join(
        lookups,
        history,
        BUCKET_KEY,
        at="submitted_at",
        happened="written_at",
        hot=hot_keys,
    )

    speeds = joined.select(
        "request_id",
        "feature_index",
        fill_missing_speed("known.speed").alias("speed"),
        F.expr("known.speed IS DISTINCT FROM final.speed AS changed"),
    )
    vectors = (
        speeds.repartition("request_id")
        .groupBy("request_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("feature_index", "speed")))[
                "speed"
            ].alias("features"),
            F.count_if("changed").cast("int").alias("n_changed"),
        )
    )
    return valid_requests.join(never_broadcast(vectors), "request_id").select(
        "request_id",
        *FORECAST_KEY,
        "features",
        count_missing().alias("n_missing"),
        "n_changed",
    )
