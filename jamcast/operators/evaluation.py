"""Evaluation metrics for models and their stored forecasts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamcast.functions.clock import (
    HOUR,
    MINUTE,
    timestamp_literal,
    period_end,
    periods_between,
    add_seconds,
)
from jamcast.functions.columns import fraction_where
from jamcast.functions.scoring import (
    class_scores,
    congestion_probability,
    explode_features,
    predicted_class,
)
from jamcast.functions.speeds import N_CLASSES, is_congested_class, speed_class
from jamcast.operators.features import (
    MINUTE_WINDOW,
    extract_examples,
    build_speed_panels,
    filter_to_lookback,
)
from jamcast.operators.forecasts import classify
from jamcast.operators.latest import get_latest_per_key
from jamcast.operators.models import (
    MIN_ACCURACY,
    filter_compatible_models,
    passes_accuracy_threshold,
)
from jamcast.operators.series import as_of_join
from jamcast.operators.skew import find_hot_keys, never_broadcast, salted_join

# Each candidate is scored on an hour of examples, so a few thousand candidates are enough to saturate a task.
CANDIDATES_PER_SHARD = 1000


def _join_examples_to_models(
    models: DataFrame, buckets: DataFrame, relations: DataFrame
) -> DataFrame:
    """Build examples for the targets in ``models``, each joined to its target's model row."""
    return extract_examples(
        build_speed_panels(buckets, relations).join(
            never_broadcast(models), "target_id"
        )
    )


def _is_correct(prediction_col: str = "predicted_class") -> Column:
    return F.col(prediction_col) == F.col("label")


def recheck_models(
    buckets: DataFrame,
    relations: DataFrame,
    models: DataFrame,
    latest: datetime,
    min_accuracy: float = MIN_ACCURACY,
) -> DataFrame:
    """Compare each model's accuracy over the hour up to ``latest`` with a persistence (no-change) baseline."""
    recent_examples = filter_to_lookback(
        _join_examples_to_models(models, buckets, relations), latest
    )
    recent_examples = recent_examples.withColumn(
        "previous_class", speed_class(F.element_at("own_speeds", -1))
    )
    classified = classify(
        recent_examples, "target_id", "anchor_ts", "label", "previous_class"
    )
    metrics = classified.groupBy("target_id").agg(
        F.count("*").alias("n_examples"),
        fraction_where(_is_correct()).alias("accuracy"),
        fraction_where(_is_correct("previous_class")).alias("baseline_accuracy"),
    )
    return (
        models.select("target_id", "model_path")
        .join(metrics, "target_id", "left")
        .fillna(0, ["n_examples"])
        .withColumn("passes", passes_accuracy_threshold(min_accuracy))
    )


def _get_active_versions(versions: DataFrame) -> DataFrame:
    """Return the active ``versions``, oldest first, for each target and block in which a new model takes effect.

    Only the newest model as of each anchor can be used, so a block has at most 61 versions.
    """
    just_before_trained_at = F.col("trained_at") - F.expr("INTERVAL 1 MICROSECOND")
    effective_versions = versions.select(
        "target_id",
        period_end(just_before_trained_at, MINUTE).alias("first_anchor"),
        F.struct("trained_at", "model_path", "coefficients").alias("version"),
    )
    blocks = (
        get_latest_per_key(effective_versions, ["target_id", "first_anchor"], "version")
        .groupBy("target_id", MINUTE_WINDOW.block_of("first_anchor").alias("block"))
        .agg(F.sort_array(F.collect_list("version")).alias("released"))
    )
    previous_version = F.lag(F.element_at("released", -1)).over(
        Window.partitionBy("target_id").orderBy("block")
    )
    return blocks.withColumn(
        "versions", F.array_compact(F.array_prepend("released", previous_version))
    ).drop("released")


def backtest(
    buckets: DataFrame, relations: DataFrame, saved_models: DataFrame
) -> DataFrame:
    """Score each example with the newest compatible model as of its anchor, and aggregate by model and model age."""
    releases = _get_active_versions(
        filter_compatible_models(saved_models, relations)
    ).withColumn("event", F.struct("block", "versions"))
    panels = as_of_join(
        build_speed_panels(buckets, relations),
        releases,
        ["target_id"],
        at="block",
        happened="block",
    )
    active_model = F.expr(
        "try_element_at(filter(known.versions, version -> version.trained_at <= anchor_ts), -1)"
    )
    examples = (
        extract_examples(panels.where("known IS NOT NULL"))
        .where("known.versions[0].trained_at <= anchor_ts")
        .withColumn("model", active_model)
        .select("*", "model.*")
        .withColumn("age_hours", periods_between("trained_at", "anchor_ts", HOUR))
    )
    group_cols = ["target_id", "model_path", "age_hours"]
    return (
        classify(examples, *group_cols, "anchor_ts", "label")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_examples"),
            F.count_if(_is_correct()).alias("n_correct"),
            fraction_where(_is_correct()).alias("accuracy"),
            F.avg(F.abs(F.col("predicted_class") - F.col("label"))).alias(
                "mean_class_error"
            ),
        )
    )


def compare_candidates(
    candidates: DataFrame,
    buckets: DataFrame,
    relations: DataFrame,
    models: DataFrame,
    latest: datetime,
) -> DataFrame:
    """Compare each compatible candidate with its target's current model over the hour up to ``latest``."""
    panels = salted_join(
        filter_compatible_models(candidates, relations).selectExpr(
            "run_id", "target_id", "coefficients AS candidate"
        ),
        build_speed_panels(buckets, relations).join(
            never_broadcast(models), "target_id"
        ),
        ["target_id"],
        spread_by="run_id",
        hot=find_hot_keys(candidates, ["target_id"], CANDIDATES_PER_SHARD),
    )
    classified = (
        filter_to_lookback(extract_examples(panels), latest)
        .select("*", explode_features())
        .groupBy("run_id", "target_id", "anchor_ts", "label")
        .agg(
            predicted_class().alias("predicted_class"),
            predicted_class("candidate").alias("candidate_class"),
        )
    )
    metrics = classified.groupBy("run_id", "target_id").agg(
        F.count("*").alias("n_examples"),
        F.count_if(_is_correct("candidate_class")).alias("candidate_right"),
        F.count_if(_is_correct()).alias("current_right"),
        F.count_if(F.col("candidate_class") != F.col("predicted_class")).alias(
            "n_disagree"
        ),
    )
    return metrics.selectExpr(
        "*", "if(candidate_right > current_right, 'candidate', 'current') AS winner"
    )


def compute_calibration(
    buckets: DataFrame, relations: DataFrame, models: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Compare predicted congestion probability with the observed congestion rate, in equal-width bins."""
    scored = (
        _join_examples_to_models(models, buckets, relations)
        .select("*", explode_features())
        .groupBy("target_id", "anchor_ts", "label")
        .agg(class_scores().alias("scores"))
        .withColumn("probability", congestion_probability("scores"))
    )
    probability_bin = F.least(
        F.floor(F.col("probability") * n_bins), F.lit(n_bins - 1)
    ).cast("int")
    return scored.groupBy(probability_bin.alias("bin")).agg(
        F.count("*").alias("n_examples"),
        F.avg("probability").alias("mean_probability"),
        F.count_if(is_congested_class("label")).alias("n_congested"),
        fraction_where(is_congested_class("label")).alias("observed_share"),
    )


def sweep_accuracy_thresholds(trials: DataFrame) -> DataFrame:
    """Report how many models each accuracy threshold from 0 to 0.9 would publish, and their later accuracy.

    ``trials`` has one row per fitted model, with its holdout ``accuracy``, the number of examples
    after training (``n_later``) and how many of those it predicted correctly (``n_later_right``).
    """
    passes_threshold = F.col("accuracy") > F.col("min_accuracy")

    def compute_later_accuracy(condition: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(condition, F.col("n_later_right"))),
            F.sum(F.when(condition, F.col("n_later"))),
        )

    thresholds = F.explode(F.lit([tenths / 10 for tenths in range(10)]))
    return (
        trials.withColumn("min_accuracy", thresholds)
        .groupBy("min_accuracy")
        .agg(
            F.count("*").alias("n_models"),
            F.count_if(passes_threshold).alias("n_published"),
            F.avg(F.when(passes_threshold, F.col("accuracy"))).alias(
                "holdout_accuracy"
            ),
            compute_later_accuracy(passes_threshold).alias("later_accuracy"),
            compute_later_accuracy(~passes_threshold).alias(
                "later_accuracy_if_rejected"
            ),
        )
    )


def class_drift(buckets: DataFrame, models: DataFrame, latest: datetime) -> DataFrame:
    """Measure drift in each target's class distribution.

    Drift is the total variation distance between the hour before training and the last hour.
    """
    training_times = models.select("target_id", "trained_at")
    minute = F.col("bucket_ts")
    flagged = training_times.join(
        buckets.withColumnRenamed("monitor_id", "target_id"), "target_id"
    ).select(
        "target_id",
        speed_class("avg_speed").alias("band"),
        (
            (minute > add_seconds("trained_at", -HOUR))
            & (minute <= F.col("trained_at"))
        ).alias("is_then"),
        (minute > timestamp_literal(latest - timedelta(hours=1))).alias("is_now"),
    )

    def build_share_sql(class_id: int, flag_col: str) -> str:
        return f"try_divide(count_if({flag_col} AND band = {class_id}), count_if({flag_col}))"

    share_diffs = (
        f"abs({build_share_sql(class_id, 'is_then')} - {build_share_sql(class_id, 'is_now')})"
        for class_id in range(N_CLASSES)
    )
    metrics = flagged.groupBy("target_id").agg(
        F.count_if("is_then").alias("n_then"),
        F.count_if("is_now").alias("n_now"),
        (F.expr(" + ".join(share_diffs)) / 2).alias("drift"),
    )
    return training_times.join(metrics, "target_id", "left").fillna(
        0, ["n_then", "n_now"]
    )


def with_outcomes(predictions: DataFrame, buckets: DataFrame) -> DataFrame:
    """Add ``actual_class`` to each forecast from the bucket it predicted, or null if that bucket is missing."""
    outcomes = buckets.select(
        F.col("monitor_id").alias("target_id"),
        F.col("bucket_ts").alias("anchor_ts"),
        speed_class("avg_speed").alias("actual_class"),
    )
    return predictions.join(
        never_broadcast(outcomes), ["target_id", "anchor_ts"], "left"
    )


def confusion_matrix(predictions: DataFrame, buckets: DataFrame) -> DataFrame:
    """Count forecasts by actual and predicted class, returning a row for each of the 49 cells."""
    class_cols = ["actual_class", "predicted_class"]
    cell_counts = (
        with_outcomes(predictions, buckets)
        .groupBy(*class_cols)
        .agg(F.count("*").alias("n_forecasts"))
    )
    grid = predictions.sparkSession.range(N_CLASSES**2, numPartitions=1).selectExpr(
        f"int(id div {N_CLASSES}) AS actual_class",
        f"int(id % {N_CLASSES}) AS predicted_class",
    )

    def normalize_by(class_col: str) -> Column:
        return F.try_divide(
            "n_forecasts", F.sum("n_forecasts").over(Window.partitionBy(class_col))
        )

    matrix = grid.join(cell_counts, class_cols, "left").fillna(0, ["n_forecasts"])
    return matrix.withColumns(
        {
            "share_of_actual": normalize_by("actual_class"),
            "share_of_predicted": normalize_by("predicted_class"),
        }
    )


def compute_warning_quality(predictions: DataFrame, buckets: DataFrame) -> DataFrame:
    """Compute hits, false alarms, misses, precision and recall of congestion warnings per target."""
    is_predicted_jam = is_congested_class("predicted_class")
    is_actual_jam = is_congested_class("actual_class")
    return (
        with_outcomes(predictions, buckets)
        .groupBy("target_id")
        .agg(
            F.count_if(is_actual_jam.isNull()).alias("n_unresolved"),
            F.count_if(is_predicted_jam & is_actual_jam).alias("hits"),
            F.count_if(is_predicted_jam & ~is_actual_jam).alias("false_alarms"),
            F.count_if(~is_predicted_jam & is_actual_jam).alias("misses"),
            F.count_if(~is_predicted_jam & ~is_actual_jam).alias("correct_clears"),
        )
        .selectExpr(
            "*",
            "try_divide(hits, hits + false_alarms) AS jam_precision",
            "try_divide(hits, hits + misses) AS jam_recall",
        )
    )
