"""Ablation analysis of each model's sensitivity to its target's related monitors.

Every example is rescored once per related monitor. That takes several hundred multiplications per
example, so examples are batched into one row per target and hour and reduced to counts in NumPy.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.functions.speeds import FIRST_CLEAR_CLASS, MISSING_SPEED, N_CLASSES
from jamcast.learning.softmax import predict
from jamcast.operators.features import MINUTE_WINDOW
from jamcast.operators.skew import never_broadcast
from jamcast.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

_COUNTS_SCHEMA = "n_right BIGINT, n_right_without ARRAY<BIGINT>, n_flips ARRAY<BIGINT>"


def _count_outcomes(hour: tuple) -> tuple[int, np.ndarray, np.ndarray]:
    """Return one ``_COUNTS_SCHEMA`` row. ``hour.sources`` holds each position's 1-based monitor index, or 0 for none."""
    features = hour.features.reshape(len(hour.labels), -1)
    coefficients = hour.coefficients.reshape(N_CLASSES, -1)
    monitor_indices = np.resize(hour.sources, features.shape[1])
    baseline_preds = predict(coefficients, features)
    ablated_features = (
        np.where(monitor_indices == index, MISSING_SPEED, features)
        for index in range(1, monitor_indices.max() + 1)
    )
    ablated_preds = np.reshape(
        [predict(coefficients, masked) for masked in ablated_features],
        (-1, len(baseline_preds)),
    )
    status_changed = (ablated_preds < FIRST_CLEAR_CLASS) != (
        baseline_preds < FIRST_CLEAR_CLASS
    )
    return (
        (baseline_preds == hour.labels).sum(),
        (ablated_preds == hour.labels).sum(axis=1),
        status_changed.sum(axis=1),
    )


def _count_outcomes_batch(hours: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(map(_count_outcomes, hours.itertuples()))


def outage_sensitivity(
    examples: DataFrame, relations: DataFrame, models: DataFrame
) -> DataFrame:
    """Evaluate each model, without refitting, under a simulated outage of each related monitor in turn."""
    hourly_examples = examples.groupBy(
        "target_id", MINUTE_WINDOW.block_of("anchor_ts")
    ).agg(F.collect_list(F.struct("label", "features")).alias("examples"))
    monitors = F.array_distinct(F.array_compact("related_ids"))
    target_models = models.join(relations, "target_id").withColumn("monitors", monitors)
    udf_input = F.struct(
        F.col("examples.label").alias("labels"),
        F.flatten("examples.features").alias("features"),
        F.flatten("coefficients").alias("coefficients"),
        F.expr(
            "transform(related_ids, id -> coalesce(array_position(monitors, id), 0)) AS sources"
        ),
    )
    hourly_counts = hourly_examples.join(
        never_broadcast(target_models), "target_id"
    ).select(
        "target_id",
        "monitors",
        F.size("examples").alias("n_examples"),
        F.pandas_udf(_count_outcomes_batch, _COUNTS_SCHEMA)(udf_input).alias("counts"),
    )
    return (
        hourly_counts.select(
            "*", F.posexplode("monitors").alias("number", "monitor_id")
        )
        .groupBy("target_id", "monitor_id")
        .agg(
            F.expr("sum(n_examples) AS n_examples"),
            F.expr("sum(counts.n_right) / sum(n_examples) AS accuracy"),
            F.expr(
                "sum(counts.n_right_without[number]) / sum(n_examples) AS accuracy_without"
            ),
            F.expr("sum(counts.n_flips[number]) AS verdict_flips"),
        )
    )
