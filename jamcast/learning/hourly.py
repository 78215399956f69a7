"""Train an independent speed classifier per target on about an hour of examples.

Each fit is small and there is one per target, so training is parallelised across targets: Spark
collects each model's examples into one row, and each task fits the rows in its partition. Using one
Spark ML estimator per target would instead run a hundred jobs for every few dozen examples.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamcast.functions.clock import (
    HOUR,
    MINUTE,
    period_end,
    period_start,
    periods_between,
)
from jamcast.learning.softmax import PADDING, fit_softmax_batch, predict
from jamcast.operators.examples import EXAMPLE_COLUMNS, TEST, TRAIN, assign_split
from jamcast.operators.features import LOOKBACK, MINUTE_WINDOW
from jamcast.operators.forecasts import classify
from jamcast.operators.models import MIN_ACCURACY, passes_accuracy_threshold
from jamcast.operators.skew import never_broadcast
from jamcast.parallel import repartition_for_cpu, pickle_module_by_value
from jamcast.sources.folders import checkpoint_dataframe

pickle_module_by_value(__name__)

PUBLISHED = "published"

_HOURLY_FIT_KEYS = ["target_id", "hour_ts"]
_FIT_RESULT_SCHEMA = (
    "coefficients ARRAY<ARRAY<DOUBLE>>, train_accuracy DOUBLE, test_accuracy DOUBLE"
)
_FITS_PER_BATCH = 64
_PAD_TO_MULTIPLE = 60


class _Examples(NamedTuple):
    features: np.ndarray
    labels: np.ndarray

    def accuracy(self, coefficients: np.ndarray) -> float:
        return np.mean(predict(coefficients, self.features) == self.labels)


def _split_train_test(row: tuple) -> tuple[_Examples, _Examples]:
    """Split a grouped row into train and test sets, sorted by time so the fit is independent of shuffle order."""
    order = np.argsort(row.anchors)
    features = row.features.reshape(len(order), -1)[order]
    labels = row.labels[order]
    is_train = row.trains[order]
    return _Examples(features[is_train], labels[is_train]), _Examples(
        features[~is_train], labels[~is_train]
    )


def _iter_padded_batches(
    train_sets: Sequence[_Examples],
) -> Iterator[tuple[list[int], _Examples]]:
    """Yield batches of training sets padded to the same shape, along with their indices in ``train_sets``."""
    indices_by_shape = defaultdict(list)
    for idx, (features, _) in enumerate(train_sets):
        n_rows, n_features = features.shape
        indices_by_shape[n_rows + -n_rows % _PAD_TO_MULTIPLE, n_features].append(idx)
    for (n_rows, n_features), indices in indices_by_shape.items():
        for start in range(0, len(indices), _FITS_PER_BATCH):
            batch_indices = indices[start : start + _FITS_PER_BATCH]
            batch = _Examples(
                np.zeros((len(batch_indices), n_rows, n_features)),
                np.full((len(batch_indices), n_rows), PADDING),
            )
            for position, (features, labels) in enumerate(
                train_sets[idx] for idx in batch_indices
            ):
                batch.features[position, : len(labels)] = features
                batch.labels[position, : len(labels)] = labels
            yield batch_indices, batch


def _fit_rows(rows: pd.DataFrame) -> pd.DataFrame:
    """Fit a model per grouped row. Results follow ``_FIT_RESULT_SCHEMA`` and are all null if either split is empty."""
    results = [(None, None, None)] * len(rows)
    valid_indices = np.flatnonzero(
        [is_train.any() and not is_train.all() for is_train in rows["trains"]]
    )
    splits = [_split_train_test(row) for row in rows.iloc[valid_indices].itertuples()]
    for batch_indices, batch in _iter_padded_batches([train for train, _ in splits]):
        for idx, coefficients in zip(batch_indices, fit_softmax_batch(*batch)):
            accuracies = (split.accuracy(coefficients) for split in splits[idx])
            results[valid_indices[idx]] = list(coefficients), *accuracies
    return pd.DataFrame(
        results, columns=["coefficients", "train_accuracy", "test_accuracy"]
    )


def fit_classifiers(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys``, which must include ``target_id``, and fit a classifier on each group's training split.

    Each group's examples must come from one lookback window, which bounds the group size. Returns the keys,
    ``n_train``, ``n_test``, ``coefficients``, ``train_accuracy`` and ``test_accuracy``; the last
    three are null if either split (the ``side`` column) is empty.
    """
    is_train = F.col("side") == TRAIN
    example = F.struct(
        F.unix_seconds("anchor_ts").alias("anchor"),
        is_train.alias("trains"),
        "label",
        "features",
    )
    grouped = (
        repartition_for_cpu(examples, "target_id")
        .groupBy(*keys)
        .agg(
            F.count_if(is_train).alias("n_train"),
            F.count_if(~is_train).alias("n_test"),
            F.collect_list(example).alias("examples"),
        )
    )
    udf_input = F.struct(
        F.col("examples.anchor").alias("anchors"),
        F.col("examples.trains").alias("trains"),
        F.col("examples.label").alias("labels"),
        F.flatten("examples.features").alias("features"),
    )
    fitted = grouped.withColumn(
        "fit", F.pandas_udf(_fit_rows, _FIT_RESULT_SCHEMA)(udf_input)
    )
    return fitted.select(*keys, "n_train", "n_test", "fit.*")


def evaluate_targets(
    examples: DataFrame, relations: DataFrame, min_accuracy: float = MIN_ACCURACY
) -> DataFrame:
    """Fit and evaluate a model for every target on one lookback window of train and test examples.

    ``status`` is ``skipped`` if either split is empty, ``published`` if the holdout ``accuracy``
    passes the ``min_accuracy`` threshold, and ``rejected`` otherwise.
    """
    fitted = fit_classifiers(examples, ["target_id"]).drop("train_accuracy")
    status = F.when(F.isnull("accuracy"), "skipped").when(
        passes_accuracy_threshold(min_accuracy), PUBLISHED
    )
    return (
        relations.join(
            never_broadcast(fitted.withColumnRenamed("test_accuracy", "accuracy")),
            "target_id",
            "left",
        )
        .fillna(0, ["n_train", "n_test"])
        .withColumn("status", status.otherwise("rejected"))
    )


def _is_in_next_training_window() -> Column:
    """Check whether an example is in the lookback window of a training run just before the next hour starts."""
    minutes_left = periods_between("anchor_ts", period_end("anchor_ts", HOUR), MINUTE)
    return minutes_left <= LOOKBACK - MINUTE_WINDOW.lags + 1


def walk_forward(examples: DataFrame) -> DataFrame:
    """Run walk-forward validation: retrain every target at the start of each hour and test on that hour.

    No example window appears in both the train and test splits of a fit.
    """
    current_hour = period_start("anchor_ts", HOUR)
    next_hour = period_end("anchor_ts", HOUR)
    split_assignments = F.stack(
        F.lit(2), current_hour, F.lit(TEST), next_hour, F.lit(TRAIN)
    ).alias("hour_ts", "side")
    split_examples = examples.select("*", split_assignments).where(
        (F.col("side") == TEST) | _is_in_next_training_window()
    )
    return fit_classifiers(split_examples, _HOURLY_FIT_KEYS).where(
        "n_train > 0 AND n_test > 0"
    )


def replay_training_runs(examples: DataFrame) -> DataFrame:
    """Backtest the training job, including its holdout split, as if it had run at the start of every hour.

    Returns one row per fitted target and ``hour_ts``: the holdout ``accuracy`` used for the threshold check,
    and how many of the following hour's ``n_later`` examples were classified correctly (``n_later_right``).
    """
    examples = checkpoint_dataframe(examples.select(*EXAMPLE_COLUMNS))
    split_examples = examples.where(_is_in_next_training_window()).withColumns(
        {"hour_ts": period_end("anchor_ts", HOUR), "side": assign_split()}
    )
    models = fit_classifiers(split_examples, _HOURLY_FIT_KEYS).where(
        "n_train > 0 AND n_test > 0"
    )
    backtest_examples = examples.withColumn("hour_ts", period_start("anchor_ts", HOUR))
    scoring_input = models.withColumnRenamed("test_accuracy", "accuracy").join(
        never_broadcast(backtest_examples), _HOURLY_FIT_KEYS, "left"
    )
    return (
        classify(scoring_input, *_HOURLY_FIT_KEYS, "accuracy", "anchor_ts", "label")
        .groupBy(*_HOURLY_FIT_KEYS, "accuracy")
        .agg(
            F.count("label").alias("n_later"),
            F.expr("count_if(predicted_class = label) AS n_later_right"),
        )
    )
