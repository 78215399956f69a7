"""Validate fitted models against Spark ML, brute-force references and held-out examples."""

import calendar
import hashlib
import tracemalloc
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from jamcast.learning import clustering, hourly, pooled, softmax, tuning
from jamcast.plans import evaluation, forecasting, training
from jamcast.plans.catalog import with_shared_ctes
from jamcast.plans.inputs import Inputs
from jamcast.sources.folders import checkpoint_dataframe
from tests.compare import assert_rows, to_sorted_rows, run_sql, select
from tests.tables import at, bucket_writes, create_df, minutes, write_tables

EXAMPLES_SCHEMA = (
    "target_id STRING, anchor_ts TIMESTAMP, label INT, features ARRAY<DOUBLE>"
)


def _load_examples(data_dir: str) -> pd.DataFrame:
    return run_sql(data_dir, with_shared_ctes("SELECT * FROM examples")).to_pandas()


def _compute_accuracy(
    examples: pd.DataFrame, coefficients: list, intercepts: list | float = 0.0
) -> float:
    scores = (np.stack(examples["features"])[:, None, :] * np.array(coefficients)).sum(
        axis=2
    ) + intercepts
    return (scores.argmax(axis=1) == examples["label"]).mean()


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


@pytest.fixture
def learnable(data_dir, sample_dir):
    """Return whether to also assert on accuracy. Speeds in the edge-case tables are mostly random."""
    return data_dir == sample_dir


@pytest.fixture(scope="module")
def noisy(spark):
    """Generate non-separable examples of every class, so the optimum is unique. One feature is constant."""
    rng = np.random.default_rng(5)
    features = np.column_stack(
        [rng.normal(30, [5, 20, 40], (400, 3)), np.full(400, -59.0)]
    )
    labels = np.clip((features[:, 1] + rng.normal(0, 15, 400)) // 10, 0, 6).astype(int)
    rows = [
        ("t", at("00:00") + minutes(n), int(labels[n]), list(features[n]))
        for n in range(400)
    ]
    return features, create_df(spark, EXAMPLES_SCHEMA, rows)


def _compute_spark_ml_scores(features, examples_df, **params):
    vectors_df = examples_df.withColumn(
        "features", array_to_vector("features")
    ).coalesce(1)
    model = LogisticRegression(family="multinomial", tol=1e-9, **params).fit(vectors_df)
    return (
        features @ model.coefficientMatrix.toArray().T + model.interceptVector.toArray()
    )


def test_hourly_fit_matches_spark_ml(noisy):
    features, examples_df = noisy
    train_test_df = examples_df.withColumn("side", F.explode(F.lit(["train", "test"])))
    coefficients = np.array(
        hourly.fit_classifiers(train_test_df, ["target_id"]).first().coefficients
    )
    expected = _compute_spark_ml_scores(features, examples_df, fitIntercept=False)
    np.testing.assert_allclose(
        _softmax(features @ coefficients.T), _softmax(expected), atol=1e-3
    )
    assert not coefficients[:, -1].any()


def test_batched_softmax_fit_matches_individual_fits():
    rng = np.random.default_rng(2)
    features = rng.uniform(1, 70, (9, 60, 15))
    labels = rng.integers(0, 7, (9, 60))
    for i in range(9):
        labels[i, 1 + 7 * i :] = softmax.PADDING
    batched = softmax.fit_softmax_batch(features, labels)
    assert np.isfinite(batched).all()
    for i in range(9):
        np.testing.assert_array_equal(
            softmax.fit_softmax_batch(features[[i]], labels[[i]])[0], batched[i]
        )


@pytest.mark.parametrize("chunk_minutes", [1000, 150])
def test_penalised_fit_matches_spark_ml_with_and_without_chunking(noisy, chunk_minutes):
    features, examples_df = noisy
    model = tuning.fit_penalised(examples_df, [0.01], chunk_minutes).first()
    assert model.converged
    scores = features @ np.array(model.coefficients).T + model.intercepts
    expected = _compute_spark_ml_scores(features, examples_df, regParam=0.01)
    np.testing.assert_allclose(_softmax(scores), _softmax(expected), atol=1e-3)


def test_penalised_fit_reports_non_convergence_at_max_passes(noisy):
    assert (
        not tuning.fit_penalised(noisy[1], [0.01], chunk_minutes=150, max_passes=1)
        .first()
        .converged
    )


def test_penalised_fit_converges_with_more_features_than_examples(spark):
    rng = np.random.default_rng(9)
    features = rng.uniform(1, 70, (40, 3000))
    labels = rng.integers(0, 5, 40)
    rows = [
        ("t", at("00:00") + minutes(n), int(labels[n]), list(features[n]))
        for n in range(40)
    ]
    model = tuning.fit_penalised(create_df(spark, EXAMPLES_SCHEMA, rows), [0.1]).first()
    coefficients = np.array(model.coefficients)
    errors = _softmax(features @ coefficients.T + model.intercepts) - np.eye(7)[labels]
    gradient = errors.T @ (
        features - features.mean(axis=0)
    ) / 40 + 0.1 * coefficients * features.var(axis=0, ddof=1)
    assert np.abs(gradient).max() < 1e-4 and np.isfinite(model.intercepts).all()


def test_reported_accuracy_matches_recomputed_accuracy(spark, data_dir, learnable):
    examples = _load_examples(data_dir).query("in_lookback")
    correct_by_split = {True: 0, False: 0}
    for model in training.train_monitor_models(spark, data_dir).collect():
        target_rows = examples[examples.target_id == model.target_id]
        train = target_rows[target_rows.trains]
        test = target_rows[~target_rows.trains]
        assert (model.n_train, model.n_test) == (len(train), len(test))
        if train.empty or test.empty:
            assert (model.status, model.coefficients, model.accuracy) == (
                "skipped",
                None,
                None,
            )
            continue
        assert model.accuracy == pytest.approx(
            _compute_accuracy(test, model.coefficients)
        )
        assert model.status == ("published" if model.accuracy > 0.6 else "rejected")
        correct_by_split[True] += len(train) * _compute_accuracy(
            train, model.coefficients
        )
        correct_by_split[False] += len(test) * model.accuracy
    if learnable:
        assert correct_by_split[True] / examples.trains.sum() > 0.95
        assert correct_by_split[False] / (~examples.trains).sum() > 0.65


def test_end_to_end_pipeline_forecasts_exactly_the_published_targets(
    spark, data_dir, learnable
):
    summary_df = training.ingest_train_forecast(spark, data_dir)
    assert summary_df.where("(status = 'published') != (verdict IS NOT NULL)").isEmpty()
    if learnable:
        assert summary_df.agg(F.avg("accuracy")).first()[0] > 0.6

    buckets = select(
        data_dir,
        "SELECT monitor_id, bucket_ts, speed_sum / vehicle_count FROM arrival_buckets",
    )
    speeds = {(monitor, minute): speed for monitor, minute, speed in buckets}
    relations = dict(
        select(data_dir, "SELECT target_id, related_ids FROM monitor_relations")
    )
    next_ts = max(minute for _, minute in speeds) + minutes(1)
    assert summary_df.count() == len(relations)
    for (
        target,
        n_examples,
        coefficients,
        _,
        status,
        anchor,
        predicted_class,
        _,
    ) in to_sorted_rows(summary_df):
        n_buckets = sum(
            (target, next_ts - minutes(offset)) in speeds for offset in range(1, 59)
        )
        assert (anchor, n_examples) == (next_ts, n_buckets if relations[target] else 0)
        if status == "published":
            features = [
                speeds.get((id_, next_ts - minutes(lag)), -59)
                for lag in (3, 2, 1)
                for id_ in relations[target]
            ]
            assert (
                predicted_class
                == (np.array(coefficients) * features).sum(axis=1).argmax()
            )


def test_examples_split_and_forecast_are_computed_per_training_setting(
    spark, sample_dir
):
    speeds = {
        row[:2]: row[2]
        for row in select(
            sample_dir, "SELECT monitor_id, bucket_ts, avg_speed FROM buckets"
        )
    }
    relations = dict(select(sample_dir, "FROM monitor_relations"))
    latest_ts = max(minute for _, minute in speeds)
    results = training.compare_training_settings(spark, sample_dir).collect()
    assert len(results) == 4 * len(relations) and any(
        row.status == "published" and row.n_lags == 5 for row in results
    )

    def predict(row, anchor):
        lags = range(row.n_lags, 0, -1)
        features = [
            speeds.get((id_, anchor - minutes(lag)), -59)
            for lag in lags
            for id_ in relations[row.target_id]
        ]
        return (np.array(row.coefficients) * features).sum(axis=1).argmax()

    def is_in_train_split(row, anchor):
        split_key = f"{row.seed}|{row.target_id}|{calendar.timegm(anchor.timetuple())}"
        return (
            int(hashlib.md5(split_key.encode()).hexdigest()[:8], 16) % 100
            < row.train_pct
        )

    for row in results:
        lookback = (latest_ts - minutes(offset) for offset in range(61 - row.n_lags))
        anchors = [
            anchor
            for anchor in lookback
            if relations[row.target_id] and (row.target_id, anchor) in speeds
        ]
        test_anchors = [
            anchor for anchor in anchors if not is_in_train_split(row, anchor)
        ]
        assert (row.n_train, row.n_test) == (
            len(anchors) - len(test_anchors),
            len(test_anchors),
        )
        if row.status != "skipped":
            correct = [
                predict(row, anchor) == min(6, speeds[row.target_id, anchor] // 10)
                for anchor in test_anchors
            ]
            assert row.accuracy == pytest.approx(np.mean(correct))
        assert row.predicted_class == (
            predict(row, latest_ts + minutes(1)) if row.status == "published" else None
        )


def test_walk_forward_retraining_evaluates_each_model_on_next_hour(
    spark, data_dir, learnable
):
    expected = {}
    for target, target_rows in _load_examples(data_dir).groupby("target_id"):
        for hour, test in target_rows.groupby(target_rows.anchor_ts.dt.floor("h")):
            train = target_rows[
                target_rows.anchor_ts.between(hour - minutes(58), hour - minutes(1))
            ]
            if len(train):
                expected[target, hour] = train, test
    fits = to_sorted_rows(training.walk_forward_retraining(spark, data_dir))
    assert {fit[:2] for fit in fits} == set(expected)
    for target, hour, n_train, n_test, coefficients, *accuracies in fits:
        splits = expected[target, hour]
        assert [n_train, n_test] == [len(split) for split in splits]
        assert accuracies == pytest.approx(
            [_compute_accuracy(split, coefficients) for split in splits]
        )
    if learnable:
        assert (
            np.average([fit[5] for fit in fits], weights=[fit[2] for fit in fits]) > 0.9
        )
        assert (
            np.average([fit[6] for fit in fits], weights=[fit[3] for fit in fits]) > 0.5
        )


def test_higher_accuracy_threshold_publishes_fewer_and_better_models(
    spark, data_dir, learnable
):
    sweep = (
        evaluation.accuracy_gate_sweep(spark, data_dir)
        .toPandas()
        .set_index("min_accuracy")
        .sort_index()
    )
    ((n_runs,),) = select(
        data_dir,
        """SELECT count(*) FROM (
               SELECT 1 FROM examples WHERE minute(anchor_ts) >= 2
               GROUP BY target_id, date_trunc('hour', anchor_ts) HAVING count(DISTINCT trains) = 2
           )""",
    )
    assert list(sweep.n_models) == [n_runs] * 10
    assert sweep.n_published.is_monotonic_decreasing
    assert list(sweep.holdout_accuracy > sweep.index) == list(sweep.n_published > 0)
    if learnable:
        assert sweep.later_accuracy[0.6] > sweep.later_accuracy_if_rejected[0.6]


def test_tuning_selects_best_accuracy_and_breaks_ties_by_largest_penalty(
    spark, data_dir, learnable
):
    examples = _load_examples(data_dir)
    models = training.tune_monitor_models(spark, data_dir).toPandas()
    for target, candidates in models.groupby("target_id"):
        target_rows = examples[examples.target_id == target]
        assert sorted(candidates.penalty) == list(tuning.PENALTIES)
        assert list(candidates.sort_values(["accuracy", "penalty"]).chosen) == [
            False,
            False,
            True,
        ]
        for model in candidates.itertuples():
            assert (model.n_train, model.n_valid) == (
                (~target_rows.in_last_hour).sum(),
                target_rows.in_last_hour.sum(),
            )
            held_out = target_rows[target_rows.in_last_hour]
            assert model.accuracy == pytest.approx(
                _compute_accuracy(held_out, list(model.coefficients), model.intercepts)
            )
    if learnable:
        best_models = models[models.chosen]
        assert np.average(best_models.accuracy, weights=best_models.n_valid) > 0.65


def test_speed_regression_solves_normal_equations(spark, data_dir):
    next_features_sql = "SELECT target_id, features FROM vectors WHERE anchor_ts = (FROM latest) + INTERVAL 1 MINUTE"
    next_features = dict(select(data_dir, next_features_sql))
    expected = []
    for target, target_rows in _load_examples(data_dir).groupby("target_id"):
        train, test = (
            target_rows[~target_rows.in_last_hour],
            target_rows[target_rows.in_last_hour],
        )
        if len(train):
            mean = np.stack(train.features).mean(axis=0)
            centred = np.stack(train.features) - mean
            weights = np.linalg.solve(
                centred.T @ centred + len(train) * np.eye(len(mean)),
                centred.T @ train.speed,
            )
            intercept = train.speed.mean() - mean @ weights
            errors = np.array(
                [
                    row.features @ weights + intercept - row.speed
                    for row in test.itertuples()
                ]
            )
            rmse = np.sqrt(np.mean(errors**2)) if len(test) else None
            expected.append(
                (
                    target,
                    len(train),
                    len(test),
                    rmse,
                    next_features[target] @ weights + intercept,
                )
            )
    assert_rows(training.train_speed_regression(spark, data_dir), expected)


def test_pooled_model_classifies_last_hour_without_label_leakage(
    spark, data_dir, learnable, tmp_path
):
    predictions_df = training.train_pooled_model(spark, data_dir)
    last_hour_rows = select(
        data_dir, "SELECT target_id, anchor_ts, label FROM examples WHERE in_last_hour"
    )
    assert_rows(predictions_df.drop("predicted_class"), last_hour_rows)
    if learnable:
        assert predictions_df.where("label = predicted_class").count() > 0.8 * len(
            last_hour_rows
        )

    inputs = Inputs(spark, data_dir)
    is_held_out = F.col("anchor_ts") > F.lit(inputs.now - timedelta(hours=1))
    examples_df = pooled.build_pooled_examples(inputs.buckets, inputs.relations)
    relabelled_df = examples_df.withColumn(
        "label", F.when(is_held_out, 0).otherwise(F.col("label"))
    )
    relabelled_predictions_df = pooled.classify_pooled(
        relabelled_df, inputs.now, f"{tmp_path}/model"
    )
    assert_rows(
        relabelled_predictions_df.drop("label"),
        to_sorted_rows(predictions_df.drop("label")),
    )


def test_pooled_fallback_applies_only_to_targets_without_a_model(spark, tmp_path):
    speeds = {"modelled": 55, "slow": 15, "fast": 55, "unlisted": 15}
    totals = [
        (monitor, at("10:00") + minutes(n), speed, 1)
        for monitor, speed in speeds.items()
        for n in range(90)
    ]
    data_dir = write_tables(
        tmp_path,
        bucket_writes=bucket_writes(totals),
        monitor_relations=[
            ("modelled", ["fast"]),
            ("slow", ["slow", "fast"]),
            ("fast", [None]),
            ("unlisted", []),
        ],
        saved_models=[("zeros", "modelled", at("09:00"), [[0.0] * 3] * 7)],
        model_registry=[("modelled", "zeros")],
    )
    assert_rows(
        forecasting.forecast_with_fallback(spark, data_dir),
        [
            ("modelled", at("11:30"), "own", 0, "congested"),
            ("slow", at("11:30"), "pooled", 1, "congested"),
            ("fast", at("11:30"), "pooled", 5, "clear"),
            ("unlisted", at("11:30"), "pooled", 1, "congested"),
        ],
    )


def test_pooled_fallback_learns_jam_pattern_from_earlier_hours(spark, tmp_path):
    # Early in the day, a speed of 35 always precedes a jam. The last hour has no jam, and only its final speed is 35.
    speeds = {at("05:00"): [55, 55, 55, 35, 15] * 30, at("10:00"): [55] * 89 + [35]}
    totals = [
        ("road", start + minutes(n), speed, 1)
        for start, series in speeds.items()
        for n, speed in enumerate(series)
    ]
    data_dir = write_tables(
        tmp_path,
        bucket_writes=bucket_writes(totals),
        monitor_relations=[("road", ["road"])],
    )
    assert_rows(
        forecasting.forecast_with_fallback(spark, data_dir),
        [("road", at("11:30"), "pooled", 1, "congested")],
    )


def test_jam_warning_ranks_jams_above_clear_minutes(spark, data_dir, learnable):
    warnings_df = training.train_jam_warning(spark, data_dir)
    assert_rows(
        warnings_df.drop("probability"),
        select(
            data_dir,
            """SELECT target_id, anchor_ts, label <= 3
               FROM examples JOIN successive_buckets ON monitor_id = target_id AND bucket_ts = anchor_ts
               WHERE in_last_hour AND previous_speed >= 40""",
        ),
    )
    scored = warnings_df.toPandas()
    jam_probs, clear_probs = (
        scored.probability[scored.jammed == outcome].to_numpy()
        for outcome in (True, False)
    )
    assert scored.probability.between(0, 1).all()
    if learnable:
        assert (jam_probs[:, None] > clear_probs).mean() > 0.9


def test_monitors_are_assigned_to_nearest_centroid(spark, data_dir, learnable):
    clustered_df = training.cluster_monitor_profiles(spark, data_dir)
    expected = defaultdict(lambda: [0.0] * 24)
    slow_share_sql = "SELECT monitor_id, hour(ts), avg((speed < 40)::INTEGER) FROM complete_readings GROUP BY ALL"
    for monitor, hour, slow_share in select(data_dir, slow_share_sql):
        expected[monitor][hour] = slow_share
    assert_rows(clustered_df.select("monitor_id", "profile"), expected.items())

    assignments = clustered_df.toPandas()
    profiles = np.stack(assignments.profile)
    centroids = pd.DataFrame(profiles).groupby(assignments.cluster_id).mean()
    assigned_sq_dist = (
        (profiles - centroids.loc[assignments.cluster_id].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((profiles[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1)
    )
    np.testing.assert_allclose(assignments.distance, assigned_sq_dist, atol=1e-12)
    np.testing.assert_allclose(assigned_sq_dist, nearest_sq_dist, atol=1e-12)
    if learnable:
        assert (
            assigned_sq_dist.sum()
            < 0.35 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
        )


def test_identical_profiles_form_one_cluster(spark):
    profiles_df = create_df(
        spark,
        "monitor_id STRING, profile ARRAY<DOUBLE>",
        [(id_, [0.5] * 24) for id_ in "abc"],
    )
    assert_rows(
        clustering.cluster_profiles(profiles_df).drop("profile"),
        [(id_, 0, 0.0) for id_ in "abc"],
    )


def _generate_rush_hour_speeds(n_monitors):
    return (
        50
        + 20 * np.sin(np.arange(180) / 15)
        + np.random.default_rng(3).normal(0, 4, (n_monitors, 180))
    )
