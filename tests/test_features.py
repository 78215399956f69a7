"""Tests for examples, feature vectors and scoring, using a grid of distinct, exactly representable averages."""

import pytest

from jamcast.operators.examples import build_holdout_split
from jamcast.operators.features import (
    FeatureWindow,
    with_anchor_features,
    build_labelled_examples,
    filter_to_lookback,
)
from jamcast.operators.forecasts import forecast, forecast_ahead
from jamcast.sources import schemas
from tests.compare import assert_rows, to_sorted_rows
from tests.tables import at, create_buckets_df, create_df, minutes

ROAD_MONITOR_IDS = ["m3", "m4", "m5", "m6", "m7"]
START = at("23:29")
END = at("23:29") + minutes(60)
BUCKET_TOTALS = {
    (f"m{m}", START + minutes(j)): (8 * j + m, 8)
    for m in range(3, 8)
    for j in range(61)
}
ANCHORS_SCHEMA = "target_id STRING, anchor_ts TIMESTAMP"
MODELS_SCHEMA = "target_id STRING, model_path STRING, coefficients ARRAY<ARRAY<DOUBLE>>"


def _grid_to_buckets_df(spark, grid=BUCKET_TOTALS):
    return create_buckets_df(spark, [(*key, *totals) for key, totals in grid.items()])


def _reference_examples(grid, relations, feature_window):
    def get_avg_speed(monitor, ts):
        total, count = grid.get((monitor, ts), (-59, 1))
        return total / count

    for target, related_ids in relations:
        for monitor, anchor_ts in grid:
            if monitor == target and related_ids:
                lag_timestamps = [
                    anchor_ts - feature_window.periods(lag)
                    for lag in range(feature_window.lags, 0, -1)
                ]
                features = [
                    get_avg_speed(related_id, ts)
                    for ts in lag_timestamps
                    for related_id in related_ids
                ]
                yield target, anchor_ts, min(
                    int(get_avg_speed(target, anchor_ts) / 10), 6
                ), features


def test_one_hour_lookback_yields_58_examples_with_oldest_lag_first(spark):
    relations_df = create_df(
        spark,
        schemas.RELATIONS,
        [("m5", ROAD_MONITOR_IDS), ("silent", ROAD_MONITOR_IDS)],
    )
    examples_df = filter_to_lookback(
        build_labelled_examples(_grid_to_buckets_df(spark), relations_df), END
    )
    rows = to_sorted_rows(examples_df.select("anchor_ts", "label", "features"))
    assert [
        sum(label == class_id for _, label, _ in rows) for class_id in range(7)
    ] == [7, 10, 10, 10, 10, 10, 1]
    assert rows[0][2] == [
        minute + eighths / 8 for minute in range(3) for eighths in range(3, 8)
    ]


@pytest.mark.parametrize(
    "shape",
    [
        FeatureWindow(),
        FeatureWindow(lags=1),
        FeatureWindow(lags=70),
        FeatureWindow(width=300, lags=2),
    ],
    ids=str,
)
def test_features_follow_relation_order_and_mark_gaps_as_missing(spark, shape):
    aligned_buckets = [
        (key, totals)
        for key, totals in BUCKET_TOTALS.items()
        if key[1].timestamp() % shape.width == 0
    ]
    grid = dict(item for index, item in enumerate(aligned_buckets) if index % 7)
    relations = [
        ("m5", ROAD_MONITOR_IDS[::-1]),
        ("m3", ["m4", None, "m4", "never"]),
        ("m7", []),
    ]
    examples_df = build_labelled_examples(
        _grid_to_buckets_df(spark, grid),
        create_df(spark, schemas.RELATIONS, relations),
        shape,
    )
    assert_rows(
        examples_df.select("target_id", "anchor_ts", "label", "features"),
        _reference_examples(grid, relations, shape),
    )


def test_prediction_features_match_training_features(spark):
    relations_df = create_df(
        spark, schemas.RELATIONS, [("m5", ROAD_MONITOR_IDS), ("m3", ["m4", None])]
    )
    examples_df = build_labelled_examples(
        _grid_to_buckets_df(spark), relations_df
    ).drop("speed", "label")
    anchors_df = examples_df.select("target_id", "anchor_ts")
    assert_rows(
        with_anchor_features(anchors_df, _grid_to_buckets_df(spark), relations_df),
        to_sorted_rows(examples_df),
    )


def test_holdout_split_is_independent_of_other_rows_and_partitioning(spark):
    relations_df = create_df(
        spark,
        schemas.RELATIONS,
        [(monitor, ROAD_MONITOR_IDS) for monitor in ROAD_MONITOR_IDS],
    )
    split_rows = to_sorted_rows(
        build_holdout_split(_grid_to_buckets_df(spark), relations_df).drop("trainable")
    )
    subset_df = _grid_to_buckets_df(spark).where("speed_sum > 300").repartition(7)
    assert set(
        to_sorted_rows(build_holdout_split(subset_df, relations_df).drop("trainable"))
    ) < set(split_rows)
    assert (
        0.5 < sum(split == "train" for *_, split in split_rows) / len(split_rows) < 0.7
    )


def test_forecast_selects_highest_scoring_class_even_with_missing_features(spark):
    weights = [
        [
            ((7 * class_id + 3 * index) % 11 - 5) / 8 * (class_id > 0)
            for index in range(15)
        ]
        for class_id in range(7)
    ]
    relations_df = create_df(
        spark,
        schemas.RELATIONS,
        [
            ("m5", ROAD_MONITOR_IDS),
            ("tied", ROAD_MONITOR_IDS),
            ("new", ROAD_MONITOR_IDS),
            ("bare", []),
        ],
    )
    models_df = create_df(
        spark,
        MODELS_SCHEMA,
        [("m5", "fitted", weights), ("tied", "zeros", [[0.0] * 15] * 7)],
    )
    future_ts = END + minutes(150)
    anchors = [
        ("m5", END),
        ("m5", future_ts),
        ("tied", END),
        ("new", END),
        ("bare", END),
        ("unknown", END),
    ]
    assert_rows(
        forecast(
            create_df(spark, ANCHORS_SCHEMA, anchors),
            _grid_to_buckets_df(spark),
            relations_df,
            models_df,
        ),
        [
            ("m5", END, "fitted", 0, 3, "congested"),
            ("m5", future_ts, "fitted", 15, 5, "clear"),
            ("tied", END, "zeros", 0, 0, "congested"),
            ("new", END, None, 0, None, None),
            ("bare", END, None, 0, None, None),
        ],
    )


def test_forecast_ahead_propagates_congestion_downstream(spark):
    # Each model predicts its upstream monitor's class from the previous minute.
    # "unit" always reads 1, so its weight acts as the intercept.
    weights = [
        [0, 0, 0, 0, 2.0 * (10 * class_id + 5), -((10.0 * class_id + 5) ** 2)]
        for class_id in range(7)
    ]
    upstream = {"b": "a", "c": "b", "d": "c"}
    relations_df = create_df(
        spark,
        schemas.RELATIONS,
        [(target, [source, "unit"]) for target, source in upstream.items()],
    )
    models_df = create_df(
        spark, MODELS_SCHEMA, [(target, target, weights) for target in upstream]
    )
    buckets_df = create_buckets_df(
        spark,
        [
            ("unit", END, 1, 1),
            ("a", END, 12, 1),
            *((monitor, END, 55, 1) for monitor in upstream),
        ],
    )
    forecasts_df = forecast_ahead(buckets_df, relations_df, models_df, END, steps=4)
    expected_classes = {"b": [1, 1, 1, 1], "c": [5, 1, 1, 1], "d": [5, 5, 1, 1]}
    assert_rows(
        forecasts_df.select("target_id", "step", "predicted_class"),
        [
            (target, step, class_id)
            for target, class_ids in expected_classes.items()
            for step, class_id in enumerate(class_ids, 1)
        ],
    )


def test_feature_window_rejects_zero_lags():
    with pytest.raises(ValueError):
        FeatureWindow(lags=0)
