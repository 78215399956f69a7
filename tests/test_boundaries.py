"""Boundary tests that compare query output on small inputs with hand-computed results."""

from datetime import date, datetime
from typing import NamedTuple

import pytest

from jamcast.plans import audits, evaluation, roads
from jamcast.plans.catalog import all_queries
from tests.compare import assert_rows
from tests.overlap import submit_for_selected_tests
from tests.tables import at, bucket_writes, make_message, minutes, write_tables


def at_minute(offset: float) -> datetime:
    """Return the timestamp ``offset`` minutes after 2024-06-04 00:00."""
    return at("00:00", "2024-06-04") + minutes(offset)


def _make_bucket_series(**speeds: dict[int, int]) -> list[tuple]:
    return [
        (monitor, at_minute(offset), speed, 1)
        for monitor, series in speeds.items()
        for offset, speed in series.items()
    ]


def _make_coefficients(weights_by_class: dict[int, list[float]]) -> list[list[float]]:
    return [weights_by_class.get(class_id, [0.0] * 3) for class_id in range(7)]


# Covers exactly 40 km/h, congestion across midnight, a tie for the lowest speed,
# and gaps of 4 (f), 5 (a, c) and 6 (b) minutes.
NETWORK_TABLES = {
    "bucket_writes": bucket_writes(
        [
            ("a", at_minute(-2), 39, 1),
            ("a", at_minute(-2), 0, 0),
            ("a", at_minute(-1), 60, 2),
        ]
        + _make_bucket_series(
            a={-2: 40, 0: 10, 6: 70},
            b={-1: 40, 0: 10, 7: 20},
            c={1: 39, 2: 50},
            f={3: 60},
        )
    ),
    "monitor_relations": [
        ("a", ["a"]),
        ("b", ["b", "a", "a", None, "d"]),
        ("d", ["e"]),
        ("z", []),
        ("9", ["10"]),
    ],
}

# Covers zero speed sums on both sides of midnight, morning speeds just under (b) and exactly at (c)
# half the baseline, and a monitor with a single reading (d).
ARCHIVE_TABLES = {
    "speed_readings": [
        *[(1, "a", 0, at_minute(-1e-4))] * 2,
        *[
            (2, "a", 40, at_minute(-60)),
            (3, "a", 5, at_minute(0)),
            (4, "a", -5, at_minute(0)),
        ],
        *[
            (5, "a", None, at_minute(0)),
            (6, "a", 39, None),
            (7, None, 50, at_minute(0)),
            (8, "d", 40, at_minute(-960)),
        ],
        *[
            (10, "b", 40, at_minute(-960)),
            (11, "b", 19, at_minute(480)),
            (12, "c", 40, at_minute(-960)),
            (13, "c", 20, at_minute(480)),
        ]
        * 5,
    ]
}

# Covers delays of exactly one minute, just over one minute and just below zero,
# plus one duplicate offset and two missing offsets.
TOPIC_TABLES = {
    "speed_messages": [
        make_message(1, "a", 50, at_minute(0), sent=at_minute(-1)),
        make_message(2, "a", 50, at_minute(0), sent=at_minute(-1.0001)),
        make_message(2, "a", 50, at_minute(1), sent=at_minute(1.00001)),
        make_message(5, "a", 50, at_minute(2)),
    ]
}

# The current model predicts class 5 if u reported a minute earlier; otherwise the tie resolves to class 0.
# Its accuracy is exactly 60%.
CURRENT_COEFFICIENTS = _make_coefficients({5: [0, 0, 1]})
MODEL_TABLES = {
    "bucket_writes": bucket_writes(
        _make_bucket_series(
            u={-1: 50, 0: 60},
            t={-119: 15, -59: 55, -1: 55, 0: 55, 1: 40, 2: 5, 3: 5, 57: 39},
        )
    ),
    "monitor_relations": [("t", ["u"])],
    "saved_models": [
        ("old", "t", at_minute(-120), _make_coefficients({})),
        ("new", "t", at_minute(-59), CURRENT_COEFFICIENTS),
        ("wide", "t", at_minute(0), [[0.0] * 6] * 7),
        ("orphan", "gone", at_minute(0), CURRENT_COEFFICIENTS),
    ],
    "model_registry": [("t", "new"), ("gone", "orphan"), ("lost", "nowhere")],
    "candidate_models": [
        (run_id, "t", at_minute(0), None, weights)
        for run_id, weights in enumerate(
            [
                _make_coefficients({}),
                CURRENT_COEFFICIENTS,
                _make_coefficients({4: [0, 1, 2], 5: [0, 0, 1]}),
            ]
        )
    ],
    "prediction_writes": [
        (write_id, f"{at_minute(offset):%Y-%m-%d %H:%M}", "t", value, at_minute(0))
        for write_id, (offset, value) in enumerate(
            [
                (0, "3.0"),
                (0, "5.0"),
                (1, "3.0"),
                (2, "3.0"),
                (3, "0.0"),
                (3, "0"),
                (9, "1.0"),
                (57, "4.0"),
            ]
        )
    ],
}

STEADY_SPEED_TABLES = {
    "bucket_writes": bucket_writes(
        _make_bucket_series(t=dict.fromkeys(range(-58, 2), 5) | {0: 55})
    ),
    "monitor_relations": [("t", [None])],
}


def _make_reconciliation_tables(
    topic_minutes: range, store_minutes: range
) -> dict[str, list[tuple]]:
    """Build topic and store tables with one mismatch of each type in their overlapping minutes, 2 and 3."""
    messages = [
        make_message(0, "a", 50, at_minute(minute - 1)) for minute in topic_minutes
    ] + [make_message(0, "b", 30, at_minute(2.999))]
    return {
        "speed_messages": messages,
        "bucket_writes": bucket_writes(
            _make_bucket_series(a=dict.fromkeys(store_minutes, 50) | {2: 51}, c={3: 20})
        ),
    }


EXPECTED_MISMATCHES = [
    ("a", at_minute(2), 50, 1, 51, 1, "differs"),
    ("b", at_minute(3), 30, 1, None, None, "not_stored"),
    ("c", at_minute(3), None, None, 20, 1, "not_received"),
]


class QueryCase(NamedTuple):
    """Input ``tables`` and the ``rows`` expected after filtering by ``where`` and selecting ``columns``."""

    tables: dict[str, list[tuple]]
    rows: list[tuple]
    where: str = "true"
    columns: str = "*"


QUERY_CASES = {
    "network_congestion_index": QueryCase(
        NETWORK_TABLES,
        [
            (at_minute(-2), 1, 0, 0, 1, 0.0, 40.0),
            (at_minute(-1), 2, 1, 1, 3, 2 / 3, 100 / 3),
            (at_minute(0), 2, 2, 1, 2, 1.0, 10.0),
            (at_minute(1), 1, 1, 0, 1, 1.0, 39.0),
            (at_minute(7), 1, 1, 0, 1, 1.0, 20.0),
        ],
        "avg_speed <= 40",
    ),
    "congestion_episodes": QueryCase(
        NETWORK_TABLES,
        [
            ("a", at_minute(-1), at_minute(0), 2, 3, 70 / 3, 10.0, False),
            ("b", at_minute(0), at_minute(0), 1, 1, 10.0, 10.0, False),
            ("b", at_minute(7), at_minute(7), 1, 1, 20.0, 20.0, False),
            ("c", at_minute(1), at_minute(1), 1, 1, 39.0, 39.0, True),
        ],
    ),
    "congestion_clusters": QueryCase(
        NETWORK_TABLES,
        [
            ("a", at_minute(-1), at_minute(0), 2, 3, 4, 10.0),
            ("b", at_minute(7), at_minute(7), 1, 1, 1, 20.0),
            ("c", at_minute(1), at_minute(1), 1, 1, 1, 39.0),
        ],
    ),
    "worst_monitors_per_hour": QueryCase(
        NETWORK_TABLES,
        [
            (at_minute(-60), 1, "a", 1, 2, 30.0),
            (at_minute(0), 1, "b", 2, 2, 15.0),
            (at_minute(0), 2, "a", 1, 1, 10.0),
            (at_minute(0), 3, "c", 1, 1, 39.0),
        ],
    ),
    "corridor_bottlenecks": QueryCase(
        NETWORK_TABLES,
        [
            ("b", at_minute(-1), 2, 1, 100 / 3, "a", 30.0),
            ("b", at_minute(0), 2, 2, 10.0, "b", 10.0),
        ],
        "n_reporting > 1",
    ),
    "smoothed_speed_series": QueryCase(
        NETWORK_TABLES,
        [
            *[
                ("a", at_minute(-2), 40.0, False, 40.0),
                ("a", at_minute(-1), 30.0, False, 35.0),
                ("a", at_minute(0), 10.0, False, 80 / 3),
            ],
            *[
                ("a", at_minute(1), 20.0, True, 25.0),
                ("a", at_minute(2), 30.0, True, 26.0),
                ("a", at_minute(3), 40.0, True, 26.0),
            ],
            *[
                ("a", at_minute(4), 50.0, True, 30.0),
                ("a", at_minute(5), 60.0, True, 40.0),
                ("a", at_minute(6), 70.0, False, 50.0),
            ],
            *[
                ("b", at_minute(-1), 40.0, False, 40.0),
                ("b", at_minute(0), 10.0, False, 25.0),
                ("b", at_minute(7), 20.0, False, 20.0),
            ],
        ],
        "monitor_id < 'c'",
    ),
    "class_transitions": QueryCase(
        NETWORK_TABLES,
        [
            ("a", 4, 3, 1, 1.0),
            ("a", 3, 1, 1, 1.0),
            ("b", 4, 1, 1, 1.0),
            ("c", 3, 5, 1, 1.0),
        ],
    ),
    "jam_propagation": QueryCase(
        NETWORK_TABLES, [("b", "a", 1, 1, 1.0), ("b", "d", 1, 0, None)]
    ),
    "relation_components": QueryCase(
        NETWORK_TABLES,
        [
            *((monitor, "a", 4, 3) for monitor in "abde"),
            ("9", "10", 2, 1),
            ("10", "10", 2, 1),
            ("z", "z", 1, 1),
        ],
    ),
    "widen_relations": QueryCase(
        NETWORK_TABLES,
        [
            ("b", "b", 0, 0),
            ("b", "a", 1, 1),
            ("b", "d", 1, 2),
            ("b", "e", 2, 3),
            ("z", "z", 0, 0),
        ],
        "target_id IN ('b', 'z')",
    ),
    "estimate_silent_monitors": QueryCase(
        NETWORK_TABLES,
        [
            *[
                ("b", at_minute(-2), 40.0, 1, 1),
                ("d", at_minute(-2), 40.0, 2, 1),
                ("e", at_minute(-2), 40.0, 3, 1),
            ],
            *[("d", at_minute(-1), 40.0, 1, 1), ("e", at_minute(-1), 40.0, 2, 1)],
        ],
        "estimated_speed BETWEEN 30 AND 40",
    ),
    "speed_rollup": QueryCase(
        ARCHIVE_TABLES,
        [
            ("monitor_hour", "a", at_minute(-60), 1, 0, 1, 40.0),
            ("monitor_day", "a", at_minute(-1440), 1, 0, 1, 40.0),
            ("network_day", None, at_minute(-1440), 4, 0, 12, 40.0),
            ("network_day", None, at_minute(0), 2, 2, 10, 19.5),
        ],
        "monitor_id = 'a' OR grain = 'network_day'",
    ),
    "time_of_day_profile": QueryCase(
        ARCHIVE_TABLES,
        [
            ("a", 23, 1, 3, 2 / 3, 0, 40),
            ("a", 0, 1, 2, 1.0, -5, 5),
            ("b", 8, 2, 10, 0.5, 19, 40),
        ],
        "monitor_id < 'c'",
    ),
    "unusual_slowdowns": QueryCase(
        ARCHIVE_TABLES, [("b", at_minute(480), 5, 19.0, 5, 40.0)]
    ),
    "approx_speed_percentiles": QueryCase(
        ARCHIVE_TABLES, [("a", date(2024, 6, 3), 3, 0, 0, 40)], "vehicle_count = 3"
    ),
    "approx_reporting_monitors": QueryCase(
        ARCHIVE_TABLES,
        [
            (at_minute(-960), 11, 3, 3),
            (at_minute(-60), 3, 1, 4),
            (at_minute(0), 2, 1, 4),
            (at_minute(480), 10, 2, 3),
        ],
    ),
    "relation_audit": QueryCase(
        NETWORK_TABLES,
        [
            ("a", 1, True, 0, 0, 1, 4),
            ("b", 5, True, 1, 2, 0, 3),
            ("d", 1, False, 0, 1, 1, 0),
            ("z", 0, False, 0, 0, 0, 0),
        ],
        "target_id != '9'",
    ),
    "bucket_overwrite_audit": QueryCase(
        NETWORK_TABLES, [("20240603_a", "2358", 3, 3, "39_1", "40_1", 1, True)]
    ),
    "monitor_outages": QueryCase(
        NETWORK_TABLES,
        [
            ("a", at_minute(1), at_minute(5), 5, False, 2),
            ("b", at_minute(1), at_minute(6), 6, False, 1),
            ("c", at_minute(3), at_minute(7), 5, True, 0),
        ],
    ),
    "standstill_minutes": QueryCase(
        ARCHIVE_TABLES,
        [
            ("a", at_minute(-1), 0, 2, "standstill", at_minute(-60), 40.0),
            ("a", at_minute(0), 0, 2, "negative_speeds", at_minute(-60), 40.0),
        ],
    ),
    "monitor_data_quality": QueryCase(
        ARCHIVE_TABLES,
        [("a", 7, 1, 1, 1, 1, 1, -5, 40), (None, 1, 0, 0, 0, 0, 0, 50, 50)],
        "coalesce(monitor_id, 'a') = 'a'",
    ),
    "topic_offset_gaps": QueryCase(
        TOPIC_TABLES, [(0, 3, 4, 2, at_minute(0), at_minute(2))]
    ),
    "approx_delivery_delay": QueryCase(
        TOPIC_TABLES,
        [
            (at_minute(0), 2, 1, 0, 60_006),
            (at_minute(1), 1, 0, 1, -1),
            (at_minute(2), 1, 0, 0, 0),
        ],
        columns="minute_ts n_messages n_over_minute n_ahead p99_ms",
    ),
    "reconcile_bucket_store when the topic starts and ends first": QueryCase(
        _make_reconciliation_tables(range(4), range(2, 6)), EXPECTED_MISMATCHES
    ),
    "reconcile_bucket_store when the store starts and ends first": QueryCase(
        _make_reconciliation_tables(range(2, 6), range(4)), EXPECTED_MISMATCHES
    ),
    "reconcile_bucket_store when they share no minute": QueryCase(
        _make_reconciliation_tables(range(4), range(0)) | {"speed_messages": []}, []
    ),
    "registry_audit": QueryCase(
        MODEL_TABLES,
        [
            *[
                ("t", "old", at_minute(-120), "superseded"),
                ("t", "new", at_minute(-59), "current"),
                ("t", "wide", at_minute(0), "unpublished"),
            ],
            *[
                ("gone", "orphan", at_minute(0), "retired"),
                ("lost", "nowhere", None, "dangling"),
            ],
        ],
    ),
    "recheck_published_models": QueryCase(
        MODEL_TABLES, [("t", "new", 5, 0.6, 0.4, False)]
    ),
    "forecast_backtest": QueryCase(
        MODEL_TABLES,
        [
            ("t", "old", 0, 1, 0, 0.0, 1.0),
            ("t", "new", 0, 3, 1, 1 / 3, 10 / 3),
            ("t", "new", 1, 4, 2, 0.5, 1.0),
        ],
    ),
    "champion_challenger": QueryCase(
        MODEL_TABLES,
        [
            (0, "t", 5, 2, 3, 2, "current"),
            (1, "t", 5, 3, 3, 0, "current"),
            (2, "t", 5, 4, 3, 1, "candidate"),
        ],
    ),
    "accuracy_gate_sweep": QueryCase(
        STEADY_SPEED_TABLES,
        [(1, 1, 1.0, 0.5)] * 10,
        columns="n_models n_published holdout_accuracy later_accuracy",
    ),
    "forecast_confusion_matrix": QueryCase(
        MODEL_TABLES,
        [
            (5, 5, 1, 1.0, 1.0),
            (4, 3, 1, 1.0, 0.5),
            (0, 3, 1, 1.0, 0.5),
            (3, 4, 1, 1.0, 1.0),
        ],
        "n_forecasts > 0",
    ),
    "verdict_precision_recall": QueryCase(
        MODEL_TABLES, [("t", 1, 1, 1, 1, 1, 0.5, 0.5)]
    ),
    "forecast_calibration": QueryCase(
        MODEL_TABLES, [(0, 2, 0.0, 0, 0.0), (6, 6, 2 / 3, 4, 2 / 3)]
    ),
    "outage_sensitivity": QueryCase(MODEL_TABLES, [("t", "u", 8, 3 / 8, 2 / 8, 2)]),
    "class_drift": QueryCase(MODEL_TABLES, [("t", at_minute(-59), 1, 6, 2 / 3)]),
    "feature_profile": QueryCase(
        MODEL_TABLES, [("t", 3 - lag, lag, "u", 8, 6, 55.0, 5.0) for lag in (1, 2, 3)]
    ),
    "neighbour_lag_correlation": QueryCase(
        MODEL_TABLES,
        [("t", "u", 1, 2, -1.0), ("t", "u", 2, 2, -1.0), ("t", "u", 3, 2, None)],
    ),
}


@pytest.fixture(scope="module")
def boundary_results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("boundaries")

    def run_case(name):
        case = QUERY_CASES[name]
        result_df = all_queries()[name.split()[0]](
            spark, write_tables(root / name, **case.tables)
        )
        return result_df.where(case.where).select(*case.columns.split()).toArrow()

    yield from submit_for_selected_tests(request, run_case)


@pytest.mark.parametrize("name", QUERY_CASES)
def test_query_returns_expected_rows(name, boundary_results):
    assert_rows(boundary_results[name].result(), QUERY_CASES[name].rows)


def test_cases_cover_all_road_audit_and_evaluation_queries():
    module_names = {module.__name__ for module in (roads, audits, evaluation)}
    expected = {
        name
        for name, query in all_queries().items()
        if query.__module__ in module_names
    }
    assert {name.split()[0] for name in QUERY_CASES} == expected
