"""Synthetic input tables with a high share of malformed rows and edge cases.

The data spans midnight, is skewed so that one monitor has a third of the rows, and favors boundary values.
"""

import json
import math
from datetime import datetime, timedelta
from random import Random

from tests.tables import at, minutes

HOT_MONITOR = "0008"
MONITORS = [
    "0001",
    "0002",
    "0003",
    HOT_MONITOR,
    "8",
    " 0008",
    "0008_b",
    "0008_B",
    "",
    'a"b\\',
    "００４２",
    "😀",
    "x@1",
]
MIDNIGHT = at("00:00", "2025-03-11")

MONITOR_RELATIONS = [
    ("0001", ["0001", "0002", "0003", HOT_MONITOR]),
    ("0002", [HOT_MONITOR, "0003", "0002", "0001"]),
    ("0003", ["0002", None, HOT_MONITOR, "0002", None]),
    (HOT_MONITOR, ["8", HOT_MONITOR, " 0008", "never"]),
    ("8", []),
    ("0008_b", [None]),
    ("", ["", HOT_MONITOR]),
    ("😀", ["００４２", "😀"]),
    ("never", ["mute-1", "never"]),
    ("mute-1", ["mute-2"]),
    ("mute-2", ["mute-3", "mute-1"]),
    ("island", ["reef"]),
]

MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    '["0001","050"]',
    '{"monitor_id":"0001"',
    '{"monitor_id":"0001"}',
    '{"speed":"050"}',
    '{"monitor_id":true,"speed":"050"}',
    '{"monitor_id":1.5,"speed":"050"}',
    '{"monitor_id":"0001","speed":"50\\n"}',
    '{"monitor_id":"0001","speed":50.0}',
    '{"monitor_id":"0001","speed":"2147483648"}',
    '{"monitor_id":"0001","speed":"050"} and more',
    "{'monitor_id':'0001','speed':'050'}",
]
MALFORMED_KEYS = [
    "20250230_0001",
    "2025031_0001",
    "20250310",
    "x20250310_0001",
    "",
    "99999999_0001",
]
MALFORMED_FIELDS = ["2400", "1260", "930", "0930\n", "０９３０", ""]
MALFORMED_VALUES = [
    "",
    "0_3",
    "40_0",
    "-5_1",
    "40_1_1",
    " 40_1",
    "40_1\n",
    "1234567890123_1",
    "4.0_1",
]
MALFORMED_MINUTES = [
    "",
    "2025-02-30 10:00",
    "2025-03-10 24:00",
    "2025-3-10 23:50",
    "2025-03-10 23:50 ",
]


def _random_monitor_id(rng: Random) -> str:
    return HOT_MONITOR if rng.random() < 0.3 else rng.choice(MONITORS)


def _random_target_id(rng: Random) -> str:
    return (
        HOT_MONITOR
        if rng.random() < 0.3
        else rng.choice([target for target, _ in MONITOR_RELATIONS] + ["gone"])
    )


def _random_speed(rng: Random) -> int:
    outlier = rng.choice([-(2**31), 2**31 - 1, 999])
    return (
        outlier
        if rng.random() < 0.003
        else rng.choice([-70, 0, 0, 5, 20, 39, 40, 41, 60, 70])
    )


def _maybe_inject_edge_case(
    rng: Random, value: object, edge_cases: list, probability: float = 0.05
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else value


def _random_timestamp_near_midnight(
    rng: Random, first_minute: int, last_minute: int
) -> datetime:
    seconds = rng.choice([0, 0, 0.000001, 30, 59.999999, rng.uniform(0, 60)])
    return MIDNIGHT + timedelta(
        minutes=rng.randint(first_minute, last_minute), seconds=seconds
    )


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * 30
    rng.shuffle(rows)
    return rows


def _generate_readings(rng: Random) -> list[tuple]:
    rows = []
    for reading_id in range(3000):
        day_offset = rng.choice([-5, -1, 0, 0])
        timestamp = _random_timestamp_near_midnight(rng, -130, 50) + timedelta(
            days=day_offset
        )
        timestamp = _maybe_inject_edge_case(
            rng,
            timestamp,
            [None, at("23:59:59.5", "1969-12-31"), at("00:00", "2020-01-01")],
        )
        speed = rng.randint(50, 90) if day_offset == -1 else _random_speed(rng)
        rows.append(
            (
                reading_id,
                _maybe_inject_edge_case(rng, _random_monitor_id(rng), [None]),
                _maybe_inject_edge_case(rng, speed, [None]),
                timestamp,
            )
        )
    return _add_duplicates(rng, rows)


def _generate_messages(rng: Random) -> list[tuple]:
    rows, offset = [], 0
    for message_id in range(1800):
        speed = _random_speed(rng)
        fields = {
            "monitor_id": _random_monitor_id(rng),
            "speed": rng.choice([speed, f"{speed:03}", f"{speed:+}"]),
        }
        payload = json.dumps(
            fields, separators=rng.choice([(",", ":"), (" ,\n", ": ")])
        )
        received_at = _random_timestamp_near_midnight(rng, -4, 59)
        delay = rng.choice([0, 0, 0, 0.0005, 60, 60.001, 120, 900, 7200, -150])
        sent_at = _maybe_inject_edge_case(
            rng,
            received_at - timedelta(seconds=delay),
            [None, at("00:00", "2020-01-01")],
        )
        offset += rng.choice(
            [0, 1, 1, 1, 1, 2, _maybe_inject_edge_case(rng, 1, [10_000])]
        )
        partition = _maybe_inject_edge_case(rng, 0, [1, 2])
        rows.append(
            (
                message_id,
                partition,
                offset,
                None,
                _maybe_inject_edge_case(rng, payload, MALFORMED_PAYLOADS),
                sent_at,
                received_at,
            )
        )
    return _add_duplicates(rng, rows)


def _assign_write_ids(rng: Random, writes: list[tuple]) -> list[tuple]:
    """Assign unique random write ids that are independent of row order and timestamps."""
    return [
        (write_id, *write)
        for write_id, write in zip(rng.sample(range(-9, 10**6), len(writes)), writes)
    ]


def _generate_bucket_writes(rng: Random) -> list[tuple]:
    bucket_keys = [
        (monitor, minute)
        for monitor in MONITORS
        for minute in range(-150, 10)
        if rng.random() < 0.85
    ]
    bucket_keys = [
        (monitor, minute)
        for monitor, minute in bucket_keys
        if monitor != "0002" or not -125 < minute < -58
    ]
    bucket_keys = [
        (monitor, minute)
        for monitor, minute in bucket_keys
        if monitor != "8" or minute < -3
    ]
    writes = []
    for monitor, minute_offset in (
        bucket_keys + rng.choices(bucket_keys, k=400) + [(HOT_MONITOR, -31)] * 700
    ):
        minute, count = MIDNIGHT + minutes(minute_offset), rng.randint(1, 4)
        base_speed = 25 if minute_offset // 9 % 2 else 55
        speed_sum = (
            40 * count
            if monitor == "x@1"
            else count * rng.choice([base_speed, base_speed, base_speed, 40, 9])
            + minute_offset % 2
        )
        writes.append(
            (
                _maybe_inject_edge_case(
                    rng, f"{minute:%Y%m%d}_{monitor}", MALFORMED_KEYS, 0.01
                ),
                _maybe_inject_edge_case(rng, f"{minute:%H%M}", MALFORMED_FIELDS, 0.01),
                _maybe_inject_edge_case(
                    rng, f"{speed_sum}_{count}", [*MALFORMED_VALUES, "0090_02"]
                ),
                minute + minutes(rng.choice([0, 0, 0.5, 2, 45])),
            )
        )
    # The latest minute gets a valid bucket that is then overwritten by a malformed write.
    invalidated_bucket_writes = [
        (10**6 + n, "20250311_0001", "0130", value, MIDNIGHT)
        for n, value in enumerate(["50_1", "0_0"])
    ]
    return _assign_write_ids(rng, writes) + invalidated_bucket_writes


def _generate_coefficients(rng: Random, target: str) -> list | None:
    n_features = 3 * len(dict(MONITOR_RELATIONS).get(target, "abc"))
    weights = [
        [rng.randint(-8, 8) / rng.choice([7.3, 611.7]) for _ in range(n_features)]
        for _ in range(7)
    ]
    tied_weights = [weights[0], weights[1], weights[1], weights[0], *weights[4:]]
    invalid_values = [
        [*weights[:6], [bad_value] * n_features]
        for bad_value in (None, math.nan, math.inf)
    ]
    invalid_shapes = [
        None,
        weights[:6],
        [*weights[:6], None],
        [row + [1.0] for row in weights],
    ]
    return _maybe_inject_edge_case(
        rng,
        rng.choice([weights, tied_weights]),
        [[[0.0] * n_features] * 7, *invalid_values, *invalid_shapes],
        0.2,
    )


def _generate_saved_models(rng: Random) -> list[tuple]:
    targets = [_random_target_id(rng) for _ in range(120)]
    return [
        (
            f"models/{target}_{index}",
            target,
            _random_timestamp_near_midnight(rng, -140, 15),
            _generate_coefficients(rng, target),
        )
        for index, target in enumerate(targets)
    ]


def _build_model_registry(saved_models: list[tuple]) -> list[tuple]:
    path_by_target = {target: path for path, target, *_ in saved_models}
    return list(
        (
            path_by_target | {"0002": path_by_target["0001"], "mute-1": "models/lost"}
        ).items()
    )


def _generate_candidate_models(rng: Random) -> list[tuple]:
    accuracies = [None, math.nan, 0.0, 0.6, 0.6000001, 0.9, 1.0]
    targets = [_random_target_id(rng) for _ in range(70)]
    return [
        (
            candidate_id,
            target,
            _random_timestamp_near_midnight(rng, 10, 11),
            rng.choice(accuracies),
            _generate_coefficients(rng, target),
        )
        for candidate_id, target in enumerate(targets)
    ]


def _random_minute_string(rng: Random, minute: datetime) -> str:
    return _maybe_inject_edge_case(
        rng,
        f"{minute:%Y-%m-%d %H:%M}",
        [*MALFORMED_MINUTES, "0001-01-01 00:00", "9999-12-31 23:59"],
    )


def _generate_requests(rng: Random) -> list[tuple]:
    rows = []
    for request_id in range(500):
        requested_minute = MIDNIGHT + minutes(
            -30 if request_id % 3 == 0 else rng.randint(-160, 20)
        )
        minute_string = _maybe_inject_edge_case(
            rng, _random_minute_string(rng, requested_minute), [None], 0.02
        )
        submitted_at = requested_minute + minutes(rng.choice([-3, -1, -0.5, 0, 1, 44]))
        rows.append(
            (
                request_id,
                _maybe_inject_edge_case(rng, _random_target_id(rng), [None]),
                minute_string,
                submitted_at,
            )
        )
    return _add_duplicates(rng, rows)


def _generate_prediction_writes(rng: Random) -> list[tuple]:
    writes = []
    for _ in range(600):
        minute = MIDNIGHT + minutes(rng.randint(-60, 20))
        value = _maybe_inject_edge_case(
            rng, f"{rng.randint(0, 5)}.0", ["7.0", "2", "2.0\n", "NaN", ""]
        )
        writes.append(
            (_random_minute_string(rng, minute), _random_target_id(rng), value, minute)
        )
    return _assign_write_ids(rng, writes)


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    saved_models = _generate_saved_models(rng)
    return {
        "speed_readings": _generate_readings(rng),
        "speed_messages": _generate_messages(rng),
        "bucket_writes": _generate_bucket_writes(rng),
        "monitor_relations": MONITOR_RELATIONS,
        "saved_models": saved_models,
        "model_registry": _build_model_registry(saved_models),
        "candidate_models": _generate_candidate_models(rng),
        "forecast_requests": _generate_requests(rng),
        "prediction_writes": _generate_prediction_writes(rng),
    }
