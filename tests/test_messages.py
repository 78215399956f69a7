"""Tests for decoding and encoding topic payloads. The corrupted payloads are synthetic."""

import json
import re
from random import Random
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException

from jamcast.operators.messages import (
    decode_messages,
    encode_readings,
    get_invalid_messages,
    get_valid_readings,
)
from jamcast.sources import schemas
from jamcast.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
    topic_at,
)
from tests.compare import assert_rows, to_sorted_rows
from tests.tables import at, create_df

VALID_PAYLOAD_CASES = [
    ('{"monitor_id":"0042","speed":"057"}', "0042", 57),
    ('{"monitor_id":"0042","speed":48}', "0042", 48),
    ('{"monitor_id":"0042","speed":"-5"}', "0042", -5),
    ('{"monitor_id":"0042","speed":"+7"}', "0042", 7),
    ('{"monitor_id":"0042","speed":"000000000000000000000057"}', "0042", 57),
    ('{"monitor_id":"0042","speed":"-2147483648"}', "0042", -(2**31)),
    ('{"monitor_id":42,"speed":"057"}', "42", 57),
    ('{"monitor_id":-0,"speed":-0}', "-0", 0),
    (
        '{"monitor_id":123456789012345678901234567890123456789012,"speed":1}',
        "1234567890" * 4 + "12",
        1,
    ),
    ('{"monitor_id":"true","speed":"057"}', "true", 57),
    ('{"monitor_id":"","speed":"057"}', "", 57),
    ('{"monitor_id":"\\u00300\\"42","speed":"057"}', '00"42', 57),
    (' { "speed" : "057",\n"monitor_id": " 42" }\r\n', " 42", 57),
    ('{"wind":{"speed":"999"},"monitor_id":"0042","speed":"057"}', "0042", 57),
    ('{"monitor_id":"a","speed":"x","monitor_id":"b","speed":"2"}', "b", 2),
    ('{"monitor_id":"0042","speed":"057","unreadable":1,"checksum":[]}', "0042", 57),
    ('{"trace":"' + "x" * 70_000 + '","monitor_id":"0042","speed":"057"}', "0042", 57),
]
INVALID_PAYLOAD_CASES = [
    (None, "malformed"),
    ("", "malformed"),
    ("null", "malformed"),
    ('""', "malformed"),
    ("not json", "malformed"),
    ('[{"monitor_id":"0042","speed":"057"}]', "malformed"),
    ('{"monitor_id":"0042","speed":"05', "malformed"),
    ('{"monitor_id":"0042","speed":"057"}x', "malformed"),
    ('{"monitor_id":"0042","speed":"057"},{}', "malformed"),
    ('{"monitor_id":"0042","speed":"057"}]}', "malformed"),
    ('{"monitor_id":"0042","speed":"057",}', "malformed"),
    ('{"monitor_id":"0042","speed":057}', "malformed"),
    ('{"monitor_id":"0042","speed":"057","gust":NaN}', "malformed"),
    ('{"monitor_id":"00\n42","speed":"057"}', "malformed"),
    ("{'monitor_id':'0042','speed':'057'}", "malformed"),
    ('],"items":[{"monitor_id":"0042","speed":"057"}', "malformed"),
    ("{}", "no_monitor"),
    ('{"Monitor_id":"0042","speed":"057"}', "no_monitor"),
    ('{"monitor_id":null,"speed":"057"}', "no_monitor"),
    ('{"monitor_id":true,"speed":"057"}', "no_monitor"),
    ('{"monitor_id":1e2,"speed":"057"}', "no_monitor"),
    ('{"monitor_id":{"a":1,"a":2},"speed":"057"}', "no_monitor"),
    ('{"monitor_id":"0042","monitor_id":null,"speed":"057"}', "no_monitor"),
    ('{"monitor_id":"0042"}', "no_speed"),
    ('{"monitor_id":"0042","speed":"057","speed":null}', "no_speed"),
    ('{"monitor_id":"0042","speed":""}', "bad_speed"),
    ('{"monitor_id":"0042","speed":" 57"}', "bad_speed"),
    ('{"monitor_id":"0042","speed":"57\\n"}', "bad_speed"),
    ('{"monitor_id":"0042","speed":"５７"}', "bad_speed"),
    ('{"monitor_id":"0042","speed":57.0}', "bad_speed"),
    ('{"monitor_id":"0042","speed":[57]}', "bad_speed"),
    ('{"monitor_id":"0042","speed":"2147483648"}', "bad_speed"),
]


class _JsonIntegerLiteral(str):
    """The source text of a JSON integer."""


def _reference_decode(payload: str) -> tuple:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        fields = json.loads(
            payload, parse_int=_JsonIntegerLiteral, parse_constant=reject_constant
        )
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return "malformed", None, None
    monitor_id = fields.get("monitor_id")
    speed = fields.get("speed")
    if not isinstance(monitor_id, str):
        return "no_monitor", None, None
    if speed is None:
        return "no_speed", None, None
    if (
        isinstance(speed, str)
        and re.fullmatch("[+-]?[0-9]+", speed)
        and -(2**31) <= int(speed) < 2**31
    ):
        return "ok", str(monitor_id), int(speed)
    return "bad_speed", None, None


def _create_payloads_df(spark, cases):
    return create_df(spark, "payload STRING", [case[:1] for case in cases])


def test_valid_payloads_decode_to_readings(spark):
    assert_rows(
        get_valid_readings(
            _create_payloads_df(spark, VALID_PAYLOAD_CASES + INVALID_PAYLOAD_CASES)
        ),
        [case[1:] for case in VALID_PAYLOAD_CASES],
    )


def test_invalid_messages_include_raw_payload_and_first_failure_reason(spark):
    assert_rows(
        get_invalid_messages(
            _create_payloads_df(spark, VALID_PAYLOAD_CASES + INVALID_PAYLOAD_CASES)
        ),
        INVALID_PAYLOAD_CASES,
    )


def test_decoding_handles_oversized_and_deeply_nested_fields(spark):
    extra_fields = [
        f'"x":{"[" * 30_000}{"]" * 30_000}',
        f'"x":{"9" * 1200}',
        f'"{"x" * 60_000}":{{"speed":"1"}}',
    ]
    cases = [
        (f'{{"monitor_id":"a","speed":57,{field}}}', "ok", "a", 57)
        for field in extra_fields
    ]
    cases += [(payload[:-2] + ",}", "malformed", None, None) for payload, *_ in cases]
    cases.append((f'{{"monitor_id":{"7" * 1200},"speed":"-3"}}', "ok", "7" * 1200, -3))
    assert_rows(decode_messages(_create_payloads_df(spark, cases)), cases)


@pytest.mark.parametrize(
    "extra", ["", f'"x":{"9" * 1001},'], ids=["small", "beyond the parser's limits"]
)
def test_decoding_fuzzed_payloads_matches_reference_parser(spark, extra):
    rng, payloads = Random(3), set()
    while len(payloads) < 6000:
        text = rng.choice(
            [
                case[0]
                for case in VALID_PAYLOAD_CASES + INVALID_PAYLOAD_CASES
                if case[0] and len(case[0]) < 100
            ]
        )
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *'{}[]",:\\ \t0-+.e/x'])
                + text[index + rng.randint(0, 1) :]
            )
        payloads.add(text.replace("{", "{" + extra, 1))
    decoded_df = decode_messages(create_df(spark, "payload STRING", zip(payloads)))
    assert_rows(
        decoded_df, [(payload, *_reference_decode(payload)) for payload in payloads]
    )


def test_strict_mode_raises_only_on_invalid_payload(spark):
    assert len(
        decode_messages(
            _create_payloads_df(spark, VALID_PAYLOAD_CASES), strict=True
        ).collect()
    ) == len(VALID_PAYLOAD_CASES)
    with pytest.raises(PySparkException, match=r"invalid message \(bad_speed\)"):
        decode_messages(
            _create_payloads_df(
                spark, VALID_PAYLOAD_CASES + INVALID_PAYLOAD_CASES[-1:]
            ),
            strict=True,
        ).collect()


def test_encoding_zero_pads_without_truncating(spark):
    readings_df = create_df(
        spark,
        schemas.READINGS,
        [(1, "8", 7), (2, "12345", -9), (3, "a8", 1023), (4, 'q"', 0)],
    )
    assert_rows(
        encode_readings(readings_df).select("message_key", "payload"),
        [
            (None, '{"monitor_id":"0008","speed":"007"}'),
            (None, '{"monitor_id":"12345","speed":"-009"}'),
            (None, '{"monitor_id":"a8","speed":"1023"}'),
            (None, '{"monitor_id":"q\\"","speed":"000"}'),
        ],
    )


def test_encode_decode_round_trip_preserves_readings(spark):
    monitor_ids = ["0042", "", " 8", "8\n", "\\", "\x00", "００４２", "😀"]
    pairs = [
        (monitor_id, speed)
        for monitor_id in monitor_ids
        for speed in (-(2**31), -1, 0, 57, 2**31 - 1)
    ]
    readings_df = create_df(spark, schemas.READINGS, [(0, *pair) for pair in pairs])
    assert_rows(
        get_valid_readings(encode_readings(readings_df)).select("monitor_id", "speed"),
        pairs,
    )


def test_kafka_records_map_to_messages_and_back(spark):
    payload = VALID_PAYLOAD_CASES[0][0]
    records_df = spark.createDataFrame(
        [
            (None, payload.encode(), partition, 7, at("10:00"), None)
            for partition in (0, 1)
        ],
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP, "
        "headers ARRAY<STRUCT<key: STRING, value: BINARY>>",
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.dtypes == create_df(spark, schemas.MESSAGES, []).dtypes
    assert messages_df.select("message_id").distinct().count() == 2
    assert_rows(messages_df.select("received_at"), [(at("10:00"),)] * 2)
    assert_rows(to_kafka_records(messages_df).drop("headers"), [(None, payload)] * 2)


def test_kafka_round_trip_preserves_event_time_including_null(spark):
    readings_df = create_df(
        spark,
        schemas.READINGS,
        [(1, "a", 50, at("10:00:00.000001")), (2, "a", 50, None)],
    )
    kafka_metadata_exprs = "0 AS partition", "0L AS offset", "now() AS timestamp"
    records_df = to_kafka_records(encode_readings(readings_df)).selectExpr(
        "*", *kafka_metadata_exprs
    )
    assert_rows(
        from_kafka_records(records_df).select("received_at"),
        to_sorted_rows(readings_df.select("ts")),
    )


@pytest.mark.usefixtures("spark")
def test_kafka_stream_limits_offsets_per_trigger_by_default():
    session = MagicMock()
    topic_at("kafka://a:9092/speeds").stream(session)
    assert int(session.readStream.load.call_args.kwargs["maxOffsetsPerTrigger"]) > 0


@pytest.mark.usefixtures("spark")
def test_kafka_stream_uses_options_from_uri():
    session = MagicMock()
    topic_at(
        "kafka://a:9092/speeds?startingOffsets=latest&maxOffsetsPerTrigger=1000"
    ).stream(session)
    assert session.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "a:9092",
        "subscribe": "speeds",
        "includeHeaders": "true",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000",
    }


def test_uri_resolves_to_kafka_or_folder_topic():
    assert topic_at("kafka://a:9092,b:9092/speeds") == KafkaTopic(
        "a:9092,b:9092", "speeds"
    )
    assert topic_at("hdfs:///roads/topic") == FolderTopic("hdfs:///roads/topic")
    with pytest.raises(ValueError, match="<topic>"):
        topic_at("kafka://a:9092")
