"""The topic's wire format: ``{"monitor_id":"0042","speed":"057"}``."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from jamcast.functions.columns import ColumnLike, as_column, bind_once
from jamcast.functions.json_members import (
    PARSER_LIMIT,
    extract_first_tokens,
    decode_json_string,
)

STATUS_OK = "ok"

# Producers zero-pad numeric ids to four digits and speeds to three.
ID_DIGITS = 4
SPEED_DIGITS = 3

# Literal text surrounding the id and speed in the canonical producer format.
_OPENING = '{"monitor_id":"'
_MIDDLE = '","speed":"'
_CLOSING = '"}'

_CANONICAL_PAYLOAD_PATTERN = rf"\A\Q{_OPENING}\E[0-9A-Za-z_-]*\Q{_MIDDLE}\E[0-9]{{{SPEED_DIGITS}}}\Q{_CLOSING}\E\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMERIC_PATTERN = r"\A[0-9]+\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_ENVELOPE_SCHEMA = "items ARRAY<STRUCT<monitor_id: STRING, speed: STRING, checksum: STRING>>, unreadable STRING"


def is_canonical_payload(column: str) -> Column:
    """Check whether a payload exactly matches the producer format, which validates it without JSON parsing."""
    return F.col(column).rlike(_CANONICAL_PAYLOAD_PATTERN).eqNullSafe(True)


def _build_decode_result(
    status: str, monitor_id: Column | None = None, speed: Column | None = None
) -> Column:
    return F.struct(
        F.lit(status).alias("status"),
        F.lit(monitor_id).cast("string").alias("monitor_id"),
        F.lit(speed).cast("int").alias("speed"),
    )


def _parse_strict_json(payload: Column) -> Column:
    """Parse both fields as strings, returning null unless the payload is exactly one valid JSON object.

    ``from_json`` stops after the first value and ignores trailing text. To detect this, the payload is
    wrapped in an array between two sentinels containing its checksum. Anything other than a single
    value either makes the array invalid or displaces a sentinel.
    """
    checksum = F.xxhash64(payload).cast("string")
    sentinel = F.concat(F.lit('{"checksum":'), checksum, F.lit("}"))
    envelope = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        payload,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )

    def unwrap_envelope(parsed: Column) -> Column:
        before, fields, after = (F.get(parsed["items"], index) for index in range(3))
        checksums_match = (before["checksum"] == checksum) & (
            after["checksum"] == checksum
        )
        return F.when(checksums_match & parsed["unreadable"].isNull(), fields)

    return bind_once(
        F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS), unwrap_envelope
    )


def _extract_monitor_id(payload: Column, raw_id: Column) -> Column:
    """Return the monitor id as text if its JSON value is a string or an integer, otherwise null."""
    id_variant = F.from_json(payload, "monitor_id VARIANT")["monitor_id"]
    has_valid_type = raw_id.rlike(_INTEGER_PATTERN) | (
        F.schema_of_variant(id_variant) == "STRING"
    )
    # The parser normalizes the number -0 to 0, so reparse it as -1 to recover the sign.
    signed_id = F.from_json(
        F.replace(payload, F.lit("-0"), F.lit("-1")), "monitor_id STRING"
    )["monitor_id"]
    return F.when((raw_id == "0") & (signed_id == "-1"), "-0").when(
        has_valid_type, raw_id
    )


def _parse_payload_fields(payload: Column) -> Column:
    """Extract the validated ``monitor_id`` and raw ``speed`` with Spark's parser; null if parsing fails."""

    def normalize_fields(fields: Column) -> Column:
        return fields.withField(
            "monitor_id", _extract_monitor_id(payload, fields["monitor_id"])
        ).dropFields("checksum")

    return bind_once(_parse_strict_json(payload), normalize_fields)


def _parse_oversized_payload_fields(payload: Column) -> Column:
    """Extract the validated ``monitor_id`` and raw ``speed`` from a payload that may exceed Spark's parser limits."""

    def decode_token(token: Column) -> Column:
        return F.when(token.startswith('"'), decode_json_string(token)).when(
            token.rlike(_INTEGER_PATTERN), token
        )

    def decode_fields(tokens: Column) -> Column:
        speed = F.coalesce(
            decode_token(tokens["speed"]),
            F.when(tokens["speed"] != "null", tokens["speed"]),
        )
        fields = F.struct(
            decode_token(tokens["monitor_id"]).alias("monitor_id"), speed.alias("speed")
        )
        return F.when(tokens.isNotNull(), fields)

    return F.when(
        F.length(payload) > PARSER_LIMIT,
        bind_once(extract_first_tokens(payload, "monitor_id", "speed"), decode_fields),
    )


@cache
def parse_payload(column: str) -> Column:
    """Parse a payload into a struct of ``status``, ``monitor_id`` and ``speed``.

    The status is ``ok`` on success. Otherwise the other fields are null and the status is the first matching error:

    * ``malformed``: null, or not exactly one valid JSON object;
    * ``no_monitor``: top-level ``monitor_id`` is missing or is neither a string nor an integer;
    * ``no_speed``: top-level ``speed`` is missing or null;
    * ``bad_speed``: ``speed`` is not a 32-bit integer written as ASCII digits with an optional sign.
    """
    payload = F.col(column)

    def validate(fields: Column) -> Column:
        speed = F.when(
            fields["speed"].rlike(_INTEGER_PATTERN), fields["speed"].try_cast("int")
        )
        return (
            F.when(fields.isNull(), _build_decode_result("malformed"))
            .when(fields["monitor_id"].isNull(), _build_decode_result("no_monitor"))
            .when(fields["speed"].isNull(), _build_decode_result("no_speed"))
            .when(speed.isNull(), _build_decode_result("bad_speed"))
            .otherwise(_build_decode_result(STATUS_OK, fields["monitor_id"], speed))
        )

    return bind_once(
        F.coalesce(
            _parse_payload_fields(payload), _parse_oversized_payload_fields(payload)
        ),
        validate,
    )


def parse_canonical_payload(column: str) -> tuple[Column, Column]:
    """Extract the monitor id and speed from a canonical payload by offset, which is much cheaper than parsing JSON."""
    payload = F.col(column).cast("binary")
    suffix_length = SPEED_DIGITS + len(_CLOSING)
    id_length = F.length(payload) - len(_OPENING) - len(_MIDDLE) - suffix_length
    monitor_id = payload.substr(F.lit(len(_OPENING) + 1), id_length).cast("string")
    return monitor_id, payload.substr(-suffix_length, SPEED_DIGITS).cast(
        "string"
    ).try_cast("int")


def _zero_pad(digits: Column, length: int) -> Column:
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(length)), F.lit("0"))


def normalize_monitor_id(monitor_id: ColumnLike) -> Column:
    """Zero-pad short numeric monitor ids to match the wire format."""
    monitor_id = as_column(monitor_id)
    return F.when(
        monitor_id.rlike(_NUMERIC_PATTERN), _zero_pad(monitor_id, ID_DIGITS)
    ).otherwise(monitor_id)


def encode_payload(monitor_id: ColumnLike, speed: ColumnLike) -> Column:
    """Serialize a reading to a JSON payload. Numeric ids and speeds are zero-padded but never truncated.

    Only non-numeric ids can need escaping, so only those use ``to_json``.
    """
    monitor_id = as_column(monitor_id)
    speed = as_column(speed).cast("long")
    sign = F.when(speed < 0, "-").otherwise("")
    speed_text = F.concat(sign, _zero_pad(F.abs(speed).cast("string"), SPEED_DIGITS))
    padded_id = _zero_pad(monitor_id, ID_DIGITS)
    unescaped_payload = F.concat(
        F.lit(_OPENING), padded_id, F.lit(_MIDDLE), speed_text, F.lit(_CLOSING)
    )
    escaped_payload = F.to_json(
        F.struct(monitor_id.alias("monitor_id"), speed_text.alias("speed"))
    )
    return F.when(monitor_id.rlike(_NUMERIC_PATTERN), unescaped_payload).otherwise(
        escaped_payload
    )
