"""Field extraction from JSON objects of any size.

Spark's parser rejects nesting beyond 1,000 levels, numbers beyond 1,000 digits and names beyond 50,000
characters, even in fields outside the requested schema. This parser is slower but has no such limits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Input shorter than this cannot exceed any of Spark's parser limits.
PARSER_LIMIT = 1000

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
)

# Pushdown automaton for JSON. Each stack symbol encodes what is expected: first member (o), next member (k), comma or
# object end (O), the array equivalents (a, e, A), colon, member value (m), start (^) or end ($). The top symbol and
# a token type (s for a string, v for any other scalar) map to the symbols that replace the top of the stack.
_STATE_TRANSITIONS = {
    "^{": "o$",
    "os": ":",
    "ks": ":",
    "::": "m",
    "O,": "k",
    "A,": "e",
    "o}": "",
    "O}": "",
    "a]": "",
    "A]": "",
} | {
    state + token: nested_state + next_state
    for state, next_state in ("mO", "aA", "eA")
    for token, nested_state in {"s": "", "v": "", "{": "o", "[": "a"}.items()
}


def decode_json_string(token: Column) -> Column:
    """Decode a JSON string literal."""
    return F.from_json(F.concat(F.lit("["), token, F.lit("]")), "ARRAY<STRING>")[0]


def extract_first_tokens(text: Column, *names: str) -> Column:
    """Return a struct of each named top-level field's first value token; null unless ``text`` is one valid JSON object.

    Missing fields are null. For duplicate keys, the last occurrence is used.
    """
    transitions = F.map_from_arrays(
        F.lit(list(_STATE_TRANSITIONS)), F.lit(list(_STATE_TRANSITIONS.values()))
    )

    def consume_token(state: Column, token: Column) -> Column:
        token_type = F.when(token.rlike(r'\A"(?s:.)'), "s").when(
            token.rlike(r"\A(?:[0-9]|..)"), "v"
        )
        token_type = token_type.when(token.isin(*"{}[]:,"), token)
        top = state.stack.substr(1, 1)
        rest = F.substr(state.stack, F.lit(2))
        stack = F.concat(F.try_element_at(transitions, F.concat(top, token_type)), rest)
        member = F.when(stack == ":$", decode_json_string(token)).otherwise(
            state.member
        )
        is_value = state.stack == "m$"
        values = (
            F.when(is_value & (state.member == name), token)
            .otherwise(state[name])
            .alias(name)
            for name in names
        )
        return F.struct(stack.alias("stack"), member.alias("member"), *values)

    null_fields = (
        F.lit(None).cast("string").alias(name) for name in ("member", *names)
    )
    tokens = F.regexp_extract_all(
        text, F.lit(rf"{_STRING_PATTERN}|{_SCALAR_PATTERN}|[^ \t\r\n]"), 0
    )
    initial_state = F.struct(F.lit("^").alias("stack"), *null_fields)
    return F.aggregate(
        tokens,
        initial_state,
        consume_token,
        lambda state: F.when(state.stack == "$", state),
    )
