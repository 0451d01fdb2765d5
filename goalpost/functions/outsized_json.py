"""Fallback parser for valid JSON objects that exceed the limits of Spark's parser.

Spark's parser fails at 1,000 levels of nesting, 1,000 digits, or very long keys and strings.
"""

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from goalpost.session import register_module_by_value

register_module_by_value(__name__)

# Input up to this length cannot hit any of Spark's parser limits.
MAX_SAFE_LENGTH = 1000

_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<STRING>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<BIGINT>-?(?:0|[1-9][0-9]*+)(?![.eE]))
      | (?P<DOUBLE>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)
      | (?P<BOOLEAN>true|false) | (?P<VOID>null) | (?P<OBJECT>\{) | (?P<ARRAY>\[)
      | (?P<mark>.|\Z))""",
    re.VERBOSE | re.DOTALL,
)
_MEMBERS_TYPE = pa.map_(
    pa.string(), pa.struct({"kind": pa.string(), "text": pa.string()})
)


def extract_object_members(text: Column) -> Column:
    """Map each top-level key to its variant ``kind`` and ``text``; null if not a valid object."""

    @F.arrow_udf("map<string, struct<kind: string, text: string>>")
    def parse_members(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), _MEMBERS_TYPE)
        return pa.array(
            [raw and parse_json_object(raw) for raw in texts.to_pylist()], _MEMBERS_TYPE
        )

    return parse_members(text)


def parse_json_object(text: str) -> list[tuple[str, dict]] | None:
    """Return the members of a single strict JSON object.

    Returns None for any other input, including objects with duplicate keys at any depth.
    """
    tokens = _TOKEN_PATTERN.finditer(text)
    try:
        members = (
            list(_members(text, tokens)) if next(tokens).lastgroup == "OBJECT" else None
        )
        return members if next(tokens)["mark"] == "" else None
    except (ValueError, StopIteration):
        return None


def _members(text: str, tokens: Iterator[re.Match]) -> Iterator[tuple[str, dict]]:
    """Yield top-level members, consuming tokens through the object's closing brace.

    The stack holds the set of keys seen for each open object, and None for each open array.
    """
    stack = [set()]
    is_first = True
    member_key = None
    value_token = None
    while stack:
        token = next(tokens)
        if token["mark"] == ("]" if stack[-1] is None else "}"):
            stack.pop()
        else:
            token = token if is_first else _consume_delimiter(",", token, tokens)
            if stack[-1] is not None:
                if (
                    not token["STRING"]
                    or (key := _decode_json_string(token["STRING"])) in stack[-1]
                ):
                    raise ValueError("a name is missing or repeated")
                stack[-1].add(key)
                token = _consume_delimiter(":", next(tokens), tokens)
            if token.lastgroup == "mark":
                raise ValueError("a value is missing")
            if len(stack) == 1:
                member_key, value_token = key, token
            if token["OBJECT"] or token["ARRAY"]:
                stack.append(set() if token["OBJECT"] else None)
        is_first = bool(token["OBJECT"] or token["ARRAY"])
        if len(stack) == 1:
            kind = value_token.lastgroup
            raw = text[value_token.start(value_token.lastgroup) : token.end()]
            content = (
                _decode_json_string(raw)
                if kind == "STRING"
                else None if kind == "VOID" else raw
            )
            yield member_key, {"kind": kind, "text": content}


def _consume_delimiter(
    delimiter: str, token: re.Match, tokens: Iterator[re.Match]
) -> re.Match:
    if token["mark"] != delimiter:
        raise ValueError(f"{delimiter} is missing")
    return next(tokens)


def _decode_json_string(quoted: str) -> str:
    """Decode a JSON string literal, replacing unpaired surrogates with '?' to match Spark."""
    return json.loads(quoted).encode(errors="replace").decode()
