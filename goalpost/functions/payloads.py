"""Strict, type-aware parsing of JSON objects using Spark's variant type.

``from_json`` alone cannot distinguish the string "50" from the number 50, and it accepts single
quotes and duplicate keys. A variant preserves each value's JSON type, so validation rules can
report the specific error.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalpost.functions.outsized_json import MAX_SAFE_LENGTH, extract_object_members

_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def with_json_object(
    df: DataFrame, text_col: str, parsed_col: str, fields: Iterable[str]
) -> DataFrame:
    """Parse ``text_col`` into the helper columns this module uses, prefixed with ``parsed_col``.

    The variant parser stops after the first value and ignores trailing content. To detect it, the
    text is wrapped in an array with its own hash as a sentinel second element; trailing content
    either invalidates the array or displaces the sentinel.

    ``fields`` are also read as strings into a separate struct, since a variant normalizes 1.0 to 1.
    Only long inputs that Spark's parser rejects are sent from the JVM to the Python fallback.
    """
    sentinel = F.xxhash64(text_col).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text_col, F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = F.try_variant_get(parsed_col, "$[1]", "string") == sentinel
    is_object = F.col(text_col).rlike(r"\A\s*+\{")
    field_texts = F.from_json(
        text_col, ", ".join(f"{field} string" for field in fields)
    )
    needs_fallback = F.isnull(parsed_col) & (F.octet_length(text_col) > MAX_SAFE_LENGTH)
    return (
        df.withColumn(parsed_col, wrapped)
        .withColumn(
            parsed_col,
            F.when(
                is_single_value & is_object,
                F.try_variant_get(parsed_col, "$[0]", "variant"),
            ),
        )
        .withColumn(f"{parsed_col}_texts", F.when(F.isnotnull(parsed_col), field_texts))
        .withColumn(
            f"{parsed_col}_members",
            extract_object_members(F.when(needs_fallback, F.col(text_col))),
        )
    )


def is_json_object(parsed_col: str) -> Column:
    """Check whether the input was exactly one strict JSON object."""
    return F.isnotnull(parsed_col) | F.isnotnull(f"{parsed_col}_members")


def explode_json_members(
    df: DataFrame, parsed_col: str, *passthrough_cols: str
) -> DataFrame:
    """Return one row per top-level object member, with its ``field_name`` and ``json_type``."""
    # Invalid lines have no members; filtering them out first would parse every line twice.
    variant_members = df.sparkSession.tvf.variant_explode_outer(
        F.col(parsed_col).outer()
    )
    fallback_members = F.explode_outer(f"{parsed_col}_members").alias("name", "member")
    kind = F.coalesce(
        "member.kind", F.substring_index(F.schema_of_variant("value"), "<", 1)
    )
    type_map = F.create_map(
        *[F.lit(part) for entry in _JSON_TYPES.items() for part in entry]
    )
    return (
        df.select(*passthrough_cols, parsed_col, fallback_members)
        .lateralJoin(variant_members)
        .withColumn("field_name", F.coalesce("key", "name"))
        .withColumn(
            "json_type", F.coalesce(F.try_element_at(type_map, kind), F.lit("number"))
        )
        .filter(F.isnotnull("field_name"))
        .select(*passthrough_cols, "field_name", "json_type")
    )


class JsonField:
    """Typed accessor for a top-level field of an object parsed by ``with_json_object``."""

    def __init__(self, parsed_col: str, field: str):
        member = f"{parsed_col}_members['{field}']"
        kind = f"schema_of_variant(try_variant_get({parsed_col}, '$.{field}'))"
        self._text = f"coalesce({parsed_col}_texts.{field}, {member}.text)"
        self._kind = f"coalesce({kind}, {member}.kind)"

    def text(self) -> Column:
        """Return the decoded string, or the JSON text for other types; null if missing or null."""
        return F.expr(self._text)

    def integer(self) -> Column:
        """Return the value if it is a 64-bit JSON integer; 2028.0 and "2028" yield null."""
        return F.expr(
            f"IF({self._kind} = 'BIGINT', try_cast({self._text} AS BIGINT), NULL)"
        )

    def number(self) -> Column:
        """Return the value as a double if it is a JSON number, otherwise null."""
        return F.expr(
            f"IF({self._kind} != 'STRING', try_cast({self._text} AS DOUBLE), NULL)"
        )
