"""Validation of topic lines. The same rules apply to streaming and batch DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalpost.functions.cells import is_entity_id
from goalpost.functions.payloads import JsonField, is_json_object, with_json_object
from goalpost.vocabulary import EVENT_FIELDS, RATE_RANGE

BLANK = "blank"
ACCEPTED = "accepted"
INVALID_JSON = "invalid_json"
MISSING_PREFIX = "missing_"
BAD_ENTITY_ID = "bad_entity_id"
BAD_RATE = "bad_rate"

# Required event fields, in validation order.
REQUIRED_FIELDS = (
    "evento_id",
    "publicado_em",
    "tipo",
    "ano",
    "id_municipio",
    "taxa_alfabetizacao",
)

_INTEGER_COLUMNS = ("year", "segment_code")
_NUMBER_COLUMNS = ("rate", "mean_score")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``payload`` as a JSON object named ``event``."""
    return with_json_object(lines, "payload", "event", EVENT_FIELDS)


def default_rules() -> dict[str, Column]:
    """Map each rejection reason to the condition that triggers it on a parsed line."""
    has_valid_id = is_entity_id(_field("id_municipio").text())
    has_valid_rate = _field("taxa_alfabetizacao").number().between(*RATE_RANGE)
    return {
        INVALID_JSON: ~is_json_object("event"),
        **{
            MISSING_PREFIX + name: F.isnull(_field(name).text())
            for name in REQUIRED_FIELDS
        },
        BAD_ENTITY_ID: ~has_valid_id,
        BAD_RATE: ~has_valid_rate.eqNullSafe(True),
    }


def validate_lines(
    lines: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add ``event`` and ``outcome``: 'blank', the first rejection reason, or 'accepted'."""
    outcome = F.when(~F.col("payload").rlike(r"(?U)\S"), BLANK)
    for reason, condition in (rules or default_rules()).items():
        outcome = outcome.when(condition, reason)
    return parse_lines(lines).withColumn("outcome", outcome.otherwise(ACCEPTED))


def is_rejected() -> Column:
    """Return a predicate matching validated lines that should be quarantined."""
    return ~F.col("outcome").isin(BLANK, ACCEPTED)


def decoded_fields(numbers: Sequence[str] = _NUMBER_COLUMNS) -> dict[str, Column]:
    """Return expressions for a parsed line's declared fields, keyed by English column name.

    Year and segment must be JSON integers and fields in ``numbers`` must be JSON numbers;
    otherwise they are null. All other fields are decoded as strings.
    """

    def decode(field: JsonField, name: str) -> Column:
        if name in _INTEGER_COLUMNS:
            return field.integer()
        return field.number() if name in numbers else field.text()

    return {name: decode(_field(field), name) for field, name in EVENT_FIELDS.items()}


def _field(name: str) -> JsonField:
    return JsonField("event", name)
