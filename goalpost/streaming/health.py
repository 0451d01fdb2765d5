"""Topic health: rejection monitoring, schema drift profiling and quarantine recovery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalpost.functions import cells
from goalpost.functions.payloads import explode_json_members
from goalpost.operators.joins import enrich_by_prefix
from goalpost.operators.rows import filter_slice
from goalpost.sources.lake import Lake
from goalpost.streaming import validation
from goalpost.streaming.consumer import quarantined_events
from goalpost.streaming.runner import upsert_stream_by_key
from goalpost.vocabulary import EVENT_FIELDS, RATE_RANGE

ALERT_SHARE = 0.25

RECOVERED_TABLE = "recovered_events"


def monitor_rejects(
    lines: DataFrame,
    path: str,
    alert_share: float = ALERT_SHARE,
    idle_seconds: float | None = None,
) -> DataFrame:
    """Maintain hourly outcome counts at ``path``, flagging rejection rates above ``alert_share``.

    There is no watermark, so late lines are still counted; the state is one row per hour.
    """
    outcome = F.col("outcome")
    conditions = {
        "blank": outcome == validation.BLANK,
        "accepted": outcome == validation.ACCEPTED,
        "invalid_json": outcome == validation.INVALID_JSON,
        "missing_field": outcome.startswith(validation.MISSING_PREFIX),
        "bad_entity_id": outcome == validation.BAD_ENTITY_ID,
        "bad_rate": outcome == validation.BAD_RATE,
    }
    non_blank_count = F.col("lines_read") - F.col("blank")
    rejected_count = non_blank_count - F.col("accepted")
    hourly_counts = (
        validation.validate_lines(lines)
        .groupBy(F.window("appended_at", "1 hour"))
        .agg(
            F.count("*").alias("lines_read"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
        .select(
            F.col("window.start").alias("hour_start"),
            "lines_read",
            *conditions,
            F.try_divide(rejected_count, non_blank_count).alias("reject_share"),
            (rejected_count > non_blank_count * alert_share).alias("alert"),
        )
    )
    return upsert_stream_by_key(path, hourly_counts, ["hour_start"], idle_seconds)


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Count occurrences of each top-level field and JSON type, with first and last seen times."""
    return (
        explode_json_members(validation.parse_lines(lines), "event", "appended_at")
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("line_count"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_name").isin(*EVENT_FIELDS))
    )


def repair_rejects(rejects: DataFrame, areas: DataFrame) -> DataFrame:
    """Leniently reparse events that were rejected only for an invalid entity ID or rate.

    An ID may have surrounding whitespace or lack leading zeros, but must belong to a known area.
    A rate may be a string, even with a decimal comma. An event is ``recovered`` if both are valid.
    """
    repairable = filter_slice(
        rejects, reason=(validation.BAD_ENTITY_ID, validation.BAD_RATE)
    )
    is_valid_id = cells.is_entity_id(F.col("entity_id")) & F.isnotnull("area")
    return (
        validation.parse_lines(repairable.withColumnRenamed("content", "payload"))
        .withColumns(validation.decoded_fields(numbers=["mean_score"]))
        .withColumns(
            {
                "entity_id": cells.strip("entity_id"),
                "rate": F.translate("rate", ",", "."),
            }
        )
        .withColumn("entity_id", cells.pad_identifier("entity_id"))
        .withColumn("rate", cells.parse_number("rate"))
        .transform(enrich_by_prefix, areas)
        .withColumn("entity_id", F.when(is_valid_id, F.col("entity_id")))
        .withColumn("rate", F.when(F.col("rate").between(*RATE_RANGE), F.col("rate")))
        .withColumn("recovered", F.isnotnull("entity_id") & F.isnotnull("rate"))
        .select(
            "line_offset",
            "reason",
            *EVENT_FIELDS.values(),
            "recovered",
            "payload",
            "_run",
        )
    )


def recover_quarantine(lake: Lake, areas: DataFrame) -> DataFrame:
    """Write recovered events to a separate silver table and return all repair attempts.

    The quarantine itself is not modified.
    """
    attempts = lake.report("recovery_attempts")
    attempts.overwrite(repair_rejects(quarantined_events(lake).read(), areas))
    lake.silver(RECOVERED_TABLE).overwrite(
        attempts.read().filter("recovered").drop("recovered")
    )
    return attempts.read()
