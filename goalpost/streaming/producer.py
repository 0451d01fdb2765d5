"""Publish stored results to a topic as the baseline that later updates revise."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalpost.operators.rows import complete_cases, filter_slice
from goalpost.sources.lake import Lake
from goalpost.sources.topic import publish_events
from goalpost.vocabulary import (
    ENTITY_RESULT,
    EVENT_FIELDS,
    FIRST_TARGET_YEAR,
    MEASUREMENT_EVENT,
    MUNICIPAL_SEGMENT,
)


def baseline_events(results: DataFrame, year: int = FIRST_TARGET_YEAR) -> DataFrame:
    """Build one measurement event per complete municipal result, using the topic's field names."""
    snapshot = filter_slice(results, year=year, segment_code=MUNICIPAL_SEGMENT)
    events = complete_cases(
        snapshot, "entity_id", "observed_rate", "mean_score"
    ).withColumns(
        {
            "event_id": F.expr("uuid()"),
            "published_at": F.lit(datetime.now(UTC).isoformat()),
            "event_type": F.lit(MEASUREMENT_EVENT),
            "rate": F.col("observed_rate"),
            "origin": F.lit("baseline"),
        }
    )
    return events.select(*EVENT_FIELDS.values()).toDF(*EVENT_FIELDS)


def publish_baseline(
    lake: Lake, topic_path: str, year: int = FIRST_TARGET_YEAR
) -> None:
    """Append a year's baseline to a text topic.

    Raises ``MissingTableError`` if the silver results table does not exist.
    """
    publish_events(
        baseline_events(lake.silver(ENTITY_RESULT.name).read(), year), topic_path
    )
