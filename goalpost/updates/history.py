"""Versioned rate history and as-of matching of revisions to the measurements they correct."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalpost.functions import clock
from goalpost.operators.rows import all_not_null, complete_cases, last_per_key
from goalpost.operators.series import (
    OrderedSeries,
    last_non_null_preceding,
    next_value,
    sum_preceding,
)
from goalpost.sources.scratch import materialize
from goalpost.vocabulary import MEASUREMENT_EVENT, REVISION_EVENT, SERIES_KEY


def deduplicate_events(updates: DataFrame, *columns: str) -> DataFrame:
    """Return ``event_id``, ``arrival_no`` and the given columns from each event's first arrival."""
    first_arrival = F.min_by(F.struct("arrival_no", *columns), "arrival_no").alias(
        "first"
    )
    return updates.groupBy("event_id").agg(first_arrival).select("event_id", "first.*")


def build_rate_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 rate history per series, with contiguous, non-overlapping versions."""
    series_time_key = [*SERIES_KEY, "published_at"]
    events = complete_cases(
        deduplicate_events(updates, *series_time_key, "rate"), *series_time_key
    )
    rates = materialize(
        last_per_key(events, series_time_key, ["arrival_no"]).drop("arrival_no")
    )
    series = OrderedSeries(rates, SERIES_KEY, ["published_at"])
    changes = series.scan(
        rates, previous_rate=last_non_null_preceding(F.col("rate"))
    ).filter("rate IS DISTINCT FROM previous_rate")
    versions = series.scan(
        changes,
        earlier=sum_preceding(F.lit(1)),
        valid_to=next_value(F.col("published_at")),
    )
    return versions.selectExpr(
        *SERIES_KEY,
        "earlier + 1 AS version_no",
        "event_id",
        "rate",
        "published_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def as_of(versions: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the version of each series that was valid at ``timestamp``."""
    still_valid = F.isnull("valid_to") | (F.col("valid_to") > timestamp)
    return versions.filter((F.col("valid_from") <= timestamp) & still_valid)


def match_revisions(updates: DataFrame) -> DataFrame:
    """Match each revision to the latest measurement in its series published at or before it.

    This as-of join generates no candidate pairs: both event types are sorted together, and each
    revision takes the last preceding measurement.
    """
    series_time_key = [*SERIES_KEY, "published_at"]
    is_matchable = (F.col("event_type") == MEASUREMENT_EVENT) & all_not_null(
        *series_time_key
    )
    events = materialize(
        deduplicate_events(updates, *series_time_key, "event_type", "rate")
        .withColumn("is_revision", F.col("event_type") == REVISION_EVENT)
        .filter(F.col("is_revision") | is_matchable)
        .drop("event_type")
    )
    series = OrderedSeries(
        events, SERIES_KEY, ["published_at", "is_revision", "arrival_no"]
    )
    measurement = F.when(
        ~F.col("is_revision"), F.struct("event_id", "rate", "published_at")
    )
    delay_micros = clock.micros_between("measurement.published_at", "published_at")
    return (
        series.scan(events, measurement=last_non_null_preceding(measurement))
        .filter("is_revision")
        .withColumn(
            "delay_seconds", clock.floor_to_units(delay_micros, clock.MICROS_PER_SECOND)
        )
        .selectExpr(
            "event_id",
            *SERIES_KEY,
            "rate AS revised_rate",
            "measurement.event_id AS measurement_id",
            "measurement.rate AS measured_rate",
            "rate - measurement.rate AS correction",
            "delay_seconds",
        )
    )
