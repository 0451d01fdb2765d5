"""Entry points for running the streaming jobs on Parquet exports (see ``sources.exports``).

Each job streams its entire input table into a new scratch directory and returns the stored output.
"""

from pyspark.sql import DataFrame, SparkSession

from goalpost.plans.from_exports import create_lake_with_silver, load_silver
from goalpost.sources.exports import Exports
from goalpost.sources.lake import Lake
from goalpost.sources.scratch import new_scratch_path
from goalpost.sources.topic import Topic
from goalpost.streaming import (
    activity,
    consumer,
    health,
    live_tables,
    producer,
    validation,
)
from goalpost.vocabulary import EVENT_FIELDS


def stream_land_events(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the topic and return the bronze table of accepted events."""
    return consumer.landed_events(_consume_into_lake(spark, folder)).read().drop("_run")


def stream_quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rejected line with the first validation rule it failed."""
    return (
        consumer.quarantined_events(_consume_into_lake(spark, folder))
        .read()
        .drop("_run")
    )


def stream_replay_from_start(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the topic, replay it from the start, and count the rows each run stored."""
    lake = _consume_into_lake(spark, folder)
    consumer.consume(
        Exports(spark, folder).topic(), lake, idle_seconds=None, replay=True
    )
    return consumer.summarize_sink_outcomes(lake)


def quarantine_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repaired values and recovery status of events rejected for their ID or rate."""
    attempts = health.recover_quarantine(
        _consume_into_lake(spark, folder), Exports(spark, folder).areas()
    )
    return attempts.select("line_offset", "reason", "entity_id", "rate", "recovered")


def _consume_into_lake(spark: SparkSession, folder: str) -> Lake:
    lake = Lake.scratch(spark)
    consumer.consume(Exports(spark, folder).topic(), lake, idle_seconds=None)
    return lake


def publish_baseline_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the complete 2024 municipal results from silver and read the topic back."""
    lake = create_lake_with_silver(spark, folder, "entity_result")
    topic = Topic(spark, lake.path("topic"))
    producer.publish_baseline(lake, topic.path)
    events = validation.parse_lines(topic.read()).withColumns(
        validation.decoded_fields()
    )
    return events.select(*EVENT_FIELDS.values())


def stream_reject_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count validation outcomes per hour, flagging hours with a rejection rate above 25%."""
    lines = Exports(spark, folder).topic().stream()
    return health.monitor_rejects(lines, new_scratch_path(spark, "reject-monitor"))


def event_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types that producers send over time, to detect schema drift."""
    return health.profile_json_fields(Exports(spark, folder).topic().read())


def stream_dedup_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate an at-least-once update stream to one row per event."""
    updates = Exports(spark, folder).updates_in_arrival_order().drop("arrived_at")
    return live_tables.deduplicate(updates, new_scratch_path(spark, "unique-events"))


def stream_upsert_results(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert updates over batch results to get the current result per entity, year and segment."""
    updates = Exports(spark, folder).update_stream()
    results = load_silver(spark, folder)["entity_result"]
    return live_tables.upsert_results(
        updates, results, new_scratch_path(spark, "current-results")
    )


def stream_target_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each entity's latest rate meets that year's target."""
    exports = Exports(spark, folder)
    targets = load_silver(spark, folder)["entity_target"]
    updates = exports.update_stream()
    path = new_scratch_path(spark, "target-status")
    return live_tables.track_target_status(updates, targets, exports.areas(), path)


def stream_rate_jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return updates whose rate differs by over 15 points from the series' previous arrival."""
    updates = Exports(spark, folder).updates_in_arrival_order()
    return live_tables.alert_on_jumps(updates, new_scratch_path(spark, "jump-alerts"))


def stream_area_weekly_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling seven-day update counts and rates per area, by publication time."""
    exports = Exports(spark, folder)
    path = new_scratch_path(spark, "area-days")
    updates = exports.update_stream()
    return activity.rolling_area_windows(updates, exports.areas(), path)


def stream_update_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each entity's updates into sessions separated by inactivity gaps."""
    updates = Exports(spark, folder).update_stream()
    return activity.track_sessions(updates, new_scratch_path(spark, "sessions"))


def approx_busiest_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stream's heavy-hitter entities with their approximate update counts."""
    updates = Exports(spark, folder).update_stream()
    return activity.track_busiest_entities(updates, new_scratch_path(spark, "busiest"))
