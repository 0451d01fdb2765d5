"""Update activity metrics: weekly sliding windows, reporting sessions and heavy hitters.

As in ``live_tables``, each job stores all its state under one ``path`` and resumes from it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalpost.functions import clock
from goalpost.operators.joins import label_territories
from goalpost.operators.rows import complete_cases
from goalpost.sources.live_table import LiveTable
from goalpost.sources.reports import create_empty_df
from goalpost.streaming.runner import stream_to_live_table, upsert_stream_by_key
from goalpost.vocabulary import REVISION_EVENT

WINDOW_DAYS = 7
SESSION_GAP = 30 * clock.MICROS_PER_MINUTE

# With this many counters, the count error is under 0.1% of the stream. At this threshold, every
# entity with at least 1% of the updates is therefore reported, and none with less than 0.5%.
TRACKED_ENTITIES = 4000
HEAVY_HITTER_SHARE = 0.0075


def rolling_area_windows(
    updates_df: DataFrame,
    areas_df: DataFrame,
    path: str,
    idle_seconds: float | None = None,
) -> DataFrame:
    """Aggregate update counts and rates per area in seven-day windows starting each UTC midnight.

    The stream maintains one aggregate per day and area. Windows are rolled up from those daily
    aggregates, which avoids copying each update into seven windows.
    """
    daily_df = (
        label_territories(complete_cases(updates_df, "published_at"), areas_df)
        .groupBy(F.window("published_at", "1 day").start.alias("day"), "area")
        .agg(
            F.count("*").alias("updates"),
            F.count_if(F.col("event_type") == REVISION_EVENT).alias("revisions"),
            F.sum("rate").alias("rate_sum"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
        )
    )
    stored_daily_df = upsert_stream_by_key(
        path, daily_df, ["day", "area"], idle_seconds
    )
    window_start = F.window("day", f"{WINDOW_DAYS} days", "1 day").start.alias(
        "window_start"
    )
    return stored_daily_df.groupBy(window_start, "area").agg(
        F.sum("updates").alias("updates"),
        F.sum("revisions").alias("revisions"),
        (F.sum("rate_sum") / F.sum("updates")).alias("mean_rate"),
        F.min("min_rate").alias("min_rate"),
        F.max("max_rate").alias("max_rate"),
    )


def track_sessions(
    updates_df: DataFrame, path: str, idle_seconds: float | None = None
) -> DataFrame:
    """Sessionize each entity's updates, starting a new session after a gap of over 30 minutes.

    Each batch stores the sessions of its own updates. Merging them with earlier sessions lets a
    late update extend or bridge sessions, so the result is independent of batch order.
    """
    initial_sessions_df = complete_cases(updates_df, "published_at").selectExpr(
        "entity_id",
        "published_at AS session_start",
        "published_at AS session_end",
        "1L AS updates",
        "rate AS min_rate",
        "rate AS max_rate",
    )
    table = LiveTable(
        updates_df.sparkSession, path, initial_sessions_df.schema, merge_sessions
    )
    return stream_to_live_table(table, initial_sessions_df, idle_seconds=idle_seconds)


def merge_sessions(pieces: DataFrame) -> DataFrame:
    """Merge each entity's partial sessions that overlap or are at most ``SESSION_GAP`` apart.

    Those starting in the same 30-minute bucket always merge, so they are pre-aggregated.
    This limits the window input to 48 rows per entity and day, regardless of update volume.
    """
    agg_exprs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("updates").alias("updates"),
        F.min("min_rate").alias("min_rate"),
        F.max("max_rate").alias("max_rate"),
    ]
    entity_window = Window.partitionBy("entity_id").orderBy("session_start")
    prev_end = F.max("session_end").over(
        entity_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn(
            "slot", clock.floor_to_units(F.unix_micros("session_start"), SESSION_GAP)
        )
        .groupBy("entity_id", "slot")
        .agg(*agg_exprs)
        .withColumn(
            "opens", clock.micros_between(prev_end, "session_start") > SESSION_GAP
        )
        .withColumn("session_no", F.count_if("opens").over(entity_window))
        .groupBy("entity_id", "session_no")
        .agg(*agg_exprs)
        .drop("session_no")
    )


def track_busiest_entities(
    updates_df: DataFrame, path: str, idle_seconds: float | None = None
) -> DataFrame:
    """Estimate the stream's heavy-hitter entities using a fixed-size frequent-items sketch."""
    spark = updates_df.sparkSession
    entity_ids_df = updates_df.select("entity_id")

    def build_sketch(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"approx_top_k_accumulate(entity_id, {TRACKED_ENTITIES}) AS sketch",
            "count(*) AS total_updates",
        )

    def merge_sketches(sketches_df: DataFrame) -> DataFrame:
        return sketches_df.selectExpr(
            f"approx_top_k_combine(sketch, {TRACKED_ENTITIES}) AS sketch",
            "sum(total_updates) AS total_updates",
        )

    table = LiveTable(
        spark,
        path,
        build_sketch(create_empty_df(spark, entity_ids_df.schema)).schema,
        merge_sketches,
    )
    estimates_expr = f"inline(approx_top_k_estimate(sketch, {TRACKED_ENTITIES}))"
    return (
        stream_to_live_table(
            table,
            entity_ids_df,
            lambda batch_df, _: build_sketch(batch_df),
            idle_seconds,
        )
        .selectExpr(
            f"{estimates_expr} AS (entity_id, updates_estimate)", "total_updates"
        )
        .filter(
            F.col("updates_estimate") >= F.col("total_updates") * HEAVY_HITTER_SHARE
        )
    )
