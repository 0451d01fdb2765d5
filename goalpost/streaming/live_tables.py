"""Tables maintained from the update stream: deduplicated events, latest results and alerts.

Each job stores its data, state and checkpoint under one ``path``, resumes from there on restart,
and returns the stored table. No job uses a watermark, so late updates are never dropped.
See ``run_stream`` for ``idle_seconds``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalpost.analysis.attainment import get_same_year_targets
from goalpost.functions.scoring import performance_band
from goalpost.operators.integrate import judge
from goalpost.operators.joins import balanced_join, enrich_by_prefix
from goalpost.operators.rows import (
    all_not_null,
    complete_cases,
    filter_slice,
    last_per_key,
    union_all,
)
from goalpost.operators.series import OrderedSeries, last_non_null_preceding
from goalpost.sources.batch_log import BatchLog
from goalpost.sources.live_table import LiveTable
from goalpost.sources.reports import create_empty_df
from goalpost.sources.scratch import materialize
from goalpost.sources.table import Table
from goalpost.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    stream_to_live_table,
    run_stream,
)
from goalpost.vocabulary import MUNICIPAL_SEGMENT, SERIES_KEY

RATE_JUMP_THRESHOLD = 15.0

ALERT_SCHEMA = """
    arrival_no bigint, event_id string, entity_id string, year bigint, segment_code bigint,
    rate double, previous_arrival_no bigint, previous_rate double, jump double
"""

_RECENCY_ORDER = ["published_at", "arrival_no"]


def deduplicate(
    updates: DataFrame, path: str, idle_seconds: float | None = None
) -> DataFrame:
    """Append the first occurrence of each event, no matter how late its duplicates arrive.

    Batches must be in arrival order. The state store holds each ID's min and max batch time and
    no payload; an ID is new while the two are equal. Unlike ``dropDuplicates``, these aggregations
    keep the earliest row within a batch and avoid shuffling every duplicate to one task.
    """
    value_columns = [name for name in updates.columns if name != "event_id"]
    seen_ids = (
        updates.select("event_id", F.current_timestamp().alias("batch_time"))
        .groupBy("event_id")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    events = BatchLog(
        updates.sparkSession, path, updates.select("event_id", *value_columns).schema
    )

    def append_new_events(batch: DataFrame, batch_no: int) -> None:
        first_arrival = F.min_by(F.struct(*value_columns), "arrival_no").alias("first")
        by_id = batch.groupBy("event_id").agg(
            first_arrival, F.bool_or("is_new").alias("is_new")
        )
        events.append(by_id.filter("is_new").select("event_id", "first.*"), batch_no)

    combined = union_all([updates, seen_ids])
    checkpoint = f"{path}/_checkpoint"
    run_stream(
        combined,
        append_new_events,
        checkpoint,
        idle_seconds,
        settings=ROCKSDB_STATE_SETTINGS,
    )
    return events.read()


def upsert_results(
    updates: DataFrame,
    batch_results: DataFrame,
    path: str,
    idle_seconds: float | None = None,
) -> DataFrame:
    """Upsert streamed updates over the batch results, keeping one current result per series.

    The most recently published update takes precedence, regardless of arrival order. Updates with
    a null key column or publication time are written to ``<path>/set_aside``.
    """
    spark = updates.sparkSession
    key = ["year", "entity_id", "segment_code"]
    is_valid = all_not_null(*key, "published_at")

    def to_result_schema(df: DataFrame) -> DataFrame:
        source = F.lit("stream").alias("source")
        return df.select(
            *key, "rate", "mean_score", source, "event_id", *_RECENCY_ORDER
        )

    baseline = Table(spark, f"{path}/start")
    if not baseline.exists():
        baseline.overwrite(
            complete_cases(batch_results, *key)
            .groupBy(*key)
            .agg(
                F.max("observed_rate").alias("rate"),
                F.max("mean_score").alias("mean_score"),
            )
            .withColumn("source", F.lit("batch"))
        )
    invalid_updates = BatchLog(spark, f"{path}/set_aside", updates.schema)

    def process_batch(batch: DataFrame, batch_no: int) -> DataFrame:
        invalid_updates.append(batch.filter(~is_valid), batch_no)
        return to_result_schema(batch.filter(is_valid))

    keep_latest = partial(last_per_key, key=SERIES_KEY, order=_RECENCY_ORDER)
    table = LiveTable(
        spark, f"{path}/streamed", to_result_schema(updates).schema, keep_latest
    )
    stream_to_live_table(table, updates, process_batch, idle_seconds)
    return keep_latest(union_all([baseline.read(), table.unresolved()])).drop(
        "arrival_no"
    )


def track_target_status(
    updates: DataFrame,
    targets: DataFrame,
    areas: DataFrame,
    path: str,
    idle_seconds: float | None = None,
) -> DataFrame:
    """Maintain the latest municipal rate per entity and year, compared with that year's target."""
    spark = updates.sparkSession
    key = ["entity_id", "year"]
    year_targets = materialize(
        get_same_year_targets(targets)
        .groupBy(*key)
        .agg(F.max("year_target").alias("year_target"), F.lit(True).alias("has_target"))
    )
    municipal = complete_cases(
        filter_slice(updates, segment_code=MUNICIPAL_SEGMENT), *key, "published_at"
    )
    rates = municipal.select(*key, "rate", *_RECENCY_ORDER)

    def compute_status(df: DataFrame) -> DataFrame:
        status_columns = ["year_target", "gap", "status", "band"]
        return (
            last_per_key(df, key, _RECENCY_ORDER)
            .join(year_targets, key, "left")
            .fillna(False, "has_target")
            .transform(judge, "rate")
            .transform(enrich_by_prefix, areas)
            .withColumn("band", performance_band())
            .select(
                "year", "entity_id", "area", "rate", *_RECENCY_ORDER, *status_columns
            )
        )

    schema = compute_status(create_empty_df(spark, rates.schema)).schema
    table = LiveTable(
        spark, path, schema, partial(last_per_key, key=key, order=_RECENCY_ORDER)
    )
    current = stream_to_live_table(
        table, rates, lambda batch, _: compute_status(batch), idle_seconds
    )
    return current.drop("arrival_no")


def alert_on_jumps(
    updates: DataFrame,
    path: str,
    threshold: float = RATE_JUMP_THRESHOLD,
    idle_seconds: float | None = None,
) -> DataFrame:
    """Append an alert when a series' rate changes by over ``threshold`` points between arrivals.

    Batches must be in arrival order. Each series' last update is stored in a table rather than
    in keyed streaming state, which would route a hot key through a single task.
    """
    spark = updates.sparkSession
    valid_updates = complete_cases(updates, *SERIES_KEY)
    readings = valid_updates.select("arrival_no", "event_id", *SERIES_KEY, "rate")
    keep_latest = partial(last_per_key, key=SERIES_KEY, order=["arrival_no"])
    last_readings = LiveTable(
        spark, f"{path}/last_readings", readings.schema, keep_latest
    )
    alerts = BatchLog(spark, f"{path}/alerts", ALERT_SCHEMA)

    def append_alerts(batch: DataFrame, batch_no: int) -> DataFrame:
        batch_keys = batch.select(*SERIES_KEY).distinct()
        prior_readings = keep_latest(
            balanced_join(last_readings.unresolved(), batch_keys, SERIES_KEY)
        )
        # A prior reading sorts first in its series, so it cannot trigger a duplicate alert.
        combined = prior_readings.unionByName(batch)
        series = OrderedSeries(batch, SERIES_KEY, ["arrival_no"])
        jumps = series.scan(
            combined, previous=last_non_null_preceding(F.struct("arrival_no", "rate"))
        ).selectExpr(
            *batch.columns,
            "previous.arrival_no AS previous_arrival_no",
            "previous.rate AS previous_rate",
            "rate - previous.rate AS jump",
        )
        alerts.append(jumps.filter(F.abs("jump") > threshold), batch_no)
        return batch

    stream_to_live_table(last_readings, readings, append_alerts, idle_seconds)
    return alerts.read()
