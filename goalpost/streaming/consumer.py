"""Event consumer that writes valid lines to bronze and quarantines invalid ones with a reason."""

import json
import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalpost.functions.cells import strip
from goalpost.operators.ordering import number_rows_by_block
from goalpost.operators.rows import union_all
from goalpost.sources import files
from goalpost.sources.batch_log import BatchLog
from goalpost.sources.lake import Lake
from goalpost.sources.reports import create_report_df
from goalpost.sources.scratch import cached
from goalpost.sources.topic import Topic
from goalpost.streaming.runner import POLL_SECONDS, run_stream
from goalpost.streaming.validation import (
    ACCEPTED,
    BLANK,
    decoded_fields,
    is_rejected,
    validate_lines,
)
from goalpost.vocabulary import EVENT_FIELDS

log = logging.getLogger(__name__)

IDLE_SECONDS = 20.0
EVENTS_PER_FILE = 1_000_000

EVENT_SCHEMA = """
    line_offset bigint, event_id string, published_at string, event_type string, year bigint,
    entity_id string, segment_code bigint, rate double, mean_score double, origin string,
    payload string, _origin string, _run bigint, _batch bigint, _ingested_at timestamp
"""
REJECT_SCHEMA = """
    line_offset bigint, reason string, content string, received_at timestamp, _run bigint
"""
RUN_METRICS_SCHEMA = """
    run_no bigint, lines_read bigint, blank bigint, accepted bigint, rejected bigint,
    last_offset bigint, batches bigint
"""

_COUNT_FIELDS = ("lines_read", "blank", "accepted", "rejected", "batches")


@dataclass(frozen=True)
class Tally:
    """Consumer metrics for a run. ``batches`` counts the micro-batches that wrote events."""

    run_no: int
    lines_read: int = 0
    blank: int = 0
    accepted: int = 0
    rejected: int = 0
    last_offset: int | None = None
    batches: int = 0

    def plus(self, other: "Tally") -> "Tally":
        """Return these metrics with the counts of ``other`` added, keeping the highest offset."""
        counts = {
            name: getattr(self, name) + getattr(other, name) for name in _COUNT_FIELDS
        }
        offsets = {self.last_offset, other.last_offset} - {None}
        return replace(self, last_offset=max(offsets, default=None), **counts)

    def since(self, baseline: "Tally") -> "Tally":
        """Return the count deltas since ``baseline``, leaving ``last_offset`` unchanged."""
        counts = {
            name: getattr(self, name) - getattr(baseline, name)
            for name in _COUNT_FIELDS
        }
        return replace(self, **counts)


def landed_events(lake: Lake) -> BatchLog:
    """Return the bronze log of accepted events, whose raw payloads preserve undeclared fields."""
    return BatchLog(lake.spark, lake.path("bronze", "events"), EVENT_SCHEMA)


def quarantined_events(lake: Lake) -> BatchLog:
    """Return the quarantine log of rejected lines, stored as JSON Lines."""
    return BatchLog(
        lake.spark, lake.path("quarantine", "events"), REJECT_SCHEMA, "json"
    )


def as_updates(events: DataFrame) -> DataFrame:
    """Convert one run's bronze events to the input schema of the update jobs."""
    parsed = events.withColumn("published_at", F.try_to_timestamp("published_at"))
    return parsed.selectExpr(
        "line_offset AS arrival_no",
        *EVENT_FIELDS.values(),
        "_ingested_at AS arrived_at",
    )


def consume(
    topic: Topic,
    lake: Lake,
    batch_size: int = EVENTS_PER_FILE,
    idle_seconds: float | None = IDLE_SECONDS,
    replay: bool = False,
    files_per_batch: int | None = None,
    stop: Event | None = None,
    after_batch: Callable[[], None] = lambda: None,
) -> Tally:
    """Consume the topic's unread lines and return the metrics for this call.

    Stops after ``idle_seconds`` without new lines, even if the topic never appears; 0 disables
    the timeout, and None stops once caught up. Setting ``stop`` flushes the remaining lines and
    returns. ``batch_size`` limits the events per output file. ``after_batch`` is called once a
    micro-batch is written to both sinks, and again if that batch is retried.

    A *run* is one pass over the topic, across any number of restarts. ``replay`` ignores the
    checkpoint and starts a new run at the first line. Earlier output is kept, tagged with its run.
    """
    latest = _Run.all(lake)[-1:]
    run = latest[0] if latest and not replay else _Run.begin(lake)
    initial_metrics = run.tally()

    def process_batch(lines: DataFrame, batch_no: int) -> None:
        run.store(lines, batch_no, batch_size)
        after_batch()

    if _wait_for_topic(topic, idle_seconds, stop or Event()):
        lines = topic.stream(files_per_batch)
        fields = {**decoded_fields(), "_ingested_at": F.current_timestamp()}
        validated = validate_lines(lines).withColumns(fields)
        run_stream(
            validated.select(*lines.columns, "outcome", *fields),
            process_batch,
            f"{run.folder}/position",
            idle_seconds,
            stop,
        )
    metrics = run.tally().since(initial_metrics)
    log.info("%s", metrics)
    return metrics


def read_run_metrics(lake: Lake) -> DataFrame:
    """Return one row of ``Tally`` metrics per run, accumulated across restarts."""
    return create_report_df(
        lake.spark, [asdict(run.tally()) for run in _Run.all(lake)], RUN_METRICS_SCHEMA
    )


def summarize_sink_outcomes(lake: Lake) -> DataFrame:
    """Summarize both sinks by run and outcome ('accepted' or the rejection reason)."""
    accepted = landed_events(lake).read().withColumn("reason", F.lit(ACCEPTED))
    return (
        union_all([accepted, quarantined_events(lake).read()])
        .groupBy(F.col("_run").alias("run_no"), F.col("reason").alias("outcome"))
        .agg(
            F.count("*").alias("stored_rows"),
            F.min("line_offset").alias("first_offset"),
            F.max("line_offset").alias("last_offset"),
        )
    )


def _wait_for_topic(topic: Topic, idle_seconds: float | None, stop: Event) -> bool:
    waiting_since = time.monotonic()
    while not topic.exists():
        timed_out = (
            idle_seconds is None or 0 < idle_seconds <= time.monotonic() - waiting_since
        )
        if timed_out or stop.wait(POLL_SECONDS):
            log.warning("there is no topic at %s", topic.path)
            return False
    return True


@dataclass(frozen=True)
class _Run:
    """One pass over the topic, with its Spark checkpoint and cumulative metrics per batch."""

    lake: Lake
    number: int

    @classmethod
    def all(cls, lake: Lake) -> list["_Run"]:
        names = files.list_matching(lake.spark, lake.path("consumer", "run-*"))
        return [cls(lake, int(name.removeprefix("run-"))) for name in names]

    @classmethod
    def begin(cls, lake: Lake) -> "_Run":
        run = cls(
            lake, max((existing.number for existing in cls.all(lake)), default=0) + 1
        )
        run._save(Tally(run.number), batches_done=0)
        return run

    @property
    def folder(self) -> str:
        return self.lake.path("consumer", f"run-{self.number:06d}")

    def tally(self) -> Tally:
        name = files.last_matching(self.lake.spark, f"{self.folder}/tally-*")
        if not name:
            return Tally(self.number)
        return Tally(
            **json.loads(files.read_text(self.lake.spark, f"{self.folder}/{name}"))
        )

    def store(self, lines: DataFrame, batch_no: int, batch_size: int) -> None:
        """Write a micro-batch to both sinks, then commit it. Skip batches already committed."""
        if files.exists(self.lake.spark, self._tally_path(batch_no + 1)):
            return
        totals = self.tally()
        with cached(lines.withColumn("_row", F.monotonically_increasing_id())) as lines:
            # Only text topics are read in blocks, and their lines have no offsets yet.
            if "_block" in lines.columns:
                lines = number_rows_by_block(
                    lines, "line_offset", first=totals.lines_read + 1
                )
            batch_metrics = self._write(lines, batch_no, batch_size)
        self._save(totals.plus(batch_metrics), batches_done=batch_no + 1)

    def _write(self, lines: DataFrame, batch_no: int, batch_size: int) -> Tally:
        is_accepted = F.col("outcome") == ACCEPTED
        counts = lines.agg(
            F.count("*").alias("lines_read"),
            F.count_if(F.col("outcome") == BLANK).alias("blank"),
            F.count_if(is_accepted).alias("accepted"),
            F.count_if(is_rejected()).alias("rejected"),
            F.max("line_offset").alias("last_offset"),
        ).first()
        run_expr = f"{self.number}L AS _run"
        if counts.accepted:
            events = lines.filter(is_accepted).selectExpr(
                "line_offset",
                *EVENT_FIELDS.values(),
                "payload",
                "'streaming' AS _origin",
                run_expr,
                f"{batch_no}L AS _batch",
                "_ingested_at",
            )
            landed_events(self.lake).append(
                events, self.number, batch_no, rows_per_file=batch_size
            )
        if counts.rejected:
            rejects = lines.filter(is_rejected()).select(
                "line_offset",
                F.col("outcome").alias("reason"),
                strip("payload").alias("content"),
                F.col("_ingested_at").alias("received_at"),
                F.expr(run_expr),
            )
            quarantined_events(self.lake).append(rejects, self.number, batch_no)
        return Tally(self.number, batches=int(counts.accepted > 0), **counts.asDict())

    def _save(self, metrics: Tally, batches_done: int) -> None:
        text = json.dumps(asdict(metrics))
        files.publish_text(self.lake.spark, self._tally_path(batches_done), text)

    def _tally_path(self, batches_done: int) -> str:
        return f"{self.folder}/tally-{batches_done:010d}.json"
