"""End-to-end batch pipeline: load CSVs into bronze and silver, run the quality gate, publish gold."""

import json
import logging
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from goalpost.plans.bronze import find_sources, ingest_sources
from goalpost.plans.gold import MARTS, build_marts
from goalpost.plans.silver import integrate_levels, standardize_sources
from goalpost.plans.volume import layer_volume
from goalpost.quality.checks import Check
from goalpost.quality.report import Verdict, check_silver
from goalpost.quality.suite import default_suite
from goalpost.sources import files
from goalpost.sources.areas import build_area_dimension
from goalpost.sources.lake import Lake
from goalpost.sources.reports import create_report_df
from goalpost.vocabulary import MAX_ENTITY_COUNT, SILVER_TABLES, SOURCES

log = logging.getLogger(__name__)

STAGES = ("bronze", "standardize", "integrate", "quality", "gold")

_SUMMARY_SCHEMA = """
    layer string, table_name string, state string, row_count bigint, failed_errors bigint,
    failed_warnings bigint
"""


@dataclass
class StageResult:
    """The result of a stage: 'succeeded', 'failed', 'refused' by the quality gate, or 'skipped'."""

    outcome: str = "skipped"
    seconds: float | None = None
    error: str | None = None
    row_counts: dict[str, int] = field(default_factory=dict)


@dataclass
class BatchRun:
    """The record of one batch run, also written as JSON under ``<root>/runs``."""

    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    stages: dict[str, StageResult] = field(
        default_factory=lambda: {name: StageResult() for name in STAGES}
    )
    verdict: Verdict | None = None

    @property
    def published(self) -> bool:
        """Whether the run passed the quality gate and overwrote the marts."""
        return self.stages["gold"].outcome == "succeeded"

    @contextmanager
    def stage(self, name: str) -> Iterator[StageResult]:
        """Time a stage and record its outcome; exceptions are recorded and re-raised."""
        stage = self.stages[name] = StageResult("succeeded")
        start_time = time.perf_counter()
        try:
            yield stage
        except BaseException as error:
            stage.outcome, stage.error = "failed", f"{type(error).__name__}: {error}"
            raise
        finally:
            stage.seconds = round(time.perf_counter() - start_time, 3)
            log.info("stage %s %s after %.1f s", name, stage.outcome, stage.seconds)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per lake table with its write status and row count for this run."""
        counts = {name: stage.row_counts for name, stage in self.stages.items()}
        layers = (
            ("bronze", SOURCES, counts["bronze"], "missing"),
            (
                "silver",
                SILVER_TABLES,
                counts["standardize"] | counts["integrate"],
                "missing",
            ),
            ("gold", MARTS, counts["gold"], "blocked"),
        )
        rows = [
            {
                "layer": layer,
                "table_name": name,
                "state": "written" if name in row_counts else default_state,
                "row_count": row_counts.get(name),
                **asdict(self.verdict),
            }
            for layer, table_names, row_counts, default_state in layers
            for name in table_names
        ]
        return create_report_df(spark, rows, _SUMMARY_SCHEMA)


def run_batch(
    spark: SparkSession,
    inputs: str | Mapping[str, str],
    root: str,
    areas: DataFrame | None = None,
    entity_ceiling: int = MAX_ENTITY_COUNT,
    multiline: bool = True,
    require_all: bool = False,
) -> BatchRun:
    """Load ``inputs`` (a source folder, or CSV paths by source name) into the lake at ``root``.

    Each stage reads the previous stage's output and fully overwrites its own tables, so reruns
    never duplicate rows, even after an interruption. A failed stage raises and aborts the run.
    A quality gate rejection does not raise: check ``published`` and ``verdict`` on the result. The
    run record is always written. See ``ingest_sources`` for ``multiline`` and ``require_all``.
    """
    lake = Lake(spark, root)
    run = BatchRun()
    try:
        with run.stage("bronze") as stage:
            sources = find_sources(spark, inputs) if isinstance(inputs, str) else inputs
            for result in ingest_sources(lake, sources, multiline, require_all):
                if result["state"] == "landed":
                    stage.row_counts[result["source"]] = result["row_count"]
        with run.stage("standardize") as stage:
            stage.row_counts = standardize_sources(lake)
        with run.stage("integrate") as stage:
            stage.row_counts = integrate_levels(lake)
        area_dimension = build_area_dimension(spark) if areas is None else areas
        return validate_and_publish(
            lake, area_dimension, default_suite(entity_ceiling), run
        )
    finally:
        _write_run_record(lake, run)


def validate_and_publish(
    lake: Lake, areas: DataFrame, checks: Sequence[Check], run: BatchRun | None = None
) -> BatchRun:
    """Validate the stored silver tables and overwrite the marts only if no ERROR check fails.

    Warnings never block publishing. If validation fails, previously published marts are unchanged.
    """
    run = run or BatchRun()
    with run.stage("quality") as stage:
        run.verdict = check_silver(lake, checks)
        if not run.verdict.approved:
            stage.outcome = "refused"
            return run
    with run.stage("gold") as stage:
        stage.row_counts = build_marts(lake, areas)
    return run


def _write_run_record(lake: Lake, run: BatchRun) -> None:
    record = {
        **asdict(run),
        "started_at": run.started_at.isoformat(),
        "seconds": round((datetime.now(UTC) - run.started_at).total_seconds(), 3),
        "published": run.published,
    }
    try:
        record["volumes"] = [layer.asDict() for layer in layer_volume(lake).collect()]
    finally:
        path = lake.path("runs", f"{run.started_at:%Y%m%dT%H%M%S%fZ}.json")
        files.publish_text(lake.spark, path, json.dumps(record, indent=2))
