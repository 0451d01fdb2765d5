"""Merge-on-read tables that a stream keeps up to date by appending changes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from goalpost.sources import files
from goalpost.sources.reports import create_empty_df

RUNS_PER_MERGE = 8


class _Run(NamedTuple):
    """A directory of changes from a range of batches, compacted ``level`` times."""

    first: int
    last: int
    level: int

    @property
    def name(self) -> str:
        return "-".join(map(str, self))


@dataclass(frozen=True)
class LiveTable:
    """Changes under ``<path>/batches=<first>-<last>-<level>``, merged on read by ``resolve``.

    ``resolve`` must return the same rows even if it was already applied to any subset of its
    input, e.g. keeping the latest row per key. Each batch writes only its own changes. Tiered
    compaction merges every ``RUNS_PER_MERGE`` runs of a level into one run of the next, so write
    amplification is logarithmic and readers open few directories. A run is committed once its
    marker file exists.
    """

    spark: SparkSession
    path: str
    schema: StructType
    resolve: Callable[[DataFrame], DataFrame]

    def position(self) -> int:
        """Return the last committed batch ID, or -1 if there is none."""
        return max((run.last for run in self._all_runs()), default=-1)

    def append(self, changes_df: DataFrame, batch_id: int) -> bool:
        """Write a batch if its ID exceeds the last committed one; return whether it was written."""
        if batch_id <= self.position():
            return False
        runs = [
            *self._live_runs(),
            self._write(changes_df, _Run(batch_id, batch_id, 0)),
        ]
        while (
            len(level_runs := [run for run in runs if run.level == runs[-1].level])
            >= RUNS_PER_MERGE
        ):
            merged_run = _Run(level_runs[0].first, batch_id, level_runs[0].level + 1)
            runs = [
                *runs[: -len(level_runs)],
                self._write(self._scan(level_runs), merged_run),
            ]
        return True

    def read(self) -> DataFrame:
        """Resolve the stored changes and return the current rows."""
        return self.resolve(self.unresolved())

    def unresolved(self) -> DataFrame:
        """Return the stored changes, so callers can filter by key before resolving them."""
        return self._scan(self._live_runs())

    def superseded(self) -> list[str]:
        """List the directories replaced by compaction, which are eligible for retention cleanup."""
        superseded_runs = set(self._all_runs()) - set(self._live_runs())
        return [self._folder(run) for run in sorted(superseded_runs)]

    def _all_runs(self) -> list[_Run]:
        names = files.list_matching(self.spark, f"{self.path}/_runs/[0-9]*")
        return [_Run(*map(int, name.split("-"))) for name in names]

    def _live_runs(self) -> list[_Run]:
        live_runs = []
        for run in sorted(self._all_runs(), key=lambda run: (run.first, -run.level)):
            if not live_runs or run.first > live_runs[-1].last:
                live_runs.append(run)
        return live_runs

    def _folder(self, run: _Run) -> str:
        return f"{self.path}/batches={run.name}"

    def _scan(self, runs: Sequence[_Run]) -> DataFrame:
        if not runs:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, runs))

    def _write(self, df: DataFrame, run: _Run) -> _Run:
        self.resolve(df).write.parquet(self._folder(run), mode="overwrite")
        files.publish_text(self.spark, f"{self.path}/_runs/{run.name}", "")
        return run
