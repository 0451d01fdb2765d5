"""Commit log for a store that is built incrementally in batches."""

import json
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from goalpost.sources import files


@dataclass(frozen=True)
class CommitLog:
    """A log of numbered JSON files, each a full snapshot of the store's state after a batch.

    Data is first written to a ``fresh_folder`` and becomes visible only once a commit references
    it, so an interrupted job leaves the store unchanged. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def latest(self) -> dict:
        """Return the latest state, whose ``batches`` lists all committed batch ids in order."""
        filename = files.last_matching(self.spark, f"{self.path}/commits/*.json")
        if not filename:
            return {"batches": []}
        return json.loads(
            files.read_text(self.spark, f"{self.path}/commits/{filename}")
        )

    def commit(self, state: dict, batch_id: str, **changes) -> None:
        """Commit the next version of ``state``; fails if that version already exists."""
        batches = [*state["batches"], batch_id]
        state_json = json.dumps({**state, **changes, "batches": batches})
        files.publish_text(
            self.spark, f"{self.path}/commits/{len(batches):010d}.json", state_json
        )

    @staticmethod
    def fresh_folder(prefix: str) -> str:
        """Return a unique folder path for a write attempt, relative to the store root."""
        return f"{prefix}/{uuid4().hex}"
