"""Data lake directory layout: bronze, silver and gold layers, plus quarantine and reports."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from goalpost.sources import files
from goalpost.sources.scratch import new_scratch_path
from goalpost.sources.table import Table

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")


class Tables(dict):
    """A mapping of table names to DataFrames, loaded lazily on first access."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        super().__init__()
        self._load = loader

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._load(name))


@dataclass(frozen=True)
class Lake:
    """A data lake whose tables are stored at ``<root>/<layer>/<table>``."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join([self.root.rstrip("/"), *parts])

    def bronze(self, name: str) -> Table:
        """Return a bronze table: raw text as delivered, never corrected."""
        return Table(self.spark, self.path("bronze", name))

    def silver(self, name: str) -> Table:
        """Return a silver table: typed rows, with nothing dropped or imputed."""
        return Table(self.spark, self.path("silver", name))

    def gold(self, name: str) -> Table:
        """Return a gold mart. Marts are written once and read often, so they use zstd."""
        return Table(self.spark, self.path("gold", name), compression="zstd")

    def quarantine(self, name: str) -> Table:
        """Return a quarantine table, which retains rejected rows to avoid silent data loss."""
        return Table(self.spark, self.path("quarantine", name))

    def report(self, name: str) -> Table:
        """Return a report table with the findings or changes from a job's latest run."""
        return Table(self.spark, self.path("reports", name))

    def areas(self) -> Table:
        """Return the area dimension table used in the latest mart build."""
        return Table(self.spark, self.path("dimensions", "areas"))

    def store_report(
        self, name: str, report_df: DataFrame, level: int = logging.WARNING
    ) -> None:
        """Overwrite a ``report`` table, and log its row count and path if it is not empty."""
        table = self.report(name)
        if row_count := table.overwrite(report_df)["row_count"]:
            log.log(level, "%s: %d rows in %s", name, row_count, table.path)

    def tables_in(self, layer: str) -> list[Table]:
        """List the committed tables in a layer."""
        names = files.list_matching(self.spark, self.path(layer, "*"))
        tables = [Table(self.spark, self.path(layer, name)) for name in names]
        return [table for table in tables if table.exists()]

    def silver_tables(self) -> Tables:
        """Return the silver tables keyed by name; accessing a missing table raises an error."""
        return Tables(lambda name: self.silver(name).read())
