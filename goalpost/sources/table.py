"""Parquet tables that support full overwrites and partition-level revisions."""

import json
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from goalpost.sources import files
from goalpost.sources.reports import create_empty_df

# Years are not validated, so only those in this range get their own partition; the rest share one.
PLAUSIBLE_YEARS = (1990, 2100)
OUT_OF_RANGE_YEAR_PARTITION = -1

_OUT_OF_RANGE_YEAR_COLUMN = "_odd_year"

Position = int | str | dict | None


def year_partition() -> Column:
    """Return the partition value for a row's ``year``."""
    year = F.col("year")
    return F.when(
        ~year.between(*PLAUSIBLE_YEARS), OUT_OF_RANGE_YEAR_PARTITION
    ).otherwise(year)


def with_year_partition(df: DataFrame) -> DataFrame:
    """Replace ``year`` with ``year_partition``. ``Table.read`` restores the original value."""
    original_year = F.when(
        year_partition() == OUT_OF_RANGE_YEAR_PARTITION, F.col("year")
    )
    return df.withColumns(
        {_OUT_OF_RANGE_YEAR_COLUMN: original_year, "year": year_partition()}
    )


def get_partition_values(df: DataFrame, partition_col: Column | str) -> list:
    """Collect the distinct values of a partition column, which must have bounded cardinality."""
    return [row[0] for row in df.select(partition_col).distinct().collect()]


class MissingTableError(FileNotFoundError):
    """Raised when a job reads a table that no upstream job has written."""


@dataclass(frozen=True)
class Table:
    """A plain Parquet directory plus a small manifest, which is written last to commit a write.

    The manifest stores the schema, so the partition column keeps its type and position on
    read, and an empty table stays readable. It also tracks the partitions revised since the
    last full overwrite. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    compression: str = "snappy"

    def partitioned(self, partition_col: str | None) -> "Table":
        """Return a handle to the same table that partitions writes by ``partition_col``."""
        return replace(self, partition_by=partition_col)

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return files.exists(self.spark, f"{self.path}/_manifest-*")

    def read(self, revised: bool = True) -> DataFrame:
        """Read the latest committed snapshot, or the last full overwrite if ``revised=False``."""
        manifest = self._manifest()
        if not manifest:
            raise MissingTableError(
                f"no table at {self.path}; run the stage that writes it"
            )
        schema = StructType.fromJson(manifest["schema"])
        paths_by_base = self._live_folders(manifest if revised else {"revised": {}})
        dfs = [
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .to(schema)
            for base_path, paths in paths_by_base.items()
            if paths
        ]
        df = (
            reduce(DataFrame.union, dfs) if dfs else create_empty_df(self.spark, schema)
        )
        if _OUT_OF_RANGE_YEAR_COLUMN not in schema.names:
            return df
        out_of_range_dir = f"year={OUT_OF_RANGE_YEAR_PARTITION}"
        if out_of_range_dir not in manifest["revised"] and not files.exists(
            self.spark, f"{self.path}/{out_of_range_dir}"
        ):
            return df.drop(_OUT_OF_RANGE_YEAR_COLUMN)
        # Use two scans so that filters on year still benefit from partition pruning.
        is_out_of_range = F.col("year").eqNullSafe(OUT_OF_RANGE_YEAR_PARTITION)
        restored_df = df.filter(is_out_of_range).withColumn(
            "year", F.col(_OUT_OF_RANGE_YEAR_COLUMN)
        )
        return (
            df.filter(~is_out_of_range)
            .union(restored_df)
            .drop(_OUT_OF_RANGE_YEAR_COLUMN)
        )

    def position(self) -> Position:
        """Return the input position committed with the latest revision; see ``revise``."""
        return self._manifest().get("position")

    def superseded(self) -> list[str]:
        """List the superseded partition revisions, which are eligible for retention cleanup."""
        manifest = self._manifest()
        return [
            path
            for revision in range(1, manifest.get("revision", 0))
            for name, live_revision in manifest["revised"].items()
            if live_revision != revision
            and files.exists(
                self.spark, path := f"{self._revision_folder(revision)}/{name}"
            )
        ]

    def overwrite(self, df: DataFrame, **metrics: Column) -> dict:
        """Overwrite the whole table, removing all existing files and partitions.

        Returns ``row_count`` and the given aggregate metrics, observed during the write.
        """
        self._refuse_foreign_files()
        observed_metrics = self._write(df, self.path, "static", metrics)
        self._commit(df.schema, revision=0, partition_by=self.partition_by, revised={})
        return observed_metrics

    def has_partition(self, value: int) -> bool:
        """Return whether a partition exists. Only valid for tables that never use ``revise``."""
        return files.exists(self.spark, f"{self.path}/{self.partition_by}={value}")

    def overwrite_partitions(self, df: DataFrame, position: Position = None) -> None:
        """Overwrite in place only the partitions present in ``df`` (dynamic partition overwrite).

        For tables that external tools read without the manifest and that never use ``revise``.
        ``position`` is committed after the data, so an interrupted write still shows as pending.
        """
        self._write(df, self.path, "dynamic", {})
        entries = {
            "partition_by": self.partition_by,
            "revised": {},
            "position": position,
        }
        self._commit(df.schema, self._manifest()["revision"] + 1, **entries)

    def revise(
        self,
        df: DataFrame,
        position: Position = None,
        emptied: Iterable = (),
        expected_rows: int | None = None,
    ) -> None:
        """Atomically replace the partitions present in ``df``.

        New files are written alongside the old ones and become visible on manifest commit, so
        ``df`` may read this table and an interrupted write has no effect. ``position`` is saved
        in the same commit, which lets a stream detect a batch it has already applied. Partitions
        whose value (a date or number) is in ``emptied`` are dropped unless present in ``df``.
        """
        manifest = self._manifest()
        revision = manifest.get("revision", 0) + 1
        partition_col = manifest.get("partition_by", self.partition_by)
        revision_dir = self._revision_folder(revision)
        self.partitioned(partition_col)._write(df, revision_dir, "static", {})
        if expected_rows is not None:
            actual_rows = (
                self.spark.read.schema(df.schema).parquet(revision_dir).count()
            )
            if actual_rows != expected_rows:
                raise RuntimeError(
                    f"{revision_dir} holds {actual_rows} rows, not {expected_rows}"
                )
        written_partitions = (
            files.list_matching(self.spark, f"{revision_dir}/{partition_col}=*")
            if partition_col
            else [""]
        )
        revised = {
            **manifest.get("revised", {}),
            **{f"{partition_col}={value}": None for value in emptied},
            **dict.fromkeys(written_partitions, revision),
        }
        self._commit(
            df.schema,
            revision,
            partition_by=partition_col,
            revised=revised,
            position=position,
        )

    def _refuse_foreign_files(self) -> None:
        """Raise if the path holds anything other than a table or a partially written one."""
        names = (
            [] if self.exists() else files.list_matching(self.spark, f"{self.path}/*")
        )
        if any(
            not name.startswith(("_", ".", "part-")) and "=" not in name
            for name in names
        ):
            raise FileExistsError(f"{self.path} holds files that belong to no table")

    def _write(
        self, df: DataFrame, path: str, overwrite_mode: str, metrics: dict
    ) -> dict:
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        writer = df.observe(
            observation, F.count("*").alias("row_count"), *metric_cols
        ).write
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            path,
            mode="overwrite",
            partitionBy=self.partition_by,
            compression=self.compression,
        )
        return observation.get

    def _commit(self, schema: StructType, revision: int, **entries) -> None:
        manifest = {
            "revision": revision,
            "schema": schema.toNullable().jsonValue(),
            **entries,
        }
        path = f"{self.path}/_manifest-{revision:010d}.json"
        files.publish_text(self.spark, path, json.dumps(manifest))

    def _manifest(self) -> dict:
        name = files.last_matching(self.spark, f"{self.path}/_manifest-*")
        return (
            json.loads(files.read_text(self.spark, f"{self.path}/{name}"))
            if name
            else {}
        )

    def _revision_folder(self, revision: int) -> str:
        return f"{self.path}/_revisions/_revision={revision}"

    def _live_folders(self, manifest: dict) -> dict[str, list[str]]:
        """Return the current data directories, grouped by base path for partition discovery."""
        revised = manifest["revised"]
        if not revised:
            return {self.path: [self.path]}
        base_partitions = files.list_matching(
            self.spark, f"{self.path}/{manifest['partition_by']}=*"
        )
        return {
            self.path: [
                f"{self.path}/{name}" for name in base_partitions if name not in revised
            ],
            f"{self.path}/_revisions": [
                f"{self._revision_folder(revision)}/{name}"
                for name, revision in revised.items()
                if revision
            ],
        }
