"""Append-only tables written by a stream, with one directory per micro-batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from goalpost.sources import files
from goalpost.sources.reports import create_empty_df
from goalpost.sources.table import Table

MONTH_COLUMN = "_month"

_FORMAT_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
}


@dataclass(frozen=True)
class BatchLog:
    """An append-only table stored under ``<path>/batch=<label>``, with labels in batch order.

    Writes are idempotent: a retried batch overwrites its own directory and adds no duplicates.
    Batches compacted by ``streaming.compaction`` are read from monthly partitions instead.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    file_format: str = "parquet"

    def append(self, df: DataFrame, *numbers: int, rows_per_file: int = 0) -> None:
        """Write the batch labelled by ``numbers``; ``rows_per_file=0`` means no limit."""
        label = "-".join(f"{number:010d}" for number in numbers)
        writer = df.write.options(**_FORMAT_OPTIONS[self.file_format])
        writer.option("maxRecordsPerFile", rows_per_file).save(
            f"{self.path}/batch={label}", self.file_format, mode="overwrite"
        )

    def read(self) -> DataFrame:
        """Read all rows, both compacted and uncompacted."""
        recent_df = self.scan(self.uncompacted())
        compacted = self.compacted()
        return (
            compacted.read().drop(MONTH_COLUMN).unionByName(recent_df)
            if compacted.exists()
            else recent_df
        )

    def compacted(self) -> Table:
        """Return the month-partitioned table, whose position is its last batch directory."""
        return Table(self.spark, self.path, partition_by=MONTH_COLUMN)

    def uncompacted(self) -> list[str]:
        """List the batch directories that have not been compacted yet, oldest first."""
        last_compacted = self.compacted().position() or ""
        batch_dirs = files.list_matching(self.spark, f"{self.path}/batch=*")
        return [batch_dir for batch_dir in batch_dirs if batch_dir > last_compacted]

    def scan(self, batch_dirs: Sequence[str]) -> DataFrame:
        """Read the given batch directories."""
        if not batch_dirs:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.options(**_FORMAT_OPTIONS[self.file_format])
        paths = [f"{self.path}/{batch_dir}" for batch_dir in batch_dirs]
        return reader.load(paths, self.file_format, self.schema)
