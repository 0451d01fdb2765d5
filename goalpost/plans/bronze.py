"""Ingest CSV sources into bronze as raw strings, with source file lineage."""

import logging
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalpost.functions.cells import sql_name
from goalpost.operators.rows import row_salt
from goalpost.session import map_concurrently
from goalpost.sources import files
from goalpost.sources.csv_files import (
    read_csv_as_strings,
    file_name,
    null_missing_cells,
)
from goalpost.sources.lake import Lake
from goalpost.sources.table import Table
from goalpost.vocabulary import SOURCE_YEAR, SOURCES

log = logging.getLogger(__name__)

# Below this row count, the footer overhead of one file per year exceeds the size of the data.
PARTITION_THRESHOLD = 1000

INGESTION_SCHEMA = """
    source string, state string, row_count bigint, column_count bigint, null_cells bigint,
    partitioned boolean
"""

# Only four-digit years get their own partition. Other values are rare, unbounded in cardinality and
# not always valid in a path, so they share an overflow partition, with the raw value in a column.
_PARTITION_VALUE_PATTERN = r"\A[0-9]{4}\z"
_OVERFLOW_PARTITION = "other"
_OVERFLOW_COLUMN = "_partition_text"

_MIN_WRITERS_PER_PARTITION = 4
_SOURCE_FILE = "_source_file"


def find_sources(
    spark: SparkSession, folder: str, names: Iterable[str] = SOURCES
) -> dict:
    """Map each source to its path: the file ``<name>.csv`` if it exists, else the folder ``<name>``."""
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in names}
    return {
        name: f"{path}.csv" if files.exists(spark, f"{path}.csv") else path
        for name, path in paths.items()
    }


def ingest_sources(
    lake: Lake,
    sources: Mapping[str, str],
    multiline: bool = True,
    require_all: bool = False,
) -> list[dict]:
    """Ingest each CSV source, fully overwriting the bronze table of the same name.

    A missing source is reported and skipped, and its existing table is kept. This raises only with
    ``require_all``, or if all are missing. Returns one ``INGESTION_SCHEMA`` row per source.
    """
    missing = {
        name: path
        for name, path in sources.items()
        if not files.exists(lake.spark, path)
    }
    if missing and (require_all or len(missing) == len(sources)):
        raise FileNotFoundError(
            f"nothing was delivered at {', '.join(missing.values())}"
        )

    def ingest(name: str) -> dict:
        if name in missing:
            log.warning("source %s is missing at %s; skipped", name, sources[name])
            return {"source": name, "state": "missing"}
        raw_df = read_csv_as_strings(lake.spark, sources[name], multiline, _SOURCE_FILE)
        return {
            "source": name,
            "state": "landed",
            **write_bronze(raw_df, lake.bronze(name)),
        }

    return list(map_concurrently(lake.spark, ingest, sources).values())


def write_bronze(raw_df: DataFrame, table: Table) -> dict:
    """Write an all-string file scan to a bronze table and return the write metrics."""
    data_columns = raw_df.drop(_SOURCE_FILE).columns
    bronze_df = null_missing_cells(with_audit_columns(raw_df), data_columns)
    null_count_sql = " + ".join(
        f"count_if({sql_name(name)} IS NULL)" for name in data_columns
    )
    write_metrics = adaptive_partition_write(
        bronze_df, table, null_cells=F.expr(null_count_sql)
    )
    log.info("%s: %d rows", table.path, write_metrics["row_count"])
    return {**write_metrics, "column_count": len(bronze_df.columns)}


def with_audit_columns(df: DataFrame) -> DataFrame:
    """Add the source file's base name and a single per-load ingestion timestamp to a file scan."""
    lineage_columns = {} if _SOURCE_FILE in df.columns else {_SOURCE_FILE: file_name()}
    return df.withColumns({**lineage_columns, "_ingested_at": F.lit(datetime.now(UTC))})


def adaptive_partition_write(
    df: DataFrame,
    table: Table,
    partition_column: str = SOURCE_YEAR,
    min_rows: int = PARTITION_THRESHOLD,
    **metrics: Column,
) -> dict:
    """Overwrite a table: as one file below ``min_rows`` rows, else partitioned by a string column.

    Read it back with ``read_bronze``. Returns the ``Table.overwrite`` metrics plus ``partitioned``.
    """
    below_threshold = len(df.select().take(min_rows)) < min_rows
    if below_threshold or partition_column not in df.columns:
        write_metrics = table.overwrite(
            df.coalesce(1) if below_threshold else df, **metrics
        )
        return {**write_metrics, "partitioned": False}
    is_overflow = ~F.col(partition_column).rlike(_PARTITION_VALUE_PATTERN)
    with_partition = df.withColumns(
        {
            partition_column: F.when(is_overflow, _OVERFLOW_PARTITION).otherwise(
                F.col(partition_column)
            ),
            _OVERFLOW_COLUMN: F.when(is_overflow, F.col(partition_column)),
        }
    )
    # Rebalance to even out file sizes: partitions of small years are coalesced, large ones are split.
    salted = with_partition.withColumn(
        "_writer", F.pmod(row_salt(), F.lit(_MIN_WRITERS_PER_PARTITION))
    )
    rebalanced = salted.hint("rebalance", partition_column, "_writer").drop("_writer")
    write_metrics = table.partitioned(partition_column).overwrite(rebalanced, **metrics)
    return {**write_metrics, "partitioned": True}


def read_bronze(table: Table, partition_column: str = SOURCE_YEAR) -> DataFrame:
    """Read a bronze table, restoring the raw values of the partition column."""
    df = table.read()
    if _OVERFLOW_COLUMN not in df.columns:
        return df
    return df.withColumn(
        partition_column, F.coalesce(_OVERFLOW_COLUMN, partition_column)
    ).drop(_OVERFLOW_COLUMN)
