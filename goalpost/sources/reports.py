"""Helpers for building small report DataFrames from job metrics and logging them."""

import json
import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger("goalpost")


def create_report_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of metrics, filling missing columns with nulls.

    Unlike ``createDataFrame`` this starts no Python worker, and Spark knows the result is small.
    """
    records = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame; ``limit(0)`` lets the optimiser prune it from a union or join."""
    return spark.createDataFrame([], schema).limit(0)


def log_report(title: str, report_df: DataFrame, level: int = logging.INFO) -> None:
    """Collect and log a small, fixed-size summary; use ``Lake.store_report`` for findings."""
    rows = report_df.collect()
    lines = [
        ", ".join(f"{name}={value!r}" for name, value in row.asDict().items())
        for row in rows
    ]
    if lines:
        log.log(level, "%s:\n  %s", title, "\n  ".join(lines))
