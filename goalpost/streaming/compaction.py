"""Compact the small files written by streaming micro-batches into monthly partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalpost.functions.clock import utc_month
from goalpost.operators.rows import is_one_of
from goalpost.sources import files
from goalpost.sources.batch_log import MONTH_COLUMN, BatchLog
from goalpost.sources.table import get_partition_values


def compact(batch_log: BatchLog, time_column: str) -> list[str]:
    """Merge the batches written since the last compaction into their monthly partitions.

    The new files are committed atomically after a row count check, so an interrupted run neither
    loses nor duplicates rows. Other months are not rewritten. Nothing is deleted: the returned
    batch directories are superseded and eligible for retention cleanup once in-flight reads finish.
    """
    batch_dirs = batch_log.uncompacted()
    if batch_dirs and files.exists(
        batch_log.spark, f"{batch_log.path}/{batch_dirs[-1]}/_temporary"
    ):
        batch_dirs.pop()
    if not batch_dirs:
        return []
    table = batch_log.compacted()
    df = batch_log.scan(batch_dirs).withColumn(MONTH_COLUMN, utc_month(time_column))
    if table.exists():
        df = df.unionByName(
            table.read().filter(
                is_one_of(MONTH_COLUMN, get_partition_values(df, MONTH_COLUMN))
            )
        )
    table.revise(
        df.hint("rebalance", MONTH_COLUMN),
        position=batch_dirs[-1],
        expected_rows=df.count(),
    )
    return [f"{batch_log.path}/{batch_dir}" for batch_dir in batch_dirs]


def compact_updates(batch_log: BatchLog) -> DataFrame:
    """Compact an update log and return monthly row statistics and before/after file counts."""

    def read_with_month() -> DataFrame:
        return batch_log.read().withColumn("month_start", utc_month("arrived_at"))

    def count_files_by_month(output_col: str) -> DataFrame:
        files_df = read_with_month().select(
            "month_start", F.input_file_name().alias("file")
        )
        return files_df.groupBy("month_start").agg(
            F.count_distinct("file").alias(output_col)
        )

    files_before_df = count_files_by_month("files_before")
    compact(batch_log, "arrived_at")
    stats_df = (
        read_with_month()
        .groupBy("month_start")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("event_id").alias("distinct_events"),
            F.min("arrival_no").alias("first_arrival"),
            F.max("arrival_no").alias("last_arrival"),
        )
    )
    files_after_df = count_files_by_month("files_after")
    return stats_df.join(files_before_df, "month_start").join(
        files_after_df, "month_start"
    )
