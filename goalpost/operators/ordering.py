"""Global sorting and row numbering for tables too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalpost.operators.rows import row_salt
from goalpost.sources.scratch import checkpoint_reliably


def sort_by_key(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Sort a DataFrame globally; columns given by name sort ascending with nulls last.

    Ties are broken by a salt, so a skewed sort key, even one holding a third of all rows, is
    still distributed across many tasks.
    """
    sort_keys = [
        F.asc_nulls_last(key) if isinstance(key, str) else key for key in order
    ]
    return df.withColumn("_tie", row_salt()).orderBy(*sort_keys, "_tie").drop("_tie")


def number_rows(
    df: DataFrame, order: Sequence[str | Column], output_column: str
) -> DataFrame:
    """Sort a DataFrame and prepend a 1-based row number column; partitions stay in sort order.

    The sorted data is checkpointed first, because range partition boundaries are sampled and may
    change on recomputation.
    """
    position_columns = {
        "_block": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint_reliably(
        sort_by_key(df, order).withColumns(position_columns)
    )
    return number_rows_by_block(sorted_df, output_column).select(
        output_column, *df.columns
    )


def number_rows_by_block(
    df: DataFrame, output_column: str, first: int = 1
) -> DataFrame:
    """Assign global row numbers from a sortable ``_block`` and a consecutive ``_row`` within it.

    Each block is offset by the row count of the preceding blocks, so the rows are not shuffled.
    A block is a partition or a file split, which bounds the size of the window and the broadcast.
    """
    block_stats = df.groupBy("_block").agg(
        F.count("*").alias("size"), F.min("_row").alias("start")
    )
    rows_before = F.sum("size").over(Window.orderBy("_block")) - F.col("size")
    offsets = block_stats.select(
        "_block", (first + rows_before - F.col("start")).alias("_shift")
    )
    with_offsets = df.join(F.broadcast(offsets), "_block")
    return with_offsets.withColumn(output_column, F.expr("_row + _shift")).drop(
        "_block", "_row", "_shift"
    )
