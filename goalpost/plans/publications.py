"""Audit published marts: stored row order and changes between two publications."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalpost.functions.scoring import BELOW, MET
from goalpost.operators.joins import balanced_join
from goalpost.sources.table import Table


def with_row_positions(mart: Table) -> DataFrame:
    """Read a year-partitioned mart, adding each row's ``file_name`` and ``row_no``.

    ``row_no`` is the row's position within its year when the files are read in name order. It is
    computed from the in-file row index and the preceding files' row counts, so no rows are sorted.
    """
    mart_df = mart.read().select("*", "_metadata.file_name", "_metadata.row_index")
    file_window = Window.partitionBy("year").orderBy("file_name")
    file_offsets_df = (
        mart_df.groupBy("year", "file_name")
        .count()
        .withColumn("start", F.sum("count").over(file_window) - F.col("count") + 1)
    )
    joined_df = balanced_join(
        mart_df, file_offsets_df.drop("count"), ["year", "file_name"]
    )
    return joined_df.withColumn("row_no", F.expr("start + row_index")).drop(
        "start", "row_index"
    )


def publication_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the (year, entity) groups that differ between two publications of the target mart.

    A group differs if any row, compared on all columns, occurs more often on one side. Each side is
    represented by its top-ranked row, and ``flipped`` marks a status change between met and below.
    Both steps are aggregations, so duplicates and hot keys are reduced before each shuffle.
    """
    tagged_dfs = [
        df.withColumn("_is_new", F.lit(is_new))
        for df, is_new in ((old_df, False), (new_df, True))
    ]
    comparison_df = (
        tagged_dfs[0]
        .unionByName(tagged_dfs[1])
        .groupBy(*old_df.columns)
        .agg(
            F.count_if(~F.col("_is_new")).alias("_old"),
            F.count_if("_is_new").alias("_new"),
        )
        .groupBy("year", "entity_id")
        .agg(
            F.bool_or(F.col("_old") != F.col("_new")).alias("differs"),
            *[F.sum(f"_{side}").alias(f"{side}_rows") for side in ("old", "new")],
            *[_best_row(F.col(f"_{side}") > 0).alias(side) for side in ("old", "new")],
        )
    )
    metric_exprs = [
        f"{side}.{column} AS {side}_{column.removeprefix('observed_')}"
        for column in ("observed_rate", "gap", "status")
        for side in ("old", "new")
    ]
    return comparison_df.filter("differs").selectExpr(
        "year",
        "entity_id",
        "IF(old_rows = 0, 'added', IF(new_rows = 0, 'removed', 'changed')) AS change",
        "old_rows",
        "new_rows",
        *metric_exprs,
        f"sort_array(array(old.status, new.status)) = array('{BELOW}', '{MET}') AS flipped",
    )


def _best_row(is_present: Column) -> Column:
    """Aggregate to the top row by descending gap, descending rate, then status, with nulls last."""
    sort_key = "gap IS NULL, -gap, observed_rate IS NULL, -observed_rate, status IS NULL, status"
    metrics = F.struct("observed_rate", "gap", "status")
    return F.min_by(metrics, F.when(is_present, F.expr(f"struct({sort_key})")))
