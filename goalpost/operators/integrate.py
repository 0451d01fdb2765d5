"""Joins and comparisons between results and the targets for the same year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalpost.functions import scoring
from goalpost.operators.joins import left_join_with_match_flag
from goalpost.operators.rows import filter_slice
from goalpost.vocabulary import TARGET_COLUMNS, Level

_PASSTHROUGH_COLUMNS = (
    "reference_rate",
    *TARGET_COLUMNS.values(),
    "participation",
    "attainment_level",
)


def integrate(
    result: DataFrame,
    target: DataFrame,
    level: Level,
    passthrough_columns: Sequence[str] = _PASSTHROUGH_COLUMNS,
) -> DataFrame:
    """Join a level's results to their targets and add the year's target, gap and status.

    Target trajectories get revised, so each result is compared with the target row of the same
    year. Unmatched results are kept and flagged. The join is null-safe and duplicate keys fan out:
    null and duplicate keys are defects for the quality checks to report, not for the join to hide.
    """
    # Both sides are filtered to one segment. Place goes first: sorts compare the first key fastest.
    join_keys = [level.place, "year"]
    target_columns = [name for name in passthrough_columns if name in target.columns]
    joined = left_join_with_match_flag(
        filter_slice(result, segment_code=level.segment),
        filter_slice(target, segment_code=level.segment).select(
            *join_keys, *target_columns
        ),
        join_keys,
        flag="has_target",
        salt_by=("observed_rate", target_columns[0] if target_columns else "*"),
    )
    with_target = joined.withColumn(
        "year_target", scoring.target_for_year(target_columns)
    )
    return judge(with_target, "observed_rate")


def integrate_with_counts(
    result: DataFrame, target: DataFrame, level: Level
) -> DataFrame:
    """Run ``integrate`` for count-only jobs, collapsing duplicates into a ``_copies`` count.

    Both sides are pre-aggregated, so identical rows do not fan out in the join.
    """
    key_columns, target_columns = [*level.target.key], [
        *TARGET_COLUMNS.values(),
        "participation",
    ]
    target_columns = [name for name in target_columns if name in target.columns]
    result_counts = result.groupBy(*key_columns, "observed_rate").agg(
        F.count("*").alias("_results")
    )
    target_counts = target.groupBy(*key_columns, *target_columns).agg(
        F.count("*").alias("_targets")
    )
    integrated = integrate(
        result_counts, target_counts, level, [*target_columns, "_targets"]
    )
    row_count = F.expr("_results * coalesce(_targets, 1)")
    return integrated.withColumn("_copies", row_count).drop("_results", "_targets")


def judge(df: DataFrame, rate: str) -> DataFrame:
    """Add ``gap`` and ``status`` to rows with a ``year``, ``has_target`` and ``year_target``."""
    gap = scoring.gap_to_target(F.col(rate), F.col("year_target"))
    return df.withColumn("gap", gap).withColumn("status", scoring.classify_status())


def summarize_integration(integrated: DataFrame) -> DataFrame:
    """Return one row with total, unmatched and comparable row counts and the attainment rate."""
    has_year_target = scoring.is_comparable() | (
        F.col("status") == scoring.UNCLASSIFIED
    )
    return integrated.agg(
        F.count("*").alias("row_count"),
        F.count_if(~F.col("has_target")).alias("no_target_rows"),
        F.count_if(has_year_target).alias("comparable_rows"),
        scoring.attainment_rate().alias("attainment_pct"),
    )
