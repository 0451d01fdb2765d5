"""Compute a robust rate per entity and year by iteratively removing outliers (sigma clipping).

Updates are pre-aggregated into counts per distinct rate, which keeps even the busiest entity
small. Each group's counts are collected into one row and screened there. Groups with too many
distinct rates stay distributed and are screened by one aggregation per pass, with the same result.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalpost.operators.joins import balanced_join, left_join_with_match_flag
from goalpost.operators.rows import complete_cases, filter_slice
from goalpost.session import register_module_by_value
from goalpost.sources.scratch import materialize
from goalpost.vocabulary import MUNICIPAL_SEGMENT

register_module_by_value(__name__)

MAX_DEVIATIONS = 3.5
MAX_RATES_PER_ROW = 20_000

# The tolerance keeps a rate exactly at the threshold regardless of floating-point rounding.
_DEVIATION_THRESHOLD = MAX_DEVIATIONS * (1 + 1e-12)

_KEY = ["entity_id", "year"]
_OUTCOME_SCHEMA = (
    "rounds bigint, kept bigint, robust_mean double, kept_min double, kept_max double"
)


def screen_outliers(
    updates: DataFrame, max_rates_per_row: int = MAX_RATES_PER_ROW
) -> DataFrame:
    """Return outlier counts and inlier rate statistics of municipal updates per entity and year."""
    rate_counts = materialize(
        complete_cases(filter_slice(updates, segment_code=MUNICIPAL_SEGMENT), "year")
        .groupBy(*_KEY, "rate")
        .agg(F.count("*").alias("copies"))
    )
    large_groups = materialize(
        rate_counts.groupBy(*_KEY)
        .agg(F.count("*").alias("rates"), *_initial_aggregates())
        .where(F.col("rates") > max_rates_per_row)
    )
    if large_groups.isEmpty():
        screened = _screen_within_rows(rate_counts)
    else:
        flagged = left_join_with_match_flag(
            rate_counts, large_groups.select(*_KEY), _KEY, "is_long"
        )
        screened = _screen_within_rows(flagged.where("NOT is_long")).unionByName(
            _screen_iteratively(materialize(flagged.where("is_long")), large_groups)
        )
    return screened.selectExpr(
        *_KEY,
        "updates",
        "rounds",
        "updates - kept AS removed",
        "robust_mean",
        "kept_min",
        "kept_max",
    )


def _screen_within_rows(rate_counts: DataFrame) -> DataFrame:
    histogram = F.sort_array(F.collect_list(F.struct("rate", "copies"))).alias("tally")
    screen_udf = F.pandas_udf(_screen_rate_counts, _OUTCOME_SCHEMA)
    return (
        rate_counts.groupBy(*_KEY)
        .agg(F.sum("copies").alias("updates"), histogram)
        .withColumn("outcome", screen_udf("tally.rate", "tally.copies"))
        .select(*_KEY, "updates", "outcome.*")
    )


def _screen_rate_counts(sorted_rates: pd.Series, copies: pd.Series) -> pd.DataFrame:
    """Screen a batch of groups, vectorized over flat arrays with one entry per group and rate."""
    group_ids = np.repeat(np.arange(len(sorted_rates)), sorted_rates.map(len))
    rates = np.concatenate(sorted_rates.to_numpy())
    weights = np.concatenate(copies.to_numpy())
    rounds = np.zeros(len(sorted_rates), dtype=np.int64)
    while True:
        kept_counts = np.bincount(group_ids, weights)
        means = np.bincount(group_ids, weights * rates) / kept_counts
        deviations = np.abs(rates - means[group_ids])
        thresholds = _DEVIATION_THRESHOLD * np.sqrt(
            np.bincount(group_ids, weights * deviations**2) / kept_counts
        )
        is_inlier = (deviations <= thresholds[group_ids]) | (thresholds[group_ids] == 0)
        if is_inlier.all():
            break
        rounds[np.unique(group_ids[~is_inlier])] += 1
        group_ids = group_ids[is_inlier]
        rates = rates[is_inlier]
        weights = weights[is_inlier]
    group_sizes = np.bincount(group_ids)
    end_offsets = np.cumsum(group_sizes)
    return pd.DataFrame(
        {
            "rounds": rounds,
            "kept": kept_counts.astype(np.int64),
            "robust_mean": means,
            "kept_min": rates[end_offsets - group_sizes],
            "kept_max": rates[end_offsets - 1],
        }
    )


def _initial_aggregates() -> list[Column]:
    """Return aggregates over the rate counts that give a group's state before outlier removal."""
    return [
        F.sum("copies").alias("updates"),
        F.lit(0).cast("bigint").alias("rounds"),
        F.avg("rate").alias("centre"),
        F.min("rate").alias("low"),
        F.max("rate").alias("high"),
    ]


def _screen_iteratively(rate_counts: DataFrame, group_state: DataFrame) -> DataFrame:
    """Screen with one aggregation per pass. Inliers form an interval, so its bounds suffice."""
    weight = F.col("copies")
    # Centre the moments on the previous mean to avoid catastrophic cancellation in the variance.
    deviation = F.col("rate") - F.col("centre")
    mean_shift = F.sum(weight * deviation) / F.sum(weight)
    variance = (
        F.sum(weight * deviation * deviation) / F.sum(weight) - mean_shift * mean_shift
    )
    has_outliers = F.expr("kept_min < kept_max AND (low > kept_min OR high < kept_max)")
    while True:
        inliers = balanced_join(rate_counts, group_state, _KEY).where(
            "rate BETWEEN low AND high"
        )
        group_stats = materialize(
            inliers.groupBy(*_KEY, "updates", "rounds")
            .agg(
                F.sum(weight).alias("kept"),
                (F.max("centre") + mean_shift).alias("robust_mean"),
                F.min("rate").alias("kept_min"),
                F.max("rate").alias("kept_max"),
                (F.sqrt(F.abs(variance)) * _DEVIATION_THRESHOLD).alias("reach"),
            )
            .withColumn(
                "low", F.greatest("kept_min", F.col("robust_mean") - F.col("reach"))
            )
            .withColumn(
                "high", F.least("kept_max", F.col("robust_mean") + F.col("reach"))
            )
            .withColumn("shrinks", has_outliers)
        )
        if group_stats.where("shrinks").isEmpty():
            return group_stats.drop("reach", "low", "high", "shrinks")
        group_state = group_stats.selectExpr(
            *_KEY,
            "updates",
            "rounds + bigint(shrinks) AS rounds",
            "robust_mean AS centre",
            "IF(shrinks, low, kept_min) AS low",
            "IF(shrinks, high, kept_max) AS high",
        )
