"""Count target-result pairs by rate difference without a many-to-many join.

Each side is aggregated to one row per year, entity and segment. When both sides have a single
distinct rate, as they do in clean data, those aggregates are sufficient. The remaining groups are
sorted, and a running total gives the number of out-of-tolerance results for each target rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalpost.operators.joins import balanced_join
from goalpost.operators.rows import union_with_label, union_all
from goalpost.operators.series import (
    OrderedSeries,
    last_non_null_preceding,
    series_total,
    sum_preceding,
)
from goalpost.sources.scratch import materialize

_KEY = ["entity_id", "year"]
_SEGMENT_COLUMNS = ["target_segment", "result_segment"]


def count_pairs(
    target_df: DataFrame,
    result_df: DataFrame,
    tolerances: Sequence[float],
    null_safe: bool = True,
) -> DataFrame:
    """Compute pair metrics per year, target segment, result segment and ``tolerance``.

    Rows are paired on year and entity; with ``null_safe``, null keys also match. ``pairs`` counts
    all pairs, ``rated_pairs`` those with both rates, and ``beyond`` those whose absolute difference
    in double precision exceeds the tolerance. ``max_distance`` is the largest difference and
    ``max_tolerated`` is the largest within the tolerance.
    """
    side_dfs = {
        "target": target_df.selectExpr(*_KEY, "segment_code", "reference_rate AS rate"),
        "result": result_df.selectExpr(*_KEY, "segment_code", "observed_rate AS rate"),
    }
    rates_df = union_with_label("side", side_dfs)
    rates_df = rates_df if null_safe else rates_df.dropna(subset=_KEY)
    exploded_tolerances = F.explode(
        F.lit([float(tolerance) for tolerance in tolerances])
    )
    groups_df = _summarize_rates(rates_df)
    is_constant = ~F.col("varies")
    exceeds_tolerance = F.col("max_distance") > F.col("tolerance")
    metrics_df = (
        groups_df.withColumn("tolerance", exploded_tolerances)
        .withColumn(
            "beyond",
            F.when(is_constant & exceeds_tolerance, F.col("rated_pairs")).otherwise(0),
        )
        .withColumn(
            "max_tolerated",
            F.when(is_constant & ~exceeds_tolerance, F.col("max_distance")),
        )
    )
    totals_df = materialize(_aggregate_pair_metrics(metrics_df))
    if not totals_df.filter("varies").isEmpty():
        multi_rate_df = materialize(
            groups_df.filter("varies").select(*_KEY, *_SEGMENT_COLUMNS)
        )
        totals_df = _aggregate_pair_metrics(
            union_all(
                [
                    totals_df,
                    _count_pairs_by_sorting(
                        rates_df, multi_rate_df, exploded_tolerances
                    ),
                ]
            )
        )
    return totals_df.drop("varies")


def _aggregate_pair_metrics(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy("year", *_SEGMENT_COLUMNS, "tolerance").agg(
        *[F.sum(name).alias(name) for name in ("pairs", "rated_pairs", "beyond")],
        *[
            F.max(name).alias(name)
            for name in ("max_distance", "max_tolerated", "varies")
        ],
    )


def _summarize_rates(rates_df: DataFrame) -> DataFrame:
    """Return one row per key and segment pair. Collected lists hold one entry per segment code."""
    agg_exprs = [
        "count(*) AS rows",
        "count(rate) AS rated",
        "min(rate) AS low",
        "max(rate) AS high",
    ]
    summary = F.struct("segment_code", "rows", "rated", "low", "high")
    side_summaries = [
        F.collect_list(F.when(F.col("side") == s, summary))
        for s in ("target", "result")
    ]
    return (
        rates_df.groupBy(*_KEY, "side", "segment_code")
        .agg(*map(F.expr, agg_exprs))
        .groupBy(*_KEY)
        .agg(side_summaries[0].alias("targets"), side_summaries[1].alias("results"))
        .select(*_KEY, "results", F.explode("targets").alias("t"))
        .select(*_KEY, "t", F.explode("results").alias("r"))
        .selectExpr(
            *_KEY,
            "t.segment_code AS target_segment",
            "r.segment_code AS result_segment",
            "t.rows * r.rows AS pairs",
            "t.rated * r.rated AS rated_pairs",
            "greatest(abs(t.high - r.low), abs(t.low - r.high)) AS max_distance",
            "t.rated * r.rated > 0 AND (t.low < t.high OR r.low < r.high) AS varies",
        )
    )


def _count_pairs_by_sorting(
    rates_df: DataFrame, groups_df: DataFrame, exploded_tolerances: Column
) -> DataFrame:
    """Compute ``beyond`` and ``max_tolerated`` per group, distinct target rate and tolerance.

    Each target rate sorts just after the highest result within its upper bound, so the remaining
    results are above tolerance. A negated copy of each group counts those below the lower bound.
    """
    segment_filter = (
        "segment_code = IF(side = 'target', target_segment, result_segment)"
    )
    series_key = [*_KEY, *_SEGMENT_COLUMNS, "sign"]
    rate_counts_df = (
        balanced_join(rates_df.filter("rate IS NOT NULL"), groups_df, _KEY)
        .filter(segment_filter)
        .groupBy(*_KEY, *_SEGMENT_COLUMNS, "side", "rate")
        .agg(F.count("*").alias("rows"))
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .withColumn("rate", F.col("rate") * F.col("sign"))
    )
    result_df = rate_counts_df.filter("side = 'result'").selectExpr(
        "*", "rate AS place", "rows AS results"
    )
    target_df = rate_counts_df.filter("side = 'target'").withColumn(
        "tolerance", exploded_tolerances
    )
    upper_bound = _highest_tolerated(F.col("rate"), F.col("tolerance"))
    combined_df = materialize(
        union_all([result_df, target_df.withColumn("place", upper_bound)])
    )
    cumulative_df = OrderedSeries(
        combined_df, series_key, ["place", "side", "tolerance", "rate"]
    ).scan(
        combined_df,
        passed=sum_preceding(F.col("results")),
        total=series_total(F.col("results")),
        nearest=last_non_null_preceding(F.when(F.isnotnull("results"), F.col("rate"))),
    )
    return cumulative_df.filter("side = 'target'").selectExpr(
        "year",
        *_SEGMENT_COLUMNS,
        "tolerance",
        "rows * (total - passed) AS beyond",
        "IF(nearest >= rate, abs(nearest - rate), NULL) AS max_tolerated",
    )


def _highest_tolerated(rate: Column, tolerance: Column) -> Column:
    """Return the largest double x such that ``x - rate <= tolerance`` in double precision.

    Rounding puts x a few ULPs from ``rate + tolerance``, or half a ULP of the tolerance above it
    when the terms cancel, so the predicate is evaluated on every double near that estimate.
    """
    half_ulp = F.pow(2.0, F.floor(F.log2(tolerance) + 1e-12) - 53)
    estimate = rate + tolerance + F.coalesce(half_ulp, F.lit(0.0))
    steps = F.sequence(F.lit(-12), F.lit(12))
    candidates = F.transform(
        steps, lambda step: estimate + step * 2.0**-54 * F.abs(estimate)
    )
    return F.array_max(
        F.filter(candidates, lambda candidate: candidate - rate <= tolerance)
    )
