"""Reconcile pooled rates, target reference rates and published means with entity results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalpost.functions.numbers import sum_if
from goalpost.operators.joins import balanced_join, join_known_areas
from goalpost.operators.rows import complete_cases, filter_slice
from goalpost.quality.rate_pairs import count_pairs
from goalpost.vocabulary import (
    MUNICIPAL_SEGMENT,
    PUBLIC_SEGMENT,
    RATE_RANGE,
    SEGMENT_NAMES,
    STATE_SEGMENT,
)

# A pooled rate may fall this far outside its two component rates, since all three are rounded.
POOL_TOLERANCE = 0.01

# Early target tables round the result to one decimal, which alone can shift it by up to 0.05.
RATE_TOLERANCE = 0.06
CALIBRATION_TOLERANCES = (0.01, RATE_TOLERANCE, 1, 10)

_PAIR_KEY = ["entity_id", "year"]


def pivot_segments(result_df: DataFrame) -> DataFrame:
    """Pivot mean rates by segment per year and entity; ``coherent`` flags in-bounds pooled rates."""
    non_null_df = complete_cases(result_df, *_PAIR_KEY, "observed_rate")
    rates_df = non_null_df.groupBy("year", "entity_id").agg(
        *rates_by_segment("observed_rate")
    )
    return rates_df.withColumn("coherent", pooled_rate_in_bounds())


def rates_by_segment(rate_column: str) -> list[Column]:
    """Return one mean rate aggregate per segment, aliased as ``rate_<segment name>``."""
    return [
        F.expr(
            f"avg({rate_column}) FILTER (WHERE segment_code = {code}) AS rate_{name}"
        )
        for code, name in SEGMENT_NAMES.items()
    ]


def pooled_rate_in_bounds(tolerance: float = POOL_TOLERANCE) -> Column:
    """Test that the public rate is between the state and municipal rates; null if any is null."""
    components = ("rate_state", "rate_municipal")
    low = F.least(*components) - tolerance
    high = F.greatest(*components) + tolerance
    in_bounds = F.col("rate_public").between(low, high)
    return F.when(F.isnotnull(components[0]) & F.isnotnull(components[1]), in_bounds)


def pair_for_reconciliation(target_df: DataFrame, result_df: DataFrame) -> DataFrame:
    """Join each target row to every municipal result with the same year and entity."""
    segment = F.col("segment_code").alias("target_segment")
    reference_df = target_df.select("year", "entity_id", segment, "reference_rate")
    observed_df = filter_slice(result_df, segment_code=MUNICIPAL_SEGMENT).select(
        *_PAIR_KEY, "observed_rate"
    )
    return balanced_join(observed_df, reference_df, _PAIR_KEY).select(
        *reference_df.columns, "observed_rate"
    )


def find_rate_divergences(
    target_df: DataFrame, result_df: DataFrame, tolerance: float = RATE_TOLERANCE
) -> DataFrame:
    """Return pairs whose reference rate and municipal result differ by more than ``tolerance``."""
    pairs_df = pair_for_reconciliation(target_df, result_df)
    difference = F.col("reference_rate") - F.col("observed_rate")
    return pairs_df.withColumn("difference", difference).filter(
        F.abs("difference") > tolerance
    )


def count_municipal_pairs(
    target_df: DataFrame,
    result_df: DataFrame,
    tolerances: Sequence[float] = (RATE_TOLERANCE,),
) -> DataFrame:
    """Compute ``count_pairs`` metrics for the pairs ``pair_for_reconciliation`` would produce."""
    return count_pairs(
        target_df, filter_slice(result_df, segment_code=MUNICIPAL_SEGMENT), tolerances
    )


def calibrate_tolerance(target_df: DataFrame, result_df: DataFrame) -> DataFrame:
    """Count divergent pairs per year at each tolerance to separate rounding from real errors."""
    tolerance = F.col("tolerance")
    is_default_tolerance = tolerance == RATE_TOLERANCE
    divergent_counts = [
        sum_if(tolerance == threshold, F.col("beyond")).alias(
            f"over_{threshold}".replace(".", "_")
        )
        for threshold in CALIBRATION_TOLERANCES
    ]
    return (
        count_municipal_pairs(target_df, result_df, CALIBRATION_TOLERANCES)
        .groupBy("year")
        .agg(
            sum_if(is_default_tolerance, F.col("pairs")).alias("pairs"),
            sum_if(is_default_tolerance, F.col("pairs") - F.col("rated_pairs")).alias(
                "null_pairs"
            ),
            *divergent_counts,
            F.max("max_distance").alias("max_distance"),
            F.max(F.when(is_default_tolerance, F.col("max_tolerated"))).alias(
                "max_tolerated"
            ),
        )
    )


def infer_segment_mapping(target_df: DataFrame, result_df: DataFrame) -> DataFrame:
    """Infer the target-to-result segment mapping from how often their rates agree."""
    # Each window partition has only one row per result segment.
    segment_window = Window.partitionBy("target_segment")
    ranking_window = segment_window.orderBy(F.desc("agreeing"), "result_segment")
    return (
        count_pairs(target_df, result_df, [RATE_TOLERANCE], null_safe=False)
        .groupBy("target_segment", "result_segment")
        .agg(
            F.expr("sum(rated_pairs) AS pairs"),
            F.expr("sum(rated_pairs - beyond) AS agreeing"),
        )
        .filter("pairs > 0")
        .withColumn("agreement", F.col("agreeing") / F.col("pairs"))
        .withColumn("best_match", F.row_number().over(ranking_window) == 1)
    )


def crosscheck_published(
    result_df: DataFrame, area_result_df: DataFrame, areas_df: DataFrame
) -> DataFrame:
    """Check the published rate against the range of entity rates per year, area and segment.

    The published rate is a mean weighted by unknown pupil counts, so no tighter check is possible.
    """

    def filter_valid_rows(df: DataFrame) -> DataFrame:
        segments_df = filter_slice(
            df, segment_code=(STATE_SEGMENT, MUNICIPAL_SEGMENT, PUBLIC_SEGMENT)
        )
        return complete_cases(segments_df, "year").filter(
            F.col("observed_rate").between(*RATE_RANGE)
        )

    key = ["year", "area", "segment_code"]
    published_df = (
        complete_cases(filter_valid_rows(area_result_df), "area")
        .groupBy(*key)
        .agg(F.max("observed_rate").alias("published_rate"))
    )
    entity_stats_df = (
        join_known_areas(filter_valid_rows(result_df), areas_df)
        .groupBy(*key)
        .agg(
            F.count("*").alias("entity_rows"),
            F.avg("observed_rate").alias("entity_mean"),
            F.min("observed_rate").alias("entity_min"),
            F.max("observed_rate").alias("entity_max"),
        )
    )
    verdict = (
        F.when(F.isnull("published_rate"), "not_published")
        .when(F.col("entity_rows") == 0, "no_entities")
        .when(F.expr("published_rate BETWEEN entity_min AND entity_max"), "plausible")
        .otherwise("outside")
    )
    joined_df = published_df.join(entity_stats_df, key, "full").fillna(0, "entity_rows")
    return joined_df.withColumn("verdict", verdict)
