"""The four analysis marts: denormalized tables that can be queried without further joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalpost.functions import scoring
from goalpost.functions.numbers import exact_mean, exact_sums
from goalpost.operators.joins import enrich_by_prefix, join_known_areas
from goalpost.operators.rows import filter_slice
from goalpost.vocabulary import (
    HORIZON_YEAR,
    LEVEL_COLUMNS,
    MUNICIPAL_SEGMENT,
    PUBLIC_SEGMENT,
    TARGET_COLUMNS,
)

COMPARED_YEARS = (2023, 2024)

_TERRITORY_COLUMNS = ("area", "area_name", "region")


def entity_indicator(result: DataFrame, areas: DataFrame) -> DataFrame:
    """Return entity results for all segments, with territory columns and the literacy cutoff flag."""
    return enrich_by_prefix(result, areas).select(
        "year",
        "entity_id",
        *_TERRITORY_COLUMNS,
        "segment_code",
        "segment_name",
        F.col("observed_rate").alias("rate"),
        "mean_score",
        scoring.cutoff_flag(F.col("mean_score")).alias("above_cutoff"),
        *LEVEL_COLUMNS,
    )


def area_indicator(
    result: DataFrame, area_result: DataFrame, areas: DataFrame, **counts: Column
) -> DataFrame:
    """Rank areas per year, with their published results alongside their entity averages.

    ``counts`` are extra count aggregates over an area's entity rows, appended as the last columns.
    """
    return join_published_results(
        compute_area_averages(result, areas, **counts), area_result
    ).select(
        *_TERRITORY_COLUMNS,
        "year",
        "published_rate",
        "published_score",
        "entity_count",
        "avg_rate",
        "avg_score",
        rank_within_year("avg_rate").alias("national_rank"),
        *counts,
    )


def compute_area_averages(
    result: DataFrame,
    areas: DataFrame,
    segment: int = MUNICIPAL_SEGMENT,
    **counts: Column,
) -> DataFrame:
    """Compute the entity row count and unweighted means for each known area and year."""
    group_keys, counts = ["year", *_TERRITORY_COLUMNS], {
        "entity_count": F.count("*"),
        **counts,
    }
    enriched = join_known_areas(filter_slice(result, segment_code=segment), areas)
    sums = exact_sums(enriched, group_keys, "observed_rate", "mean_score", **counts)
    return sums.groupBy(*group_keys).agg(
        *[F.sum(name).alias(name) for name in counts],
        exact_mean("observed_rate").alias("avg_rate"),
        exact_mean("mean_score").alias("avg_score"),
    )


def join_published_results(
    df: DataFrame, area_result: DataFrame, segment: int = PUBLIC_SEGMENT
) -> DataFrame:
    """Add the published rate and score for each row's area and year; null if there is no match."""
    published = filter_slice(area_result, segment_code=segment).selectExpr(
        "area",
        "year",
        "observed_rate AS published_rate",
        "mean_score AS published_score",
    )
    return df.join(published, ["area", "year"], "left")


def rank_within_year(measure: str) -> Column:
    """Rank area-level rows within a year, descending with nulls last; ties leave gaps.

    Each year is sorted in one task, so use this only for areas. ``analysis.standings`` ranks entities.
    """
    year_window = Window.partitionBy("year").orderBy(F.desc_nulls_last(measure))
    return F.rank().over(year_window).cast("bigint")


def target_vs_result(
    integrated: DataFrame, areas: DataFrame, *carried: str
) -> DataFrame:
    """Compare each entity's result with the year's target and with the final target."""
    return enrich_by_prefix(integrated, areas).select(
        "year",
        "entity_id",
        *_TERRITORY_COLUMNS,
        "observed_rate",
        "year_target",
        "gap",
        "status",
        "has_target",
        TARGET_COLUMNS[HORIZON_YEAR],
        scoring.distance_to_final_target(F.col("observed_rate")).alias(
            f"distance_to_{HORIZON_YEAR}"
        ),
        scoring.performance_band().alias("band"),
        "participation",
        *carried,
    )


def period_evolution(
    result: DataFrame, areas: DataFrame, years: tuple[int, int] = COMPARED_YEARS
) -> DataFrame:
    """Compare each entity's results across two years, with rate change, score change and trend."""
    rates = [F.col(f"rate_{year}") for year in years]
    scores = [F.col(f"score_{year}") for year in years]
    return enrich_by_prefix(pivot_years(result, years), areas).select(
        "entity_id",
        *_TERRITORY_COLUMNS,
        *rates,
        scoring.period_change(*rates).alias("rate_change"),
        scoring.period_change(*scores).alias("score_change"),
        scoring.classify_trend(*rates).alias("trend"),
    )


def pivot_years(
    result: DataFrame,
    years: tuple[int, ...] = COMPARED_YEARS,
    segment: int = MUNICIPAL_SEGMENT,
) -> DataFrame:
    """Pivot to one row per entity with its maximum rate and score for each of ``years``.

    Entities that only have results in other years are kept, with null values.
    """
    measures = {"rate": "observed_rate", "score": "mean_score"}
    aggregations = [
        F.expr(f"max({measure}) FILTER (WHERE year = {year}) AS {label}_{year}")
        for label, measure in measures.items()
        for year in years
    ]
    return (
        filter_slice(result, segment_code=segment)
        .groupBy("entity_id")
        .agg(*aggregations)
    )


def trend_distribution(evolution: DataFrame) -> DataFrame:
    """Count entities per trend, rank trends by descending count and add the overall mean change."""
    sums = exact_sums(evolution, ["trend"], "rate_change", entities=F.count("*"))
    with_total = sums.rollup("trend").agg(
        F.sum("entities").alias("entities"),
        exact_mean("rate_change").alias("mean_change"),
    )
    # These unpartitioned windows cover only the four trends and the rollup total (null trend).
    overall_mean = F.max(F.when(F.isnull("trend"), F.col("mean_change"))).over(
        Window.partitionBy()
    )
    rank_window = Window.orderBy(F.desc("entities"), "trend")
    return (
        with_total.withColumn("overall_mean_change", overall_mean)
        .filter(F.isnotnull("trend"))
        .withColumn("size_rank", F.row_number().over(rank_window).cast("bigint"))
        .select("trend", "entities", "size_rank", "overall_mean_change")
    )
