"""Target attainment: dashboard totals, worklists, streaks and band transitions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goalpost.functions import scoring
from goalpost.functions.numbers import percentage, sum_if
from goalpost.operators.joins import join_known_areas
from goalpost.operators.ordering import number_rows
from goalpost.operators.rows import complete_cases, copies, filter_slice, union_all
from goalpost.sources.table import Table
from goalpost.vocabulary import (
    ALL,
    MUNICIPAL_SEGMENT,
    NATION,
    PUBLIC_SEGMENT,
    RATE_RANGE,
    TARGET_COLUMNS,
    UNKNOWN,
)

PRIORITIES_PER_AREA = 10

WORKLIST_SORT_COLUMNS = (
    "year",
    "gap",
    "entity_id",
    "observed_rate",
    "year_target",
    "status",
)

# Both lookups have at most one row per target year and known area, so they can be broadcast.
THREE_LEVEL_COMPARISON_SQL = f"""
WITH area_year AS (
    SELECT year, area, max(observed_rate) AS area_rate, max(gap) AS area_gap
    FROM area_integrated SEMI JOIN area_dim USING (area)
    WHERE year IN {tuple(TARGET_COLUMNS)}
    GROUP BY year, area
), nation_year AS (
    SELECT year, max(reference_rate) AS national_rate
    FROM national_target
    WHERE year IN {tuple(TARGET_COLUMNS)} AND segment_code = {PUBLIC_SEGMENT}
    GROUP BY year
)
SELECT /*+ BROADCAST(area_year, nation_year) */
       year, entity_id, area, observed_rate, gap, area_rate, area_gap, national_rate,
       observed_rate > area_rate AS above_area,
       observed_rate > national_rate AS above_nation
FROM entity_integrated
LEFT JOIN area_dim ON area_code = left(entity_id, 2)
LEFT JOIN area_year USING (year, area)
LEFT JOIN nation_year USING (year)
WHERE status IN ('{scoring.MET}', '{scoring.BELOW}')
"""


def compute_yearly_gaps(result: DataFrame, target: DataFrame) -> DataFrame:
    """Return the largest ``gap`` among the comparable rows of each entity and year.

    This is the gap between the highest rate and the lowest target, so it can be computed by
    aggregating the union of both tables, which avoids a join and its fan-out on duplicate keys.
    """
    key_columns = ["entity_id", "year"]
    rates = filter_slice(result, segment_code=MUNICIPAL_SEGMENT).select(
        *key_columns, "observed_rate"
    )
    return (
        union_all([rates, get_same_year_targets(target)])
        .transform(filter_slice, year=list(TARGET_COLUMNS))
        .groupBy(*key_columns)
        .agg(
            F.max("observed_rate").alias("observed_rate"),
            F.min("year_target").alias("year_target"),
        )
        .transform(complete_cases, "entity_id", "observed_rate", "year_target")
        .withColumn(
            "gap", scoring.gap_to_target(F.col("observed_rate"), F.col("year_target"))
        )
    )


def get_same_year_targets(target: DataFrame) -> DataFrame:
    """Return each municipal target row with the ``year_target`` for the row's own year."""
    municipal = filter_slice(target, segment_code=MUNICIPAL_SEGMENT)
    return municipal.select(
        "entity_id", "year", scoring.target_for_year().alias("year_target")
    )


def roll_up_attainment(mart: DataFrame) -> DataFrame:
    """Roll up the target mart's yearly statuses, bands and attainment to nation, region and area."""
    row_count = F.col("rows")
    territories = F.create_map(
        *(F.lit(NATION), F.lit(ALL)),
        *(F.lit("region"), F.coalesce("region", F.lit(UNKNOWN))),
        *(F.lit("area"), F.coalesce("area", F.lit(UNKNOWN))),
    )
    labels_by_column = {
        "status": scoring.INCOMPARABLE_STATUSES,
        "band": scoring.PERFORMANCE_BANDS,
    }
    counts = [
        sum_if(F.col(column) == label, row_count).alias(label)
        for column, labels in labels_by_column.items()
        for label in labels
    ]
    attainment = percentage(
        sum_if(scoring.is_target_met(), row_count),
        sum_if(scoring.is_comparable(), row_count),
    )
    # Pre-aggregate so that only the counts, not the raw rows, are exploded to the three levels.
    return (
        mart.groupBy("year", "region", "area", "status", "band")
        .agg(F.sum(copies(mart)).alias("rows"))
        .select("*", F.explode(territories).alias("level", "territory"))
        .groupBy("year", "level", "territory")
        .agg(
            F.sum(row_count).alias("row_count"),
            *counts,
            attainment.alias("attainment_pct"),
        )
    )


def rank_priority_entities(
    result: DataFrame,
    target: DataFrame,
    areas: DataFrame,
    top_n: int = PRIORITIES_PER_AREA,
) -> DataFrame:
    """Rank the ``top_n`` entities furthest below target in each area and year, worst first."""
    rank_window = Window.partitionBy("year", "area").orderBy("gap", "entity_id")
    # Spark applies this limit per task before the shuffle, so no task receives an entire area.
    top_entities = (
        join_known_areas(compute_yearly_gaps(result, target).filter("gap < 0"), areas)
        .withColumn("priority", F.row_number().over(rank_window))
        .filter(F.col("priority") <= top_n)
        .withColumn("priority", F.col("priority").cast("bigint"))
        .select("year", "area", "priority", "entity_id", "observed_rate", "gap")
    )
    # Duplicate target rows may round to the same gap; report the highest such target. The broadcast
    # is safe because ``top_entities`` has at most ``top_n`` rows per target year and known area.
    matches_gap = scoring.gap_to_target(
        F.col("observed_rate"), F.col("year_target")
    ) == F.col("gap")
    reported_target = F.max(F.when(matches_gap, F.col("year_target")))
    return (
        get_same_year_targets(target)
        .join(F.broadcast(top_entities), ["entity_id", "year"])
        .groupBy("year", "area", "priority", "entity_id", "observed_rate")
        .agg(reported_target.alias("year_target"), F.max("gap").alias("gap"))
        .withColumn("band", scoring.classify_gap(F.col("gap")))
    )


def compute_national_progress(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Compare the national rate with its yearly target and count areas and entities on target."""
    progress = (
        complete_cases(
            filter_slice(silver["national_target"], segment_code=PUBLIC_SEGMENT), "year"
        )
        .groupBy("year")
        .agg(
            F.max("reference_rate").alias("national_rate"),
            F.max(scoring.target_for_year()).alias("year_target"),
        )
        .withColumn(
            "gap", scoring.gap_to_target(F.col("national_rate"), F.col("year_target"))
        )
    )
    for level, table in (
        ("areas", "area_integrated"),
        ("entities", "entity_integrated"),
    ):
        compared_column = f"{level}_compared"
        met_column = f"{level}_met"
        counts = (
            silver[table]
            .groupBy("year")
            .agg(
                sum_if(scoring.is_comparable(), copies(silver[table])).alias(
                    compared_column
                ),
                sum_if(scoring.is_target_met(), copies(silver[table])).alias(
                    met_column
                ),
            )
        )
        progress = progress.join(counts, "year", "left").fillna(
            0, [compared_column, met_column]
        )
    return progress


def compute_band_transitions(gaps: DataFrame) -> DataFrame:
    """Return ``band``, the next calendar year's band and ``is_latest`` per entity and year."""
    year_window = Window.partitionBy("entity_id").orderBy("year")
    next_year = F.lead("year").over(year_window)
    return gaps.withColumn("band", scoring.classify_gap(F.col("gap"))).select(
        "entity_id",
        "year",
        "band",
        F.when(next_year == F.col("year") + 1, F.lead("band").over(year_window)).alias(
            "next_band"
        ),
        next_year.isNull().alias("is_latest"),
    )


def count_transitions(gaps: DataFrame) -> DataFrame:
    """Count entities per year-over-year band transition, with their share of the starting band."""
    # Each window partition has one row per destination band.
    from_band_total = F.sum("entities").over(
        Window.partitionBy("from_year", "from_band")
    )
    return (
        complete_cases(compute_band_transitions(gaps), "next_band")
        .selectExpr("year AS from_year", "band AS from_band", "next_band AS to_band")
        .groupBy("from_year", "from_band", "to_band")
        .agg(F.count("*").alias("entities"))
        .withColumn("share", F.col("entities") / from_band_total)
    )


def find_missed_target_streaks(gaps: DataFrame, min_years: int = 2) -> DataFrame:
    """Find streaks of consecutive calendar years in which an entity was below its target."""
    entity_window = Window.partitionBy("entity_id")
    # Gaps and islands: year minus row number is constant within a streak, so it serves as its id.
    streak_id = F.col("year") - F.row_number().over(entity_window.orderBy("year"))
    return (
        gaps.withColumn("is_latest", F.col("year") == F.max("year").over(entity_window))
        .filter("gap < 0")
        .withColumn("run", streak_id)
        .groupBy("entity_id", "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("streak_years"),
            F.min("gap").alias("worst_gap"),
            F.bool_or("is_latest").alias("ongoing"),
        )
        .filter(F.col("streak_years") >= min_years)
        .drop("run")
    )


def aggregate_attainment_by_participation(mart: DataFrame) -> DataFrame:
    """Compute mean rate and attainment by year, region and bucketed share of pupils tested."""
    participation = F.col("participation")
    weight = copies(mart)
    participation_class = (
        F.when(participation.isNull() | ~participation.between(*RATE_RANGE), UNKNOWN)
        .when(participation < 70, "under_70")
        .when(participation < 80, "70_to_80")
        .when(participation < 90, "80_to_90")
        .otherwise("90_to_100")
    )
    return (
        mart.filter(scoring.is_comparable())
        .fillna(UNKNOWN, "region")
        .groupBy("year", "region", participation_class.alias("participation_class"))
        .agg(
            F.sum(weight).alias("row_count"),
            (F.sum(F.col("observed_rate") * weight) / F.sum(weight)).alias("mean_rate"),
            percentage(sum_if(scoring.is_target_met(), weight), F.sum(weight)).alias(
                "attainment_pct"
            ),
        )
    )


def export_worklist(integrated: DataFrame, table: Table) -> None:
    """Write the worklist, worst shortfall first in each year, with files sorted by ``line_no``."""
    worklist = integrated.select(
        "year", "entity_id", "observed_rate", "year_target", "gap", "status"
    )
    table.overwrite(number_rows(worklist, WORKLIST_SORT_COLUMNS, "line_no"))


def compare_three_levels(spark: SparkSession) -> DataFrame:
    """Compare each scored entity with its area and the nation. Call ``register_views`` first."""
    return spark.sql(THREE_LEVEL_COMPARISON_SQL)
