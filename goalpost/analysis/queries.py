"""Analysis queries that run on a lake or a folder of Parquet exports (see ``sources.exports``)."""

from pyspark.sql import DataFrame, SparkSession

from goalpost.analysis import attainment, progress
from goalpost.operators.marts import target_vs_result
from goalpost.operators.rows import union_with_label
from goalpost.plans.from_exports import load_silver
from goalpost.plans.silver import register_views, with_counted_levels
from goalpost.sources.exports import Exports
from goalpost.sources.lake import Lake
from goalpost.vocabulary import (
    AREA_TARGET,
    ENTITY_TARGET,
    MUNICIPAL_SEGMENT,
    NATION,
    NATIONAL_TARGET,
    PUBLIC_SEGMENT,
)


def attainment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return dashboard totals of statuses, bands and attainment by nation, region and area."""
    return attainment.roll_up_attainment(_build_target_mart(spark, folder))


def participation_vs_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare mean rates and target attainment by the share of pupils tested."""
    return attainment.aggregate_attainment_by_participation(
        _build_target_mart(spark, folder)
    )


def priority_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten entities furthest below target per area and year, to prioritize support."""
    silver = load_silver(spark, folder)
    areas = Exports(spark, folder).areas()
    return attainment.rank_priority_entities(
        silver["entity_result"], silver["entity_target"], areas
    )


def national_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the national rate with its yearly target and count areas and entities on target."""
    return attainment.compute_national_progress(
        with_counted_levels(load_silver(spark, folder))
    )


def band_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count entity transitions between performance bands from one year to the next."""
    return attainment.count_transitions(_load_yearly_gaps(spark, folder))


def below_target_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find entities that missed their target in consecutive years."""
    return attainment.find_missed_target_streaks(_load_yearly_gaps(spark, folder))


def gap_ordered_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Export the full target comparison, globally sorted and numbered, and read it back."""
    worklist_table = Lake.scratch(spark).report("worklist")
    attainment.export_worklist(
        load_silver(spark, folder)["entity_integrated"], worklist_table
    )
    return worklist_table.read()


def sql_three_level_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Register silver as SQL views and compare each entity with its area and the nation."""
    register_views(load_silver(spark, folder), Exports(spark, folder).areas())
    return attainment.compare_three_levels(spark)


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's yearly municipal rates with the change from its previous rate."""
    return progress.compute_year_over_year(_load_yearly_rates(spark, folder))


def required_pace_to_2030(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the points per year each entity needs to hit its 2030 target with its past pace."""
    return progress.required_pace(
        _load_yearly_rates(spark, folder), load_silver(spark, folder)["entity_target"]
    )


def trend_projection_2030(spark: SparkSession, folder: str) -> DataFrame:
    """Extrapolate each entity's linear trend to 2030."""
    return progress.project_trends(_load_yearly_rates(spark, folder))


def target_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find entity, area and national targets that were revised in a later year."""
    silver = load_silver(spark, folder)
    levels = {
        "entity": (ENTITY_TARGET, MUNICIPAL_SEGMENT),
        "area": (AREA_TARGET, PUBLIC_SEGMENT),
        NATION: (NATIONAL_TARGET, PUBLIC_SEGMENT),
    }
    revisions = {
        level: progress.find_target_revisions(silver[spec.name], spec, segment)
        for level, (spec, segment) in levels.items()
    }
    return union_with_label("level", revisions)


def _load_yearly_rates(spark: SparkSession, folder: str) -> DataFrame:
    return progress.compute_yearly_rates(load_silver(spark, folder)["entity_result"])


def _load_yearly_gaps(spark: SparkSession, folder: str) -> DataFrame:
    silver = load_silver(spark, folder)
    return attainment.compute_yearly_gaps(
        silver["entity_result"], silver["entity_target"]
    )


def _build_target_mart(spark: SparkSession, folder: str) -> DataFrame:
    integrated_counts = with_counted_levels(load_silver(spark, folder))[
        "entity_integrated"
    ]
    return target_vs_result(
        integrated_counts, Exports(spark, folder).areas(), "_copies"
    )
