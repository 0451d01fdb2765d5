"""Data quality reports that run on a folder of Parquet exports (see ``sources.exports``)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from goalpost.operators.rows import union_with_label
from goalpost.operators.standardize import unmapped_codes
from goalpost.plans.from_exports import create_lake_with_silver, load_silver
from goalpost.plans.silver import with_counted_levels
from goalpost.quality import profiles, reconciliation, report, suite
from goalpost.quality.checks import Check
from goalpost.quality.offenders import find_violations
from goalpost.sources.exports import Exports
from goalpost.sources.lake import Lake
from goalpost.vocabulary import INTEGRATED_LEVELS, SILVER_TABLES, SOURCES, TARGET


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver tables, run the full suite and return one numbered row per check."""
    lake = create_lake_with_silver(spark, folder, *SILVER_TABLES)
    report.check_silver(lake, suite.default_suite())
    return lake.report(report.REPORT_TABLE).read()


def quality_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with the pass, warning and error counts and the quality gate's decision."""
    return report.quality_verdict(quality_report(spark, folder))


def quality_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the natural key is unique in each of the seven silver tables."""
    return _run_checks(spark, folder, suite.duplicate_checks())


def quality_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Check required columns for nulls and report the 2023 null rate for proficiency levels."""
    return _run_checks(spark, folder, suite.null_checks())


def quality_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check that entity ids and segment codes are valid and results have a matching target."""
    return _run_checks(spark, folder, suite.key_checks())


def quality_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Check area coverage and cross-table consistency."""
    return _run_checks(spark, folder, suite.consistency_checks())


def quality_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Check that rates, scores and the entity count are within valid ranges."""
    return _run_checks(spark, folder, suite.domain_checks())


def quality_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Check that target comparisons exist, are plausible and are calculated correctly."""
    return _run_checks(spark, folder, suite.invariant_checks())


def _run_checks(spark: SparkSession, folder: str, checks: Sequence[Check]) -> DataFrame:
    """Run the checks and return their outcomes. The full report is written to a logged path."""
    lake = Lake.scratch(spark)
    report_df = report.quality_report(
        with_counted_levels(load_silver(spark, folder)), checks
    )
    lake.store_report(report.REPORT_TABLE, report_df)
    return (
        lake.report(report.REPORT_TABLE)
        .read()
        .select("test", "severity", "passed", "observed")
    )


def quality_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the years and locations that fail the quality gate so they can be fixed upstream."""
    return find_violations(load_silver(spark, folder))


def coercion_loss_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the non-missing values that type coercion turns into null, per source column."""
    raw_dfs = Exports(spark, folder).raw_tables()
    profile_dfs = {
        name: profiles.profile_coercion_losses(raw_dfs[name]) for name in SOURCES
    }
    return union_with_label("table_name", profile_dfs)


def unmapped_segment_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's unmapped segment values with their row counts."""
    raw_dfs = Exports(spark, folder).raw_tables()
    return union_with_label(
        "table_name", {name: unmapped_codes(raw_dfs[name]) for name in SOURCES}
    )


def trajectory_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid target trajectories.

    These are empty, start late, have gaps, decrease, go out of range or end on the wrong value.
    """
    silver = load_silver(spark, folder)
    defect_dfs = {
        name: profiles.find_trajectory_defects(silver[name], spec)
        for name, spec in SOURCES.items()
        if spec.role == TARGET
    }
    return union_with_label("table_name", defect_dfs)


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find entities and areas that have a target but no result in some year, or vice versa."""
    silver = load_silver(spark, folder)
    gap_dfs = {
        level.name: profiles.find_coverage_gaps(
            silver[level.result.name], silver[level.target.name], level
        )
        for level in INTEGRATED_LEVELS.values()
    }
    return union_with_label("level", gap_dfs)


def segment_rate_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot entity rates by segment and flag whether the pooled rate is between its components."""
    return reconciliation.pivot_segments(load_silver(spark, folder)["entity_result"])


def reference_rate_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Find entities whose reference rate in the target table diverges from the municipal result."""
    silver = load_silver(spark, folder)
    return reconciliation.find_rate_divergences(
        silver["entity_target"], silver["entity_result"]
    )


def tolerance_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Count divergent target-result pairs per year at several tolerances."""
    silver = load_silver(spark, folder)
    return reconciliation.calibrate_tolerance(
        silver["entity_target"], silver["entity_result"]
    )


def segment_code_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the target-to-result segment mapping, since the sources have no data dictionary."""
    silver = load_silver(spark, folder)
    return reconciliation.infer_segment_mapping(
        silver["entity_target"], silver["entity_result"]
    )


def published_rate_crosscheck(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each area's published rate with the rates of its entities, per segment."""
    silver = load_silver(spark, folder)
    areas_df = Exports(spark, folder).areas()
    result_df = silver["entity_result"]
    published_df = silver["area_result"]
    return reconciliation.crosscheck_published(result_df, published_df, areas_df)
