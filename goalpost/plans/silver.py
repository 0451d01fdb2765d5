"""Build the silver layer: five standardised tables and two that join results to targets."""

import logging
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalpost.operators.integrate import (
    integrate,
    integrate_with_counts,
    summarize_integration,
)
from goalpost.operators.joins import broadcast_if_small
from goalpost.operators.ordering import sort_by_key
from goalpost.operators.rows import (
    complete_cases,
    filter_slice,
    missing_keys,
    key_presence_flags,
    union_with_label,
    surplus_rows,
)
from goalpost.operators.standardize import standardize_table, unmapped_codes
from goalpost.plans.bronze import read_bronze
from goalpost.session import map_concurrently, run_concurrently
from goalpost.sources.lake import Lake, Tables
from goalpost.sources.table import with_year_partition
from goalpost.vocabulary import (
    AREA_LEVEL,
    ENTITY_RESULT,
    INTEGRATED_LEVELS,
    SILVER_TABLES,
    SOURCES,
    UNKNOWN_SEGMENT,
    Level,
    TableSpec,
)

log = logging.getLogger(__name__)


def derive_silver(raw_tables: Mapping[str, DataFrame]) -> Tables:
    """Lazily derive the seven silver tables from string-typed sources without writing them."""

    def derive_table(name: str) -> DataFrame:
        if name in INTEGRATED_LEVELS:
            return integrate_level(silver, INTEGRATED_LEVELS[name])
        return standardize_table(raw_tables[name], SOURCES[name])

    silver = Tables(derive_table)
    return silver


def with_counted_levels(silver: Mapping[str, DataFrame]) -> Tables:
    """Return the silver tables, building both integrated ones with ``integrate_with_counts``."""

    def load_table(name: str) -> DataFrame:
        if level := INTEGRATED_LEVELS.get(name):
            return integrate_with_counts(
                silver[level.result.name], silver[level.target.name], level
            )
        return silver[name]

    return Tables(load_table)


def integrate_level(silver: Mapping[str, DataFrame], level: Level) -> DataFrame:
    """Build a level's integrated table from its standardised results and targets."""
    return integrate(silver[level.result.name], silver[level.target.name], level)


def standardize_sources(lake: Lake) -> dict[str, int]:
    """Rebuild each standardised table from bronze and return the row count per table.

    Missing bronze tables are logged and skipped. Unmapped segment values are written to a report.
    """
    available_sources = [name for name in SOURCES if lake.bronze(name).exists()]
    for name in SOURCES.keys() - available_sources:
        log.warning("bronze table %s is missing; skipped", name)
    return write_standardized_tables(
        lake, Tables(lambda name: read_bronze(lake.bronze(name))), available_sources
    )


def write_standardized_tables(
    lake: Lake, raw_tables: Mapping[str, DataFrame], names: Iterable[str] = SOURCES
) -> dict[str, int]:
    """Standardise the named string-typed tables into silver and return the row count per table."""
    return map_concurrently(
        lake.spark,
        lambda name: _write_standardized_table(lake, raw_tables[name], SOURCES[name]),
        names,
    )


def _write_standardized_table(lake: Lake, raw_df: DataFrame, spec: TableSpec) -> int:
    standardized_df = standardize_table(raw_df, spec)
    sort_columns = _key_columns(standardized_df, spec)
    table = lake.silver(spec.name)
    if spec is ENTITY_RESULT and "year" in sort_columns:
        # Partition by year so that re-deliveries rewrite only the affected years.
        table = table.partitioned("year")
        sort_columns = [F.asc("year"), *sort_columns[1:]]
        standardized_df = with_year_partition(standardized_df)
    write_metrics = table.overwrite(
        sort_by_key(standardized_df, sort_columns),
        unknown=_count_unknown_segments(standardized_df),
    )
    log.info("%s: %d rows", table.path, write_metrics["row_count"])
    report_name = f"unmapped_segments_{spec.name}"
    if write_metrics["unknown"] or lake.report(report_name).exists():
        lake.store_report(report_name, unmapped_codes(raw_df))
    return write_metrics["row_count"]


def standardization_report(lake: Lake) -> DataFrame:
    """Report size, duplicate keys and unknown-segment rows for each stored standardised table."""

    def summarize_table(spec: TableSpec) -> DataFrame:
        df = lake.silver(spec.name).read()
        return df.agg(
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).cast("bigint").alias("column_count"),
            surplus_rows(_key_columns(df, spec)).alias("surplus_rows"),
            _count_unknown_segments(df).alias("unknown_segment_rows"),
        )

    existing_specs = [
        spec for spec in SOURCES.values() if lake.silver(spec.name).exists()
    ]
    return union_with_label(
        "table_name", {spec.name: summarize_table(spec) for spec in existing_specs}
    )


def _key_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    return [name for name in spec.key if name in df.columns]


def _count_unknown_segments(df: DataFrame) -> Column:
    has_segments = "segment_code" in df.columns
    return F.count_if(
        F.col("segment_code") == UNKNOWN_SEGMENT if has_segments else F.lit(False)
    )


def integrate_levels(
    lake: Lake, names: Collection[str] = INTEGRATED_LEVELS
) -> dict[str, int]:
    """Rebuild the integrated tables from stored silver and return the row count per table.

    Areas that have a target but no result are written to a report.
    Raises ``MissingTableError`` if a result or target table has not been standardised.
    """
    silver = lake.silver_tables()

    def write_table(name: str) -> int:
        table = lake.silver(name)
        row_count = table.overwrite(integrate_level(silver, INTEGRATED_LEVELS[name]))[
            "row_count"
        ]
        log.info("%s: %d rows", table.path, row_count)
        return row_count

    def write_report() -> None:
        if AREA_LEVEL.table in names:
            lake.store_report("areas_without_result", areas_without_result(silver))

    row_counts, _ = run_concurrently(
        lake.spark,
        lambda: map_concurrently(lake.spark, write_table, names),
        write_report,
    )
    return row_counts


def integration_report(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Report orphan rows, target attainment and location coverage for each integrated table."""

    def compute_coverage(level: Level) -> DataFrame:
        integrated_df = silver[level.table]
        targets_df = silver[level.target.name]
        presence_df = key_presence_flags(
            [level.place], result=integrated_df, target=targets_df
        )
        return complete_cases(presence_df, level.place).agg(
            F.count_if("result").alias("places"),
            F.count_if(~F.col("result")).alias("places_without_result"),
        )

    summary_by_table = {
        name: summarize_integration(silver[name]) for name in INTEGRATED_LEVELS
    }
    coverage_by_table = {
        name: compute_coverage(level) for name, level in INTEGRATED_LEVELS.items()
    }
    return union_with_label("table_name", summary_by_table).join(
        union_with_label("table_name", coverage_by_table), "table_name"
    )


def areas_without_result(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Return the areas that have a target but no result in the segment the target applies to."""
    results_df = filter_slice(
        silver[AREA_LEVEL.result.name], segment_code=AREA_LEVEL.segment
    )
    unmatched_df = missing_keys(silver[AREA_LEVEL.target.name], results_df, "area")
    return unmatched_df.coalesce(1).sortWithinPartitions("area")


def register_views(silver: Mapping[str, DataFrame], areas: DataFrame) -> None:
    """Register temp views for the seven silver tables and the area dimension (``area_dim``)."""
    for name in SILVER_TABLES:
        silver[name].createOrReplaceTempView(name)
    broadcast_if_small(areas).createOrReplaceTempView("area_dim")
