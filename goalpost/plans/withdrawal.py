"""Quarantine the invalid rows of a rejected delivery so that it can pass the quality gate."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalpost.operators.joins import left_join_with_match_flag
from goalpost.operators.rows import filter_slice, location_column
from goalpost.operators.standardize import standardize_table
from goalpost.plans.silver import derive_silver
from goalpost.quality.offenders import find_violations
from goalpost.session import map_concurrently
from goalpost.sources.csv_files import write_csv
from goalpost.sources.lake import Lake
from goalpost.sources.scratch import materialize
from goalpost.sources.table import Table
from goalpost.vocabulary import SOURCES, TableSpec


def exclude_invalid_rows(
    lake: Lake, raw_tables: Mapping[str, DataFrame], delivery_folder: str
) -> None:
    """Write a new CSV delivery without the (year, place) keys that violate an ERROR rule.

    All rows for such a key are excluded, since the pipeline should not choose between conflicting
    records. They are quarantined in ``excluded_rows_table``; all other rows keep their raw values.
    """
    violations_df = find_violations(derive_silver(raw_tables))
    invalid_keys_df = materialize(
        violations_df.select("table_name", "year", "place").distinct()
    )

    def split_and_write_source(name: str) -> None:
        flagged_df = _flag_violations(raw_tables[name], SOURCES[name], invalid_keys_df)
        write_csv(
            flagged_df.filter("NOT withdrawn").select("_raw.*"),
            f"{delivery_folder}/{name}",
        )
        excluded_rows_table(lake, name).overwrite(
            flagged_df.filter("withdrawn").select("_raw.*")
        )

    map_concurrently(lake.spark, split_and_write_source, SOURCES)


def excluded_rows_table(lake: Lake, source: str) -> Table:
    """Return a source's quarantine table of rows excluded from the latest corrected delivery."""
    return lake.quarantine(f"withdrawn_{source}")


def _flag_violations(
    raw_df: DataFrame, spec: TableSpec, invalid_keys_df: DataFrame
) -> DataFrame:
    standardized_df = standardize_table(raw_df.withColumn("_raw", F.struct("*")), spec)
    return left_join_with_match_flag(
        standardized_df.select("year", location_column(spec), "_raw"),
        filter_slice(invalid_keys_df, table_name=spec.name).select("year", "place"),
        ["year", "place"],
        flag="withdrawn",
    )
