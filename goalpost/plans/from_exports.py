"""Build silver tables for the predefined queries from Parquet exports, bypassing the bronze layer."""

from pyspark.sql import SparkSession

from goalpost.plans import bronze, silver
from goalpost.sources.exports import Exports
from goalpost.sources.lake import Lake, Tables
from goalpost.vocabulary import ENTITY_RESULT, INTEGRATED_LEVELS, SOURCES


def load_silver(spark: SparkSession, folder: str) -> Tables:
    """Load the stored silver tables if ``folder`` is a lake, else derive them lazily from its exports."""
    lake = Lake(spark, folder)
    if lake.silver(ENTITY_RESULT.name).exists():
        return lake.silver_tables()
    return silver.derive_silver(Exports(spark, folder).raw_tables())


def create_lake_with_silver(
    spark: SparkSession, folder: str, *table_names: str
) -> Lake:
    """Create a scratch lake and populate it with ``write_silver``."""
    lake = Lake.scratch(spark)
    write_silver(lake, folder, *table_names)
    return lake


def write_silver(lake: Lake, folder: str, *table_names: str) -> None:
    """Write the given silver tables and their upstream silver dependencies."""
    raw_tables = Exports(lake.spark, folder).raw_tables()
    levels = [level for name, level in INTEGRATED_LEVELS.items() if name in table_names]
    required = {
        *table_names,
        *(spec.name for level in levels for spec in (level.result, level.target)),
    }
    source_tables = Tables(lambda name: bronze.with_audit_columns(raw_tables[name]))
    silver.write_standardized_tables(
        lake, source_tables, [name for name in SOURCES if name in required]
    )
    silver.integrate_levels(lake, [level.table for level in levels])
