"""Batch job entry points that run on a folder of Parquet exports (see ``sources.exports``).

Each job takes a Spark session and the export folder. Jobs that write tables use a new scratch lake.
"""

from pyspark.sql import DataFrame, SparkSession

from goalpost.operators import marts
from goalpost.operators.rows import union_with_label
from goalpost.plans import bronze, gold, publications, redelivery, silver
from goalpost.plans.batch import run_batch
from goalpost.plans.from_exports import (
    create_lake_with_silver,
    load_silver,
    write_silver,
)
from goalpost.plans.withdrawal import exclude_invalid_rows
from goalpost.session import map_concurrently, run_concurrently
from goalpost.sources.exports import Exports
from goalpost.sources.lake import Lake
from goalpost.vocabulary import (
    AREA_CODE_WIDTH,
    AREA_COUNT,
    ENTITY_ID_WIDTH,
    INTEGRATED_LEVELS,
    SOURCES,
)

# Maximum number of entities the ID format can represent.
ID_SPACE = AREA_COUNT * 10 ** (ENTITY_ID_WIDTH - AREA_CODE_WIDTH)


def batch_corrected_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Exclude rows that would fail the quality gate, run the batch and summarise its output."""
    exports = Exports(spark, folder)
    lake = Lake.scratch(spark)
    delivery_folder = lake.path("corrected_delivery")
    exclude_invalid_rows(lake, exports.raw_tables(), delivery_folder)
    run = run_batch(
        spark, delivery_folder, lake.root, exports.areas(), entity_ceiling=ID_SPACE
    )
    return run.summary(spark)


def silver_standardize_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and standardise all five sources; count rows, duplicate keys and unknown segments."""
    raw_tables = Exports(spark, folder).raw_tables()
    lake = Lake.scratch(spark)
    map_concurrently(
        spark,
        lambda name: bronze.write_bronze(raw_tables[name], lake.bronze(name)),
        SOURCES,
    )
    silver.standardize_sources(lake)
    return silver.standardization_report(lake)


def silver_integrate_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Write both integrated tables and report their orphan rows, coverage and target attainment."""
    silver_tables = create_lake_with_silver(
        spark, folder, *INTEGRATED_LEVELS
    ).silver_tables()
    return silver.integration_report(silver_tables)


def silver_entity_result(spark: SparkSession, folder: str) -> DataFrame:
    """Return the yearly entity results, typed and normalised."""
    return load_silver(spark, folder)["entity_result"]


def silver_area_result(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published area-level results, typed and normalised."""
    return load_silver(spark, folder)["area_result"]


def silver_entity_target(spark: SparkSession, folder: str) -> DataFrame:
    """Return the yearly entity targets, standardised to the same names and codes as the results."""
    return load_silver(spark, folder)["entity_target"]


def silver_area_target(spark: SparkSession, folder: str) -> DataFrame:
    """Return the yearly area targets, typed and normalised."""
    return load_silver(spark, folder)["area_target"]


def silver_national_target(spark: SparkSession, folder: str) -> DataFrame:
    """Return the national targets as reported in each year."""
    return load_silver(spark, folder)["national_target"]


def entity_integrated(spark: SparkSession, folder: str) -> DataFrame:
    """Return each municipal result joined to that year's target, keeping unmatched entities."""
    return load_silver(spark, folder)["entity_integrated"]


def area_integrated(spark: SparkSession, folder: str) -> DataFrame:
    """Return each area's public-network result joined to that year's target."""
    return load_silver(spark, folder)["area_integrated"]


def gold_build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver, build the four marts from it and report their row counts and partitioning."""
    lake = create_lake_with_silver(spark, folder, "entity_integrated", "area_result")
    gold.build_marts(lake, Exports(spark, folder).areas())
    return gold.mart_report(lake)


def gold_entity_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the mart of all entity results with their territory and cutoff flag."""
    return _publish_and_read_mart(spark, folder, gold.ENTITY_INDICATOR)


def gold_area_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the mart that ranks areas within each year."""
    return _publish_and_read_mart(spark, folder, gold.AREA_INDICATOR)


def gold_target_vs_result(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the main mart: each entity's yearly attainment and gap to target."""
    return _publish_and_read_mart(spark, folder, gold.TARGET_VS_RESULT)


def gold_period_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the mart with each entity's 2023 and 2024 results and its trend."""
    return _publish_and_read_mart(spark, folder, gold.PERIOD_EVOLUTION)


def _publish_and_read_mart(
    spark: SparkSession, folder: str, mart: gold.Mart
) -> DataFrame:
    lake = Lake.scratch(spark)
    gold.publish_mart(
        lake, mart, load_silver(spark, folder), Exports(spark, folder).areas()
    )
    return mart.table(lake).read()


def gold_ordered_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the two large marts and return each row's sort columns, position and file name."""
    lake = Lake.scratch(spark)
    areas = Exports(spark, folder).areas()

    def publish_and_read_positions(name: str) -> DataFrame:
        mart = gold.MARTS[name]
        gold.publish_mart(lake, mart, load_silver(spark, folder), areas)
        positions_df = publications.with_row_positions(mart.table(lake))
        return positions_df.select("year", "row_no", *mart.order, "file_name")

    partitioned_marts = [name for name, mart in gold.MARTS.items() if mart.by_year]
    combined_df = union_with_label(
        "mart", map_concurrently(spark, publish_and_read_positions, partitioned_marts)
    )
    return combined_df.select(*combined_df.drop("file_name").columns, "file_name")


def evolution_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report entity counts and mean change by trend: improved, worsened, stable or missing year."""
    areas = Exports(spark, folder).areas()
    return marts.trend_distribution(
        gold.PERIOD_EVOLUTION.build(load_silver(spark, folder), areas)
    )


def bronze_land_result_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the re-delivered files and return their bronze records with file and record number."""
    lake = Lake.scratch(spark)
    redelivery.land_result_files(lake, Exports(spark, folder).result_files())
    return redelivery.read_landed_records(lake).drop("_ingested_at")


def redelivery_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the re-delivered files and return the merged entity results."""
    return redelivery.merged_results(_create_upserted_lake(spark, folder))


def redelivery_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected re-delivered records with reasons, so the senders can correct them."""
    return redelivery.unused_records(_create_upserted_lake(spark, folder))


def _create_upserted_lake(spark: SparkSession, folder: str) -> Lake:
    lake = Lake.scratch(spark)
    run_concurrently(
        spark,
        lambda: write_silver(lake, folder, "entity_result"),
        lambda: redelivery.land_result_files(
            lake, Exports(spark, folder).result_files()
        ),
    )
    redelivery.upsert_redeliveries(lake)
    return lake


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the target mart, refresh it incrementally from the re-delivered files and return it."""
    exports = Exports(spark, folder)
    lake = Lake.scratch(spark)
    mart = gold.TARGET_VS_RESULT

    def run_initial_load() -> None:
        write_silver(lake, folder, *mart.inputs)
        gold.publish_mart(lake, mart, lake.silver_tables(), exports.areas())

    run_concurrently(
        spark,
        run_initial_load,
        lambda: redelivery.land_result_files(lake, exports.result_files()),
    )
    redelivery.upsert_redeliveries(lake)
    redelivery.refresh_target_mart(lake, exports.areas())
    return mart.table(lake).read()


def gold_publication_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report how the re-delivered files changed the target mart, including met/below reversals."""
    publish_jobs = [gold_target_vs_result, gold_incremental_refresh]
    old_df, new_df = map_concurrently(
        spark, lambda job: job(spark, folder), publish_jobs
    ).values()
    report = Lake.scratch(spark).report("publication_changes")
    report.overwrite(publications.publication_changes(old_df, new_df))
    return report.read()
