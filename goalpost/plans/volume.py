"""Storage usage reports for the lake. Sizes come from file listings, without opening the files."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalpost.operators.rows import union_with_label, union_all
from goalpost.plans.bronze import INGESTION_SCHEMA
from goalpost.sources import files
from goalpost.sources.lake import LAYERS, Lake
from goalpost.sources.reports import create_report_df

_KILOBYTE = 1024


def layer_volume(lake: Lake, layers: Sequence[str] = LAYERS) -> DataFrame:
    """Report the recursive Parquet file count and size in kilobytes for each existing layer."""
    sizes_by_layer = {
        layer: _parquet_sizes(lake.spark, lake.path(layer))
        for layer in layers
        if files.exists(lake.spark, lake.path(layer, "*"))
    }
    if not sizes_by_layer:
        return create_report_df(
            lake.spark, [], "layer string, file_count bigint, kilobytes double"
        )
    return (
        union_with_label("layer", sizes_by_layer)
        .groupBy("layer")
        .agg(
            F.count("*").alias("file_count"),
            F.round(F.sum("length") / _KILOBYTE, 1).alias("kilobytes"),
        )
    )


def layer_inventory(lake: Lake, layers: Sequence[str] = LAYERS) -> DataFrame:
    """Extend ``layer_volume`` with each layer's table count and total row count."""
    row_count_dfs = [
        table.read().agg(F.lit(layer).alias("layer"), F.count("*").alias("row_count"))
        for layer in layers
        for table in lake.tables_in(layer)
    ]
    empty_df = create_report_df(lake.spark, [], "layer string, row_count bigint")
    layer_counts_df = (
        union_all(row_count_dfs or [empty_df])
        .groupBy("layer")
        .agg(F.count("*").alias("table_count"), F.sum("row_count").alias("row_count"))
    )
    return layer_counts_df.join(layer_volume(lake, layers), "layer", "full").fillna(0)


def compression_report(
    lake: Lake, source_paths: Mapping[str, str], ingestion_results: Iterable[Mapping]
) -> DataFrame:
    """Report CSV size, bronze size and percentage saved per source loaded by ``ingest_sources``.

    A negative saving means the table grew, which happens with tiny or finely partitioned tables.
    """
    spark = lake.spark
    ingested_sources = {
        row["source"]: row for row in ingestion_results if row["state"] == "landed"
    }
    size_dfs = [
        create_report_df(spark, [], "source string, csv_kb double, parquet_kb double")
    ]
    for name in ingested_sources:
        for column, listing_df in (
            ("csv_kb", _file_sizes(spark, [source_paths[name]], "*")),
            ("parquet_kb", _parquet_sizes(spark, lake.bronze(name).path)),
        ):
            kilobytes = (F.col("length") / _KILOBYTE).alias(column)
            size_dfs.append(listing_df.select(F.lit(name).alias("source"), kilobytes))
    totals_df = (
        union_all(size_dfs)
        .groupBy("source")
        .agg(F.sum("csv_kb").alias("csv_kb"), F.sum("parquet_kb").alias("parquet_kb"))
    )
    saving_pct = F.coalesce(
        100 * (1 - F.try_divide("parquet_kb", "csv_kb")), F.lit(0.0)
    )
    return (
        create_report_df(spark, ingested_sources.values(), INGESTION_SCHEMA)
        .select("source", "row_count", "partitioned")
        .join(totals_df, "source", "left")
        .fillna(0.0)
        .withColumn("saving_pct", saving_pct)
    )


def _parquet_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of each Parquet file under ``folder``, including table revisions.

    Spark's listing skips folders that start with '_', so revision paths are passed explicitly.
    """
    revisions_glob = f"{folder}/*/_revisions/*"
    paths = (
        [folder, revisions_glob] if files.exists(spark, revisions_glob) else [folder]
    )
    return _file_sizes(spark, paths, "*.parquet")


def _file_sizes(spark: SparkSession, paths: list[str], pattern: str) -> DataFrame:
    reader = spark.read.format("binaryFile")
    return reader.load(paths, recursiveFileLookup=True, pathGlobFilter=pattern).select(
        "length"
    )
