"""Publish the gold marts as sorted, ZSTD-compressed Parquet that any tool can read."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalpost.operators import marts
from goalpost.operators.ordering import sort_by_key
from goalpost.operators.rows import union_with_label
from goalpost.session import map_concurrently, run_concurrently
from goalpost.sources.lake import Lake
from goalpost.sources.reports import log_report
from goalpost.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mart:
    """Definition of a gold mart: its transformation, silver inputs, sort order and partitioning."""

    name: str
    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    order: tuple[str, ...]
    descending: bool = False
    by_year: bool = False

    def build(self, silver: Mapping[str, DataFrame], areas: DataFrame) -> DataFrame:
        """Compute the unsorted mart from the silver tables and the area dimension."""
        return self.compute(*[silver[name] for name in self.inputs], areas)

    def table(self, lake: Lake) -> Table:
        """Return the gold table that stores this mart."""
        return lake.gold(self.name).partitioned("year" if self.by_year else None)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Sort rows for writing, nulls last, so reading the files by name yields sorted rows.

        Partitioned marts sort by year first, in Spark's default ordering, so the writer does not
        add its own sort.
        """
        sort_columns = list(
            map(F.desc_nulls_last if self.descending else F.asc_nulls_last, self.order)
        )
        return sort_by_key(
            df, [F.asc("year"), *sort_columns] if self.by_year else sort_columns
        )


ENTITY_INDICATOR = Mart(
    "entity_indicator",
    marts.entity_indicator,
    inputs=("entity_result",),
    order=("area", "entity_id", "segment_code"),
    by_year=True,
)
AREA_INDICATOR = Mart(
    "area_indicator",
    marts.area_indicator,
    inputs=("entity_result", "area_result"),
    order=("year", "national_rank"),
)
TARGET_VS_RESULT = Mart(
    "target_vs_result",
    marts.target_vs_result,
    inputs=("entity_integrated",),
    order=("gap",),
    by_year=True,
)
PERIOD_EVOLUTION = Mart(
    "period_evolution",
    marts.period_evolution,
    inputs=("entity_result",),
    order=("rate_change",),
    descending=True,
)

MARTS = {
    mart.name: mart
    for mart in (ENTITY_INDICATOR, AREA_INDICATOR, TARGET_VS_RESULT, PERIOD_EVOLUTION)
}


def publish_mart(
    lake: Lake, mart: Mart, silver: Mapping[str, DataFrame], areas: DataFrame
) -> int:
    """Fully overwrite one mart and return its row count."""
    table = mart.table(lake)
    row_count = table.overwrite(mart.arrange(mart.build(silver, areas)))["row_count"]
    log.info("%s: %d rows", table.path, row_count)
    return row_count


def build_marts(lake: Lake, areas: DataFrame) -> dict[str, int]:
    """Rebuild all four marts from the stored silver tables without running the quality gate."""
    silver = lake.silver_tables()

    def publish(name: str) -> int:
        row_count = publish_mart(lake, MARTS[name], silver, areas)
        if name == PERIOD_EVOLUTION.name and log.isEnabledFor(logging.INFO):
            log_report("trends", marts.trend_distribution(lake.gold(name).read()))
        return row_count

    row_counts, _ = run_concurrently(
        lake.spark,
        lambda: map_concurrently(lake.spark, publish, MARTS),
        lambda: lake.areas().revise(areas),
    )
    return row_counts


def mart_report(lake: Lake) -> DataFrame:
    """Count the rows, year partitions and rows with no known area in each stored mart."""

    def summarize_mart(mart: Mart) -> DataFrame:
        partition_count = (
            F.count_distinct(F.struct("year"))
            if mart.by_year
            else F.lit(None).cast("bigint")
        )
        mart_df = mart.table(lake).read()
        return mart_df.agg(
            F.count("*").alias("row_count"),
            F.lit(mart.by_year).alias("partitioned"),
            partition_count.alias("year_partitions"),
            F.count_if(F.isnull("area")).alias("unplaced_rows"),
        )

    return union_with_label(
        "mart", {name: summarize_mart(mart) for name, mart in MARTS.items()}
    )
