"""Trace the quality gate's ERROR checks to the years and locations that fail them."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalpost.functions.cells import is_entity_id
from goalpost.operators.rows import all_not_null, location_column, union_with_label
from goalpost.quality.reconciliation import pooled_rate_in_bounds, rates_by_segment
from goalpost.vocabulary import (
    ENTITY_RESULT,
    RATE_RANGE,
    RESULT,
    SCORE_RANGE,
    SOURCES,
    UNKNOWN_SEGMENT,
    TableSpec,
)

_ROW_RULES = ("null_required", "bad_id", "unknown_segment", "out_of_range")


def find_violations(
    silver: Mapping[str, DataFrame], table_names: Collection[str] = SOURCES
) -> DataFrame:
    """Count violations (``offences``) per standardised table, year, location and ``rule``.

    Each table is scanned once and partially aggregated by segment before the first shuffle.
    """
    group_key = ["table_name", "year", "place"]
    flagged_dfs = {
        name: silver[name].select(
            "year", location_column(spec), "segment_code", *_rule_input_columns(spec)
        )
        for name, spec in SOURCES.items()
        if name in table_names
    }
    per_segment_df = (
        union_with_label("table_name", flagged_dfs)
        .groupBy(*group_key, "segment_code")
        .agg(
            (F.count("*") - 1).alias("duplicate_key"),
            *[F.count_if(rule).alias(rule) for rule in _ROW_RULES],
            F.avg("pooled_rate").alias("pooled_rate"),
        )
    )
    count_columns = ["duplicate_key", *_ROW_RULES]
    per_location_df = (
        per_segment_df.groupBy(*group_key)
        .agg(
            *[F.sum(rule).alias(rule) for rule in count_columns],
            *rates_by_segment("pooled_rate"),
        )
        .withColumn("pool_outside", (~pooled_rate_in_bounds()).cast("bigint"))
    )
    violations_df = per_location_df.unpivot(
        group_key, [*count_columns, "pool_outside"], "rule", "offences"
    )
    return violations_df.filter("offences > 0")


def _rule_input_columns(spec: TableSpec) -> list[Column]:
    """Return the table's row-level violation flags and the input to the pooled rate check."""
    columns = {}
    if spec.required:
        columns["null_required"] = ~all_not_null(*spec.required)
    if spec.role == RESULT:
        in_range = F.col("observed_rate").between(*RATE_RANGE)
        columns["out_of_range"] = ~in_range | ~F.col("mean_score").between(*SCORE_RANGE)
    if spec is ENTITY_RESULT:
        columns["bad_id"] = ~is_entity_id(F.col("entity_id"))
        columns["unknown_segment"] = F.col("segment_code") == UNKNOWN_SEGMENT
        has_key = F.isnotnull("year") & F.isnotnull("entity_id")
        columns["pooled_rate"] = F.when(has_key, F.col("observed_rate"))
    return [column.alias(name) for name, column in columns.items()]
