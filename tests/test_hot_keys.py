"""Tests that joins, windows and sorts keep correct results and balanced partitions under skew."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from goalpost import duckdb_sql
from goalpost.analysis.attainment import export_worklist
from goalpost.operators import joins, series
from goalpost.operators.ordering import number_rows, sort_by_key
from goalpost.plans.from_exports import load_silver
from goalpost.sources.scratch import materialize
from goalpost.streaming.queries import stream_rate_jump_alerts
from goalpost.updates.queries import (
    indicator_history,
    revision_vs_measurement,
    update_lateness,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_parquet_mtimes,
    max_partition_fraction,
    get_query_plan,
    collect_rows,
)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Simulate large inputs by disabling size-based broadcasts and partition coalescing."""
    monkeypatch.setattr(joins, "is_small", lambda df, key=(): False)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "16")


def create_skewed_df(spark, hot_key, id_column, keys=1000):
    """Create 3,000 rows where a third have the hot key and 2% of the rest have a null key."""
    key_expr = f"CASE WHEN id % 3 = 0 THEN {hot_key} WHEN id % 50 != 1 THEN id % {keys} END AS key"
    return spark.range(3000, numPartitions=8).selectExpr(key_expr, f"id AS {id_column}")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("null_safe", [True, False])
@pytest.mark.parametrize(("left_hot", "right_hot"), [("7", "NULL"), ("999", "8")])
def test_salted_join_matches_unsalted_join(
    spark, as_if_large, how, null_safe, left_hot, right_hot
):
    left = create_skewed_df(spark, left_hot, "a")
    right = create_skewed_df(spark, right_hot, "b", keys=900)
    salted_df = joins.balanced_join(
        left, right, ["key"], how, null_safe, rows_per_salt=10
    )
    assert_same_rows(
        salted_df, collect_rows(joins.equi_join(left, right, ["key"], how, null_safe))
    )
    assert max_partition_fraction(salted_df) < 0.2


def test_empty_salt_buckets_from_right_duplicates_add_no_unmatched_rows(
    spark, as_if_large
):
    left = spark.range(3).toDF("key")
    right = spark.range(500, numPartitions=1).selectExpr("1L AS key", "'same' AS value")
    joined_df = joins.balanced_join(left, right, ["key"], "left", rows_per_salt=10)
    assert_same_rows(joined_df, [(0, None), (2, None), *[(1, "same")] * 500])


def test_salted_join_prunes_unused_columns(spark, as_if_large):
    left = materialize(
        create_skewed_df(spark, "7", "no").selectExpr("*", "-no AS unused")
    )
    right = spark.range(9).toDF("key")
    joined_df = joins.balanced_join(
        left, right, ["key"], rows_per_salt=10, salt_by=("no", "*")
    )
    plan = get_query_plan(joined_df.select("key"))
    assert "salt" in plan and "unused" not in plan


def test_join_without_hot_keys_is_not_salted(spark, as_if_large):
    df = spark.range(1000)
    assert "salt" not in get_query_plan(
        joins.balanced_join(df, df, ["id"], rows_per_salt=10)
    )


def test_only_small_tables_are_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    large_df = spark.range(10**9)
    assert "Broadcast" in get_query_plan(
        large_df.join(joins.broadcast_if_small(spark.range(27)), "id")
    )
    assert "Broadcast" not in get_query_plan(
        large_df.join(joins.broadcast_if_small(large_df), "id")
    )


def test_compressible_table_with_many_rows_is_not_broadcast(spark):
    repeated_df = materialize(
        spark.range(20_000_000, numPartitions=4).selectExpr("id DIV 9e6BD key")
    )
    assert not joins.is_small(repeated_df)
    joined_df = joins.balanced_join(
        spark.range(5).toDF("key"), repeated_df, ["key"], "left"
    )
    assert "SortMergeJoin LeftOuter" in get_query_plan(joined_df)


def test_compressible_table_with_long_strings_is_not_broadcast(spark):
    assert not joins.is_small(
        materialize(spark.range(50).selectExpr("repeat('x', 1000000) text"))
    )


def test_many_to_many_join_fanout_is_balanced_across_partitions(spark):
    left = spark.range(5000, numPartitions=1).selectExpr("7 AS key", "id AS a")
    joined_df = joins.balanced_join(left, left.toDF("key", "b"), ["key"])
    sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(sizes) == 5000**2 and max(sizes) < 0.3 * sum(sizes)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_sliced_series_match_native_window_functions(spark, as_if_large, hot_key):
    df = create_skewed_df(spark, hot_key, "no").selectExpr(
        "*",
        "nullif(hash(no) % 5, 0) AS tied",
        "IF(no % 201 = 0, hash(no), NULL) AS rare",
    )
    sparse, row_id = F.col("rare"), F.col("no")
    window = Window.partitionBy("key").orderBy("tied", "no")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "before": (series.sum_preceding(row_id), F.sum(row_id).over(window) - row_id),
        "total": (
            series.series_total(sparse),
            F.sum(sparse).over(Window.partitionBy("key")),
        ),
        "highest": (series.max_preceding(sparse), F.max(sparse).over(preceding)),
        "last": (
            series.last_non_null_preceding(sparse),
            F.last(sparse, ignorenulls=True).over(preceding),
        ),
        "next": (series.next_value(row_id), F.lead(row_id).over(window)),
    }
    sliced_df = series.OrderedSeries(
        df, ["key"], ["tied", "no"], min_slice_rows=10
    ).scan(df, **{name: scan for name, (scan, _) in cases.items()})
    expected_df = df.withColumns(
        {name: window_expr for name, (_, window_expr) in cases.items()}
    )
    assert_same_rows(sliced_df.select(*expected_df.columns), collect_rows(expected_df))
    # The filter stops the optimizer from pruning the windows whose partitions are being measured.
    assert max_partition_fraction(expected_df.filter("before >= 0")) > 1 / 3
    assert max_partition_fraction(sliced_df.filter("before >= 0")) < 0.2


@pytest.mark.parametrize(
    "query",
    [
        indicator_history,
        revision_vs_measurement,
        update_lateness,
        stream_rate_jump_alerts,
    ],
)
def test_series_slicing_does_not_change_query_results(
    spark, awkward, monkeypatch, query
):
    monkeypatch.setattr(series, "MIN_SLICE_ROWS", 3)
    monkeypatch.setattr(series, "spread_width", lambda spark: 200)
    result_df = query(spark, awkward)
    assert_matches_sql(result_df, duckdb_sql.load_statement(query.__name__), awkward)


def test_worklist_files_are_ordered_by_line_number(spark, awkward, lake, as_if_large):
    integrated_df = load_silver(spark, awkward)["entity_integrated"]
    export = lake.report("worklist")
    export_worklist(integrated_df, export)
    parts = [
        pq.read_table(path)["line_no"].to_pylist()
        for path in get_parquet_mtimes(export.path)
    ]
    assert len(parts) > 4 and sum(parts, []) == list(
        range(1, integrated_df.count() + 1)
    )


def test_sort_balances_partitions_with_many_duplicate_rows(spark, as_if_large):
    df = create_skewed_df(spark, "7", "no").select("key")
    assert max_partition_fraction(sort_by_key(df, ["key"])) < 0.2
    sorted_keys = sorted(
        (key for (key,) in collect_rows(df)), key=lambda key: (key is None, key)
    )
    assert collect_rows(number_rows(df, ["key"], "line_no")) == list(
        enumerate(sorted_keys, start=1)
    )
