"""Tests for query plan properties that affect performance on large tables."""

import re

import pytest

from goalpost.analysis import queries as analysis
from goalpost.analysis.progress import compute_yearly_rates
from goalpost.operators import joins
from goalpost.plans import queries as plans
from goalpost.quality import queries as quality
from goalpost.sources.exports import Exports
from goalpost.streaming import producer, validation
from goalpost.streaming.queries import event_field_census
from tests.support import get_query_plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (plans.silver_entity_result, 0),
        (quality.segment_rate_pivot, 1),
        (quality.trajectory_defects, 0),
        (quality.quality_offenders, 2),
        (analysis.attainment_rollup, 4),
        (analysis.below_target_streaks, 2),
        (analysis.year_over_year_change, 2),
    ],
)
def test_queries_avoid_python_udfs_and_extra_shuffles(spark, awkward, query, shuffles):
    plan = get_query_plan(query(spark, awkward), "simple")
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)
    assert plan.count("- Exchange ") == shuffles


def test_join_with_large_target_table_shuffles_each_side_once(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    plan = get_query_plan(plans.entity_integrated(spark, awkward), "simple")
    assert plan.count("- Exchange ") == 2 and not re.search("Broadcast|Python", plan)


def test_python_udf_receives_only_long_rejected_lines(spark, awkward):
    plan = get_query_plan(event_field_census(spark, awkward), "simple")
    (python_node,) = re.findall(".*(?:Python|Pandas).*", plan)
    assert "octet_length" in python_node and plan.count("- Exchange ") == 1


@pytest.mark.parametrize(
    "query", [analysis.attainment_rollup, analysis.year_over_year_change]
)
def test_lake_analysis_pushes_down_filters_to_silver(spark, published, query):
    result_df = query(spark, published.root)
    assert (
        "EqualTo(segment_code,3)" in get_query_plan(result_df)
        and not result_df.isEmpty()
    )


def test_unused_columns_are_pruned(spark, awkward):
    plan = get_query_plan(analysis.year_over_year_change(spark, awkward))
    read_schema = (
        "struct<ano:string,id_municipio:string,rede:string,taxa_alfabetizacao:string>"
    )
    assert re.findall("ReadSchema: (.*)", plan) == [read_schema]


def test_silver_scans_use_predicate_pushdown_and_partition_pruning(published):
    result_df = published.silver("entity_result").read()
    assert "EqualTo(segment_code,3)" in get_query_plan(compute_yearly_rates(result_df))
    assert re.search(
        r"PartitionFilters: .*= 2024",
        get_query_plan(producer.baseline_events(result_df)),
    )


def test_top_ten_limit_is_applied_before_shuffle(spark, awkward):
    plan = get_query_plan(analysis.priority_entities(spark, awkward), "simple")
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_parse_json_and_from_json_each_run_once_per_line(spark, awkward):
    lines_df = validation.validate_lines(Exports(spark, awkward).topic().read())
    plan = get_query_plan(lines_df.withColumns(validation.decoded_fields()))
    assert (plan.count("parseJson"), plan.count("from_json")) == (1, 1)
    assert get_query_plan(event_field_census(spark, awkward)).count("parseJson") == 1


@pytest.mark.parametrize(
    "query",
    [
        plans.silver_entity_result,
        plans.entity_integrated,
        analysis.priority_entities,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, awkward, configure, query):
    configure("spark.sql.adaptive.enabled", "false")
    sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(query(spark, awkward), "codegen")
    )
    assert max(map(int, sizes)) < 8000
