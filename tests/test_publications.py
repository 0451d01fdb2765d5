"""Tests for mart sort order, publication diffs and streaming updates to provisional marts."""

import json
import shutil
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from goalpost.operators import marts
from goalpost.operators.integrate import integrate
from goalpost.plans import gold, publications, queries, silver
from goalpost.plans.from_exports import load_silver
from goalpost.sources.areas import build_area_dimension
from goalpost.sources.live_table import LiveTable
from goalpost.sources.topic import Topic
from goalpost.streaming.provisional import ProvisionalMarts
from goalpost.vocabulary import ENTITY_LEVEL
from tests.awkward_exports import make_event_line
from tests.support import assert_same_rows, get_parquet_mtimes, create_df, collect_rows
from tests.test_consumer import send, stored_rows
from tests.test_live_tables import fail_after_second_call


def nulls_last(row):
    return [(value is None, value) for value in row]


@pytest.mark.parametrize("mart", [gold.ENTITY_INDICATOR, gold.TARGET_VS_RESULT])
def test_year_partitions_are_sorted_across_files(
    spark, awkward, areas, lake, configure, mart
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "12")
    input_dfs = {
        name: load_silver(spark, awkward)[name].repartition(4) for name in mart.inputs
    }
    gold.publish_mart(lake, mart, input_dfs, areas)

    rows_by_year = defaultdict(list)
    for path in get_parquet_mtimes(mart.table(lake).path):
        rows = pq.ParquetFile(path).read(list(mart.order)).to_pylist()
        rows_by_year[path.parent.name] += [
            (*map(row.get, mart.order), path.name) for row in rows
        ]
    assert all(rows == sorted(rows, key=nulls_last) for rows in rows_by_year.values())
    assert len({row[-1] for row in rows_by_year["year=2025"]}) > 1
    assert_same_rows(
        publications.with_row_positions(mart.table(lake)).select(
            "row_no", *mart.order, "file_name"
        ),
        [
            (row_no, *row)
            for rows in rows_by_year.values()
            for row_no, row in enumerate(rows, start=1)
        ],
    )


def test_row_numbers_follow_sort_order_in_both_marts(spark, awkward):
    groups = defaultdict(list)
    for mart, year, *row in collect_rows(queries.gold_ordered_marts(spark, awkward)):
        groups[mart, year].append(row)
    assert {mart for mart, _ in groups} == {"entity_indicator", "target_vs_result"}
    for rows in groups.values():
        sorted_rows = sorted(rows, key=lambda row: nulls_last([*row[1:], row[0]]))
        assert [row[0] for row in sorted_rows] == list(range(1, len(rows) + 1))


def test_publication_changes_reports_added_removed_and_changed_keys(spark):
    schema = (
        "year long, entity_id string, observed_rate double, gap double, status string"
    )
    schema += ", band string"
    unchanged = (None, None, None, None, "no_target", None)
    duplicate = (1, "twice", 5.0, 0.0, "met", "x")
    old = [unchanged, duplicate, (1, "flip", 9.0, None, "unclassified", "x")]
    old += [(1, "flip", 1.0, -1.0, "below", "x")]
    old += [(1, "gone", 2.0, 1.0, "met", "x"), (None, "band", 2.0, 1.0, "met", "x")]
    new = [
        unchanged,
        duplicate,
        duplicate,
        (1, "flip", 3.0, 1.0, "met", "x"),
        (2, "new", None, None, None, None),
    ]
    new += [(None, "band", 2.0, 1.0, "met", "y")]
    assert_same_rows(
        publications.publication_changes(
            create_df(spark, schema, old), create_df(spark, schema, new)
        ),
        [
            (1, "twice", "changed", 1, 2, 5.0, 5.0, 0.0, 0.0, "met", "met", False),
            (1, "flip", "changed", 2, 1, 1.0, 3.0, -1.0, 1.0, "below", "met", True),
            (1, "gone", "removed", 1, 0, 2.0, None, 1.0, None, "met", None, False),
            (2, "new", "added", 0, 1, None, None, None, None, None, None, False),
            (None, "band", "changed", 1, 1, 2.0, 2.0, 1.0, 1.0, "met", "met", False),
        ],
    )


def test_stored_report_lists_all_unmapped_segments(spark, lake):
    unmapped_rows = [(f"network {i}",) for i in range(200)]
    raw_tables = {
        "area_target": create_df(spark, "rede string", [("Municipal",), *unmapped_rows])
    }
    silver.write_standardized_tables(lake, raw_tables, raw_tables)
    report_df = lake.report("unmapped_segments_area_target").read()
    assert_same_rows(report_df.drop("row_count"), unmapped_rows)


def test_provisional_marts_match_batch_rebuild(spark, published, lake, monkeypatch):
    def make_event(entity, year, rate, time, segment=3):
        fields = dict(
            id_municipio=entity, ano=year, taxa_alfabetizacao=rate, rede_codigo=segment
        )
        fields |= dict(publicado_em=f"2028-{time}", media_portugues=None)
        return make_event_line(
            **{name: json.dumps(value) for name, value in fields.items()}
        )

    shutil.copytree(published.root, lake.root)
    areas = build_area_dimension(spark)
    topic = Topic(spark, lake.path("topic"))
    provisional = ProvisionalMarts(lake, areas)
    gold_mtimes = get_parquet_mtimes(lake.path("gold"))
    send(topic, make_event("1100015", 2025, 11, "12-01T00:00:00-23:00"), "not an event")
    stale_event = make_event("1100015", 2025, 12, "12-01T22:59:59.9Z")
    send(topic, stale_event, make_event("3500105", 2026, 13, "01-01T00:00:00Z"))
    fail_after_second_call(monkeypatch, LiveTable, "append")
    with pytest.raises(StreamingQueryException, match="crash"):
        provisional.follow(topic, idle_seconds=None, files_per_batch=1)
    invalid_times = [
        "02-30T00:00:00Z",
        "12-09T00:00:00",
        "12-09T00:00:00Z ",
        "12-09 00:00:00Z",
    ]
    ignored_events = [make_event("1100023", 2025, 99, time) for time in invalid_times]
    ignored_events += [make_event("1100023", "2025", 99, "12-09T00:00:00Z")]
    ignored_events += [make_event("1100023", 2025, 99, "12-09T00:00:00Z", 2)]
    send(
        topic, *ignored_events, make_event("3500105", 2026, 14, "01-01T01:00:00+01:00")
    )
    provisional.follow(topic, idle_seconds=None)
    provisional.follow(topic, idle_seconds=None, replay=True)

    tables = lake.silver_tables()
    schema = "entity_id string, year long, segment_code long, observed_rate double"
    latest_df = create_df(
        spark, schema, [("1100015", 2025, 3, 11.0), ("3500105", 2026, 3, 14.0)]
    )
    merged_df = tables["entity_result"].filter("entity_id != '1100015' OR year != 2025")
    merged_df = merged_df.unionByName(latest_df, allowMissingColumns=True)
    integrated_df = integrate(merged_df, tables["entity_target"], ENTITY_LEVEL)
    target_mart_df = marts.target_vs_result(integrated_df, areas)
    assert_same_rows(provisional.target_vs_result(), collect_rows(target_mart_df))
    area_rows = collect_rows(
        marts.area_indicator(merged_df, tables["area_result"], areas)
    )
    streamed_keys = {("RO", 2025), ("SP", 2026)}
    expected = [(*row, int((row[0], row[3]) in streamed_keys)) for row in area_rows]
    assert_same_rows(provisional.area_indicator(), expected)
    assert (
        stored_rows(lake) == (20, 2)
        and get_parquet_mtimes(lake.path("gold")) == gold_mtimes
    )
