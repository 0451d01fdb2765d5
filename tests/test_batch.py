"""Test the batch pipeline end to end, including its quality gate and output files."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from goalpost.plans.batch import run_batch
from goalpost.plans.from_exports import create_lake_with_silver
from goalpost.plans.silver import standardization_report
from goalpost.plans.withdrawal import exclude_invalid_rows, excluded_rows_table
from goalpost.sources.csv_files import read_csv_as_strings
from goalpost.sources.lake import Tables
from goalpost.sources.table import MissingTableError
from tests import clean_delivery
from tests.support import assert_same_rows, get_parquet_mtimes, collect_rows

DUPLICATE_KEY_ROW = "2024.0,1100015,2,Municipal,70,750"
MISSING_TARGET_ROW = "2024,1200013,2,3,50,750"


def read_run_records(lake):
    return [
        json.loads(path.read_text())
        for path in sorted(Path(lake.path("runs")).glob("*.json"))
    ]


def read_rows_by_partition(table, *columns):
    """Return rows grouped by partition directory, reading files in name order."""
    partitions = {}
    for path in get_parquet_mtimes(table.path):
        rows = pq.ParquetFile(path).read(list(columns)).to_pylist()
        partitions.setdefault(path.parent.name, []).extend(
            tuple(row.values()) for row in rows
        )
    return partitions


def test_clean_delivery_passes_all_checks_and_is_recorded(published):
    (record,) = read_run_records(published)
    assert record["verdict"] == dict(
        checks=41, passes=41, failed_warnings=0, failed_errors=0
    )
    assert {stage["outcome"] for stage in record["stages"].values()} == {"succeeded"}
    assert record["stages"]["gold"]["row_counts"] == {
        "entity_indicator": 36,
        "area_indicator": 6,
        "target_vs_result": 12,
        "period_evolution": 4,
    }
    assert {layer["layer"]: layer["file_count"] for layer in record["volumes"]} == {
        layer: len(get_parquet_mtimes(published.path(layer)))
        for layer in ("bronze", "silver", "gold")
    }


def test_layers_use_expected_codecs_and_silver_preserves_audit_columns(published):
    for layer, codec in (("bronze", "SNAPPY"), ("silver", "SNAPPY"), ("gold", "ZSTD")):
        footers = map(pq.read_metadata, get_parquet_mtimes(published.path(layer)))
        assert {footer.row_group(0).column(0).compression for footer in footers} == {
            codec
        }
    integrated = published.silver("entity_integrated").read()
    assert set(collect_rows(integrated, "_source_file")) == {("entity_result.csv",)}
    assert published.silver("area_target").read().columns[-2:] == [
        "_source_file",
        "_ingested_at",
    ]


def test_rows_are_sorted_within_partitions(published):
    year_partitions = [f"year={year}" for year in clean_delivery.YEARS]
    for table, expected_dirs, sort_columns in (
        (
            published.silver("entity_result"),
            year_partitions,
            ["entity_id", "grade", "segment_code"],
        ),
        (published.silver("area_target"), ["area_target"], ["year", "area"]),
        (
            published.gold("entity_indicator"),
            year_partitions,
            ["area", "entity_id", "segment_code"],
        ),
        (published.gold("target_vs_result"), year_partitions, ["gap"]),
        (
            published.gold("area_indicator"),
            ["area_indicator"],
            ["year", "national_rank"],
        ),
    ):
        partitions = read_rows_by_partition(table, *sort_columns)
        assert list(partitions) == expected_dirs
        for rows in partitions.values():
            assert rows == sorted(
                rows, key=lambda row: [(value is None, value) for value in row]
            )
    (changes,) = read_rows_by_partition(
        published.gold("period_evolution"), "rate_change"
    ).values()
    assert changes == sorted(changes, reverse=True) and len(set(changes)) > 1


def test_quality_gate_publishes_on_warnings_and_blocks_on_errors(spark, lake, tmp_path):
    warning_delivery = clean_delivery.write(
        tmp_path / "warned", entity_result=MISSING_TARGET_ROW
    )
    first_run = run_batch(spark, warning_delivery, lake.root)
    assert first_run.published and first_run.verdict.failed_warnings == 1
    gold_mtimes = get_parquet_mtimes(lake.path("gold"))

    lines = "\n".join([DUPLICATE_KEY_ROW] * 2)
    duplicate_key_delivery = clean_delivery.write(
        tmp_path / "repeated", entity_result=lines
    )
    second_run = run_batch(spark, duplicate_key_delivery, lake.root)
    assert not second_run.published and second_run.verdict.failed_errors == 2
    assert get_parquet_mtimes(lake.path("gold")) == gold_mtimes
    assert lake.silver("entity_result").read().count() == 38
    blocked = second_run.summary(spark).filter("state = 'blocked'")
    assert collect_rows(blocked, "layer", "row_count") == [("gold", None)] * 4
    assert read_run_records(lake)[1]["stages"]["quality"]["outcome"] == "refused"


def test_failed_stage_stops_run_and_is_recorded(spark, lake, tmp_path):
    delivery = clean_delivery.write(tmp_path / "delivery")
    with pytest.raises(MissingTableError, match="entity_target"):
        run_batch(spark, {"entity_result": f"{delivery}/entity_result.csv"}, lake.root)
    (record,) = read_run_records(lake)
    outcomes = [stage["outcome"] for stage in record["stages"].values()]
    assert outcomes == ["succeeded", "succeeded", "failed", "skipped", "skipped"]
    assert sorted(layer["layer"] for layer in record["volumes"]) == ["bronze", "silver"]
    assert collect_rows(standardization_report(lake)) == [
        ("entity_result", 36, 18, 0, 0)
    ]

    assert run_batch(spark, delivery, lake.root).published
    assert lake.silver("entity_result").read().count() == 36


def test_exclude_invalid_rows_splits_delivery_and_preserves_raw_values(
    spark, lake, tmp_path
):
    delivery = clean_delivery.write(
        tmp_path / "delivery", entity_result=DUPLICATE_KEY_ROW
    )
    raw_tables = Tables(
        lambda name: read_csv_as_strings(spark, f"{delivery}/{name}.csv")
    )
    exclude_invalid_rows(lake, raw_tables, str(tmp_path / "corrected"))
    valid_df = read_csv_as_strings(spark, str(tmp_path / "corrected" / "entity_result"))
    excluded_df = excluded_rows_table(lake, "entity_result").read()
    assert sorted(collect_rows(excluded_df, "ano", "id_municipio")) == [
        *[("2024", "1100015")] * 3,
        ("2024.0", "1100015"),
    ]
    assert sorted(collect_rows(valid_df) + collect_rows(excluded_df)) == sorted(
        collect_rows(raw_tables["entity_result"])
    )


def test_reports_areas_with_target_but_no_result(spark, awkward):
    lake = create_lake_with_silver(spark, awkward, "area_integrated")
    target_areas = set(collect_rows(lake.silver("area_target").read(), "area"))
    expected = (
        target_areas
        - set(collect_rows(lake.silver("area_integrated").read(), "area"))
        - {(None,)}
    )
    assert ("DD",) in expected
    assert_same_rows(lake.report("areas_without_result").read(), expected)
