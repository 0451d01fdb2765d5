"""Tests for upserting redelivered files into silver and gold. The invalid records are synthetic."""

import csv
import io
import random
import shutil
from datetime import datetime

import pytest

from goalpost.operators.csv_records import split_records
from goalpost.plans import redelivery
from goalpost.plans.gold import TARGET_VS_RESULT
from goalpost.plans.silver import integrate_levels
from goalpost.plans.volume import layer_volume
from goalpost.quality.suite import default_suite
from goalpost.sources.areas import build_area_dimension
from goalpost.sources.exports import RESULT_FILE_SCHEMA
from goalpost.sources.lake import Lake
from goalpost.sources.scratch import materialize
from tests.support import assert_same_rows, get_parquet_mtimes, create_df, collect_rows

HEADER = "id_municipio,ano,serie,rede,taxa_alfabetizacao,media_portugues"
FILES = {
    ("z.csv", 1): ["1100015,2025,2,3,1,750"],
    ("a.csv", 2): [
        "1100015,2025,2,3,2,750",
        "1100023,2025,2,3,42,750",
        "1100023,2025,2,3,4,2,750",
    ],
    ("b.csv", 2): [
        "1100015,2025,2,3,3",
        "1100015,2025.0,2,Municipal,4",
        "1200013,2026,2,3,5,750",
    ],
    ("c.csv", 3): [
        "1100015,2024,2,2,6,750",
        "1100015,20x4,2,3,7,750",
        "1100015,2023,2,4,8,750",
    ],
}


def result_files(spark, files):
    rows = [
        (name, datetime(2028, 1, day), "\n".join([HEADER, *lines]))
        for (name, day), lines in files.items()
    ]
    return create_df(spark, RESULT_FILE_SCHEMA, rows)


@pytest.fixture
def copied(published, lake):
    shutil.copytree(published.root, lake.root)
    return lake


@pytest.fixture
def redelivered(spark, copied):
    redelivery.land_result_files(copied, result_files(spark, FILES))
    return copied


def test_upsert_keeps_latest_record_and_is_idempotent(spark, redelivered):
    redelivery.upsert_redeliveries(redelivered)
    changes_df = redelivery.merged_results(redelivered).filter("action != 'kept'")
    assert_same_rows(
        changes_df.select(
            "entity_id", "observed_rate", "mean_score", "action", "delivery_file"
        ),
        [
            ("1100015", 4.0, None, "updated", "b.csv"),
            ("1100015", 6.0, 750.0, "updated", "c.csv"),
            ("1100023", 42.0, 750.0, "confirmed", "a.csv"),
            ("1200013", 5.0, 750.0, "inserted", "b.csv"),
        ],
    )
    assert_same_rows(
        redelivery.unused_records(redelivered),
        [
            ("a.csv", 3, "too_many_cells"),
            ("c.csv", 2, "null_year"),
            ("c.csv", 3, "unknown_segment"),
        ],
    )
    overlong_df = redelivery.read_quarantined(redelivered, redelivery.OVERLONG_TABLE)
    assert collect_rows(overlong_df, "record") == [("1100023,2025,2,3,4,2,750",)]

    merged_rows = collect_rows(redelivered.silver("entity_result").read())
    assert len(merged_rows) == 37
    redelivery.land_result_files(redelivered, result_files(spark, FILES))
    assert redelivery.read_landed_records(redelivered).count() == 9
    redelivery.upsert_redeliveries(redelivered)
    assert_same_rows(redelivered.silver("entity_result").read(), merged_rows)
    file_count = len(get_parquet_mtimes(redelivered.path("silver")))
    assert collect_rows(layer_volume(redelivered, ["silver"]), "file_count") == [
        (file_count,)
    ]


def test_refresh_matches_full_rebuild_and_skips_unaffected_partitions(
    spark, redelivered
):
    areas = build_area_dimension(spark)
    mart = TARGET_VS_RESULT.table(redelivered)
    mtimes_before = get_parquet_mtimes(mart.path)
    redelivery.upsert_redeliveries(redelivered)
    integrate_levels(redelivered)
    rebuilt_rows = collect_rows(
        TARGET_VS_RESULT.build(redelivered.silver_tables(), areas)
    )
    for _ in range(2):
        redelivery.refresh_target_mart(redelivered, areas)
        assert_same_rows(mart.read(), rebuilt_rows)
    unchanged_files = mtimes_before.items() & get_parquet_mtimes(mart.path).items()
    assert {path.parent.name for path, _ in unchanged_files} == {
        "year=2023",
        "year=2024",
    }


def test_refresh_retry_restores_partition_lost_in_final_swap(spark, redelivered):
    areas = build_area_dimension(spark)
    mart = TARGET_VS_RESULT.table(redelivered)
    redelivery.upsert_redeliveries(redelivered)
    redelivery.refresh_target_mart(redelivered, areas)
    refreshed_rows = collect_rows(mart.read())
    mart.overwrite(materialize(mart.read().filter("year != 2025")))
    redelivery.refresh_target_mart(redelivered, areas)
    assert_same_rows(mart.read(), refreshed_rows)


def test_out_of_order_deliveries_match_single_delivery(
    spark, published, redelivered, tmp_path
):
    areas = build_area_dimension(spark)
    incremental_lake = Lake(spark, str(tmp_path / "piecemeal"))
    shutil.copytree(published.root, incremental_lake.root)
    for prefixes in ("b", "ac", "z"):
        files = {key: lines for key, lines in FILES.items() if key[0][0] in prefixes}
        redelivery.land_result_files(incremental_lake, result_files(spark, files))
        redelivery.upsert_redeliveries(incremental_lake)
    redelivery.upsert_redeliveries(redelivered)
    for lake in (incremental_lake, redelivered):
        redelivery.refresh_target_mart(lake, areas)

    assert redelivery.read_landed_records(incremental_lake).count() == 9
    for view in (redelivery.merged_results, redelivery.unused_records):
        assert_same_rows(view(incremental_lake), collect_rows(view(redelivered)))
    mart_dfs = [
        TARGET_VS_RESULT.table(lake).read() for lake in (incremental_lake, redelivered)
    ]
    assert_same_rows(mart_dfs[0], collect_rows(mart_dfs[1]))


def test_out_of_range_rate_blocks_publication_until_withheld(spark, copied):
    def run_redelivery(files, **options):
        files_df = result_files(spark, files)
        areas = build_area_dimension(spark)
        return redelivery.redeliver(
            copied, files_df, areas, default_suite(), **options
        ).published

    gold_mtimes = get_parquet_mtimes(copied.path("gold"))
    lines = [
        "1100015,2025,2,3,999,750",
        "1100023,2024,2,3,40.5,750",
        "1100023,3000,2,3,-1,750",
    ]
    assert not run_redelivery({("a.csv", 1): lines})
    assert get_parquet_mtimes(copied.path("gold")) == gold_mtimes

    assert run_redelivery({}, withhold=True)
    mart_df = copied.gold("entity_indicator").read().filter("segment_code = 3")
    rates = {
        row[:2]: row[2] for row in collect_rows(mart_df, "entity_id", "year", "rate")
    }
    assert (rates["1100015", 2025], rates["1100023", 2024], len(rates)) == (
        67.0,
        40.5,
        12,
    )
    assert_same_rows(
        copied.report(redelivery.WITHHELD_TABLE).read().select("year", "rule"),
        [(2025, "out_of_range"), (2025, "pool_outside"), (3000, "out_of_range")],
    )


def test_split_records_round_trips_quoted_csv_fields(spark):
    rng = random.Random(13)
    files, expected = [], []
    for file_no in range(200):
        rows = [
            ["".join(rng.choices('a", \\é\t\r\n', k=rng.randint(0, 5))) for _ in "xyz"]
            for _ in range(10)
        ]
        rows[0][0] = '""long, ' * 50_000 * (file_no == 0)
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerows(["xyz", *rows])
        files.append((file_no, buffer.getvalue()))
        expected += [
            (file_no, position, *row) for position, row in enumerate(rows, start=1)
        ]
    records_df = split_records(
        create_df(spark, "file bigint, csv_text string", files), list("xyz")
    )
    assert_same_rows(records_df.drop("record", "overlong"), expected)
