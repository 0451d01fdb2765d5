"""Tests for bronze CSV ingestion. The malformed values and records are synthetic."""

import random

import pytest
from pyspark.errors import SparkRuntimeException

from goalpost.plans import bronze, volume
from goalpost.sources.csv_files import read_csv_as_strings, write_csv
from tests.support import (
    assert_same_rows,
    get_parquet_mtimes,
    create_df,
    max_partition_fraction,
    collect_rows,
)

EDGE_CASE_CELLS = [
    *(
        "2024",
        "02024",
        " 2024",
        "2024\xa0",
        "other",
        "__HIVE_DEFAULT_PARTITION__",
        "../a=%20",
        "#",
    ),
    *(
        "a,b",
        '"',
        '""',
        'say "no"',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        " ",
        "２０２４",
        "x" * 9000,
    ),
]


def ingest_text(lake, tmp_path, text, name="source.csv"):
    (tmp_path / name).write_bytes(text.encode())
    (summary,) = bronze.ingest_sources(lake, {"source": str(tmp_path / name)})
    return summary, bronze.read_bronze(lake.bronze("source"))


def test_ingest_preserves_all_values_including_partition_column(spark, lake, tmp_path):
    rows = [(cell, cell) for cell in [*EDGE_CASE_CELLS, None]] * 50
    write_csv(create_df(spark, "ano string, note string", rows), str(tmp_path / "csv"))
    (summary,) = bronze.ingest_sources(lake, {"source": str(tmp_path / "csv")})
    bronze_df = bronze.read_bronze(lake.bronze("source"))
    assert summary["partitioned"] and summary["null_cells"] == 100
    assert bronze_df.columns == ["ano", "note", "_source_file", "_ingested_at"]
    assert_same_rows(bronze_df.select("ano", "note"), rows)
    assert bronze_df.select("_ingested_at").distinct().count() == 1


def test_csv_round_trip_preserves_random_values(spark, tmp_path):
    rng = random.Random(17)
    alphabet = 'a",\\ \t\r\n#\x00\xa0😀'
    rows = [
        tuple("".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(3))
        for _ in range(5000)
    ]
    write_csv(
        create_df(spark, "a string, b string, c string", rows), str(tmp_path / "csv")
    )
    assert_same_rows(read_csv_as_strings(spark, str(tmp_path / "csv")), rows)


def test_ingest_nulls_missing_markers_pads_short_records_and_adds_source_file(
    lake, tmp_path
):
    text = '\N{BOM}ano,id,note\r\n2024,007,"x""y"\r\nNA,"", NA\r\n\r\n2025,"a,b,c"\r\n'
    _, bronze_df = ingest_text(lake, tmp_path, text, name="a b+ç.csv")
    assert collect_rows(bronze_df.drop("_ingested_at")) == [
        ("2024", "007", 'x"y', "a b+ç.csv"),
        (None, None, " NA", "a b+ç.csv"),
        ("2025", "a,b,c", None, "a b+ç.csv"),
    ]


def test_read_splits_single_line_csv_and_preserves_quoted_newlines(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "10000")
    (tmp_path / "plain.csv").write_text("a,b\n" + '"x,""y",5" disk\n' * 5000)
    assert max_partition_fraction(read_csv_as_strings(spark, str(tmp_path))) < 0.2

    cells = ("x\r\ny", "p\nq\r")
    line_endings = {"unix.csv": "\n", "dos 1.csv": "\r\n", "mac.csv": "\r"}
    for name, eol in line_endings.items():
        (tmp_path / name).write_bytes(
            eol.join(["a,b", '"%s","%s"' % cells, "1,2", ""]).encode()
        )
    expected = [(*row, name) for name in line_endings for row in (cells, ("1", "2"))]
    assert_same_rows(
        read_csv_as_strings(spark, str(tmp_path), source_column="file"),
        [*expected, *[('x,"y', '5" disk', "plain.csv")] * 5000],
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_read_raises_on_record_with_too_many_fields(spark, tmp_path, multiline):
    (tmp_path / "long.csv").write_text("ano,rate\n2024,55\n2024,55,3\n")
    with pytest.raises(SparkRuntimeException, match="too many cells: 2024,55,3"):
        read_csv_as_strings(spark, str(tmp_path / "long.csv"), multiline).collect()


def test_each_load_selects_partitioning_and_overwrites_previous_load(lake, tmp_path):
    loads = (("ano", 1000, True), ("ano", 999, False), ("id", 1000, False))
    for header, row_count, partitioned in loads:
        years = [str(2021 + i % 2) for i in range(row_count)]
        summary, bronze_df = ingest_text(lake, tmp_path, "\n".join([header, *years]))
        parent_dirs = [
            path.parent.name for path in get_parquet_mtimes(lake.bronze("source").path)
        ]
        assert parent_dirs == (["ano=2021", "ano=2022"] if partitioned else ["source"])
        assert (summary["partitioned"], summary["row_count"]) == (
            partitioned,
            row_count,
        )
        assert bronze_df.count() == row_count


def test_large_table_without_year_column_is_written_in_parallel(spark, lake):
    bronze.adaptive_partition_write(
        spark.range(1000, numPartitions=4), lake.bronze("source")
    )
    assert len(get_parquet_mtimes(lake.root)) == 4


def test_missing_source_is_skipped_and_reported_sizes_match_files(lake, tmp_path):
    (tmp_path / "here.csv").write_text("ano\n2024\n")
    sources = bronze.find_sources(lake.spark, str(tmp_path), ["gone", "here"])
    summaries = bronze.ingest_sources(lake, sources)
    assert [summary["state"] for summary in summaries] == ["missing", "landed"]

    (size,) = [path.stat().st_size for path in get_parquet_mtimes(lake.root)]
    assert_same_rows(
        volume.compression_report(lake, sources, summaries),
        [("here", 1, False, 9 / 1024, size / 1024, 100 * (1 - size / 9))],
    )
    assert_same_rows(
        volume.layer_inventory(lake), [("bronze", 1, 1, 1, round(size / 1024, 1))]
    )


def test_ingest_raises_when_all_sources_or_required_sources_are_missing(lake, tmp_path):
    sources = {name: str(tmp_path / f"{name}.csv") for name in ("gone", "here")}
    with pytest.raises(FileNotFoundError, match="gone.csv, .*here.csv"):
        bronze.ingest_sources(lake, sources)
    (tmp_path / "here.csv").write_text("ano\n2024\n")
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        bronze.ingest_sources(lake, sources, require_all=True)
    assert not lake.bronze("here").exists()


def test_layer_inventory_is_empty_for_empty_lake(lake):
    assert volume.layer_inventory(lake).count() == 0
