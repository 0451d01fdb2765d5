"""Tests for stored tables, batch logs and the shared scratch directory."""

import re
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from goalpost.operators.rows import last_per_key
from goalpost.sources import files, live_table, scratch
from goalpost.sources.batch_log import BatchLog
from goalpost.sources.table import MissingTableError, Table, with_year_partition
from goalpost.streaming.compaction import compact
from tests.support import (
    assert_same_rows,
    get_parquet_mtimes,
    create_df,
    get_query_plan,
)

SCHEMA = "year bigint, name string, rate double"
ROWS = [(2023, "a", 1.0), (2024, "a", 2.0), (2024, "b", 3.0), (None, "c", 4.0)]


@pytest.fixture
def table(spark, tmp_path):
    stored_table = Table(spark, str(tmp_path / "table"), partition_by="year")
    assert stored_table.overwrite(create_df(spark, SCHEMA, ROWS)) == {"row_count": 4}
    return stored_table


def fail_manifest_write(monkeypatch):
    monkeypatch.setattr(files, "publish_text", Mock(side_effect=OSError("stopped")))


def test_partition_column_keeps_its_type_and_position(table):
    assert table.read().dtypes == [
        ("year", "bigint"),
        ("name", "string"),
        ("rate", "double"),
    ]
    assert_same_rows(table.read(), ROWS)


def test_overwrite_removes_existing_partitions_and_revisions(spark, table):
    table.revise(create_df(spark, SCHEMA, [(2025, "d", 5.0)]))
    assert table.overwrite(create_df(spark, SCHEMA, [])) == {"row_count": 0}
    assert table.read().count() == 0 and not get_parquet_mtimes(table.path)


def test_overwrite_rejects_non_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).overwrite(create_df(spark, SCHEMA, ROWS))
    assert (tmp_path / "notes.txt").exists()


def test_interrupted_overwrite_leaves_table_missing_and_can_be_retried(
    spark, table, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_manifest_write(patch)
        table.overwrite(create_df(spark, SCHEMA, ROWS))
    assert not table.exists()
    table.overwrite(create_df(spark, SCHEMA, ROWS))
    assert_same_rows(table.read(), ROWS)


def test_reading_missing_table_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(MissingTableError, match="nowhere"):
        Table(spark, str(tmp_path / "nowhere")).read()


def test_revisions_replace_add_and_empty_partitions(spark, table):
    mtimes_before = get_parquet_mtimes(table.path)
    table.revise(
        create_df(spark, SCHEMA, [(2024, "z", 9.0), (2025, "y", 8.0)]), position=0
    )
    table.revise(
        create_df(spark, SCHEMA, [(None, "x", 7.0)]), position=1, emptied=[2025]
    )
    assert_same_rows(
        table.read(), [(2023, "a", 1.0), (2024, "z", 9.0), (None, "x", 7.0)]
    )
    assert table.position() == 1
    assert mtimes_before.items() <= get_parquet_mtimes(table.path).items()
    assert table.superseded() == [f"{table.path}/_revisions/_revision=1/year=2025"]
    assert_same_rows(table.read(revised=False), ROWS)


def test_out_of_range_years_share_one_partition_and_round_trip(spark, table):
    rows = [
        *ROWS,
        *((year, "odd", 0.0) for year in (-1, 0, 2**63 - 1, *range(3000, 3300))),
    ]
    table.overwrite(with_year_partition(create_df(spark, SCHEMA, rows)))
    assert len({path.parent for path in get_parquet_mtimes(table.path)}) == 4
    assert_same_rows(Table(spark, table.path).read(), rows)
    assert_same_rows(
        table.read().filter("year IN (2023, 3001)"), [ROWS[0], (3001, "odd", 0.0)]
    )
    assert re.search(
        r"PartitionFilters: .*= 2023",
        get_query_plan(table.read().filter("year = 2023")),
    )


def test_interrupted_revision_leaves_table_unchanged(spark, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_manifest_write(patch)
        table.revise(create_df(spark, SCHEMA, [(2023, "lost", 0.0)]))
    assert_same_rows(table.read(), ROWS)
    table.revise(create_df(spark, SCHEMA, [(2026, "new", 0.0)]))
    assert_same_rows(table.read(), [*ROWS, (2026, "new", 0.0)])


def test_revision_with_row_count_mismatch_is_not_published(spark, table):
    with pytest.raises(RuntimeError, match="holds 1 rows, not 2"):
        table.revise(create_df(spark, SCHEMA, ROWS[1:2]), expected_rows=2)
    assert_same_rows(table.read(), ROWS)


def test_live_table_keeps_latest_row_per_key_and_merges_runs(
    spark, tmp_path, monkeypatch
):
    def get_latest_records(df):
        return last_per_key(df, ["year", "name"], ["rate"])

    monkeypatch.setattr(live_table, "RUNS_PER_MERGE", 2)
    initial_df = create_df(spark, SCHEMA, ROWS)
    live = live_table.LiveTable(
        spark, str(tmp_path), initial_df.schema, get_latest_records
    )
    assert (
        live.read().isEmpty()
        and live.append(initial_df, 0)
        and not live.append(initial_df, 0)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_manifest_write(patch)
        live.append(create_df(spark, SCHEMA, [(2023, "lost", 0.0)]), 1)
    for batch_no, change in enumerate(
        [(2024, "a", 1.5), (2024, "b", 9.0), (None, "d", 1.0)], 1
    ):
        live.append(create_df(spark, SCHEMA, [change]), batch_no)
    assert_same_rows(
        live.read(), [*ROWS[:2], (2024, "b", 9.0), ROWS[3], (None, "d", 1.0)]
    )
    assert {Path(file).parent.name for file in live.read().inputFiles()} == {
        "batches=0-3-2"
    }
    assert len(live.superseded()) == 6


def test_compaction_is_atomic_incremental_and_idempotent(spark, tmp_path, monkeypatch):
    log = BatchLog(spark, str(tmp_path / "log"), "at timestamp, name string")
    rows = [
        (datetime(2028, month, 30, 23), name)
        for month in (6, 7)
        for name in ("a", "a", None)
    ]
    for batch_no, row in enumerate(rows):
        log.append(create_df(spark, log.schema, [row]), batch_no)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_manifest_write(patch)
        compact(log, "at")
    assert_same_rows(log.read(), rows)

    assert len(compact(log, "at")) == 6
    assert compact(log, "at") == []
    june_file, _ = sorted(log.read().inputFiles())

    late_row = (datetime(2028, 7, 1), "late")
    for _ in range(2):
        log.append(create_df(spark, log.schema, [late_row]), 6)
    assert_same_rows(log.read(), [*rows, late_row])
    Path(log.path, "batch=0000000007", "_temporary").mkdir(parents=True)
    assert len(compact(log, "at")) == 1
    assert_same_rows(log.read(), [*rows, late_row])
    assert len(log.read().inputFiles()) == 2 and june_file in log.read().inputFiles()
    assert log.uncompacted() == ["batch=0000000007"]


def test_scratch_path_uses_configured_shared_directory():
    session = Mock()
    session.conf.get.return_value = "hdfs://shared/work/"
    assert scratch.new_scratch_path(session, "step").startswith(
        "hdfs://shared/work/step-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_directory(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)
