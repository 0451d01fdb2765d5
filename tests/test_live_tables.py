"""Tests that streaming tables are unaffected by micro-batch boundaries, restarts and retries."""

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from goalpost.plans.from_exports import load_silver
from goalpost.sources import topic
from goalpost.sources.exports import Exports
from goalpost.sources.live_table import LiveTable
from goalpost.streaming import activity, health, live_tables
from goalpost.streaming.runner import run_stream
from tests.support import get_parquet_mtimes, collect_rows

# Maps each SQL statement name to a callable that runs its streaming job, given a feed, the silver
# tables, areas and an output path.
JOBS = {
    "stream_dedup_updates": lambda feed, silver, areas, path: live_tables.deduplicate(
        feed.update_stream(1), path
    ),
    "stream_upsert_results": lambda feed, silver, areas, path: live_tables.upsert_results(
        feed.update_stream(1), silver["entity_result"], path
    ),
    "stream_target_status": lambda feed, silver, areas, path: live_tables.track_target_status(
        feed.update_stream(1), silver["entity_target"], areas, path
    ),
    "stream_rate_jump_alerts": lambda feed, silver, areas, path: live_tables.alert_on_jumps(
        feed.update_stream(1), path
    ),
    "stream_area_weekly_windows": lambda feed, silver, areas, path: activity.rolling_area_windows(
        feed.update_stream(1), areas, path
    ),
    "stream_update_sessions": lambda feed, silver, areas, path: activity.track_sessions(
        feed.update_stream(1), path
    ),
    "stream_reject_monitor": lambda feed, silver, areas, path: health.monitor_rejects(
        feed.topic().stream(1), path
    ),
}


def write_feed_file(feed_dir, name, file_index, table):
    """Write a feed file with a fixed mtime, since streams read files in modification time order."""
    path = feed_dir / f"{name}.parquet" / f"{file_index}.parquet"
    path.parent.mkdir(exist_ok=True)
    pq.write_table(table, path)
    os.utime(path, (1000 + file_index, 1000 + file_index))


def write_feed_batches(source_dir, feed_dir, *batch_ids):
    for name in ("landed_updates", "topic_lines"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        batch_size = len(table) // 3 + 1
        for batch_id in batch_ids:
            write_feed_file(
                feed_dir, name, batch_id, table.slice(batch_id * batch_size, batch_size)
            )


def fail_after_second_call(monkeypatch, target, method_name):
    """Patch a method to raise after its second call completes, before the checkpoint commits."""
    original, calls = getattr(target, method_name), []

    def failing_wrapper(*args, **kwargs):
        calls.append(original(*args, **kwargs))
        if len(calls) == 2:
            raise OSError("crash")

    monkeypatch.setattr(target, method_name, failing_wrapper)


def test_upsert_writes_only_current_batch_rows_regardless_of_file_age(
    spark, awkward, tmp_path
):
    def run():
        feed = Exports(spark, str(tmp_path))
        result_df = load_silver(spark, awkward)["entity_result"]
        current_df = live_tables.upsert_results(
            feed.update_stream(), result_df, str(tmp_path / "table")
        )
        return current_df.count(), get_parquet_mtimes(tmp_path / "table")

    updates = pq.read_table(f"{awkward}/landed_updates.parquet").drop_null()
    write_feed_file(tmp_path, "landed_updates", 400 * 24 * 3600, updates)
    rows_before, files_before = run()
    year_index = updates.column_names.index("ano")
    write_feed_file(
        tmp_path,
        "landed_updates",
        0,
        updates[:10].set_column(year_index, "ano", [range(10)]),
    )
    rows_after, files_after = run()
    new_files = files_after.keys() - files_before.keys()
    assert rows_after - rows_before == 10
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 10
    assert len({file.parent for file in new_files}) == 2 and run() == (
        rows_after,
        files_after,
    )


def test_deduplication_state_store_excludes_payload(
    spark, awkward, tmp_path, configure
):
    live_tables.deduplicate(Exports(spark, awkward).update_stream(), str(tmp_path))
    for name, value in live_tables.ROCKSDB_STATE_SETTINGS.items():
        configure(name, value)
    state_df = spark.read.load(f"{tmp_path}/_checkpoint", "statestore")
    assert {dtype for _, dtype in state_df.select("value.*").dtypes} == {"timestamp"}


def test_large_unsorted_export_streams_in_ordered_bounded_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(topic, "BYTES_PER_BATCH", 300_000)
    unsorted_df = spark.range(300_000, numPartitions=2).selectExpr(
        "id * 7 % 300000 AS arrival_no"
    )
    unsorted_df.write.parquet(f"{tmp_path}/landed_updates.parquet")
    batches = []
    stream = Exports(spark, str(tmp_path)).updates_in_arrival_order()
    checkpoint_dir = f"{tmp_path}/position"
    run_stream(
        stream,
        lambda df, _: batches.append(collect_rows(df, "arrival_no")),
        checkpoint_dir,
    )
    assert len(batches) > 1
    assert [arrival_no for batch in batches for (arrival_no,) in sorted(batch)] == list(
        range(300_000)
    )


def test_invalid_updates_are_quarantined(spark, awkward, tmp_path):
    exports = Exports(spark, awkward)
    result_df = load_silver(spark, awkward)["entity_result"]
    live_tables.upsert_results(exports.update_stream(), result_df, str(tmp_path))
    invalid_df = exports.updates().filter(
        "year + segment_code IS NULL OR published_at IS NULL"
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "set_aside"))
    assert (
        sorted(collect_rows(quarantined_df, "arrival_no"))
        == collect_rows(invalid_df, "arrival_no")
        != []
    )


def test_late_update_merges_sessions_across_month_boundary(spark, tmp_path):
    batches = (
        ["2028-06-30T23:40Z", "2028-07-01T00:40Z"],
        ["2028-07-01T00:10Z"],
        [None],
    )
    counts = []
    for batch_id, timestamps in enumerate(batches):
        published_at = pa.array(timestamps, pa.string()).cast(pa.timestamp("us", "UTC"))
        updates = pa.table(
            {
                "publicado_em": published_at,
                "id_municipio": ["0100001"] * len(timestamps),
            }
        )
        write_feed_file(tmp_path, "landed_updates", batch_id, updates)
        stream = Exports(spark, str(tmp_path)).update_stream()
        counts.append(
            collect_rows(
                activity.track_sessions(stream, str(tmp_path / "table")), "updates"
            )
        )
    assert counts == [[(1,), (1,)], [(3,)], [(3,)]]


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_size(
    spark, tmp_path, monkeypatch
):
    counts = Counter({"third": 33_000, "just busy": 1000, "not busy": 499})
    counts.update(map(str, range(100_000 - counts.total())))
    entity_ids = list(counts.elements())
    for batch_id in range(4):
        write_feed_file(
            tmp_path,
            "landed_updates",
            batch_id,
            pa.table({"id_municipio": entity_ids[batch_id::4]}),
        )

    def run():
        stream = Exports(spark, str(tmp_path)).update_stream(1)
        return activity.track_busiest_entities(stream, str(tmp_path / "table"))

    fail_after_second_call(monkeypatch, LiveTable, "append")
    with pytest.raises(StreamingQueryException, match="crash"):
        run()
    heavy_hitters = collect_rows(run())
    assert {entity for entity, _, _ in heavy_hitters} == {"third", "just busy"}
    for entity, estimate, total in heavy_hitters:
        assert total == 100_000 and abs(estimate - counts[entity]) <= 100
