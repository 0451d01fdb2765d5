"""Run a streaming query until its source is exhausted or idle."""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goalpost.operators.rows import last_per_key
from goalpost.sources.live_table import LiveTable

POLL_SECONDS = 0.5

BatchHandler = Callable[[DataFrame, int], None]

# Settings for streams with large state: keep it off-heap and checkpoint only the changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, Spark polls an idle source 100 times per second.
_POLLING_SETTINGS = {"spark.sql.streaming.pollingDelay": f"{POLL_SECONDS * 1000:.0f}ms"}


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    idle_seconds: float | None = None,
    stop: Event | None = None,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Pass each micro-batch's new or changed rows to ``handler``, resuming from ``checkpoint``.

    By default the query stops after processing all available data. With ``idle_seconds`` it runs
    until the source has been idle for that long (0 disables the timeout) or ``stop`` is set.
    Offsets are committed after ``handler`` returns, so a crash replays the last batch with the
    same batch number and ``handler`` must be idempotent. ``settings`` apply to this query unless
    they are already set on the session.
    """

    def start_query(**trigger) -> StreamingQuery:
        writer = stream.writeStream.outputMode("update").foreachBatch(handler)
        with _apply_default_settings(
            stream.sparkSession, {**_POLLING_SETTINGS, **(settings or {})}
        ):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint)

    if idle_seconds is not None:
        query = start_query(processingTime="0 seconds")
        try:
            _wait_until_idle(query, idle_seconds, stop or Event())
        finally:
            query.stop()
    # This also completes a batch that began just as the idle query was stopped.
    query = start_query(availableNow=True)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stream_to_live_table(
    table: LiveTable,
    stream: DataFrame,
    transform: Callable[[DataFrame, int], DataFrame] = lambda batch, _: batch,
    idle_seconds: float | None = None,
) -> DataFrame:
    """Append each transformed batch to a live table exactly once and return the table's rows."""

    def append_once(batch: DataFrame, batch_no: int) -> None:
        if batch_no <= table.position():
            # A replayed batch must still be evaluated so that Spark updates its state store.
            batch.count()
        else:
            table.append(transform(batch, batch_no), batch_no)

    run_stream(stream, append_once, f"{table.path}/_checkpoint", idle_seconds)
    return table.read()


def upsert_stream_by_key(
    path: str,
    aggregate: DataFrame,
    key: Sequence[str],
    idle_seconds: float | None = None,
) -> DataFrame:
    """Upsert a streaming aggregation's changed rows by ``key`` into the table at ``path``."""

    def add_batch_no(batch: DataFrame, batch_no: int) -> DataFrame:
        return batch.withColumn("_batch", F.lit(batch_no).cast("long"))

    keep_latest = partial(last_per_key, key=key, order=["_batch"])
    table = LiveTable(
        aggregate.sparkSession, path, add_batch_no(aggregate, 0).schema, keep_latest
    )
    return stream_to_live_table(table, aggregate, add_batch_no, idle_seconds).drop(
        "_batch"
    )


def _wait_until_idle(query: StreamingQuery, idle_seconds: float, stop: Event) -> None:
    last_offsets, idle_since = None, time.monotonic()
    while not query.awaitTermination(POLL_SECONDS / 5):
        progress = query.lastProgress
        end_offsets = progress and [source.endOffset for source in progress.sources]
        has_advanced = end_offsets != last_offsets
        is_busy = not progress or query.status["isDataAvailable"]
        if stop.is_set() and (has_advanced or not is_busy):
            return
        if has_advanced or is_busy:
            last_offsets = end_offsets
            idle_since = time.monotonic()
        elif 0 < idle_seconds <= time.monotonic() - idle_since:
            return


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not set on the session; a query copies them when it starts."""
    missing_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in missing_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in missing_keys:
            spark.conf.unset(name)
