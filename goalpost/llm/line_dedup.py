"""Deduplicate lines shared by many documents, using an incrementally built index.

The index is organized as levels of sorted runs, like an LSM tree. A run is a Parquet table of line
hashes, bucketed and sorted by hash, with each line's document count and largest document id. All
runs use the same bucketing, so a batch can be merge-joined against them without shuffling any run.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalpost.llm.arrays import iter_text_slices
from goalpost.llm.corpus import (
    select_texts_with_id,
    join_on_doc_id,
    unique_column_name,
    map_text_batches,
)
from goalpost.llm.journal import CommitLog
from goalpost.operators.joins import balanced_join
from goalpost.operators.rows import union_all
from goalpost.sources.reports import create_empty_df
from goalpost.sources.scratch import materialize, new_scratch_path
from goalpost.sources.table import Table

_RUN_SCHEMA = "line_hash binary, n_docs long, keeper long"
_WHITESPACE = string.whitespace.encode()


def _normalize_line(line: bytes) -> bytes:
    """Strip leading and trailing ASCII whitespace and lowercase ASCII letters."""
    return line.strip(_WHITESPACE).lower()


@dataclass(frozen=True)
class LineIndex:
    """An incremental index of document lines, stored at ``path``.

    A line is a duplicate if its normalized form has at least ``min_chars`` code points and appears
    in at least ``min_docs`` documents. Level 0 has one run per batch and each higher level has a
    single run. Level n is compacted into the next once it holds ``growth ** (n + 1)`` batches.
    """

    spark: SparkSession
    path: str
    min_docs: int = 5
    min_chars: int = 40
    growth: int = 3

    def hash_lines(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a 128-bit ``line_hash`` per normalized line meeting ``min_chars``."""
        min_chars = self.min_chars

        def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_text_slices(batch["text"]):
                    hashes = [
                        [
                            xxhash.xxh3_128_digest(key)
                            for key in dict.fromkeys(
                                map(_normalize_line, text.split(b"\n"))
                            )
                            if len(key.decode()) >= min_chars
                        ]
                        for text in batch["text"][row_slice]
                        .cast(pa.binary())
                        .to_pylist()
                    ]
                    columns = [
                        batch["doc_id"][row_slice],
                        pa.array(hashes, pa.list_(pa.binary())),
                    ]
                    yield pa.record_batch(columns, ["doc_id", "hashes"])

        doc_hashes = select_texts_with_id(docs).mapInArrow(
            hash_batches, "doc_id long, hashes array<binary>"
        )
        return doc_hashes.select("doc_id", F.explode("hashes").alias("line_hash"))

    def add(self, batch_id: str, line_hashes: DataFrame) -> bool:
        """Index a batch of ``hash_lines`` output; its documents must not be in an earlier batch.

        The batch is anti-joined with each run to drop lines that the run already records as
        duplicates with a larger document id. The remaining entries are written as a new run.
        Idempotent: returns False and changes nothing if ``batch_id`` is already committed.
        """
        state = self._state()
        if batch_id in state["batches"]:
            return False
        new_entries = (
            line_hashes.groupBy("line_hash")
            .agg(
                F.count_distinct("doc_id").alias("n_docs"),
                F.max("doc_id").alias("keeper"),
            )
            .repartition(state["buckets"], "line_hash")
        )
        for run in state["runs"]:
            duplicates = self._read(run, state).filter(F.col("n_docs") >= self.min_docs)
            duplicates = duplicates.select(
                F.col("line_hash").alias("known"), F.col("keeper").alias("by")
            )
            is_redundant = F.expr("line_hash = known AND keeper <= by")
            new_entries = new_entries.join(
                duplicates.hint("merge"), is_redundant, "left_anti"
            )
        runs = [*state["runs"], self._write(new_entries, state, level=0, batches=1)]
        CommitLog(self.spark, self.path).commit(
            state, batch_id, runs=self._compacted(runs, state)
        )
        return True

    def runs(self) -> list[dict]:
        """List active runs with their ``folder`` and ``level``; other run folders may be deleted."""
        return self._state()["runs"]

    def repeated(self) -> DataFrame:
        """Return each duplicate line's ``line_hash`` and ``keeper``, its largest document id."""
        state = self._state()
        merged = self._merged(state["runs"], state)
        return merged.filter(F.col("n_docs") >= self.min_docs).drop("n_docs")

    def remove_repeats(self, docs: DataFrame, line_hashes: DataFrame) -> DataFrame:
        """Remove duplicate lines from ``text``, except in each line's ``keeper`` document.

        ``line_hashes`` is the ``hash_lines`` output for ``docs``. Adds ``n_lines``, the line count
        before removal, and ``n_dropped``.
        """
        drop_hashes_col = unique_column_name()
        hashes_to_drop = (
            balanced_join(
                line_hashes,
                materialize(self.repeated()),
                ["line_hash"],
                null_safe=False,
            )
            .filter("doc_id != keeper")
            .groupBy("doc_id")
            .agg(F.collect_set("line_hash").alias(drop_hashes_col))
        )
        joined = join_on_doc_id(docs, materialize(hashes_to_drop), "left")
        schema = "text string, n_lines long, n_dropped long"
        return map_text_batches(
            joined, _remove_lines, schema, beside=[drop_hashes_col]
        ).drop(drop_hashes_col)

    def _state(self) -> dict:
        thresholds = {"min_docs": self.min_docs, "min_chars": self.min_chars}
        n_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        state = {"rule": thresholds, "buckets": n_buckets, "runs": []}
        state.update(CommitLog(self.spark, self.path).latest())
        if state["rule"] != thresholds:
            raise ValueError(f"the index at {self.path} was built with {state['rule']}")
        return state

    def _compacted(self, runs: list[dict], state: dict) -> list[dict]:
        """Compact all full levels into the first level with spare capacity, in a single pass."""

        def count_batches_up_to(level: int) -> int:
            return sum(run["batches"] for run in runs if run["level"] <= level)

        level = 0
        while count_batches_up_to(level) >= self.growth ** (level + 1):
            level += 1
        if level == 0:
            return runs
        merged = self._merged([run for run in runs if run["level"] <= level], state)
        higher_runs = [run for run in runs if run["level"] > level]
        return [
            *higher_runs,
            self._write(merged, state, level, count_batches_up_to(level)),
        ]

    def _merged(self, runs: Sequence[dict], state: dict) -> DataFrame:
        if not runs:
            return create_empty_df(self.spark, _RUN_SCHEMA)
        # The per-run aggregation changes no rows but works around a Spark 4.1 issue: a union of raw
        # bucketed scans is planned as bucketed but executed file by file, which would leave equal
        # hashes in different partitions.
        return _aggregate_entries(
            union_all(_aggregate_entries(self._read(run, state)) for run in runs)
        )

    # Spark only tracks bucketing in its catalog, so each run is registered as an external table for
    # the duration of the call. Dropping an external table does not delete its files.

    def _write(self, entries: DataFrame, state: dict, level: int, batches: int) -> dict:
        folder = CommitLog.fresh_folder(f"level-{level}")
        table_name = f"line_run_{uuid4().hex}"
        writer = entries.write.bucketBy(state["buckets"], "line_hash").sortBy(
            "line_hash"
        )
        writer.saveAsTable(table_name, "parquet", path=f"{self.path}/{folder}")
        self.spark.sql(f"DROP TABLE {table_name}")
        return {"folder": folder, "level": level, "batches": batches}

    def _read(self, run: dict, state: dict) -> DataFrame:
        table_name = f"line_run_{uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
            f"SORTED BY (line_hash) INTO {state['buckets']} BUCKETS LOCATION {{folder}}",
            folder=f"{self.path}/{run['folder']}",
        )
        entries = self.spark.table(table_name)
        self.spark.sql(f"DROP TABLE {table_name}")
        return entries


def _aggregate_entries(entries: DataFrame) -> DataFrame:
    aggregates = [F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")]
    return entries.groupBy("line_hash").agg(*aggregates)


def _remove_lines(texts: pa.Array, unwanted: pa.Array) -> list[list]:
    cleaned_texts = []
    line_counts = []
    drop_counts = []
    for text, hashes in zip(texts.cast(pa.binary()).to_pylist(), unwanted.to_pylist()):
        retained_lines = lines = text.split(b"\n")
        if hashes := set(hashes or ()):
            retained_lines = [
                line
                for line in lines
                if xxhash.xxh3_128_digest(_normalize_line(line)) not in hashes
            ]
        cleaned_texts.append(b"\n".join(retained_lines))
        line_counts.append(len(lines))
        drop_counts.append(len(lines) - len(retained_lines))
    return [cleaned_texts, line_counts, drop_counts]


def deduplicate_lines(
    docs: DataFrame, batches: int = 4, **index_options: int
) -> DataFrame:
    """Index a corpus in ``batches`` and remove its duplicate lines; see ``LineIndex``.

    The batch count controls the size of each merge and does not affect the result. Text is split
    on line feeds; null or empty text counts as one empty line and is returned as ''. Rows with the
    same id count as one document. Rows with a null id are not indexed and keep all their lines.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, new_scratch_path(spark, "line-index"), **index_options)
    staging_table = Table(spark, new_scratch_path(spark, "lines"), partition_by="batch")
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    staging_table.overwrite(index.hash_lines(docs).withColumn("batch", batch))
    line_hashes = staging_table.read()
    for batch_number in range(batches):
        index.add(
            f"batch-{batch_number}", line_hashes.filter(F.col("batch") == batch_number)
        )
    return index.remove_repeats(docs, line_hashes.drop("batch"))
