"""Tests that lines are deduplicated regardless of how the documents are batched."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from goalpost import duckdb_sql
from goalpost.llm.journal import CommitLog
from goalpost.llm.line_dedup import LineIndex, deduplicate_lines
from goalpost.llm.queries import repeated_line_removal
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, load_texts
from tests.support import (
    assert_same_rows,
    get_parquet_mtimes,
    create_df,
    get_query_plan,
    collect_rows,
)

FOOTER_LINE = "a footer that is exactly forty long, see"


def test_query_matches_duckdb_reference(spark, tmp_path):
    rng = random.Random(0)
    lines = [
        FOOTER_LINE,
        f"\t{FOOTER_LINE.upper()}\r",
        FOOTER_LINE[1:],
        "é" * 39,
        "é" * 40,
        "É" * 40,
        f" {FOOTER_LINE}",
        "",
    ]
    lines += [generate_text(10, seed) for seed in range(60)]
    random_texts = [
        "\n".join(rng.choices(lines, k=rng.randint(1, 6))) for _ in range(100)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "\n".join(lines * 500),
        *random_texts,
        *load_texts().values(),
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    statement = duckdb_sql.load_statement("repeated_line_removal")
    expected = duckdb.from_arrow(table).query("documents", statement)
    assert_same_rows(repeated_line_removal(spark, str(tmp_path)), expected.fetchall())


def test_document_frequency_ignores_duplicate_rows_and_null_ids(spark):
    rare_line = FOOTER_LINE[::-1]
    rows = [
        (1, f"{FOOTER_LINE}\nown\n{FOOTER_LINE}"),
        (2, f"{FOOTER_LINE}\n{FOOTER_LINE}"),
        (None, f"{FOOTER_LINE}\n{rare_line}"),
    ]
    rows += [(0, rare_line), (0, rare_line), (0, FOOTER_LINE), (3, None)]
    docs = create_df(spark, "doc_id long, text string", rows).selectExpr(
        "*", "'x' n_lines", "7 keeper"
    )
    assert_same_rows(
        deduplicate_lines(docs, batches=1, min_docs=2),
        [
            (1, "own", 3, 7, 2),
            (2, f"{FOOTER_LINE}\n{FOOTER_LINE}", 2, 7, 0),
            (None, f"{FOOTER_LINE}\n{rare_line}", 2, 7, 0),
            *[(0, rare_line, 1, 7, 0)] * 2,
            (0, "", 1, 7, 1),
            (3, "", 1, 7, 0),
        ],
    )
    assert deduplicate_lines(docs.limit(0), batches=1).isEmpty()


def test_runs_are_sorted_compacted_by_level_and_omit_redundant_entries(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), min_docs=2, growth=2)

    def add_batch(doc_id):
        unique_lines = [generate_text(9, f"{doc_id}/{i}") for i in range(9)]
        docs = documents(spark, {doc_id: "\n".join([FOOTER_LINE, *unique_lines])})
        index.add(f"batch {doc_id}", index.hash_lines(docs))
        return [run["level"] for run in index.runs()]

    def read_hashes_by_file(run):
        files = get_parquet_mtimes(tmp_path / run["folder"])
        return [pq.read_table(file)["line_hash"].to_pylist() for file in files]

    assert [add_batch(doc_id) for doc_id in (7, 6, 5)] == [[0], [1], [1, 0]]
    assert [sum(map(len, read_hashes_by_file(run))) for run in index.runs()] == [19, 9]
    assert collect_rows(index.repeated(), "keeper") == [(7,)]
    assert add_batch(9) == [2]
    assert collect_rows(index.repeated(), "keeper") == [(9,)]
    assert all(
        hashes == sorted(hashes) for hashes in read_hashes_by_file(index.runs()[0])
    )


def test_batch_merge_does_not_shuffle_existing_run(spark, tmp_path, monkeypatch):
    index = LineIndex(spark, str(tmp_path))
    plans = []
    original_write = LineIndex._write

    def spy_write(self, entries, *args, **kwargs):
        plans.append(get_query_plan(entries, "simple"))
        return original_write(self, entries, *args, **kwargs)

    monkeypatch.setattr(LineIndex, "_write", spy_write)
    for doc_id in range(2):
        index.add(
            str(doc_id), index.hash_lines(documents(spark, {doc_id: FOOTER_LINE}))
        )
    assert "SortMergeJoin" in plans[1] and "LeftAnti" in plans[1]
    assert plans[1].count("Exchange") == plans[0].count("Exchange")


def test_batch_replay_is_idempotent_after_failed_commit(spark, tmp_path, monkeypatch):
    index = LineIndex(spark, str(tmp_path), min_docs=2)
    lines = index.hash_lines(documents(spark, [FOOTER_LINE]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CommitLog, "commit", lambda *_, **__: 1 / 0)
        index.add("only", lines)
    assert [index.add("only", lines) for _ in range(2)] == [True, False]
    assert index.repeated().isEmpty()
    with pytest.raises(ValueError, match="built with"):
        LineIndex(spark, str(tmp_path), min_docs=3).repeated()
