"""Test that each pipeline stage removes only the content it targets. All documents are synthetic."""

import os

import sentencepiece

import corpus_pipeline
from goalpost.llm.queries import PIECE_MODEL
from goalpost.sources.scratch import materialize
from tests.llm.samples import DOCUMENT_SCHEMA, generate_text
from tests.support import assert_same_rows, create_df, collect_rows

FOOTER = generate_text(12, "footer")
ITEM = generate_text(25, "item")


def write_tables(spark, data_dir, texts):
    rows = [
        (doc_id, text, "en", None, text and len(text) or 0) for doc_id, text in texts
    ]
    labels = [(doc_id, 1, int("xqwerk" in (text or ""))) for doc_id, text in texts[:60]]
    extra_columns = [
        "'own' AS toxic",
        "1 AS n_dropped",
        "2 AS original",
        "3 AS kept",
        "4 AS item_id",
    ]
    tables = {
        "documents": create_df(spark, DOCUMENT_SCHEMA, rows).selectExpr(
            "*", *extra_columns
        ),
        "labels": create_df(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": create_df(
            spark, "item_id long, text string", [(0, ITEM)] if texts else []
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"]


def test_each_stage_produces_expected_rows(spark, tmp_path):
    toxic = [
        (doc_id, f"xqwerk {generate_text(50, doc_id)} xqwerk")
        for doc_id in range(1, 80, 2)
    ]
    clean = [(doc_id, generate_text(50, doc_id)) for doc_id in range(0, 80, 2)]
    with_footer = [
        (doc_id, f"{generate_text(50, doc_id)}\n{FOOTER}") for doc_id in range(100, 105)
    ]
    duplicates = [(200, generate_text(50, 0)), (201, f"{generate_text(50, 2)} more")]
    contaminated = [(300, f"{generate_text(40, 300)} {ITEM}")]
    edge_cases = [
        (400, None),
        (401, ""),
        (None, generate_text(50, 0)),
        (402, generate_text(20_000, 402)),
        clean[5],
    ]
    texts = [
        *sorted(toxic + clean),
        *with_footer,
        *duplicates,
        *contaminated,
        *edge_cases,
    ]
    docs = input_docs = write_tables(spark, tmp_path, texts)

    trimmed = [
        *((doc_id, generate_text(50, doc_id)) for doc_id in range(100, 104)),
        with_footer[-1],
    ]
    remaining_by_stage = [
        with_footer + duplicates + contaminated,
        trimmed + duplicates + contaminated,
        trimmed + contaminated,
        trimmed,
    ]
    for (_, stage), remaining in zip(corpus_pipeline.STAGES, remaining_by_stage):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        expected_docs = clean + edge_cases + remaining
        expected = [
            (doc_id, text, "en", None, len(text or ""), "own", 1, 2, 3, 4)
            for doc_id, text in expected_docs
        ]
        assert docs.dtypes == input_docs.dtypes
        assert_same_rows(docs, expected)

    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}"
    )
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    expected = [
        (doc_id, [*reference_tokenizer.encode(text or ""), 2])
        for doc_id, text in expected_docs
    ]
    assert_same_rows(collect_rows(encoded, "doc_id", "ids"), expected)


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and {"doc_id", "ids", "n_tokens"} <= set(result.columns)
