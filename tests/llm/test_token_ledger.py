"""Test that incremental totals match a full recount, even after replayed or interrupted commits."""

import random
from collections import Counter

import pytest

from goalpost.llm.journal import CommitLog
from goalpost.llm.pieces import SentencePieceTokenizer
from goalpost.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from goalpost.llm.token_ledger import TokenLedger, count_tokens
from goalpost.llm.tokenizing import JsonTokenizer
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
)
from tests.support import assert_same_rows, create_df, collect_rows

TOKEN_COUNT_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer string, n_tokens long"
)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def reference_totals(rows):
    doc_counts, token_counts = Counter(), Counter()
    for _, *group, n_tokens in rows:
        doc_counts[*group] += 1
        token_counts[*group] += n_tokens
    return [(*group, doc_counts[group], token_counts[group]) for group in doc_counts]


def test_counts_full_document_tokens_per_tokenizer(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(30_000, 0)]
    docs = documents(spark, texts).selectExpr(
        "*", "NULL source", "'en' lang", "-1 n_tokens"
    )
    word_tokenizer = JsonTokenizer(WORD_TOKENIZER)
    piece_tokenizer = SentencePieceTokenizer(PIECE_MODEL)
    rows = collect_rows(count_tokens(docs, [word_tokenizer, piece_tokenizer]))
    expected = enumerate(map(len, reference_token_ids(texts, WORD_TOKENIZER)))
    assert_same_rows(
        [(row[0], row[4]) for row in rows if row[3] == word_tokenizer.version], expected
    )
    assert (5, None, "en", piece_tokenizer.version, 1) in rows and len(rows) == 2 * len(
        texts
    )


def test_incremental_totals_match_recount_for_random_batches(spark, ledger):
    rng, current_rows = random.Random(0), []

    def generate_row(doc_id, tokenizer):
        source = rng.choice(["web", "web", "books", None])
        lang = rng.choice(["en", None])
        return doc_id, source, lang, tokenizer, rng.randrange(50)

    for batch in range(4):
        inserts = [
            generate_row(doc_id, name)
            for doc_id in range(20 * batch, 20 * batch + 20)
            for name in "AB"
        ]
        changed_ids = rng.sample(range(-3, 20 * batch), 3 + 5 * batch)
        upserts, deletes = [
            generate_row(doc_id, "A") for doc_id in changed_ids[::2]
        ], changed_ids[1::2]
        ledger.commit(
            f"day {batch}",
            create_df(spark, TOKEN_COUNT_SCHEMA, inserts),
            create_df(spark, TOKEN_COUNT_SCHEMA, upserts),
            create_df(spark, "doc_id long", [(doc_id,) for doc_id in deletes * 2]),
        )
        stale_keys = {(doc_id, "A") for doc_id in changed_ids} | {
            (doc_id, "B") for doc_id in deletes
        }
        current_rows = (
            [row for row in current_rows if (row[0], row[3]) not in stale_keys]
            + inserts
            + upserts
        )
        assert_same_rows(ledger.totals(), reference_totals(current_rows))


def test_duplicates_are_counted_and_deleted_together_and_empty_groups_are_dropped(
    spark, ledger
):
    assert ledger.totals().isEmpty()
    rows = [
        (1, "web", "en", "A", 5),
        (1, "web", "en", "A", 5),
        (None, "web", "de", "A", 0),
    ]
    ledger.commit(
        "in",
        inserts=create_df(spark, TOKEN_COUNT_SCHEMA, rows).selectExpr(
            "*", "9 AS n_docs"
        ),
    )
    assert_same_rows(ledger.totals(), reference_totals(rows))
    deletes = create_df(
        spark, "doc_id long, tokenizer string", [(1, "other"), (None, None)]
    )
    ledger.commit(
        "out", inserts=create_df(spark, TOKEN_COUNT_SCHEMA, []), deletes=deletes
    )
    assert_same_rows(ledger.totals(), reference_totals(rows[2:]))


def test_batch_is_applied_exactly_once_after_crash_and_replay(
    spark, ledger, monkeypatch
):
    rows = [(1, "web", "en", "A", 5)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CommitLog, "commit", lambda *_, **__: 1 / 0)
        ledger.commit("first", create_df(spark, TOKEN_COUNT_SCHEMA, rows))
    assert ledger.totals().isEmpty()
    assert ledger.commit(
        "first", create_df(spark, TOKEN_COUNT_SCHEMA, rows)
    ) and ledger.commit("nothing")
    assert not TokenLedger(spark, ledger.path).commit(
        "first", create_df(spark, TOKEN_COUNT_SCHEMA, rows)
    )
    assert_same_rows(ledger.totals(), reference_totals(rows))


def test_commit_from_stale_state_raises(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    state = commit_log.latest()
    commit_log.commit(state, "one")
    with pytest.raises(FileExistsError):
        commit_log.commit(state, "other")
