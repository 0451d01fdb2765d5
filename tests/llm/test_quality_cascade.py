"""Test that the cascade matches applying every quality rule and orders rules to minimize cost."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from goalpost.llm.quality_cascade import (
    CascadeStep,
    apply_cascade,
    order_rules,
    plan_cascade,
)
from goalpost.llm.quality_rules import QUALITY_RULES, Measured, QualityRule
from goalpost.llm.queries import text_quality_verdicts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    load_texts,
    words,
)
from tests.support import assert_same_rows, get_data_dir, collect_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Synthetic texts that each violate one rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(49, 0),
    "repeated_phrases": f"{generate_text(30, 0)} " * 2,
    "repeated_lines": generate_text(200, 0) + "\nmenu" * 5,
    "short_words": " ".join(
        random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=60)
    ),
    "long_words": " ".join(word * 5 for word in words(60, 0)),
    "many_symbols": "## ".join(words(60, 0)),
    "few_letters": " ".join(map(str, range(100, 160))),
    "shouting": generate_text(60, 0).upper(),
}


def reference_metrics(text):
    tokens = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def test_query_matches_reference_metrics(spark, tmp_path):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices("aAé# \n\r\t", k=size)) for size in range(300)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c",
        "a b c",
        *random_texts,
        generate_text(400_000, 0),
        *load_texts().values(),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_rows(text_quality_verdicts(spark, str(tmp_path)))
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert not any(failed and kept for *_, failed, kept in rows)


def test_filter_results_agree_with_quality_labels(spark):
    result = text_quality_verdicts(spark, get_data_dir("sf0.01")).filter(
        "NOT base_failed"
    )
    kept_by_doc_id = dict(collect_rows(result, "doc_id", "kept"))
    confusion = Counter(
        (row["quality"], kept_by_doc_id.get(row["doc_id"])) for row in stored("labels")
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_each_rule_rejects_its_violation_regardless_of_order(spark):
    docs = documents(
        spark, [*LOW_QUALITY_TEXTS.values(), generate_text(50, 0)]
    ).selectExpr("*", "'old' AS kept")
    expected = [
        (doc_id, name, name is None)
        for doc_id, name in enumerate([*LOW_QUALITY_TEXTS, None])
    ]
    for steps in (
        plan_cascade(docs),
        [CascadeStep(rule, 0, 0) for rule in QUALITY_RULES[::-1]],
    ):
        result = apply_cascade(docs, steps)
        assert_same_rows(result.select("doc_id", "rejected_by", "kept"), expected)


def test_later_rules_skip_rejected_documents(spark):
    def reject_all_if_any_short(batch):
        return np.full(len(batch.texts), (batch["n_words"] < 50).any())

    steps = [
        CascadeStep(rule, 0, 0)
        for rule in (QUALITY_RULES[0], QualityRule("later", reject_all_if_any_short))
    ]
    result = apply_cascade(
        documents(spark, [None, generate_text(60, 0), "few"]).coalesce(1), steps
    )
    assert collect_rows(result, "rejected_by") == [
        ("too_short",),
        (None,),
        ("too_short",),
    ]


def test_rules_are_ordered_by_conditional_rejection_rate_per_cost():
    rules = [QualityRule(name, None) for name in ("dear", "cheap", "echo", "idle")]
    rejections = np.array(
        [[1, 1, 1, 0], [1, 1, 1, 0], [1, 0, 0, 0], [0, 0, 0, 0]], bool
    )
    steps = order_rules(rules, rejections, np.array([10.0, 1.0, 2.0, 0.5]))
    actual = [(step.rule.name, step.rejection) for step in steps]
    assert actual == [("cheap", 0.5), ("dear", 0.5), ("idle", 0), ("echo", 0)]


def test_rule_results_on_subset_match_full_batch():
    texts = pa.array(
        [text or "" for text in [*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values()]]
    )
    mask = np.arange(len(texts)) % 3 != 1
    for rule in QUALITY_RULES:
        full_result = rule.rejects(Measured(texts))
        assert (
            rule.rejects(Measured(texts).only(mask)).tolist()
            == full_result[mask].tolist()
        )


def test_empty_input_preserves_rule_order(spark):
    steps = plan_cascade(documents(spark, []))
    assert [step.rule for step in steps] == list(QUALITY_RULES)
    assert apply_cascade(documents(spark, []), steps).isEmpty()
