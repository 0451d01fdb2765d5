"""Test classifier chain accuracy on held-out documents. Nonsense words stand in for abusive terms."""

import random

import numpy as np
import pyarrow as pa

from goalpost.llm import toxicity
from goalpost.llm.corpus import read_table
from goalpost.llm.queries import toxicity_chain, toxicity_scores
from goalpost.llm.toxicity import (
    fit_chain,
    score_toxicity,
    extract_text_features,
    train_chain,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, get_data_dir, create_df, collect_rows


def test_classifies_held_out_documents_accurately(spark):
    data_dir = get_data_dir("sf0.1")
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    holdout_filter = "pmod(xxhash64(text), 5) = 0"
    chain = toxicity_chain(docs.filter(f"NOT {holdout_filter}"), labels)
    holdout_docs = docs.filter(holdout_filter).join(
        labels.selectExpr("doc_id", "toxic = 1 AS truth"), "doc_id"
    )
    scored = score_toxicity(holdout_docs, chain, ["abuse"])
    positive_rates = dict(
        collect_rows(scored.selectExpr("truth", "int(toxic)").groupBy("truth").avg())
    )
    assert positive_rates[True] > 0.85 and positive_rates[False] < 0.01


def test_later_classifier_uses_earlier_predictions():
    """The second classifier has too few labels to learn the terms, but enough to use the first's output."""
    rng = random.Random(0)
    is_toxic = np.arange(600) % 3 == 0
    toxic_terms = ["xqwerk", "yjolth", "wumpch", "hyxxer", "qoolch", "jexwit"]
    texts = [
        f"{generate_text(40, i)} {rng.choice(toxic_terms) * int(is_toxic[i])}"
        for i in range(600)
    ]
    features = extract_text_features(pa.array(texts))
    indices = np.arange(600)
    targets = {
        "insult": np.where(indices < 400, is_toxic, np.nan),
        "threat": np.where(indices < 18, is_toxic, np.nan),
    }
    first_model, second_model = fit_chain(features, targets, indices % 4)
    (standalone_model,) = fit_chain(
        features, {"threat": targets["threat"]}, indices % 4
    )
    empty_probs = np.empty((600, 0))
    chained_probs = second_model.predict(
        features, first_model.predict(features, empty_probs)[:, None]
    )
    assert ((chained_probs > 0.5) == is_toxic)[400:].mean() > 0.98
    assert ((standalone_model.predict(features, empty_probs) > 0.5) == is_toxic)[
        400:
    ].mean() < 0.8


def test_chain_trains_on_out_of_fold_probabilities(monkeypatch):
    """The toxic term occurs in only one fold, so predicting its examples would indicate data leakage."""
    folds = np.arange(200) % 4
    is_toxic = (folds == 0) & (np.arange(200) < 120)
    texts = [
        f"{generate_text(30, i)} {'xqwerk' * int(label)}"
        for i, label in enumerate(is_toxic)
    ]
    captured_probs, fit_link = {}, toxicity._fit_link

    def fit_link_spy(category, features, earlier_probs, *args):
        captured_probs[category] = earlier_probs
        return fit_link(category, features, earlier_probs, *args)

    monkeypatch.setattr(toxicity, "_fit_link", fit_link_spy)
    features = extract_text_features(pa.array(texts))
    first_model, _ = fit_chain(
        features, {"first": 1.0 * is_toxic, "second": 1.0 * is_toxic}, folds
    )
    assert first_model.predict(features, captured_probs["first"])[is_toxic].min() > 0.9
    assert captured_probs["second"][is_toxic].max() < 0.1


def test_handles_edge_case_texts_and_labels(spark):
    texts = [f"{generate_text(40, i)} {'XQWERK! xqwerk' * (i % 2)}" for i in range(60)]
    docs = documents(
        spark, [*texts, *EDGE_CASE_TEXTS, generate_text(50_000, 0)]
    ).selectExpr("*", "'old' toxic")
    rows = [
        *((doc_id, doc_id % 2, 0) for doc_id in range(40)),
        (1, 0, None),
        (None, 1, 1),
        (999, 1, 1),
    ]
    labels = create_df(
        spark, "doc_id long, rude int, never int", [*rows, (60, None, None)]
    )
    chain = train_chain(docs, labels, ["never", "rude"])
    scored = score_toxicity(docs.union(docs), chain, ["never", "rude"])
    assert_same_rows(
        scored.filter("toxic").select("doc_id"),
        [(doc_id,) for doc_id in range(1, 60, 2)] * 2,
    )
    assert score_toxicity(docs.limit(0), chain, ["rude"]).isEmpty()
    untrained_chain = train_chain(docs, labels.limit(0), ["never", "rude"])
    assert score_toxicity(docs, untrained_chain, ["rude"]).filter("toxic").isEmpty()


def test_training_sample_respects_example_and_feature_limits(spark):
    docs = documents(spark, [generate_text(50, seed) for seed in range(100)])
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS rude")
    assert (
        toxicity.sample_training_data(docs, labels, ["rude"], max_examples=30).count()
        == 30
    )
    sample = toxicity.sample_training_data(
        docs, labels, ["rude"], max_feature_values=2000
    )
    assert (
        1500 < sum(len(values) for (values,) in collect_rows(sample, "values")) <= 2000
    )


def test_query_scores_every_document(spark):
    rows = collect_rows(toxicity_scores(spark, get_data_dir("sf0.01")))
    assert len({row[0] for row in rows}) == len(rows) == 1000
    assert all(
        toxic == (p_abuse > 0.5) and 0 <= p_spam <= 1
        for _, toxic, p_abuse, p_spam in rows
    )
