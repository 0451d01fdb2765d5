"""Tests that the chosen-path similarity join finds the same groups as an all-pairs comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from goalpost.llm import corpus, near_duplicates
from goalpost.llm.components import connected_components
from goalpost.llm.minhash import (
    LshForest,
    compute_shingle_sets,
    signature,
    to_signature_matrix,
)
from goalpost.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from goalpost.llm.queries import near_duplicate_components
from goalpost.operators import joins
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_texts,
    words,
)
from tests.support import assert_same_rows, create_df, collect_rows


def reference_shingles(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_deduplicate(texts):
    shingle_sets = [reference_shingles(text) for text in texts]
    labels = list(range(len(shingle_sets)))
    for i, j in combinations(range(len(shingle_sets)), 2):
        min_size, max_size = sorted([len(shingle_sets[i]), len(shingle_sets[j])])
        overlap = (
            len(shingle_sets[i] & shingle_sets[j])
            if 4 * min_size >= 3 * max_size
            else 0
        )
        if overlap and 100 * overlap >= 75 * (min_size + max_size - overlap):
            min_label, max_label = sorted([labels[i], labels[j]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def generate_near_duplicates(count, seed):
    """Yield copies of one text with a few words changed, many near the similarity threshold."""
    rng = random.Random(seed)
    original = words(120, seed)
    for i in range(count):
        variant = list(original)
        for position in rng.sample(range(120), rng.randint(0, 5)):
            variant[position] = f"edit{i}"
        yield " ".join(variant)


def test_query_matches_brute_force(spark, tmp_path):
    chain_words = words(400, "chain")
    sliding_windows = [
        " ".join(chain_words[start : start + 74]) for start in range(0, 320, 10)
    ]
    threshold_texts = [
        generate_text(16, "at"),
        generate_text(13, "at"),
        generate_text(104, "below"),
        generate_text(78, "below"),
    ]
    edge_cases = [
        "One two",
        "one\tTWO ",
        "one two three",
        "École",
        "école",
        None,
        "",
        generate_text(30_000, 0),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *sliding_windows,
        *threshold_texts,
        *edge_cases,
        generate_text(29_000, 0),
        *generate_near_duplicates(80, 1),
    ]
    texts += load_texts().values()
    random.Random(0).shuffle(texts)
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        near_duplicate_components(spark, str(tmp_path)), brute_force_deduplicate(texts)
    )


def test_groups_match_brute_force_with_deep_trees_and_split_blocks(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 7)
    monkeypatch.setattr(near_duplicates, "PARTY_VISITORS", 9)
    for module in (joins, corpus):
        monkeypatch.setattr(module, "is_small", lambda df, key=(): False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "997")
    texts = [
        *generate_near_duplicates(70, 2),
        *(f"{generate_text(60, 3)} {generate_text(n, n)}" for n in range(4, 30)),
    ]
    result = find_near_duplicate_groups(
        documents(spark, texts), LshForest(leaf_size=5, max_depth=8)
    )
    assert_same_rows(result, brute_force_deduplicate(texts))


def test_tiles_are_bounded_and_cover_all_pairs_not_within_main_cluster(spark):
    node_columns = ["0L AS node", "300 AS size", "-1 AS main", "60 AS outsiders"]
    members = spark.range(300).selectExpr(
        "id AS doc_id", "IF(id < 60, id, -1) AS cluster", *node_columns
    )
    tiles = defaultdict(list)
    for doc_id, _, tile in collect_rows(
        near_duplicates._split_into_tiles(members, leaf_size=20)
    ):
        tiles[tile].append(doc_id)
    candidate_pairs = {
        pair for tile in tiles.values() for pair in combinations(sorted(tile), 2)
    }
    assert candidate_pairs >= {
        pair for pair in combinations(range(300), 2) if pair[0] < 60
    }
    assert max(map(len, tiles.values())) < 60


@pytest.mark.parametrize("recall", [0.8, 0.99])
def test_lsh_forest_meets_target_recall_at_similarity_threshold(recall):
    forest = LshForest(recall=recall, stride=12)
    n_pairs = 1500
    trees = np.tile(np.arange(forest.trees()), (n_pairs, 1))
    leaves = []
    for length in (64, 49):
        shingle_sets = compute_shingle_sets(
            pa.array([generate_text(length, seed) for seed in range(n_pairs)]), 5
        )
        signatures = to_signature_matrix(pa.array(map(signature, shingle_sets)))
        leaves.append(forest.branch(signatures, trees).to_pylist())
    miss_rate = (
        sum(set(left).isdisjoint(right) for left, right in zip(*leaves)) / n_pairs
    )
    assert miss_rate <= 1 - recall + 3 * (recall * (1 - recall) / n_pairs) ** 0.5


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
        (None, 1),
    ]
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 400), 999]),
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a long, b long", edges)), expected
    )


def test_handles_edge_case_ids_and_column_name_collisions(spark):
    text = generate_text(60, 0)
    other_text = generate_text(60, 1)
    rows = [
        (None, text),
        (-3, text),
        (-3, text),
        (5, f"{text} more"),
        (5, other_text),
        (8, other_text),
    ]
    docs = create_df(spark, "doc_id long, text string", rows).selectExpr(
        "*", "'x' kept", "1 signature"
    )
    assert_same_rows(drop_near_duplicates(docs), [(*row, "x", 1) for row in rows[:3]])
