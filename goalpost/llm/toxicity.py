"""Toxicity scoring with a chain of linear classifiers, one per category.

Each classifier takes a text's hashed words and word stems as features, plus the probabilities
predicted by the preceding classifiers. Training uses out-of-fold probabilities to avoid label
leakage, so later classifiers weight them by how well they generalize to unseen text.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalpost.llm.arrays import (
    slice_by_size,
    hash_strings,
    flatten_lists,
    mix64,
    split_words,
    flatten_utf8,
)
from goalpost.llm.corpus import select_texts_with_id, map_text_batches
from goalpost.sources.scratch import materialize

MAX_EXAMPLES = 16_000
MAX_FEATURE_VALUES = 12_000_000

_BUCKET_BITS = 21
_NUM_BUCKETS = 1 << _BUCKET_BITS
_STEM_BYTES = range(4, 9)
_HALF_SATURATION = 0.02
_PRIOR_WORDS = 20
_MAX_SELECTED_FEATURES = 400
_MIN_G_STATISTIC = 12.0
_L2_PENALTY = 0.02


class SparseFeatures(NamedTuple):
    """A feature matrix in compressed sparse row (CSR) format, with one row per text."""

    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def entries(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the row indices, buckets and values of all entries in bounded-size chunks."""
        row_sizes = np.diff(self.offsets)
        for row_slice in slice_by_size(row_sizes, 1 << 20):
            entry_slice = slice(
                self.offsets[row_slice.start], self.offsets[row_slice.stop]
            )
            row_indices = np.repeat(
                np.arange(row_slice.start, row_slice.stop), row_sizes[row_slice]
            )
            yield row_indices, self.buckets[entry_slice], self.values[entry_slice]

    def columns(self, buckets: np.ndarray) -> np.ndarray:
        """Return a dense matrix for a small subset of buckets."""
        bucket_to_column = np.full(_NUM_BUCKETS, -1, np.int16)
        bucket_to_column[buckets] = np.arange(len(buckets))
        dense = np.zeros((len(self.offsets) - 1, len(buckets)), np.float32)
        for rows, entry_buckets, values in self.entries():
            selected = np.flatnonzero(bucket_to_column[entry_buckets] >= 0)
            dense[rows[selected], bucket_to_column[entry_buckets[selected]]] = values[
                selected
            ]
        return dense


def extract_text_features(
    texts: pa.Array, only: np.ndarray | None = None
) -> SparseFeatures:
    """Compute hashed word, stem and suffix frequencies, limited to the ``only`` buckets if given.

    Frequencies are length-normalized and saturate, so a few slurs weigh nearly as much as many,
    while a single one in a long document weighs little.
    """
    words = split_words(texts)
    normalized = pc.utf8_trim(pc.utf8_lower(words.spellings), string.punctuation)
    suffixes = pc.utf8_slice_codeunits(words.spellings, -2)
    keys = [hash_strings(normalized), ~_prefix_to_uint64(suffixes)]
    keys += [
        _prefix_to_uint64(normalized) << 64 - 8 * size ^ size for size in _STEM_BYTES
    ]
    buckets = (mix64(np.stack(keys)) >> 64 - _BUCKET_BITS).astype(np.int32)
    masks = (
        pc.binary_length(normalized).to_numpy()
        >= np.array([1, 0, *_STEM_BYTES])[:, None]
    )
    if only is not None:
        masks &= np.isin(buckets, only, kind="table")

    row_bits = words.owners() << _BUCKET_BITS
    entry_keys = []
    for bucket, mask in zip(buckets, masks):
        positions = np.flatnonzero(mask[words.codes])
        entry_keys.append(row_bits[positions] | bucket[words.codes[positions]])
    entry_keys, counts = np.unique(np.concatenate(entry_keys), return_counts=True)
    rows = entry_keys >> _BUCKET_BITS
    frequencies = counts / (np.diff(words.offsets)[rows] + _PRIOR_WORDS)
    return SparseFeatures(
        (entry_keys & _NUM_BUCKETS - 1).astype(np.int32),
        (frequencies / (frequencies + _HALF_SATURATION)).astype(np.float32),
        np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32),
    )


def _prefix_to_uint64(strings: pa.Array) -> np.ndarray:
    """Encode the first eight bytes of each string, zero-padded, as a little-endian uint64."""
    data, offsets = flatten_utf8(strings)
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, 8)), 8)[
        offsets[:-1]
    ]
    return (windows * (np.arange(8) < np.diff(offsets)[:, None])).view("<u8").ravel()


@dataclass(frozen=True)
class ChainClassifier:
    """A logistic model with weights ordered as ``buckets``, preceding probabilities, intercept."""

    category: str
    buckets: np.ndarray
    weights: np.ndarray

    def predict(self, features: SparseFeatures, earlier: np.ndarray) -> np.ndarray:
        """Return the probability of this category for each text."""
        return _sigmoid(
            _build_design_matrix(features, self.buckets, earlier) @ self.weights
        )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    num_folds: int = 4,
    max_examples: int = MAX_EXAMPLES,
    max_feature_values: int = MAX_FEATURE_VALUES,
) -> list[ChainClassifier]:
    """Fit one classifier per category (a 0/1 column of ``labels``), in the order given.

    Training runs in a single task on the bounded sample from ``sample_training_data``. A null
    label excludes the example for that category, and conflicting labels resolve to positive.
    A category with no positive examples is never predicted.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = _fit_sample(list(filter(len, batches)), categories, num_folds)
        pa.default_memory_pool().release_unused()
        for classifier in chain:
            yield pa.record_batch(
                {name: [value] for name, value in vars(classifier).items()}
            )

    sample = sample_training_data(
        docs, labels, categories, max_examples, max_feature_values
    )
    schema = "category string, buckets array<long>, weights array<double>"
    model_rows = sample.coalesce(1).mapInArrow(fit_partition, schema).collect() or [
        (category, [], [0.0] * index + [-np.inf])
        for index, category in enumerate(categories)
    ]
    return [
        ChainClassifier(name, np.array(buckets, int), np.array(weights))
        for name, buckets, weights in model_rows
    ]


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    max_feature_values: int = MAX_FEATURE_VALUES,
) -> DataFrame:
    """Sample labelled documents in ID-hash order and return their features and ``labels``.

    The sample is capped at ``max_examples`` documents and ``max_feature_values`` eight-byte values.
    """
    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    merged_labels = F.array(*[F.max(F.col(name).cast("int")) for name in categories])
    sampled_labels = (
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(merged_labels.alias("labels"))
        .filter("doc_id IS NOT NULL AND array_max(labels) IS NOT NULL")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )

    def featurize(texts: pa.Array) -> list[pa.Array]:
        buckets, values, offsets = extract_text_features(texts)
        return [pa.ListArray.from_arrays(offsets, part) for part in (buckets, values)]

    # Folds are assigned by text hash so duplicate texts cannot leak across folds.
    labelled = select_texts_with_id(docs).join(F.broadcast(sampled_labels), "doc_id")
    labelled = labelled.withColumn("text_hash", F.xxhash64("text"))
    examples = map_text_batches(
        labelled, featurize, "buckets array<int>, values array<float>"
    )
    examples = materialize(
        examples.drop("text").withColumn("size", F.size("buckets") + 1)
    )
    docs_within_limit = (
        examples.groupBy("doc_id")
        .agg(F.sum("size").alias("size"))
        .withColumn("spent", F.sum("size").over(Window.orderBy(*sort_keys)))
        .filter(F.col("spent") <= max_feature_values)
    )
    return examples.join(F.broadcast(docs_within_limit), "doc_id", "left_semi")


def fit_chain(
    features: SparseFeatures, targets: dict[str, np.ndarray], fold_ids: np.ndarray
) -> list[ChainClassifier]:
    """Fit the classifiers in order on in-memory examples, treating NaN targets as missing."""
    chain = []
    previous_probs = np.empty((len(fold_ids), 0))
    for category, target in targets.items():
        has_label = ~np.isnan(target)
        chain.append(
            _fit_link(category, features, previous_probs, target > 0, has_label)
        )
        if len(chain) < len(targets):
            out_of_fold = np.zeros(len(fold_ids))
            for held_out in (fold_ids == fold for fold in np.unique(fold_ids)):
                classifier = _fit_link(
                    category,
                    features,
                    previous_probs,
                    target > 0,
                    has_label & ~held_out,
                )
                out_of_fold[held_out] = classifier.predict(features, previous_probs)[
                    held_out
                ]
            previous_probs = np.column_stack([previous_probs, out_of_fold])
    return chain


def score_toxicity(
    docs: DataFrame,
    chain: Sequence[ChainClassifier],
    reject_on: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``p_<category>`` probability for each classifier and a ``toxic`` flag.

    A row is toxic if the probability of any ``reject_on`` category exceeds ``threshold``. Rows are
    scored independently on their full text. A text without words has probability 0.
    """
    selected_buckets = np.concatenate([classifier.buckets for classifier in chain])

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        features = extract_text_features(texts, only=selected_buckets)
        probs = np.empty((len(texts), 0))
        for classifier in chain:
            probs = np.column_stack([probs, classifier.predict(features, probs)])
        has_words = pc.binary_length(pc.ascii_trim_whitespace(texts)).to_numpy() > 0
        return list(probs.T * has_words)

    scored = map_text_batches(
        docs,
        score_batch,
        ", ".join(f"p_{classifier.category} double" for classifier in chain),
    )
    max_prob = F.array_max(F.array(*[f"p_{category}" for category in reject_on]))
    return scored.withColumn("toxic", max_prob > threshold)


def _fit_sample(
    batches: list[pa.RecordBatch], categories: Sequence[str], num_folds: int
) -> list[ChainClassifier]:
    if not batches:
        return []
    sample = pa.concat_batches(batches)
    batches.clear()
    buckets, offsets = flatten_lists(sample["buckets"])
    features = SparseFeatures(buckets, flatten_lists(sample["values"])[0], offsets)
    targets = dict(zip(categories, np.array(sample["labels"].to_pylist(), float).T))
    return fit_chain(features, targets, sample["text_hash"].to_numpy() % num_folds)


def _fit_link(
    category: str,
    features: SparseFeatures,
    earlier: np.ndarray,
    positive: np.ndarray,
    used: np.ndarray,
) -> ChainClassifier:
    """Select features and fit an L2-regularized logistic regression with damped Newton steps."""
    buckets = _select_feature_buckets(features, positive, used)
    design = _build_design_matrix(features, buckets, earlier)[used]
    target = positive[used]
    signs = np.where(target, -1.0, 1.0)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, signs * (design @ weights)).sum()
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    while True:
        probs = _sigmoid(design @ weights)
        hessian = design.T * (probs * (1 - probs)) @ design + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (target - probs) - _L2_PENALTY * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            return ChainClassifier(category, buckets, weights)


def _select_feature_buckets(
    features: SparseFeatures, positive: np.ndarray, used: np.ndarray
) -> np.ndarray:
    """Select the buckets most significantly overrepresented in positive texts, using a G-test."""
    doc_counts = np.zeros((2, _NUM_BUCKETS), np.int32)
    for rows, buckets, _ in features.entries():
        doc_counts[0] += np.bincount(
            buckets[(used & ~positive)[rows]], minlength=_NUM_BUCKETS
        )
        doc_counts[1] += np.bincount(
            buckets[(used & positive)[rows]], minlength=_NUM_BUCKETS
        )
    candidates = np.flatnonzero(doc_counts[1] > 1)
    doc_counts = doc_counts[:, candidates]
    class_totals = np.array([[(used & ~positive).sum()], [(used & positive).sum()]])
    observed = np.stack([doc_counts, class_totals - doc_counts])
    expected = (
        observed.sum(axis=1, keepdims=True) * class_totals / max(class_totals.sum(), 1)
    )
    log_ratio = np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    g_statistic = 2 * (observed * log_ratio).sum(axis=(0, 1))
    g_statistic[doc_counts[1] <= expected[0, 1]] = 0
    top_indices = np.argsort(-g_statistic, kind="stable")[:_MAX_SELECTED_FEATURES]
    return candidates[top_indices[g_statistic[top_indices] >= _MIN_G_STATISTIC]]


def _build_design_matrix(
    features: SparseFeatures, buckets: np.ndarray, earlier: np.ndarray
) -> np.ndarray:
    return np.column_stack([features.columns(buckets), earlier, np.ones(len(earlier))])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
