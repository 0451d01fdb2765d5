"""Shingling, MinHash signatures, and Chosen Path trees for locality-sensitive hashing (LSH).

The trees follow Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from goalpost.llm.arrays import hash_strings, mix64, split_words, flatten_utf8

SIGNATURE_LENGTH = 128

_STRIDE = 0x9E3779B97F4A7C15
_PERMUTATIONS = (
    mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLE_BATCH_SIZE = 1024
_MAX_TREES = 1000


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit hashes of ``shingle_size``-word shingles.

    ASCII letters are lowercased. A shorter text yields one shingle, or none if it has no words.
    """
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    # Zero-pad after each text so that a short text still forms one full shingle.
    word_hashes = np.insert(
        hash_strings(vocabulary)[codes], np.repeat(offsets[1:], shingle_size), 0
    )
    shingles = np.zeros(max(len(word_hashes) - shingle_size, 0), np.uint64)
    for position in range(shingle_size):
        shingles = shingles * _STRIDE + word_hashes[position : position + len(shingles)]
    shingles = mix64(shingles)
    shingle_sets = []
    for start, stop in pairwise(
        (offsets + shingle_size * np.arange(len(offsets))).tolist()
    ):
        n_words = stop - start - shingle_size
        hashes = np.sort(
            shingles[start : start + max(n_words - shingle_size + 1, min(n_words, 1))]
        )
        shingle_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return shingle_sets


def signature(shingles: np.ndarray) -> bytes:
    """Compute a set's MinHash signature: the low 16 bits of its minimum under each permutation."""
    min_hashes = np.full(SIGNATURE_LENGTH, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
        min_hashes = np.minimum(
            min_hashes, (_PERMUTATIONS[:, None] * batch).min(axis=1)
        )
    return min_hashes.astype("<u2").tobytes()


def to_signature_matrix(signatures: pa.Array) -> np.ndarray:
    """Convert binary signatures to a matrix with one row of MinHash values per signature."""
    return flatten_utf8(signatures)[0].view("<u2").reshape(-1, SIGNATURE_LENGTH)


@dataclass(frozen=True)
class LshForest:
    """Independent trees that tend to group documents with Jaccard similarity of ``percent`` or more.

    Each node uses its hash to select ``100 / percent`` signature positions on average, and routes
    every document to one child per selected MinHash value. A pair at the threshold therefore shares
    one child in expectation, while less similar pairs diverge quickly. A node stops branching at
    ``max_depth``, or once it needs at most ``leaf_size`` comparisons per document, which is checked
    every ``stride`` levels. The tree count is chosen to find a pair at the threshold with
    probability ``recall`` even at ``max_depth``; recall is much higher for more similar pairs and
    shallower leaves.
    """

    percent: int = 75
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 1024
    stride: int = 4
    max_depth: int = 12

    def branch(self, signatures: np.ndarray, nodes: np.ndarray) -> pa.ListArray:
        """Return the nodes each signature reaches ``stride`` levels below its row of ``nodes``."""
        row_indices = np.repeat(np.arange(len(nodes)), nodes.shape[1])
        nodes = nodes.astype(np.uint64).ravel()
        base_fanout, remainder = divmod(100, self.percent)
        for _ in range(self.stride):
            fanouts = base_fanout + (mix64(nodes + 1) % self.percent < remainder)
            child_indices = np.arange(fanouts.sum()) - np.repeat(
                np.cumsum(fanouts) - fanouts, fanouts
            )
            row_indices = np.repeat(row_indices, fanouts)
            edges = mix64(
                np.repeat(nodes, fanouts) * _STRIDE + child_indices.astype(np.uint64)
            )
            nodes = mix64(edges + signatures[row_indices, edges % SIGNATURE_LENGTH])
        offsets = np.searchsorted(row_indices, np.arange(len(signatures) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, nodes.view(np.int64))

    def min_agreement(self) -> int:
        """Return the number of matching MinHash values a candidate pair needs to be verified.

        This filter uses up to 1% of the allowed false-negative rate.
        """
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 100)
        )

    def trees(self) -> int:
        """Return the minimum number of trees needed to achieve ``recall``."""
        base_fanout, extra_child_prob = divmod(100 / self.percent, 1)
        agreement = np.arange(SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH
        collision_prob = (
            np.arange(SIGNATURE_LENGTH + 1) >= self.min_agreement()
        ).astype(float)
        for _ in range(math.ceil(self.max_depth / self.stride) * self.stride):
            miss_prob = 1 - agreement * collision_prob
            collision_prob = 1 - miss_prob**base_fanout * (
                1 - extra_child_prob + extra_child_prob * miss_prob
            )
        agreement_pmf = self._agreement_odds()
        for n_trees in range(1, _MAX_TREES):
            if agreement_pmf @ (1 - collision_prob) ** n_trees <= 1 - self.recall:
                return n_trees
        raise ValueError(f"a recall of {self.recall} takes over {_MAX_TREES} trees")

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the MinHash match count for a pair at the threshold."""
        p = self.percent / 100
        return np.array(
            [
                math.comb(SIGNATURE_LENGTH, n)
                * p**n
                * (1 - p) ** (SIGNATURE_LENGTH - n)
                for n in range(SIGNATURE_LENGTH + 1)
            ]
        )
