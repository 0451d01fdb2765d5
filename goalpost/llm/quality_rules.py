"""Text metrics and the heuristic quality rules built on them.

Words are delimited by ASCII whitespace and lines by line feeds.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from goalpost.llm.arrays import (
    TokenizedWords,
    sizes_to_offsets,
    sum_segments,
    split_words,
)


class Measured:
    """A batch of texts whose ``METRICS`` are computed lazily and cached by name."""

    def __init__(self, texts: pa.Array, words: TokenizedWords | None = None):
        self.texts = texts
        self.words = words or split_words(texts)
        self.known: dict[str, np.ndarray] = {}

    def __getitem__(self, metric: str) -> np.ndarray:
        if metric not in self.known:
            self.known[metric] = METRICS[metric](self)
        return self.known[metric]

    def only(self, mask: np.ndarray) -> "Measured":
        """Return the texts selected by a boolean mask, preserving their cached metrics."""
        vocabulary, codes, offsets = self.words
        sizes = np.diff(offsets)
        words = TokenizedWords(
            vocabulary, codes[np.repeat(mask, sizes)], sizes_to_offsets(sizes[mask])
        )
        filtered = Measured(self.texts.filter(mask), words)
        filtered.known = {name: values[mask] for name, values in self.known.items()}
        return filtered


def _make_word_sum_metric(word_metric: Callable[[pa.Array], pa.Array]) -> Callable:
    """Build a metric that sums ``word_metric`` per text, evaluating it once per distinct word."""

    def compute_metric(texts: Measured) -> np.ndarray:
        vocabulary, codes, offsets = texts.words
        return sum_segments(
            word_metric(vocabulary).to_numpy(zero_copy_only=False)[codes], offsets
        )

    return compute_metric


def _split_nonblank_lines(texts: Measured) -> list[list[bytes]]:
    raw = texts.texts.cast(pa.binary()).to_pylist()
    return [[line for line in text.split(b"\n") if line.strip()] for text in raw]


def _count_duplicate_lines(texts: Measured) -> np.ndarray:
    return np.array(
        [len(lines) - len(set(lines)) for lines in _split_nonblank_lines(texts)],
        np.int64,
    )


def _count_repeated_trigram_words(texts: Measured) -> np.ndarray:
    """Count the words covered by a trigram that occurs more than once in the same text."""
    vocabulary, codes, offsets = texts.words
    row_indices = texts.words.owners()
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    # Dictionary-encode the bigrams first so that trigram keys fit in 64 bits without collisions.
    bigrams = (row_indices[starts] * len(vocabulary) + codes[starts]) * len(
        vocabulary
    ) + codes[starts + 1]
    trigrams = _dictionary_encode(
        _dictionary_encode(bigrams) * len(vocabulary) + codes[starts + 2]
    )
    repeated = starts[np.bincount(trigrams)[trigrams] > 1]
    covered = np.zeros(len(codes), bool)
    covered[repeated[:, None] + np.arange(3)] = True
    return sum_segments(covered, offsets)


def _dictionary_encode(keys: np.ndarray) -> np.ndarray:
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


METRICS: dict[str, Callable[[Measured], np.ndarray]] = {
    "n_words": lambda texts: np.diff(texts.words.offsets),
    "word_chars": _make_word_sum_metric(lambda word: pc.utf8_length(word)),
    "n_symbols": _make_word_sum_metric(
        lambda word: pc.count_substring_regex(word, "[#*$%&|<>]")
    ),
    "n_lettered_words": _make_word_sum_metric(
        lambda word: pc.match_substring_regex(word, r"\pL")
    ),
    "n_shouted_words": _make_word_sum_metric(lambda word: pc.utf8_is_upper(word)),
    "n_lines": lambda texts: np.array(
        list(map(len, _split_nonblank_lines(texts))), np.int64
    ),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_trigram_words,
}


@dataclass(frozen=True)
class QualityRule:
    """A named quality check. ``rejects`` returns a mask of the texts in a batch that fail it."""

    name: str
    rejects: Callable[[Measured], np.ndarray]


QUALITY_RULES = (
    QualityRule("too_short", lambda text: text["n_words"] < 50),
    QualityRule(
        "repeated_phrases",
        lambda text: 100 * text["n_repeat_words"] > 50 * text["n_words"],
    ),
    QualityRule(
        "repeated_lines", lambda text: 100 * text["n_dup_lines"] > 50 * text["n_lines"]
    ),
    QualityRule("short_words", lambda text: text["word_chars"] < 2 * text["n_words"]),
    QualityRule("long_words", lambda text: text["word_chars"] > 15 * text["n_words"]),
    QualityRule(
        "many_symbols", lambda text: 100 * text["n_symbols"] > 10 * text["n_words"]
    ),
    QualityRule(
        "few_letters",
        lambda text: 100 * text["n_lettered_words"] < 70 * text["n_words"],
    ),
    QualityRule(
        "shouting", lambda text: 100 * text["n_shouted_words"] > 50 * text["n_words"]
    ),
)
