"""Tokenizing batches of texts so that each different word is encoded only once per task."""

import hashlib
import os
from collections.abc import Callable, Iterable
from itertools import chain, product
from operator import attrgetter, methodcaller
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from goalpost.llm.arrays import flatten_lists, flatten_utf8

TOKEN_IDS_TYPE = pa.list_(pa.int32())
ENCODING_SLICE_BYTES = 4 * 1024 * 1024

_CACHE_BYTES = 32 * 1024 * 1024

# Latin, Greek and Cyrillic letters; none of them combines with its neighbour when normalised.
_PLAIN_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]

# Given the bytes before, at and after each position: whether a unit starts there.
SplitRule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class Tokenizer(Protocol):
    """What the operators need of a tokenizer."""

    version: str

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, without start or end ids."""


def read_vocabulary(name: str) -> tuple[bytes, str]:
    """A tokenizer file's content, and a version made of its name and a digest of that content.

    ``name`` is a path on the submitting machine, relative to ``TOKENIZER_DIR`` if that is set.
    The content travels with the tasks, so executors need no copy.
    """
    path = Path(os.environ.get("TOKENIZER_DIR", ""), name)
    content = path.read_bytes()
    return content, f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}"


def pretokenize(texts: pa.Array, cuts: SplitRule) -> pa.ListArray:
    """Cut texts where ``cuts`` says, except before a text's last byte."""
    data, offsets = flatten_utf8(texts)
    is_edge = np.zeros(len(data) + 1, bool)
    is_edge[1:-2] = cuts(data[:-2], data[1:-1], data[2:])
    is_edge[offsets - 1] = False
    is_edge[offsets] = True
    edges = np.flatnonzero(is_edge).astype(np.int32)
    units = pa.StringArray.from_buffers(
        len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(edges, offsets).astype(np.int32), units
    )


def append_id(ids: pa.ListArray, last: int) -> pa.ListArray:
    """Each list with one more id at its end."""
    offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    values = np.insert(ids.flatten().to_numpy(), offsets[1:], last)
    return pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets), dtype=np.int32), values
    )


class PretokenCache:
    """The ids of the units seen so far. It starts afresh when it outgrows a fixed size."""

    def __init__(self):
        self._forget()

    def encode(
        self, units: pa.ListArray, encode_new: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """For each list of units, their ids end to end."""
        coded = units.flatten().dictionary_encode()
        # The known units are looked up among the batch's, which are fewer and hash faster.
        found = pc.index_in(self._units, coded.dictionary).fill_null(-1).to_numpy()
        slots = np.full(len(coded.dictionary), -1)
        slots[found[found >= 0]] = np.flatnonzero(found >= 0)
        new = coded.dictionary.filter(slots < 0)
        slots[slots < 0] = len(self._units) + np.arange(len(new))
        self._units = pa.concat_arrays([self._units, new])
        self._ids = pa.concat_arrays([self._ids, encode_new(new)])
        ids, edges = _take_lists(self._ids.take(slots), coded.indices)
        if self._units.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        return pa.ListArray.from_arrays(edges[units.offsets.to_numpy()], ids)

    def _forget(self) -> None:
        self._units, self._ids = pa.array([], pa.string()), pa.array([], TOKEN_IDS_TYPE)


def _take_lists(lists: pa.ListArray, places: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids and offsets of the lists at many places. Arrow copies them far faster as bytes."""
    ids, offsets = flatten_lists(lists)
    buffers = [None, pa.py_buffer(4 * offsets.astype(np.int64)), pa.py_buffer(ids)]
    packed = pa.Array.from_buffers(pa.large_binary(), len(lists), buffers)
    data, edges = flatten_utf8(packed.take(places))
    return data.view(np.int32), edges >> 2


def to_token_id_array(lists: Iterable[Iterable[int]]) -> pa.ListArray:
    """An Arrow array of lists of ids, built without holding a Python list for each."""
    ids, offsets = [], [0]
    for own in lists:
        ids += own
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(
        np.array(offsets, np.int32), np.array(ids, np.int32)
    )


class JsonTokenizer:
    """A tokenizer file of the ``tokenizers`` library, giving that library's ids.

    There are two shortcuts: texts are cut into words, and a word of plain letters is respelled
    letter by letter and handed straight to the library's model. Each is taken only if it changes
    no id in any short combination of character kinds, nor around any added token. With
    ``plain_specials`` the spelling of a special token in a text is ordinary text.
    """

    def __init__(self, name: str, plain_specials: bool = False):
        self._content, self.version = read_vocabulary(name)
        self._plain_specials = plain_specials
        self._library = None
        probes = ["".join(kinds) for kinds in product("sSé7.!' \n", repeat=4)]
        added = [
            token.content for token in self._load().get_added_tokens_decoder().values()
        ]
        probes += [
            f"a{gap}{token}{gap}a" for token in added for gap in (" ", "  ", "\n\n")
        ]
        expected = self._encode_whole(probes)
        choices = [
            (_find_word_boundaries, self._respellings()),
            (_find_word_boundaries, {}),
            (lambda *_: False, {}),
        ]
        for self._cuts, self._respelling in choices:
            self._cache = PretokenCache()
            if self.encode(pa.array(probes)).to_pylist() == expected:
                break

    def __getstate__(self) -> dict:
        return {**vars(self), "_library": None, "_cache": PretokenCache()}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, without added special tokens."""
        return self._cache.encode(pretokenize(texts, self._cuts), self._encode_units)

    def _encode_units(self, units: pa.Array) -> pa.ListArray:
        known = "".join(map(chr, self._respelling))
        pattern = rf"\A[{known}][{known.strip()}]+\z" if known.strip() else r"\z."
        is_plain = pc.match_substring_regex(units, pattern).to_numpy(
            zero_copy_only=False
        )
        tokenize = self._load().model.tokenize
        id_of = attrgetter("id")
        words = map(
            methodcaller("translate", self._respelling),
            units.filter(is_plain).to_pylist(),
        )
        plain = (map(id_of, tokens) for tokens in map(tokenize, words))
        others = (
            self._encode_whole([unit])[0]
            for unit in units.filter(~is_plain).to_pylist()
        )
        places = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        return to_token_id_array(chain(plain, others)).take(places)

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [
            one.ids
            for one in self._load().encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _respellings(self) -> dict[int, str]:
        """What the model gets for each letter within a word, and for a blank that opens one."""
        library, respelling = self._load(), {}
        for character in [" ", "\n", *_PLAIN_LETTERS]:
            word = f"{character}x"
            word = (
                library.normalizer.normalize_str(word) if library.normalizer else word
            )
            parts = (
                library.pre_tokenizer.pre_tokenize_str(word)
                if library.pre_tokenizer
                else []
            )
            if len(parts) == 1:
                respelling[ord(character)] = parts[0][0].removesuffix("x")
        return respelling

    def _load(self) -> tokenizers.Tokenizer:
        if self._library is None:
            # A task owns one core, so the library must not start threads of its own.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._library = tokenizers.Tokenizer.from_buffer(self._content)
            self._library.encode_special_tokens = self._plain_specials
            self._library.no_truncation()
            self._library.no_padding()
        return self._library


def _find_word_boundaries(
    before: np.ndarray, at: np.ndarray, after: np.ndarray
) -> np.ndarray:
    """A unit starts at the blank before a visible character, and at a mark after a letter."""
    # The bytes C2 and E1 to E3 open, among others, the white space beyond ASCII. A "<" may open a
    # special token, before which white space is encoded as at the end of a text.
    is_visible = (
        (after > 0x20) & (after != 0xC2) & (after - 0xE1 > 2) & (after != ord("<"))
    )
    is_letter = (before | 0x20) - ord("a") < 26
    is_blank = (at == ord(" ")) | (at == ord("\n"))
    return is_blank & is_visible | is_letter & (at >= ord("!")) & (at <= ord("/"))
