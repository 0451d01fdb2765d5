"""Backtracking encoder and a decoder for SentencePiece BPE models.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair re-encodes
to the same two pieces. The encoder therefore never runs merges over a whole text. It tries the
longest piece at each position, falls back to shorter ones until one is compatible with the
previous piece, and backtracks if none is. Each prefix has only one valid encoding, so a failed
position is never retried and the running time is linear in the text length.
"""

import hashlib
import math
from collections.abc import Iterator
from contextlib import suppress
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalpost.llm.arrays import slice_by_size, flatten_lists, flatten_utf8
from goalpost.llm.corpus import map_text_batches
from goalpost.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    SplitRule,
    PretokenCache,
    append_id,
    pretokenize,
    to_token_id_array,
    read_vocabulary,
)

SPACE_MARK = "▁"

_VISIBLE, _SPACES, _BYTE, _CONTROL = range(4)
_PAIR_CACHE_SIZE = 250_000
_PROBE_TEXTS = ("", " ", "  Two  spaces,\ta tab\nand 2024 é 😀 \U000e0100 <s> ")


class BacktrackingEncoder:
    """Computes the BPE encoding of normalized text from the piece scores."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._fits: dict[tuple[str, str], bool] = {}
        self._matcher = ahocorasick.Automaton()
        self._shorter = {}
        for piece in scores:
            self._matcher.add_word(piece, piece)
            prefix = piece[:-1]
            while len(prefix) > 1 and prefix not in scores:
                prefix = prefix[:-1]
            self._shorter[piece] = prefix
        self._matcher.make_automaton()

    def split(self, text: str) -> list[str]:
        """Split a text into pieces. An out-of-vocabulary character becomes its own piece."""
        # Matches are ordered by end offset, so the last one to start at a position is the longest.
        longest = [*text, ""]
        for end_index, piece in self._matcher.iter(text):
            longest[end_index + 1 - len(piece)] = piece
        failed = bytearray(len(text) // 8 + 1)
        pieces, position, piece = [""], 0, longest[0]
        while piece:
            end = position + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and self._follows(
                pieces[-1], piece
            ):
                pieces.append(piece)
                position, piece = end, longest[end]
            elif not (piece := self._shorter.get(piece)):
                failed[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)
        return pieces[1:]

    def _follows(self, left: str, right: str) -> bool:
        """Return whether the pair re-encodes to the same pieces. ``left`` may be empty."""
        is_compatible = self._fits.get((left, right))
        if is_compatible is None:
            if len(self._fits) >= _PAIR_CACHE_SIZE:
                self._fits.clear()
            expected = [left, right] if left else [right]
            is_compatible = self._fits[left, right] = (
                self._merge(left + right) == expected
            )
        return is_compatible

    def _merge(self, text: str) -> list[str]:
        """Merge the highest-scoring adjacent pair (leftmost on a tie) until no merge applies."""
        parts, get_score = list(text), self._scores.get
        while scores := [
            get_score(left + right, -math.inf) for left, right in pairwise(parts)
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            parts[index] += parts.pop(index + 1)
        return parts


class SentencePieceTokenizer:
    """A tokenizer that uses the SentencePiece library to load a model and normalize text.

    Encoding is implemented here and requires a BPE model with byte fallback. Raises ``ValueError``
    if the encodings differ from the library's on a set of probe texts, as with a unigram model.
    """

    def __init__(self, name: str):
        self._content, self.version = read_vocabulary(name)
        self._prepare()
        probes = [
            *_PROBE_TEXTS,
            *("".join(pair) for pair in pairwise(list(self._ids)[::40])),
        ]
        if None in self._byte_ids or (
            self.encode(pa.array(probes)).to_pylist()
            != self._library.encode(probes, num_threads=1)
        ):
            raise ValueError(f"{name} is not a merge-type model with byte fallback")

    def __getstate__(self) -> tuple[bytes, str]:
        return self._content, self.version

    def __setstate__(self, state: tuple[bytes, str]) -> None:
        self._content, self.version = state
        self._prepare()

    def _prepare(self) -> None:
        processor = self._library = sentencepiece.SentencePieceProcessor(
            model_proto=self._content
        )
        self.size, self.end_id = processor.get_piece_size(), processor.eos_id()
        self._ids, self._byte_ids, surfaces = {}, [None] * 256, [b""] * self.size
        self._kinds = np.full(self.size, _VISIBLE, np.int8)
        for token_id, piece in enumerate(processor.id_to_piece(list(range(self.size)))):
            if processor.is_control(token_id):
                self._kinds[token_id] = _CONTROL
            elif processor.is_byte(token_id):
                self._kinds[token_id], surfaces[token_id] = _BYTE, bytes.fromhex(
                    piece[3:5]
                )
                self._byte_ids[surfaces[token_id][0]] = token_id
            elif processor.is_unknown(token_id):
                surfaces[token_id] = processor.decode([token_id]).encode()
            else:
                self._kinds[token_id] = _VISIBLE if piece.strip(SPACE_MARK) else _SPACES
                self._ids[piece], surfaces[token_id] = (
                    token_id,
                    piece.replace(SPACE_MARK, " ").encode(),
                )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._surface_sizes = pc.binary_length(self._surfaces).to_numpy()
        scores = processor.get_score(list(self._ids.values()))
        self._encoder = BacktrackingEncoder(dict(zip(self._ids, scores)))
        self._cuts, self._cache = (
            _build_unmergeable_split_rule(list(self._ids)),
            PretokenCache(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens."""
        normalized = pa.array(
            map(self._library.normalize, texts.to_pylist()), pa.string()
        )
        pretokens = pretokenize(normalized, self._cuts)
        return self._cache.encode(pretokens, self._encode_units)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list. Control tokens are dropped and each invalid byte becomes U+FFFD."""
        values, offsets = flatten_lists(ids)
        data, byte_offsets = flatten_utf8(self._surfaces.take(values))
        texts = [
            self._finish(values[a:b], data[byte_offsets[a] : byte_offsets[b]])
            for a, b in pairwise(offsets)
        ]
        return pa.array(texts, pa.string())

    def _encode_units(self, pretokens: pa.Array) -> pa.ListArray:
        return to_token_id_array(map(self._encode_unit, pretokens.to_pylist()))

    def _encode_unit(self, pretoken: str) -> list[int]:
        ids = []
        for piece in self._encoder.split(pretoken):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids

    def _finish(self, ids: np.ndarray, surface_bytes: np.ndarray) -> str:
        """Decode the concatenated surface bytes of ``ids`` to text.

        Model-specific cases are delegated to the library: stripping leading spaces, and replacing
        byte pieces that are invalid UTF-8 or are interrupted by a control token.
        """
        kinds = self._kinds[ids]
        prefix_len = np.argmax(np.append(kinds == _VISIBLE, True)) + 1
        byte_offset = self._surface_sizes[ids[:prefix_len]].sum()
        with suppress(UnicodeDecodeError):
            if not ((kinds[:-1] == _CONTROL) & (kinds[1:] == _BYTE)).any():
                return self._library.decode(ids[:prefix_len].tolist()) + str(
                    surface_bytes[byte_offset:], "utf-8"
                )
        return self._library.decode(ids.tolist())


def _build_unmergeable_split_rule(pieces: list[str]) -> SplitRule:
    """Build a rule that splits at character boundaries whose byte pair occurs in no piece."""
    data, offsets = flatten_utf8(pa.array(pieces))
    is_interior = np.ones(len(data), bool)
    is_interior[offsets[:-1]] = False
    can_split = np.ones((256, 256), bool)
    can_split[data[:-1][is_interior[1:]], data[is_interior]] = False
    can_split[:, 0x80:0xC0] = False
    return lambda previous, current, _: can_split.ravel()[
        previous.astype(np.uint16) << 8 | current
    ]


def encode_pieces(
    docs: DataFrame, tokenizer: SentencePieceTokenizer, add_eos: bool = True
) -> DataFrame:
    """Add the token ``ids`` of each full text. A null or empty text gets only the EOS id."""

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [append_id(ids, tokenizer.end_id) if add_eos else ids]

    return map_text_batches(
        docs, encode, "ids array<int>", slice_bytes=ENCODING_SLICE_BYTES
    )


def decode_pieces(encoded: DataFrame, tokenizer: SentencePieceTokenizer) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null lists and null ids produce no text.

    An id outside the vocabulary fails the job.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for rows in slice_by_size(
                ids.value_lengths().to_numpy(), ENCODING_SLICE_BYTES // 4
            ):
                yield tokenizer.decode(ids[rows])

    ids = F.coalesce(F.array_compact(F.col("ids").cast("array<int>")), F.array())
    return encoded.withColumn("decoded", decode(ids))


def encode_with_digests(
    docs: DataFrame, tokenizer: SentencePieceTokenizer, keep_ids: bool = True
) -> DataFrame:
    """Encode with an EOS id and decode in a single pass to audit the round trip.

    Adds ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by spaces), ``decoded_sha256``
    (of the decoded text in UTF-8) and, with ``keep_ids``, the ``ids``.
    """

    def compute_digests(strings: pa.Array) -> list[str]:
        data, offsets = flatten_utf8(strings)
        return [hashlib.sha256(data[a:b]).hexdigest() for a, b in pairwise(offsets)]

    def round_trip(texts: pa.Array) -> list:
        ids = append_id(tokenizer.encode(texts), tokenizer.end_id)
        id_strings = (
            pa.array(np.arange(tokenizer.size)).cast(pa.string()).take(ids.values)
        )
        serialized_ids = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, id_strings), " "
        )
        n_tokens = ids.value_lengths().cast(pa.int64())
        return [
            n_tokens,
            compute_digests(serialized_ids),
            compute_digests(tokenizer.decode(ids)),
            *[ids] * keep_ids,
        ]

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>" * keep_ids
    return map_text_batches(docs, round_trip, schema, slice_bytes=ENCODING_SLICE_BYTES)
