"""An adaptive context-mixing range coder for blocks of token ids.

Each block starts from an empty model and stores its own alphabet and checksums, so it can be
decoded independently. Coding is serial within a block, so it is vectorized across blocks, one per
lane of a numpy array. Only integer arithmetic and correctly rounded division are used, so the
output is identical on every machine. ``a - b >> _SIGN`` is a branchless mask for ``a < b``.

Block layout (little-endian)::

    u32 CRC-32 of the rest | u32 CRC-32 of the ids as u32 | u16 id count | u16 alphabet size
    u8 alphabet deltas, 255 to escape a large one | u32 escaped deltas | u32 code digits
"""

import struct
import zlib
from collections.abc import Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np

from goalpost.llm.arrays import sizes_to_offsets

IDS_PER_BLOCK = 4096
ID_LIMIT = 1 << 24

_HEADER_FORMAT = "<IHH"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_GAP_ESCAPE = 255
_DIGIT_BITS = 32
_FULL_RANGE = 1 << 60
_RENORMALIZE_THRESHOLD = _FULL_RANGE >> _DIGIT_BITS
_PAIR_SLOTS = 512
_NUM_CONTEXTS = 32
_FREQUENCY_UPDATE_STEPS = (128, 512, 1024, 2048)
_TILE_SIZE = 112

# Inner-loop operands, including constants, are flat arrays of one dtype. This halves numpy's
# per-call overhead, making it worthwhile to run few lanes so their tables fit in the CPU cache.
_int32 = partial(np.array, dtype=np.int32)
_ONE, _SIGN = _int32(1), _int32(31)
_COUNT_BITS = _int32(16)
_COUNT_MASK = _int32(0xFFFF)
_PAIR_FACTOR = _int32(157)
_PAIR_MASK = _int32(_PAIR_SLOTS - 1)

# A predicted symbol is stored above four flag bits, two per order. A new prediction has none set.
_NOTE_BITS = _int32(4)
_NOTE_MASK = _int32(15)
_GUESSES_DIFFER = _int32(16)
_BLANK_1, _CONFIRMED_1, _BLANK_2, _CONFIRMED_2 = map(_int32, (1, 2, 4, 8))

# The weights of the three orders are packed into one integer, 16 bits each. This table maps the
# flag bits to an increment that adds one to the highest order that predicted correctly.
_WEIGHT_INCREMENTS = 1 << 16 * np.array(
    [2 if n & _CONFIRMED_2 else bool(n & _CONFIRMED_1) for n in range(16)]
)
_INITIAL_WEIGHTS = 3 | 1 << 16 | 1 << 32


class CorruptBlockError(ValueError):
    """Raised when a block does not match its checksum."""


class _Block(NamedTuple):
    checksum: int
    length: int
    alphabet: np.ndarray
    digits: np.ndarray


class _ContextMixer:
    """Models each lane's next-symbol probabilities as a weighted sum of three predictions.

    Order 0 uses the symbol frequencies so far, refreshed at fixed steps. Orders 1 and 2 predict
    the symbol that last followed the same one- or two-symbol context, and flag that prediction as
    blank, new or confirmed. The weights count how often each order was the highest correct one
    in the same mixing context, defined by both orders' flags and whether their predictions agree.
    """

    def __init__(self, alphabet_sizes: np.ndarray):
        lanes = np.arange(len(alphabet_sizes), dtype=np.int32)
        offsets = sizes_to_offsets(alphabet_sizes)
        self._sizes = alphabet_sizes
        self._first = offsets[:-1].astype(np.int32)
        self._pair_base = lanes * _PAIR_SLOTS
        self._weight_base = lanes * _NUM_CONTEXTS
        self._after_one = np.full(offsets[-1], _BLANK_1, np.uint16)
        self._after_two = np.full(len(lanes) * _PAIR_SLOTS, _BLANK_2, np.uint16)
        self._slot1, self._slot2 = self._first, self._pair_base
        self._last = self._zeros = np.zeros_like(lanes)
        self._weights = np.full(len(lanes) * _NUM_CONTEXTS, _INITIAL_WEIGHTS, "<i8")
        self._wins = np.empty(len(lanes), "<i8")
        self._wins_by_order = [self._wins.view("<i2")[order::4] for order in range(3)]
        self._counts = np.ones(offsets[-1], np.int32)
        self._steps = 0
        self._tabulate()

    def predict(self) -> np.ndarray:
        """Compute the next-symbol predictions and return each lane's total frequency."""
        entry1 = self._after_one.take(self._slot1, mode="wrap").astype(np.int32)
        entry2 = self._after_two.take(self._slot2, mode="wrap").astype(np.int32)
        self._guess1, self._guess2 = entry1 >> _NOTE_BITS, entry2 >> _NOTE_BITS
        diff_bits = entry1 ^ entry2
        context = np.minimum(diff_bits, diff_bits & _NOTE_MASK | _GUESSES_DIFFER)
        self._weight_slots = (self._weight_base + context).astype(np.intp)
        self._weights.take(self._weight_slots, out=self._wins, mode="wrap")
        self._scale, weight1, weight2 = [
            weight.astype(np.int32) for weight in self._wins_by_order
        ]
        self._boost1, self._boost2 = (
            weight1 * self._count_total,
            weight2 * self._count_total,
        )
        return self._scale * self._count_total + self._boost1 + self._boost2

    def symbol_at(self, target: np.ndarray) -> np.ndarray:
        """Look up the symbol whose interval contains ``target``, after subtracting the boosts."""
        if self._by_count is None:
            self._by_count = self._symbols_by_count()
        swapped = self._guess2 - self._guess1 >> _SIGN
        offset1 = self._passed(
            target - (self._boost2 & swapped), self._guess1, self._boost1
        )
        offset2 = self._passed(
            target - (self._boost1 & ~swapped), self._guess2, self._boost2
        )
        cum_count = (target - offset1 - offset2).astype(float) / self._scale.astype(
            float
        )
        indices = self._count_base + cum_count.astype(np.intp)
        return self._by_count.take(indices, mode="wrap").astype(np.int32)

    def take(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and width of each lane's next symbol, and update the model."""
        slots = (self._first + symbols).astype(np.intp)
        spans = self._spans.take(slots, mode="wrap")
        successors = symbols + _ONE
        below1 = self._guess1 - symbols >> _SIGN
        below2 = self._guess2 - symbols >> _SIGN
        match1 = (self._guess1 - successors >> _SIGN) ^ below1
        match2 = (self._guess2 - successors >> _SIGN) ^ below2
        start = (spans >> _COUNT_BITS) * self._scale
        width = (spans & _COUNT_MASK) * self._scale
        start += (self._boost1 & below1) + (self._boost2 & below2)
        width += (self._boost1 & match1) + (self._boost2 & match2)
        self._learn(symbols, slots, match1 & _CONFIRMED_1, match2 & _CONFIRMED_2)
        return start.astype(np.int64), width.astype(np.int64)

    def _passed(
        self, target: np.ndarray, predicted: np.ndarray, boost: np.ndarray
    ) -> np.ndarray:
        """Return how much of a predicted symbol's frequency boost lies below ``target``."""
        spans = self._spans.take((self._first + predicted).astype(np.intp), mode="wrap")
        offset = target - (spans >> _COUNT_BITS) * self._scale
        return np.minimum(np.maximum(offset, self._zeros), boost)

    def _learn(
        self,
        symbols: np.ndarray,
        slots: np.ndarray,
        flag1: np.ndarray,
        flag2: np.ndarray,
    ) -> None:
        self._weights[self._weight_slots] = self._wins + _WEIGHT_INCREMENTS.take(
            flag1 | flag2, mode="wrap"
        )
        entry = symbols << _NOTE_BITS
        self._after_one[self._slot1] = (entry | flag1).astype(np.uint16)
        self._after_two[self._slot2] = (entry | flag2).astype(np.uint16)
        pair_hash = (self._last * _PAIR_FACTOR + symbols) & _PAIR_MASK
        self._slot1, self._slot2 = slots, (self._pair_base + pair_hash).astype(np.intp)
        self._last = symbols
        self._steps += 1
        if self._steps <= _FREQUENCY_UPDATE_STEPS[-1]:
            np.add.at(self._counts, slots, _ONE)
        if self._steps in _FREQUENCY_UPDATE_STEPS:
            self._tabulate()

    def _tabulate(self) -> None:
        """Rebuild the frequency table, packing each count with its exclusive prefix sum."""
        self._running = np.cumsum(self._counts, dtype=np.int32) - self._counts
        lane_starts = self._running[self._first]
        cum_counts = self._running - np.repeat(lane_starts, self._sizes)
        self._spans = cum_counts << _COUNT_BITS | self._counts
        self._count_base = lane_starts.astype(np.intp)
        self._count_total = (self._sizes + self._steps).astype(np.int32)
        self._by_count = None

    def _symbols_by_count(self) -> np.ndarray:
        """Build the decoding table: each lane's symbols in order, repeated by their counts."""
        deltas = np.zeros(self._count_total.sum(), np.int16)
        deltas[self._running[1:]] = 1
        deltas[self._count_base[1:]] = 1 - self._sizes[:-1]
        return np.cumsum(deltas, dtype=np.int16)


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Compress blocks of 1 to ``IDS_PER_BLOCK`` ids. Each block is encoded independently."""
    lengths = np.array([len(block) for block in blocks])
    if not all(0 < length <= IDS_PER_BLOCK for length in lengths):
        raise ValueError(f"a block holds 1 to {IDS_PER_BLOCK} ids")
    alphabets = []
    symbols = np.zeros((len(blocks), lengths.max()), np.int16)
    id_to_symbol = np.empty(ID_LIMIT, np.int16)
    for lane, block in enumerate(blocks):
        ordered = np.sort(block)
        alphabet = np.concatenate(
            [ordered.compress(ordered[1:] != ordered[:-1]), ordered[-1:]]
        )
        if not 0 <= alphabet[0] <= alphabet[-1] < ID_LIMIT:
            raise ValueError(f"ids must lie from 0 to below {ID_LIMIT}")
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols[lane, : len(block)] = id_to_symbol.take(block)
        alphabets.append(alphabet)

    model = _ContextMixer(np.array([len(alphabet) for alphabet in alphabets]))
    # Each digit accumulates the additions to ``low`` between two shifts; carries propagate later.
    n_lanes = len(blocks)
    digit_sums = np.zeros((lengths.max() + 2) * n_lanes, np.int64)
    write_pos = n_lanes + np.arange(n_lanes)
    digit_counts = np.zeros(n_lanes, int)
    low = np.zeros(n_lanes, np.int64)
    span = np.full(n_lanes, _FULL_RANGE)
    end_steps = set(lengths.tolist())
    for step, column in enumerate(_transpose_tiled(symbols), start=1):
        unit = _approx_floor_divide(span, model.predict())
        start, width = model.take(column.astype(np.int32))
        low += unit * start
        span = unit * width
        (renorm_lanes,) = (span < _RENORMALIZE_THRESHOLD).nonzero()
        pos = write_pos[renorm_lanes]
        digit_sums[pos], write_pos[renorm_lanes] = low[renorm_lanes], pos + n_lanes
        low[renorm_lanes] = 0
        span[renorm_lanes] <<= _DIGIT_BITS
        if step in end_steps:
            digit_counts[lengths == step] = write_pos[lengths == step] // n_lanes + 1
    digit_sums[write_pos] = low
    digits = _propagate_carries(
        digit_sums.reshape(-1, n_lanes)[: write_pos.max() // n_lanes + 1]
    )
    return [
        _pack(block, alphabet, lane_digits[:count])
        for block, alphabet, lane_digits, count in zip(
            blocks, alphabets, digits, digit_counts
        )
    ]


def decode_blocks(packed: Sequence[bytes]) -> list[np.ndarray]:
    """Decode the ids of each block. Raises ``CorruptBlockError`` if any block is corrupt."""
    blocks = [_unpack(block) for block in packed]
    model = _ContextMixer(np.array([len(block.alphabet) for block in blocks]))
    digits = np.concatenate([block.digits for block in blocks])
    read_pos = sizes_to_offsets([len(block.digits) for block in blocks])[:-1] + 2
    code = digits[read_pos - 2].astype(np.int64) << _DIGIT_BITS | digits[read_pos - 1]
    span = np.full(len(blocks), _FULL_RANGE)
    symbols = np.empty((max(block.length for block in blocks), len(blocks)), np.int16)
    for column in symbols:
        total = model.predict()
        unit = _approx_floor_divide(span, total)
        target = (code.view(np.uint64) // unit.view(np.uint64)).astype(np.uint32)
        # This clamp is only needed for lanes that keep reading past the end of their block.
        target = np.minimum(target, (total - _ONE).view(np.uint32))
        column[:] = next_symbols = model.symbol_at(target.view(np.int32))
        start, width = model.take(next_symbols)
        code -= unit * start
        span = unit * width
        (renorm_lanes,) = (span < _RENORMALIZE_THRESHOLD).nonzero()
        pos = read_pos[renorm_lanes]
        code[renorm_lanes] = code[renorm_lanes] << _DIGIT_BITS | digits.take(
            pos, mode="wrap"
        )
        span[renorm_lanes] <<= _DIGIT_BITS
        read_pos[renorm_lanes] = pos + 1

    by_lane = zip(blocks, _transpose_tiled(symbols))
    decoded = [
        block.alphabet.take(lane_symbols[: block.length])
        for block, lane_symbols in by_lane
    ]
    if any(zlib.crc32(ids) != block.checksum for ids, block in zip(decoded, blocks)):
        raise CorruptBlockError("a block's ids do not match their checksum")
    return decoded


def _approx_floor_divide(span: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return an integer at or just below ``span / total``, using much faster float division."""
    return (span.astype(float) * (1 - 2.0**-50) / total.astype(float)).astype(np.int64)


def _propagate_carries(digit_sums: np.ndarray) -> np.ndarray:
    """Propagate carries through each column of sums and return one row of digits per column."""
    for pos in range(len(digit_sums) - 1, 0, -1):
        digit_sums[pos - 1] += digit_sums[pos] >> _DIGIT_BITS
    return _transpose_tiled(digit_sums.astype("<u4"))


def _transpose_tiled(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in tiles that fit in the CPU cache."""
    rows, columns = matrix.shape
    transposed = np.empty((columns, rows), matrix.dtype)
    for row, column in product(
        range(0, rows, _TILE_SIZE), range(0, columns, _TILE_SIZE)
    ):
        tile = matrix[row : row + _TILE_SIZE, column : column + _TILE_SIZE].copy()
        transposed[column : column + _TILE_SIZE, row : row + _TILE_SIZE] = tile.T
    return transposed


def _pack(ids: np.ndarray, alphabet: np.ndarray, digits: np.ndarray) -> bytes:
    deltas = alphabet.astype("<u4")
    deltas[1:] -= alphabet[:-1].astype("<u4")
    header = struct.pack(
        _HEADER_FORMAT, zlib.crc32(ids.astype("<u4")), len(ids), len(alphabet)
    )
    byte_deltas = np.minimum(deltas, _GAP_ESCAPE).astype(np.uint8)
    body = b"".join([header, byte_deltas, deltas[deltas >= _GAP_ESCAPE], digits])
    return zlib.crc32(body).to_bytes(4, "little") + body


def _unpack(block: bytes) -> _Block:
    body = block[4:]
    if len(body) < _HEADER_BYTES or zlib.crc32(body) != int.from_bytes(
        block[:4], "little"
    ):
        raise CorruptBlockError("a block's bytes do not match their checksum")
    checksum, length, alphabet_size = struct.unpack_from(_HEADER_FORMAT, body)
    deltas = np.frombuffer(body, np.uint8, alphabet_size, _HEADER_BYTES).astype("<u4")
    words = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + alphabet_size)
    escaped = np.flatnonzero(deltas == _GAP_ESCAPE)
    deltas[escaped] = words[: len(escaped)]
    return _Block(
        checksum, length, np.cumsum(deltas, dtype="<u4"), words[len(escaped) :]
    )
