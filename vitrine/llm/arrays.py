"""Text batches as flat NumPy arrays, so that tasks avoid Python loops over words or bytes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB

LOW_BYTES = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Consecutive texts of a column, starting at ``first_row``. Text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray
    first_row: int = 0

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.bounds, self.first_row)


def text_batches(column: pa.Array, max_bytes: int) -> Iterator[Texts]:
    """Yield string or binary values in batches of up to ``max_bytes``, or one oversized text. Nulls become empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    start = 0
    while start < len(column):
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        content = bytes(memoryview(data or b"")[bounds[start] : bounds[stop]])
        yield Texts(content, bounds[start : stop + 1] - bounds[start], start)
        start = stop


class Words:
    """Words delimited by ``separators``, stored as byte offsets into the batch's data.

    Text i contains the words with indices from ``bounds[i]`` up to, but excluding, ``bounds[i + 1]``.
    """

    def __init__(self, texts: Texts, separators: bytes = WHITE_SPACE):
        self._data = texts.data
        self._separators = separators
        in_word = np.frombuffer(
            texts.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = [
            lengths_to_offsets(self.ends - self.starts),
            self._data.translate(None, self._separators),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *map(pa.py_buffer, buffers)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte chunks."""
        chunks = np.ndarray(len(self._data), "<u8", self._data + bytes(8), strides=(1,))
        lengths = self.ends - self.starts
        hashes = _mix_hash(
            chunks[self.starts] & LOW_BYTES[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        word_idx, chunk_idx = expand_ranges(np.ones_like(lengths), (lengths + 7) // 8)
        rest = (
            chunks[self.starts[word_idx] + 8 * chunk_idx]
            & LOW_BYTES[np.minimum(lengths[word_idx] - 8 * chunk_idx, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            _mix_hash(
                _mix_hash(rest) + chunk_idx.astype(np.uint64) * np.uint64(GOLDEN)
            ),
        )
        return _mix_hash(hashes)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * np.uint64(MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(MIX_2)
    return values ^ (values >> 31)


def ngram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial hash of every n-gram of ``length`` symbols by repeated doubling."""
    symbols = symbols.astype(np.uint64, copy=False)
    hashes, width = symbols, 1
    for bit in f"{length:b}"[1:]:
        hashes = hashes[:-width] * np.uint64(pow(GOLDEN, width, 2**64)) + hashes[width:]
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(GOLDEN) + symbols[width:]
            width += 1
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segment_indices(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(bounds, positions, "right") - 1


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indices and values."""
    lengths = ends - starts
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(lengths))[range_indices],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must be positive. A prefix sorts before its extensions.

    Uses prefix doubling: each pass doubles the sorted prefix length and sorts only the suffixes still tied.
    """
    count = len(symbols)
    symbol_bits = int(symbols.max(initial=1)).bit_length()
    prefix_length = max((63 - count.bit_length()) // symbol_bits, 1)
    padded = np.concatenate([symbols, np.zeros(prefix_length, symbols.dtype)])
    keys = np.zeros(count, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + count]

    # Pack each position into the low bits of its key so a plain sort can replace the much slower argsort.
    position_bits = count.bit_length()
    if symbol_bits + position_bits < 64:
        order = np.sort(keys << position_bits | np.arange(count)) & (
            2**position_bits - 1
        )
    else:
        order = np.argsort(keys)
    suffix_ranks = np.zeros(count + 1, np.int32)
    positions = np.arange(count)
    suffixes = order
    keys = keys.take(order)
    while len(positions):
        is_run_start = run_start_mask(keys)
        suffix_ranks[suffixes] = ranks = np.maximum.accumulate(
            is_run_start * (positions + 1)
        )
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        positions = positions.take(tied)
        suffixes = suffixes.take(tied)
        keys = ranks.take(tied) << position_bits | suffix_ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        # The keys are already sorted except for short runs, which the stable sort exploits.
        permutation = np.argsort(keys, kind="stable")
        order[positions] = suffixes = suffixes.take(permutation)
        keys = keys.take(permutation)
        prefix_length = 2 * prefix_length
    return order
