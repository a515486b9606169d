"""NumPy utilities for vectorized processing of text batches."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# Base for all rolling hashes: the odd integer nearest to 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of the window starting at each position, zero-padded past the end."""
    hashes = values.astype(np.uint64)
    for shift in range(1, window_size):
        hashes *= HASH_BASE
        hashes[:-shift] += values[shift:]
    return splitmix64(hashes + np.uint64(window_size))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets: a cumulative sum with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column changes value."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` that is true within any half-open span `[start, end)`."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


class SortedHashes:
    """A sorted lookup table mapping unique 64-bit hashes to values.

    Hashes are uniformly distributed, so an index on their leading bits resolves most lookups
    without linear probing.
    """

    def __init__(self, hashes: np.ndarray, values: np.ndarray, default: int):
        order = np.argsort(hashes)
        prefix_bits = len(hashes).bit_length() + 1
        self._hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self._values = np.append(values[order], default).astype(np.int32)
        self._shift = 64 - prefix_bits
        prefixes = np.arange(1 << prefix_bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(self._hashes, prefixes).astype(np.int32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each hash in `keys`, or the default if it is not found."""
        slots = self._directory.take((keys >> self._shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self._hashes.take(slots) < keys)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._hashes.take(slots[pending]) < keys[pending]]
        return self._values.take(np.where(self._hashes.take(slots) == keys, slots, -1))


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: type = np.uint8) -> RaggedArray:
        """View an Arrow string or binary array as rows of `dtype` values."""
        _, offsets, data = array.buffers()
        has_large_offsets = array.type in (pa.large_binary(), pa.large_string())
        num_offsets = array.offset + len(array) + 1
        offsets = np.frombuffer(
            offsets, np.int64 if has_large_offsets else np.int32, num_offsets
        )
        offsets = offsets[array.offset :].astype(np.int64)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at `indices`, in that order."""
        return self.slices(self.starts[indices], self.lengths[indices])

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Build a new ragged array from arbitrary slices of the flat values."""
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row of integers or booleans."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of runs of true values, split at row boundaries."""
        padded = np.concatenate([[False], self.values, [False]])
        is_boundary = padded[1:] != padded[:-1]
        is_boundary[self.offsets] = True
        return np.flatnonzero(is_boundary & padded[1:]), np.flatnonzero(
            is_boundary & padded[:-1]
        )

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the unique rows and each original row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        unique_rows = RaggedArray.from_binary(encoded.dictionary, self.values.dtype)
        return unique_rows, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each row, computed over 8-byte blocks."""
        data = np.concatenate([self.values.view(np.uint8), np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        byte_lengths = self.lengths * self.values.itemsize
        block_counts = byte_lengths // 8 + 1
        block_offsets = 8 * concat_ranges(0, block_counts)
        remaining_bytes = np.repeat(byte_lengths, block_counts) - block_offsets
        blocks = uint64_windows[
            np.repeat(self.starts * self.values.itemsize, block_counts) + block_offsets
        ]
        blocks <<= (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        blocks += remaining_bytes.astype(np.uint64) * HASH_BASE
        return np.add.reduceat(
            splitmix64(blocks), lengths_to_offsets(block_counts)[:-1]
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
