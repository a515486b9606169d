"""Bottom-k sketches of word shingles and exact Jaccard similarity checks."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    bit_count,
    ceil,
    floor,
    greatest,
    least,
    lit,
    sort_array,
    when,
)

from tillhouse.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
)
from tillhouse.llm.words import tokenize_whitespace

# The bitmap signature allocates four bits per sketch value.
SIGNATURE_BITS_PER_VALUE = 4
MATRIX_COLUMNS = 1024


@dataclass(frozen=True)
class BottomKConfig:
    """Near-duplicate thresholds and sketch-based filters for candidate pairs.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text's shingle set contains its
    distinct n-grams of `shingle_words` words. A shorter text yields one shingle of all its words.
    """

    shingle_words: int = 5
    min_percent: int = 80
    """Minimum Jaccard similarity of a near-duplicate pair, in percent."""
    k: int = 128
    miss_rate: float = 1e-7
    """Maximum false negative probability per pair, reached at exactly `min_percent` similarity."""

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or self.least_shared < 1
        ):
            raise ValueError(
                f"{self} can't find its pairs; a low similarity needs a larger k"
            )

    @property
    def least_shared(self) -> int:
        """Minimum shared hashes in the bottom k of a matching pair's union, up to `miss_rate`."""
        p, cdf = self.min_percent / 100, 0.0
        for shared in range(self.k):
            cdf += math.comb(self.k, shared) * p**shared * (1 - p) ** (self.k - shared)
            if cdf > self.miss_rate:
                return shared
        return self.k

    @property
    def signature_words(self) -> int:
        return math.ceil(self.k * SIGNATURE_BITS_PER_VALUE / 64)

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return each text's shingle set size, k smallest hashes and bitmap signature.

        Each hash flips one signature bit, so the Hamming distance between two signatures is at most
        the size of the symmetric difference of their sketches.
        """
        words = tokenize_whitespace(texts, lower=True)
        # Pad the end of each text so that a short text still yields one full shingle.
        padding = self.shingle_words - 1
        padded = np.insert(
            words.spellings.hashes(), np.repeat(words.offsets[1:], padding), 0
        )
        counts = np.maximum(words.counts - padding, np.sign(words.counts))
        positions = concat_ranges(
            words.offsets[:-1] + padding * np.arange(len(texts)), counts
        )
        hashes = rolling_hashes(padded, self.shingle_words)[positions].view(np.int64)
        shingles = RaggedArray(hashes, lengths_to_offsets(counts))
        for row in np.split(hashes, shingles.offsets[1:-1]):
            row.sort()
        is_first = run_start_mask(hashes, shingles.owners)
        shingle_sets = RaggedArray(
            hashes[is_first], lengths_to_offsets(is_first)[shingles.offsets]
        )
        sketches = shingle_sets.slices(
            shingle_sets.starts, np.minimum(shingle_sets.lengths, self.k)
        )

        num_bits = 64 * self.signature_words
        bit_indices = sketches.owners * num_bits + sketches.values % num_bits
        packed = np.packbits(
            np.bincount(bit_indices, minlength=len(texts) * num_bits) & 1
        ).view(np.int64)
        signatures = RaggedArray(
            packed, np.arange(len(texts) + 1) * self.signature_words
        )
        return shingle_sets.lengths, sketches.to_lists(), signatures.to_lists()

    def needed_overlap(self, size: Column) -> Column:
        """Return the minimum sketch overlap between a set of this size and any near duplicate.

        Uses the greater of the probabilistic and deterministic bounds. The latter holds because a
        sketch has no more unmatched hashes than there are hashes exclusive to one of the sets.
        """
        sketch_size = least(size, lit(self.k))
        estimated_bound = ceil(sketch_size * self.least_shared / self.k)
        guaranteed_bound = sketch_size - floor(
            size * (100 - self.min_percent) / self.min_percent
        )
        full_set_bound = when(
            self._has_whole_partners(size), ceil(size * self.min_percent / 100)
        )
        return greatest(estimated_bound, guaranteed_bound, full_set_bound)

    def needed_by_larger(self, size: Column) -> Column:
        """Return `needed_overlap` for near duplicates of equal or greater size."""
        full_set_bound = when(
            self._has_whole_partners(size), self._least_intersection(size, size)
        )
        return greatest(full_set_bound, self.needed_overlap(size))

    def may_overlap(self, a: Column, b: Column) -> Column:
        """Check whether two sets can reach the required overlap, given `size` and `signature`."""
        min_size = least(a["size"], b["size"])
        max_size = greatest(a["size"], b["size"])
        word_pairs = [
            (a["signature"][i], b["signature"][i]) for i in range(self.signature_words)
        ]
        hamming_distance = sum(bit_count(x.bitwiseXOR(y)) for x, y in word_pairs)
        min_sketch_size = least(min_size, lit(self.k))
        max_sketch_size = least(max_size, lit(self.k))
        guaranteed_bound = max_sketch_size - (
            max_size - self._least_intersection(min_size, max_size)
        )
        min_overlap = greatest(
            guaranteed_bound, ceil(max_sketch_size * self.least_shared / self.k)
        )
        passes_size_filter = 100 * min_size >= self.min_percent * max_size
        return passes_size_filter & (
            hamming_distance <= min_sketch_size + max_sketch_size - 2 * min_overlap
        )

    def passes_estimate(self, a: Column, b: Column) -> Column:
        """Check whether enough of the union's bottom-k hashes appear in both sketches."""
        union_sketch = F.slice(sort_array(array_union(a, b)), 1, self.k)
        overlap = F.size(array_intersect(array_intersect(a, b), union_sketch))
        return overlap * self.k >= self.least_shared * F.size(union_sketch)

    def linked(self, a: bytes, b: bytes) -> bool:
        """Check whether two texts meet the Jaccard threshold on their full, unhashed shingle sets."""
        shingles_a = self._shingles(a)
        shingles_b = self._shingles(b)
        overlap = len(shingles_a & shingles_b)
        return 100 * overlap >= self.min_percent * (
            len(shingles_a) + len(shingles_b) - overlap
        )

    def links_between(
        self, texts: pa.Array, left: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of all `linked` pairs between the first `left` texts and the rest.

        Intersection sizes are computed as a matrix product over the shingles present on both sides.
        """
        words = tokenize_whitespace(texts, lower=True)
        token_ids = words.by_text(words.spellings.distinct()[1])
        widths = np.minimum(words.counts, self.shingle_words)
        counts = words.counts - widths + 1
        shingles = token_ids.slices(
            concat_ranges(token_ids.starts, counts), np.repeat(widths, counts)
        )
        text_indices = np.repeat(np.arange(len(texts)), counts)
        pair_keys = np.sort(
            shingles.distinct()[1].astype(np.int64) * len(texts) + text_indices
        )
        shingle_ids, row_indices = np.divmod(
            pair_keys[run_start_mask(pair_keys)], len(texts)
        )
        set_sizes = np.bincount(row_indices)

        is_first = run_start_mask(shingle_ids)
        on_both_sides = (row_indices[is_first] < left) & (
            row_indices[np.roll(is_first, -1)] >= left
        )
        is_shared = on_both_sides[shingle_ids]
        col_indices = np.cumsum(on_both_sides)[shingle_ids[is_shared]]
        row_indices = row_indices[is_shared]
        intersection_sizes = np.zeros((left, len(texts) - left), np.int64)
        splits = np.flatnonzero(run_start_mask(col_indices // MATRIX_COLUMNS))[1:]
        for rows, columns in zip(
            np.split(row_indices, splits),
            np.split(col_indices % MATRIX_COLUMNS, splits),
        ):
            matrix = np.zeros((len(texts), MATRIX_COLUMNS), np.float32)
            matrix[rows, columns] = 1
            intersection_sizes += (matrix[:left] @ matrix[left:].T).astype(np.int64)
        union_sizes = set_sizes[:left, None] + set_sizes[left:] - intersection_sizes
        left_indices, right_indices = np.nonzero(
            100 * intersection_sizes >= self.min_percent * union_sizes
        )
        return left_indices, right_indices + left

    def _has_whole_partners(self, size: Column) -> Column:
        """Check whether even the largest possible near duplicate fits entirely in its sketch."""
        return size * 100 <= self.k * self.min_percent

    def _least_intersection(self, size: Column, other_size: Column) -> Column:
        return ceil((size + other_size) * self.min_percent / (100 + self.min_percent))

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )
