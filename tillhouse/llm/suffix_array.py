"""A suffix array over one shard of text, with vectorized multi-pattern search."""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import run_start_mask


@dataclass(frozen=True)
class Patterns:
    """Search patterns, stored as slices of a single array of positive symbols."""

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


class SuffixArray:
    """The suffixes of `text`, sorted deeply enough to search for patterns of up to `depth` symbols.

    The text must end with the sentinel symbol 0, which matches no pattern.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.text = text
        self.order = _sort_suffixes(text, depth)

    def longest_matches(self, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and a text position of each pattern's longest matching prefix."""
        insertion_points = self._bisect(patterns, after_matches=False)
        neighbours = self.order[
            np.clip([insertion_points - 1, insertion_points], 0, len(self.order) - 1)
        ]
        left_lcp, right_lcp = (
            self._common(positions, patterns) for positions in neighbours
        )
        return np.maximum(left_lcp, right_lcp), np.where(
            left_lcp > right_lcp, *neighbours
        )

    def occurrences(self, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
        """Return the index in `order` of each pattern's first match, and its match count."""
        lower_bounds = self._bisect(patterns, after_matches=False)
        return lower_bounds, self._bisect(patterns, after_matches=True) - lower_bounds

    def _bisect(self, patterns: Patterns, after_matches: bool) -> np.ndarray:
        """Binary search for each pattern's lower bound, or its upper bound if `after_matches`."""
        size = len(self.order)
        bounds = np.zeros(len(patterns.starts), np.int64)
        for bit in reversed(range(size.bit_length())):
            probes = np.minimum(bounds + (1 << bit), size)
            positions = self.order[probes - 1]
            lcp = self._common(positions, patterns)
            expected = patterns.symbols.take(patterns.starts + lcp, mode="clip")
            is_smaller = self.text[positions + lcp] < expected
            sorts_before = np.where(lcp == patterns.lengths, after_matches, is_smaller)
            bounds = np.where(sorts_before, probes, bounds)
        return bounds

    def _common(self, positions: np.ndarray, patterns: Patterns) -> np.ndarray:
        """Return each pattern's longest common prefix (LCP) length with the text at `positions`."""
        lcp = np.zeros(len(positions), np.int64)
        active = np.flatnonzero(patterns.lengths)
        offset = 0
        while len(active):
            expected = patterns.symbols[patterns.starts[active] + offset]
            active = active[self.text[positions[active] + offset] == expected]
            offset += 1
            lcp[active] = offset
            active = active[patterns.lengths[active] > offset]
        return lcp


def _sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by as many symbols as fit in an int64, then break ties by prefix doubling."""
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 4)
    prefix_len = 63 // symbol_bits
    keys = text.astype(np.int64)
    for offset in range(1, prefix_len):
        keys <<= symbol_bits
        keys[:-offset] |= text[offset:]
    order = np.argsort(keys)
    keys = keys[order]
    tied = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    while prefix_len < depth and len(tied):
        is_first = run_start_mask(keys)
        rank[order[tied]] = np.maximum.accumulate(np.where(is_first, tied, 0)) + 1
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        positions = order[tied]
        keys = (
            rank[positions] * (size + 1)
            + rank[np.minimum(positions + prefix_len, size)]
        )
        tie_order = np.argsort(keys, kind="stable")
        order[tied], keys, prefix_len = (
            positions[tie_order],
            keys[tie_order],
            2 * prefix_len,
        )
    return order
