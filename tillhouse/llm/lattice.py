"""Batched Viterbi search for the best segmentation of words into vocabulary pieces.

Words of equal length are processed together, one position at a time. Hashes of the substrings that
end at a position are looked up in a sorted index of the pieces, and a vectorised maximum over the
matches gives the score and backpointer for that position.

A unigram model scores a path by summing its piece scores. Byte-pair encoding (BPE) has no such
score, but its output is the only path on which every adjacent pair, encoded in isolation, yields
the same two pieces. Disallowing all other transitions makes the search reproduce BPE exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import (
    HASH_BASE,
    RaggedArray,
    SortedHashes,
    splitmix64,
    lengths_to_offsets,
)
from tillhouse.llm.words import code_points

# Sentinel rank for a pair with no merge rule.
NO_MERGE_RANK = np.iinfo(np.int32).max
# Words longer than this are rare, so they are padded to a power of two to share a batch.
EXACT_WIDTHS = 32
# Target number of lattice positions held in memory at once.
BLOCK_CELLS = 1 << 16
VERDICT_BITS = 20
# Lookup results for a substring that is not a piece: a suffix of some piece, or no match.
ENDING, NOTHING = -1, -2


class BpeMerges:
    """Ranked BPE merge rules and the merge sequence that builds each piece from its symbols.

    Piece id `len(pieces)` is a sentinel for anything that never merges.
    """

    def __init__(self, pieces: Sequence[str], ranks: Mapping[tuple[str, str], int]):
        ids = {piece: index for index, piece in enumerate(pieces)}
        sentinel = len(pieces)
        self._width = sentinel + 1
        pairs = np.array([ids[a] * self._width + ids[b] for a, b in ranks], np.int64)
        self._ranks = SortedHashes(
            splitmix64(pairs), np.fromiter(ranks.values(), np.int32), NO_MERGE_RANK
        )

        states, first_states, self.buildable = [], [], []
        for piece in [*pieces, ""]:
            first_states.append(len(states))
            for parts, rank in _merge_steps(piece, ranks):
                states.append(
                    (rank, ids.get(parts[0], sentinel), ids.get(parts[-1], sentinel))
                )
            self.buildable.append(len(parts) == 1)
        self._first_state = np.array(first_states)
        self._next_rank, self._leftmost, self._rightmost = np.array(
            states, np.int32
        ).T.copy()

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair, concatenated and re-encoded, yields the same two pieces."""
        pairs = left.astype(np.int64) * self._width + right
        slots = (pairs.view(np.uint64) * HASH_BASE >> 64 - VERDICT_BITS).view(np.int64)
        entries = self._recent_verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            keys, inverse = np.unique(pairs[misses], return_inverse=True)
            entries[misses] = (keys << 1 | self._replay(*np.divmod(keys, self._width)))[
                inverse
            ]
            self._recent_verdicts[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    @cached_property
    def _recent_verdicts(self) -> np.ndarray:
        """Fixed-size cache for `stay_apart`: each slot packs a pair key and a low result bit."""
        return np.full(1 << VERDICT_BITS, -1, np.int64)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and check that no cross-boundary merge takes priority."""
        separate = np.ones(len(left), bool)
        active = np.arange(len(left))
        a = self._first_state[left]
        b = self._first_state[right]
        while len(active):
            boundary_pairs = (
                self._rightmost[a].astype(np.int64) * self._width + self._leftmost[b]
            )
            boundary_rank = self._ranks.get(splitmix64(boundary_pairs))
            next_a = self._next_rank[a]
            next_b = self._next_rank[b]
            crosses = (boundary_rank < next_a) & (boundary_rank <= next_b)
            separate[active[crosses]] = False
            pending = ~crosses & (np.minimum(next_a, next_b) < NO_MERGE_RANK)
            a_first = next_a <= next_b
            active = active[pending]
            a = (a + a_first)[pending]
            b = (b + ~a_first)[pending]
        return separate


def _merge_steps(
    piece: str, ranks: Mapping[tuple[str, str], int]
) -> Iterator[tuple[list[str], int]]:
    """Yield the parts and next merge rank at each step. Lowest rank merges first, then leftmost."""
    parts = list(piece) or [""]
    while True:
        pair_ranks = [ranks.get(pair, NO_MERGE_RANK) for pair in pairwise(parts)]
        rank = min(pair_ranks, default=NO_MERGE_RANK)
        yield parts, rank
        if rank == NO_MERGE_RANK:
            return
        pos = pair_ranks.index(rank)
        parts = [*parts[:pos], parts[pos] + parts[pos + 1], *parts[pos + 2 :]]


@dataclass(frozen=True)
class BestPaths:
    """The best segmentation of every word prefix, indexed by the position of its last symbol."""

    last_piece: np.ndarray
    piece_count: np.ndarray


class Lattice:
    """A vocabulary indexed for Viterbi search.

    Empty pieces are never used. A symbol without a piece of its own maps to piece id `unknown`.
    """

    def __init__(
        self,
        pieces: Sequence[str],
        scores: Sequence[float] = (),
        merges: BpeMerges | None = None,
    ):
        self.unknown = len(pieces)
        self._merges = merges
        if merges:
            pieces = [
                piece if valid else "" for piece, valid in zip(pieces, merges.buildable)
            ]
            scores = [0.0] * len(pieces)
        # Append scores for the unknown piece (with SentencePiece's penalty), NOTHING and ENDING.
        self._scores = np.array([*scores, min(scores) - 10, -np.inf, -np.inf])
        piece_chars = code_points(pieces)
        self._lengths = np.append(piece_chars.lengths, 1)
        self._keys = _build_suffix_index(piece_chars)

    def search(self, words: RaggedArray) -> BestPaths:
        """Find the best segmentation of every prefix of each word. Words must be non-empty."""
        paths = BestPaths(*np.empty((2, len(words.values)), np.int32))
        padded = 1 << np.ceil(np.log2(words.lengths)).astype(np.int64)
        widths = np.where(words.lengths <= EXACT_WIDTHS, words.lengths, padded)
        for width in np.unique(widths):
            bucket = np.flatnonzero(widths == width)
            batch_size = max(BLOCK_CELLS // width, 64)
            for batch in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                positions = np.arange(words.lengths[batch].max())[:, None]
                valid = positions < words.lengths[batch]
                indices = np.where(valid, words.starts[batch] + positions, 0)
                last_piece, count = self._advance(words.values[indices])
                paths.last_piece[indices[valid]] = last_piece[valid]
                paths.piece_count[indices[valid]] = count[valid]
        return paths

    def divide(self, words: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return the piece ids of each word and the position of each piece's last symbol."""
        paths = self.search(words)
        pos = words.offsets[1:] - 1
        offsets = lengths_to_offsets(paths.piece_count[pos])
        ends = np.empty(offsets[-1], np.int64)
        starts = offsets[:-1]
        while len(pos):
            count = paths.piece_count[pos]
            ends[starts + count - 1] = pos
            pos = (pos - self._lengths[paths.last_piece[pos]])[count > 1]
            starts = starts[count > 1]
        return RaggedArray(paths.last_piece[ends], offsets), ends

    def _advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass over a matrix with one word per column."""
        width, n_words = symbols.shape
        best_score = np.zeros((width + 1, n_words))
        last = np.full((width + 1, n_words), self.unknown, np.int32)
        count = np.zeros((width + 1, n_words), np.int32)
        columns = np.arange(n_words)
        for end, pieces in enumerate(self._pieces_by_end(symbols), start=1):
            begin = end - len(pieces)
            path_scores = best_score[begin:end] + self._scores.take(pieces)
            if self._merges:
                edges = np.flatnonzero(pieces >= 0)
                allowed = self._merges.stay_apart(
                    last[begin:end].take(edges), pieces.take(edges)
                )
                path_scores.put(edges[~allowed], -np.inf)
            best_index = path_scores.argmax(axis=0)
            best_score[end] = path_scores[best_index, columns]
            last[end] = pieces[best_index, columns]
            count[end] = count[begin + best_index, columns] + 1
        return last[1:], count[1:]

    def _pieces_by_end(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the pieces that end at each position, one row per length from longest to 1."""
        width, n_words = symbols.shape
        flat = symbols.ravel().astype(np.uint64) + 1
        block_rows = max(BLOCK_CELLS // n_words, 1)
        for first_row in range(0, width, block_rows):
            n_rows = min(block_rows, width - first_row)
            cells = np.arange(first_row * n_words, (first_row + n_rows) * n_words)
            hashes = np.zeros(len(cells), np.uint64)
            layers = []
            while len(cells):
                hashes = (hashes + flat.take(cells - len(layers) * n_words)) * HASH_BASE
                matches = self._keys.get(hashes)
                layers.append(np.full((n_rows, n_words), NOTHING, np.int32))
                layers[-1].put(cells - first_row * n_words, matches)
                extendable = np.flatnonzero(
                    (matches != NOTHING) & (cells >= len(layers) * n_words)
                )
                cells = cells[extendable]
                hashes = hashes[extendable]
            layers[0][layers[0] < 0] = self.unknown
            for position, pieces in enumerate(
                np.stack(layers[::-1], axis=1), start=first_row + 1
            ):
                yield pieces[-position:]


def _build_suffix_index(pieces: RaggedArray) -> SortedHashes:
    """Map the hash of every piece suffix to its piece id, or to `ENDING` if it is not a piece.

    Because all suffixes are indexed, a lookup miss rules out all longer substrings ending there.
    """
    keys, piece_ids = [], []
    active = np.flatnonzero(pieces.lengths)
    hashes = np.zeros(len(active), np.uint64)
    while len(active):
        length = len(keys) + 1
        hashes = (
            hashes + pieces.values[pieces.offsets[active + 1] - length] + 1
        ) * HASH_BASE
        is_complete = pieces.lengths[active] == length
        keys.append(hashes)
        piece_ids.append(np.where(is_complete, active, ENDING))
        active = active[~is_complete]
        hashes = hashes[~is_complete]
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    piece_by_key = np.full(len(unique_keys), ENDING)
    np.maximum.at(piece_by_key, inverse, np.concatenate(piece_ids))
    return SortedHashes(unique_keys, piece_by_key, NOTHING)
