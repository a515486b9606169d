"""Partition the word-level suffixes of a corpus into balanced groups by prefix."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import rolling_hashes
from tillhouse.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    split_batch,
    map_groups,
    map_partitions,
)
from tillhouse.llm.words import TokenizedTexts, tokenize_whitespace
from tillhouse.session import shuffle_partitions

# Prefixes are counted in CELLS hash buckets, which bounds the plan size, and summed in PORTIONS shards.
CELLS, PORTIONS = 1 << 18, 256
COUNTS_SCHEMA = "portion int, counts binary"


@dataclass(frozen=True)
class PrefixPlan:
    """A partitioning plan that groups each suffix by its shortest sufficiently rare prefix.

    Prefixes have 1, 2, 4, ... words, up to the full window. Equal windows have equal prefixes, so
    no suffix tree node at that depth is split across groups. Bucket collisions only make prefixes
    longer than necessary.
    """

    window: int
    groups: int
    crowded: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, window: int, group_suffixes: int) -> PrefixPlan:
        """Build a plan from the prefix counts of all `text` suffixes of at least `window` words."""

        def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            counts = np.zeros(CELLS, np.int64)
            for chunk in (
                chunk for batch in batches for chunk in split_batch(batch, CHUNK_BYTES)
            ):
                for prefixes in _hash_prefixes(
                    tokenize_whitespace(chunk["text"]), window
                ):
                    counts += np.bincount(prefixes % CELLS, minlength=CELLS)
            yield np.arange(PORTIONS), [
                shard.tobytes() for shard in np.split(counts, PORTIONS)
            ]

        partial_counts = map_partitions(
            texts.select("text"), count_prefixes, COUNTS_SCHEMA
        )
        counts = np.zeros((PORTIONS, CELLS // PORTIONS), np.int64)
        for shard_id, totals in map_groups(
            partial_counts, "portion", _sum_counts, COUNTS_SCHEMA
        ).collect():
            counts[shard_id] = np.frombuffer(totals, np.int64)
        n_suffixes = int(counts.sum()) // len(_lengths(window))
        n_groups = max(
            n_suffixes // group_suffixes + 1, 4 * shuffle_partitions(texts.sparkSession)
        )
        return cls(
            window, n_groups, counts.ravel() > max(n_suffixes // n_groups // 4, 1)
        )

    def groups_of(self, words: TokenizedTexts) -> np.ndarray:
        """Return the group id of each suffix of at least `window` words."""
        *shorter_prefixes, selected = _hash_prefixes(words, self.window)
        for prefixes in reversed(shorter_prefixes):
            selected = np.where(self.crowded[prefixes % CELLS], selected, prefixes)
        return selected // CELLS % self.groups


def _lengths(window: int) -> list[int]:
    return [*(1 << exponent for exponent in range((window - 1).bit_length())), window]


def _hash_prefixes(words: TokenizedTexts, window: int) -> list[np.ndarray]:
    hashes, (_, starts) = words.spellings.hashes(), words.windows(window)
    return [
        rolling_hashes(hashes, length)[starts].view(np.int64)
        for length in _lengths(window)
    ]


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    total = np.zeros(CELLS // PORTIONS, np.int64)
    for batch in batches:
        for counts in batch["counts"].to_pylist():
            total += np.frombuffer(counts, np.int64)
    yield batch["portion"][:1], [total.tobytes()]
