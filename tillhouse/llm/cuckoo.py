"""A cuckoo filter over digests, and an index that also stores the text for each fingerprint.

See Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo filter: practically better than Bloom"
(CoNEXT 2014).
"""

from __future__ import annotations

import random
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

SLOTS_PER_BUCKET = 4
MAX_KICKS = 200


class CuckooFilter:
    """Stores a 16-bit fingerprint per digest in one of two buckets. 0 marks an empty slot."""

    def __init__(self, fingerprints: bytes):
        self.fingerprints = array("H", fingerprints)

    def hits(self, digest: bytes) -> list[int]:
        """Return slots with a matching fingerprint. The false positive rate is about 1 in 10,000."""
        fingerprint, bucket = self._home(digest)
        buckets = {bucket, self._other_nest(bucket, fingerprint)}
        slots = (slot for bucket in buckets for slot in _bucket_slots(bucket))
        return [slot for slot in slots if self.fingerprints[slot] == fingerprint]

    def _home(self, digest: bytes) -> tuple[int, int]:
        return (
            int.from_bytes(digest[:2]) or 1,
            int.from_bytes(digest[2:10]) % self._nests,
        )

    def _other_nest(self, bucket: int, fingerprint: int) -> int:
        """Return the alternate bucket. Self-inverse because the bucket count is a power of two."""
        return (bucket ^ fingerprint * 0x5BD1E995) % self._nests

    @property
    def _nests(self) -> int:
        return len(self.fingerprints) // SLOTS_PER_BUCKET


@dataclass(slots=True)
class Entry:
    """A distinct text with its canonical document and row count."""

    digest: bytes
    content: bytes
    keep_id: int | None
    code_points: int
    copies: int

    def absorb(self, other: Entry) -> None:
        """Merge a duplicate entry. Prefer the most code points, then the smallest id, nulls last."""
        best = min(
            self,
            other,
            key=lambda e: (-e.code_points, e.keep_id is None, e.keep_id or 0),
        )
        self.keep_id, self.code_points = best.keep_id, best.code_points
        self.copies += other.copies


class CuckooIndex(CuckooFilter):
    """A cuckoo filter that also stores each entry in its fingerprint's slot."""

    def __init__(self) -> None:
        self._random = random.Random(0)
        self.content_bytes = 0
        self._clear(16 * SLOTS_PER_BUCKET)

    def __iter__(self) -> Iterator[Entry]:
        return filter(None, self._entries)

    def insert(self, entry: Entry) -> None:
        """Insert an entry, or merge it into the existing entry with the same content."""
        slot = self._verified_hit(entry)
        if slot is not None:
            self._entries[slot].absorb(entry)
            return
        self.content_bytes += _estimate_entry_bytes(entry)
        if evicted := self._place(entry):
            self._resize([*self, evicted])

    def delete(self, entry: Entry) -> None:
        """Remove the entry with the same content, if present, regardless of its copy count."""
        slot = self._verified_hit(entry)
        if slot is not None:
            self.content_bytes -= _estimate_entry_bytes(entry)
            self.fingerprints[slot], self._entries[slot] = 0, None

    def _verified_hit(self, entry: Entry) -> int | None:
        hits = self.hits(entry.digest)
        return next(
            (slot for slot in hits if self._entries[slot].content == entry.content),
            None,
        )

    def _place(self, entry: Entry) -> Entry | None:
        """Place an entry, evicting others to their alternate buckets. Return any unplaced entry."""
        fingerprint, bucket = self._home(entry.digest)
        for _ in range(MAX_KICKS):
            free_slots = [
                slot for slot in _bucket_slots(bucket) if not self.fingerprints[slot]
            ]
            slot = (
                free_slots[0]
                if free_slots
                else self._random.choice(_bucket_slots(bucket))
            )
            fingerprint, self.fingerprints[slot] = self.fingerprints[slot], fingerprint
            entry, self._entries[slot] = self._entries[slot], entry
            if free_slots:
                break
            bucket = self._other_nest(bucket, fingerprint)
        return entry

    def _resize(self, entries: list[Entry]) -> None:
        """Grow the table and rehash from digests, as fingerprints don't determine the new buckets."""
        self._clear(2 * len(self.fingerprints))
        if any(self._place(entry) for entry in entries):
            self._resize(entries)

    def _clear(self, num_slots: int) -> None:
        self.fingerprints = array("H", [0]) * num_slots
        self._entries: list[Entry | None] = [None] * num_slots


def _bucket_slots(bucket: int) -> range:
    return range(bucket * SLOTS_PER_BUCKET, (bucket + 1) * SLOTS_PER_BUCKET)


def _estimate_entry_bytes(entry: Entry) -> int:
    """Return the content size in bytes plus approximate Python object overhead."""
    return len(entry.content) + 256
