"""Exact deduplication with a cuckoo-filter index.

A text's content is the text with all ASCII whitespace removed; null is treated as empty. Texts with
identical content are duplicates. Contents are hash-partitioned by SHA-256 digest, with the bucket
count derived from the data size. Each bucket has a cuckoo filter of its indexed digests: a miss
guarantees that a text is new, and a hit is verified against the stored content. Digests are checked
first to avoid shuffling the content of texts without a hit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.llm.cuckoo import CuckooFilter, CuckooIndex, Entry
from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    select_unique_documents,
    text_hash,
    select_texts,
)
from tillhouse.llm.tasks import (
    CHUNK_BYTES,
    ROW_BYTES,
    Columns,
    split_batch,
    join_skewed_groups,
    map_groups,
    map_partitions,
    map_texts,
    stage_and_clean_shuffle,
)
from tillhouse.llm.words import WHITE_SPACE
from tillhouse.operators.bitsets import (
    BLOCK,
    block_start,
    mask_contains,
    build_key_masks,
)
from tillhouse.operators.joins import Lookup
from tillhouse.session import shuffle_partitions

BUCKET_BYTES = 32 << 20
# Number of bits in the bitmap that flags duplicate candidates. This bounds its broadcast size.
FLAG_CELLS = 1 << 25

ENTRY_SCHEMA = (
    "digest binary, content binary, keep_id long, code_points long, copies long"
)


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group exact duplicates and mark the row to keep in each group.

    Returns `doc_id`, `text_hash`, the content `digest`, `keep_id`, `group_size` and `kept` per row.
    Exactly one row per group is kept: the one with the most code points in its original text, then
    the smallest id, nulls last. Remaining ties are broken arbitrarily.
    """
    digests_df = _compute_digests(documents).withColumn(
        "row", monotonically_increasing_id()
    )
    rows_df = stage_and_clean_shuffle(digests_df)
    buckets = _estimate_num_buckets(rows_df, col("size"))
    flags_df = stage_and_clean_shuffle(_build_candidate_flags(rows_df, buckets))
    candidates_df = _with_candidate_flag(
        documents.select("doc_id", "text", text_hash()), flags_df
    ).where("flagged")
    index_df = _build_buckets(_entries(candidates_df), buckets, with_content=False)
    groups_df = stage_and_clean_shuffle(index_df.dropna(subset="digest"))

    rows_df = _with_candidate_flag(rows_df, flags_df)
    singleton_columns = {
        "keep_id": col("doc_id"),
        "group_size": lit(1),
        "kept": lit(True),
    }
    singletons_df = (
        rows_df.where("NOT flagged")
        .select(*DOCUMENT_KEY, "digest")
        .withColumns(singleton_columns)
    )
    return _with_duplicate_groups(rows_df.where("flagged"), groups_df).unionByName(
        singletons_df
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, preserving all columns."""
    return select_unique_documents(
        documents, find_exact_duplicates(documents).where("kept")
    )


@dataclass(frozen=True)
class TextIndex:
    """An index of the distinct texts in a changing corpus. Each update returns a new, staged index.

    `rows` has one row per text, plus one per bucket containing its `filter`. To persist the index
    between runs, write `rows` as Parquet and record the number of buckets.
    """

    rows: DataFrame
    buckets: int

    @classmethod
    def of(cls, documents: DataFrame) -> TextIndex:
        buckets = _estimate_num_buckets(documents, octet_length("text"))
        return cls(
            stage_and_clean_shuffle(_build_buckets(_entries(documents), buckets)),
            buckets,
        )

    @property
    def entries(self) -> DataFrame:
        """One row per indexed text: `digest`, `content`, `keep_id`, its `code_points`, and `copies`."""
        return self.rows.dropna(subset="digest").drop("bucket", "filter")

    def insert(self, documents: DataFrame) -> TextIndex:
        """Upsert the documents' texts, scaling the bucket count with the total data size."""
        incoming_df = documents.select(col("text").cast("binary"))
        contents_df = self.entries.select("content").union(incoming_df)
        resized_index = replace(
            self, buckets=_estimate_num_buckets(contents_df, octet_length("content"))
        )
        return resized_index._with(_entries(documents))

    def delete(self, documents: DataFrame) -> TextIndex:
        """Remove the documents' texts from the index so they are treated as new if seen again."""
        return self._with(_entries(documents).withColumn("copies", lit(0)))

    def find(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `text_hash` and the stored `keep_id` for rows whose text is indexed.

        The filters are probed by digest first, and only hits are compared with stored content.
        """
        digests_df = stage_and_clean_shuffle(_compute_digests(documents))
        probes_df = (
            digests_df.select("digest")
            .distinct()
            .withColumn("bucket", _bucket_id(self.buckets))
        )
        filters_df = self.rows.select("bucket", "filter").dropna()
        cogrouped = probes_df.groupBy("bucket").cogroup(filters_df.groupBy("bucket"))
        hits_df = stage_and_clean_shuffle(
            cogrouped.applyInArrow(_probe_filter, "digest binary")
        )
        candidates_df = _entries(documents).join(hits_df, "digest", "left_semi")
        stored_df = self.entries.join(hits_df, "digest", "left_semi")
        verified_df = stored_df.join(candidates_df, ["digest", "content"], "left_semi")
        matched_df = Lookup(verified_df.select("digest", "keep_id"), ["digest"]).attach(
            digests_df
        )
        return matched_df.select(*DOCUMENT_KEY, "keep_id")

    def _with(self, changes: DataFrame) -> TextIndex:
        return replace(
            self,
            rows=stage_and_clean_shuffle(
                _build_buckets(self.entries.union(changes), self.buckets)
            ),
        )


def _build_candidate_flags(rows: DataFrame, buckets: int) -> DataFrame:
    """Insert each digest into its bucket's filter and build a bitmap of texts with repeated digests."""
    entries_df = map_partitions(rows.select("digest"), _combine_digests, ENTRY_SCHEMA)
    duplicates_df = _build_buckets(entries_df, buckets, with_content=False).where(
        "copies > 1"
    )
    # False positives are harmless, so the join key can be shorter than the full digest.
    join_key = xxhash64("digest").alias("key")
    cells_df = rows.select(join_key, _flag_cell().alias("cell")).join(
        duplicates_df.select(join_key), "key", "left_semi"
    )
    return build_key_masks("cell", flags=cells_df)


def _with_candidate_flag(rows: DataFrame, flags: DataFrame) -> DataFrame:
    """Add `flagged`, which is true for all duplicates and texts that collide with one in the bitmap."""
    joined_df = rows.join(
        broadcast(flags), block_start(_flag_cell()) == col(BLOCK), "left"
    )
    return joined_df.select(
        *rows.columns, mask_contains(col("flags"), _flag_cell()).alias("flagged")
    )


def _flag_cell() -> Column:
    return pmod("text_hash", lit(FLAG_CELLS))


def _with_duplicate_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add `keep_id` and `group_size`, and mark the canonical document's first row as `kept`."""
    group_keys = [
        "digest",
        "code_points",
        struct(col("doc_id").alias("id")).alias("keeper"),
    ]
    first_rows_df = rows.groupBy(*group_keys).agg(F.min("row").alias("keep_row"))
    canonical_df = groups.withColumn("keeper", struct(col("keep_id").alias("id"))).join(
        first_rows_df, ["digest", "code_points", "keeper"]
    )
    canonical_df = stage_and_clean_shuffle(
        canonical_df.select("digest", "keep_id", "copies", "keep_row")
    )
    return join_skewed_groups(
        rows, canonical_df, "digest", size="copies", spread="row"
    ).select(
        *DOCUMENT_KEY,
        "digest",
        "keep_id",
        col("copies").alias("group_size"),
        (col("row") == col("keep_row")).alias("kept"),
    )


def _estimate_num_buckets(rows: DataFrame, size: Column) -> int:
    """Derive the bucket count from the data size, with several buckets per task to balance load."""
    total_bytes = rows.agg(F.sum(coalesce(size, lit(0)) + ROW_BYTES)).first()[0] or 0
    return max(
        total_bytes // BUCKET_BYTES + 1, 8 * shuffle_partitions(rows.sparkSession)
    )


def _bucket_id(buckets: int) -> Column:
    return pmod(xxhash64("digest"), lit(buckets))


def _digests_and_contents(texts: pa.Array) -> tuple[list[bytes], list[bytes]]:
    contents = [
        text.translate(None, WHITE_SPACE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return [hashlib.sha256(content).digest() for content in contents], contents


def _compute_digests(documents: DataFrame) -> DataFrame:
    def hash_texts(texts: pa.Array) -> Columns:
        return (
            _digests_and_contents(texts)[0],
            pc.utf8_length(texts),
            pc.binary_length(texts),
        )

    schema = "digest binary, code_points long, size long"
    return map_texts(select_texts(documents, text_hash()), hash_texts, schema)


def _entries(documents: DataFrame) -> DataFrame:
    return map_partitions(select_texts(documents), _combine_texts, ENTRY_SCHEMA)


def _combine_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def iter_entries(chunk: pa.RecordBatch) -> Iterator[Entry]:
        lengths = pc.utf8_length(chunk["text"]).to_pylist()
        for values in zip(
            *_digests_and_contents(chunk["text"]), chunk["doc_id"].to_pylist(), lengths
        ):
            yield Entry(*values, copies=1)

    return _merge_entries(
        iter_entries(chunk)
        for batch in batches
        for chunk in split_batch(batch, CHUNK_BYTES)
    )


def _combine_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Pre-aggregate row counts per digest, using the digest as a placeholder for the content."""

    def iter_entries(batch: pa.RecordBatch) -> Iterator[Entry]:
        for digest in batch["digest"].to_pylist():
            yield Entry(digest, content=digest, keep_id=None, code_points=0, copies=1)

    return _merge_entries(map(iter_entries, batches))


def _merge_entries(entry_batches: Iterable[Iterable[Entry]]) -> Iterator[Columns]:
    """Merge duplicate entries within a task before the shuffle (map-side combine).

    When the index is full, the least frequent entries are evicted and emitted. A hot key, such as a
    text shared by a third of all rows, therefore stays until the end and is emitted once per task.
    """
    index = CuckooIndex()
    for batch in entry_batches:
        for entry in batch:
            index.insert(entry)
        if index.content_bytes > BUCKET_BYTES // 2:
            retained = sorted(index, key=lambda entry: -entry.copies)
            evicted = []
            while index.content_bytes > BUCKET_BYTES // 4:
                evicted.append(retained.pop())
                index.delete(evicted[-1])
            yield _entries_to_columns(evicted)
    yield _entries_to_columns(index)


def _build_buckets(
    entries: DataFrame, buckets: int, with_content: bool = True
) -> DataFrame:
    """Insert entries into their buckets. Entries with zero copies are tombstones, applied last."""

    def build_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index, tombstones = CuckooIndex(), CuckooIndex()
        for batch in batches:
            *columns, bucket_ids = (column.to_pylist() for column in batch.columns)
            for entry in map(Entry, *columns):
                (index if entry.copies else tombstones).insert(entry)
        for entry in tombstones:
            index.delete(entry)
        live_entries = [
            entry if with_content else replace(entry, content=b"") for entry in index
        ]
        yield *_entries_to_columns(live_entries), bucket_ids[:1] * len(live_entries), [
            None
        ] * len(live_entries)
        yield *[[None]] * len(columns), bucket_ids[:1], [index.fingerprints.tobytes()]

    bucketed_df = entries.withColumn("bucket", _bucket_id(buckets))
    return map_groups(
        bucketed_df,
        "bucket",
        build_bucket,
        f"{ENTRY_SCHEMA}, bucket long, filter binary",
    )


def _entries_to_columns(entries: Iterable[Entry]) -> Columns:
    return [
        [getattr(entry, field.name) for entry in entries] for field in fields(Entry)
    ]


def _probe_filter(asked: pa.Table, stored: pa.Table) -> pa.Table:
    filters = [
        CuckooFilter(fingerprints) for fingerprints in stored["filter"].to_pylist()
    ]
    hits = [
        digest
        for digest in asked["digest"].to_pylist()
        if any(f.hits(digest) for f in filters)
    ]
    return pa.table({"digest": pa.array(hits, pa.binary())})
