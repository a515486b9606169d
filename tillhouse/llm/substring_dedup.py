"""Substring deduplication with a prefix-partitioned suffix tree over words.

1. Most suffixes become unique at a shallow depth. A prefilter drops those that can't repeat, so
   they need not be shuffled. It has no false negatives.
2. Variable-length prefixes, extended wherever a shorter one is too frequent, partition the
   remaining suffixes into groups that fit in memory.
3. Each group's subtree is built from the actual words. Its internal nodes at depth `window` are the
   duplicates; a document's adjacent leaves are merged into maximal duplicate spans.
4. Every occurrence outside a node's lowest-id document is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct

from tillhouse.llm.arrays import RaggedArray, splitmix64, rolling_hashes, run_start_mask
from tillhouse.llm.documents import select_texts
from tillhouse.llm.prefix_plan import PrefixPlan
from tillhouse.llm.suffix_tree import find_deep_nodes
from tillhouse.llm.tasks import (
    Columns,
    map_chunks,
    map_groups,
    map_partitions,
    stage_and_clean_shuffle,
)
from tillhouse.llm.words import SPANS, TokenizedTexts, tokenize_whitespace

GROUP_SUFFIXES = 100_000

# A span is a range of words in a document. `version` distinguishes texts that share an id.
DOCUMENT_VERSION_KEY = ["doc_id", "version"]
SPAN_DTYPE = np.dtype(
    [("doc_id", "i8"), ("version", "i4"), ("start", "i4"), ("length", "i4")]
)
SPAN_SCHEMA = "doc_id long, version int, start int, length int"
# One chunk's suffixes for one group. A block with null `texts` holds known duplicate spans.
BLOCK_SCHEMA = "group long, places binary, texts binary"


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 13, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, `removed_spans` and the deduplicated `text` per row.

    Words are split on ASCII whitespace. A word is removed if it lies in `window` consecutive words
    that also occur in an input document with a smaller id. The remaining words are joined by single
    spaces. Null and empty texts have no words. Rows with the same id are not deduplicated against
    each other, and rows with a null id are excluded from matching.
    """
    texts_df = select_texts(documents, F.hash("text").alias("version"))
    candidates = texts_df.join(
        stage_and_clean_shuffle(
            _find_candidate_spans(texts_df.dropna(subset="doc_id"), window)
        ),
        DOCUMENT_VERSION_KEY,
    )
    schema = "doc_id long, version int, start int, text binary, likeness long"
    passages = map_chunks(candidates, partial(_extract_passages, window=window), schema)
    # Co-locate similar passages so that each chunk resolves most of their duplicates before the
    # shuffle. A passage's suffixes are then shuffled about once, however many copies it has.
    passages = stage_and_clean_shuffle(
        passages.hint("rebalance", "likeness").sortWithinPartitions("likeness")
    )

    plan = PrefixPlan.of(passages, window, group_suffixes)
    blocks = map_chunks(passages, partial(_pack_blocks, plan=plan), BLOCK_SCHEMA)
    find_duplicates = partial(
        _find_subtree_duplicates, window=window, capacity=2 * group_suffixes
    )
    duplicate_spans = stage_and_clean_shuffle(
        _collect_spans(map_groups(blocks, "group", find_duplicates, SPAN_SCHEMA))
    )
    schema = (
        f"doc_id long, n_words long, n_removed long, removed_spans {SPANS}, text string"
    )
    return map_chunks(
        texts_df.join(duplicate_spans, DOCUMENT_VERSION_KEY, "left"),
        _remove_duplicate_spans,
        schema,
    )


def _find_candidate_spans(df: DataFrame, window: int) -> DataFrame:
    """Return each document's `spans` covering every window that may occur in another document."""
    anchors = map_chunks(
        df, partial(_compute_anchors, window=window), f"anchor long, {SPAN_SCHEMA}"
    )
    ordered = anchors.repartition("anchor").sortWithinPartitions("anchor")
    return _collect_spans(
        map_partitions(ordered, _find_shared_anchor_spans, SPAN_SCHEMA)
    )


def _compute_anchors(chunk: pa.RecordBatch, window: int) -> Columns:
    """Emit a row per document and anchor, with a span covering all of that anchor's windows.

    A window's anchor is its minimizer: the smallest hash among its n-grams of half its length.
    Identical windows have the same anchor, and adjacent windows often share one.
    """
    words = tokenize_whitespace(chunk["text"])
    ngram_size = window // 2 + 1
    hashes = rolling_hashes(words.spellings.hashes(), ngram_size).view(np.int64)
    for _ in range(window - ngram_size):
        hashes = np.minimum(hashes[:-1], hashes[1:])
    rows, positions = words.windows(window)
    starts = positions - words.offsets[rows]

    anchors, rows, starts, ends = _merge_anchor_spans(
        hashes[positions], rows, starts, starts + window
    )
    order = np.argsort(anchors, kind="stable")
    anchors, rows, starts, ends = _merge_anchor_spans(
        anchors[order], rows[order], starts[order], ends[order]
    )

    # Rows that share an anchor within this chunk are emitted under a salted key. Only the first is
    # also emitted unsalted, so even an anchor found in a third of all documents is not a hot key.
    is_first = run_start_mask(anchors)
    shared = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    emitted = np.concatenate([np.flatnonzero(is_first), shared])
    keys = np.concatenate(
        [
            anchors[is_first],
            splitmix64(anchors[shared] + _chunk_salt(chunk)).view(np.int64),
        ]
    )
    return keys, *_positions_to_columns(
        _places(chunk, rows, starts, ends - starts)[emitted]
    )


def _merge_anchor_spans(
    anchors: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    is_first = run_start_mask(anchors, rows)
    return (
        anchors[is_first],
        rows[is_first],
        starts[is_first],
        ends[np.roll(is_first, -1)],
    )


def _find_shared_anchor_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the spans of rows that share an anchor. The input must be sorted by anchor."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        is_first = run_start_mask(rows["anchor"].to_numpy())
        yield rows.filter(~(is_first & np.roll(is_first, -1))).columns[1:]
        carryover = [rows[-1:]]


def _extract_passages(chunk: pa.RecordBatch, window: int) -> Columns:
    """Extract the candidate passages. Similar ones tend to share a MinHash (`likeness`)."""
    words = tokenize_whitespace(chunk["text"])
    is_candidate = words.within(chunk["spans"])
    starts, ends = words.by_text(is_candidate).runs()
    rows = np.searchsorted(words.offsets, starts, side="right") - 1
    passages = words.joined(is_candidate, ends - starts)

    passage_words = tokenize_whitespace(passages)
    passage_ids, positions = passage_words.windows(window)
    hashes = rolling_hashes(passage_words.spellings.hashes(), window)[positions]
    min_hashes = np.minimum.reduceat(
        hashes, np.flatnonzero(run_start_mask(passage_ids))
    ).view(np.int64)
    key_columns = chunk.select(DOCUMENT_VERSION_KEY).take(rows).columns
    return *key_columns, starts - words.offsets[rows], passages, min_hashes


def _pack_blocks(chunk: pa.RecordBatch, plan: PrefixPlan) -> Columns:
    """Compress a chunk's local duplicate spans into one block, and its other suffixes by group."""
    words = tokenize_whitespace(chunk["text"])
    window = plan.window
    rows, positions = words.windows(window)
    starts = chunk["start"].to_numpy()[rows] + positions - words.offsets[rows]
    spans = _places(chunk, rows, starts, window)
    groups = plan.groups_of(words)
    is_duplicate = _mark_duplicate_leaves(words, positions, spans, window)
    compress = zstandard.ZstdCompressor(level=1).compress
    blocks = [
        (
            _chunk_salt(chunk) % plan.groups,
            compress(_merge_overlapping_windows(spans[is_duplicate]).tobytes()),
            None,
        )
    ]

    remaining = np.flatnonzero(~is_duplicate)
    remaining = remaining[np.argsort(groups[remaining], kind="stable")]
    spaced_words = _with_trailing_space(words)
    for members in np.split(
        remaining, np.flatnonzero(run_start_mask(groups[remaining]))[1:]
    ):
        suffixes = _concat_window_text(spaced_words, positions[members], window)
        blocks.append(
            (groups[members[0]], compress(spans[members].tobytes()), compress(suffixes))
        )
    return [list(column) for column in zip(*blocks)]


def _find_subtree_duplicates(
    batches: Iterator[pa.RecordBatch], window: int, capacity: int
) -> Iterator[Columns]:
    """Yield the duplicate spans in one group's subtree.

    Identical windows can't be split by prefix, so a very frequent one could overflow its group. In
    that case the tree is built early, keeping only the lowest-id document's leaves under each node.
    """
    leaves, suffixes, num_added = [np.zeros(0, SPAN_DTYPE)], [], 0

    def build_subtree() -> tuple[np.ndarray, TokenizedTexts, np.ndarray]:
        spans = np.concatenate(leaves)
        words = tokenize_whitespace(pa.array([b"".join(suffixes)]))
        starts = window * np.arange(len(spans))
        return spans, words, _mark_duplicate_leaves(words, starts, spans, window)

    for block in (block for batch in batches for block in batch.to_pylist()):
        spans = np.frombuffer(zstandard.decompress(block["places"]), SPAN_DTYPE)
        if block["texts"] is None:
            yield _positions_to_columns(spans)
            continue
        leaves.append(spans)
        suffixes.append(zstandard.decompress(block["texts"]))
        if (num_added := num_added + len(spans)) > capacity:
            spans, words, is_duplicate = build_subtree()
            yield _positions_to_columns(_merge_overlapping_windows(spans[is_duplicate]))
            retained_text = _concat_window_text(
                _with_trailing_space(words),
                window * np.flatnonzero(~is_duplicate),
                window,
            )
            leaves, suffixes, num_added = [spans[~is_duplicate]], [retained_text], 0
    spans, _, is_duplicate = build_subtree()
    yield _positions_to_columns(_merge_overlapping_windows(spans[is_duplicate]))


def _mark_duplicate_leaves(
    words: TokenizedTexts, starts: np.ndarray, spans: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the leaves that share a deep node with a leaf of a smaller document id."""
    nodes = find_deep_nodes(words.spellings.distinct()[1], starts, window)
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[nodes.leaves] = spans["doc_id"][nodes.leaves] > nodes.minima(
        spans["doc_id"]
    )
    return is_duplicate


def _merge_overlapping_windows(windows: np.ndarray) -> np.ndarray:
    """Merge each document's overlapping or adjacent windows into maximal spans."""
    windows = windows[
        np.lexsort([windows["start"], windows["version"], windows["doc_id"]])
    ]
    ends = windows["start"] + windows["length"]
    after_gap = windows["start"] > np.roll(ends, 1)
    is_first = run_start_mask(windows["doc_id"], windows["version"]) | after_gap
    merged = windows[is_first]
    merged["length"] = ends[np.roll(is_first, -1)] - merged["start"]
    return merged


def _remove_duplicate_spans(chunk: pa.RecordBatch) -> Columns:
    words = tokenize_whitespace(chunk["text"])
    is_removed = words.within(chunk["spans"])
    removed_counts = words.by_text(is_removed).sums()
    cleaned_texts = words.joined(~is_removed, words.counts - removed_counts)
    return (
        chunk["doc_id"],
        words.counts,
        removed_counts,
        words.spans_of(is_removed),
        cleaned_texts,
    )


def _with_trailing_space(words: TokenizedTexts) -> RaggedArray:
    """Append a space to each word."""
    offsets = words.spellings.offsets
    values = np.insert(words.spellings.values, offsets[1:], ord(" "))
    return RaggedArray(values, offsets + np.arange(len(offsets)))


def _concat_window_text(
    spaced_words: RaggedArray, starts: np.ndarray, window: int
) -> bytes:
    """Concatenate the text of the windows that begin at the word indices in `starts`."""
    byte_starts = spaced_words.offsets[starts]
    return spaced_words.slices(
        byte_starts, spaced_words.offsets[starts + window] - byte_starts
    ).values.tobytes()


def _chunk_salt(chunk: pa.RecordBatch) -> np.int64:
    """Return a per-chunk salt that is deterministic across task retries."""
    return splitmix64(chunk["doc_id"].to_numpy()).view(np.int64).sum()


def _places(
    chunk: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
) -> np.ndarray:
    spans = np.empty(len(rows), SPAN_DTYPE)
    for name in DOCUMENT_VERSION_KEY:
        spans[name] = chunk[name].to_numpy()[rows]
    spans["start"], spans["length"] = starts, lengths
    return spans


def _positions_to_columns(spans: np.ndarray) -> Columns:
    return [np.ascontiguousarray(spans[name]) for name in SPAN_DTYPE.names]


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's spans into an array, whose size is bounded by its word count."""
    span = struct("start", (col("start") + col("length")).alias("end"))
    return (
        spans.repartition(*DOCUMENT_VERSION_KEY)
        .groupBy(*DOCUMENT_VERSION_KEY)
        .agg(collect_set(span).alias("spans"))
    )
