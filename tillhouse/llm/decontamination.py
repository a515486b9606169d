"""Benchmark contamination detection in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. A binary
search for every suffix of every benchmark item finds its longest exact match and the positions
where it occurs. Documents are never shuffled; the benchmark is broadcast in size-bounded blocks.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
A benchmark has the columns `item_id` and `text`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    greatest,
    lit,
    octet_length,
    size,
    struct,
    try_element_at,
    when,
)

from tillhouse.llm.arrays import (
    RaggedArray,
    span_mask,
    lengths_to_offsets,
    concat_ranges,
)
from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    text_hash,
    select_texts,
    valid_text,
    exclude_documents,
)
from tillhouse.llm.suffix_array import Patterns, SuffixArray
from tillhouse.llm.tasks import (
    ROW_BYTES,
    Columns,
    map_chunks,
    map_texts,
    stage_and_clean_shuffle,
)
from tillhouse.llm.words import SPANS, tokenize_alphanumeric
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.ordered import OrderedRows, running_sum

SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Measure each document's overlap with the benchmark and flag contaminated documents.

    Returns one row per input row, including duplicates, with `doc_id`, `text_hash`, `n_words`,
    `hit_spans`, `item_ids`, `n_hit` and `contaminated`.

    A word is a hit if it falls within a match of `window` consecutive words of an item, or of an
    entire shorter item. A document is contaminated if it has hits and they cover at least
    `min_percent` of its words. `item_ids` are sorted, distinct strings; an item with a null id
    produces hits but is not listed. Null and empty texts have no words.
    """
    texts_df = select_texts(documents, text_hash())

    def search_block(block: Broadcast) -> DataFrame:
        schema = f"n_words long, hit_spans {SPANS}, item_ids array<string>"
        return map_texts(
            texts_df,
            lambda texts: _DocumentShard(texts, block.value).hits(window),
            schema,
            SHARD_BYTES,
        )

    hits_df, *other_hits_dfs = _search_by_block(benchmark, block_bytes, search_block)
    if other_hits_dfs:
        hits_df = _merge_hits(hits_df, reduce(DataFrame.union, other_hits_dfs))
    hit_count = aggregate(
        "hit_spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_percent * col("n_words")
    )
    item_ids = array_sort(array_distinct(array_compact("item_ids")))
    return hits_df.withColumns({"item_ids": item_ids, "n_hit": hit_count}).withColumn(
        "contaminated", is_contaminated
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    contaminated_df = find_contamination(documents, benchmark, **options).where(
        "contaminated"
    )
    return exclude_documents(
        documents, stage_and_clean_shuffle(contaminated_df.select(*DOCUMENT_KEY))
    )


def longest_matches(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest prefix of each item suffix that appears verbatim in any document.

    Returns `item_id`, `item_word`, `n_words`, and one match location: `doc_id` and `doc_word`.
    Word positions are zero-based. A suffix is omitted if its first word appears in no document.
    """

    def search_block(block: Broadcast) -> DataFrame:
        def locate_matches(shard: pa.RecordBatch) -> Columns:
            return _DocumentShard(shard["text"], block.value).locations(shard["doc_id"])

        schema = (
            "item_id string, item_word long, n_words long, doc_id long, doc_word long"
        )
        return select_longest(
            map_chunks(select_texts(documents), locate_matches, schema, SHARD_BYTES)
        )

    def select_longest(matches: DataFrame) -> DataFrame:
        best_match = F.max(struct("n_words", "doc_id", "doc_word")).alias("best")
        suffix_key = ["item_id", "item_word"]
        return (
            matches.groupBy(*suffix_key).agg(best_match).select(*suffix_key, "best.*")
        )

    return select_longest(
        reduce(DataFrame.union, _search_by_block(benchmark, block_bytes, search_block))
    )


class _BenchmarkBlock:
    """A block of benchmark items encoded as one-based token ids, with all of their suffixes."""

    def __init__(self, items: pa.Table):
        words = tokenize_alphanumeric(pa.array(items["text"].to_pylist(), pa.string()))
        vocabulary, token_ids = words.spellings.distinct()
        self.vocabulary = vocabulary.to_binary()
        self.item_ids = items["item_id"].combine_chunks()
        self.items = words.by_text(token_ids + 1)
        starts = np.arange(len(words))
        lengths = words.offsets[1:][self.items.owners] - starts
        self.suffixes = Patterns(self.items.values, starts, lengths)


class _DocumentShard:
    """Documents encoded with a block's vocabulary. Unknown words and text separators map to 0."""

    def __init__(self, texts: pa.Array, block: _BenchmarkBlock):
        self._block = block
        self._words = tokenize_alphanumeric(texts)
        vocab_indices = pc.index_in(
            self._words.spellings.to_binary(), block.vocabulary
        ).fill_null(-1)
        token_ids = np.insert(vocab_indices.to_numpy() + 1, self._words.offsets[1:], 0)
        self._texts = RaggedArray(token_ids, lengths_to_offsets(self._words.counts + 1))
        self._index = SuffixArray(token_ids, depth=block.items.lengths.max(initial=0))
        self._matched, self._places = self._index.longest_matches(block.suffixes)

    def locations(self, doc_ids: pa.Array) -> Columns:
        suffix_indices = np.flatnonzero(self._matched)
        item_indices = self._block.items.owners[suffix_indices]
        positions = self._places[suffix_indices]
        doc_indices = self._texts.owners[positions]
        return (
            self._block.item_ids.take(item_indices),
            suffix_indices - self._block.items.starts[item_indices],
            self._matched[suffix_indices],
            doc_ids.take(doc_indices),
            positions - self._texts.starts[doc_indices],
        )

    def hits(self, window: int) -> Columns:
        """Find all full-window matches and return each text's word count, hit spans and item ids."""
        items = self._block.items
        min_lengths = np.minimum(items.lengths, window)[items.owners]
        match_indices = np.flatnonzero(self._matched >= min_lengths)
        first_ranks, counts = self._index.occurrences(
            Patterns(items.values, match_indices, min_lengths[match_indices])
        )
        # Deduplicate identical windows so their occurrences are expanded only once.
        (first_ranks, counts, lengths), window_ids = np.unique(
            [first_ranks, counts, min_lengths[match_indices]],
            axis=1,
            return_inverse=True,
        )
        positions = RaggedArray(
            self._index.order[concat_ranges(first_ranks, counts)],
            lengths_to_offsets(counts),
        )
        doc_indices = self._texts.owners[positions.values]
        starts = positions.values - doc_indices
        hit_mask = span_mask(
            len(self._words), starts, starts + lengths[positions.owners]
        )

        items_by_window = _group_distinct_values(
            window_ids.ravel(), items.owners[match_indices], len(positions)
        )
        windows_by_doc = _group_distinct_values(
            doc_indices, positions.owners, len(self._texts)
        )
        hit_items = items_by_window.take(windows_by_doc.values)
        items_by_doc = _group_distinct_values(
            windows_by_doc.owners[hit_items.owners], hit_items.values, len(self._texts)
        )
        item_ids = RaggedArray(
            self._block.item_ids.take(items_by_doc.values), items_by_doc.offsets
        )
        return self._words.counts, self._words.spans_of(hit_mask), item_ids.to_lists()


def _group_distinct_values(
    keys: np.ndarray, values: np.ndarray, num_keys: int
) -> RaggedArray:
    """Return the distinct values for each key from 0 to `num_keys` - 1."""
    pairs = np.unique(keys.astype(np.int64) << 32 | values)
    return RaggedArray(
        pairs & 0xFFFFFFFF, np.searchsorted(pairs >> 32, np.arange(num_keys + 1))
    )


def _search_by_block(
    benchmark: DataFrame, block_bytes: int, search_fn: Callable[[Broadcast], DataFrame]
) -> Iterator[DataFrame]:
    """Broadcast and search one block at a time. Blocks exceed `block_bytes` by at most one item."""
    items_df = benchmark.select(col("item_id").cast("string"), valid_text())
    item_bytes = octet_length(concat_ws("", "item_id", "text")) + ROW_BYTES
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    block_dfs = [items_df]
    if total_bytes > block_bytes:
        ordered = OrderedRows.of(items_df, ["item_id"]).with_columns(
            end=running_sum(item_bytes)
        )
        assigned_df = stage_and_clean_shuffle(
            ordered.rows.withColumn("block", ceil(col("end") / block_bytes))
        )
        block_ids = assigned_df.select("block").distinct().collect()
        block_dfs = [
            assigned_df.where(col("block") == block_id) for (block_id,) in block_ids
        ]
    for block_df in block_dfs:
        block = benchmark.sparkSession.sparkContext.broadcast(
            _BenchmarkBlock(block_df.toArrow())
        )
        yield stage_and_clean_shuffle(search_fn(block))
        block.unpersist()


def _merge_hits(hits: DataFrame, other_hits: DataFrame) -> DataFrame:
    array_columns = ["hit_spans", "item_ids"]
    aggregations = [
        flatten(collect_set(name)).alias(f"more_{name}") for name in array_columns
    ]
    aggregated_df = (
        other_hits.where(size("hit_spans") > 0)
        .groupBy(*DOCUMENT_KEY)
        .agg(*aggregations)
    )
    spans, item_ids = (
        coalesce(concat(name, f"more_{name}"), name) for name in array_columns
    )
    return join_null_safe(hits, aggregated_df, DOCUMENT_KEY, "left").select(
        *DOCUMENT_KEY,
        "n_words",
        _merge_spans(spans).alias("hit_spans"),
        item_ids.alias("item_ids"),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans."""

    def add_span(merged: Column, span: Column) -> Column:
        last = try_element_at(merged, lit(-1))
        combined_span = struct(
            last.start.alias("start"), greatest(last.end, span.end).alias("end")
        )
        extended = array_append(F.slice(merged, 1, size(merged) - 1), combined_span)
        return when(span.start <= last.end, extended).otherwise(
            array_append(merged, span)
        )

    return aggregate(array_sort(spans), array().cast(SPANS), add_span)
