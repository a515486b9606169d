"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and
are interleaved with one bit per language at each position, so a single n-gram lookup returns a
bitmask of all languages that contain it. A text is assigned the language with the most hits after
correcting for expected false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from tillhouse.llm.arrays import RaggedArray, concat_ranges, rolling_hashes
from tillhouse.llm.documents import (
    text_hash,
    select_texts,
    valid_text,
    exclude_documents,
)
from tillhouse.llm.tasks import (
    Columns,
    map_chunks,
    map_groups,
    map_texts,
    stage_and_clean_shuffle,
)
from tillhouse.llm.words import tokenize_letters
from tillhouse.sources.inputs import create_literal_df

UNDETERMINED = "und"
NGRAM_LENGTHS = (2, 3, 4)
# Each n-gram's 64-bit hash is split into PROBES filter positions of CELL_BITS bits each.
CELL_BITS, PROBES = 19, 3
# Caps the model size at 64 MiB (64 KiB per language).
MAX_LANGUAGES = 1024


@dataclass(frozen=True)
class LanguageFilters:
    """Trained languages and their Bloom filters, in descending order of training data size."""

    languages: tuple[str, ...]
    masks: np.ndarray
    """One row per filter position, with one bit per language."""
    false_positive_rates: np.ndarray

    def identify(self, texts: pa.Array) -> Columns:
        """Return each text's predicted language, n-gram hit rate for it, and total n-gram count."""
        words = tokenize_letters(texts)
        vocabulary, token_ids = words.spellings.distinct()
        ngrams, ngram_token_ids = _hash_ngrams(vocabulary)
        masks = np.bitwise_and.reduce(self.masks[_bloom_positions(ngrams)], axis=0)

        def count_per_text(vocab_indices: np.ndarray) -> np.ndarray:
            return words.by_text(
                np.bincount(vocab_indices, minlength=len(vocabulary))[token_ids]
            ).sums()

        totals = count_per_text(ngram_token_ids)
        scores = np.full((len(self.languages) + 1, len(texts)), -np.inf)
        for bit, fp_rate in enumerate(self.false_positive_rates):
            hits = count_per_text(
                ngram_token_ids[masks[:, bit // 8] & (1 << bit % 8) > 0]
            )
            np.divide(
                hits - fp_rate * totals,
                (1 - fp_rate) * totals,
                scores[bit + 1],
                where=totals > 0,
            )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=0)
        )
        return predictions, scores.max(axis=0).clip(0, 1), totals


def train_language_filters(
    documents: DataFrame, min_frequency: float = 1e-5, max_frequency_ratio: float = 8.0
) -> LanguageFilters:
    """Train the filters on all documents with a non-null `lang` and at least one letter.

    A language's filter contains the n-grams with a relative frequency of at least `min_frequency`,
    unless they are over `max_frequency_ratio` times as frequent in another language. This prevents
    quotations and mislabelled documents from polluting every filter. Labels with no remaining
    n-grams, such as one for a mix of the other languages, are omitted from the model.
    """
    spark = documents.sparkSession
    labelled_df = documents.select(col("lang").cast("string"), valid_text()).dropna()
    partial_counts_df = map_chunks(
        labelled_df, _count_ngrams, "lang string, ngram long, uses long"
    )
    counts_df = stage_and_clean_shuffle(
        partial_counts_df.groupBy("lang", "ngram").agg(F.sum("uses").alias("uses"))
    )
    totals = counts_df.groupBy("lang").agg(F.sum("uses").alias("total"))
    totals = totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values"
        )

    frequency = col("uses") / col("total")
    selected_ngrams_df = (
        counts_df.join(
            broadcast(create_literal_df(spark, totals, "lang string, total long")),
            "lang",
        )
        .where(frequency >= min_frequency)
        .withColumn(
            "lead", F.max(frequency).over(Window.partitionBy("ngram")) / frequency
        )
        .where(col("lead") <= max_frequency_ratio)
    )
    filters_df = map_groups(
        selected_ngrams_df.select("lang", "ngram"),
        "lang",
        _build_bloom_filter,
        "lang string, bits binary",
    )
    filters_by_language = dict(filters_df.collect())

    languages = tuple(row.lang for row in totals if row.lang in filters_by_language)
    masks = np.zeros((1 << CELL_BITS, -(-len(languages) // 8)), np.uint8)
    fp_rates = np.zeros(len(languages))
    for bit, language in enumerate(languages):
        filter_bits = np.unpackbits(
            np.frombuffer(filters_by_language[language], np.uint8)
        )
        masks[:, bit // 8] |= filter_bits << bit % 8
        fp_rates[bit] = filter_bits.mean() ** PROBES
    return LanguageFilters(languages, masks, fp_rates)


def identify_languages(
    documents: DataFrame, model: LanguageFilters, *extra_columns: Column
) -> DataFrame:
    """Predict each document's language from its text alone.

    Returns `doc_id`, any `extra_columns`, `lang_pred`, `score` (0 to 1) and `n_ngrams` per row.
    Texts that are null or have no letters get `und` with score 0, as do all texts if the model has
    no languages. Ties go to the language with more training data.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, n_ngrams long"
    return map_texts(
        select_texts(documents, *extra_columns),
        lambda texts: broadcast_model.value.identify(texts),
        schema,
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Drop documents that have no letters or score below `min_score`.

    A model with no languages cannot score texts, so it only drops documents with no letters.
    """
    below_threshold = col("score") < (min_score if model.languages else 0)
    predictions_df = identify_languages(documents, model, text_hash())
    return exclude_documents(
        documents,
        stage_and_clean_shuffle(
            predictions_df.where((col("n_ngrams") == 0) | below_threshold)
        ),
    )


def _hash_ngrams(words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of the space-padded words and the word index of each n-gram."""
    padded = np.insert(words.values, words.offsets, ord(" "))
    word_indices = np.arange(len(words))
    hashes, ngram_word_indices = [], []
    for length in NGRAM_LENGTHS:
        counts = np.maximum(words.lengths + 3 - length, 0)
        hashes.append(
            rolling_hashes(padded, length)[
                concat_ranges(words.starts + word_indices, counts)
            ]
        )
        ngram_word_indices.append(np.repeat(word_indices, counts))
    return np.concatenate(hashes).view(np.int64), np.concatenate(ngram_word_indices)


def _bloom_positions(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams >> CELL_BITS * np.arange(PROBES)[:, None]) & ((1 << CELL_BITS) - 1)


def _count_ngrams(chunk: pa.RecordBatch) -> Columns:
    labels = chunk["lang"].dictionary_encode()
    words = tokenize_letters(chunk["text"])
    vocabulary, token_ids = words.spellings.distinct()
    word_labels = np.repeat(labels.indices.to_numpy().astype(np.int64), words.counts)
    pair_keys, pair_counts = np.unique(
        word_labels << 32 | token_ids, return_counts=True
    )
    ngrams, pair_indices = _hash_ngrams(vocabulary.take(pair_keys & 0xFFFFFFFF))
    table = pa.table(
        {
            "label": (pair_keys >> 32)[pair_indices],
            "ngram": ngrams,
            "uses": pair_counts[pair_indices],
        }
    )
    sums = table.group_by(["label", "ngram"], use_threads=False).aggregate(
        [("uses", "sum")]
    )
    label, ngram, total = (
        sums[name].to_numpy() for name in ("label", "ngram", "uses_sum")
    )
    return labels.dictionary.take(label), ngram, total


def _build_bloom_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Build the Bloom filter for one language's n-grams."""
    filter_bits = np.zeros(1 << CELL_BITS, bool)
    for batch in batches:
        filter_bits[_bloom_positions(batch["ngram"].to_numpy())] = True
    yield batch["lang"][:1], [np.packbits(filter_bits).tobytes()]
