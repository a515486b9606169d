"""Test the built-in queries on sample data against SQL, reference libraries and held-out labels."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import run_sql
from tests.llm.test_near_dedup import brute_force_near_duplicates
from tests.support import assert_rows, collect_rows
from tillhouse.catalog import load_equivalent_sql
from tillhouse.llm import queries


def read_stored_rows(data_dir, table, *columns):
    return collect_rows(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


@pytest.mark.parametrize(
    "query", [queries.decontamination, queries.substring_dedup, queries.exact_dedup]
)
def test_query_matches_equivalent_sql(spark, medium_inputs, query):
    result_df = query(spark, medium_inputs)
    expected = run_sql(medium_inputs, load_equivalent_sql(query))
    assert result_df.columns == expected.column_names
    assert_rows(result_df, collect_rows(expected))


def test_near_dedup_matches_brute_force(spark, small_inputs):
    expected = brute_force_near_duplicates(
        read_stored_rows(small_inputs, "documents", "doc_id", "text"), size=2
    )
    assert_rows(queries.near_dedup(spark, small_inputs), expected)


def test_tokenization_matches_reference_libraries(spark, medium_inputs):
    ids, texts = map(
        list, zip(*read_stored_rows(medium_inputs, "documents", "doc_id", "text"))
    )
    tokenizer = Tokenizer.from_file(queries.vocabulary_path(queries.BYTE_VOCABULARY))
    encodings = tokenizer.encode_batch(texts)
    token_counts_df = queries.token_counts(spark, medium_inputs)
    assert_rows(
        token_counts_df.select("doc_id", "n_tokens"), zip(ids, map(len, encodings))
    )
    processor = SentencePieceProcessor(
        model_file=queries.vocabulary_path(queries.PIECE_VOCABULARY)
    )
    encoded_df = queries.sentencepiece(spark, medium_inputs).where("round_trip")
    expected = dict(zip(ids, processor.encode(texts)))
    assert dict(collect_rows(encoded_df.select("doc_id", "piece_ids"))) == expected


def test_language_id_accuracy_on_held_out_documents(spark, medium_inputs):
    true_labels = dict(read_stored_rows(medium_inputs, "documents", "doc_id", "lang"))
    predictions = queries.language_id(spark, medium_inputs).where("held_out").collect()
    assert {row.doc_id for row in predictions} == {
        i for i in true_labels if zlib.crc32(b"%d" % i) % 3 == 1
    }
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in predictions])
        > 0.97
    )


@pytest.mark.parametrize(
    ("query", "label", "verdict", "accuracy"),
    [
        (queries.toxicity, "toxic", "toxic", 0.94),
        (queries.quality, "quality", "keep", 0.96),
    ],
)
def test_classifier_accuracy_on_held_out_labels(
    spark, medium_inputs, tmp_path, query, label, verdict, accuracy
):
    labels = pq.read_table(f"{medium_inputs}/labels.parquet")
    held_out_mask = np.arange(len(labels)) % 4 == 0
    pq.write_table(labels.filter(~held_out_mask), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_inputs}/documents.parquet")
    predictions = dict(
        collect_rows(query(spark, str(tmp_path)).select("doc_id", verdict))
    )
    true_labels = collect_rows(labels.filter(held_out_mask).select(["doc_id", label]))
    assert (
        np.mean([predictions[doc_id] == value for doc_id, value in true_labels])
        > accuracy
    )


def test_shards_are_balanced_and_colocate_duplicates(spark, medium_inputs):
    assignments = queries.sharding(spark, medium_inputs).collect()
    texts = {
        i: text.encode()
        for i, text in read_stored_rows(medium_inputs, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in assignments) == expected
    shard_sizes = Counter(row.shard for row in assignments)
    assert (
        sorted(shard_sizes) == list(range(16))
        and np.ptp(list(shard_sizes.values())) <= 1
    )
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )
