"""Test full-text and prefix token counts against the `tokenizers` library."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text
from tests.support import assert_rows
from tillhouse.llm.queries import BYTE_VOCABULARY, vocabulary_path
from tillhouse.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    prefix_tables,
    truncated,
)

# Edge cases for the pre-tokenization rules. U+0558 is a letter only in recent Unicode versions.
FRAGMENTS = [
    *[
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x1c",
        "\x85",
        "'",
        "'re",
        "'ll",
        "s",
        "t",
        "re",
        "the",
    ],
    *["<|endoftext|>", "<|end", "!", "--", "1", "23", "é", "梦", "😀", "\x00", "՘"],
]


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter.load(vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))


def prefix_token_counts(tokenizer, text):
    return [len(tokenizer.encode(text[:length]).ids) for length in range(len(text) + 1)]


def test_prefix_counts_match_encoding_each_prefix_separately(counter, library):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(1500)]
    texts += [" " * 70 + "a", "-" * 300, "a" * 100, generate_text(1)]
    actual = counter.prefix_counts(pa.array(texts)).to_lists().to_pylist()
    assert actual == [prefix_token_counts(library, text) for text in texts]


def test_counts_match_reference_for_each_token_paired_with_random_token(
    counter, library
):
    ids = list(range(library.get_vocab_size()))
    texts = library.decode_batch(list(zip(ids, random.Random(2).sample(ids, len(ids)))))
    counts = counter.prefix_counts(pa.array(texts))
    expected = [len(encoding.ids) for encoding in library.encode_batch(texts)]
    assert counts.values[counts.offsets[1:] - 1].tolist() == expected


def test_count_tokens_handles_edge_case_rows(spark, counter, library):
    counts_df = count_tokens(make_documents_df(spark, edge_case_rows()), counter)
    expected = []
    for doc_id, text in edge_case_rows():
        n_tokens = len(library.encode(text or "").ids)
        expected.append((doc_id, len((text or "").encode()), n_tokens, n_tokens > 512))
    assert_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"), expected
    )


@pytest.mark.parametrize("budget", [0, 2, 5])
def test_truncation_finds_longest_prefix_with_non_monotonic_counts(
    spark, counter, library, budget
):
    rows = list(
        enumerate(["An international understanding of it all", "a<|endoftext|>b", ""])
    )
    expected = {
        doc_id: max(
            (n, t)
            for n, t in enumerate(prefix_token_counts(library, text))
            if t <= budget
        )
        for doc_id, text in rows
    }
    counts_df = count_tokens(make_documents_df(spark, rows), counter, limit=budget)
    assert_rows(counts_df.select("fit_chars", "fit_tokens"), expected.values())
    prefix_df = prefix_tables(make_documents_df(spark, rows), counter)
    assert_rows(
        prefix_df.select("doc_id", truncated(budget)),
        [(i, t[: expected[i][0]]) for i, t in rows],
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(spark, counter, library):
    # Deliberately invalid UTF-8: "a", an unexpected continuation byte, "b".
    invalid_df = spark.range(1).selectExpr("id AS doc_id", "X'618062' AS text")
    counts_df = count_tokens(
        invalid_df.withColumn("text", col("text").cast("string")), counter
    )
    assert counts_df.first().n_tokens == len(library.encode("a�b").ids)


def test_empty_table(spark, counter):
    assert count_tokens(make_documents_df(spark, []), counter).count() == 0


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(
        Path(vocabulary_path(BYTE_VOCABULARY)).read_text(encoding="utf-8")
    )
    (tmp_path / "lower.json").write_text(
        json.dumps({**spec, "normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter.load(tmp_path / "lower.json")
