"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text
from tests.support import assert_rows, collect_rows
from tillhouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from tillhouse.llm.suffix_array import SuffixArray

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        n = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1) if n
        }
        for i in (i for i in range(len(words)) if tuple(words[i : i + n]) in ngrams):
            matched_positions.update(range(i, i + n))
            matched_ids.add(item_id)
    ids = ",".join(sorted(str(item_id) for item_id in matched_ids - {None}))
    return (
        len(words),
        len(matched_positions),
        ids,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def generate_two_letter_texts(seed, count, max_words):
    rng = random.Random(seed)
    lengths = [rng.randrange(4, max_words) for _ in range(count)]
    return list(
        enumerate(" ".join(rng.choices(["a", "B,"], k=length)) for length in lengths)
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_contamination_matches_brute_force_across_block_sizes(spark, block_bytes):
    items = generate_two_letter_texts(1, 12, 25)
    items += [(20, None), (21, "..."), (None, "梦"), (2, generate_text("again"))]
    items += [(22, "same " * 15)] * 2
    rows = (
        generate_two_letter_texts(2, 60, 120)
        + edge_case_rows()
        + [(70, "Same! " * 5000), (71, "SAME " * 12)]
    )
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_documents_df(spark, items, BENCHMARK_SCHEMA),
        block_bytes=block_bytes,
    )
    summary_df = result_df.selectExpr(
        "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')", "contaminated"
    )
    assert_rows(
        summary_df,
        [(doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows],
    )


def test_drops_documents_at_five_percent_threshold(spark):
    passage = generate_text("item", 13)
    docs = [
        (1, f"{generate_text(1, 247)} {passage}"),
        (2, f"{passage} {generate_text(2, 248)}"),
        (None, passage),
    ]
    docs = make_documents_df(spark, [*docs, (1, "a namesake"), (None, None)])
    clean_df = drop_contaminated(
        docs, make_documents_df(spark, [(1, passage)], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    expected = [(2, True), (1, False), (None, None)]
    assert_rows(clean_df.selectExpr("doc_id", "length(text) > 99"), expected)


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = make_documents_df(spark, [(1, "one two"), (2, "one two")]).coalesce(1)
    result_df = find_contamination(
        docs_df, make_documents_df(spark, [(1, "two one")], BENCHMARK_SCHEMA)
    )
    assert_rows(result_df.select("n_hit"), [(0,), (0,)])


def test_longest_matches_have_correct_length_and_offset(spark):
    rows = generate_two_letter_texts(3, 10, 60)
    items = [*generate_two_letter_texts(4, 5, 30), (9, "unheard a")]
    texts = {doc_id: b" ".join(split_words(text)) for doc_id, text in rows}
    matches = collect_rows(
        longest_matches(
            make_documents_df(spark, rows),
            make_documents_df(spark, items, BENCHMARK_SCHEMA),
        )
    )
    assert len(matches) == sum(len(split_words(text)) for _, text in items) - 1
    for item_id, item_offset, length, doc_id, doc_offset in matches:
        suffix = split_words(dict(items)[int(item_id)])[item_offset:]
        assert (
            texts[doc_id].split()[doc_offset : doc_offset + length] == suffix[:length]
        )
        extended_match = b" ".join(suffix[: length + 1])
        assert length == len(suffix) or not any(
            extended_match in text for text in texts.values()
        )


def test_suffix_array_sorts_repetitive_text():
    text = [*random.Random(5).choices([1, 2], weights=[30, 1], k=600), 0]
    order = SuffixArray(np.array(text), depth=len(text)).order.tolist()
    assert order == sorted(range(len(text)), key=lambda start: text[start:])


def test_empty_tables(spark):
    docs_df = make_documents_df(spark, [(1, "a b")])
    benchmark_df = make_documents_df(spark, [(1, "a b")], BENCHMARK_SCHEMA)
    assert find_contamination(docs_df.limit(0), benchmark_df).count() == 0
    result_df = find_contamination(docs_df, benchmark_df.limit(0))
    assert_rows(result_df.select("n_words", "n_hit", "contaminated"), [(2, 0, False)])
