"""Test substring deduplication against a brute-force n-gram lookup."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text
from tests.support import assert_rows, collect_rows
from tillhouse.llm.prefix_plan import PrefixPlan
from tillhouse.llm.substring_dedup import remove_duplicate_substrings
from tillhouse.llm.suffix_tree import find_deep_nodes
from tillhouse.llm.words import tokenize_whitespace


def brute_force_substring_dedup(rows, window):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    tokenized_rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for _, ngram in enumerate_ngrams(words):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    for doc_id, words in tokenized_rows:
        candidates = enumerate_ngrams(words if doc_id is not None else [])
        duplicate_starts = [
            start for start, ngram in candidates if first_doc_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduped_text.decode()


@pytest.mark.parametrize("window", [1, 4, 13])
def test_result_matches_brute_force(spark, window):
    rng = random.Random(window)
    lengths = [rng.randrange(150) for _ in range(80)]
    texts = [
        "".join(rng.choices(["a ", "a\n", "é\t "], k=length)) for length in lengths
    ]
    texts += [
        generate_text("nameless"),
        generate_text("one"),
        "la " * 4000,
        "la " * 13,
        "la " * 12,
    ]
    rows = [
        *enumerate(texts, start=-5),
        *edge_case_rows(),
        (9999, generate_text("long", 500).upper()),
    ]
    deduped_df = remove_duplicate_substrings(make_documents_df(spark, rows), window)
    assert_rows(
        deduped_df.drop("removed_spans"), brute_force_substring_dedup(rows, window)
    )


def test_removes_boilerplate_with_small_batches_and_suffix_groups(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [
        (
            i,
            f"{generate_text(i, 5)} {generate_text('notice', 15)} {generate_text(-i, 20)}",
        )
        for i in range(150, 0, -1)
    ]
    deduped_df = remove_duplicate_substrings(
        make_documents_df(session, rows), group_suffixes=4
    )
    assert_rows(deduped_df.drop("removed_spans"), brute_force_substring_dedup(rows, 13))


def test_spans_are_maximal_and_exclude_matches_shorter_than_window(spark):
    long_passage = generate_text("long", 70)
    short_passage = generate_text("short", 12)
    rows = [
        (1, f"{long_passage} x {short_passage}"),
        (2, f"y {long_passage} y {short_passage} y {long_passage}"),
    ]
    spans = dict(
        collect_rows(
            remove_duplicate_substrings(make_documents_df(spark, rows)).select(
                "doc_id", "removed_spans"
            )
        )
    )
    assert spans == {1: [], 2: [{"start": 1, "end": 71}, {"start": 85, "end": 155}]}


def test_skewed_prefixes_are_extended_until_groups_are_balanced(spark):
    texts = [
        f"w{n % 1000} x {n} end" if n % 3 else f"of the {n} end" for n in range(30_000)
    ]
    plan = PrefixPlan.of(
        make_documents_df(spark, enumerate(texts)), window=4, group_suffixes=500
    )
    groups = plan.groups_of(tokenize_whitespace(pa.array(texts)))
    assert np.bincount(groups).max() < 1000
    assert (
        len({group for group, text in zip(groups, texts) if text.startswith("w7 ")})
        == 1
    )


def test_find_deep_nodes_groups_suffixes_by_shared_prefix():
    deep_nodes = find_deep_nodes(
        np.frombuffer(b"banana", np.uint8), np.arange(5), depth=2
    )
    assert (deep_nodes.leaves.tolist(), deep_nodes.nodes.tolist()) == (
        [1, 3, 2, 4],
        [0, 0, 1, 1],
    )


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).count() == 0
