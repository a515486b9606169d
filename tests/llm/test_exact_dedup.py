"""Test exact deduplication against a dict-based reference, and cuckoo index inserts and deletes."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text
from tests.support import assert_rows
from tillhouse.llm import exact_dedup
from tillhouse.llm.cuckoo import CuckooFilter, CuckooIndex, Entry
from tillhouse.llm.documents import select_unique_documents, read_table, text_hash
from tillhouse.llm.exact_dedup import (
    TextIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tillhouse.llm.tasks import map_groups, stage_and_clean_shuffle


def make_entry(doc_id):
    content = str(doc_id).encode()
    return Entry(
        hashlib.sha256(content).digest(), content, doc_id, len(content), copies=1
    )


def groups_of(rows):
    """Group rows by text, ignoring whitespace, with the row to keep first in each group."""
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0])
    ):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text))
    return list(groups.values())


ROWS = [
    *enumerate(["a b", "ab", "a  b", "a\tb ", "a\xa0b", "A b", "é", "é "]),
    *((doc_id, "the same again") for doc_id in range(100, 1500)),
    (None, "the same again"),
    *edge_case_rows(),
]


def test_duplicate_groups_match_reference(wide_spark):
    result_df = find_exact_duplicates(make_documents_df(wide_spark, ROWS))
    expected = [
        (doc_id, group[0][0], len(group), rank == 0)
        for group in groups_of(ROWS)
        for rank, (doc_id, _) in enumerate(group)
    ]
    assert_rows(result_df.select("doc_id", "keep_id", "group_size", "kept"), expected)


def test_only_duplicated_content_is_shuffled_to_buckets(spark, monkeypatch):
    shuffled_contents = set()

    def spy_map_groups(entries, *args):
        shuffled_contents.update(row.content for row in entries.collect())
        return map_groups(entries, *args)

    monkeypatch.setattr(exact_dedup, "map_groups", spy_map_groups)
    rows = [
        *((doc_id, generate_text(doc_id)) for doc_id in range(50)),
        (50, f" {generate_text(0)}"),
    ]
    assert (
        find_exact_duplicates(make_documents_df(spark, rows)).where("kept").count()
        == 50
    )
    contents = [text.replace(" ", "").encode() for _, text in rows]
    assert shuffled_contents.intersection(contents) == {contents[0]}


@pytest.mark.parametrize("cells", [1, 8])
def test_flag_collisions_do_not_merge_groups(spark, monkeypatch, cells):
    monkeypatch.setattr(exact_dedup, "FLAG_CELLS", cells)
    result_df = find_exact_duplicates(make_documents_df(spark, ROWS))
    expected = [
        (doc_id, group[0][0], len(group), rank == 0)
        for group in groups_of(ROWS)
        for rank, (doc_id, _) in enumerate(group)
    ]
    assert_rows(result_df.select("doc_id", "keep_id", "group_size", "kept"), expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = make_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text"), [group[0] for group in groups_of(ROWS)]
    )


def test_counts_duplicates_across_evictions_within_task(spark):
    docs_df = spark.range(600, numPartitions=1).selectExpr(
        "id AS doc_id",
        "repeat(concat(if(id % 3 = 0, 0, id % 300), '.'), 30000) AS text",
    )
    group_sizes_df = (
        find_exact_duplicates(docs_df).where("kept").groupBy("group_size").count()
    )
    assert_rows(group_sizes_df, [(200, 1), (2, 200)])


def test_text_index_reflects_inserts_and_deletes(spark):
    def make_docs(*seeds, offset=0):
        return make_documents_df(
            spark, [(seed + offset, generate_text(seed)) for seed in seeds]
        )

    original_index = TextIndex.of(make_docs(1, 2, 3))
    updated_index = original_index.insert(make_docs(3, 4, offset=10)).delete(
        make_docs(2, 5)
    )
    query_df = make_docs(1, 2, 3, 4, 5, offset=100)
    assert_rows(
        original_index.find(query_df).select("doc_id", "keep_id"),
        [(101, 1), (102, 2), (103, 3)],
    )
    assert_rows(
        updated_index.find(query_df).select("doc_id", "keep_id"),
        [(101, 1), (103, 3), (104, 14)],
    )
    assert_rows(
        updated_index.entries.select("keep_id", "copies"), [(1, 1), (3, 2), (14, 1)]
    )


def test_cuckoo_index_resizes_without_false_negatives():
    index = CuckooIndex()
    live_ids = set()
    rng = random.Random(1)
    for doc_id in rng.choices(range(20_000), k=30_000):
        if rng.random() < 0.7:
            index.insert(make_entry(doc_id))
            live_ids.add(doc_id)
        else:
            index.delete(make_entry(doc_id))
            live_ids.discard(doc_id)
    assert sorted(entry.keep_id for entry in index) == sorted(live_ids)
    assert len(index.fingerprints) < 3 * len(live_ids)
    cuckoo_filter = CuckooFilter(index.fingerprints.tobytes())
    hits = {
        doc_id
        for doc_id in range(40_000)
        if cuckoo_filter.hits(make_entry(doc_id).digest)
    }
    assert live_ids <= hits and len(hits - live_ids) < 15


def test_hash_collision_is_not_treated_as_duplicate():
    index = CuckooIndex()
    colliding_entry = make_entry(2)
    colliding_entry.digest = make_entry(1).digest
    index.insert(make_entry(1))
    index.insert(colliding_entry)
    index.delete(make_entry(1))
    assert list(index) == [colliding_entry]


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    assert drop_exact_duplicates(empty_df).count() == 0
    assert (
        TextIndex.of(empty_df).find(make_documents_df(spark, [(1, "a")])).count() == 0
    )


def test_select_unique_documents_shuffles_rows_once(wide_spark, small_inputs, capsys):
    docs_df = read_table(wide_spark, small_inputs, "documents")
    select_unique_documents(
        docs_df, stage_and_clean_shuffle(docs_df.select("doc_id", text_hash()))
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2
