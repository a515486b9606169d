"""Test shard balance, slot assignment and edge cuts."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import length, lit

from tests.llm.corpus import make_documents_df, edge_case_rows
from tests.support import collect_rows
from tillhouse.llm.sharding import (
    assign_shards,
    build_duplicate_edges,
    compute_move_quotas,
    write_shards,
)
from tillhouse.sources.inputs import create_literal_df


def make_links_df(spark, edges):
    return create_literal_df(spark, edges, "a long, b long")


def check_and_collect_assignments(assigned_df, rows, num_shards):
    """Assert the sharding invariants and return (doc_id, text, shard) for each row."""
    assignments = collect_rows(assigned_df.select("doc_id", "text", "shard", "slot"))
    assert Counter(row[:2] for row in assignments) == Counter(rows)
    slots_by_shard = [
        sorted(row[3] for row in assignments if row[2] == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and np.ptp(list(map(len, slots_by_shard))) <= 1
    )
    return [row[:3] for row in assignments]


def test_colocates_duplicates_when_input_has_edge_cases(wide_spark):
    rows = [
        (i, f"copy {i % 30}" if i < 90 else f"text {i}") for i in range(600)
    ] + edge_case_rows()
    docs_df = make_documents_df(wide_spark, rows).withColumn("shard", lit("old"))
    assigned_df = assign_shards(docs_df, build_duplicate_edges(docs_df))
    assert assigned_df.columns == [*docs_df.columns, "slot"]
    shards_by_text = defaultdict(set)
    for _, text, shard in check_and_collect_assignments(assigned_df, rows, 16):
        shards_by_text[text].add(shard)
    assert all(len(shards_by_text[f"copy {group}"]) == 1 for group in range(30))


def test_splits_group_exceeding_shard_capacity(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"text {i}") for i in range(300)]
    docs_df = make_documents_df(spark, rows)
    assignments = check_and_collect_assignments(
        assign_shards(docs_df, build_duplicate_edges(docs_df), shards=4), rows, 4
    )
    assert (
        max(Counter(shard for _, text, shard in assignments if text == "hot").values())
        == 75
    )


def test_swaps_alone_cut_fewer_edges_than_random_assignment(spark):
    rng = random.Random(1)
    rows = [(i, "") for i in range(200)]
    edges = [(a, rng.randrange(a % 4, 200, 4)) for a in range(200) for _ in range(8)]
    edges_df = make_links_df(spark, [*edges, (1, 777), (None, 2)])
    assignments = check_and_collect_assignments(
        assign_shards(make_documents_df(spark, rows), edges_df, 4, max_passes=6),
        rows,
        4,
    )
    shard_by_id = {doc_id: shard for doc_id, _, shard in assignments}
    assert np.mean([shard_by_id[a] != shard_by_id[b] for a, b in edges]) < 0.4


def test_shards_are_balanced_by_weight_and_written_in_slot_order(spark, tmp_path):
    rows = [(i, "x" * (100 if i % 10 else 1000)) for i in range(500)] + [(500, None)]
    assigned_df = assign_shards(
        make_documents_df(spark, rows), make_links_df(spark, []), 4, length("text")
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        written_rows = [
            row for file in files for row in pq.read_table(file).to_pylist()
        ]
        assert [row["slot"] for row in written_rows] == list(range(len(written_rows)))
        assert (
            abs(sum(len(row["text"] or "") for row in written_rows) - 95_000 / 4)
            <= 1000
        )


def test_move_quotas_pair_opposing_moves_and_share_spare_capacity():
    demand = np.array([[0, 5, 4], [2, 0, 3], [0, 0, 0]])
    assert compute_move_quotas(demand, np.array([9, 1, 5])).tolist() == [
        [0, 3, 4],
        [2, 0, 1],
        [0, 0, 0],
    ]


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    assert assign_shards(empty_df, build_duplicate_edges(empty_df)).count() == 0
