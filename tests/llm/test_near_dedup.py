"""Test near-duplicate connected components against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text
from tests.support import assert_rows
from tillhouse.llm.bottom_k import BottomKConfig
from tillhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates


def brute_force_near_duplicates(rows, size):
    """Yield (doc id, distinct shingle count, component id, kept flag) for each row."""
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - size, 0) + 1) if words else []
        shingle_sets.append({tuple(words[start : start + size]) for start in starts})
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        component_id = min(
            {rows[member][0] for member in component} - {None}, default=None
        )
        yield doc_id, len(shingles), component_id, doc_id == component_id


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


def make_numbered_words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


@pytest.mark.parametrize("size", [2, 5])
def test_components_match_brute_force(wide_spark, size):
    variants = [
        apply_random_edits(generate_text("base", 200), 1 + seed % 16, seed)
        for seed in range(300)
    ]
    chain = [make_numbered_words(10 * step, 100) for step in range(25)]
    texts = [
        *variants,
        *chain,
        "Word",
        " word\n",
        "É",
        "é",
        "a b",
        "a b a b a b",
        "b a b",
    ]
    ids = random.Random(1).sample(range(len(texts)), len(texts))
    rows = [*zip(ids, texts), *edge_case_rows()]
    rows += [(8000, generate_text("nameless")), (8001, generate_text("other").upper())]
    result_df = find_near_duplicates(
        make_documents_df(wide_spark, rows), BottomKConfig(shingle_words=size)
    )
    assert_rows(result_df.drop("text_hash"), brute_force_near_duplicates(rows, size))


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    rows = []
    for case in range(1, 200):
        at_threshold = case % 2
        rows.append((2 * case, make_numbered_words(10_000 * case, 5 * case + 1)))
        rows.append(
            (2 * case + 1, make_numbered_words(10_000 * case, 4 * case + at_threshold))
        )
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), BottomKConfig(shingle_words=2)
    )
    assert_rows(
        result_df.where("NOT kept").select("doc_id"),
        [(2 * c + 1,) for c in range(1, 200, 2)],
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    expected = [
        (1, text),
        (3, other_text),
        (4, None),
        (5, ""),
        (None, generate_text(3)),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *expected,
            (1, text),
            (2, apply_random_edits(text, 2, 1)),
            (3, text),
            (None, other_text),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id", "text"), expected)


def test_tile_edges_match_pairwise_comparison():
    texts = [
        apply_random_edits(generate_text("base", 2500), 20 * (seed % 9), seed)
        for seed in range(24)
    ]
    texts, config = ["Short", *texts, "short", "short one"], BottomKConfig(
        shingle_words=2
    )
    pairs = [(a, b) for a in range(10) for b in range(10, len(texts))]
    expected = [
        (a, b) for a, b in pairs if config.linked(texts[a].encode(), texts[b].encode())
    ]
    assert list(zip(*config.links_between(pa.array(texts), left=10))) == expected
    assert 20 < len(expected) < len(pairs) - 20


def test_component_without_hub_is_connected_across_tiles(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.near_dedup.TILE_MEMBERS", 16)
    monkeypatch.setattr("tillhouse.llm.near_dedup.TILE_SHINGLES", 4000)
    # Two texts are near-duplicates if they differ in at most one of their six segments.
    segments = [make_numbered_words(1000 * i, 10) for i in range(14)]
    rng = random.Random(1)
    texts = [
        " ".join([make_numbered_words(-30, 30), *rng.sample(segments, 6)])
        for _ in range(150)
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, list(enumerate(texts))), BottomKConfig(shingle_words=1)
    )
    assert_rows(
        result_df.drop("text_hash"),
        brute_force_near_duplicates(list(enumerate(texts)), size=1),
    )


def test_sketch_is_prefix_of_larger_sketch():
    small_sketch, large_sketch = (
        BottomKConfig(k=k).sketch(pa.array([generate_text(1, 900)]))[1][0].as_py()
        for k in (64, 999)
    )
    assert small_sketch == sorted(large_sketch)[:64] and len(large_sketch) == 896


def test_rejects_sketch_too_small_for_threshold():
    with pytest.raises(ValueError, match="larger k"):
        BottomKConfig(min_percent=10, k=16)


def test_empty_table(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0
