"""Near-duplicate detection using bottom-k sketches.

Exact duplicates are first reduced to one representative. An inverted index of sketch values then
generates candidate pairs, each pair's union sketch estimates its similarity, and the full shingle
sets verify it. Three optimisations limit the number of pairs without losing any matches:

- Prefix filtering: sketches with enough overlap share one of their rarest values, so only those are
  indexed. A shingle that occurs in a third of all documents stays out of the index.
- Members of a long posting list are paired only with its most representative member. This connects
  most of a large cluster.
- Members still outside the largest component of such a list are compared exactly with the other
  members, in tiles of bounded size. These pairs are never materialised as rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    isnull,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.bottom_k import BottomKConfig
from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    select_unique_documents,
    text_hash,
    select_texts,
)
from tillhouse.llm.tasks import (
    Columns,
    join_skewed_groups,
    map_groups,
    map_partitions,
    map_texts,
    stage_and_clean_shuffle,
)
from tillhouse.operators.components import connected_components

# Posting lists up to this length use every member as a probe; longer ones, the most representative.
SHORT_POSTING_LIST_SIZE = 8
# Approximate size of each side of a tile, in posting list members or in full-text shingles.
TILE_MEMBERS = 4096
TILE_SHINGLES = 1 << 18
# Per-text overhead added to the shingle count, which bounds the number of short texts in a tile.
TEXT_WEIGHT = 256
# Target number of edges contracted together in one task.
EDGES_PER_TASK = 1_000_000

EDGE_SCHEMA = "a long, b long"
MEMBER_COLUMNS = ["node", "size", "signature", "core"]


def find_near_duplicates(
    documents: DataFrame, config: BottomKConfig = BottomKConfig()
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_shingles`, `component_id` and `kept` for each row.

    The component id is the smallest id in the row's connected component, and rows with that id are
    kept. A text that is null or has no words matches nothing. Duplicate rows get the same result;
    rows that only share an id are treated as separate texts. Null ids sort last, so a row with a
    null id is kept only if every id in its component is null.
    """
    return _group_near_duplicates(documents, config).select(
        *DOCUMENT_KEY,
        col("size").alias("n_shingles"),
        col("keeper.doc_id").alias("component_id"),
        col("doc_id").eqNullSafe(col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: BottomKConfig = BottomKConfig()
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest id and preserving all columns."""
    canonical = _group_near_duplicates(documents, config).where(
        struct(*DOCUMENT_KEY) == col("keeper")
    )
    return select_unique_documents(documents, canonical)


def _group_near_duplicates(documents: DataFrame, config: BottomKConfig) -> DataFrame:
    """Label each row with `keeper`, the `DOCUMENT_KEY` of its component's canonical document."""
    full_texts = select_texts(documents, text_hash())

    def compute_sketches(batch: pa.Array) -> Columns:
        digests = [
            hashlib.sha256(text).digest()
            for text in batch.cast(pa.binary()).to_pylist()
        ]
        return digests, *config.sketch(batch)

    schema = "digest binary, size long, sketch array<long>, signature array<long>"
    sketched = map_texts(full_texts, compute_sketches, schema)
    rows = stage_and_clean_shuffle(
        sketched.withColumn("node", monotonically_increasing_id())
    )
    non_empty = rows.where("size > 0")
    exact_groups = stage_and_clean_shuffle(
        non_empty.groupBy("digest").agg(
            F.min("node").alias("node"),
            F.count("*").alias("rows"),
            F.min(struct(isnull("doc_id").alias("nameless"), *DOCUMENT_KEY)).alias(
                "first"
            ),
        )
    )
    nodes = rows.join(exact_groups, "node", "left_semi")
    components = _find_components(
        _build_postings(nodes, config), rows, full_texts, config
    )

    exact_groups = stage_and_clean_shuffle(_with_component(exact_groups, components))
    clusters = exact_groups.groupBy("component").agg(
        F.min("first").alias("best"), F.count("*").alias("n")
    )
    canonical = join_skewed_groups(
        exact_groups,
        stage_and_clean_shuffle(clusters),
        "component",
        size="n",
        spread="node",
    ).select("digest", "rows", col("best").dropFields("nameless").alias("keeper"))
    clustered = join_skewed_groups(
        non_empty,
        stage_and_clean_shuffle(canonical),
        "digest",
        size="rows",
        spread="node",
    )
    empty = rows.where("size = 0").withColumn("keeper", struct(*DOCUMENT_KEY))
    return clustered.select(*DOCUMENT_KEY, "size", "keeper").union(
        empty.select(*DOCUMENT_KEY, "size", "keeper")
    )


def _build_postings(nodes: DataFrame, config: BottomKConfig) -> DataFrame:
    """Build the inverted index: one row per `node` and rare sketch `value`, with node metadata.

    If two sketches share n values, the rarest of these is not among the n - 1 most common values of
    either. The smaller set must share more of its values, so the rarest shared value falls in its
    `core`, an even rarer subset. Values that occur in only one sketch are not indexed.
    """
    values = nodes.select("node", "size", explode("sketch").alias("value"))
    frequencies = stage_and_clean_shuffle(
        values.groupBy("value").count().where("count > 1")
    )
    shared = join_skewed_groups(
        values, frequencies, "value", size="count", spread="node"
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "value")
    ranked = shared.withColumn("rank", row_number().over(frequency_window))
    rank, size = col("rank"), col("size")
    rare = ranked.where(rank >= config.needed_overlap(size)).select(
        "value",
        "node",
        (rank >= config.needed_by_larger(size)).alias("core"),
        F.sum(log("count"))
        .over(Window.partitionBy("node"))
        .cast("float")
        .alias("typicality"),
    )
    return stage_and_clean_shuffle(
        rare.join(nodes.select("node", "size", "signature"), "node")
    )


def _find_components(
    postings: DataFrame, rows: DataFrame, full_texts: DataFrame, config: BottomKConfig
) -> DataFrame:
    """Return the `component` of each `node` that has at least one edge."""
    list_stats = postings.groupBy("value").agg(
        F.count("*").alias("length"),
        max_by("node", "typicality").alias("typical"),
        bool_or("core").alias("has_core"),
    )
    list_stats = stage_and_clean_shuffle(list_stats.where("length > 1 AND has_core"))
    is_probe = (col("length") <= SHORT_POSTING_LIST_SIZE) | (
        col("node") == col("typical")
    )
    with_stats = join_skewed_groups(
        postings, list_stats, "value", size="length", spread="node"
    )
    members = stage_and_clean_shuffle(
        with_stats.select("value", *MEMBER_COLUMNS, "length", is_probe.alias("probe"))
    )
    pairs = stage_and_clean_shuffle(_find_candidate_pairs(members, config))
    non_probes = members.where("NOT probe").select("value", *MEMBER_COLUMNS)
    node_data = stage_and_clean_shuffle(
        _fetch_candidate_data(pairs, non_probes, rows, full_texts)
    )
    components = _compute_connected_components(_verify_pairs(pairs, node_data, config))

    candidate_groups = stage_and_clean_shuffle(
        _find_candidate_groups(_with_component(non_probes, components), config)
    )
    if candidate_groups.isEmpty():
        return components
    return _compute_connected_components(
        _find_cross_component_edges(candidate_groups, node_data, config).union(
            components
        )
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _find_candidate_pairs(members: DataFrame, config: BottomKConfig) -> DataFrame:
    """Return node pairs `a` < `b` of a probe and a possible match from one of its posting lists."""
    blocks = ceil(col("length") / TILE_MEMBERS)
    probes, targets = _replicate_to_tiles(members, col("probe"), lit(1), blocks)
    is_unique_pair = ~col("y.probe") | (col("x.node") < col("y.node"))
    pairs = probes.alias("x").join(
        targets.alias("y"), is_unique_pair & _is_candidate_pair(config)
    )
    return pairs.selectExpr(
        "least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b"
    ).distinct()


def _replicate_to_tiles(
    rows: DataFrame, is_probe: Column, probe_blocks: Column, blocks: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the probes and all rows, replicated so that each probe-row pair shares one `tile`."""

    def assigned_block(count: Column) -> Column:
        return pmod(xxhash64("node"), count)

    def explode_blocks(count: Column) -> Column:
        return explode(sequence(lit(0), count - 1))

    probes = rows.where(is_probe).withColumn("tile", explode_blocks(blocks))
    targets = rows.withColumn("tile", explode_blocks(probe_blocks))
    return (
        probes.withColumn("tile", assigned_block(probe_blocks) * blocks + col("tile")),
        targets.withColumn("tile", col("tile") * blocks + assigned_block(blocks)),
    )


def _is_candidate_pair(config: BottomKConfig) -> Column:
    """Check that `x` and `y` share a posting list tile and their sketches may overlap enough."""
    join_condition = expr(
        "x.value = y.value AND x.tile = y.tile AND (x.core OR y.core)"
    )
    summaries = (struct(f"{side}.size", f"{side}.signature") for side in "xy")
    return join_condition & config.may_overlap(*summaries)


def _fetch_candidate_data(
    pairs: DataFrame, non_probes: DataFrame, rows: DataFrame, full_texts: DataFrame
) -> DataFrame:
    """Return the `sketch` and `text` of every `node` in `pairs` or `non_probes`."""
    paired = pairs.select(explode(array("a", "b")).alias("node"))
    candidate_nodes = paired.union(non_probes.select("node")).distinct()
    key = struct(*DOCUMENT_KEY).alias("key")
    sketches = rows.join(candidate_nodes, "node", "left_semi").select(
        "node", "sketch", key
    )
    joined = sketches.join(full_texts.select(key, col("text").cast("binary")), "key")
    return joined.drop("key").dropDuplicates(["node"])


def _verify_pairs(
    pairs: DataFrame, node_data: DataFrame, config: BottomKConfig
) -> DataFrame:
    """Filter pairs by the union-sketch estimate, then verify them on their full shingle sets."""

    def collect_pair_values(pairs: DataFrame, column: str) -> DataFrame:
        # A probe can appear in many pairs. Adaptive query execution splits the skewed partitions.
        endpoints = pairs.select("a", "b", explode(array("a", "b")).alias("node"))
        joined = endpoints.join(node_data.select("node", column), "node")
        return joined.groupBy("a", "b").agg(collect_list(column).alias("both"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            is_match = [config.linked(*texts.as_py()) for texts in batch["both"]]
            yield batch.select(["a", "b"]).filter(is_match).columns

    sketches = col("both")
    candidates = collect_pair_values(pairs, "sketch").where(
        config.passes_estimate(sketches[0], sketches[1])
    )
    return map_partitions(collect_pair_values(candidates, "text"), verify, EDGE_SCHEMA)


def _find_candidate_groups(members: DataFrame, config: BottomKConfig) -> DataFrame:
    """Group nodes with their candidate matches in other components, keyed by `crowd`.

    At least one node of each such pair is outside the posting list's largest component. The lists
    of one cluster are nearly identical, so lists with the same largest component are merged into
    one group, which takes that component's id.
    """
    members = stage_and_clean_shuffle(members)
    component_sizes = members.groupBy("value", "component").count()
    list_stats = component_sizes.groupBy("value").agg(
        F.sum("count").alias("length"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.max(struct("count", "component"))["component"].alias("crowd"),
    )
    list_stats = stage_and_clean_shuffle(list_stats.where("outsiders > 0"))
    with_stats = stage_and_clean_shuffle(
        join_skewed_groups(members, list_stats, "value", size="length", spread="node")
    )
    blocks = (ceil(col(count) / TILE_MEMBERS) for count in ("outsiders", "length"))
    probes, targets = _replicate_to_tiles(
        with_stats, expr("component != crowd"), *blocks
    )
    join_condition = expr("x.component != y.component") & _is_candidate_pair(config)

    def filter_matched(left: DataFrame, right: DataFrame) -> DataFrame:
        matched = left.alias("x").join(right.alias("y"), join_condition, "left_semi")
        return matched.select("crowd", "node", "component", "size")

    return (
        filter_matched(probes, targets)
        .union(filter_matched(targets, probes))
        .distinct()
    )


def _find_cross_component_edges(
    groups: DataFrame, node_data: DataFrame, config: BottomKConfig
) -> DataFrame:
    """Find edges between components by comparing full shingle sets within each candidate group."""
    is_probe = expr("component != crowd")
    weight = col("size") + TEXT_WEIGHT
    sizes = groups.groupBy("crowd").agg(
        F.count("*").alias("members"),
        ceil(F.sum(when(is_probe, weight)) / TILE_SHINGLES).alias("outsider_blocks"),
        ceil(F.sum(weight) / TILE_SHINGLES).alias("blocks"),
    )
    with_sizes = join_skewed_groups(
        groups, stage_and_clean_shuffle(sizes), "crowd", size="members", spread="node"
    )
    with_text = with_sizes.join(node_data.select("node", "text"), "node")
    probes, targets = _replicate_to_tiles(
        with_text, is_probe, col("outsider_blocks"), col("blocks")
    )
    tagged = probes.withColumn("side", lit(0)).union(targets.withColumn("side", lit(1)))

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tile = pa.concat_batches(list(batches)).sort_by("side")
        matches = config.links_between(
            tile["text"], left=tile["side"].to_pylist().count(0)
        )
        yield _to_star_edges(tile["component"].to_numpy()[np.stack(matches)])

    tiles = tagged.select(
        xxhash64("crowd", "tile").alias("tile"), "side", "component", "text"
    )
    return map_groups(tiles, "tile", compare_tile, EDGE_SCHEMA)


def _compute_connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components, first contracting edges per partition to reduce iterations."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(endpoints.shape[1] for endpoints in buffer) >= EDGES_PER_TASK:
                yield _to_star_edges(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _to_star_edges(np.hstack(buffer))

    edges = stage_and_clean_shuffle(edges)
    coalesced = edges.coalesce(edges.count() // EDGES_PER_TASK + 1)
    return connected_components(map_partitions(coalesced, contract_edges, EDGE_SCHEMA))


def _to_star_edges(edges: np.ndarray) -> Columns:
    """Convert a 2 x N edge array to edges from each node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while np.ptp(root[endpoints], axis=0).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return nodes, nodes[root]
