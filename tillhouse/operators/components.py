"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import Lookup
from tillhouse.sources.scratch import stage_with_metrics


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges `(a, b)` with a representative node as its `component`.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, then
    drops self-loops. This shrinks the graph by a constant factor regardless of its shape, so even
    a long chain needs only O(log n) iterations. The first iteration compares node ids instead of
    hashes, which immediately resolves any component whose nodes are all adjacent to its smallest
    member. Nodes without an edge to another node are omitted.
    """
    mappings: list[Lookup] = []
    edges, edge_count = _stage_symmetric_edges(input_edges)
    while edge_count:
        mappings.append(_min_hash_neighbours(edges, seed=len(mappings)))
        edges, edge_count = _stage_symmetric_edges(
            _relabel_nodes(_relabel_nodes(edges, mappings[-1], "a"), mappings[-1], "b")
        )
    if not mappings:
        return edges.select(col("a").alias("node"), col("b").alias("component"))

    # Compose the mappings in reverse so each join is only as large as that iteration's graph.
    final_mapping = mappings.pop()
    for mapping in reversed(mappings):
        first_step = mapping.rows.select(
            col("node").alias("start"), col("to").alias("end")
        )
        composed = _relabel_nodes(first_step, final_mapping, "end")
        final_mapping = Lookup(
            composed.select("start", "end").toDF("node", "to"), ["node"]
        )
    return final_mapping.rows.withColumnRenamed("to", "component")


def _stage_symmetric_edges(input_edges: DataFrame) -> tuple[DataFrame, int]:
    """Stage and count the deduplicated edges in both directions, excluding self-loops."""
    forward = struct("a", "b")
    reverse = struct(col("b").alias("a"), col("a").alias("b"))
    edges = (
        input_edges.where(col("a") != col("b"))
        .select(inline(array(forward, reverse)))
        .distinct()
    )
    staged, metrics = stage_with_metrics(edges, edges=count("*"))
    return staged, metrics["edges"]


def _min_hash_neighbours(edges: DataFrame, seed: int) -> Lookup:
    node_hash, neighbour_hash = (
        xxhash64(endpoint, lit(seed)) if seed else col(endpoint) for endpoint in "ab"
    )
    candidate = when(neighbour_hash < node_hash, col("b")).otherwise(col("a"))
    representative = min_by(candidate, least(node_hash, neighbour_hash))
    return Lookup(
        edges.groupBy(col("a").alias("node")).agg(representative.alias("to")), ["node"]
    )


def _relabel_nodes(df: DataFrame, mapping: Lookup, column: str) -> DataFrame:
    """Replace each node in `column` with its representative. Unmapped nodes are unchanged."""
    joined = mapping.attach(df.withColumnRenamed(column, "node"), "left")
    return joined.withColumn(column, coalesce("to", "node")).drop("node", "to")
