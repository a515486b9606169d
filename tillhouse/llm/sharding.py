"""Sharding by balanced label propagation, which co-locates linked documents.

See Ugander and Backstrom, "Balanced label propagation for partitioning massive graphs" (WSDM 2013).

Linked documents start evenly distributed. In each pass, a join counts every document's neighbours
per shard, and documents that would reduce the edge cut become move candidates. Quotas allow as many
moves as swaps and free capacity permit, highest gain first. Unlinked documents don't affect the
cut, so they are assigned last and fill every shard to its exact target size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.documents import doc_id, valid_text
from tillhouse.llm.tasks import join_skewed_groups, stage_and_clean_shuffle
from tillhouse.operators.joins import Lookup
from tillhouse.operators.ordered import OrderedRows, global_row_number, running_sum
from tillhouse.sources.inputs import create_literal_df

# Quotas are computed on the driver for every pair of shards, so the shard count is capped.
MAX_SHARDS = 1024


def build_duplicate_edges(documents: DataFrame) -> DataFrame:
    """Link each document `a` to the smallest id `b` with the same text, treating null as empty."""
    digest = unhex(sha2(valid_text(), 256)).alias("digest")
    hashed = stage_and_clean_shuffle(
        documents.select(doc_id().alias("a"), digest).dropna()
    )
    groups = hashed.groupBy("digest").agg(
        F.min("a").alias("b"), count("*").alias("copies")
    )
    joined = join_skewed_groups(
        hashed,
        stage_and_clean_shuffle(groups.where("copies > 1")),
        "digest",
        "copies",
        spread="a",
    )
    return joined.select("a", "b").where("a != b")


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    shards: int = 16,
    weight: Column | None = None,
    max_passes: int = 10,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add each row's `shard` and `slot`, its zero-based position within the shard.

    `links` holds document id pairs `a` and `b`. Without `weight`, shard row counts differ by at
    most one. `weight` is an integer column, such as a size, where nulls and values below 1 count
    as 1; shard totals are then balanced to within a few documents. Balance takes priority: a
    connected component larger than a shard is split. Propagation stops once the movable weight is
    at most `tolerance` times the total linked weight.

    If rows share an id, one represents it in the graph. The rest, and rows with a null id, are
    treated as unlinked. Links to unknown ids are ignored. Existing `shard` and `slot` columns are
    overwritten.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be from 1 to {MAX_SHARDS}")
    weight = lit(1) if weight is None else greatest(weight, lit(1))
    staged = stage_and_clean_shuffle(
        documents.select(
            doc_id().alias("node"),
            monotonically_increasing_id().alias("row"),
            weight.cast("long").alias("weight"),
            struct("*").alias("document"),
        )
    )
    keys = staged.drop("document")
    capacity = _balanced_shard_sizes(keys, shards)
    edges = stage_and_clean_shuffle(_build_symmetric_edges(links))
    linked = keys.join(edges.where("node = neighbour"), "node", "left_semi").groupBy(
        "node"
    )
    nodes = stage_and_clean_shuffle(
        linked.agg(F.min("row").alias("row"), min_by("weight", "row").alias("weight"))
    )

    initial_df = _fill_shards(nodes, _balanced_shard_sizes(nodes, shards))
    placement = _propagate_labels(initial_df, edges, capacity, max_passes, tolerance)
    unlinked = stage_and_clean_shuffle(keys.join(placement.rows, "row", "left_anti"))
    assigned = placement.rows.unionByName(
        _fill_shards(unlinked, np.maximum(capacity - placement.loads, 0))
    )
    slotted = staged.select("row", "document").join(
        _with_slots(stage_and_clean_shuffle(assigned), shards), "row"
    )
    document = col("document")
    for name in ("shard", "slot"):
        document = document.withField(name, col(name))
    return slotted.select(document.alias("document")).select("document.*")


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with file names in slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def compute_move_quotas(demand: np.ndarray, free_capacity: np.ndarray) -> np.ndarray:
    """Compute the weight that may move between each pair of shards without exceeding capacity.

    Opposing moves are swapped first. Remaining demand is granted up to the target's free capacity.
    """
    swapped = np.minimum(demand, demand.T)
    cumulative_inflow = np.minimum(np.cumsum(demand - swapped, axis=0), free_capacity)
    return swapped + np.diff(cumulative_inflow, axis=0, prepend=0)


@dataclass(frozen=True)
class _Placement:
    """Each linked node's `shard`, best `target` and move `gain`, plus aggregate statistics."""

    wishes: DataFrame
    cut: int
    loads: np.ndarray
    demand: np.ndarray
    """Total weight of move candidates, indexed by [eligible this pass, source, target]."""

    @property
    def rows(self) -> DataFrame:
        return self.wishes.select("node", "row", "weight", "shard")


def _propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    capacity: np.ndarray,
    max_passes: int,
    tolerance: float,
) -> _Placement:
    """Run label propagation and return the placement with the smallest edge cut of any pass."""
    best = current = _find_target_shards(nodes, edges, len(capacity), number=0)
    for number in range(1, max_passes + 1):
        free_capacity = np.maximum(capacity - current.loads, 0)
        if (
            compute_move_quotas(current.demand.sum(axis=0), free_capacity).sum()
            <= tolerance * current.loads.sum()
        ):
            break
        current = _find_target_shards(
            _move_nodes(current, free_capacity), edges, len(capacity), number
        )
        best = min(best, current, key=lambda placement: placement.cut)
    return best


def _find_target_shards(
    nodes: DataFrame, edges: DataFrame, shards: int, number: int
) -> _Placement:
    """Find the shard in which each node has the most neighbours. `number` is the pass number."""
    is_self_loop = col("node") == col("neighbour")
    neighbours = Lookup(
        nodes.withColumnRenamed("node", "neighbour"), ["neighbour"]
    ).attach(edges)
    per_shard = neighbours.groupBy("node", "shard").agg(
        count_if(~is_self_loop).alias("votes"),
        F.min("neighbour").alias("eldest"),
        *(
            F.max(when(is_self_loop, col(name))).alias(name)
            for name in ("row", "weight")
        ),
    )
    is_current_shard = col("row").isNotNull()
    choices = per_shard.groupBy("node").agg(
        F.max(when(is_current_shard, struct("row", "weight", "shard", "votes"))).alias(
            "home"
        ),
        F.min(struct((-col("votes")).alias("minus_votes"), "eldest", "shard")).alias(
            "best"
        ),
        F.sum("votes").alias("degree"),
    )
    # Neighbours that move simultaneously could oscillate forever. So nodes only move toward smaller
    # ids in the first pass, and a random half is eligible in each later pass.
    is_eligible = (
        xxhash64("node", lit(number)) % 2 == 0 if number else expr("best.eldest < node")
    )
    proposed_moves = stage_and_clean_shuffle(
        choices.dropna(subset="home").select(
            "node",
            "home.row",
            "home.weight",
            "home.shard",
            "best.eldest",
            col("best.shard").alias("target"),
            expr("-best.minus_votes - home.votes").alias("gain"),
            expr("degree - home.votes").alias("cut"),
            is_eligible.alias("turn"),
        )
    )
    totals = proposed_moves.groupBy("turn", "shard", "target").agg(
        F.sum("cut"), F.sum("weight"), F.sum(expr("if(gain > 0, weight, 0)"))
    )
    cut = 0
    loads = np.zeros(shards, np.int64)
    demand = np.zeros((2, shards, shards), np.int64)
    for eligible, shard, target, group_cut, weight, move_weight in totals.collect():
        cut += group_cut
        loads[shard] += weight
        demand[int(eligible), shard, target] = move_weight
    return _Placement(proposed_moves, cut, loads, demand)


def _move_nodes(current: _Placement, free_capacity: np.ndarray) -> DataFrame:
    """Move eligible nodes to their target shards, up to the quota of each source-target pair."""
    quotas = compute_move_quotas(current.demand[1], free_capacity)
    quota_rows = [
        (*pair, quotas[*pair].item()) for pair in np.argwhere(quotas).tolist()
    ]
    quota_df = create_literal_df(
        current.wishes.sparkSession, quota_rows, "shard int, target int, quota long"
    )
    is_candidate = expr("turn AND gain > 0")
    pair = ["shard", "target"]
    order = [desc("gain"), "eldest", "node"]
    ordered = OrderedRows.of(current.wishes.where(is_candidate), order, groups=pair)
    candidates = ordered.with_columns(ahead=running_sum("weight")).rows
    reassigned = candidates.join(broadcast(quota_df), pair, "left").withColumn(
        "shard", expr("if(ahead <= quota, target, shard)")
    )
    columns = current.rows.columns
    return reassigned.select(columns).union(
        current.wishes.where(~is_candidate).select(columns)
    )


def _build_symmetric_edges(links: DataFrame) -> DataFrame:
    """Return each link in both directions, plus a self-loop for each linked node."""
    endpoints = links.select(*(col(name).cast("long") for name in "ab")).where("a != b")
    directions = ("ab", "ba", "aa", "bb")
    pairs = [
        struct(col(x).alias("node"), col(y).alias("neighbour")) for x, y in directions
    ]
    return endpoints.select(inline(array(*pairs))).distinct()


def _balanced_shard_sizes(df: DataFrame, shards: int) -> np.ndarray:
    base_size, remainder = divmod(df.agg(F.sum("weight")).first()[0] or 0, shards)
    return base_size + (np.arange(shards) < remainder)


def _fill_shards(df: DataFrame, free_capacity: np.ndarray) -> DataFrame:
    """Assign rows in hash order, filling each shard's free capacity in turn."""
    ordered = OrderedRows.of(df, [xxhash64("node"), "row"])
    cumulative_df = ordered.with_columns(end=running_sum("weight")).rows
    bounds = lit(np.cumsum(free_capacity).tolist())
    shard = size(F.filter(bounds, lambda bound: bound <= col("end") - col("weight")))
    return cumulative_df.withColumn("shard", shard).drop("end")


def _with_slots(df: DataFrame, shards: int) -> DataFrame:
    counts = dict(df.groupBy("shard").count().collect())
    shard_starts = np.cumsum(
        [1, *(counts.get(shard, 0) for shard in range(shards))]
    ).tolist()
    numbered = (
        OrderedRows.of(df, ["shard", "node", "row"])
        .with_columns(number=global_row_number())
        .rows
    )
    slot = col("number") - lit(shard_starts)[col("shard")]
    return numbered.select("row", "shard", slot.alias("slot"))
