"""Top-down construction of the subtree for a group of suffixes, expanding only internal nodes."""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import run_start_mask


@dataclass(frozen=True)
class DeepNodes:
    """The topmost internal nodes that reach a minimum depth, represented by their leaves."""

    leaves: np.ndarray
    """Suffix indices, grouped by node."""
    nodes: np.ndarray
    """The zero-based node index of each leaf."""

    def minima(self, values: np.ndarray) -> np.ndarray:
        """Return, for each leaf, the minimum of `values` over all suffixes under its node."""
        node_starts = np.flatnonzero(run_start_mask(self.nodes))
        return np.minimum.reduceat(values[self.leaves], node_starts)[self.nodes]


def find_deep_nodes(symbols: np.ndarray, starts: np.ndarray, depth: int) -> DeepNodes:
    """Build the tree of the suffixes at `starts`, each of which must have at least `depth` symbols.

    Each level partitions a node's leaves by their next symbol. Children with a single leaf are
    pruned, so only repeated paths reach `depth`.
    """
    leaves = np.arange(len(starts))
    nodes = np.zeros(len(starts), np.int64)
    for level in range(depth):
        edges = nodes << 32 | symbols[starts[leaves] + level]
        order = np.argsort(edges, kind="stable")
        is_new_child = run_start_mask(edges[order])
        is_internal = ~(is_new_child & np.roll(is_new_child, -1))
        leaves = leaves[order[is_internal]]
        nodes = np.cumsum(is_new_child[is_internal]) - 1
    return DeepNodes(leaves, nodes)
