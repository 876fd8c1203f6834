"""Random-projection trees with best-first leaf traversal.

Each node splits its points in half at the median of their projections onto the line through two
randomly sampled points (Dasgupta and Freund, 2008). All trees are complete and have the same depth.
Within a tree the root is node 1 and node n has children 2n and 2n + 1.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from panelstats.llm.vectors import find_unique_rows


@dataclass(frozen=True)
class ProjectionForest:
    """Splitting hyperplanes, indexed by tree and node. Leaf ids are unique across the forest."""

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, num_trees: int, leaf_size: int, seed: int) -> Self:
        """Fit trees to the maximum depth that keeps ``leaf_size`` distinct points per leaf.

        Points are deduplicated first. No hyperplane can separate duplicates, so splitting them
        would create empty nodes that every nearby query has to visit.
        """
        points = points[np.sort(find_unique_rows(points)[0])]
        num_leaves = 2 ** max((len(points) // leaf_size).bit_length() - 1, 0)
        rng = np.random.default_rng(seed)
        normals = np.zeros((num_trees, num_leaves, points.shape[1]), np.float32)
        offsets = np.zeros((num_trees, num_leaves), np.float32)
        for tree in range(num_trees):
            pending = {1: points}
            for node in range(1, num_leaves):
                node_points = pending.pop(node)
                normals[tree, node] = normal = _sample_split_direction(node_points, rng)
                projections = node_points @ normal
                offsets[tree, node] = np.median(projections)
                pending[2 * node], pending[2 * node + 1] = np.array_split(
                    node_points[projections.argsort()], 2
                )
        return cls(normals, offsets)

    @property
    def leaves_per_tree(self) -> int:
        return self.offsets.shape[1]

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf id in every tree."""
        points = points.astype(np.float32)
        num_leaves = self.leaves_per_tree
        nodes = np.ones((len(self.offsets), len(points)), np.int32)
        for current, normals, offsets in zip(nodes, self.normals, self.offsets):
            for _ in range(num_leaves.bit_length() - 1):
                current += current + (
                    np.einsum("ij,ij->i", points, normals[current]) > offsets[current]
                )
        return nodes.T + (np.arange(len(nodes), dtype=np.int32) - 1) * num_leaves

    def first_leaves(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Return each query's first ``count`` leaves in ``search_order``.

        Duplicate queries share one traversal.
        """
        unique_indices, inverse_indices = find_unique_rows(queries)
        orders = map(self.search_order, queries[unique_indices])
        return np.array([np.fromiter(order, np.int32, count) for order in orders])[
            inverse_indices
        ]

    def search_order(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaf ids of all trees in best-first order.

        A single priority queue holds the unvisited branches of all trees. A branch's cost is the
        sum of the query's distances to the hyperplanes that separate it from that branch.
        """
        margins = self.normals @ query.astype(np.float32) - self.offsets
        queue = [(0.0, tree, 1) for tree in range(len(margins))]
        num_leaves = self.leaves_per_tree
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < num_leaves:
                margin = margins.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + abs(margin), tree, node ^ 1))
            yield (tree - 1) * num_leaves + node


def _sample_split_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample the unit direction between two distinct points, or a random one if all are equal."""
    deltas = points - rng.choice(points)
    nonzero_indices = np.flatnonzero(
        np.abs(deltas).max(axis=1) > np.finfo(np.float32).eps
    )
    direction = (
        deltas[rng.choice(nonzero_indices)]
        if len(nonzero_indices)
        else rng.normal(size=points.shape[1])
    )
    return direction / np.linalg.norm(direction)
