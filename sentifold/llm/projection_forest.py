"""A forest of random-projection trees over unit vectors.

The trees are complete and use a binary heap layout: node ``n`` has children ``2n`` and ``2n + 1``. Leaves are
numbered consecutively across the forest, so adjacent leaf ids correspond to neighbouring regions.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

REFINEMENT_STEPS = 3


def _find_split_plane(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Return the (normal, threshold) of a hyperplane that splits the points at their median projection.

    The normal starts along the line between two random points. A few 2-means steps turn it towards high variance.
    """
    normal = rng.normal(size=points.shape[1]) * 1e-6
    if len(points) < 2:
        return normal / np.linalg.norm(normal), 0.0
    normal += np.subtract(*points[rng.choice(len(points), 2, replace=False)])
    for _ in range(REFINEMENT_STEPS):
        projections = points @ normal
        above = projections > np.median(projections)
        centroid_diff = (
            points[above].mean(axis=0) - points[~above].mean(axis=0)
            if above.any()
            else normal
        )
        normal = centroid_diff if centroid_diff.any() else normal
    normal /= np.linalg.norm(normal)
    return normal, float(np.median(points @ normal))


@dataclass(frozen=True)
class Forest:
    """A random-projection forest, stored as split hyperplanes indexed by tree and node."""

    normals: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, n_trees: int, depth: int, seed: int) -> "Forest":
        """Build trees by splitting the sample at the median at every level."""
        rng = np.random.default_rng(seed)
        normals = np.zeros((n_trees, 2**depth, sample.shape[1]), np.float32)
        thresholds = np.zeros((n_trees, 2**depth))
        for tree in range(n_trees):
            points_by_node = {1: sample}
            for node in range(1, 2**depth):
                points = points_by_node.pop(node)
                normals[tree, node], thresholds[tree, node] = _find_split_plane(
                    points, rng
                )
                above = points @ normals[tree, node] > thresholds[tree, node]
                points_by_node[2 * node], points_by_node[2 * node + 1] = (
                    points[~above],
                    points[above],
                )
        return cls(normals, thresholds)

    @property
    def leaves_per_tree(self) -> int:
        """The number of leaves in each tree."""
        return self.thresholds.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree, with shape (n_vectors, n_trees)."""
        leaf_ids = []
        for tree, (normals, thresholds) in enumerate(
            zip(self.normals, self.thresholds)
        ):
            nodes = np.ones(len(vectors), np.int32)
            for _ in range(self.leaves_per_tree.bit_length() - 1):
                nodes = 2 * nodes + (
                    np.einsum("vd,vd->v", vectors, normals[nodes]) > thresholds[nodes]
                )
            leaf_ids.append(nodes + (tree - 1) * self.leaves_per_tree)
        return np.column_stack(leaf_ids)

    def leaves_by_promise(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order, using one priority queue of unvisited branches for all trees.

        A branch's cost is the sum of the squared distances to the hyperplanes that separate it from the query.
        """
        n_leaves = self.leaves_per_tree
        queue = [(0.0, tree, 1) for tree in range(len(self.normals))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_leaves:
                margin = float(
                    self.normals[tree, node] @ query - self.thresholds[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin**2, tree, node ^ 1))
            yield node + (tree - 1) * n_leaves
