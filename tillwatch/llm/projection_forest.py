"""Random-projection trees for maximum inner-product search, traversed with a shared priority queue.

An extra coordinate gives all vectors the same norm, so maximising the inner product is equivalent to
minimising the angle (Bachrach et al., 2014). Trees are complete and stored in heap layout: node ``i`` has
children ``2i`` and ``2i + 1``. Leaf ids are assigned consecutively across all trees.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np


@dataclass(frozen=True)
class Forest:
    """The splitting hyperplanes of each tree's internal nodes, and the maximum norm of the indexed vectors."""

    normals: np.ndarray
    offsets: np.ndarray
    radius: float

    @classmethod
    def grow(
        cls, sample: np.ndarray, radius: float, trees: int, depth: int, seed: int
    ) -> "Forest":
        """Build a forest, splitting each node at the median along the line through a random pair of its points."""
        rng = np.random.default_rng(seed)
        points = _lift_to_unit_sphere(sample, radius)
        normals = rng.normal(size=(trees, 1 << depth, points.shape[1]))
        offsets = np.zeros((trees, 1 << depth))
        for tree in range(trees):
            points_by_node = {1: points}
            for node in range(1, 1 << depth):
                subset = points_by_node.pop(node)
                normal = normals[tree, node]
                if (
                    len(subset)
                    and (
                        direction := np.subtract(
                            *subset[rng.integers(len(subset), size=2)]
                        )
                    ).any()
                ):
                    normal[:] = direction / np.abs(direction).max()
                normal /= np.linalg.norm(normal)
                projections = subset @ normal
                offsets[tree, node] = np.median(projections) if len(subset) else 0
                is_right = projections > offsets[tree, node]
                points_by_node[2 * node], points_by_node[2 * node + 1] = (
                    subset[~is_right],
                    subset[is_right],
                )
        return cls(normals, offsets, radius)

    @property
    def leaves_per_tree(self) -> int:
        """The number of leaves, which is the same for all trees."""
        return self.offsets.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        points = _lift_to_unit_sphere(vectors, self.radius)
        num_leaves = self.leaves_per_tree
        leaf_ids = []
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            node = np.ones(len(points), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                node = 2 * node + ((points * normals[node]).sum(axis=1) > offsets[node])
            leaf_ids.append(node + (tree - 1) * num_leaves)
        return np.column_stack(leaf_ids)

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaf ids of all trees in best-first order.

        Branches not taken are pushed onto a priority queue shared by all trees. A branch's cost is the sum of
        the query's squared margins to the hyperplanes that must be crossed to reach it.
        """
        point = np.append(query / (np.abs(query).max() or 1), 0)
        num_leaves = self.leaves_per_tree
        point /= np.linalg.norm(point) or 1
        queue = [(0.0, tree, 1) for tree in range(len(self.offsets))]
        while queue:
            cost, tree, node = heappop(queue)
            while node < num_leaves:
                margin = float(
                    self.normals[tree, node].dot(point) - self.offsets[tree, node]
                )
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * num_leaves


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )
