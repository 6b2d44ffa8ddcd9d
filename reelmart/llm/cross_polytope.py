"""Cross-polytope LSH, following Andoni et al., "Practical and optimal LSH for angular distance" (2015).

Each hash function applies a pseudo-random rotation to a unit vector and returns the nearest signed axis. A table's
cell (hash bucket) is the combination of several such hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Three rounds of random sign flips and a Hadamard transform behave like a truly random rotation.
ROTATION_ROUNDS = 3


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the fast orthonormal Walsh-Hadamard transform to each column. The row count must be a power of two."""
    result = np.ascontiguousarray(matrix / math.sqrt(len(matrix)))
    for level in range(len(matrix).bit_length() - 1):
        upper, lower = result.reshape(1 << level, 2, -1).swapaxes(0, 1)
        upper[...], lower[...] = upper + lower, upper - lower
    return result


def _select_lowest_costs(costs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    indices = (
        costs.argmin(axis=1, keepdims=True)
        if k == 1
        else np.argsort(costs, axis=1, kind="stable")[:, :k]
    )
    return indices, np.take_along_axis(costs, indices, axis=1)


@dataclass(frozen=True)
class LSHTables:
    """Parameters of a set of cross-polytope hash tables.

    ``signs`` is indexed by table, polytope, round and coordinate. ``axes`` holds the axis count of each polytope.
    """

    dimensions: int
    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def random(cls, dimensions: int, tables: int, cells: float, seed: int) -> LSHTables:
        """Create random tables with one full polytope plus as many extra axes as fit in ``cells`` cells per table."""
        padded_dim = 1 << max(dimensions - 1, 15).bit_length()
        axes = [padded_dim]
        while (
            extra_axes := min(
                padded_dim, int(cells / math.prod(2 * count for count in axes) / 2)
            )
        ) >= 1:
            axes.append(extra_axes)
        signs = np.random.default_rng(seed).choice(
            np.float32([-1, 1]), (tables, len(axes), ROTATION_ROUNDS, padded_dim, 1)
        )
        return cls(dimensions, signs, tuple(axes))

    @property
    def cells_per_table(self) -> int:
        return math.prod(2 * count for count in self.axes)

    def cells(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return, per vector and table, the ``probes`` cells most likely to hold its neighbours, its own cell first.

        Cell ids are unique across tables. The multi-probe cost of an axis is the squared difference between its
        coordinate and the largest one.
        """
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self.signs.shape[-2], len(vectors)), np.float32)
        unit_vectors[: vectors.shape[1]] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        cells_by_table = []
        for table, rotations in enumerate(self.signs):
            cells = np.full((len(vectors), 1), table)
            costs = np.zeros((len(vectors), 1), np.float32)
            for rotation, n_axes in zip(rotations, self.axes):
                rotated = unit_vectors
                for signs in rotation:
                    rotated = hadamard_transform(rotated * signs)
                scores = np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T
                vertices, vertex_costs = _select_lowest_costs(
                    (scores.max(axis=1, keepdims=True) - scores) ** 2, probes
                )
                # Prune candidates: pairing the i-th cheapest cell with the j-th cheapest vertex ranks i * j at best.
                ranks = np.outer(
                    np.arange(1, cells.shape[1] + 1),
                    np.arange(1, vertices.shape[1] + 1),
                )
                cell_idx, vertex_idx = np.nonzero(ranks <= probes)
                selected, costs = _select_lowest_costs(
                    costs[:, cell_idx] + vertex_costs[:, vertex_idx], probes
                )
                cells = np.take_along_axis(
                    cells[:, cell_idx] * 2 * n_axes + vertices[:, vertex_idx],
                    selected,
                    axis=1,
                )
            cells_by_table.append(cells)
        return np.stack(cells_by_table, axis=1)
