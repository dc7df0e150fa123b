"""The inverted multi-index of Babenko and Lempitsky (CVPR 2012), for unit vectors.

Vectors are split into two subvectors with separate codebooks. Each codeword pair defines a cell.
"""

from dataclasses import dataclass

import numpy as np

ROWS_PER_CHUNK = 2_048
KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index with ``codebooks`` of shape (2, n_codewords, subvector_dim).

    Vectors are truncated or zero-padded to the combined dimension of the two codebooks.
    """

    codebooks: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, n_codewords: int) -> "MultiIndex":
        """Fit both codebooks with k-means. Requires at least ``n_codewords`` vectors."""
        subvectors = _split_subvectors(unit_vectors, (unit_vectors.shape[1] + 1) // 2)
        return cls(np.array([_kmeans(points, n_codewords) for points in subvectors]))

    @property
    def n_cells(self) -> int:
        """The number of cells in the index."""
        return self.codebooks.shape[1] ** 2

    def nearest_cells(
        self, unit_vectors: np.ndarray, n_probed_cells: int
    ) -> np.ndarray:
        """Return each vector's nearest cells ordered by distance, starting with its home cell."""
        return np.concatenate(
            [
                self._traverse(chunk, n_probed_cells)
                for chunk in _chunk_rows(unit_vectors)
            ]
        )

    def meet(
        self, left: np.ndarray, right: np.ndarray, n_probed_cells: int
    ) -> np.ndarray:
        """Return a mask of the left-right pairs where either probes the other's home cell."""
        left_cells, right_cells = (
            self.nearest_cells(side, n_probed_cells) for side in (left, right)
        )
        return (
            probed_cell_mask(left_cells, right_cells[:, 0])
            | probed_cell_mask(right_cells, left_cells[:, 0]).T
        )

    def _traverse(self, unit_vectors: np.ndarray, n_probed_cells: int) -> np.ndarray:
        """Run the multi-sequence algorithm on all vectors at once.

        With both codebooks sorted by distance, the next cell is always the first unvisited one in
        some row of the grid. The frontier holds that cell's distance for every row.
        """
        _, n_codewords, subvector_dim = self.codebooks.shape
        distances = np.array(
            list(
                map(
                    _relative_distances,
                    _split_subvectors(unit_vectors, subvector_dim),
                    self.codebooks,
                )
            )
        )
        codeword_ids = np.argsort(distances, axis=2, kind="stable")[
            :, :, :n_probed_cells
        ]
        row_dists, column_dists = np.take_along_axis(distances, codeword_ids, axis=2)
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = row_dists + column_dists[:, :1]
        n_visited = np.zeros(row_dists.shape, np.intp)
        vec_idx = np.arange(len(unit_vectors))
        cells = np.empty((len(unit_vectors), n_probed_cells), np.int32)
        for probe in range(n_probed_cells):
            row = frontier.argmin(axis=1)
            column = n_visited[vec_idx, row]
            cells[:, probe] = (
                codeword_ids[0, vec_idx, row] * n_codewords
                + codeword_ids[1, vec_idx, column]
            )
            n_visited[vec_idx, row] += 1
            frontier[vec_idx, row] = (
                row_dists[vec_idx, row] + column_dists[vec_idx, column + 1]
            )
        return cells


def probed_cell_mask(probed_cells: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return a mask whose entry (i, j) is true if ``probed_cells[i]`` contains ``cells[j]``."""
    mask = np.zeros((len(probed_cells), len(cells)), bool)
    for column in probed_cells.T:
        mask |= column[:, None] == cells
    return mask


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length, avoiding intermediate overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _split_subvectors(unit_vectors: np.ndarray, subvector_dim: int) -> list[np.ndarray]:
    padded = np.pad(
        unit_vectors, ((0, 0), (0, max(2 * subvector_dim - unit_vectors.shape[1], 0)))
    )
    return [padded[:, :subvector_dim], padded[:, subvector_dim : 2 * subvector_dim]]


def _chunk_rows(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) // ROWS_PER_CHUNK + 1)


def _relative_distances(points: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Return squared point-to-codeword distances, minus each point's squared norm."""
    return np.square(codewords).sum(axis=1) - 2 * points @ codewords.T


def _kmeans(points: np.ndarray, k: int) -> np.ndarray:
    codewords = points[:k].copy()
    for _ in range(KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [
                _relative_distances(chunk, codewords).argmin(1)
                for chunk in _chunk_rows(points)
            ]
        )
        sums = np.zeros_like(codewords)
        counts = np.bincount(nearest, minlength=k)[:, None]
        np.add.at(sums, nearest, points)
        np.divide(sums, counts, out=codewords, where=counts > 0)
    return codewords
