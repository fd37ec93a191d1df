"""Partition a vector space into cells with k-means on a sample, and calibrate the number of cells to probe."""

from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 12
CALIBRATION_QUERIES = 300
CALIBRATION_NEIGHBOURS = 20


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = (vectors[start : start + 1024] for start in range(0, len(vectors), 1024))
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


@dataclass(frozen=True)
class CoarseQuantizer:
    """Cell centroids for vectors of one dimensionality, and the number of ``probes`` needed for the target recall."""

    centres: np.ndarray
    probes: int

    def cell_of(self, vector: np.ndarray) -> int:
        """Return the index of the cell with the nearest centroid."""
        return int(_find_nearest_centroids(vector[None], self.centres)[0])

    def probed(self, query: np.ndarray, cell_sizes: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``probes`` non-empty cells, best first, or more if needed to cover ``k`` other rows."""
        ranked_cells = np.argsort(-(self.centres @ query), kind="stable")
        ranked_cells = ranked_cells[cell_sizes[ranked_cells] > 0]
        return ranked_cells[
            : max(
                self.probes,
                np.searchsorted(cell_sizes[ranked_cells].cumsum(), k + 1) + 1,
            )
        ].astype(np.int32)


def _estimate_num_probes(
    sample: np.ndarray, centroids: np.ndarray, recall: float
) -> int:
    """Estimate the probes needed to reach ``recall``, using brute-force neighbours of the first sample vectors.

    Neighbours in the full table are closer than those in a sample, so this tends to overestimate.
    """
    cell_ids = _find_nearest_centroids(sample, centroids)
    cell_ranks = []
    for i, query in enumerate(sample[:CALIBRATION_QUERIES]):
        scores = sample @ query
        scores[i] = -np.inf
        neighbours = np.argpartition(
            -scores, min(CALIBRATION_NEIGHBOURS, len(sample) - 1)
        )[:CALIBRATION_NEIGHBOURS]
        cell_ranks.append(
            np.argsort(-(centroids @ query), kind="stable").argsort()[
                cell_ids[neighbours]
            ]
        )
    return int(np.quantile(cell_ranks, recall, method="higher")) + 1


def fit_coarse_quantizer(
    sample: np.ndarray, num_cells: int, recall: float
) -> CoarseQuantizer:
    """Fit up to ``num_cells`` centroids on a shuffled sample. An empty sample gives one centroid at the origin."""
    if not len(sample):
        return CoarseQuantizer(np.zeros((1, sample.shape[1])), 1)
    centroids = np.unique(sample[-num_cells:], axis=0)
    for _ in range(KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(sample, centroids)
        sizes = np.bincount(assignments)
        sums = np.stack(
            [np.bincount(assignments, column) for column in sample.T], axis=1
        )
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return CoarseQuantizer(centroids, _estimate_num_probes(sample, centroids, recall))
