"""Cluster centroids fitted on a sample, for any number of clusters.

Above 1,024 clusters, product quantization keeps the model small: the dimensions are split into
subspaces with one codebook each, and a cluster combines one centroid from every subspace.
"""

import math
from dataclasses import dataclass

import numpy as np

from meterlake.llm.vectors import l2_normalize

_MAX_CODEBOOK = 1_024
_ITERATIONS = 8
_POINTS_AT_ONCE = 2_048


@dataclass(frozen=True)
class Centroids:
    """A product quantizer with one centroid matrix (codebook) per subspace."""

    codebooks: tuple[np.ndarray, ...]

    def nearest(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return the ids of each point's ``k`` nearest clusters, or all ids if there are fewer."""
        chunks = np.array_split(points, len(points) // _POINTS_AT_ONCE + 1)
        return np.concatenate([self._nearest(chunk, k) for chunk in chunks])

    def meeting_rate(self, points: np.ndarray, cosine: float, k: int) -> float:
        """Estimate recall for pairs right at the ``cosine`` similarity threshold.

        Rotate each unit vector in a random direction to that similarity, and return the fraction
        that share at least one of their ``k`` nearest clusters with the original.
        """
        if not len(points):
            return 1.0
        noise = np.random.default_rng(0).normal(size=points.shape)
        orthogonal = l2_normalize(
            noise - points * (noise * points).sum(axis=1, keepdims=True)
        )
        rotated = l2_normalize(
            cosine * points + math.sqrt(max(1 - cosine**2, 0)) * orthogonal
        )
        before = self.nearest(points, k)
        after = self.nearest(rotated, k)
        return float((before[:, :, None] == after[:, None]).any(axis=(1, 2)).mean())

    def _nearest(self, points: np.ndarray, k: int) -> np.ndarray:
        rows = np.arange(len(points))[:, None]
        clusters = np.zeros((len(points), 1), np.int64)
        costs = np.zeros((len(points), 1))
        for subvectors, codebook in zip(
            np.array_split(points, len(self.codebooks), 1), self.codebooks
        ):
            distances = (codebook**2).sum(axis=1) - 2 * subvectors @ codebook.T
            top_k = _smallest_k_indices(distances, k)
            costs = (costs[:, :, None] + distances[rows, top_k][:, None]).reshape(
                len(points), -1
            )
            clusters = (clusters[:, :, None] * len(codebook) + top_k[:, None]).reshape(
                costs.shape
            )
            top_k = _smallest_k_indices(costs, k)
            clusters = clusters[rows, top_k]
            costs = costs[rows, top_k]
        return clusters


def fit_centroids(sample: np.ndarray, nb_clusters: int) -> Centroids:
    """Fit about ``nb_clusters`` centroids by spherical k-means, initialized from the first rows."""
    nb_subspaces = math.ceil(math.log(max(nb_clusters, 2), _MAX_CODEBOOK))
    nb_subspaces = min(nb_subspaces, sample.shape[1])
    codebook_size = math.ceil(nb_clusters ** (1 / nb_subspaces))
    return Centroids(
        tuple(
            _spherical_k_means(subvectors, codebook_size)
            for subvectors in np.array_split(sample, nb_subspaces, 1)
        )
    )


def _spherical_k_means(points: np.ndarray, codebook_size: int) -> np.ndarray:
    """Fit unit-norm centroids, so that a smaller norm cannot bias cluster assignment."""
    codebook = points[:codebook_size]
    for _ in range(_ITERATIONS if len(points) else 0):
        sums = codebook.copy()
        np.add.at(sums, Centroids((codebook,)).nearest(points, 1)[:, 0], points)
        codebook = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return codebook


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    k = min(k, values.shape[1])
    return np.argpartition(values, k - 1, axis=1)[:, :k]
