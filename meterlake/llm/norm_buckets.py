"""Exact top-k inner product search with norm buckets (Teflioudi et al., 2015), within one task.

Each query has a score threshold that a vector must reach to enter its results. Dividing it by the
query norm and a bucket's largest norm gives the minimum cosine similarity required in that bucket.
Above 1, the bucket is skipped. Near 1, a few coordinates are enough to prune most vectors. For
lower values, only norm-based pruning applies.
"""

from collections.abc import Iterator

import numpy as np

from meterlake.llm.arrays import (
    mark_run_starts,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)
from meterlake.llm.vectors import l2_normalize, paired_inner_products

_MIN_BUCKET = 32
_MAX_BUCKET = 256
_LENGTH_RATIO = 0.9
_MIN_COSINE_FOR_COORDINATES = 0.95
_FOCUS_COORDINATES = 5

# Relative slack on the bounds, so rounding errors can add a candidate but never drop one.
TOLERANCE = 1e-7

Pairs = tuple[np.ndarray, np.ndarray]


class BucketSearch:
    """Track each query's running top ``k`` vectors and its score threshold (``floors``)."""

    def __init__(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        own_ids: np.ndarray | None,
        k: int,
    ):
        self.queries = queries
        self.floors = thresholds.copy()
        self.own_ids = own_ids
        self.k = k
        self._floats = queries.astype(np.float64)
        self.lengths = np.linalg.norm(self._floats, axis=1)
        self.query_nos = self.ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0, queries.dtype)
        self.nb_compared = 0

    def visit(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Update the results with a batch of vectors, scanning buckets in descending norm order."""
        norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
        for bucket in _iter_norm_buckets(norms):
            max_scores = np.maximum(
                self.lengths * norms[bucket[0]], np.finfo(float).tiny
            )
            min_cosines = (
                self.floors.clip(-2 * max_scores, 2 * max_scores) / max_scores
                - TOLERANCE
            )
            use_coords = min_cosines >= _MIN_COSINE_FOR_COORDINATES
            norm_queries = np.flatnonzero(~use_coords)
            coord_queries = np.flatnonzero(use_coords & (min_cosines <= 1))
            norm_pairs = self._by_length(
                norm_queries, min_cosines[norm_queries], vectors[bucket], norms[bucket]
            )
            coord_pairs = self._by_coordinates(
                coord_queries, min_cosines[coord_queries], vectors[bucket]
            )
            query_idx, rows = map(np.concatenate, zip(norm_pairs, coord_pairs))
            self._verify(query_idx, rows, ids[bucket], vectors[bucket])

    def _by_length(
        self,
        query_idx: np.ndarray,
        min_cosines: np.ndarray,
        bucket: np.ndarray,
        norms: np.ndarray,
    ) -> Pairs:
        """Find candidate pairs, scoring only vectors whose norm is large enough for some query."""
        candidates = bucket[norms >= min_cosines.min(initial=1) * norms[0]].astype(
            np.float64
        )
        self.nb_compared += len(query_idx) * len(candidates)
        thresholds = min_cosines * self.lengths[query_idx] * norms[0]
        hits, rows = np.nonzero(
            self._floats[query_idx] @ candidates.T >= thresholds[:, None]
        )
        return query_idx[hits], rows

    def _by_coordinates(
        self, query_idx: np.ndarray, min_cosines: np.ndarray, bucket: np.ndarray
    ) -> Pairs:
        """Find candidate pairs using bounds on each query's largest-magnitude coordinates.

        The angles a vector and a query make with an axis differ by at most the angle between them.
        The first coordinate is binary-searched in sorted lists, and the rest filter the matches.
        """
        if not len(query_idx):
            return query_idx, query_idx
        unit_vectors = l2_normalize(bucket)
        unit_queries = l2_normalize(self._floats[query_idx])
        focus_dims = np.argsort(-np.abs(unit_queries), axis=1)[:, :_FOCUS_COORDINATES]
        angles = np.arccos(
            np.take_along_axis(unit_queries, focus_dims, axis=1).clip(-1, 1)
        )
        max_angles = np.arccos(min_cosines)[:, None]
        lower = np.cos(np.minimum(angles + max_angles, np.pi)) - TOLERANCE
        upper = np.cos(np.maximum(angles - max_angles, 0)) + TOLERANCE

        # Offset each dimension by 4 * its index, so one sort concatenates all the sorted lists.
        shifted = (unit_vectors + 4 * np.arange(unit_vectors.shape[1])).ravel()
        order = np.argsort(shifted)
        bounds = np.stack([lower[:, 0], upper[:, 0]]) + 4 * focus_dims[:, 0]
        starts, stops = np.searchsorted(shifted[order], bounds)
        hits = lengths_to_segment_ids(stops - starts)
        rows = order[concat_ranges(starts, stops - starts)] // unit_vectors.shape[1]
        for i in range(1, focus_dims.shape[1]):
            values = unit_vectors[rows, focus_dims[hits, i]]
            in_bounds = (values >= lower[hits, i]) & (values <= upper[hits, i])
            hits, rows = hits[in_bounds], rows[in_bounds]
        self.nb_compared += len(hits)
        return query_idx[hits], rows

    def _verify(
        self,
        query_idx: np.ndarray,
        rows: np.ndarray,
        ids: np.ndarray,
        bucket: np.ndarray,
    ) -> None:
        """Score the candidates exactly, keep each query's top ``k`` and raise its threshold."""
        if self.own_ids is not None:
            not_self_match = ids[rows] != self.own_ids[query_idx]
            query_idx = query_idx[not_self_match]
            rows = rows[not_self_match]
        scores = paired_inner_products(self.queries, query_idx, bucket, rows)
        if scores.dtype.kind == "i":
            float_scores = paired_inner_products(
                self._floats, query_idx, bucket.astype(np.float64), rows
            )
            overflows = np.abs(float_scores - scores) > 2.0**63
            scores[overflows] = np.where(
                float_scores[overflows] > 0, 2**63 - 1, -(2**63)
            )

        query_idx = np.append(self.query_nos, query_idx)
        ids = np.append(self.ids, ids[rows])
        scores = np.append(self.scores, scores)
        order = np.lexsort((~ids, scores, query_idx))[::-1]
        ranks = concat_ranges(1, find_runs(mark_run_starts(query_idx[order]))[1])
        top_k = order[ranks <= self.k]
        kth = order[ranks == self.k]
        np.maximum.at(self.floors, query_idx[kth], _score_lower_bounds(scores[kth]))
        self.query_nos, self.ids, self.scores = (
            query_idx[top_k],
            ids[top_k],
            scores[top_k],
        )


def _score_lower_bounds(scores: np.ndarray) -> np.ndarray:
    """Map scores saturated at the int64 minimum to -inf, since they tie with any lower product."""
    return np.where(scores == -(2**63), -np.inf, scores)


def _iter_norm_buckets(norms: np.ndarray) -> Iterator[np.ndarray]:
    """Yield row indices by descending norm, splitting when a bucket fills or the norm drops 10%."""
    order = np.argsort(-norms, kind="stable")
    while len(order):
        num_similar = (
            norms[order[:_MAX_BUCKET]] >= _LENGTH_RATIO * norms[order[0]]
        ).sum()
        bucket, order = np.split(order, [max(num_similar, _MIN_BUCKET)])
        yield bucket
