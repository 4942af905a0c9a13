"""A Vamana-style proximity graph (Subramanya et al., 2019) over the unit vectors of one task.

The graph is a matrix with one row of neighbours per point, padded with -1. Searches are batched and
advance in lockstep so that the work is vectorized.
"""

import numpy as np

from meterlake.llm.arrays import mark_run_starts, concat_ranges, find_runs
from meterlake.llm.vectors import paired_inner_products

_VALUES_PER_BATCH = 2**20

# Beam entries are bit-packed into one integer so a plain sort orders them: distance, then node id,
# then the expanded flag. An empty slot is node -1, marked expanded, at infinite distance.
_EXPANDED, _VACANT = 1, 0x7F800000_FFFFFFFF


def find_medoid(points: np.ndarray) -> int:
    """Return the index of the point with the highest total cosine similarity to all others."""
    return int(np.argmax(points @ points.sum(axis=0)))


def build_adjacency(
    num_points: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Build padded adjacency lists from edges, which must be sorted by source."""
    slots = concat_ranges(0, find_runs(mark_run_starts(sources))[1])
    graph = np.full((num_points, slots.max(initial=0) + 1), -1)
    graph[sources, slots] = targets
    return graph


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Insert points in growing batches: search from the medoid, prune, and add reverse edges."""
    graph = np.full((len(points), degree), -1)
    entry_point = find_medoid(points)
    pending = np.random.default_rng(0).permutation(
        np.delete(np.arange(len(points)), entry_point)
    )
    while len(pending):
        num_inserted = len(points) - len(pending)
        batch, pending = np.split(
            pending, [min(num_inserted, max(len(points) // 4, 1))]
        )
        nearest, _ = greedy_search(
            points, graph, batch, np.full(len(batch), entry_point), beam_width
        )
        graph[batch] = robust_prune(points, batch, nearest, degree, alpha)

        rows, slots = np.nonzero(graph[batch] >= 0)
        sources = batch[rows]
        targets = graph[batch[rows], slots]
        order = np.lexsort(
            (-paired_inner_products(points, sources, points, targets), targets)
        )
        affected_nodes = np.unique(targets)
        incoming = build_adjacency(len(points), targets[order], sources[order])[
            affected_nodes, :degree
        ]
        candidates = np.hstack([graph[affected_nodes], incoming])
        graph[affected_nodes] = robust_prune(
            points, affected_nodes, candidates, degree, alpha
        )
    return graph


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each node's neighbours, nearest first, from its row of ``candidates``.

    A candidate is pruned if it is ``alpha`` times closer to a selected neighbour than to the node.
    This keeps edges in diverse directions, including long-range edges that speed up searches.
    """
    neighbours = np.full((len(nodes), degree), -1)
    for batch in _batch_slices(len(nodes), candidates.shape[1] * points.shape[1]):
        candidate_ids = candidates[batch]
        vectors = points.take(candidates[batch], axis=0)
        # For unit vectors, cosine distance is half the squared Euclidean distance.
        distances = np.where(
            candidate_ids >= 0, 1 - _cosines(vectors, points[nodes[batch]]), np.inf
        )
        pairwise_cosines = vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))
        rows = np.arange(len(candidate_ids))
        for slot in range(degree):
            nearest = distances.argmin(axis=1)
            neighbours[batch, slot] = np.where(
                distances[rows, nearest] < np.inf, candidate_ids[rows, nearest], -1
            )
            distances[rows, nearest] = np.inf
            distances[
                alpha**2 * (1 - pairwise_cosines[rows, nearest]) < distances
            ] = np.inf
    return neighbours


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's ``beam_width`` nearest points found by beam search, and their cosines."""
    rows = np.arange(len(queries))
    beams = np.full((len(queries), beam_width), _VACANT)
    beams[:, 0] = _encode_beam_entries(points, queries, entry_points)
    visited = _init_visited_mask(len(queries), len(points))
    visited[rows, entry_points] = True

    next_slots = np.zeros(len(rows), np.int64)
    while len(rows):
        beams[rows, next_slots] |= _EXPANDED
        neighbours = graph[_decode_beam_nodes(beams[rows, next_slots])]
        is_new = ~visited.take(rows[:, None] * visited.shape[1] + neighbours)
        query_idx = np.repeat(rows, is_new.sum(axis=1))
        nodes = neighbours[is_new]
        visited[query_idx, nodes] = True

        candidates = np.full(neighbours.shape, _VACANT)
        candidates[is_new] = _encode_beam_entries(points, queries[query_idx], nodes)
        beams[rows] = merged = np.sort(np.hstack([beams[rows], candidates]))[
            :, :beam_width
        ]
        is_unexpanded = merged & _EXPANDED == 0
        is_active = is_unexpanded.any(axis=1)
        rows = rows[is_active]
        next_slots = is_unexpanded.argmax(axis=1)[is_active]
    return _decode_beam_nodes(beams), 1 - (beams >> 32).astype(np.int32).view(
        np.float32
    )


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
    min_cosine: float,
) -> np.ndarray:
    """Return a boolean matrix of the pairs found with cosine similarity of at least ``min_cosine``.

    For each point, a greedy search from its entry point finds the initial matches. A breadth-first
    search then expands from those and from the point itself through all in-range neighbours, so
    ``beam_width`` does not limit the number of matches.
    """
    all_nodes = np.arange(len(points))
    nodes, cosines = greedy_search(points, graph, all_nodes, entry_points, beam_width)
    matches = np.eye(len(points), dtype=bool)
    visited = _init_visited_mask(len(points), len(points))
    queries, slots = np.nonzero(cosines >= min_cosine)
    matches[queries, nodes[queries, slots]] = True
    visited[:, :-1] = matches

    for batch in _batch_slices(len(points), len(points)):
        queries, frontier = np.nonzero(matches[batch])
        while len(queries):
            reached = np.zeros_like(visited[batch])
            for slot in range(graph.shape[1]):
                reached[queries, graph[frontier, slot]] = True
            queries, frontier = np.nonzero(reached & ~visited[batch])
            visited[batch] |= reached
            in_range = (
                paired_inner_products(points[batch], queries, points, frontier)
                >= min_cosine
            )
            queries = queries[in_range]
            frontier = frontier[in_range]
            matches[batch][queries, frontier] = True
    return matches


def _encode_beam_entries(
    points: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    distances = np.maximum(
        1 - paired_inner_products(points, queries, points, nodes), 0, dtype=np.float32
    )
    return distances.view(np.int32).astype(np.int64) << 32 | nodes << 1


def _decode_beam_nodes(beam_entries: np.ndarray) -> np.ndarray:
    return beam_entries.astype(np.int32) >> 1


def _init_visited_mask(num_queries: int, num_points: int) -> np.ndarray:
    """Create a visited mask with a pre-marked sentinel column, so -1 padding is never followed."""
    visited = np.zeros((num_queries, num_points + 1), bool)
    visited[:, -1] = True
    return visited


def _cosines(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return (vectors @ targets[:, :, None])[:, :, 0]


def _batch_slices(num_rows: int, values_per_row: int) -> list[slice]:
    batch_size = max(_VALUES_PER_BATCH // values_per_row, 1)
    return [
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    ]
