"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single task.

Suffixes are bucketed by their first two bytes, multikey quicksort sorts each bucket to a shallow
depth, and blind tries sort the groups that are still tied. All unresolved groups are processed
together at each step so that the work is vectorized.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from meterlake.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    sliding_uint64_view,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)

_BUCKET_DEPTH, _KEY_BYTES = 2, 8
SHALLOW_DEPTH = _BUCKET_DEPTH + 2 * _KEY_BYTES


def deep_shallow_sort(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns the suffix array and a mask of the suffixes that differ from their predecessor in those
    bytes. Every suffix must be at least ``depth`` bytes long, and ``depth`` must exceed
    `SHALLOW_DEPTH`.
    """
    buckets = data[starts].astype(np.uint16) << 8 | data[starts + 1]
    order = np.argsort(buckets, kind="stable")
    suffixes = starts[order]
    is_group_start = mark_run_starts(buckets[order])
    if len(suffixes):
        _multikey_quicksort(data, suffixes, is_group_start)
        _blind_trie_sort(data, suffixes, is_group_start, depth)
    return suffixes, is_group_start


def _multikey_quicksort(
    data: np.ndarray, suffixes: np.ndarray, is_group_start: np.ndarray
) -> None:
    """Sort groups by three-way partitioning; only ties with the pivot advance to the next key."""
    key_view = sliding_uint64_view(data, ">u8")
    rng = np.random.default_rng(0)
    active_idx = np.flatnonzero(_is_tied(is_group_start))
    depths = np.full(len(active_idx), _BUCKET_DEPTH)
    while len(active_idx):
        group_starts, sizes = find_runs(is_group_start[active_idx])
        active_suffixes = suffixes[active_idx]
        keys = key_view[active_suffixes + depths].astype(np.uint64)
        pivots = np.repeat(keys[group_starts + rng.integers(sizes)], sizes)
        sides = (keys >= pivots).view(np.int8) + (keys > pivots)

        counts = np.bincount(
            3 * lengths_to_segment_ids(sizes) + sides, minlength=3 * len(sizes)
        )
        partition_starts = lengths_to_offsets(counts)[:-1]
        targets = [
            concat_ranges(partition_starts[side::3], counts[side::3])
            for side in range(3)
        ]
        for side, target in enumerate(targets):
            suffixes[active_idx[target]] = active_suffixes[sides == side]
        depths[targets[1]] += _KEY_BYTES
        is_group_start[active_idx[partition_starts[counts > 0]]] = True

        is_unresolved = _is_tied(is_group_start[active_idx]) & (depths < SHALLOW_DEPTH)
        active_idx = active_idx[is_unresolved]
        depths = depths[is_unresolved]


def _blind_trie_sort(
    data: np.ndarray, suffixes: np.ndarray, is_group_start: np.ndarray, depth: int
) -> None:
    """Sort each tied group by building a blind trie and keeping its leaves in order.

    A blind trie stores only the depth and byte at which suffixes diverge. All suffixes that reach a
    leaf are compared with it once and branch at their first mismatch. The first suffix on each new
    branch becomes its leaf for the next iteration, and suffixes with no mismatch are done.
    """
    width = depth - SHALLOW_DEPTH
    tail_view = sliding_window_view(data, width)
    active_idx = np.flatnonzero(_is_tied(is_group_start))
    while len(active_idx):
        group_starts, sizes = find_runs(is_group_start[active_idx])
        active_suffixes = suffixes[active_idx]
        leaves = np.repeat(group_starts, sizes)
        tails = tail_view[active_suffixes + SHALLOW_DEPTH]
        mismatch_idx = (tails != tails[leaves]).argmax(axis=1)
        mismatch_bytes = tails[np.arange(len(active_idx)), mismatch_idx].astype(
            np.int64
        )
        sides = np.sign(mismatch_bytes - tails[leaves, mismatch_idx])

        # In-order traversal: left branches top-down, then the leaf, then right branches bottom-up.
        nodes = leaves * (2 * width + 1) + sides * (width - mismatch_idx)
        branches = nodes * 256 + mismatch_bytes
        order = np.argsort(branches, kind="stable")
        suffixes[active_idx], is_group_start[active_idx] = active_suffixes[
            order
        ], mark_run_starts(branches[order])
        active_idx = active_idx[
            _is_tied(is_group_start[active_idx]) & (sides[order] != 0)
        ]


def _is_tied(is_group_start: np.ndarray) -> np.ndarray:
    return ~(is_group_start & np.append(is_group_start[1:], True))
