"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008) over one task's posting lists."""

import heapq
import math
from bisect import bisect_left

import numpy as np

from meterlake.llm.arrays import (
    mark_run_starts,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)

# The published ratio between the cost of a binary probe and that of a merge step.
_PROBE_COST = 0.0085

# Every entry that cannot be skipped costs a heap operation, and many near-duplicates leave nothing
# to skip. Above this many entries, lists are merged by counting, which gives the same result.
_MAX_HEAP_ENTRIES = 4_096


class InvertedLists:
    """An inverted index from each token to the sorted ids of the sets that contain it."""

    def __init__(self, tokens: np.ndarray, set_sizes: np.ndarray):
        order = np.argsort(tokens, kind="stable")
        self.nb_sets = len(set_sizes)
        self.entries = lengths_to_segment_ids(set_sizes)[order]
        self.starts, self.lengths = find_runs(mark_run_starts(tokens[order]))
        self.tokens = tokens[order][self.starts]
        self._probe_keys = (
            lengths_to_segment_ids(self.lengths) * self.nb_sets + self.entries
        )

    def lists_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the posting list ids for ``tokens``, skipping tokens that are not indexed."""
        if not len(self.tokens):
            return np.zeros(0, np.int64)
        indices = np.searchsorted(self.tokens, tokens)
        return indices[self.tokens.take(indices, mode="clip") == tokens]

    def members(self, list_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated entries of the given posting lists."""
        return self.entries[
            concat_ranges(self.starts[list_ids], self.lengths[list_ids])
        ]

    def divide_skip(
        self, tokens: np.ndarray, min_count: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``eligible`` sets with at least ``min_count`` of ``tokens``, and their counts.

        Fewer than ``min_count`` of the longest lists are excluded from the merge, so every match
        must appear in a short list. Only candidates with enough occurrences in the short lists are
        looked up in the long ones.
        """
        list_ids = self.lists_of(tokens)
        if len(list_ids) < min_count:
            return list_ids[:0], list_ids[:0]
        list_ids = list_ids[np.argsort(-self.lengths[list_ids], kind="stable")]
        nb_long = int(
            min_count / (_PROBE_COST * math.log2(self.lengths[list_ids[0]]) + 1)
        )
        long_lists, short_lists = np.split(list_ids, [min(nb_long, min_count - 1)])

        counts = self._merge(short_lists, min_count - len(long_lists))
        candidates = np.flatnonzero(eligible & (counts >= min_count - len(long_lists)))
        counts = counts[candidates] + self._probe(long_lists, candidates)
        return candidates[counts >= min_count], counts[counts >= min_count]

    def _merge(self, list_ids: np.ndarray, min_count: int) -> np.ndarray:
        """Count each set's occurrences in the lists. Counts below ``min_count`` may be inexact."""
        postings = self.members(list_ids)
        if len(postings) > _MAX_HEAP_ENTRIES:
            return np.bincount(postings, minlength=self.nb_sets)
        counts = np.zeros(self.nb_sets, np.int64)
        matches = merge_skip(
            postings.tolist(), np.cumsum(self.lengths[list_ids]).tolist(), min_count
        )
        counts[list(matches)] = list(matches.values())
        return counts

    def _probe(self, list_ids: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Count how many of the lists contain each set, using binary search."""
        query_keys = np.sort(list_ids)[:, None] * self.nb_sets + set_ids
        indices = np.searchsorted(self._probe_keys, query_keys)
        return (self._probe_keys.take(indices, mode="clip") == query_keys).sum(axis=0)


def merge_skip(
    entries: list[int], end_offsets: list[int], min_count: int
) -> dict[int, int]:
    """Count the values that occur in at least ``min_count`` sorted lists, using MergeSkip.

    ``entries`` holds the concatenated lists, delimited by ``end_offsets``. When the smallest value
    occurs in too few lists, ``min_count - 1`` lists are popped from the heap. No value below the
    new heap minimum can qualify, so the popped lists all skip ahead to it.
    """
    heap = [
        (entries[start], start, end)
        for start, end in zip([0, *end_offsets], end_offsets)
    ]
    heapq.heapify(heap)
    counts = {}
    while len(heap) >= min_count:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heapq.heappop(heap))
        if len(popped) >= min_count:
            counts[min_value], skip_to = len(popped), min_value + 1
        else:
            popped += [heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))]
            skip_to = heap[0][0]
        for _, pos, end in popped:
            if (pos := bisect_left(entries, skip_to, pos, end)) < end:
                heapq.heappush(heap, (entries[pos], pos, end))
    return counts
