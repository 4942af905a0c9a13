"""Vectorized tokenization and hashing of words in batches of UTF-8 encoded texts."""

import numpy as np

from meterlake.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    sliding_uint64_view,
    lengths_to_segment_ids,
    concat_ranges,
    mix64,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_word_spans(
    word_mask: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of word bytes, splitting at text boundaries."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    return starts, np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, regardless of its length."""
    chunks = sliding_uint64_view(data)
    head_chunks = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(head_chunks + lengths.astype(np.uint64) * GOLDEN_RATIO_64)

    long_span_ids = np.flatnonzero(lengths > 8)
    nb_tail_chunks = (lengths[long_span_ids] - 1) // 8
    span_ids = long_span_ids[lengths_to_segment_ids(nb_tail_chunks)]
    byte_offsets = 8 * concat_ranges(1, nb_tail_chunks)
    tail_chunks = (
        chunks[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    tail_chunks = mix64(tail_chunks - byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_span_ids] += np.add.reduceat(
        tail_chunks, lengths_to_offsets(nb_tail_chunks)[:-1]
    )
    return hashes
