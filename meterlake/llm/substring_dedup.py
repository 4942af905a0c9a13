"""Exact, byte-level deduplication of substrings that also occur in an earlier document.

A window is a substring of the minimum duplicate length. Its anchor is its minimizer: the minimum
hash of its substrings of about half that length. Equal windows therefore have equal anchors, and
adjacent windows usually share one.

1. Set exact duplicate documents aside and count the anchors of all other documents.
2. Shuffle windows whose anchor occurs in multiple documents to its bucket, as text fragments.
3. Build a suffix array of each bucket's windows, so that equal windows are adjacent.
4. Merge the windows found in an earlier document into spans and remove them.

Hashes are only used for partitioning; matches are determined by comparing bytes.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.llm import arrays
from meterlake.llm.blocks import BLOCK_BYTES, DocumentBlocks, FrequencyLookup
from meterlake.llm.cells import repartition_and_group
from meterlake.llm.copies import dedup_by_id
from meterlake.llm.suffix_sort import SHALLOW_DEPTH, deep_shallow_sort
from meterlake.llm.words import hash_spans

_WINDOWS_PER_BATCH = 2**15
_RESULT_SCHEMA = "text string, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

# Parallel arrays of each span's text id, start offset and end offset.
_Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


class _Fragments(NamedTuple):
    """Runs of consecutive windows within a text that share an anchor."""

    text_nos: np.ndarray
    starts: np.ndarray
    nb_windows: np.ndarray
    anchors: np.ndarray

    def only(self, selection: np.ndarray) -> "_Fragments":
        return _Fragments(*(column[selection] for column in self))

    def cut(self, max_windows: np.ndarray | int) -> "_Fragments":
        """Split the fragments so that each has at most ``max_windows`` windows."""
        num_pieces = -(-self.nb_windows // max_windows)
        source_idx = arrays.lengths_to_segment_ids(num_pieces)
        limits = np.broadcast_to(max_windows, len(num_pieces))[source_idx]
        pieces = self.only(source_idx)
        offsets = arrays.concat_ranges(0, num_pieces) * limits
        num_windows = np.minimum(pieces.nb_windows - offsets, limits)
        return pieces._replace(starts=pieces.starts + offsets, nb_windows=num_windows)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    max_anchor_documents: int = 100_000,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that also occur under a smaller ``doc_id``.

    Adds ``n_bytes`` (the original size), ``removed`` (the maximal removed spans, with ``start`` and
    ``end`` in UTF-8 bytes) and ``kept`` (the remaining bytes), replacing any existing columns with
    these names. ``text`` is set to the remaining bytes, excluding partially removed characters.

    Duplicates are detected against the input, may overlap and never cross document boundaries.
    Repetition within a single document is preserved. Null text is treated as empty and stays null,
    texts are never truncated, ids are handled as in `dedup_by_id`, and empty input gives no rows.

    The last two parameters only affect task size. If an anchor occurs in more than
    ``max_anchor_documents`` documents, its windows are bucketed by their full content to avoid skew.
    """
    if min_bytes <= SHALLOW_DEPTH:
        raise ValueError(f"a repeat must be longer than {SHALLOW_DEPTH} bytes")
    added_cols = ["n_bytes", "removed", "kept"]
    docs = dedup_by_id(docs.drop(*added_cols))
    passthrough = F.struct("*").dropFields("text").alias("others")
    corpus = DocumentBlocks(
        docs.select(F.col("doc_id").cast("long"), "text", passthrough), block_bytes
    )
    num_buckets = corpus.nb_blocks

    def find_candidates(block: pa.Table, frequency: FrequencyLookup) -> pa.Table:
        return _find_candidate_fragments(
            block, frequency, min_bytes, max_anchor_documents, num_buckets
        )

    fragments = corpus.map_with_frequencies(
        lambda block: _distinct_anchors(block, min_bytes),
        find_candidates,
        "bucket long, doc_id long, start int, length int, fragment binary",
    )
    duplicate_spans = repartition_and_group(fragments, "bucket").applyInArrow(
        lambda bucket: _find_duplicates_in_bucket(bucket, min_bytes),
        "doc_id long, start long, end long",
    )
    passthrough_ddl = docs.select(passthrough).schema.toNullable().toDDL()
    deduped = corpus.map_with_rows(
        duplicate_spans,
        partial(_remove_duplicate_spans, min_bytes=min_bytes),
        f"{passthrough_ddl}, {_RESULT_SCHEMA}",
    )
    return deduped.select("others.*", "text", *added_cols).to(
        StructType([*docs.schema.toNullable(), *deduped.select(added_cols).schema])
    )


def _extract_fragments(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> _Fragments:
    """Group all windows of the texts in ``data``, delimited by ``offsets``, into fragments."""
    anchor_bytes = min_bytes // 16 * 8
    hashes_per_window = min_bytes - anchor_bytes + 1
    chunks = arrays.sliding_uint64_view(data)
    stops = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[stops] = True

    num_windows = max(len(data) - min_bytes + 1, 0)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for batch_start in range(0, num_windows, _WINDOWS_PER_BATCH):
        batch_end = min(batch_start + _WINDOWS_PER_BATCH, num_windows)
        minimizers = _compute_minimizers(
            chunks[batch_start : batch_end + min_bytes - 8],
            anchor_bytes,
            hashes_per_window,
        )
        run_starts = np.flatnonzero(
            arrays.mark_run_starts(minimizers) | is_boundary[batch_start:batch_end]
        )
        starts.append(batch_start + run_starts)
        anchors.append(arrays.mix64(minimizers[run_starts]))

    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    text_idx = arrays.lengths_to_segment_ids(np.diff(np.searchsorted(starts, offsets)))
    fragments = _Fragments(
        text_idx, starts, np.diff(starts, append=num_windows), anchors
    )
    return fragments.only(starts < stops[text_idx])


def _compute_minimizers(
    chunks: np.ndarray, anchor_bytes: int, hashes_per_window: int
) -> np.ndarray:
    """Hash ``anchor_bytes`` bytes at each position and return the minimum hash of each window."""
    mixed = chunks * arrays.GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    hashes = np.zeros(len(mixed) - anchor_bytes + 8, np.uint64)
    for offset in range(0, anchor_bytes, 8):
        hashes += mixed[offset : offset + len(hashes)]
        hashes *= arrays.GOLDEN_RATIO_64
    covered = 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _distinct_anchors(block: pa.Table, min_bytes: int) -> np.ndarray:
    fragments = _extract_fragments(*arrays.unpack_binary(block["text"]), min_bytes)
    return arrays.unique_per_segment(fragments.anchors, fragments.text_nos)[0]


def _find_candidate_fragments(
    block: pa.Table,
    frequency: FrequencyLookup,
    min_bytes: int,
    max_documents: int,
    num_buckets: int,
) -> pa.Table:
    """Return the block's candidate duplicate fragments, each assigned to a bucket.

    A fragment that also occurs in an earlier document of the block is a confirmed duplicate and is
    shuffled without its bytes, so boilerplate text is sent to its bucket only once per block.
    """
    data, offsets = arrays.unpack_binary(block["text"])
    doc_ids = block["doc_id"].to_numpy()
    padded_view = sliding_window_view(np.pad(data, (0, 2 * min_bytes)), 2 * min_bytes)

    def extract_bytes(fragments: _Fragments) -> pa.Array:
        lengths = fragments.nb_windows + min_bytes - 1
        in_fragment = np.arange(2 * min_bytes) < lengths[:, None]
        return arrays.pack_binary(
            padded_view[fragments.starts][in_fragment],
            arrays.lengths_to_offsets(lengths),
        )

    def build_rows(keys, text_idx, starts, lengths, fragments) -> pa.Table:
        return pa.table(
            {
                "bucket": (keys % np.uint64(num_buckets)).astype(np.int64),
                "doc_id": doc_ids[text_idx],
                "start": (starts - offsets[text_idx]).astype(np.int32),
                "length": lengths.astype(np.int32),
                "fragment": fragments,
            }
        )

    candidates = _extract_fragments(data, offsets, min_bytes)
    candidates = candidates.only(frequency(candidates.anchors) > 1).cut(min_bytes)
    _, codes, min_doc_ids = _dedup_fragments(
        extract_bytes(candidates), doc_ids[candidates.text_nos]
    )
    is_duplicate = doc_ids[candidates.text_nos] > min_doc_ids[codes]
    confirmed = candidates.only(is_duplicate)
    pending = candidates.only(~is_duplicate)

    pending = pending.cut(
        np.where(frequency(pending.anchors) > max_documents, 1, min_bytes)
    )
    lengths = pending.nb_windows + min_bytes - 1
    keys = pending.anchors
    is_hot_key = frequency(keys) > max_documents
    keys[is_hot_key] = hash_spans(data, pending.starts[is_hot_key], lengths[is_hot_key])
    pending_rows = build_rows(
        keys, pending.text_nos, pending.starts, lengths, extract_bytes(pending)
    )

    stops = confirmed.starts + confirmed.nb_windows + min_bytes - 1
    text_idx, starts, stops = _merge_spans(confirmed.text_nos, confirmed.starts, stops)
    uniform_keys = arrays.mix64((doc_ids[text_idx] + starts).view(np.uint64))
    confirmed_rows = build_rows(
        uniform_keys,
        text_idx,
        starts,
        stops - starts,
        pa.nulls(len(starts), pa.binary()),
    )
    return pa.concat_tables([pending_rows, confirmed_rows])


def _find_duplicates_in_bucket(bucket: pa.Table, min_bytes: int) -> pa.Table:
    """Return the spans of the bucket's fragments that also occur in an earlier document."""
    doc_ids, starts, lengths = (
        bucket[name].to_numpy() for name in ("doc_id", "start", "length")
    )
    fragments = arrays.combine_chunks(bucket["fragment"])
    distinct, codes, min_doc_ids = _dedup_fragments(fragments.fill_null(b""), doc_ids)
    is_duplicate = np.asarray(fragments.is_null()) | (doc_ids > min_doc_ids[codes])

    # Apply the spans found in a fragment to each of its occurrences in its earliest document.
    span_codes, span_starts, span_stops = _find_duplicate_windows(
        distinct, min_doc_ids, min_bytes
    )
    span_offsets = np.searchsorted(span_codes, np.arange(len(distinct) + 1))
    num_spans = np.diff(span_offsets)[codes] * ~is_duplicate
    row_idx = arrays.lengths_to_segment_ids(num_spans)
    span_idx = arrays.concat_ranges(span_offsets[codes], num_spans)
    spans = _merge_spans(
        np.append(doc_ids[is_duplicate], doc_ids[row_idx]),
        np.append(starts[is_duplicate], starts[row_idx] + span_starts[span_idx]),
        np.append(
            starts[is_duplicate] + lengths[is_duplicate],
            starts[row_idx] + span_stops[span_idx],
        ),
    )
    return pa.table(dict(zip(("doc_id", "start", "end"), spans)))


def _find_duplicate_windows(
    fragments: pa.Array, doc_ids: np.ndarray, min_bytes: int
) -> _Spans:
    """Return each fragment's spans whose windows also occur in a fragment with a smaller doc id."""
    data, offsets = arrays.unpack_binary(fragments)
    byte_to_fragment = np.repeat(
        np.arange(len(fragments), dtype=np.int32), np.diff(offsets)
    )
    window_starts = arrays.concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - min_bytes + 1, 0)
    )
    suffixes, is_group_start = deep_shallow_sort(data, window_starts, min_bytes)

    suffix_doc_ids, (group_starts, sizes) = doc_ids[
        byte_to_fragment[suffixes]
    ], arrays.find_runs(is_group_start)
    duplicates = suffixes[
        suffix_doc_ids
        > np.repeat(np.minimum.reduceat(suffix_doc_ids, group_starts), sizes)
    ]
    starts = duplicates - offsets[byte_to_fragment[duplicates]]
    return _merge_spans(byte_to_fragment[duplicates], starts, starts + min_bytes)


def _dedup_fragments(
    fragments: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct fragments, each row's dictionary code and the minimum doc id per code."""
    encoded = fragments.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), 2**63 - 1)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return encoded.dictionary, codes, min_doc_ids


def _merge_spans(text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> _Spans:
    """Sort spans and merge overlapping or adjacent ones within each text."""
    distinct_ids, text_idx = np.unique(text_ids, return_inverse=True)
    starts = np.sort(text_idx << 32 | starts)
    ends = np.sort(text_idx << 32 | ends)
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_group_start]
    ends = ends[np.roll(is_group_start, -1)]
    return distinct_ids[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _remove_duplicate_spans(
    originals: pa.Table, copies: pa.Table, repeats: pa.Table, min_bytes: int
) -> pa.Table:
    """Remove a block's duplicate spans. Exact copies of at least ``min_bytes`` bytes are emptied."""
    docs = pa.concat_tables([originals, copies])
    data, offsets = arrays.unpack_binary(docs["text"])
    sizes = np.diff(offsets)
    emptied_idx = len(originals) + np.flatnonzero(sizes[len(originals) :] >= min_bytes)
    doc_idx, starts, stops = _merge_spans(
        np.append(
            arrays.lookup_indices(
                docs["doc_id"].to_numpy(), repeats["doc_id"].to_numpy()
            ),
            emptied_idx,
        ),
        np.append(repeats["start"], 0 * emptied_idx),
        np.append(repeats["end"], sizes[emptied_idx]),
    )
    span_offsets = np.searchsorted(doc_idx, np.arange(len(docs) + 1))
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "end"])
    starts = starts + offsets[doc_idx]
    stops = stops + offsets[doc_idx]

    def drop_spans(span_starts: np.ndarray, span_stops: np.ndarray) -> pa.Array:
        run_lengths = np.diff(
            np.stack([span_starts, span_stops], axis=1).ravel(),
            prepend=0,
            append=len(data),
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        return arrays.pack_binary(
            data[keep_mask],
            offsets - arrays.lengths_to_offsets(span_stops - span_starts)[span_offsets],
        )

    text = drop_spans(*_align_to_char_boundaries(data, starts, stops)).cast(pa.string())
    null_masked_idx = pa.array(
        np.arange(len(docs)), mask=docs["text"].is_null().to_numpy()
    )
    return pa.table(
        {
            "others": docs["others"],
            "text": text.take(null_masked_idx),
            "n_bytes": sizes,
            "removed": arrays.to_list_array(spans, span_offsets),
            "kept": drop_spans(starts, stops),
        }
    )


def _align_to_char_boundaries(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand sorted spans to UTF-8 character boundaries without letting them overlap."""
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    for _ in range(3):
        starts = starts - is_continuation[starts]
        stops = stops + is_continuation[stops]
    return np.maximum(starts, np.append(0, stops)[:-1]), stops
