"""Partition a corpus into small blocks and compute the document frequencies of each block's keys.

Most shingles and substrings occur only once and cannot match anything. To filter them out, blocks
send their hashed keys to counter tasks, packed into five bytes each and without document ids, and
get back only the shared keys. Each key is sent once per block, however many documents contain it.

The text is shuffled once, by block. Later stages of the same query reuse that shuffle, and nothing
that grows with the corpus is broadcast.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    pack_binary,
    lookup_indices,
    find_runs,
    unpack_binary,
)
from meterlake.llm.cells import repartition_and_group
from meterlake.llm.copies import find_exact_duplicates
from meterlake.sources.workspace import materialize

BLOCK_BYTES = 2 * 2**20

_ROW_BYTES = 32
_BLOCKS_PER_COUNTER = 4

FrequencyLookup = Callable[[np.ndarray], np.ndarray]


class DocumentBlocks:
    """Documents hash-partitioned into blocks of about ``block_bytes``.

    Each document needs a unique ``doc_id`` of type long and a ``text``. ``copies`` holds the
    ``doc_id`` and ``original_id`` of exact duplicates: documents whose text has the same SHA-256 as
    a document with a smaller id. Null text is treated as empty.
    """

    def __init__(self, docs: DataFrame, block_bytes: int):
        text = F.coalesce("text", F.lit(""))
        digest = F.unhex(F.sha2(text, 256))
        size = F.octet_length(text).cast("long") + _ROW_BYTES
        digests = docs.select("doc_id", digest.alias("digest"), size.alias("size"))
        digests = materialize(digests, "digests")
        self.copies = find_exact_duplicates(digests.drop("size"), "doc_id", "digest")
        self.nb_blocks = math.ceil(
            (digests.agg(F.sum("size")).first()[0] or 1) / block_bytes
        )

        # Add an id-only marker row for each duplicate so that its block can identify it.
        markers = self.copies.select("doc_id", F.lit(True).alias("is_mark"))
        docs_with_markers = docs.withColumn("is_mark", F.lit(False)).unionByName(
            markers, True
        )
        self._blocks = repartition_and_group(
            self._with_block(docs_with_markers), "block"
        )

    def map_with_frequencies(
        self,
        extract_keys: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, FrequencyLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count keys across the corpus and apply ``func`` to each block, excluding duplicates.

        ``extract_keys`` returns a block's uniformly distributed 64-bit keys, each once per document
        that contains it. ``func`` receives the block and a lookup from those keys to their document
        frequencies. A frequency is the same in every block and above 1 for every shared key. It is
        otherwise approximate: a block contributes at most 255, and about one key in 4,000 collides.
        """
        nb_counters = math.ceil(self.nb_blocks / _BLOCKS_PER_COUNTER)

        def keys_to_slots(keys: np.ndarray) -> np.ndarray:
            return keys % np.uint64(nb_counters << 32)

        def request_counts(block: pa.Table) -> pa.Table:
            originals, _ = _split_originals_and_duplicates(block)
            return _build_count_requests(
                block["block"][0].as_py(), keys_to_slots(extract_keys(originals))
            )

        def apply_with_counts(block: pa.Table, responses: pa.Table) -> pa.Table:
            tails, offsets = unpack_binary(responses["tails"], np.uint32)
            counters = np.repeat(
                responses["counter"].to_numpy().astype(np.uint64), np.diff(offsets)
            )
            shared_slots = counters << np.uint64(32) | tails
            counts = np.append(unpack_binary(responses["counts"], np.uint32)[0], 1)
            originals, _ = _split_originals_and_duplicates(block)
            return func(
                originals,
                lambda keys: counts[lookup_indices(shared_slots, keys_to_slots(keys))],
            )

        message_schema = "block long, counter long, tails binary, counts binary"
        requests = repartition_and_group(
            self._blocks.applyInArrow(request_counts, message_schema), "counter"
        )
        responses = requests.applyInArrow(_build_count_responses, message_schema)
        return self._blocks.cogroup(responses.groupBy("block")).applyInArrow(
            apply_with_counts, schema
        )

    def map_with_rows(
        self,
        df: DataFrame,
        func: Callable[[pa.Table, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's originals, duplicates and cogrouped rows of ``df``."""
        return self._blocks.cogroup(self._with_block(df).groupBy("block")).applyInArrow(
            lambda block, rows: func(*_split_originals_and_duplicates(block), rows),
            schema,
        )

    def _with_block(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "block", F.pmod(F.xxhash64("doc_id"), F.lit(self.nb_blocks))
        )


def _split_originals_and_duplicates(block: pa.Table) -> tuple[pa.Table, pa.Table]:
    ids, is_marker = block["doc_id"], block["is_mark"]
    is_duplicate = pc.is_in(ids, ids.filter(is_marker))
    return block.filter(pc.invert(is_duplicate)), block.filter(
        pc.and_not(is_duplicate, is_marker)
    )


def _build_count_requests(block_id: int, slots: np.ndarray) -> pa.Table:
    """Build one request row per counter.

    A slot's high 32 bits identify the counter, and its low 32 bits are sent in ``tails``.
    """
    slots = np.sort(slots)
    slot_starts, counts = find_runs(mark_run_starts(slots))
    counters = (slots[slot_starts] >> np.uint64(32)).astype(np.int64)
    counter_starts, lengths = find_runs(mark_run_starts(counters))
    return pa.table(
        {
            "block": np.full(len(counter_starts), block_id),
            "counter": counters[counter_starts],
            "tails": pack_binary(
                slots[slot_starts].astype(np.uint32), lengths_to_offsets(lengths)
            ),
            "counts": pack_binary(
                np.minimum(counts, 255).astype(np.uint8), lengths_to_offsets(lengths)
            ),
        }
    )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    """Filter one counter's requests to the shared keys and attach their corpus-wide counts."""
    tails, offsets = unpack_binary(questions["tails"], np.uint32)
    packed_counts = np.sort(
        tails.astype(np.int64) << 8 | unpack_binary(questions["counts"])[0]
    )
    starts, _ = find_runs(mark_run_starts(packed_counts >> 8))
    totals = np.minimum(
        np.add.reduceat(packed_counts & 255, starts), 2**32 - 1
    ).astype(np.uint32)
    indices = lookup_indices(
        (packed_counts[starts[totals > 1]] >> 8).astype(np.uint32), tails
    )
    shared_positions = np.flatnonzero(indices >= 0)
    offsets = np.searchsorted(shared_positions, offsets)
    responses = {
        "block": questions["block"],
        "counter": questions["counter"],
        "tails": pack_binary(tails[shared_positions], offsets),
        "counts": pack_binary(totals[totals > 1][indices[shared_positions]], offsets),
    }
    return pa.table(responses).filter(np.diff(offsets) > 0)
