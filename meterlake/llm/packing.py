"""Pack documents into training sequences that each mix the sources in fixed proportions.

Each source is a queue of shuffled documents. Deficit round-robin (Shreedhar and Varghese, 1996)
visits the queues in turn: each is credited its share of a cycle, emits as many whole tokens as its
credit covers, and carries the remainder over to its next turn. The resulting token stream is split
into sequences, so only the last one needs padding.

The number of tokens a queue has emitted after any number of cycles follows directly from its share.
Each task can therefore compute the deficits left by earlier sequences without waiting for others.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm import arrays
from meterlake.llm.offsets import with_offsets
from meterlake.llm.tokenizing import default_tokenizer_file, tokenize
from meterlake.operators.joins import broadcast_if_small
from meterlake.session import default_settings
from meterlake.sources.workspace import materialize

_PIECES_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long, "
    "sequence_id long, offset long, ids binary"
)


class DeficitRoundRobin:
    """A schedule for queues of the given lengths and weights that can be evaluated at any cycle.

    Each cycle credits ``cycle_tokens`` in total. An exhausted queue's share is redistributed.
    """

    def __init__(self, lengths: np.ndarray, weights: np.ndarray, cycle_tokens: int):
        self.lengths = lengths
        self.cycle_tokens = cycle_tokens
        self.shares = weights / weights.sum()
        # Credit per unit of share is piecewise linear, with a breakpoint as each queue empties.
        order = np.argsort(lengths / self.shares)
        self._credits = np.append(0, (lengths / self.shares)[order][:-1])
        self._busy_shares = np.cumsum(self.shares[order][::-1])[::-1]
        self._credited = (
            arrays.lengths_to_offsets(lengths[order])[:-1]
            + self._credits * self._busy_shares
        )

    def given(self, queues: np.ndarray | int, num_cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted after ``num_cycles`` cycles."""
        return self._covered(queues, self._credit(num_cycles))

    def turns(
        self, queues: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Split documents, specified by queue, offset and length, at round-robin turn boundaries.

        Returns each chunk's document index, start within the document, length and output position.
        """
        # Each turn spans at least one stride of tokens, so probing once per stride hits every turn.
        strides = np.maximum((self.shares * self.cycle_tokens).astype(np.int64) - 1, 1)[
            queues
        ]
        num_probes = (lengths - 1) // strides + 2
        doc_idx = arrays.lengths_to_segment_ids(num_probes)
        probes = np.minimum(
            arrays.concat_ranges(0, num_probes) * strides[doc_idx], lengths[doc_idx] - 1
        )
        cycles = self._cycle_of(queues[doc_idx], offsets[doc_idx] + probes)
        is_new_turn = arrays.mark_run_starts(doc_idx, cycles)
        doc_idx = doc_idx[is_new_turn]
        cycles = cycles[is_new_turn]

        queues = queues[doc_idx]
        offsets = offsets[doc_idx]
        credit_before = self._credit(cycles)
        credit_after = self._credit(cycles + 1)
        turn_starts = self._covered(queues, credit_before)
        starts = np.maximum(turn_starts, offsets)
        stops = np.minimum(
            self._covered(queues, credit_after), offsets + lengths[doc_idx]
        )
        positions = starts - turn_starts
        for queue in range(len(self.lengths)):
            positions += self._covered(
                queue, np.where(queue < queues, credit_after, credit_before)
            )
        return doc_idx, starts - offsets, stops - starts, positions

    def _credit(self, num_cycles: np.ndarray) -> np.ndarray:
        credited = num_cycles * self.cycle_tokens
        phase = np.searchsorted(self._credited, credited, "right") - 1
        return (
            self._credits[phase]
            + (credited - self._credited[phase]) / self._busy_shares[phase]
        )

    def _covered(self, queues: np.ndarray | int, credit: np.ndarray) -> np.ndarray:
        return np.minimum(credit * self.shares[queues], self.lengths[queues]).astype(
            np.int64
        )

    def _cycle_of(self, queues: np.ndarray, token_offsets: np.ndarray) -> np.ndarray:
        """Find the exact cycle that emits each token by correcting a floating-point estimate."""
        credit = (token_offsets + 1) / self.shares[queues]
        phase = np.searchsorted(self._credits, credit, "right") - 1
        phase_credit = (credit - self._credits[phase]) * self._busy_shares[phase]
        cycles = ((self._credited[phase] + phase_credit) / self.cycle_tokens).astype(
            np.int64
        )
        while (overestimated := self.given(queues, cycles) > token_offsets).any():
            cycles -= overestimated
        while (underestimated := self.given(queues, cycles + 1) <= token_offsets).any():
            cycles += underestimated
        return cycles


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_tokens: int = 1_024,
    weights: Mapping[str | None, float] | None = None,
    cycle_tokens: int | None = None,
    separator: int = 0,
    max_queues: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of ``sequence_tokens`` tokens.

    Each piece has its document's ``doc_id``, ``source`` and ``doc_tokens``, its ``start`` and
    ``length`` in that document, its ``sequence_id`` and ``offset``, and its ``ids`` as little-endian
    uint32. Every token, including the ``separator`` after each text, is in exactly one piece.

    ``weights`` must have a positive entry for every source. By default, sources are weighted by
    token count so that none is exhausted early, and the smallest share one queue if there are more
    than ``max_queues``. ``cycle_tokens`` defaults to one sequence; a longer cycle produces longer
    pieces, and the proportions then hold per cycle rather than per sequence.

    Every row is packed, including duplicates and rows with a null id. Null text is treated as
    empty, a null source is a regular source, and long texts span multiple sequences. Other columns
    are ignored, and empty input gives empty output. The result depends only on the rows and ``seed``.
    """
    spark = docs.sparkSession
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("place")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), sort_key, "text"
    )
    tokens = tokenize(texts, tokenizer_file or default_tokenizer_file(), separator)
    with default_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        tokenized_docs = materialize(
            tokens.withColumn("row_no", F.monotonically_increasing_id()), "tokens"
        )

    queue, lengths, queue_weights = _assign_queues(tokenized_docs, weights, max_queues)
    schedule = DeficitRoundRobin(
        lengths, queue_weights, cycle_tokens or sequence_tokens
    )
    queued_docs = tokenized_docs.select(
        "row_no", "place", "doc_id", "doc_tokens", queue.alias("queue")
    )
    order_cols = ["place", "doc_id", "row_no"]
    partitioned = queued_docs.repartitionByRange(*order_cols).withColumn(
        "range_no", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    queued_docs = with_offsets(
        partitioned, "queue", F.col("doc_tokens"), order_cols, F.col("range_no")
    )
    queued_docs = materialize(queued_docs.select("row_no", "queue", "offset"), "queues")

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.row_slices(batch["ids"]):
                yield _split_into_pieces(batch[row_slice], schedule, sequence_tokens)

    return (
        tokenized_docs.drop("place")
        .join(broadcast_if_small(queued_docs), "row_no")
        .mapInArrow(split_batches, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 1_024, padding: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens`` and ``ids``.

    A sequence is padded to ``sequence_tokens`` unless its token count is a power of two.
    """
    ids = F.aggregate(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))),
        F.lit(b""),
        lambda acc, piece: F.concat(acc, piece.ids),
    )
    n_tokens = F.sum("length")
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens)
        .otherwise(sequence_tokens)
        .cast("int")
    )
    padded_ids = F.rpad(ids, 4 * padded_length, F.lit(padding.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        n_tokens.alias("n_tokens"), padded_ids.alias("ids")
    )


def _assign_queues(
    tokenized_docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    max_queues: int,
) -> tuple[Column, np.ndarray, np.ndarray]:
    """Return an expression for each row's queue index, and each queue's token count and weight."""
    source_totals = tokenized_docs.groupBy("source").agg(
        F.sum("doc_tokens").alias("length")
    )
    max_sources = max_queues if weights is None else len(weights) + 1
    top_sources = dict(
        source_totals.orderBy(F.desc("length"), "source").limit(max_sources).collect()
    )
    if not top_sources:
        return F.lit(0), np.ones(1, np.int64), np.ones(1)
    lengths = np.array(list(top_sources.values()))
    lengths[-1] += tokenized_docs.agg(F.sum("doc_tokens")).first()[0] - lengths.sum()

    queue_weights = (
        lengths
        if weights is None
        else np.array([weights.get(name, 0) for name in top_sources])
    )
    if not (np.isfinite(queue_weights) & (queue_weights > 0)).all():
        raise ValueError(
            f"each of the sources {list(top_sources)} needs a positive weight"
        )
    matches = [F.col("source").eqNullSafe(name) for name in list(top_sources)[:-1]]
    return (
        F.array_position(F.array(*matches, F.lit(True)), True) - 1,
        lengths,
        queue_weights,
    )


def _split_into_pieces(
    docs: pa.RecordBatch, schedule: DeficitRoundRobin, seq_len: int
) -> pa.RecordBatch:
    """Split documents at turn boundaries, then at sequence boundaries every ``seq_len`` tokens."""
    queue_columns = [
        docs[name].to_numpy() for name in ("queue", "offset", "doc_tokens")
    ]
    doc_idx, starts, lengths, positions = schedule.turns(*queue_columns)
    num_sequences = (positions + lengths - 1) // seq_len - positions // seq_len + 1
    turn_idx = arrays.lengths_to_segment_ids(num_sequences)
    sequence_ids = arrays.concat_ranges(positions // seq_len, num_sequences)
    piece_starts = np.maximum(positions[turn_idx], sequence_ids * seq_len)
    lengths = (
        np.minimum((positions + lengths)[turn_idx], (sequence_ids + 1) * seq_len)
        - piece_starts
    )

    token_bytes, _ = arrays.unpack_binary(docs["ids"])
    ids = token_bytes.view(f"<u{len(token_bytes) // lengths.sum()}").astype("<u4")
    columns = {
        name: docs[name].take(doc_idx[turn_idx])
        for name in ("doc_id", "source", "doc_tokens")
    }
    columns |= {
        "start": starts[turn_idx] + piece_starts - positions[turn_idx],
        "length": lengths,
        "sequence_id": sequence_ids,
        "offset": piece_starts - sequence_ids * seq_len,
        "ids": arrays.pack_binary(ids, arrays.lengths_to_offsets(lengths)),
    }
    return pa.record_batch(columns)
