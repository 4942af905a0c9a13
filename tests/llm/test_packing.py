import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterlake.llm.packing import DeficitRoundRobin, assemble_sequences, pack_documents
from meterlake.llm.queries import packed_pieces
from meterlake.llm.tables import DOCUMENTS
from meterlake.llm.tokenizing import Encoder, default_tokenizer_file
from tests.llm.corpus import documents, with_conflicting_columns, words

TEXT_FRAGMENTS = [*" \n\t.,'sA1é×語  \u0085😀", "  ", "'ll", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / request.param).read_text(
        "utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_text(tokenizer, text) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def expand_schedule(schedule: DeficitRoundRobin) -> list[tuple[int, int]]:
    """Return (queue, token index) for each output position, treating each queue as one document."""
    queues = np.arange(len(schedule.lengths))
    scheduled = {}
    for queue, start, length, position in zip(
        *schedule.turns(queues, 0 * queues, schedule.lengths)
    ):
        scheduled |= {
            position + offset: (queue, start + offset) for offset in range(length)
        }
    return [scheduled[position] for position in range(schedule.lengths.sum())]


def assert_contiguous(pieces, sequence_tokens: int) -> None:
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_tokens)
        assert 0 < piece.length <= sequence_tokens - piece.offset
        position += piece.length


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [encode_text(encoders[1], text) for text in texts]


def test_schedule_matches_sequential_deficit_round_robin():
    quanta = [10.25, 0.375, 5.375]
    lengths = [820, 30, 430]
    deficits = [0.0] * 3
    served_counts = [0] * 3
    expected = []
    while served_counts != lengths:
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while deficits[queue] >= 1:
                expected.append((queue, served_counts[queue]))
                deficits[queue] -= 1
                served_counts[queue] += 1
    assert (
        expand_schedule(DeficitRoundRobin(np.array(lengths), np.array(quanta), 16))
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 300), st.floats(0.001, 50)), min_size=1, max_size=6
    ),
    st.integers(1, 70),
)
def test_schedule_emits_each_token_once_in_queue_order(queues, cycle_tokens):
    lengths, weights = map(np.array, zip(*queues))
    scheduled = expand_schedule(DeficitRoundRobin(lengths, weights, cycle_tokens))
    for queue, length in enumerate(lengths):
        assert [
            token for token_queue, token in scheduled if token_queue == queue
        ] == list(range(length))


def test_each_sequence_matches_weights_of_remaining_sources(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(words(rng, 25)), "abc"[doc_id % 3]) for doc_id in range(150)
    ]
    weights = {"a": 5, "b": 2, "c": 1, "absent": 9}
    pieces = pack_documents(documents(spark, rows), None, 100, weights).collect()
    counts = Counter()
    for piece in pieces:
        counts[piece.sequence_id, piece.source] += piece.length
    last_sequence = {
        name: max(sequence for sequence, source in counts if source == name)
        for name in "ab"
    }
    assert 20 < last_sequence["a"] < last_sequence["b"] - 20
    for sequence in {*range(last_sequence["b"] - 1)} - {
        last_sequence["a"] - 1,
        last_sequence["a"],
    }:
        expected = (
            [62.5, 25, 12.5] if sequence < last_sequence["a"] else [0, 66.7, 33.3]
        )
        assert [counts[sequence, name] for name in "abc"] == pytest.approx(
            expected, abs=2
        )


def test_packs_all_edge_case_rows_regardless_of_partitioning(spark, tokenizer):
    long_text = " ".join(words(random.Random(2), 5_000))
    rows = [(1, None, "a"), (2, "", None), (3, long_text, "b"), (None, "no id", "c")]
    rows += [(4, "é <|endoftext|>", "d")] * 3 + [
        (5, "same id", "a"),
        (5, "other text", "e"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_documents(docs, sequence_tokens=48, max_queues=3)
    pieces = packed_df.collect()
    assert_contiguous(pieces, 48)
    assert Counter(
        (piece.doc_id, piece.source, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    ) == Counter(
        (doc_id, source, len(ids), *token)
        for doc_id, text, source in rows
        for ids in [encode_text(tokenizer, text) + [0]]
        for token in enumerate(ids)
    )
    repacked_df = pack_documents(docs.coalesce(1), sequence_tokens=48, max_queues=3)
    assert Counter(repacked_df.collect()) == Counter(pieces)

    token_stream = b"".join(
        piece.ids for piece in packed_df.orderBy("sequence_id", "offset").collect()
    )
    sequences = assemble_sequences(packed_df, 48).orderBy("sequence_id").collect()
    assert b"".join(row.ids[: 4 * row.n_tokens] for row in sequences) == token_stream


def test_last_sequence_is_padded_unless_length_is_power_of_two(spark):
    rows = [(0, 0, 4, bytes(16)), (1, 0, 3, bytes(12))]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = (
        assemble_sequences(pieces_df, 6, padding=7).orderBy("sequence_id").collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [0] * 4,
        [0] * 3 + [7] * 3,
    ]


def test_rejects_source_with_missing_weight(spark):
    with pytest.raises(ValueError, match="positive weight"):
        pack_documents(
            documents(spark, [(1, "x", "a"), (2, "y", "b")]), weights={"a": 1}
        )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_packed_pieces_covers_each_token_exactly_once(spark, small_dir, tokenizer):
    texts = DOCUMENTS.read(spark, small_dir).select("doc_id", "text").collect()
    token_ids = {
        doc_id: np.array(encode_text(tokenizer, text) + [0], "<u4")
        for doc_id, text in texts
    }
    pieces = packed_pieces(spark, small_dir).orderBy("start").collect()
    packed_counts = Counter()
    assert_contiguous(pieces, 1_024)
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (packed_counts[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
