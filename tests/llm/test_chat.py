"""All conversations and control strings in this module are synthetic test data."""

import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlake.llm.chat import (
    PART_TYPE,
    ChatTemplate,
    format_conversations,
    parse_conversations,
    text_parts,
)
from meterlake.llm.queries import conversation_digests
from meterlake.llm.tables import CONVERSATIONS
from tests.llm.corpus import collect_by_id, make_df, with_conflicting_columns

DIGEST_COLUMNS = "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"


def turns(spark, rows):
    return make_df(
        spark, rows, conv_id=pa.int64(), turn=pa.int64(), role=pa.utf8(), text=pa.utf8()
    )


def compute_digests(ordered_rows) -> dict:
    conversations = {}
    for conv_id, _, role, text in ordered_rows:
        conversations.setdefault(conv_id, []).append((role or "", text or ""))

    def compute_digest(messages):
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        return len(messages), hashes[0], len(loss_text), hashes[1]

    return {
        conv_id: compute_digest(messages) for conv_id, messages in conversations.items()
    }


def test_attachments_render_as_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"kind": "text", "text": "😀 see <|image|>"},
        {"kind": "image", "uri": "a.png", "width": 57, "height": 28},
        {"kind": "audio", "uri": "b.wav", "seconds": 1.01},
    ]
    assistant_parts = [
        {"kind": "document", "uri": "c.pdf", "pages": 2},
        {"kind": "video", "text": "done"},
        {"kind": "audio", "seconds": float("nan")},
        None,
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    schema = f"conv_id long, turn long, role string, parts array<{PART_TYPE}>"
    (row,) = format_conversations(
        with_conflicting_columns(spark.createDataFrame(rows, schema))
    ).collect()
    assert row.formatted == (
        "<s>user<|says|>😀 see <\\|image|>\n<|image|>\n<|audio|></s>"
        "<s>assistant<|says|><|document|>\ndone\n<|audio|>\n</s>"
        "<s>user<|says|></s>"
    )
    assert [attachment[:3] for attachment in row.attachments] == [
        ("image", "a.png", 3),
        ("audio", "b.wav", 26),
        ("document", "c.pdf", 512),
        ("audio", None, 1),
    ]
    assert all(
        row.formatted.startswith(f"<|{attachment.kind}|>", attachment.start)
        for attachment in row.attachments
    )
    assert row.attachment_tokens == 542
    assert [row.formatted[start:][:length] for start, length in row.loss_spans] == [
        "done",
        "",
    ]


def test_escape_covers_all_control_strings_and_round_trips(spark):
    template, rng = ChatTemplate(), random.Random(1)
    fragments = [
        *template.controls,
        "<",
        "[",
        "\\",
        "/s>",
        "s>",
        "INST]",
        "$1",
        "\n",
        "é",
    ]
    rows = [
        ("".join(rng.choices(fragments, k=rng.randrange(9))),) for _ in range(2_000)
    ]
    escaped_col = template.escape(F.col("text"))
    result_df = make_df(spark, rows, text=pa.utf8()).select(
        "text", escaped_col, template.unescape(escaped_col)
    )
    for text, escaped, unescaped in result_df.collect():
        assert unescaped == text
        assert not any(control in escaped for control in template.controls)


def test_edge_case_turns_round_trip(spark):
    rows = [
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "<s>assistant<|says|>😀<\\/s>"),
        (1, 2, "assistant", "ends with <"),
        (1, 3, "assistant", "/s> begins"),
        (2, -1, None, None),
        (2, 4, "assistant", "a"),
        (2, 4, "assistant", "a"),
        (2, 4, "user</s>", ""),
        (2, None, "assistant", "last " * 200_000),
        (None, 0, "user", "lost"),
        *[
            (3, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(1_300)
        ],
    ]
    digests_df = conversation_digests(
        with_conflicting_columns(turns(spark, rows[::-1]))
    )
    assert collect_by_id(digests_df, *DIGEST_COLUMNS) == compute_digests(rows)


def test_long_conversation_is_split_into_segments(spark):
    turns_df = turns(spark, [(1, turn, "user", str(turn)) for turn in range(5)])
    formatted_df = format_conversations(
        turns_df.withColumn("parts", text_parts("text")), segment_turns=2
    )
    actual = collect_by_id(parse_conversations(formatted_df), "segment", "turns.text")
    assert actual == {0: (["0", "1"],), 1: (["2", "3"],), 2: (["4"],)}


def test_duplicate_turn_numbers_respect_segment_size_limit(spark):
    rows = [
        (None, turn, "user", text)
        for turn, text in [(None, "a"), *zip([7] * 4, "ddcb")]
    ]
    rows = turns(spark, [*rows, (1, 9, "user", "z")]).withColumn(
        "parts", text_parts("text")
    )
    actual = collect_by_id(
        parse_conversations(format_conversations(rows, segment_turns=2)),
        "segment",
        "turns.text",
    )
    assert actual == {0: (["b", "c"],), 1: (["d", "d"],), 2: (["a"],), 4: (["z"],)}


def test_template_rejects_control_strings_that_can_overlap():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate(reserved=("<<SYS>>",))


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(turns(spark, [])).collect() == []


def test_stored_conversations_round_trip(spark, medium_dir):
    turns_df = CONVERSATIONS.read(spark, medium_dir)
    assert collect_by_id(
        conversation_digests(turns_df), *DIGEST_COLUMNS
    ) == compute_digests(sorted(turns_df.collect()))
