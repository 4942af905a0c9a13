import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.queries import repeated_passages
from meterlake.llm.substring_dedup import remove_duplicate_substrings
from meterlake.llm.suffix_sort import deep_shallow_sort
from meterlake.llm.tables import DOCUMENTS
from tests.llm.corpus import collect_by_id, documents, with_conflicting_columns, words


def brute_force(texts: dict, min_length: int = 50) -> dict:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        ]
        is_duplicate = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            if window in seen:
                is_duplicate[start : start + min_length] = True
        seen.update(windows)
        spans = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results[doc_id] = (
            list(map(tuple, spans)),
            np.frombuffer(data, np.uint8)[~is_duplicate].tobytes(),
        )
    return results


def make_overlapping_texts(seed: int) -> dict:
    """Generate texts that mix random words with substrings of up to 120 characters from a shared text."""
    rng = random.Random(seed)
    shared_text = " ".join(words(rng, 300, "abé€"))

    def make_fragment() -> str:
        start = rng.randrange(len(shared_text))
        prefix = " ".join(words(rng, rng.randrange(6)))
        return (
            prefix
            + shared_text[start : start + rng.randint(40, 120) // rng.choice([1, 2])]
        )

    return {
        doc_id: "".join(make_fragment() for _ in range(5))
        for doc_id in rng.sample(range(50, 500), 60)
    }


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"\xff", b"\0", b"ab" * 9, b"a" * 25]), max_size=40)
)
def test_suffix_sort_orders_by_prefix_and_flags_group_starts(chunks):
    text, depth = b"".join(chunks), 31
    starts = np.arange(max(len(text) - depth + 1, 0))
    suffixes, is_first = deep_shallow_sort(np.frombuffer(text, np.uint8), starts, depth)
    prefixes = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(starts)
    assert prefixes == sorted(prefixes)
    assert is_first.tolist() == [
        prefix != previous for prefix, previous in zip(prefixes, [None, *prefixes])
    ]


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (50, {}),
        (50, {"block_bytes": 20_000, "max_anchor_documents": 3}),
        (21, {"block_bytes": 9_000}),
    ],
)
def test_edge_case_rows_match_brute_force(spark, length, sizes):
    line = "0123456789" * 2 + "the quick brown fox jumps over a lazy dog"
    long_text = " ".join(words(random.Random(4), 25_000))
    texts = make_overlapping_texts(3) | {
        -9: None,
        -2: "",
        1: line[:25],
        2: line[25:50],
        3: line[:50],
        4: line[:49],
        5: line[:49],
        6: line[:50],
        7: f"<{line[:50]}{line[:50]}>",
        8: "z" * 400,
        9: "y" + "z" * 70,
        10: long_text,
        11: long_text[-60:] + "|" + long_text[32_700:32_800],
        2**62: long_text + "!",
    }
    texts |= dict.fromkeys(range(600, 640), line * 3)
    rows = [*texts.items(), (3, line[:50]), (8, "zz" * 400), (None, line)]
    deduped_df = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), length, **sizes
    )
    assert collect_by_id(deduped_df, "doc_id", "removed", "kept") == brute_force(
        texts, length
    )


def test_drops_multibyte_characters_split_by_removed_span(spark):
    shared = "x" * 60
    docs = documents(spark, [(1, f"é{shared}é"), (2, f"aĩ{shared}èb"), (3, None)])
    deduped_df = remove_duplicate_substrings(docs)
    assert deduped_df.columns == [*docs.columns, "n_bytes", "removed", "kept"]
    assert collect_by_id(deduped_df, "doc_id", "text") == {
        1: (f"é{shared}é",),
        2: ("ab",),
        3: (None,),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_repeated_passages_matches_brute_force(spark, medium_dir):
    texts = dict(DOCUMENTS.read(spark, medium_dir).select("doc_id", "text").collect())
    result_df = repeated_passages(spark, medium_dir)
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert collect_by_id(result_df, *result_df.columns) == {
        doc_id: (
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force(texts).items()
    }
