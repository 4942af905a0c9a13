import random
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterlake.llm.divide_skip import InvertedLists, merge_skip
from meterlake.llm.jaccard_join import jaccard_join
from meterlake.llm.queries import near_duplicate_documents
from meterlake.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    collect_by_id,
    brute_force_components,
    documents,
    with_conflicting_columns,
    words,
)

COLUMNS = "doc_id", "n_shingles", "n_links", "component_id"


def brute_force(texts: dict, threshold_pct: int = 75, shingle_words: int = 5) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_words + 1, bool(tokens)))
        shingles[doc_id] = {
            b" ".join(tokens[start : start + shingle_words]) for start in starts
        }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    ]
    return {
        key: (len(shingles[key]), *result)
        for key, result in brute_force_components(shingles, edges).items()
    }


def make_near_duplicate_texts(seed: int) -> dict:
    """Generate clusters of edited texts with many pairs just above and below the Jaccard threshold."""
    rng, texts = random.Random(seed), []
    for cluster_size, num_words in ((70, 60), (9, 200), (6, 12), (2, 90)):
        base = words(rng, num_words)
        for _ in range(cluster_size):
            variant = base[rng.randrange(3) :]
            for _ in range(rng.randrange(4)):
                variant[rng.randrange(len(variant))] = rng.choice(["of", "the"])
            texts.append(" ".join(variant))
    texts += [
        " ".join(words(rng, 30)) + " all rights reserved by its owner"
        for _ in range(20)
    ]
    return dict(zip(rng.sample(range(100, 1_000), len(texts)), texts))


@given(st.lists(st.sets(st.integers(0, 15), min_size=1), max_size=8), st.integers(1, 5))
def test_merge_skip_counts_values_meeting_min_count(posting_lists, min_count):
    entries = [value for postings in posting_lists for value in sorted(postings)]
    expected = {
        value: count for value, count in Counter(entries).items() if count >= min_count
    }
    assert (
        merge_skip(entries, list(accumulate(map(len, posting_lists))), min_count)
        == expected
    )


@pytest.mark.parametrize("nb_sets", [12, 900])
@pytest.mark.parametrize("min_count", [1, 22, 30, 61])
def test_divide_skip_finds_sets_meeting_min_overlap(nb_sets, min_count):
    membership = np.random.default_rng(3).random((nb_sets, 60)) < np.linspace(
        0.1, 1, 60
    )
    index = InvertedLists(np.nonzero(membership)[1], membership.sum(axis=1))
    eligible = np.arange(nb_sets) % 4 > 0
    overlaps = membership[:, 10:].sum(axis=1)
    matched_ids, counts = index.divide_skip(np.arange(10, 70), min_count, eligible)
    assert (
        matched_ids.tolist()
        == np.flatnonzero(eligible & (overlaps >= min_count)).tolist()
    )
    assert counts.tolist() == overlaps[matched_ids].tolist()


def test_split_groups_and_edge_case_rows_match_brute_force(spark):
    long_text = " ".join(words(random.Random(2), 60_000))
    texts = make_near_duplicate_texts(1) | {
        -5: None,
        1: "",
        2: " \t\n",
        3: " \t\n",
        4: "One Two",
        5: "one\ntwo ",
        6: "one two three",
        7: "Été chaud",
        8: "été chaud",
        9: "la " * 40,
        10: "la " * 9,
        11: "a b c d e f g",
        12: "a b c d e f g h",
        13: long_text,
        14: long_text + " and an ending",
        15: long_text[: len(long_text) // 2] + long_text[::-1],
    }
    texts |= dict.fromkeys(range(2**62, 2**62 + 50), texts[max(texts)])
    rows = [*texts.items(), (4, "One Two"), (6, "zebra"), (None, "one two")]
    result_df = jaccard_join(
        with_conflicting_columns(documents(spark, rows)),
        block_bytes=60_000,
        part_documents=9,
    )
    assert collect_by_id(result_df, *COLUMNS) == brute_force(texts)


def test_custom_threshold_and_shingle_length_match_brute_force(spark):
    texts = make_near_duplicate_texts(5)
    result_df = jaccard_join(
        documents(spark, list(texts.items())), threshold=0.9, shingle_words=2
    )
    assert collect_by_id(result_df, *COLUMNS) == brute_force(texts, 90, 2)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_near_duplicate_documents_matches_brute_force(spark, small_dir):
    texts = dict(DOCUMENTS.read(spark, small_dir).select("doc_id", "text").collect())
    assert collect_by_id(
        near_duplicate_documents(spark, small_dir), *COLUMNS
    ) == brute_force(texts)
