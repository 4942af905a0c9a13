import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from meterlake.llm import arrays
from meterlake.llm.components import connected_components
from meterlake.llm.copies import dedup_by_id
from meterlake.llm.words import is_space, hash_spans, find_word_spans
from tests.llm.corpus import (
    brute_force_components,
    documents,
    make_df,
    with_conflicting_columns,
)


@given(st.lists(st.none() | st.text("ab\0é \n", max_size=40), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    data, offsets = arrays.unpack_binary(pa.array(texts, pa.string()))
    hashes = hash_spans(data, *find_word_spans(~is_space(data), offsets)).tolist()
    expected = [word for text in texts for word in (text or "").split()]
    assert len(hashes) == len(expected)
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_label_components_uses_min_node_id_as_label(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    expected = [root for _, root in brute_force_components(range(20), edges).values()]
    assert arrays.label_components(20, left, right).tolist() == expected


def test_connected_components_handles_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    components_df = connected_components(
        make_df(spark, edges + edges, one=pa.int64(), other=pa.int64())
    )
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, components_df.collect())) == sorted(
        (node, root) for node, (_, root) in expected.items() if node != root
    )


def test_dedup_by_id_keeps_min_text_and_preserves_columns(spark):
    rows = [(1, "b"), (1, "a"), (2, "c"), (2, "c"), (3, "d"), (3, None), (None, "e")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = dedup_by_id(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        (1, "a"),
        (2, "c"),
        (3, None),
    ]
