from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.llm.mixing import mix_sources, permute_index
from meterlake.llm.queries import source_mix
from tests.llm.corpus import collect_by_id, documents, with_conflicting_columns

SIZES = {
    "B": [900] + [7] * 60,
    "a": [3, 1, 20],
    "b": [40] * 5,
    "é": [0],
    None: [33, 150],
}


def expected_targets(sizes: dict) -> dict:
    """Compute per-source targets with cyclic weights 1, 2, 3, redistributing any excess over the three-epoch cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: index % 3 + 1 for index, name in enumerate(names)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [name for name in weights if scale * weights[name] > 3 * sizes[name]]
        if not over_cap:
            return capped | {name: scale * weight for name, weight in weights.items()}
        capped |= {name: 3 * sizes[name] for name in over_cap}
        weights = {name: weights[name] for name in weights if name not in over_cap}


def make_numbered_docs() -> list[tuple]:
    """Build document rows in which each word encodes its document ID and position."""
    doc_sizes = [(source, size) for source, sizes in SIZES.items() for size in sizes]
    return [
        (doc_id, "\t ".join(f"{doc_id}:{position}" for position in range(size)), source)
        for doc_id, (source, size) in enumerate(doc_sizes)
    ]


def run_small_mix(docs, **options):
    return mix_sources(
        docs, F.col("source_no") % 3 + 1, block_words=16, shard_blocks=10, **options
    )


@pytest.fixture(scope="module")
def docs(spark):
    rows = make_numbered_docs()
    edge_case_rows = [rows[0], (None, "no id", "a"), (-1, None, "a"), (-2, " \n", None)]
    return with_conflicting_columns(documents(spark, rows + edge_case_rows))


@pytest.fixture(scope="module")
def mix(docs):
    return run_small_mix(docs)


@pytest.mark.parametrize("size", [1, 2, 97, 1_000])
def test_permute_index_produces_different_permutation_per_key(spark, size):
    permuted_cols = [
        permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2)
    ]
    first, second = zip(*spark.range(size).select(permuted_cols).collect())
    assert sorted(first) == sorted(second) == list(range(size))
    assert sum(left == right for left, right in zip(first, second)) < 8


def test_sources_meet_targets_and_words_are_sampled_evenly(mix, docs):
    rows = mix.taken().collect()
    expected = expected_targets({source: sum(sizes) for source, sizes in SIZES.items()})
    assert {row.source: row.target for row in rows} == pytest.approx(expected)
    assert sorted(row.doc_id for row in rows) == list(
        range(-2, len(make_numbered_docs()))
    )

    word_counts = Counter(
        word for block in mix.blocks(docs).collect() for word in block.words
    )
    for source, target in expected.items():
        source_rows = [row for row in rows if row.source == source]
        counts = {
            row: [
                word_counts[f"{row.doc_id}:{position}"] for position in range(row.size)
            ]
            for row in source_rows
        }
        assert all(row.taken == sum(counts[row]) <= 3 * row.size for row in source_rows)
        assert sum(row.taken for row in source_rows) == round(target)
        assert np.ptp(sum(counts.values(), []) or [0]) <= 1


def test_shards_are_contiguous_and_blocks_are_full_except_at_epoch_ends(mix, docs):
    blocks = mix.blocks(docs).orderBy("shard", "slot").collect()
    assert [block[:2] for block in blocks] == [
        divmod(position, 10) for position in range(len(blocks))
    ]
    assert max(len(block.words) for block in blocks) == 16
    assert sum(len(block.words) < 16 for block in blocks) <= 3 * len(SIZES)


def test_resampled_documents_match_block_word_counts(mix, docs):
    rows = mix.resampled(docs).collect()
    originals = {row[:2] for row in make_numbered_docs()}
    block_word_counts = Counter(
        word for block in mix.blocks(docs).collect() for word in block.words
    )
    assert (
        Counter(word for row in rows for word in row.text.split()) == block_word_counts
    )
    assert all((row.doc_id, row.text) in originals for row in rows if row.source == "a")


def test_mix_depends_on_seed_but_not_partitioning(mix, docs):
    spans = sorted(mix.spans.collect())
    assert sorted(run_small_mix(docs.repartition(5)).spans.collect()) == spans
    assert sorted(run_small_mix(docs, seed=1).spans.collect()) != spans


def test_counts_per_shard_have_multinomial_mean_and_variance(spark):
    docs = documents(
        spark, [(1, "w " * 9_000, "a"), (2, "w " * 3_000, "b"), (3, "w", "c")]
    )
    weight = F.when(F.col("source") != "c", 1)
    spans_df = mix_sources(
        docs, weight, total_share=0.5, block_words=1, shard_blocks=40
    ).spans
    counts = (
        spans_df.where("shard < 150")
        .groupBy("shard")
        .agg(F.count_if(F.col("doc_id") == 1))
    )
    counts = np.array(counts.collect())[:, 1]
    assert counts.mean() == pytest.approx(20, abs=0.1) and 7 < counts.var() < 13
    assert spans_df.where("doc_id = 3").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert run_small_mix(documents(spark, [])).taken().collect() == []


def test_source_mix_meets_targets_without_python_on_executors(spark, medium_dir):
    result_df = source_mix(spark, medium_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        name in plan for name in ("Python", "Arrow", "Pandas", "RDD", "NestedLoop")
    )
    totals = result_df.groupBy("source").agg(
        F.sum("size").alias("size"), F.sum("taken").alias("taken")
    )
    totals = collect_by_id(totals, "source", "size", "taken")
    expected = expected_targets({source: size for source, (size, _) in totals.items()})
    assert {
        source: num_sampled for source, (_, num_sampled) in totals.items()
    } == pytest.approx(expected, abs=0.5)
