import duckdb
import numpy as np
import pyarrow as pa
import pytest

from meterlake.llm.norm_buckets import BucketSearch
from meterlake.llm.queries import nearest_by_product
from meterlake.llm.queries_sql import TOP_K_PRODUCTS_SQL
from meterlake.llm.tables import EMBEDDINGS
from meterlake.llm.top_k import plan_tiling, top_k_products
from tests.compare import assert_same_rows
from tests.llm.corpus import make_embeddings_df, with_conflicting_columns


def brute_force(
    queries: dict, vectors: dict, k: int, exclude_self: bool = True
) -> list[tuple]:
    rows = []
    for query_id, query in sorted(queries.items()):
        scores = {
            vec_id: min(
                max(sum(a * b for a, b in zip(query, vector)), -(2**63)), 2**63 - 1
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id or not exclude_self
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


@pytest.mark.parametrize(
    "width, spread, max_share", [(32, 1.5, 0.2), (3, 0.0, 0.15), (32, 0.0, 1)]
)
def test_norm_and_coordinate_pruning_preserve_exact_top_k(width, spread, max_share):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6_000, width))
    norms = 1_000 * rng.lognormal(0, spread, (6_000, 1))
    vectors = (points / np.linalg.norm(points, axis=1, keepdims=True) * norms).astype(
        np.int64
    )
    search = BucketSearch(vectors[:50], np.full(50, -np.inf), None, 3)
    search.visit(np.arange(6_000), vectors)
    expected = np.argsort(-(vectors[:50] @ vectors.T), axis=1, kind="stable")[:, :3]
    assert np.array_equal(
        [search.ids[search.query_nos == query] for query in range(50)], expected
    )
    assert search.nb_compared <= max_share * 50 * 6_000


def test_edge_case_vectors_across_many_tiles_match_brute_force(spark):
    rng = np.random.default_rng(2)
    values = rng.integers(-3, 4, (150, 4)) * rng.integers(1, 30, (150, 1))
    vectors = dict(zip(range(-50, 100), values.tolist()))
    vectors |= dict.fromkeys(range(200, 260), [40, 40, 0, -1])
    vectors |= {300: [0, 0, 0, 0], 301: [], 302: [7], 303: [0, 0, 0, 0, 2**31 + 1]}
    vectors |= {
        304: [0, 0, 0, 0, 2**31 + 3],
        305: [0, 0, 0, 0, 2**40],
        306: [0, 0, 0, 0, -(2**41)],
    }
    queries = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if vec_id % 7 == 0 or vec_id >= 300
    }
    invalid_rows = [
        (400, None),
        (401, [1, None, 3, 4]),
        (None, [99, 99, 99, 99]),
        (302, [8]),
    ]
    input_dfs = [
        with_conflicting_columns(
            make_embeddings_df(spark, [*rows.items(), *invalid_rows], pa.int64())
        )
        for rows in (queries, vectors)
    ]
    result_df = top_k_products(
        *input_dfs, k=4, stripe_vectors=30, block_queries=10, seed_vectors=12
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force(queries, vectors, 4)


def test_tile_with_multiple_slices_matches_brute_force(spark):
    values = np.random.default_rng(3).integers(-9, 10, (4_500, 6))
    vectors_df = make_embeddings_df(spark, list(enumerate(values.tolist())), pa.int64())
    result_df = top_k_products(vectors_df, vectors_df, k=2, skip_own_id=False).orderBy(
        "query_id", "rank"
    )
    expected = np.argsort(-(values @ values.T).astype(np.int16), axis=1, kind="stable")[
        :, :2
    ]
    assert np.array_equal(result_df.toArrow()["vec_id"], expected.ravel())


def test_plan_tiling_limits_vector_replication_at_scale():
    num_queries, num_vectors = 1_500_000, 75_000_000
    num_blocks, num_stripes = plan_tiling(
        num_queries, num_vectors, width=64, nb_tasks=2_000
    )
    assert num_blocks * num_stripes >= 2_000
    assert num_blocks * num_vectors + num_stripes * num_queries < 25 * num_vectors


def test_returns_all_candidates_with_double_scores_when_fewer_than_k(spark):
    vectors = {1: [0.5, 1.0], 2: [-2.0, 0.25]}
    vectors_df = make_embeddings_df(
        spark, [*vectors.items(), (3, [np.nan, 1.0]), (4, [np.inf, 1.0])]
    )
    result_df = top_k_products(vectors_df, vectors_df, skip_own_id=False)
    assert sorted(map(tuple, result_df.collect())) == brute_force(
        vectors, vectors, 5, False
    )


def test_empty_queries_or_vectors_return_no_rows(spark):
    vectors_df = make_embeddings_df(spark, [(1, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    assert (
        top_k_products(vectors_df, empty_df).collect()
        == top_k_products(empty_df, vectors_df).collect()
        == []
    )


def test_nearest_by_product_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW embeddings AS FROM '{EMBEDDINGS.path(medium_dir)}'")
        expected = conn.sql(TOP_K_PRODUCTS_SQL).to_arrow_table()
    assert_same_rows(nearest_by_product(spark, medium_dir), expected)
