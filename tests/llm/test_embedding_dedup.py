import numpy as np
import pytest

from meterlake.llm.centroids import fit_centroids
from meterlake.llm.embedding_dedup import GraphIndexConfig, link_embeddings
from meterlake.llm.proximity_graph import (
    build_graph,
    greedy_search,
    find_medoid,
    robust_prune,
)
from meterlake.llm.vectors import l2_normalize
from tests.llm.corpus import (
    collect_by_id,
    brute_force_components,
    make_embeddings_df,
    with_conflicting_columns,
)


def brute_force(vectors: dict) -> dict:
    ids = np.array(list(vectors))
    normalized = l2_normalize(np.float32(list(vectors.values())))
    return brute_force_components(
        vectors,
        ids[np.argwhere(np.triu(normalized @ normalized.T >= 0.95, 1))].tolist(),
    )


def make_near_duplicate_vectors(nb_pairs: int, clump: int, dim: int = 32) -> dict:
    """Generate pairs above and below the similarity threshold, a near-duplicate cluster and a chain along an arc."""
    rng = np.random.default_rng(4)
    bases = l2_normalize(rng.normal(size=(nb_pairs + 1, dim)))
    noise = l2_normalize(rng.normal(size=(nb_pairs + clump, dim)))
    perturbed = bases[1:] + rng.uniform(0.1, 0.4, (nb_pairs, 1)) * noise[:nb_pairs]
    arc = np.zeros((8, dim))
    arc[:, 0], arc[:, 1] = np.cos(0.3 * np.arange(8)), np.sin(0.3 * np.arange(8))
    vectors = np.vstack([bases, 7 * perturbed, bases[0] + 0.2 * noise[nb_pairs:], arc])
    return dict(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))


def test_robust_prune_drops_occluded_candidates():
    angles = np.array([0, 0.3, 0.35, -0.5])
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    neighbors = robust_prune(
        points, np.array([0]), np.array([[2, 3, -1, 1]]), degree=3, alpha=1.2
    )
    assert neighbors.tolist() == [[1, 3, -1]]


def test_greedy_search_from_medoid_reaches_most_points():
    points = l2_normalize(np.random.default_rng(1).normal(size=(1_000, 64))).astype(
        np.float32
    )
    config = GraphIndexConfig()
    query_ids = np.arange(1_000)
    graph = build_graph(points, config.degree, config.beam, config.alpha)
    nodes, _ = greedy_search(
        points, graph, query_ids, np.full(1_000, find_medoid(points)), config.beam
    )
    assert (nodes[:, 0] == query_ids).mean() > 0.9


def test_nearest_centroids_match_brute_force_over_codebook_product():
    points = l2_normalize(np.random.default_rng(2).normal(size=(500, 8)))
    first, second = (centroids := fit_centroids(points, 2_500)).codebooks
    product_codebook = np.hstack(
        [np.repeat(first, 50, axis=0), np.tile(second, (50, 1))]
    )
    expected = np.argsort(-points @ product_codebook.T, axis=1)[:, :3]
    assert np.array_equal(np.sort(centroids.nearest(points, 3)), np.sort(expected))


def test_shard_overlap_grows_with_corpus_size_to_colocate_similar_vectors():
    rng = np.random.default_rng(3)
    config = GraphIndexConfig(sample_size=3_000)
    sample, bases, noise = (
        l2_normalize(rng.normal(size=(4_096, 64))) for _ in range(3)
    )
    perturbed = l2_normalize(bases + 0.32 * noise)
    overlaps = []
    for num_vectors in (10**4, 10**7, 10**10):
        centroids, overlap = config.fit_shards(sample, num_vectors, threshold=0.95)
        shards = zip(
            centroids.nearest(bases, overlap), centroids.nearest(perturbed, overlap)
        )
        assert (
            np.mean([not set(left).isdisjoint(right) for left, right in shards]) > 0.93
        )
        overlaps.append(overlap)
    assert (
        config.overlap == overlaps[0] < overlaps[1] < overlaps[2] < config.max_overlap
    )


def test_recall_against_brute_force_with_one_large_cluster(spark):
    vectors = make_near_duplicate_vectors(nb_pairs=400, clump=400)
    result_df = link_embeddings(
        make_embeddings_df(spark, list(vectors.items())), index=GraphIndexConfig(100)
    )
    actual = collect_by_id(
        result_df, "vec_id", "n_links", "component_id", "kept", "audited_recall"
    )
    expected = brute_force(vectors)
    recalls = [
        actual[vec_id][0] / count for vec_id, (count, _) in expected.items() if count
    ]
    assert max(recalls) == 1 and np.mean(recalls) > 0.97
    assert actual[0][3] == pytest.approx(np.mean(recalls), abs=0.02)
    assert all(
        expected[root][1] == expected[vec_id][1]
        for vec_id, (_, root, *_) in actual.items()
    )
    assert all(
        is_kept == (vec_id == root) for vec_id, (_, root, is_kept, _) in actual.items()
    )


def test_low_recall_index_is_rebuilt_until_min_recall_is_met(spark):
    vectors = make_near_duplicate_vectors(nb_pairs=250, clump=0)
    low_recall_config = GraphIndexConfig(
        shard_size=50, overlap=1, sample_size=12, min_meeting_rate=0
    )
    result_df = link_embeddings(
        make_embeddings_df(spark, list(vectors.items())),
        index=low_recall_config,
        min_recall=0.9,
    )
    num_true_links = sum(count for count, _ in brute_force(vectors).values())
    assert (
        0.9 * num_true_links
        <= sum(row.n_links for row in result_df.collect())
        <= num_true_links
    )


def test_handles_edge_case_vectors_with_auto_broadcast_disabled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    valid_vectors = {
        -3: [1.0, 0.0],
        1: [1.0, 0.0],
        2: [3e38, 1e37],
        3: [1e-40, 0.0],
        4: [0.0, 1.0],
    }
    valid_vectors |= dict.fromkeys(range(20, 60), [-1.0, 1.0]) | {5: [0.95, 0.33]}
    invalid_vectors = {
        10: None,
        11: [],
        12: [0.0, 0.0],
        13: [0.0, 0.0],
        14: [1.0, None],
        15: [np.nan, 0.0],
    }
    invalid_vectors[16] = [np.inf, 0.0]
    rows = [
        *(valid_vectors | invalid_vectors | {1: [1.0]}).items(),
        (4, [1.0, 0.0]),
        (None, [1.0]),
    ]
    result_df = link_embeddings(
        with_conflicting_columns(make_embeddings_df(spark, rows))
    )
    expected = brute_force(valid_vectors) | {
        vec_id: (0, vec_id) for vec_id in invalid_vectors
    }
    assert collect_by_id(result_df, "vec_id", "n_links", "component_id") == expected


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(make_embeddings_df(spark, [])).collect() == []
