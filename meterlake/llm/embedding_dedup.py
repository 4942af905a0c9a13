"""Near-duplicate embedding detection using a proximity graph built on overlapping cluster shards.

1. Exact duplicates are excluded, and each remaining vector goes to its nearest centroids' shards.
2. Each shard builds a robust-pruned graph and sends each edge to all shards that contain both
   endpoints, where each vector's adjacency lists are merged.
3. Each vector runs a range search on the merged graph, starting from the medoids of its shards.
4. Candidates are verified in double precision, and recall is audited against brute force.

A shard too large for one task is split into parts, all of which are searched. Tasks emit a link
count and a component root per vector, never pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm import arrays
from meterlake.llm.cells import (
    group_by_cell,
    repartition_and_group,
    split_groups_into_parts,
)
from meterlake.llm.centroids import Centroids, fit_centroids
from meterlake.llm.components import (
    LINK_STATS_SCHEMA,
    compute_local_link_stats,
    aggregate_link_stats,
)
from meterlake.llm.copies import find_exact_duplicates, dedup_by_id
from meterlake.llm.proximity_graph import (
    build_adjacency,
    build_graph,
    find_medoid,
    range_search,
)
from meterlake.llm.vectors import (
    as_matrix,
    l2_normalize,
    is_finite,
    paired_inner_products,
)
from meterlake.operators.joins import enrich_with_dimension
from meterlake.sources.workspace import materialize

# Range search also expands points this far below the threshold, to bridge gaps in the graph.
_RANGE_MARGIN = 0.02

_MAX_ATTEMPTS = 3
_AUDIT_BATCH_SIZE = 512
_PROBES = 1_024

_ADJACENCY_SCHEMA = "shard long, vec_id long, neighbours array<long>"


@dataclass(frozen=True)
class GraphIndexConfig:
    """Index build parameters. More overlap and a wider beam improve recall at a higher cost.

    Centroids are fitted on the ``sample_size`` vectors with the lowest id hash; all are indexed.

    With more shards, similar vectors are more likely to be split by a shard boundary. ``overlap``,
    the number of shards per vector, is therefore only the initial value for `fit_shards`.
    """

    shard_size: int = 1_024
    overlap: int = 3
    degree: int = 16
    beam: int = 20
    alpha: float = 1.2
    sample_size: int = 32_768
    min_meeting_rate: float = 0.95
    max_overlap: int = 64

    def fit_shards(
        self, sample: np.ndarray, num_vectors: int, threshold: float
    ) -> tuple[Centroids, int]:
        """Fit centroids and choose the overlap for ``num_vectors`` from a sample of unit vectors.

        The overlap grows, up to ``max_overlap``, until ``min_meeting_rate`` of the pairs right at
        ``threshold`` would share a shard. The rate is estimated on the sample's last rows.
        """
        overlap = min(self.overlap, self.max_overlap)
        while True:
            num_shards = math.ceil(num_vectors * overlap / self.shard_size)
            centroids = fit_centroids(sample[: self.sample_size], num_shards)
            rate = centroids.meeting_rate(sample[-_PROBES:], threshold, overlap)
            if rate >= self.min_meeting_rate or overlap == self.max_overlap:
                return centroids, overlap
            overlap = min(math.ceil(1.3 * overlap), self.max_overlap)


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    index: GraphIndexConfig = GraphIndexConfig(),
    min_recall: float = 0.95,
    audit_size: int = 1_024,
) -> DataFrame:
    """Link vectors found to have cosine similarity >= ``threshold``, with no false positives.

    Takes ``vec_id`` and ``embedding``. Returns per vector ``vec_id``, ``n_links`` (the number of
    direct links), ``component_id`` (the smallest id in its connected component), ``kept`` (whether
    the two ids match) and the run's ``audited_recall``: the mean recall of ``audit_size`` vectors
    against a brute-force search. If recall is below ``min_recall``, the index is rebuilt with
    twice the overlap and beam width. The third failed attempt raises an error.

    A vector that is null or zero or has a null or non-finite element is never linked. Shorter
    vectors are zero-padded. Ids are handled as in `dedup_by_id`, other columns are
    ignored, and empty input returns an empty result.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    rows = dedup_by_id(rows, "vec_id", "embedding")
    valid_rows = rows.filter(
        is_finite("embedding") & F.exists("embedding", lambda value: value != 0)
    )
    duplicates = find_exact_duplicates(valid_rows, "vec_id", "embedding")
    duplicate_counts = (
        duplicates.groupBy("original_id").count().toDF("vec_id", "nb_copies")
    )
    distinct = valid_rows.join(duplicates, "vec_id", "left_anti").join(
        duplicate_counts, "vec_id", "left"
    )
    vectors = materialize(distinct.fillna(0, ["nb_copies"]), "vectors")
    num_vectors, dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    dim = dim or 1

    ground_truth = _count_ground_truth_links(vectors, dim, threshold, audit_size)
    for _ in range(_MAX_ATTEMPTS):
        links = aggregate_link_stats(
            _search_links(vectors, num_vectors, dim, threshold, index), "vec_id"
        )
        vector_recall = F.least(
            F.coalesce("n_links", F.lit(0)) / F.col("nb_true"), F.lit(1.0)
        )
        recall = ground_truth.join(links, "vec_id", "left").agg(
            F.coalesce(F.avg(vector_recall), F.lit(1.0))
        )
        if (recall := recall.first()[0]) >= min_recall:
            link_stats = links.join(duplicate_counts, "vec_id", "full").fillna(
                0, ["n_links", "nb_copies"]
            )
            return _propagate_to_duplicates(rows, link_stats, duplicates).withColumn(
                "audited_recall", F.lit(recall)
            )
        index = replace(index, overlap=2 * index.overlap, beam=2 * index.beam)
    raise RuntimeError(
        f"recall is only {recall:.3f}; use larger shards or a higher threshold"
    )


def _search_links(
    vectors: DataFrame,
    num_vectors: int,
    dim: int,
    threshold: float,
    index: GraphIndexConfig,
) -> DataFrame:
    sharded = materialize(
        _with_shards(vectors, num_vectors, dim, threshold, index), "shards"
    )
    members = sharded.withColumn("shard", F.explode("shards"))
    num_parts = F.ceil(F.count("*") / (2 * index.shard_size))
    partitioned = split_groups_into_parts(members, "shard", "vec_id", num_parts)

    adjacency = repartition_and_group(
        partitioned.drop("nb_copies", "nb_parts"), "shard", "part"
    ).applyInArrow(lambda part: _build_part_graph(part, dim, index), _ADJACENCY_SCHEMA)
    adjacency = split_groups_into_parts(
        adjacency, "shard", "vec_id", num_parts, members
    )
    return (
        group_by_cell(partitioned, "shard")
        .cogroup(group_by_cell(adjacency, "shard"))
        .applyInArrow(
            lambda cell, cell_adjacency: _search_cell(
                cell, cell_adjacency, dim, threshold, index.beam
            ),
            LINK_STATS_SCHEMA,
        )
    )


def _with_shards(
    vectors: DataFrame,
    num_vectors: int,
    dim: int,
    threshold: float,
    index: GraphIndexConfig,
) -> DataFrame:
    sample = _unit_vectors(
        _sample_by_hash(vectors, index.sample_size + _PROBES, "centroids"), dim
    )
    centroids, overlap = index.fit_shards(
        sample.astype(np.float32), num_vectors, threshold
    )

    def assign_shards(embeddings: pa.Array) -> pa.Array:
        points = l2_normalize(as_matrix(embeddings, dim)).astype(np.float32)
        shards = centroids.nearest(points, overlap)
        return arrays.to_list_array(
            shards.ravel(), np.arange(len(shards) + 1) * shards.shape[1]
        )

    return vectors.withColumn(
        "shards", F.arrow_udf(assign_shards, "array<long>")("embedding")
    )


def _build_part_graph(part: pa.Table, dim: int, index: GraphIndexConfig) -> pa.Table:
    """Build a part's graph and return, per vector and shard, the neighbours also in that shard."""
    part = part.sort_by("vec_id")
    points = _unit_vectors(part, dim).astype(np.float32)
    ids = part["vec_id"].to_numpy()
    graph = build_graph(points, index.degree, index.beam, index.alpha)
    shards, adjacency_tables = _shard_matrix(part), []
    neighbour_shards = shards.T[:, graph]
    for shard in shards.T:
        in_shard = (neighbour_shards == shard[:, None]).any(axis=0) & (graph >= 0)
        neighbours = arrays.to_list_array(
            ids[graph[in_shard]], arrays.lengths_to_offsets(in_shard.sum(axis=1))
        )
        adjacency = pa.table({"shard": shard, "vec_id": ids, "neighbours": neighbours})
        adjacency_tables.append(adjacency.filter(in_shard.any(axis=1)))
    return pa.concat_tables(adjacency_tables)


def _merge_adjacency_lists(ids: np.ndarray, adjacency: pa.Table) -> np.ndarray:
    """Merge adjacency lists into one graph, keeping the distinct edges between ``ids``."""
    neighbours, degrees = arrays.flatten_list_array(adjacency["neighbours"])
    sources = np.repeat(
        arrays.lookup_indices(ids, adjacency["vec_id"].to_numpy()), degrees
    )
    targets = arrays.lookup_indices(ids, neighbours)
    edges = np.sort((sources.astype(np.int64) * len(ids) + targets)[targets >= 0])
    return build_adjacency(
        len(ids), *np.divmod(edges[arrays.mark_run_starts(edges)], len(ids))
    )


def _search_cell(
    cell: pa.Table, adjacency: pa.Table, dim: int, threshold: float, beam_width: int
) -> pa.Table:
    """Compute link stats for one cell, skipping pairs that share a lower-numbered shard."""
    cell = cell.sort_by("vec_id")
    points_f64 = _unit_vectors(cell, dim)
    parts = cell["part"].to_numpy()
    points = points_f64.astype(np.float32)
    graph = _merge_adjacency_lists(cell["vec_id"].to_numpy(), adjacency)

    part_rows = [
        np.flatnonzero(parts == cell[name][0].as_py()) for name in ("low", "high")
    ]
    entry_points = np.arange(len(cell))
    eligible = np.zeros((len(cell), len(cell)), bool)
    for query_rows, target_rows in (
        (part_rows, part_rows[::-1]) if all(map(len, part_rows)) else ()
    ):
        entry_points[query_rows] = target_rows[find_medoid(points[target_rows])]
        eligible[np.ix_(query_rows, target_rows)] = True
    shards = _shard_matrix(cell)
    for lower_shard in np.unique(shards[shards < cell["shard"][0].as_py()]):
        shared_rows = np.flatnonzero((shards == lower_shard).any(axis=1))
        eligible[np.ix_(shared_rows, shared_rows)] = False

    candidates = range_search(
        points, graph, entry_points, beam_width, threshold - _RANGE_MARGIN
    )
    # Points in dense clusters may lack incoming edges, so also test each wherever its first match was found.
    np.fill_diagonal(candidates, False)
    candidates |= candidates[:, candidates.argmax(axis=1)] & candidates.any(axis=1)
    left, right = np.nonzero(np.triu((candidates | candidates.T) & eligible, 1))
    is_link = paired_inner_products(points_f64, left, points_f64, right) >= threshold
    return compute_local_link_stats(cell, "vec_id", left[is_link], right[is_link])


def _count_ground_truth_links(
    vectors: DataFrame, dim: int, threshold: float, audit_size: int
) -> DataFrame:
    """Count each audited vector's links (``nb_true``) by brute force, omitting zero counts."""
    sample = _sample_by_hash(vectors, audit_size, "audit")
    audit_ids = sample["vec_id"].to_numpy()
    audit_vectors = _unit_vectors(sample, dim)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(audit_vectors), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _AUDIT_BATCH_SIZE):
                rows = batch.slice(start, _AUDIT_BATCH_SIZE)
                audit_idx, match_idx = np.nonzero(
                    audit_vectors @ _unit_vectors(rows, dim).T >= threshold
                )
                is_not_self = (
                    audit_ids[audit_idx] != rows["vec_id"].to_numpy()[match_idx]
                )
                np.add.at(
                    counts,
                    audit_idx,
                    is_not_self * (rows["nb_copies"].to_numpy()[match_idx] + 1),
                )
        yield pa.record_batch({"vec_id": audit_ids, "nb_true": counts}).filter(
            counts > 0
        )

    counts = vectors.mapInArrow(count_links, "vec_id long, nb_true long")
    return materialize(
        counts.groupBy("vec_id").agg(F.sum("nb_true").alias("nb_true")), "audit"
    )


def _propagate_to_duplicates(
    rows: DataFrame, link_stats: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Propagate each original's result to its exact duplicates, counting them as links."""
    all_ids = rows.select("vec_id").join(duplicates, "vec_id", "left")
    all_ids = all_ids.withColumn("original_id", F.coalesce("original_id", "vec_id"))
    link_stats = materialize(
        link_stats.withColumnRenamed("vec_id", "original_id"), "links"
    )
    component_id = F.coalesce("component_id", "original_id")
    return enrich_with_dimension(
        all_ids, link_stats, "original_id", key_source=duplicates
    ).select(
        "vec_id",
        F.coalesce(F.col("n_links") + F.col("nb_copies"), F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _sample_by_hash(vectors: DataFrame, sample_size: int, salt: str) -> pa.Table:
    return (
        vectors.orderBy(F.xxhash64(F.lit(salt), "vec_id"), "vec_id")
        .limit(sample_size)
        .toArrow()
    )


def _shard_matrix(members: pa.Table) -> np.ndarray:
    return arrays.flatten_list_array(members["shards"])[0].reshape(len(members), -1)


def _unit_vectors(rows: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    return l2_normalize(as_matrix(rows["embedding"], dim))
