"""Distributed connected components for graphs that may not fit on one machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import label_components
from meterlake.operators.joins import enrich_with_dimension
from meterlake.sources.workspace import materialize

LINK_STATS_SCHEMA = "node long, n_links long, local_root long"


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` has two id columns. In each iteration, a node's smallest neighbour becomes its parent,
    the parent edge is shortcut to the grandparent, and all other edges move to the parents of their
    endpoints (Liu and Tarjan, 2019). The edge count never grows, chains halve in length every
    iteration, and each iteration is materialized. To avoid skew, high-degree nodes only go through
    partial aggregations and salted or broadcast joins.
    """
    edges = _materialize_edges(links, *map(F.col, links.columns))
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        root_parents = parents.toDF("root", "onward")
        edges_with_parents = enrich_with_dimension(
            enrich_with_dimension(edges, parents, "node"),
            root_parents,
            "root",
            key_source=edges,
        )
        is_parent_edge = F.col("root") == F.col("parent")
        if edges_with_parents.filter(
            ~is_parent_edge | F.col("onward").isNotNull()
        ).isEmpty():
            return edges
        new_src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        edges = _materialize_edges(
            edges_with_parents, new_src, F.coalesce("onward", "root")
        )


def compute_local_link_stats(
    members: pa.Table, key: str, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Reduce a task's links between ``members`` to one `LINK_STATS_SCHEMA` row per linked node.

    ``members`` must be sorted by ``key``. A link to a member also counts once for each of its
    ``nb_copies`` duplicates.
    """
    ids = members[key].to_numpy()
    weights = members["nb_copies"].to_numpy() + 1
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, left, weights[right])
    np.add.at(n_links, right, weights[left])
    roots = ids[label_components(len(ids), left, right)]
    return pa.table({"node": ids, "n_links": n_links, "local_root": roots}).filter(
        n_links > 0
    )


def aggregate_link_stats(link_stats: DataFrame, key: str) -> DataFrame:
    """Aggregate per-task stats into ``key``, ``n_links`` and ``component_id`` per linked node."""
    link_stats = materialize(link_stats, "findings")
    roots = connected_components(link_stats.select("node", "local_root"))
    counts = link_stats.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    component = F.coalesce("root", "node").alias("component_id")
    return counts.join(roots, "node", "left").select(
        F.col("node").alias(key), "n_links", component
    )


def _materialize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return materialize(df.filter(src != dst).select(*endpoints).distinct(), "edges")
