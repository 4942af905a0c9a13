"""Exact top-k maximum inner product search for a set of queries against all vectors.

Vectors are range-partitioned by norm into stripes. The few with the largest norms give each query
an initial score threshold (``floor``), and the query is sent only to stripes whose maximum norm
could reach it. Each task searches one stripe for one block of queries, as described in
`norm_buckets`, and the per-stripe results are merged.

Each vector is shuffled once per block and each query once per stripe, so blocks and stripes are as
large as task memory allows. Tasks process them in slices, raising the thresholds after each slice.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from meterlake.llm.cells import repartition_and_group
from meterlake.llm.copies import dedup_by_id
from meterlake.llm.norm_buckets import TOLERANCE, BucketSearch
from meterlake.llm.vectors import as_matrix, is_finite
from meterlake.session import shuffle_partitions
from meterlake.sources.workspace import materialize

# Maximum components per stripe or block, and maximum vectors unpacked at once.
_SIDE_VALUES, _SLICE_VECTORS = 2**23, 4_096


def top_k_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    skip_own_id: bool = True,
    stripe_vectors: int | None = None,
    block_queries: int | None = None,
    seed_vectors: int = 1_024,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``. If both embeddings are integral, scores are exact
    integers that saturate at the limits of a long; otherwise they are doubles. Ties go to the
    smaller id, and a query with fewer than ``k`` candidates returns all of them.

    Vectors that are null or have a null or non-finite component are dropped, and shorter vectors
    are zero-padded. Ids are handled as in `dedup_by_id`, other columns are ignored, and the result
    is empty if either input is. The last three parameters only affect performance.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, num_queries, query_width = _materialize_valid_vectors(
        queries, numeric_type
    )
    vectors, num_vectors, vector_width = _materialize_valid_vectors(
        vectors, numeric_type
    )
    width = max(query_width, vector_width, 1)
    num_tasks = shuffle_partitions(vectors.sparkSession)
    num_blocks, num_stripes = plan_tiling(
        num_queries, num_vectors, width, num_tasks, block_queries, stripe_vectors
    )

    def run_search(
        query_batch: pa.Table | pa.RecordBatch,
        thresholds: np.ndarray,
        candidates: pa.Table,
    ):
        excluded_ids = query_batch["vec_id"].to_numpy() if skip_own_id else None
        search = BucketSearch(
            as_matrix(query_batch["embedding"], width), thresholds, excluded_ids, k
        )
        for batch in candidates.to_batches(_SLICE_VECTORS):
            search.visit(
                batch["vec_id"].to_numpy(), as_matrix(batch["embedding"], width)
            )
        return search

    stripes = _assign_stripes(vectors, num_stripes)
    seeds = stripes.orderBy(F.desc("length"), "vec_id").limit(seed_vectors).toArrow()
    max_norms = stripes.groupBy("stripe").agg(F.max("length").alias("length")).toArrow()
    max_norms = max_norms.sort_by("stripe")

    def add_pruning_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            search = run_search(batch, np.full(len(batch), -np.inf), seeds)
            batch = batch.append_column("floor", pa.array(search.floors))
            yield batch.append_column(
                "last_stripe", pa.array(_last_reachable_stripes(search, max_norms))
            )

    def search_slice(query_batch: pa.Table, stripe: pa.Table) -> pa.Table:
        search = run_search(
            query_batch,
            query_batch["floor"].to_numpy(),
            stripe if len(query_batch) else stripe[:0],
        )
        query_ids = query_batch["vec_id"].to_numpy()[search.query_nos]
        return pa.table(
            {"query_id": query_ids, "vec_id": search.ids, "score": search.scores}
        )

    def search_tile(query_block: pa.Table, stripe: pa.Table) -> pa.Table:
        stripe = stripe.sort_by([("length", "descending")])
        starts = range(0, max(len(query_block), 1), _SLICE_VECTORS)
        return pa.concat_tables(
            search_slice(query_block.slice(start, _SLICE_VECTORS), stripe)
            for start in starts
        )

    schema = (
        f"vec_id long, embedding array<{numeric_type}>, floor double, last_stripe long"
    )
    bounded_queries = materialize(
        queries.mapInArrow(add_pruning_bounds, schema), "queries"
    )
    query_groups, vector_groups = _group_by_tile(bounded_queries, stripes, num_blocks)
    matches = query_groups.cogroup(vector_groups).applyInArrow(
        search_tile, f"query_id long, vec_id long, score {numeric_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def plan_tiling(
    num_queries: int,
    num_vectors: int,
    width: int,
    nb_tasks: int,
    block_queries: int | None = None,
    stripe_vectors: int | None = None,
) -> tuple[int, int]:
    """Return the fewest blocks and stripes that fit in task memory and use ``nb_tasks`` tasks."""
    max_rows = max(_SIDE_VALUES // width, 1)
    num_blocks = max(math.ceil(num_queries / (block_queries or max_rows)), 1)
    min_stripes = min(
        math.ceil(nb_tasks / num_blocks), num_vectors // (2 * _SLICE_VECTORS)
    )
    return num_blocks, max(
        math.ceil(num_vectors / (stripe_vectors or max_rows)), min_stripes, 1
    )


def _materialize_valid_vectors(
    df: DataFrame, numeric_type: str
) -> tuple[DataFrame, int, int]:
    """Materialize the valid vectors and return them with their count and maximum dimension."""
    df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{numeric_type}>")
    )
    df = dedup_by_id(df, "vec_id", "embedding").filter(is_finite("embedding"))
    valid_df = materialize(df, "vectors")
    num_rows, width = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return valid_df, num_rows, width or 0


def _assign_stripes(vectors: DataFrame, num_stripes: int) -> DataFrame:
    """Add ``length`` (L2 norm) and ``stripe``. Ids break ties, so equal norms can span stripes."""
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    with_norms = vectors.withColumn("length", F.sqrt(squared_norm))
    partitioned = with_norms.repartitionByRange(num_stripes, F.desc("length"), "vec_id")
    return materialize(
        partitioned.withColumn("stripe", F.spark_partition_id().cast("long")), "stripes"
    )


def _last_reachable_stripes(search: BucketSearch, max_norms: pa.Table) -> np.ndarray:
    """Return, for each query, the last stripe whose maximum norm could reach its threshold."""
    required_norms = np.zeros(len(search.floors))
    np.divide(
        search.floors * (1 - TOLERANCE),
        search.lengths,
        out=required_norms,
        where=search.lengths > 0,
    )
    num_stripes = np.searchsorted(
        -max_norms["length"].to_numpy(), -required_norms, "right"
    )
    return np.append(0, max_norms["stripe"].to_numpy())[num_stripes]


def _group_by_tile(queries: DataFrame, stripes: DataFrame, num_blocks: int):
    """Group queries and vectors by stripe and query block, pruning stripes that no query needs."""
    tiled_queries = queries.withColumn(
        "stripe", F.explode(F.sequence(F.lit(0), "last_stripe"))
    )
    tiled_queries = tiled_queries.withColumn(
        "block", F.pmod(F.hash("vec_id"), F.lit(num_blocks))
    )
    reachable = stripes.filter(
        F.col("stripe") <= (queries.agg(F.max("last_stripe")).first()[0] or 0)
    )
    tiled_vectors = reachable.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    return repartition_and_group(
        tiled_queries, "stripe", "block"
    ), repartition_and_group(tiled_vectors, "stripe", "block")
