"""Small synthetic test corpora and the edge cases that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block bucket count cuts digest ids is_mark kept key lang_pred length n_bytes offset "
    "original_id others part parts pieces place predicted queue rank record removed row row_no "
    "salt score segment shard size slot stretch target toxic"
).split()


def make_df(spark: SparkSession, rows: list[tuple], **types: pa.DataType) -> DataFrame:
    """Create a three-partition DataFrame via Arrow, so reading it needs no Python worker."""
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return spark.createDataFrame(table).repartition(3)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text and optional source and language."""
    str_type = pa.string()
    docs_df = make_df(
        spark, rows, doc_id=pa.int64(), text=str_type, source=str_type, lang=str_type
    )
    return docs_df.withColumn("n_chars", F.length("text").cast("long"))


def make_embeddings_df(
    spark: SparkSession, rows: list[tuple], element_type=pa.float32()
) -> DataFrame:
    """Create an embeddings DataFrame from (ID, vector) tuples."""
    return make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(element_type))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy string column for each name in `CONFLICTING_COLUMN_NAMES` missing from ``df``."""
    missing_cols = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_cols, F.lit("x")))


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate ``count`` random words of two to nine letters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column, which must be unique."""
    rows = df.select(*columns).collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def brute_force_components(node_ids, edges) -> dict:
    """Map each node to its degree and the smallest ID in its connected component, using DFS."""
    neighbours = {node: set() for node in node_ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for root in sorted(node_ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return {node: (len(neighbours[node]), roots[node]) for node in node_ids}
