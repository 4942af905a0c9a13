"""Deduplication by id and by exact content, run before the expensive stages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.joins import null_safe_lookup
from meterlake.sources.workspace import materialize


def dedup_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop null ids and deduplicate by id, keeping the row with the smallest ``content_col``.

    Null content sorts first. Only the ids are shuffled unless there are duplicates.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.agg(F.count(key) == F.count_distinct(key)).first()[0]:
        return df
    row = F.struct("*")
    rank = F.struct(content_col, F.xxhash64(F.to_json(row)))
    ranked = df.select(key, row.alias("row"), rank.alias("rank"))
    return ranked.groupBy(key).agg(F.min_by("row", "rank").alias("row")).select("row.*")


def find_exact_duplicates(
    materialized_df: DataFrame, key: str, content_col: str
) -> DataFrame:
    """Return the rows that have the same content as a row with a smaller id.

    The added ``original_id`` column holds the smallest id with that content.
    """
    groups = materialized_df.groupBy(content_col).agg(
        F.min(key).alias("original_id"), F.max(key).alias("last")
    )
    originals = materialize(
        groups.filter("original_id < last").drop("last"), "originals"
    )
    duplicates = null_safe_lookup(materialized_df, originals, [content_col]).filter(
        F.col(key) > F.col("original_id")
    )
    return materialize(duplicates.drop(content_col), "copies")
