"""Split large groups across tasks for all-pairs comparison, so that every pair shares a task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from meterlake.operators.joins import enrich_with_dimension
from meterlake.session import shuffle_partitions
from meterlake.sources.workspace import materialize


def split_groups_into_parts(
    df: DataFrame,
    group_col: str,
    key: str,
    nb_parts: Column,
    members: DataFrame | None = None,
) -> DataFrame:
    """Add each group's ``nb_parts`` and assign each key to a ``part`` by hash.

    ``nb_parts`` is an aggregate expression evaluated over ``members``, which defaults to ``df``.
    """
    members = df if members is None else members
    large_groups = (
        members.groupBy(group_col)
        .agg(nb_parts.cast("int").alias("nb_parts"))
        .filter("nb_parts > 1")
    )
    large_groups = materialize(large_groups, "large-groups")
    enriched = enrich_with_dimension(
        df, large_groups, group_col, key_source=members
    ).fillna(1, ["nb_parts"])
    return enriched.withColumn("part", F.pmod(F.hash(key, group_col), "nb_parts"))


def group_by_cell(members: DataFrame, group_col: str) -> GroupedData:
    """Group the output of `split_groups_into_parts` by ``group_col`` and cell.

    A cell is a pair of parts, ``low`` and ``high``. Off-diagonal cells cover the pairs between two
    parts, and diagonal cells cover the pairs within one part.
    """
    replicated = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("nb_parts") - 1))
    )
    cell_cols = {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    return repartition_and_group(
        replicated.withColumns(cell_cols).drop("other", "nb_parts"),
        group_col,
        *cell_cols
    )


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so AQE cannot coalesce small, compute-heavy partitions."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)
