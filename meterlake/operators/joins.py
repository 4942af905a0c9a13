"""Joins that handle skewed keys and a site registry too large to broadcast."""

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import is_any_of, salt_hash
from meterlake.operators.skew import find_hot_keys
from meterlake.schemas import SITE, TS
from meterlake.session import shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 2**20


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check if ``df`` is small enough to broadcast. This runs an action, so materialize it first.

    Size is estimated from the rows as JSON, because compressed file size is a poor proxy for memory
    use. Returns False if the session has disabled automatic broadcast joins.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return (df.agg(F.sum(F.octet_length(row_json))).first()[0] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits. Otherwise Spark shuffles it and splits skewed tasks."""
    return F.broadcast(df) if fits_broadcast(df) else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join without duplicating the key columns."""
    renames = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in renames.items()
    ]
    return left.join(right.withColumnsRenamed(renames), conditions, how).drop(
        *renames.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def select_site_attributes(sites: DataFrame) -> DataFrame:
    """Select the registry columns used to enrich readings, casting ``install_date`` to a date."""
    install_date = F.to_date("install_date").alias("install_date")
    return sites.select(SITE, "site_type", "region", "base_load_kw", install_date)


def with_site_columns(
    aggregates: DataFrame, sites: DataFrame, *columns: str
) -> DataFrame:
    """Add registry columns to data already aggregated to a few rows per site, such as hourly loads.

    A hot site cannot skew such data, so the join strategy is left to Spark.
    """
    return aggregates.join(sites.select(SITE, *columns), SITE, "left")


def enrich_with_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str = SITE,
    key_source: DataFrame | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join the facts to the dimension; unmatched facts get null dimension columns.

    A small dimension is broadcast, so the facts are not shuffled. A larger one goes through
    `salted_join`. If ``facts`` is expensive to compute, pass a materialized table with a similar
    key distribution as ``key_source`` to use for hot key detection instead.
    """
    _check_column_conflicts(facts, dimension, join_key)
    if fits_broadcast(dimension, max_broadcast_bytes):
        return facts.join(F.broadcast(dimension), join_key, "left")
    hot_keys = find_hot_keys(facts if key_source is None else key_source, join_key)
    return salted_join(facts, dimension, join_key, hot_keys)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    hot_keys: Collection,
    nb_salts: int | None = None,
) -> DataFrame:
    """Left join facts to a dimension with a shuffle, salting hot keys into ``nb_salts`` buckets.

    Only the dimension rows of hot keys are replicated, and nothing is broadcast. ``None`` denotes
    the null key. The result matches `enrich_with_dimension` for any choice of ``hot_keys``.
    """
    _check_column_conflicts(facts, dimension, join_key)
    salted_facts, replicated_dim = _add_salt(
        facts, dimension, is_any_of(join_key, hot_keys), nb_salts
    )
    return salted_facts.join(
        replicated_dim.hint("shuffle_hash"), [join_key, "salt"], "left"
    ).drop("salt")


def aggregate_and_enrich(
    facts: DataFrame,
    agg_func: Callable[[DataFrame, Sequence[str]], DataFrame],
    dimension: DataFrame,
    join_key: str = SITE,
    secondary_key: str = TS,
) -> DataFrame:
    """Aggregate facts by ``join_key`` and ``secondary_key`` and enrich them, shuffling them once.

    ``agg_func`` receives the facts and the grouping columns. Rows are partitioned by ``join_key``,
    except for hot keys. Those are also distributed by ``secondary_key`` and aggregated map-side so
    that duplicates never overload one task, and their few dimension rows are broadcast.
    """
    _check_column_conflicts(facts, dimension, join_key)
    hot_keys = find_hot_keys(facts, join_key)
    is_hot_key = is_any_of(join_key, hot_keys)
    regular_aggregates = agg_func(
        facts.filter(~is_hot_key).repartition(join_key), [join_key, secondary_key]
    )
    strategy = "broadcast" if fits_broadcast(dimension) else "shuffle_hash"
    enriched = regular_aggregates.join(dimension.hint(strategy), join_key, "left")
    if not hot_keys:
        return enriched
    hot_aggregates = agg_func(facts.filter(is_hot_key), [join_key, secondary_key])
    return enriched.unionByName(
        enrich_with_dimension(
            hot_aggregates, dimension.filter(is_hot_key), join_key, key_source=facts
        )
    )


def null_safe_lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join like `enrich_with_dimension`, but null-safe, on any number of keys of any type."""
    if fits_broadcast(dimension):
        return null_safe_join(facts, F.broadcast(dimension), keys, "left")
    return salted_lookup(facts, dimension, keys)


def salted_lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join like `null_safe_lookup`, salting hot keys, for a large or costly-to-size dimension."""
    key_hash = F.xxhash64(*keys)
    hot_key_hashes = find_hot_keys(facts.select(key_hash.alias("key_hash")), "key_hash")
    salted_facts, replicated_dim = _add_salt(
        facts, dimension, is_any_of(key_hash, hot_key_hashes)
    )
    return null_safe_join(salted_facts, replicated_dim, [*keys, "salt"], "left").drop(
        "salt"
    )


def _add_salt(
    facts: DataFrame,
    dimension: DataFrame,
    is_hot_key: Column,
    nb_salts: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each hot-key fact, and replicate its dimension row once per salt value."""
    nb_salts = nb_salts or 4 * shuffle_partitions(facts.sparkSession)
    salts_per_key = F.when(is_hot_key, nb_salts).otherwise(1)
    salted_facts = facts.withColumn(
        "salt", F.pmod(salt_hash(*facts.columns), salts_per_key).cast("int")
    )
    return salted_facts, dimension.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )


def _check_column_conflicts(
    facts: DataFrame, dimension: DataFrame, join_key: str
) -> None:
    if conflicts := sorted((set(facts.columns) & set(dimension.columns)) - {join_key}):
        raise ValueError(
            f"both sides of the join have {conflicts}; drop or rename them first"
        )
