"""Rendezvous hashing of records over weighted shards (Thaler and Ravishankar, 1998).

Each (shard, key) pair is hashed to a score, and the key goes to the lowest-scoring shard. Scores
are independent, so adding, removing or reweighting a shard moves records only into or out of it.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import ColumnOrName, as_column
from meterlake.operators.ranks import with_row_numbers

ShardSpec = int | Mapping[int, float]


def rendezvous_shard(key: ColumnOrName, shards: ShardSpec, seed: int = 0) -> Column:
    """Return the shard for ``key``, given a count of equal shards or a shard-to-weight mapping.

    Scores are exponentially distributed with the weights as rates, so each shard receives keys in
    proportion to its weight. Keys are hashed as strings, so widening an id column does not change
    the assignment. Null is treated as a regular key.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        hashed = F.xxhash64(F.lit(seed), shard, as_column(key).cast("string"))
        score = -F.log((F.shiftrightunsigned(hashed, 12) + 0.5) / 2.0**52) / weight
        return F.struct(score.alias("wait"), shard.alias("shard"))

    rates = F.lit([float(weight) for weight in weights.values()])
    return F.array_min(F.zip_with(F.lit(list(weights)), rates, score_shard))["shard"]


def assign_shards(
    df: DataFrame, key: str, shards: ShardSpec, seed: int = 0
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its gapless 0-based index in the shuffled shard.

    Records with equal keys, including null, get adjacent slots of one shard in arbitrary order.
    Numbering is distributed across tasks, even within a single shard or skewed key. All records are
    kept, empty input gives empty output, and existing ``shard`` or ``slot`` columns are replaced.
    """
    sharded = df.select(
        F.struct("*").alias("record"),
        rendezvous_shard(key, shards, seed).alias("shard"),
        F.xxhash64(F.col(key).cast("string"), F.lit(seed)).alias("place"),
        F.col(key).alias("key"),
    )
    numbered = with_row_numbers(sharded, ["shard"], ["place", "key"])
    record = (
        F.col("record")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("row_no"))
    )
    return numbered.select(record.alias("record")).select("record.*")


def find_moved_records(
    df: DataFrame, key: str, old_spec: ShardSpec, new_spec: ShardSpec, seed: int = 0
) -> DataFrame:
    """Return the records that move on resharding, with their ``old_shard`` and ``new_shard``."""
    old_shard = rendezvous_shard(key, old_spec, seed)
    new_shard = rendezvous_shard(key, new_spec, seed)
    return df.withColumns({"old_shard": old_shard, "new_shard": new_shard}).filter(
        "old_shard != new_shard"
    )


def write_shards(sharded: DataFrame, path: str, file_rows: int = 100_000) -> None:
    """Write `assign_shards` output to a new directory, partitioned by shard and sorted by slot.

    Large shards are written by multiple tasks, with ``file_rows`` consecutive slots per file.
    """
    partitioned = sharded.repartition("shard", F.floor(F.col("slot") / file_rows))
    writer = partitioned.sortWithinPartitions("shard", "slot").write
    writer.option("maxRecordsPerFile", file_rows).parquet(path, partitionBy=["shard"])
