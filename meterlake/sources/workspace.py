"""Working folders on the storage that the cluster shares, named by ``spark.checkpoint.dir``.

Whatever is put there outlives any executor. Folders that back a returned DataFrame have to stay,
so the shared folder should have a retention rule.
"""

import math
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.sources import filesystem

# Partition sizing for iterative model fitting: target rows per partition, a soft cap on the
# partition count, and the maximum rows per partition, which takes precedence over that cap.
_PARTITION_ROWS = 20_000
_USUAL_PARTITIONS = 64
_MAX_PARTITION_ROWS = 2_000_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="meterlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_work_dir(spark: SparkSession, label: str) -> str:
    """Create an empty, uniquely named working directory and return its path."""
    work_dir = f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:16]}"
    filesystem.make_folder(spark, work_dir)
    return work_dir


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new working directory and delete it on exit."""
    work_dir = create_work_dir(spark, label)
    try:
        yield work_dir
    finally:
        fs, jvm_path = filesystem.hadoop_path(spark, work_dir)
        fs.delete(jvm_path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a working directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint``,
    it keeps the data compressed and allows column pruning downstream.
    """
    return _write_and_read_back(create_work_dir(df.sparkSession, label), df)


@contextmanager
def materialized(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit."""
    with temporary_folder(df.sparkSession, label) as work_dir:
        yield _write_and_read_back(work_dir, df)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Lost partitions are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def repartition_deterministically(
    materialized_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Partition and sort rows deterministically by ``keys``, then drop the key columns.

    Spark ML samples by position, so a different file layout would produce a different model. It
    also runs hundreds of short jobs, each with per-partition overhead and the full lineage to
    serialize. The partition count is therefore kept low and the result is checkpointed.
    """
    spark = materialized_df.sparkSession
    num_rows = materialized_df.count()
    target_partitions = min(math.ceil(num_rows / _PARTITION_ROWS), _USUAL_PARTITIONS)
    num_partitions = max(
        target_partitions, math.ceil(num_rows / _MAX_PARTITION_ROWS), 1
    )
    sorted_df = materialized_df.repartition(num_partitions, *keys).sortWithinPartitions(
        F.hash(*keys), *keys
    )
    get_checkpoint_dir(spark)
    return sorted_df.drop(*keys).checkpoint()


def _write_and_read_back(path: str, df: DataFrame) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
