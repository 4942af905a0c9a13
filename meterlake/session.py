"""Spark session utilities: creation, temporary configuration and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_session(
    app_name: str = "meterlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Cluster sizing is left to ``spark-submit``.

    Jobs run unattended, so the Spark UI is disabled unless ``settings`` enables it.
    """
    settings = {"spark.ui.enabled": "false", **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same catalog tables and an isolated copy of the current config."""
    clone = spark.newSession()
    for key, value in spark.conf.getAll.items() - clone.conf.getAll.items():
        clone.conf.set(key, value)
    return clone


@contextmanager
def at_most_partitions(spark: SparkSession, limit: int) -> Iterator[None]:
    """Cap shuffle partitions at ``limit`` within the block, including for streams started in it."""
    previous_value = spark.conf.get(_SHUFFLE_PARTITIONS, None)
    spark.conf.set(_SHUFFLE_PARTITIONS, min(shuffle_partitions(spark), limit))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_PARTITIONS)
        else:
            spark.conf.set(_SHUFFLE_PARTITIONS, previous_value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Iterative model fits run many short jobs in sequence, leaving the cluster idle between them.
    Each call inherits the caller's job group, so cancelling the group cancels them all.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, so evaluating it does not start a Python worker."""
    records = F.array(
        *[F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(records.cast(f"array<struct<{schema}>>"))
    )
