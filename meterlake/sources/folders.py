"""Read and write data directories, unpartitioned or Hive-partitioned (``year=/month=/day=``)."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.functions.clock import (
    MICROSECOND,
    TimestampLike,
    date_parts,
    timestamp_ntz_lit,
)
from meterlake.schemas import DATE_PARTS, READINGS, TS
from meterlake.session import default_settings, shuffle_partitions
from meterlake.sources import filesystem

PARQUET = "parquet"

# Supported file formats and their magic bytes.
FILE_FORMATS = {PARQUET: b"PAR1", "orc": b"ORC"}

# File name of the site register, stored next to the readings' date partitions in the raw zone.
REGISTER_FILE = "site_reference.parquet"

# With fewer hash buckets, several days collide in one bucket and leave other tasks idle.
_MIN_WRITE_BUCKETS = 1_024

# Up to this many shuffle partitions, Spark streams a task's rows directly to the shuffle files.
# Above it, Spark buffers them in memory first. A cluster can raise the threshold with this setting.
_STREAMED_BUCKETS = 200
_STREAMED_BUCKETS_SETTING = "spark.shuffle.sort.bypassMergeThreshold"

# Maximum number of partitions a task writes concurrently before it falls back to sorting its rows.
MAX_OPEN_FILES = 32

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

# A reading takes a few bytes on disk but over ten times as many in memory, so Spark's default
# 128 MB split is too large for a task to sort or aggregate without spilling.
_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.parquet.compression.codec": "zstd",
    _OPEN_FILES: str(MAX_OPEN_FILES),
}


class Layout(NamedTuple):
    """The partition columns and file format of a dataset."""

    partition_by: tuple[str, ...]
    file_format: str


def detect_layout(spark: SparkSession, root: str) -> Layout | None:
    """Infer the layout from the first data file under ``root``, or return None if there is no data.

    Raises ValueError if the directory mixes layouts or the file format is unsupported.
    """
    names = _list_data_entries(spark, root)
    partition_cols = {name.partition("=")[0] if "=" in name else None for name in names}
    if len(partition_cols) > 1:
        raise ValueError(f"{root} mixes several layouts")
    if partition_cols == {None}:
        return Layout((), _detect_format(spark, root, names[0]))
    for name in names:
        if child_layout := detect_layout(spark, f"{root}/{name}"):
            return child_layout._replace(
                partition_by=(*partition_cols, *child_layout.partition_by)
            )
    return None


def scan_any_layout(spark: SparkSession, root: str) -> tuple[DataFrame, Layout]:
    """Read a dataset and return it with its detected layout. Partition values stay strings."""
    if not (layout := detect_layout(spark, root)):
        raise ValueError(f"{root} holds no data files")
    paths = [f"{root}/{name}" for name in _list_data_entries(spark, root)]
    no_type_inference = {
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
    }
    with default_settings(spark, no_type_inference):
        return (
            spark.read.load(paths, layout.file_format, basePath=root, mergeSchema=True),
            layout,
        )


def list_date_folders(
    spark: SparkSession, root: str, glob: str = "year=*"
) -> list[str]:
    """List the date partitions under ``root``. Raises ValueError if it has only other data."""
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(root)
    names = _list_data_entries(spark, root)
    partition_paths = [f"{root}/{name}" for name in names if fnmatchcase(name, glob)]
    if names and not partition_paths:
        raise ValueError(f"{root} has no {glob} folders, but holds {names[0]}")
    return partition_paths


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(null_cols).limit(0)


def bounded_task_size(
    spark: SparkSession, keep_order: bool = False
) -> AbstractContextManager[None]:
    """Temporarily cap task size so task count scales with data. Session settings take precedence.

    Set ``keep_order`` if rows are sorted by partition and their order within it must be preserved.
    """
    settings = {
        **_FILE_SETTINGS,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            _nb_buckets(spark)
        ),
        "spark.sql.execution.rangeExchange.sampleSizePerPartition": "20",
    }
    if keep_order:
        del settings[_OPEN_FILES]
    return default_settings(spark, settings)


def has_many_partitions(
    materialized_df: DataFrame, partition_by: Sequence[str]
) -> bool:
    """Return whether writing one file per task per partition would create too many files."""
    return (
        bool(partition_by)
        and materialized_df.select(*partition_by).distinct().count() > MAX_OPEN_FILES
    )


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Shuffle rows so that each output partition gets a small number of well-sized files.

    Unlike ``repartition``, a rebalance splits skewed partitions across tasks and coalesces small
    ones. A low bucket count is therefore enough, which lets tasks stream their shuffle output
    without buffering, regardless of split size. Partitions that hash to the same bucket are split
    together, which produces smaller files when one write covers many hundreds of partitions.
    """
    if not partition_by:
        return df.hint("rebalance")
    return df.hint("rebalance", _nb_streamed_buckets(df.sparkSession), *partition_by)


def append_by_date(
    df: DataFrame, root: str, ts_col: str = TS, rebalance: bool = True
) -> None:
    """Append rows to the date partitions under ``root``, leaving existing files untouched.

    With ``rebalance=False`` there is no shuffle, and each task writes one file per date it holds.
    """
    output_df = df.withColumns(date_parts(ts_col))
    output_df = rebalance_for_write(output_df, DATE_PARTS) if rebalance else output_df
    with bounded_task_size(df.sparkSession):
        output_df.write.parquet(root, mode="append", partitionBy=list(DATE_PARTS))


def scan_partitioned(
    spark: SparkSession,
    root: str,
    schema: StructType | None = None,
    glob: str = "year=*",
) -> DataFrame:
    """Read only the date partitions under ``root``, including their partition columns.

    If ``schema`` is omitted, the schemas of all files are merged. Returns an empty DataFrame if
    ``root`` has no readings yet.
    """
    if paths := list_date_folders(spark, root, glob):
        reader = (
            spark.read.schema(schema)
            if schema
            else spark.read.option("mergeSchema", True)
        )
        df = reader.option("basePath", root).parquet(*paths)
        # Spark cannot infer the partition column types when every date is null.
        return df.withColumns({part: F.col(part).cast("int") for part in DATE_PARTS})
    return create_empty_df(spark, schema or READINGS).withColumns(
        date_parts(F.lit(None))
    )


def scan_dimension(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read an unpartitioned table such as the site register, inferring the schema by default."""
    return spark.read.load(path, format="parquet", schema=schema)


def scan_evolving(spark: SparkSession, root: str) -> DataFrame:
    """Read Parquet files with schema merging; columns missing from older files are null."""
    return spark.read.parquet(root, mergeSchema=True)


def scan_date_range(
    df: DataFrame, start: TimestampLike, end: TimestampLike, ts_col: str = TS
) -> DataFrame:
    """Filter to rows from ``start`` (inclusive) to ``end`` (exclusive).

    If ``df`` is partitioned by date, partitions outside the range are pruned.
    """
    min_ts = timestamp_ntz_lit(start)
    max_ts = timestamp_ntz_lit(end) - F.lit(MICROSECOND)
    if set(DATE_PARTS) <= set(df.columns):
        df = df.filter(
            F.make_date(*DATE_PARTS).between(F.to_date(min_ts), F.to_date(max_ts))
        )
    return df.filter(F.col(ts_col).between(min_ts, max_ts))


def _nb_buckets(spark: SparkSession) -> int:
    return max(shuffle_partitions(spark), _MIN_WRITE_BUCKETS)


def _nb_streamed_buckets(spark: SparkSession) -> int:
    return max(int(spark.conf.get(_STREAMED_BUCKETS_SETTING, "0")), _STREAMED_BUCKETS)


def _list_data_entries(spark: SparkSession, root: str) -> list[str]:
    return [
        name for name in filesystem.list_visible(spark, root) if name != REGISTER_FILE
    ]


def _detect_format(spark: SparkSession, root: str, name: str) -> str:
    """Detect a file's format from its extension, falling back to its magic bytes."""
    if filesystem.is_file(spark, path := f"{root}/{name}"):
        if (suffix := name.rpartition(".")[2]) in FILE_FORMATS:
            return suffix
        for file_format, magic in FILE_FORMATS.items():
            if filesystem.read_header(spark, path, len(magic)) == magic:
                return file_format
    raise ValueError(
        f"{root} holds neither partitions nor files of {list(FILE_FORMATS)}"
    )
