"""External Parquet or ORC tables at a caller-specified location.

The files are the source of truth and the catalog is synced from them, so a job can find tables
written by earlier jobs even with a session-scoped catalog. A table supports one writer at a time,
and every write is staged as described in `meterlake.sources.drafts`.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from meterlake.schemas import DATE_PARTS
from meterlake.sources import filesystem
from meterlake.sources.drafts import (
    TABLE_ROOT,
    StagedWrite,
    list_pending_commits,
    new_draft,
)
from meterlake.sources.folders import PARQUET, detect_layout, rebalance_for_write

# Partition paths carry no types. These partition columns are integers; all others are strings.
INTEGER_PARTITION_COLUMNS = frozenset({*DATE_PARTS, "hour", "bucket", "run_no"})

# A job that touches more partitions than this does a full scan instead of listing them in its plan.
MAX_LISTED_PARTITIONS = 100_000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class UnfinishedWriteError(RuntimeError):
    """Raised when a commit to a table is in progress or was interrupted."""


@dataclass(frozen=True)
class Table:
    """An external table, defined by its catalog name, location, partition columns and format."""

    spark: SparkSession
    name: str
    path: str
    partition_by: tuple[str, ...] = ()
    file_format: str = PARQUET

    def exists(self) -> bool:
        """Return whether the table has a catalog entry, stored data or a pending commit."""
        return bool(
            self.spark.catalog.tableExists(self.name)
            or filesystem.list_visible(self.spark, self.path)
            or list_pending_commits(self.spark, self.path)
        )

    def as_stored(self) -> "Table":
        """Return the table with the partition columns and format of its existing files, if any."""
        layout = detect_layout(self.spark, self.path)
        return Table(self.spark, self.name, self.path, *layout) if layout else self

    def read(self) -> DataFrame:
        """Read the table via the catalog. Raises `UnfinishedWriteError` if a commit is pending."""
        if list_pending_commits(self.spark, self.path):
            raise UnfinishedWriteError(
                f"a write to {self.name} is unfinished; rerun or recover it"
            )
        if self.spark.catalog.tableExists(self.name):
            self.spark.catalog.refreshTable(self.name)
        else:
            self.discover()
        return self.spark.table(self.name)

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions whose values appear in ``rows``, pruning the others."""
        if not self.partition_by:
            return self.read()
        key_col = F.struct(*self.partition_by).cast("string")
        keys_df = (
            rows.select(*self.partition_by).distinct().select(key_col.alias("label"))
        )
        keys = [
            row.label
            for row in keys_df.orderBy("label").take(MAX_LISTED_PARTITIONS + 1)
        ]
        return self.read().filter(
            F.lit(len(keys) > MAX_LISTED_PARTITIONS) | key_col.isin(keys)
        )

    def partitions(self) -> DataFrame:
        """Return each partition's ``folder`` and column values, using only catalog metadata."""
        schema = self.read().schema
        raw_values = F.str_to_map("partition", F.lit("/"), F.lit("="))

        def parse_value(name: str) -> Column:
            decoded = F.url_decode(
                F.replace(raw_values[name], F.lit("+"), F.lit("%2B"))
            )
            return (
                F.nullif(decoded, F.lit(_NULL_PARTITION))
                .cast(schema[name].dataType)
                .alias(name)
            )

        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.name}")
        return partitions_df.select(
            F.col("partition").alias("folder"), *map(parse_value, self.partition_by)
        )

    def discover(self) -> None:
        """Sync the catalog with the columns and partitions found at the table's location."""
        layout = detect_layout(self.spark, self.path)
        if layout and layout.partition_by != self.partition_by:
            raise ValueError(f"{self.path} is laid out by {layout.partition_by}")
        file_format = layout.file_format if layout else self.file_format
        df = self.spark.read.load(self.path, file_format, mergeSchema=True)
        partition_fields = [
            StructField(
                name,
                IntegerType() if name in INTEGER_PARTITION_COLUMNS else StringType(),
            )
            for name in self.partition_by
        ]
        self._enter(
            StructType([*df.drop(*self.partition_by).schema, *partition_fields]),
            file_format,
        )
        self._find_partitions()

    def declare(self, schema: StructType) -> None:
        """Register the table in the catalog, or add any missing columns to its existing entry."""
        self.recover()
        self._refuse_other_layout()
        self._enter(schema, self.file_format)

    def overwrite(
        self, rows: DataFrame, rebalance: bool = True, max_records_per_file: int = 0
    ) -> None:
        """Replace the table's data, schema and layout. ``rows`` may come from the table itself.

        Pass ``rebalance=False`` to skip the shuffle when ``rows`` come from well-sized files.
        A nonzero ``max_records_per_file`` limits the number of rows in each output file.
        """
        self.recover()
        options = (
            {"maxRecordsPerFile": max_records_per_file} if max_records_per_file else {}
        )
        with new_draft(self.spark, self.path) as staged:
            self._write(staged, rows, rebalance, **options)
            self._publish(staged, [TABLE_ROOT], (), rows.schema)

    def append(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Append rows, creating the table if needed."""
        self.replace_files([], rows, rebalance)

    def replace_files(
        self, files: Sequence[str], rows: DataFrame, rebalance: bool = True
    ) -> None:
        """Replace ``files``, given as ``_metadata.file_path`` values, with ``rows``."""
        depth = len(self.partition_by) + 1
        outgoing = [unquote("/".join(file.split("/")[-depth:])) for file in files]
        with self._partial_draft() as staged:
            self._write(staged, rows, rebalance)
            self._publish(staged, self._paths(staged, depth), outgoing, rows.schema)

    def replace_partitions(
        self, rows: DataFrame, emptied: Sequence[str] = (), rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate those listed in ``emptied``."""
        with self._partial_draft() as staged:
            self._write(staged, rows, rebalance)
            self._publish(
                staged,
                self._paths(staged, len(self.partition_by)),
                emptied,
                rows.schema,
            )

    def revise_partitions(
        self,
        rows: DataFrame,
        flag_col: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Like `replace_partitions`, but apply ``transform`` to rows where ``flag_col`` is true.

        The remaining rows are read and written once, unchanged and without a shuffle.
        """
        with self._partial_draft() as staged:
            updated_df = transform(
                staged.write_except(rows, flag_col, self.file_format, self.partition_by)
            )
            self._write(staged, updated_df, rebalance=True)
            self._publish(
                staged,
                self._paths(staged, len(self.partition_by)),
                (),
                updated_df.schema,
            )

    def recover(self) -> None:
        """Complete any interrupted commits. Only the table's writer may call this."""
        for staged in list_pending_commits(self.spark, self.path):
            self._finish(staged)

    @contextmanager
    def _partial_draft(self) -> Iterator[StagedWrite]:
        self.recover()
        self._refuse_other_layout()
        if not self.spark.catalog.tableExists(self.name) and detect_layout(
            self.spark, self.path
        ):
            self.discover()
        with new_draft(self.spark, self.path) as staged:
            yield staged

    def _refuse_other_layout(self) -> None:
        layout = detect_layout(self.spark, self.path)
        if layout and layout != (self.partition_by, self.file_format):
            raise ValueError(
                f"{self.path} is stored as {layout}; rewrite it whole to change that"
            )

    def _write(
        self, staged: StagedWrite, rows: DataFrame, rebalance: bool, **options: object
    ) -> None:
        output_df = rebalance_for_write(rows, self.partition_by) if rebalance else rows
        staged.write(output_df, self.file_format, self.partition_by, **options)

    def _paths(self, staged: StagedWrite, depth: int) -> list[str]:
        return (
            filesystem.list_visible(self.spark, staged.files, depth)
            if depth
            else [TABLE_ROOT]
        )

    def _publish(
        self,
        staged: StagedWrite,
        incoming: Sequence[str],
        outgoing: Sequence[str],
        schema: StructType,
    ) -> None:
        staged.plan(incoming, outgoing, schema, self.file_format)
        self._finish(staged)

    def _finish(self, staged: StagedWrite) -> None:
        manifest = staged.carry_out()
        if TABLE_ROOT in manifest.incoming:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self._enter(
            StructType.fromJson(json.loads(manifest.schema)), manifest.file_format
        )
        if specs := {
            spec for path in manifest.incoming if (spec := _partition_spec(path))
        }:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(specs)}"
            )
        self.spark.catalog.refreshTable(self.name)
        staged.mark_finished()

    def _enter(self, schema: StructType, file_format: str) -> None:
        if self.spark.catalog.tableExists(self.name):
            existing_cols = self.spark.table(self.name).columns
            if new_fields := StructType(
                [field for field in schema if field.name not in existing_cols]
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD COLUMNS ({_to_ddl(new_fields)})"
                )
            return
        filesystem.make_folder(self.spark, self.path)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({_to_ddl(schema)}) USING {file_format} "
            f"{partition_clause} LOCATION {sql_string_literal(self.path)}"
        )
        self._find_partitions()

    def _find_partitions(self) -> None:
        if self.partition_by:
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)


def register_dataset(spark: SparkSession, name: str, root: str) -> Table:
    """Register the dataset at ``root`` as an external table without copying any data.

    The format, schema and partitions are inferred. Call again to pick up new columns or partitions.
    """
    if not (layout := detect_layout(spark, root)):
        raise ValueError(f"{root} holds no data files")
    table = Table(spark, name, filesystem.qualify_path(spark, root), *layout)
    table.discover()
    return table


def sql_string_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_spec(path: str) -> str:
    """Build the PARTITION clause for a table-relative path, or an empty string if unpartitioned."""
    assignments = [
        f"{name} = {'NULL' if value == _NULL_PARTITION else sql_string_literal(unquote(value))}"
        for name, value in (
            segment.split("=", 1) for segment in path.split("/") if "=" in segment
        )
    ]
    return f"PARTITION ({', '.join(assignments)})" if assignments else ""


def _to_ddl(schema: StructType) -> str:
    return StructType(
        [StructField(field.name, field.dataType) for field in schema]
    ).toDDL()
