"""Staged table writes: write new files next to the table, then commit them by renaming.

The table is untouched until staging completes, so a failed write changes nothing. A manifest is
written before the commit starts and every commit step is idempotent, so the next writer can finish
an interrupted commit. Replaced files are never deleted. They are moved to ``.retired`` next to
the table, which should have a retention policy.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake.sources import filesystem
from meterlake.sources.folders import bounded_task_size

# Table-relative path that refers to the entire table.
TABLE_ROOT = "."

_PLANNED, _FINISHED = "_PLANNED", "_FINISHED"


class CommitManifest(NamedTuple):
    """The paths that a commit adds and removes, and the schema and format of the new files."""

    incoming: Sequence[str]
    outgoing: Sequence[str]
    schema: str
    file_format: str


class StagedWrite:
    """A staging directory for new data files, located next to the table at ``table_path``."""

    def __init__(self, spark: SparkSession, table_path: str, name: str):
        self.spark, self.table_path = spark, table_path
        self.folder = f"{_sibling_path(table_path, '.drafts')}/{name}"
        self.files = f"{self.folder}/files"
        self._retired = f"{_sibling_path(table_path, '.retired')}/{name}"

    def write(
        self,
        rows: DataFrame,
        file_format: str,
        partition_by: Sequence[str],
        **options: object,
    ) -> None:
        """Append rows to staging, preserving their order if ``maxRecordsPerFile`` is set."""
        partition_cols = list(partition_by) or None
        with bounded_task_size(
            rows.sparkSession, keep_order="maxRecordsPerFile" in options
        ):
            rows.write.save(
                self.files, file_format, "append", partition_cols, **options
            )

    def write_except(
        self,
        rows: DataFrame,
        flag_col: str,
        file_format: str,
        partition_by: Sequence[str],
    ) -> DataFrame:
        """Initialize staging with the rows where ``flag_col`` is false and return the flagged rows.

        The input is computed once, without a shuffle.
        """
        split_dir = f"{self.folder}/split"
        with bounded_task_size(rows.sparkSession):
            rows.write.save(
                split_dir, file_format, partitionBy=[flag_col, *partition_by]
            )
        for value in ("false", "true"):
            filesystem.make_folder(self.spark, f"{split_dir}/{flag_col}={value}")
        filesystem.move(self.spark, f"{split_dir}/{flag_col}=false", self.files)
        return self.spark.read.load(
            f"{split_dir}/{flag_col}=true", file_format, rows.drop(flag_col).schema
        )

    def plan(
        self,
        incoming: Sequence[str],
        outgoing: Sequence[str],
        schema: StructType,
        file_format: str,
    ) -> None:
        """Finish staging by writing the manifest. After this, the commit must be completed."""
        manifest = CommitManifest(incoming, outgoing, schema.json(), file_format)
        filesystem.create_text(
            self.spark, f"{self.folder}/{_PLANNED}", json.dumps(manifest)
        )

    def carry_out(self) -> CommitManifest:
        """Apply the commit's remaining renames and return its manifest."""
        spark = self.spark
        manifest = CommitManifest(
            *json.loads(filesystem.read_text(spark, f"{self.folder}/{_PLANNED}"))
        )
        for path in manifest.incoming:
            if filesystem.exists(spark, f"{self.files}/{path}"):
                self._retire(path)
                filesystem.move(
                    spark, f"{self.files}/{path}", f"{self.table_path}/{path}"
                )
        for path in set(manifest.outgoing) - set(manifest.incoming):
            self._retire(path)
        return manifest

    def mark_finished(self) -> None:
        """Mark the commit as fully applied to both the table and its catalog entry."""
        filesystem.move(
            self.spark, f"{self.folder}/{_PLANNED}", f"{self.folder}/{_FINISHED}"
        )

    def is_under_way(self) -> bool:
        """Return whether the commit is pending, i.e. planned but not finished."""
        return filesystem.exists(self.spark, f"{self.folder}/{_PLANNED}")

    def _retire(self, path: str) -> None:
        if filesystem.exists(self.spark, f"{self.table_path}/{path}"):
            filesystem.move(
                self.spark, f"{self.table_path}/{path}", f"{self._retired}/{path}"
            )


@contextmanager
def new_draft(spark: SparkSession, table_path: str) -> Iterator[StagedWrite]:
    """Yield a new staged write and delete its directory on exit, unless its commit is pending."""
    name = f"{datetime.now(timezone.utc):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:12]}"
    staged = StagedWrite(spark, table_path, name)
    try:
        yield staged
    finally:
        if not staged.is_under_way():
            fs, jvm_path = filesystem.hadoop_path(spark, staged.folder)
            fs.delete(jvm_path, True)


def list_pending_commits(spark: SparkSession, table_path: str) -> list[StagedWrite]:
    """Return the table's staged writes whose commit has started but not finished, oldest first."""
    names = filesystem.list_names(spark, _sibling_path(table_path, ".drafts"))
    return [
        staged
        for name in names
        if (staged := StagedWrite(spark, table_path, name)).is_under_way()
    ]


def _sibling_path(table_path: str, sibling_dir: str) -> str:
    parent, _, name = table_path.rstrip("/").rpartition("/")
    return f"{parent}/{sibling_dir}/{name}"
