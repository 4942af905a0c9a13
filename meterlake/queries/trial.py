"""Temporary lakes and raw zones for running jobs against a directory of input tables."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from meterlake.plans.bronze import land_raw_zone
from meterlake.plans.lake import Lake
from meterlake.sources import filesystem
from meterlake.sources.dataset import READINGS, SITES, InputTable
from meterlake.sources.tables import Table
from meterlake.sources.workspace import create_work_dir, temporary_folder


def create_temp_lake(spark: SparkSession, **options) -> Lake:
    """Create an isolated lake with a unique directory and database."""
    return Lake(
        spark,
        create_work_dir(spark, "lake"),
        f"meterlake_{uuid.uuid4().hex[:16]}",
        **options,
    )


def link_input_table(table: Table, source: InputTable, data_dir: str) -> None:
    """Register ``table`` as an external table over the files of ``source``.

    Writes still go to the table's own directory, so they cannot overwrite the input.
    """
    path = filesystem.qualify_path(table.spark, source.path(data_dir))
    table.spark.catalog.createTable(table.name, path, "parquet", source.schema)


def create_lake_with_bronze(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake whose bronze tables point to the input readings and sites without copying."""
    lake = create_temp_lake(spark)
    link_input_table(lake.bronze_readings, READINGS, data_dir)
    link_input_table(lake.bronze_sites, SITES, data_dir)
    return lake


@contextmanager
def raw_zone(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield the path of a temporary raw zone with date-partitioned readings and the site table."""
    with temporary_folder(spark, "raw") as raw_root:
        land_raw_zone(
            READINGS.read(spark, data_dir), SITES.read(spark, data_dir), raw_root
        )
        yield raw_root
