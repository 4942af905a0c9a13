"""Table definitions for a meter lake: raw (bronze), cleaned (silver) and hourly (gold) data."""

from urllib.parse import unquote

from pyspark.sql import SparkSession

from meterlake.forecast.store import ModelStore
from meterlake.schemas import DATE_PARTS
from meterlake.sources import filesystem
from meterlake.sources.folders import PARQUET
from meterlake.sources.tables import Table, sql_string_literal

BY_REGION = ("region",)


class Lake:
    """Defines the tables in ``database``, each stored in its own directory under ``root``.

    Gold is partitioned by region for reporting. If corrections are frequent, pass
    ``gold_partition_by=DATE_PARTS`` so that a refresh scans a few days instead of whole regions.
    Tables are written in ``file_format`` and read in their stored format.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str,
        gold_partition_by: tuple[str, ...] = BY_REGION,
        file_format: str = PARQUET,
    ):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.database = database
        self.file_format = file_format
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_string_literal(self.root)}"
        )
        # A location mismatch would make jobs read one lake by table name and write another by path.
        location = unquote(spark.catalog.getDatabase(database).locationUri)
        if filesystem.qualify_path(spark, location) != self.root:
            raise ValueError(
                f"database {database} belongs to {location}; name another one"
            )

        self.bronze_readings = self.table("bronze_readings", DATE_PARTS)
        self.bronze_sites = self.table("bronze_sites")
        self.silver_readings = self.table("silver_readings", DATE_PARTS)
        self.silver_rejected = self.table("silver_rejected")
        self.silver_rejected_updates = self.table("silver_rejected_updates")
        self.silver_corrections = self.table("silver_corrections")
        self.gold_hourly = self.table("gold_hourly", gold_partition_by)
        self.gold_features = self.table("gold_features", gold_partition_by)
        self.gold_predictions = self.table("gold_predictions", gold_partition_by)
        self.gold_alerts = self.table("gold_alerts")
        self.gold_day_ahead = self.table("gold_day_ahead", DATE_PARTS)
        self.quality_report = self.table("quality_report")
        self.backtest_errors = self.table("backtest_errors")
        self.batch_tables = [
            table for table in vars(self).values() if isinstance(table, Table)
        ]
        self.models = ModelStore(spark, f"{self.root}/models")

        # Written by the jobs in meterlake.streaming.jobs.
        self.bronze_arrivals = self.table("bronze_arrivals", (*DATE_PARTS, "run_no"))
        self.replayed_readings = self.table("replayed_readings", (*DATE_PARTS, "hour"))
        self.replayed_hourly = self.table("replayed_hourly", (*DATE_PARTS, "hour"))
        self.live_minutes = self.table("live_minutes", DATE_PARTS)
        self.live_sliding = self.table("live_sliding", DATE_PARTS)
        self.live_regions = self.table("live_regions")
        self.live_site_regions = self.table("live_site_regions")
        self.live_silences = self.table("live_silences")
        self.live_clean = self.table("live_clean", (*DATE_PARTS, "hour"))
        self.live_sites = self.table("live_sites")
        self.live_rejected = self.table("live_rejected")
        self.live_latest = self.table("live_latest", ("bucket",))
        self.live_predictions = self.table("live_predictions", DATE_PARTS)
        self.live_errors = self.table("live_errors", DATE_PARTS)

    def table(self, name: str, partition_by: tuple[str, ...] = ()) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        full_name = f"{self.database}.{name}"
        path = f"{self.root}/{name}"
        return Table(self.spark, full_name, path, partition_by, self.file_format)

    def recover(self) -> None:
        """Complete batch writes that were interrupted while committing their files."""
        for table in self.batch_tables:
            table.recover()

    def converted(self, file_format: str) -> "Lake":
        """Rewrite the batch tables in ``file_format`` and return a lake that writes that format.

        Table names, columns and partitioning are preserved. Each table remains complete throughout,
        so an interrupted conversion is safe to rerun. Streaming tables keep their original format.
        """
        gold_partition_by = self.gold_hourly.partition_by
        lake = Lake(
            self.spark, self.root, self.database, gold_partition_by, file_format
        )
        lake.recover()
        for table in filter(Table.exists, lake.batch_tables):
            table.overwrite(table.read(), rebalance=False)
        return lake

    def checkpoint(self, table: Table) -> str:
        """Return the checkpoint location for the stream that writes ``table``."""
        return f"{self.root}/checkpoints/{table.path.rsplit('/', 1)[1]}"
