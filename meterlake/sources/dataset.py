"""Input tables of the meter dataset, each stored as a Parquet file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake import schemas


@dataclass(frozen=True)
class InputTable:
    """An input table's name and declared schema."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with an explicit schema, avoiding a job to infer it from file footers."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


READINGS = InputTable("meter_readings", schemas.READINGS)
SITES = InputTable("site_reference", schemas.SITES)
UPDATES = InputTable("reading_updates", schemas.UPDATES)
INDEXED_READINGS = InputTable("indexed_readings", schemas.INDEXED_READINGS)
FEED = InputTable("meter_feed", schemas.FEED)
