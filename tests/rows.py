"""Helpers for building small test tables and collecting results as plain Python values."""

import math
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake import schemas

NAN, INF = math.nan, math.inf

HOURLY_SCHEMA = "site_id string, reading_hour timestamp_ntz, avg_consumption_kw double"

# A Sunday.
START = datetime(2026, 1, 4)


def at(hours: float = 0, minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Create an Arrow table from rows and a Spark schema."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: StructType | str = schemas.READINGS,
) -> DataFrame:
    """Create a DataFrame from rows, using the readings schema by default."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_sites_df(spark: SparkSession, **regions: str | None) -> DataFrame:
    """Create a DataFrame of "home" sites from ``site_id=region`` keyword arguments."""
    sites = [(site, "home", region, 3.0, at(-1000)) for site, region in regions.items()]
    return make_df(spark, sites, schemas.SITES)


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, treating NaN values as equal."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple("NaN" if value != value else value for value in row) for row in rows
    )


def list_data_files(directory: str | Path) -> set[str]:
    """Return the relative paths of all data files under a local directory."""
    root = Path(urlparse(str(directory)).path)
    return {str(path.relative_to(root)) for path in root.rglob("part-*")}
