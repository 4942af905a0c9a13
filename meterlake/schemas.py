"""Column names and explicit schemas for the input tables.

Timestamps are timezone-naive and represent UTC. Loads are power in kW, so they are averaged over
time.
"""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SITE = "site_id"
TS = "reading_ts"
KW = "consumption_kw"
HOUR = "reading_hour"
DATE = "reading_date"
LOAD = "avg_consumption_kw"
PEAK = "peak_consumption_kw"

READING_KEY = (SITE, TS)
READING_COLUMNS = (SITE, TS, KW)
HOUR_KEY = (SITE, HOUR)
DATE_PARTS = ("year", "month", "day")

READINGS = StructType(
    [
        StructField(SITE, StringType()),
        StructField(TS, TimestampNTZType()),
        StructField(KW, DoubleType()),
    ]
)

UPDATES = StructType([*READINGS, StructField("ingested_at", LongType())])

INDEXED_READINGS = StructType(
    [
        *READINGS,
        StructField("site_idx", LongType()),
        StructField("base_load_kw", DoubleType()),
        StructField("ts_idx", LongType()),
    ]
)

FEED = StructType(
    [
        StructField("message_id", LongType()),
        StructField("arrived_ts", TimestampNTZType()),
        *READINGS,
    ]
)

SITES = StructType(
    [
        StructField(SITE, StringType()),
        StructField("site_type", StringType()),
        StructField("region", StringType()),
        StructField("base_load_kw", DoubleType()),
        StructField("install_date", TimestampNTZType()),
    ]
)
