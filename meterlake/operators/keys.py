"""Conform rows from other sources to the reading schema and normalize their join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import TimestampLike, step_timestamp, timestamp_ntz_lit
from meterlake.functions.columns import ColumnOrName, as_column
from meterlake.functions.site_ids import canonical_site_id, format_site_id
from meterlake.operators.joins import enrich_with_dimension
from meterlake.schemas import KW, SITE, TS


def select_readings(
    df: DataFrame,
    key: ColumnOrName = SITE,
    ts: ColumnOrName = TS,
    value: ColumnOrName = KW,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns, then site, timestamp and value, from a batch or stream."""
    return df.select(
        *keep,
        as_column(key).cast("string").alias(SITE),
        as_column(ts).cast("timestamp_ntz").alias(TS),
        as_column(value).cast("double").alias(KW),
    )


def normalize_feed(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert live messages to readings, padding site IDs to match the site registry."""
    return select_readings(feed, key=canonical_site_id(SITE), keep=keep)


def flag_registered_sites(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``is_listed``, which is true if the row's site exists in the site registry."""
    joined = enrich_with_dimension(
        readings, sites.select(SITE, F.lit(True).alias("found"))
    )
    return joined.select(*readings.columns, F.isnotnull("found").alias("is_listed"))


def rebuild_keys(
    indexed: DataFrame,
    origin: TimestampLike,
    step_minutes: int = 15,
    max_step: int = 1_000_000,
) -> DataFrame:
    """Fill null IDs and timestamps from ``site_idx`` and ``ts_idx`` (steps since ``origin``).

    Existing IDs and timestamps are preserved, and flagged if they conflict with their index. A
    negative index, or a step above ``max_step``, is treated as corrupt and ignored.
    """
    valid_step = F.when(F.col("ts_idx").between(0, max_step), F.col("ts_idx"))
    derived_id = format_site_id("site_idx")
    derived_ts = step_timestamp(timestamp_ntz_lit(origin), valid_step, step_minutes)
    return indexed.select(
        F.coalesce(SITE, derived_id).alias(SITE),
        F.coalesce(TS, derived_ts).alias(TS),
        KW,
        F.coalesce(F.col(SITE) != derived_id, F.lit(False)).alias("id_conflict"),
        F.coalesce(F.col(TS) != derived_ts, F.lit(False)).alias("ts_conflict"),
    )
