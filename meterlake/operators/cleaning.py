"""Validation of readings and deduplication by site and timestamp.

Only the value is validated. IDs are matched exactly, and null keys compare equal. Deduplication
uses aggregation, so any number of duplicates is combined map-side before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.load import (
    MAX_KW,
    MIN_BASE_LOAD_KW,
    MIN_KW,
    clip_lower,
    is_valid,
    reject_reason,
)
from meterlake.operators.joins import (
    enrich_with_dimension,
    fits_broadcast,
    null_safe_join,
    salted_lookup,
    union_all,
)
from meterlake.schemas import KW, READING_COLUMNS, READING_KEY, SITE, TS
from meterlake.sources.workspace import materialize


def filter_valid(
    df: DataFrame, value: str = KW, lower: float = MIN_KW, upper: float = MAX_KW
) -> DataFrame:
    """Return the rows with ``lower <= value < upper``."""
    return df.filter(is_valid(value, lower, upper))


def filter_invalid(
    df: DataFrame,
    value: str = KW,
    lower: float = MIN_KW,
    upper: float = MAX_KW,
    distinct: bool = True,
) -> DataFrame:
    """Return the rows that `filter_valid` drops, removing exact duplicates if ``distinct``."""
    rejected = df.filter(~is_valid(value, lower, upper))
    return rejected.distinct() if distinct else rejected


def filter_non_null_keys(readings: DataFrame) -> DataFrame:
    """Drop rows with a null site or timestamp, as they belong to no time series."""
    return readings.filter(F.col(SITE).isNotNull() & F.col(TS).isNotNull())


def dedup_lowest(
    df: DataFrame, keys: Sequence[str] = READING_KEY, value: str = KW
) -> DataFrame:
    """Keep the row with the lowest value per key, nulls last. Other columns break ties."""
    other_cols = [name for name in df.columns if name not in (*keys, value)]
    if not other_cols:
        return df.groupBy(*keys).agg(F.min(value).alias(value)).select(df.columns)
    lowest = F.min(F.struct(F.isnull(value).alias("is_missing"), value, *other_cols))
    return (
        df.groupBy(*keys)
        .agg(lowest.alias("row"))
        .select(*keys, "row.*")
        .select(df.columns)
    )


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str] = READING_KEY,
    versions: Sequence[str] = ("ingested_at",),
    value: str = KW,
    count_as: str | None = None,
) -> DataFrame:
    """Keep the latest row per key, ordering by the ``versions`` columns with nulls as oldest.

    Ties resolve to the lowest value, with NaN after all numbers and nulls last, so the result is
    independent of input order. ``count_as`` names an optional column with each key's row count.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *versions)]
    tiebreaker = F.struct(F.isnotnull(value), ~F.isnan(value), -F.col(value)).alias(
        "lowness"
    )
    latest = F.max(F.struct(*versions, tiebreaker, *other_cols)).alias("row")
    count_cols = [count_as] if count_as else []
    grouped = df.groupBy(*keys).agg(
        latest, *[F.count("*").alias(name) for name in count_cols]
    )
    return grouped.select(*keys, "row.*", *count_cols).select(*df.columns, *count_cols)


def clean_readings(readings: DataFrame) -> DataFrame:
    """Drop null keys and invalid values, then keep the lowest value per site and timestamp."""
    return dedup_lowest(
        filter_valid(filter_non_null_keys(readings)).select(*READING_COLUMNS)
    )


def union_readings(*tables: DataFrame) -> DataFrame:
    """Union the site, timestamp and value columns of several tables."""
    return union_all([table.select(*READING_COLUMNS) for table in tables])


def dedup_layouts(layouts: Mapping[str, DataFrame]) -> DataFrame:
    """Keep the lowest valid reading per key across several tables, with its source ``layout``.

    If several layouts contain that value, the first one listed takes precedence.
    """
    return dedup_tagged(union_layouts(layouts), READING_KEY, list(layouts))


def union_layouts(layouts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the valid readings of several tables, tagging each row with its ``layout`` name."""
    return union_all(
        filter_valid(table).select(*READING_COLUMNS, F.lit(name).alias("layout"))
        for name, table in layouts.items()
    )


def dedup_tagged(
    pooled: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Keep the lowest value and its layout per key of `union_layouts`; ``names`` orders ties."""

    def layout_if_lowest(name: str) -> Column:
        layout_min = F.min(F.when(F.col("layout") == name, F.col(KW)))
        return F.when(layout_min == F.min(KW), name)

    *preferred, fallback = names
    layout = F.coalesce(*map(layout_if_lowest, preferred), F.lit(fallback))
    return pooled.groupBy(*keys).agg(F.min(KW).alias(KW), layout.alias("layout"))


def explain_rejects(readings: DataFrame) -> DataFrame:
    """Return every invalid row with its reject ``reason`` and a ``has_valid_row`` flag for its key.

    The readings are scanned twice: once to materialize the rejects, and once to look up their keys.
    If those keys are small enough to broadcast, a semi join drops all other keys first, so most of
    the table is never shuffled.
    """
    rejects = materialize(filter_invalid(readings, distinct=False), "rejects")
    reject_keys = rejects.select(*READING_KEY)
    candidates = readings
    if fits_broadcast(reject_keys):
        candidates = null_safe_join(
            readings, F.broadcast(reject_keys), READING_KEY, "left_semi"
        )
    has_mixed_validity = F.bool_or(is_valid(KW)) & F.bool_or(~is_valid(KW))
    keys_with_valid_row = (
        candidates.groupBy(*READING_KEY)
        .agg(has_mixed_validity.alias("found"))
        .filter("found")
    )
    return salted_lookup(rejects, keys_with_valid_row, READING_KEY).select(
        *readings.columns,
        reject_reason(KW).alias("reason"),
        F.isnotnull("found").alias("has_valid_row"),
    )


def clip_readings(
    readings: DataFrame,
    sites: DataFrame,
    floor_kw: float = MIN_KW,
    base_floor_kw: float = MIN_BASE_LOAD_KW,
) -> DataFrame:
    """Clip readings and their site's base load to a lower bound instead of dropping them."""
    base_loads = sites.select(
        SITE, clip_lower("base_load_kw", base_floor_kw).alias("base_load_kw")
    )
    was_clipped = F.coalesce(F.col(KW) < floor_kw, F.lit(False))
    return enrich_with_dimension(readings, base_loads).withColumns(
        {KW: clip_lower(KW, floor_kw), "was_clipped": was_clipped}
    )
