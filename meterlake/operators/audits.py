"""Data quality audits that reconcile row counts and compare sources of readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import (
    ONE_HOUR,
    date_parts,
    truncate_time,
    timestamp_ntz_lit,
)
from meterlake.functions.load import is_valid
from meterlake.operators.cleaning import (
    dedup_latest,
    filter_non_null_keys,
    filter_valid,
    union_readings,
)
from meterlake.operators.hourly import clean_and_aggregate_hourly
from meterlake.operators.joins import null_safe_lookup, union_all, with_site_columns
from meterlake.operators.keys import normalize_feed
from meterlake.schemas import (
    DATE,
    DATE_PARTS,
    HOUR,
    HOUR_KEY,
    KW,
    LOAD,
    READING_KEY,
    SITE,
    TS,
)
from meterlake.sources.workspace import materialize


def partition_counts(
    df: DataFrame, partition_cols: Sequence[str] = DATE_PARTS
) -> DataFrame:
    """Count rows as ``nb_rows`` per partition, or overall if ``partition_cols`` is empty."""
    return df.groupBy(*partition_cols).agg(F.count("*").alias("nb_rows"))


def partition_summary(
    readings: DataFrame, partition_cols: Sequence[str] = DATE_PARTS
) -> DataFrame:
    """Return the row count, distinct site count, and first and last timestamp per partition."""
    return readings.groupBy(*partition_cols).agg(
        F.count("*").alias("nb_rows"),
        F.count_distinct(SITE).alias("nb_sites"),
        F.min(TS).alias("first_ts"),
        F.max(TS).alias("last_ts"),
    )


def reconcile_row_counts(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Count invalid, duplicate and clean raw rows per day, and the rows in downstream layers.

    The clean and rejected tables together hold fewer rows than the input, because dropped
    duplicates go to neither and identical rejects are deduplicated. This explains the difference.

    The readings are scanned once. A site's valid quarter-hour readings are pre-aggregated to one
    row per hour before the shuffle, with a bitmask of the quarters present.
    """
    on_quarter = F.coalesce(truncate_time(TS, "minute", 15) == F.col(TS), F.lit(False))
    flagged = readings.withColumns(
        {"is_valid": is_valid(KW), "is_usual": on_quarter & is_valid(KW)}
    )
    valid = F.col("is_valid")
    regular = F.col("is_usual")
    quarter = F.when(regular, F.floor(F.minute(TS) / 15).cast("int")).otherwise(0)
    partial_counts = flagged.groupBy(
        SITE,
        truncate_time(TS).alias(HOUR),
        valid,
        F.when(~regular, F.col(TS)),
        F.when(~valid, F.struct(readings.drop(*READING_KEY).columns)),
    ).agg(
        F.count("*").alias("nb_rows"),
        F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), quarter))).alias(
            "nb_times"
        ),
    )

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    hourly_counts = partial_counts.groupBy(*HOUR_KEY).agg(
        F.sum("nb_rows").alias("nb_raw"),
        sum_if("nb_rows", ~valid).alias("nb_invalid"),
        F.count_if(~valid).alias("nb_rejected"),
        sum_if("nb_times", valid).alias("nb_clean"),
    )
    enriched = with_site_columns(
        hourly_counts, sites.withColumn("listed", F.lit(1)), "listed"
    )
    daily_counts = enriched.groupBy(F.to_date(HOUR).alias(DATE)).agg(
        *[F.sum(name).alias(name) for name in ("nb_raw", "nb_invalid", "nb_rejected")],
        (F.sum("nb_raw") - F.sum("nb_invalid") - F.sum("nb_clean")).alias(
            "nb_duplicates"
        ),
        F.sum("nb_clean").alias("nb_clean"),
        sum_if("nb_clean", F.isnull("listed")).alias("nb_unlisted"),
        F.count_if(F.col("nb_clean") > 0).alias("nb_hourly"),
    )
    return daily_counts.withColumns(date_parts(DATE)).select(
        *DATE_PARTS, *daily_counts.drop(DATE).columns
    )


def find_conflicting_duplicates(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Find keys with conflicting valid values, and flag where the lowest and latest differ.

    Updates are treated as newer than all ``readings``; ties resolve to the lowest value.
    """
    combined = filter_valid(filter_non_null_keys(union_readings(readings, updates)))
    key_stats = combined.groupBy(*READING_KEY).agg(
        F.count("*").alias("nb_rows"),
        F.min(KW).alias("lowest_kw"),
        F.max(KW).alias("highest_kw"),
    )
    lowest = F.col("lowest_kw")
    highest = F.col("highest_kw")
    conflicts = materialize(key_stats.filter(lowest < highest), "conflicts")

    # A distinct count would shuffle every reading twice, and only a key with more than two rows
    # can have a value strictly between its min and max.
    intermediate_values = (
        null_safe_lookup(combined, conflicts.filter(F.col("nb_rows") > 2), READING_KEY)
        .filter((F.col(KW) > lowest) & (F.col(KW) < highest))
        .select(*READING_KEY, F.col(KW).alias("between_kw"))
        .distinct()
    )
    latest = dedup_latest(filter_valid(filter_non_null_keys(updates))).select(
        *READING_KEY, KW
    )
    return (
        union_all([conflicts, intermediate_values, latest])
        .groupBy(*READING_KEY)
        .agg(
            F.max("nb_rows").alias("nb_rows"),
            (F.count("between_kw") + 2).alias("nb_values"),
            F.min(lowest).alias("lowest_kw"),
            F.max(highest).alias("highest_kw"),
            F.coalesce(F.max(KW), F.min(lowest)).alias("latest_kw"),
        )
        .filter(F.isnotnull("nb_rows"))
        .withColumn("rules_differ", F.col("latest_kw") != lowest)
    )


def audit_site_registry(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Classify each site in either table as active, silent or unlisted, with reading statistics."""
    # For a site installed at midnight, daily counts are enough to count pre-installation rows.
    # Exact timestamps are compared only on the install day of sites installed at other times.
    install_day = F.to_date("install_date")
    intraday_installs = sites.filter(
        F.col("install_date") > install_day.cast("timestamp_ntz")
    ).select(SITE, install_day.alias(DATE), F.col("install_date").alias("split_at"))
    period_stats = (
        null_safe_lookup(
            readings.withColumn(DATE, F.to_date(TS)), intraday_installs, [SITE, DATE]
        )
        .groupBy(SITE, DATE, (F.col(TS) < F.col("split_at")).alias("before_split"))
        .agg(
            F.count("*").alias("nb_rows"),
            F.min(TS).alias("first_ts"),
            F.max(TS).alias("last_ts"),
        )
    )
    registry = sites.select(SITE, "region", "install_date", F.lit(True).alias("listed"))
    status = (
        F.when(F.isnull("listed"), "unlisted")
        .when(F.isnull("nb_rows"), "silent")
        .otherwise("active")
    )
    nb_before_install = F.when(
        F.col("last_ts") < F.col("install_date"), F.col("nb_rows")
    ).otherwise(0)
    return (
        period_stats.join(registry, SITE, "full")
        .groupBy(SITE, status.alias("status"), "region")
        .agg(
            F.coalesce(F.sum("nb_rows"), F.lit(0)).alias("nb_rows"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum(nb_before_install).alias("nb_before_install"),
        )
    )


def compare_feed_with_batch(feed: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare the live feed's load with the batch load for each site-hour in the feed.

    The feed covers a much shorter period, so the batch scan is limited to its time range.
    """
    valid_feed = filter_valid(filter_non_null_keys(normalize_feed(feed)))
    min_ts, max_ts = feed.agg(
        F.min(TS).cast("string"), F.max(TS).cast("string")
    ).first()
    if min_ts is not None:
        margin = F.lit(ONE_HOUR)
        readings = readings.filter(
            F.col(TS).between(
                timestamp_ntz_lit(min_ts) - margin, timestamp_ntz_lit(max_ts) + margin
            )
        )

    def aggregate_source(df: DataFrame, source: str) -> DataFrame:
        renames = {LOAD: f"{source}_kw", "nb_readings": f"nb_{source}"}
        return (
            clean_and_aggregate_hourly(df)
            .select(*HOUR_KEY, *renames)
            .withColumnsRenamed(renames)
        )

    return (
        aggregate_source(valid_feed, "feed")
        .join(aggregate_source(readings, "batch"), list(HOUR_KEY), "left")
        .fillna(0, ["nb_batch"])
        .withColumn("feed_ratio", F.try_divide("feed_kw", "batch_kw"))
    )
