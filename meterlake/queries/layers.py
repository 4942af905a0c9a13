"""Queries for silver and gold builds, incremental updates and end-to-end pipeline runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.forecast.model import BoostingParams
from meterlake.operators.cleaning import union_readings
from meterlake.operators.features import FEATURES, HISTORY_FEATURES
from meterlake.plans import gold, silver
from meterlake.plans.gate import run_quality_gate
from meterlake.plans.refresh import nightly_report, run_daily, run_nightly, table_report
from meterlake.queries.trial import (
    create_temp_lake,
    create_lake_with_bronze,
    link_input_table,
    raw_zone,
)
from meterlake.schemas import DATE_PARTS, HOUR_KEY, LOAD, PEAK, READING_COLUMNS
from meterlake.sources.dataset import INDEXED_READINGS, READINGS, SITES, UPDATES


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid readings and return one clean, enriched row per site and timestamp.

    Validation runs before deduplication, so an error code such as -1 is never kept as the lowest
    value. Readings from unregistered sites are kept with null attributes.
    """
    lake = create_lake_with_bronze(spark, data_dir)
    silver.transform_silver(lake)
    return lake.silver_readings.read().select(
        *READING_COLUMNS,
        *DATE_PARTS,
        "site_type",
        "region",
        "base_load_kw",
        "install_date"
    )


def silver_rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the distinct readings that fail validation, for auditing.

    Only the consumption value is validated. Valid rows dropped by deduplication are not included.
    """
    lake = create_temp_lake(spark)
    link_input_table(lake.bronze_readings, READINGS, data_dir)
    silver.rebuild_rejected(lake)
    return lake.silver_rejected.read()


def silver_mixed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one clean table from overlapping readings in the plain and indexed file layouts.

    The lowest value across both is kept, and ``layout`` records its source ('plain' on a tie).
    ``base_load_kw`` always comes from the site registry, never from the meter's own setting.
    """
    lake = create_lake_with_bronze(spark, data_dir)
    indexed = INDEXED_READINGS.read(spark, data_dir)
    silver.transform_layouts(
        lake, {"plain": lake.bronze_readings.read(), "indexed": indexed}
    )
    return lake.silver_readings.read().select(
        *READING_COLUMNS, "layout", "site_type", "region", "base_load_kw"
    )


def silver_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table, then upsert the corrected and late readings into it.

    A valid correction replaces the original value even if it is higher. ``ingested_at`` comes from
    the applied correction and is null for uncorrected readings.
    """
    lake = create_lake_with_bronze(spark, data_dir)
    silver.rebuild_clean(lake)
    silver.merge_updates(lake, UPDATES.read(spark, data_dir))
    return lake.silver_readings.read().select(
        *READING_COLUMNS, "ingested_at", "site_type", "region"
    )


def silver_backfill_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 1, 4),
    last_day: date = date(2026, 1, 5),
) -> DataFrame:
    """Build the clean table, then backfill a date range from the original and late readings.

    Unlike in a merge, late rows take no precedence: the lowest value is kept as usual. Partitions
    outside the range are unchanged, even if late rows exist for them.
    """
    lake = create_lake_with_bronze(spark, data_dir)
    silver.rebuild_clean(lake)
    all_readings = union_readings(
        lake.bronze_readings.read(), UPDATES.read(spark, data_dir)
    )
    silver.backfill_days(lake, all_readings, first_day, last_day)
    return lake.silver_readings.read().select(*READING_COLUMNS, "site_type", "region")


def hourly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean load, peak load and reading count per site and hour without writing tables.

    A single plan returns the same rows as the gold hourly table, for ad hoc analysis with no lake.
    """
    return gold.hourly_from_raw(
        READINGS.read(spark, data_dir), SITES.read(spark, data_dir)
    )


def gold_hourly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, then the reporting table of load per site and hour, partitioned by region.

    Each hour with clean readings is aggregated to a mean, maximum and count, which makes meters
    comparable regardless of their reporting frequency.
    """
    lake = create_lake_with_bronze(spark, data_dir)
    silver.rebuild_clean(lake)
    gold.write_hourly(lake)
    return lake.gold_hourly.read().select(*gold.HOURLY_COLUMNS)


def gold_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and both gold tables, and return the hourly rows with their five features.

    The features are hour of day, day of week, the site's load lagged by 1 and 24 rows, and its
    mean load over the preceding 24 rows.
    """
    lake = create_lake_with_bronze(spark, data_dir)
    silver.rebuild_clean(lake)
    gold.build_gold(lake)
    return lake.gold_features.read().select(*gold.HOURLY_COLUMNS, *FEATURES)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build date-partitioned gold, merge the updates into silver, and refresh gold incrementally.

    The returned features match a full rebuild, including later rows whose lags shift because an
    earlier hour was inserted.
    """
    lake = create_temp_lake(spark, gold_partition_by=DATE_PARTS)
    link_input_table(lake.bronze_readings, READINGS, data_dir)
    # The result has no site attributes, so an empty site registry is sufficient.
    lake.bronze_sites.declare(SITES.schema)
    silver.rebuild_clean(lake)
    gold.build_gold(lake)

    updates = UPDATES.read(spark, data_dir)
    silver.merge_updates(lake, updates)
    gold.refresh_gold(lake, updates)
    return lake.gold_features.read().select(
        *HOUR_KEY, LOAD, PEAK, "nb_readings", *HISTORY_FEATURES
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers and report the number of failing rows per layer and quality rule.

    Null ids, null timestamps and unknown regions are only reported. An out-of-range value or a
    duplicate key in silver or gold indicates a job failure and raises an error.
    """
    lake = create_lake_with_bronze(spark, data_dir)
    silver.rebuild_clean(lake)
    gold.write_hourly(lake)
    run_quality_gate(lake)
    return lake.quality_report.read()


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job from raw files to gold and summarise its six output tables.

    Row counts, site counts and total load let an operator quickly check that a run is complete.
    """
    lake = create_temp_lake(spark)
    with raw_zone(spark, data_dir) as raw_root:
        run_daily(lake, raw_root, run_id="first")
    return table_report(lake)


def nightly_refresh_and_train(
    spark: SparkSession, data_dir: str, size: BoostingParams = BoostingParams()
) -> DataFrame:
    """Run the nightly pipeline from raw files to a published model and report on each step.

    A step starts only after the previous one succeeds, so no model is trained on layers that
    failed the quality gate.
    """
    lake = create_temp_lake(spark)
    with raw_zone(spark, data_dir) as raw_root:
        run_nightly(lake, raw_root, "first", size)
    return nightly_report(lake, "first")
