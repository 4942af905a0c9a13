"""Gold layer: the hourly table for reporting and the feature table for forecasting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import date_parts, truncate_time
from meterlake.operators.cleaning import filter_valid
from meterlake.operators.features import HISTORY_ROWS, add_forecast_features
from meterlake.operators.hourly import hourly_by_day, clean_and_aggregate_hourly
from meterlake.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    null_safe_join,
    union_all,
    with_site_columns,
)
from meterlake.plans.lake import BY_REGION, Lake
from meterlake.schemas import DATE_PARTS, HOUR, HOUR_KEY, LOAD, PEAK, SITE, TS
from meterlake.sources.folders import bounded_task_size, has_many_partitions
from meterlake.sources.tables import Table
from meterlake.sources.upsert import merge_by_file, replace_groups
from meterlake.sources.workspace import materialize

HOURLY_COLUMNS = (SITE, "site_type", "region", HOUR, LOAD, PEAK, "nb_readings")

# Initial number of date partitions to read on each side of an update, and its growth factor.
_FIRST_REACH, _WIDENING = 2, 8


def nullify_empty_region(rows: DataFrame) -> DataFrame:
    """Convert empty regions to null, because partition directories cannot distinguish the two."""
    return rows.withColumn("region", F.nullif("region", F.lit("")))


def hourly_from_silver(
    lake: Lake, clean: DataFrame, by_site: bool = False
) -> DataFrame:
    """Aggregate silver readings into hourly table rows, co-located by site if ``by_site``."""
    partition_by = lake.gold_hourly.partition_by
    date_cols = {
        name: part for name, part in date_parts(HOUR).items() if name in partition_by
    }
    return nullify_empty_region(hourly_by_day(clean, by_site=by_site)).withColumns(
        date_cols
    )


def hourly_from_raw(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute hourly table rows directly from raw readings, without writing intermediate layers."""
    hourly = clean_and_aggregate_hourly(readings, keep_null_keys=True)
    enriched = with_site_columns(hourly, sites, "site_type", "region")
    return nullify_empty_region(enriched).select(*HOURLY_COLUMNS)


def features_from_raw(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute feature table rows directly from raw readings."""
    return add_forecast_features(hourly_from_raw(readings, sites))


def _replace(table: Table, rows: DataFrame, source: DataFrame) -> None:
    """Overwrite the table, rebalancing the rows first if needed.

    Each task can write a file to every region, or to a few weeks of dates, without a shuffle.
    """
    needs_rebalance = table.partition_by != BY_REGION
    if table.partition_by == DATE_PARTS:
        needs_rebalance = has_many_partitions(source, DATE_PARTS)
    table.overwrite(rows, rebalance=needs_rebalance)


def write_hourly(lake: Lake) -> None:
    """Rebuild the hourly table from silver."""
    clean = lake.silver_readings.read()
    _replace(lake.gold_hourly, hourly_from_silver(lake, clean), clean)


def build_gold(lake: Lake) -> None:
    """Rebuild both gold tables, reading silver once and shuffling only at site-day granularity.

    The feature table contains every hourly row, so it is written first and the hourly table is
    copied from it. This avoids shuffling individual hours to compute the features.
    """
    clean = lake.silver_readings.read()
    hourly = hourly_from_silver(lake, clean, by_site=True)
    _replace(lake.gold_features, add_forecast_features(hourly), clean)
    features = lake.gold_features.read()
    _replace(lake.gold_hourly, features.select(hourly.columns), features)


def refresh_gold(lake: Lake, updates: DataFrame) -> None:
    """Incrementally refresh both gold tables after ``updates`` have been merged into silver.

    Only updated site-hours are reaggregated, from their silver date partitions. Features are
    computed from the surrounding rows and written for those hours and for rows whose lookback
    window includes them. Unchanged files are not rewritten. The refresh is idempotent and matches
    a full rebuild.

    If the updated hours are too many to broadcast, filtering on them would shuffle the stored rows
    several times. Date-partitioned gold tables then refresh whole days for the updated sites
    instead, without rewriting unchanged partitions.
    """
    is_date_partitioned = (
        lake.gold_hourly.partition_by == lake.gold_features.partition_by == DATE_PARTS
    )
    with bounded_task_size(lake.spark):
        updated_hours = (
            filter_valid(updates).select(SITE, truncate_time(TS).alias(HOUR)).distinct()
        )
        updated_hours = materialize(updated_hours, "updated-hours")
        if is_date_partitioned and not fits_broadcast(updated_hours):
            _refresh_days(
                lake, _distinct_site_days(updated_hours.withColumns(date_parts(HOUR)))
            )
        else:
            _refresh_features(lake, _refresh_hours(lake, updated_hours))


def _refresh_days(lake: Lake, updated_days: DataFrame) -> None:
    """For the updated sites, replace the updated days' hourly rows and the affected features."""
    hourly = lake.gold_hourly
    sites = broadcast_if_small(
        materialize(updated_days.select(SITE).distinct(), "updated-sites")
    )

    def read_updated_sites(table: Table, days: DataFrame) -> DataFrame:
        return null_safe_join(
            table.read_partitions_of(days), sites, [SITE], "left_semi"
        )

    clean = read_updated_sites(lake.silver_readings, updated_days)
    replace_groups(hourly, hourly_from_silver(lake, clean), sites)

    affected_days = materialize(_find_affected_days(hourly, updated_days), "due-days")
    context_rows = read_updated_sites(
        hourly,
        _expand_site_days(
            hourly, _distinct_site_days(read_updated_sites(hourly, affected_days))
        ),
    )
    features = add_forecast_features(context_rows)
    features = null_safe_join(
        features, broadcast_if_small(affected_days), DATE_PARTS, "left_semi"
    )
    replace_groups(lake.gold_features, features, sites)


def _distinct_site_days(rows: DataFrame) -> DataFrame:
    return materialize(rows.select(SITE, *DATE_PARTS).distinct(), "site-days")


def _find_affected_days(hourly: Table, updated_days: DataFrame) -> DataFrame:
    """Return the days with a row whose lookback window overlaps an updated day of the same site."""
    context_rows = hourly.read_partitions_of(_expand_site_days(hourly, updated_days))
    markers = updated_days.withColumn("is_updated", F.lit(True))
    days = null_safe_join(
        context_rows.groupBy(updated_days.columns).count(),
        markers,
        updated_days.columns,
        "left",
    )
    running_window = Window.partitionBy(SITE).orderBy(*DATE_PARTS)
    days = days.withColumn("end", F.sum("count").over(running_window))
    last_updated_row = F.max(F.when(F.col("is_updated"), F.col("end"))).over(
        running_window
    )
    days = days.withColumn(
        "rows_between", F.col("end") - F.col("count") - last_updated_row
    )
    return (
        days.filter(F.col("rows_between") < HISTORY_ROWS).select(*DATE_PARTS).distinct()
    )


def _refresh_hours(lake: Lake, updated_hours: DataFrame) -> DataFrame:
    """Reaggregate the given site-hours, upsert them into the hourly table and return them."""
    keys = broadcast_if_small(updated_hours)
    readings = lake.silver_readings.read_partitions_of(
        updated_hours.withColumns(date_parts(HOUR))
    )
    clean = null_safe_join(
        readings.withColumn(HOUR, truncate_time(TS)), keys, HOUR_KEY, "left_semi"
    )
    refreshed_hours = materialize(
        hourly_from_silver(lake, clean.drop(HOUR)), "fresh-hours"
    )
    merge_by_file(lake.gold_hourly, refreshed_hours, HOUR_KEY)
    return refreshed_hours


def _refresh_features(lake: Lake, refreshed_hours: DataFrame) -> None:
    """Recompute and upsert the features affected by the refreshed hours.

    To avoid a join, those hours are flagged within the shuffle that the features already require.
    """
    markers = refreshed_hours.select(*HOUR_KEY, F.lit(True).alias("mark"))
    hour_window = Window.partitionBy(SITE).orderBy(HOUR).rangeBetween(0, 0)
    combined = union_all(
        [_read_context_rows(lake.gold_hourly, refreshed_hours), markers]
    )
    flagged = combined.withColumn("is_updated", F.bool_or("mark").over(hour_window))
    features = add_forecast_features(flagged.filter(F.isnull("mark")).drop("mark"))
    lookback_window = (
        Window.partitionBy(SITE).orderBy(HOUR).rowsBetween(-HISTORY_ROWS, 0)
    )
    changed = features.withColumn(
        "is_updated", F.bool_or("is_updated").over(lookback_window)
    )
    merge_by_file(
        lake.gold_features, changed.filter("is_updated").drop("is_updated"), HOUR_KEY
    )


def _read_context_rows(hourly: Table, refreshed_hours: DataFrame) -> DataFrame:
    """Read each refreshed hour with at least `HISTORY_ROWS` rows of its site on either side."""
    site_partitions = refreshed_hours.select(SITE, *hourly.partition_by).distinct()
    if hourly.partition_by == DATE_PARTS:
        site_partitions = _expand_site_days(hourly, site_partitions)
    return _read_site_partitions(hourly, site_partitions)


def _read_site_partitions(hourly: Table, site_partitions: DataFrame) -> DataFrame:
    """Read the rows for the given (site, partition) pairs."""
    site_partitions = materialize(site_partitions, "site-partitions")
    stored = hourly.read_partitions_of(site_partitions)
    return null_safe_join(
        stored,
        broadcast_if_small(site_partitions),
        site_partitions.columns,
        "left_semi",
    )


def _expand_site_days(hourly: Table, site_days: DataFrame) -> DataFrame:
    """Add neighboring days to each site-day, widening only the ranges that still lack enough rows.

    Distance is measured in existing date partitions, with the null date first. Counting a site's
    rows reads only the IDs, and the search stops at the table's first and last partition.
    """
    day_no = F.row_number().over(Window.orderBy(*DATE_PARTS)).alias("day_no")
    date_index = materialize(
        hourly.partitions().select(*DATE_PARTS, day_no), "stored-days"
    )
    date_index, num_days = broadcast_if_small(date_index), date_index.count()
    numbered = null_safe_join(site_days, date_index, DATE_PARTS)
    pending = numbered.select(SITE, F.col("day_no").alias("centre"))
    centre = F.col("centre")
    radius = _FIRST_REACH
    expansions = []

    def has_enough_rows(condition: Column) -> Column:
        return (
            F.sum(F.when(condition, F.zeroifnull("count")).otherwise(0)) >= HISTORY_ROWS
        )

    while True:
        first = F.greatest(centre - radius, F.lit(1))
        last = F.least(centre + radius, F.lit(num_days))
        neighbors = pending.withColumn("day_no", F.explode(F.sequence(first, last)))
        neighbors = neighbors.join(date_index, "day_no")
        expansions.append(neighbors.select(site_days.columns).distinct())
        if radius >= num_days:
            break
        counts = (
            _read_site_partitions(hourly, expansions[-1])
            .groupBy(site_days.columns)
            .count()
        )
        lookback_done = (first == 1) | has_enough_rows(F.col("day_no") < centre)
        lookahead_done = (last == num_days) | has_enough_rows(F.col("day_no") > centre)
        grouped = null_safe_join(neighbors, counts, site_days.columns, "left").groupBy(
            SITE, "centre"
        )
        pending = grouped.agg(
            (lookback_done & lookahead_done).alias("is_served")
        ).filter("NOT is_served")
        pending = materialize(pending, "lacking")
        radius = radius * _WIDENING
        if pending.isEmpty():
            break
    return union_all(expansions).distinct()
