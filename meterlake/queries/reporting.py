"""Dashboard and monitoring metrics."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import reports, sketches
from meterlake.operators.hourly import clean_and_aggregate_hourly
from meterlake.operators.joins import with_site_columns
from meterlake.operators.profiles import weekly_profile
from meterlake.operators.skew import find_frequent_keys
from meterlake.sources.dataset import READINGS, SITES


def _load_hourly_and_sites(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return clean_and_aggregate_hourly(READINGS.read(spark, data_dir)), SITES.read(
        spark, data_dir
    )


def regional_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly load curve for each region and site type.

    ``total_kw`` is the sum of the sites' hourly means. Use ``nb_sites`` to distinguish a drop in
    demand from a drop in the number of reporting meters.
    """
    return reports.regional_load_curve(*_load_hourly_and_sites(spark, data_dir))


def site_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy, peak load and the number of hours with data for each site and day.

    Missing hours contribute no energy. ``load_factor`` is mean load divided by peak load: near 1
    for a steady site, near 0 for one with short bursts.
    """
    return reports.daily_energy(
        clean_and_aggregate_hourly(READINGS.read(spark, data_dir), with_peak_ts=True)
    )


def energy_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up energy by region, site type and day, with subtotals and a grand total.

    Region and site type can be null in the data, so use ``grain`` to identify subtotal rows.
    """
    return reports.energy_rollup(*_load_hourly_and_sites(spark, data_dir))


def top_consumers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sites by energy consumption in each region.

    ``region_share`` is the site's share of its region's total energy. Ties are broken by site ID.
    """
    return reports.top_consumers(*_load_hourly_and_sites(spark, data_dir))


def regional_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's daily peak hour and coincidence factor.

    The grid must carry the regional peak, which is at most the sum of the individual site peaks.
    ``coincidence`` is the ratio of the two.
    """
    return reports.regional_peaks(*_load_hourly_and_sites(spark, data_dir))


def typical_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median load for each site type and hour of the week.

    A mean far above the median indicates that a few large sites or spikes dominate that hour.
    """
    return weekly_profile(
        with_site_columns(*_load_hourly_and_sites(spark, data_dir), "site_type")
    )


def approx_hot_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites that account for roughly 1% or more of all rows and would skew joins and windows.

    The error in ``est_rows`` is at most 0.1% of ``total_rows``. Null IDs count as one site, since
    they skew a shuffle like any other hot key.
    """
    return find_frequent_keys(READINGS.read(spark, data_dir))


def approx_load_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the readings per region and day.

    A 99th percentile near the 500 kW validation threshold means real loads may soon be rejected.
    """
    readings = READINGS.read(spark, data_dir)
    sites = SITES.read(spark, data_dir)
    return sketches.daily_load_percentiles(readings, sites)


def approx_active_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct reporting meters in each region, per day and over the trailing week.

    A daily count far below the weekly count suggests a data collection outage.
    """
    return sketches.estimate_active_sites(
        READINGS.read(spark, data_dir), SITES.read(spark, data_dir)
    )
