"""Per-meter time series analysis: gaps, fault detection and load profiles."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.base_load import estimate_base_load
from meterlake.operators.clustering import cluster_load_shapes
from meterlake.operators.faults import find_spikes, find_stuck_runs
from meterlake.operators.features import add_history
from meterlake.operators.gaps import fill_gaps, find_gaps, compute_grid_coverage
from meterlake.operators.hourly import clean_and_aggregate_hourly
from meterlake.operators.joins import with_site_columns
from meterlake.operators.profiles import fit_daily_harmonic
from meterlake.schemas import HOUR_KEY, LOAD
from meterlake.sources.dataset import READINGS, SITES


def time_grid_coverage(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-12-25",
    days: int = 14,
    step_minutes: int = 60,
) -> DataFrame:
    """Count total and valid rows for every registered site and time slot.

    Empty slots have zero counts, so the result includes meters that never reported, which
    aggregating the readings alone would miss.
    """
    readings = READINGS.read(spark, data_dir)
    sites = SITES.read(spark, data_dir)
    return compute_grid_coverage(readings, sites, start, days, step_minutes)


def forecast_features_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and a rolling mean over time-based windows, so missing hours do not shift them.

    A lag is null when the lagged hour has no data. ``nb_history_hours`` counts how many of the
    previous 24 hours contribute to the mean.
    """
    hourly = clean_and_aggregate_hourly(READINGS.read(spark, data_dir))
    return add_history(hourly.select(*HOUR_KEY, LOAD), by="time")


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than an hour for each meter and count the invalid rows within them.

    A gap spans two consecutive clean readings. Invalid rows within it indicate a faulty meter;
    their absence indicates a lost connection.
    """
    return find_gaps(READINGS.read(spark, data_dir))


def fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps of up to a day in the hourly loads, so row-based lags correspond to hours.

    ``is_filled`` flags the interpolated hours. Longer gaps are left unfilled because linear
    interpolation is not meaningful over them.
    """
    return fill_gaps(clean_and_aggregate_hourly(READINGS.read(spark, data_dir)))


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid readings that are at least four times the site's median for that hour of day.

    The fixed 500 kW threshold is too high to catch residential spikes. The median is robust to the
    spikes themselves, and grouping by hour of day accounts for daily seasonality.
    """
    return find_spikes(READINGS.read(spark, data_dir))


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive identical readings from a meter.

    A stuck meter sends plausible values, so it can only be detected by their repetition.
    """
    return find_stuck_runs(READINGS.read(spark, data_dir))


def robust_base_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's sigma-clipped mean load alongside its registered base load.

    Values more than three standard deviations from the mean are dropped, for up to ten iterations,
    because large outliers mask smaller ones.
    """
    estimates = estimate_base_load(READINGS.read(spark, data_dir))
    return with_site_columns(estimates, SITES.read(spark, data_dir), "base_load_kw")


def fit_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a base load and a daily harmonic to each site's hourly loads by least squares.

    The sine and cosine coefficients determine the amplitude and phase, for comparison with the
    standard profile.
    """
    return fit_daily_harmonic(
        clean_and_aggregate_hourly(READINGS.read(spark, data_dir))
    )


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites into five clusters by their normalized daily load curves.

    Sites with a large ``sq_distance`` fit no cluster well. A site clustered with sites of another
    type may be misclassified in the site reference table.
    """
    return cluster_load_shapes(
        clean_and_aggregate_hourly(READINGS.read(spark, data_dir))
    )
