"""Reports over site-hours, which weight sites equally regardless of reporting frequency.

An hour's mean load in kW equals its energy in kWh. A null region or site type forms its own group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.joins import null_safe_join, with_site_columns
from meterlake.schemas import DATE, HOUR, LOAD, PEAK, SITE


def _round_for_ranking(column: str) -> Column:
    """Round a sum so that floating-point error from summation order does not affect ranking."""
    return F.round(column, 6)


def regional_load_curve(hourly: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute total load per region, site type and hour, with site and reading counts."""
    return (
        with_site_columns(hourly, sites, "region", "site_type")
        .groupBy("region", "site_type", HOUR)
        .agg(
            F.sum(LOAD).alias("total_kw"),
            F.count("*").alias("nb_sites"),
            F.sum("nb_readings").alias("nb_readings"),
            F.max(LOAD).alias("max_site_kw"),
        )
    )


def daily_energy(hourly: DataFrame) -> DataFrame:
    """Compute energy, hours covered, peak reading and load factor per site and day.

    Tied peaks resolve to the earliest reading. ``hourly`` must include ``peak_ts``, which
    `clean_and_aggregate_hourly` can add.
    """
    peak = F.max(F.struct(PEAK, (-F.hour(HOUR)).alias("earliness"), "peak_ts"))
    return hourly.groupBy(SITE, F.to_date(HOUR).alias(DATE)).agg(
        F.sum(LOAD).alias("energy_kwh"),
        F.count("*").alias("nb_hours"),
        peak[PEAK].alias("peak_kw"),
        peak["peak_ts"].alias("peak_ts"),
        F.try_divide(F.sum(LOAD) / F.count("*"), peak[PEAK]).alias("load_factor"),
    )


def energy_rollup(hourly: DataFrame, sites: DataFrame) -> DataFrame:
    """Roll up energy by region, site type and day; ``grain`` identifies the aggregation level."""
    site_days = hourly.groupBy(SITE, F.to_date(HOUR).alias(DATE)).agg(
        F.sum(LOAD).alias("energy_kwh"), F.count("*").alias("nb_site_hours")
    )
    levels = ["region", "site_type", DATE]
    grain = F.get(
        F.lit(["day", "site_type", "region", "total"]), F.bit_count(F.grouping_id())
    )
    totals = (
        with_site_columns(site_days, sites, "region", "site_type")
        .rollup(*levels)
        .agg(
            grain.alias("grain"),
            F.sum("energy_kwh").alias("energy_kwh"),
            F.sum("nb_site_hours").alias("nb_site_hours"),
            F.count_distinct(SITE).alias("nb_sites"),
        )
    )
    return totals.select("grain", *levels, "energy_kwh", "nb_site_hours", "nb_sites")


def top_consumers(hourly: DataFrame, sites: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each region's top sites by energy use, with their share of the regional total.

    Spark also applies the row number limit before the shuffle, so a large region shuffles only
    ``top_n`` rows from each task.
    """
    energy = hourly.groupBy(SITE).agg(F.sum(LOAD).alias("energy_kwh"))
    energy = with_site_columns(energy, sites, "region")
    by_energy = Window.partitionBy("region").orderBy(
        _round_for_ranking("energy_kwh").desc(), SITE
    )
    top = energy.withColumn("place", F.row_number().over(by_energy)).filter(
        F.col("place") <= top_n
    )
    totals = energy.groupBy("region").agg(F.sum("energy_kwh").alias("region_kwh"))
    share = F.try_divide("energy_kwh", "region_kwh").alias("region_share")
    return null_safe_join(top, totals, ["region"]).select(
        "region", "place", SITE, "energy_kwh", share
    )


def regional_peaks(hourly: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each region's daily peak hour and coincidence factor.

    ``coincidence`` is the regional peak divided by the sum of the site peaks. A value near 1 means
    that the sites all peak in the same hour.
    """
    keys = ["region", DATE]
    loads = with_site_columns(hourly, sites, "region").withColumn(DATE, F.to_date(HOUR))
    by_load = Window.partitionBy(*keys).orderBy(
        _round_for_ranking("peak_kw").desc(), HOUR
    )
    region_peaks = (
        loads.groupBy(*keys, HOUR)
        .agg(F.sum(LOAD).alias("peak_kw"))
        .withColumn("place", F.row_number().over(by_load))
        .filter(F.col("place") == 1)
    )
    site_peaks = (
        loads.groupBy(*keys, SITE)
        .agg(F.max(LOAD).alias("site_peak"))
        .groupBy(*keys)
        .agg(F.sum("site_peak").alias("site_peaks_kw"))
    )
    return null_safe_join(region_peaks, site_peaks, keys).select(
        *keys,
        F.col(HOUR).alias("peak_hour"),
        "peak_kw",
        "site_peaks_kw",
        F.try_divide("peak_kw", "site_peaks_kw").alias("coincidence"),
    )
