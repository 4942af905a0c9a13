"""Monitoring metrics computed in bounded memory with mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.cleaning import (
    clean_readings,
    filter_non_null_keys,
    filter_valid,
)
from meterlake.operators.joins import enrich_with_dimension, with_site_columns
from meterlake.schemas import DATE, KW, SITE, TS


def daily_load_percentiles(
    readings: DataFrame,
    sites: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    accuracy: int = 4_000,
) -> DataFrame:
    """Estimate percentiles of cleaned readings per region and day, as columns such as ``p95_kw``.

    Each estimate is an observed value, with a rank error of at most ``nb_readings / accuracy``.
    """
    cleaned = enrich_with_dimension(
        clean_readings(readings), sites.select(SITE, "region"), key_source=readings
    )
    estimates = F.percentile_approx(
        KW, [percent / 100 for percent in percentiles], accuracy
    )
    return cleaned.groupBy("region", F.to_date(TS).alias(DATE)).agg(
        F.count("*").alias("nb_readings"),
        *[
            estimates[index].alias(f"p{percent}_kw")
            for index, percent in enumerate(percentiles)
        ],
    )


def estimate_active_sites(
    readings: DataFrame, sites: DataFrame, precision: int = 15
) -> DataFrame:
    """Estimate daily and trailing 7-day counts of distinct sites with a valid reading, per region.

    One HyperLogLog sketch of ``2 ** precision`` registers is built per region and day, and the
    weekly estimate is the union of seven. The default precision has a standard error of 0.6%.
    """
    site_days = (
        filter_valid(filter_non_null_keys(readings))
        .groupBy(SITE, F.to_date(TS).alias(DATE))
        .count()
    )
    # Hash the ID because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(SITE), precision)
    daily_sketches = (
        with_site_columns(site_days, sites, "region")
        .groupBy("region", DATE)
        .agg(F.sum("count").alias("nb_rows"), sketch.alias("sketch"))
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .groupBy("region", F.date_add(DATE, "days_later").alias(DATE))
        .agg(
            F.max(F.when(is_same_day, F.col("nb_rows"))).alias("nb_rows"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "est_sites_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_sites_week"),
        )
        .filter(F.col("nb_rows").isNotNull())
    )
