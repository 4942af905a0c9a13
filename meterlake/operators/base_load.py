"""Per-site base load estimation using iterative sigma clipping to remove outliers."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.cleaning import clean_readings
from meterlake.operators.joins import broadcast_if_small
from meterlake.operators.skew import MAX_SITE_ROWS, apply_per_site
from meterlake.schemas import KW, SITE
from meterlake.sources.workspace import materialize


@dataclass(frozen=True)
class SigmaClipConfig:
    """Clipping settings. Each pass keeps values within ``sigmas * std + slack_kw`` of the mean."""

    sigmas: float = 3.0
    slack_kw: float = 1e-6
    max_passes: int = 10

    def reach(self, variance: Column) -> Column:
        """Return the clipping threshold: the maximum allowed deviation from the mean."""
        return self.sigmas * F.sqrt(F.greatest(variance, F.lit(0.0))) + self.slack_kw


def estimate_base_load(
    readings: DataFrame,
    trimming: SigmaClipConfig = SigmaClipConfig(),
    max_site_rows: int = MAX_SITE_ROWS,
) -> DataFrame:
    """Compute ``estimated_kw`` per site as the sigma-clipped mean of its clean readings.

    ``nb_readings`` and ``nb_kept`` count the values before and after clipping, and ``nb_rounds``
    counts the passes that removed at least one outlier.
    """
    return apply_per_site(
        readings,
        partial(_sigma_clip_in_arrays, trimming=trimming),
        partial(_sigma_clip_distributed, trimming=trimming),
        max_site_rows,
    )


def _array_mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value) / F.size(
        values
    )


def _sigma_clip_in_arrays(readings: DataFrame, trimming: SigmaClipConfig) -> DataFrame:
    """Run all clipping passes on one array per site, for sites known to have few readings."""
    site_stats = (
        clean_readings(readings)
        .groupBy(SITE)
        .agg(
            F.count("*").alias("nb_readings"),
            F.collect_list(KW).alias("kept"),
            F.avg(KW).alias("mean"),
            F.lit(0).alias("nb_rounds"),
        )
    )
    values, mean = F.col("kept"), F.col("mean")
    sum_of_squares = F.aggregate(
        values, F.lit(0.0), lambda acc, kw: acc + (kw - mean) * (kw - mean)
    )
    inliers = F.filter(values, lambda kw: F.abs(kw - mean) <= F.col("reach"))
    has_outliers = F.size("survivors") < F.size(values)
    column_updates = {
        "kept": F.col("survivors"),
        "mean": F.when(has_outliers, _array_mean(F.col("survivors"))).otherwise(mean),
        "nb_rounds": F.col("nb_rounds") + has_outliers.cast("int"),
    }
    for iteration in range(trimming.max_passes):
        not_converged = F.col("nb_rounds") == iteration
        site_stats = (
            site_stats.withColumn(
                "reach",
                F.when(not_converged, trimming.reach(sum_of_squares / F.size(values))),
            )
            .withColumn(
                "survivors", F.when(F.isnull("reach"), values).otherwise(inliers)
            )
            .withColumns(column_updates)
        )
    nb_kept = F.size(values).cast("long").alias("nb_kept")
    return site_stats.select(
        SITE, "nb_readings", nb_kept, "nb_rounds", mean.alias("estimated_kw")
    )


def _sigma_clip_distributed(
    readings: DataFrame, trimming: SigmaClipConfig
) -> DataFrame:
    """Run one distributed aggregation per clipping pass, for sites of any size.

    A site's inliers always form a contiguous range, so each pass only has to narrow its bounds.
    Passes scan the site's distinct values and their counts, which are materialized once.
    """
    value_counts = materialize(
        clean_readings(readings).groupBy(SITE, KW).count(), "value-counts"
    )
    site_stats = value_counts.groupBy(SITE).agg(
        F.sum("count").alias("nb_readings"),
        F.sum("count").alias("nb_kept"),
        F.lit(0).alias("nb_rounds"),
        (F.sum(F.col(KW) * F.col("count")) / F.sum("count")).alias("estimated_kw"),
        F.min(KW).alias("lo"),
        F.max(KW).alias("hi"),
    )
    site_stats = materialize(site_stats, "trimmed-sites")

    # Compute moments around the previous mean for numerical stability when the variance is tiny.
    deviation = F.col(KW) - F.col("estimated_kw")
    nb_kept = F.sum("count")
    mean_delta = F.sum(deviation * F.col("count")) / nb_kept
    threshold = trimming.reach(
        F.sum(deviation * deviation * F.col("count")) / nb_kept
        - mean_delta * mean_delta
    )
    mean = F.max("estimated_kw") + mean_delta
    for iteration in range(trimming.max_passes + 1):
        inliers = value_counts.join(broadcast_if_small(site_stats), SITE).filter(
            F.col(KW).between(F.col("lo"), F.col("hi"))
        )
        site_stats = inliers.groupBy(SITE, "nb_readings").agg(
            nb_kept.alias("nb_kept"),
            (F.max("nb_rounds") + (nb_kept < F.max("nb_kept")).cast("int")).alias(
                "nb_rounds"
            ),
            mean.alias("estimated_kw"),
            F.greatest(F.max("lo"), mean - threshold).alias("lo"),
            F.least(F.max("hi"), mean + threshold).alias("hi"),
        )
        site_stats = materialize(site_stats, "trimmed-sites")
        if site_stats.filter(F.col("nb_rounds") == iteration).isEmpty():
            break
    return site_stats.drop("lo", "hi")
