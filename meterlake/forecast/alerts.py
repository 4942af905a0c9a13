"""Anomaly detection on hourly forecast residuals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.schemas import HOUR_KEY, LOAD, SITE

# The interquartile range of a normal distribution, in standard deviations.
_IQR_IN_SIGMAS = 1.349


def detect_residual_anomalies(
    scored_df: DataFrame,
    min_score: float = 6.0,
    min_residual_ratio: float = 0.5,
    min_stddev_kw: float = 0.05,
) -> DataFrame:
    """Return the scored hours whose forecast residual is an outlier for their site.

    A global model is slightly biased for each site, and industrial load varies more than
    residential load. ``expected_kw`` is therefore the forecast plus the site's median residual,
    ``residual_kw`` is the deviation from it, and ``score`` is a per-site robust z-score. The
    standard deviation is estimated from the interquartile range, which anomalies do not inflate.

    An alert requires an absolute score of at least ``min_score`` and an absolute residual of at
    least ``min_residual_ratio`` times the expected load, so low-variance sites do not alert on
    small deviations. ``kind`` is 'surge', 'drop', or 'dead' for zero load.
    """
    load = F.col(LOAD)
    raw_residual = F.col(LOAD) - F.col("prediction")
    quartiles = F.percentile(raw_residual, [0.25, 0.5, 0.75]).over(
        Window.partitionBy(SITE)
    )
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    robust_stddev = F.greatest((q3 - q1) / _IQR_IN_SIGMAS, F.lit(min_stddev_kw))
    residual = F.col("residual_kw")
    kind = F.when(residual > 0, "surge").when(load == 0, "dead").otherwise("drop")
    return (
        scored_df.dropna(subset=list(HOUR_KEY))
        .withColumn("quartiles", quartiles)
        .withColumn("expected_kw", F.greatest(F.col("prediction") + median, F.lit(0.0)))
        .withColumn("residual_kw", load - F.col("expected_kw"))
        .withColumns({"score": residual / robust_stddev, "kind": kind})
        .filter(F.abs("score") >= min_score)
        .filter(F.abs(residual) >= min_residual_ratio * F.col("expected_kw"))
        .drop("quartiles")
    )
