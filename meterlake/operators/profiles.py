"""Daily and weekly load profiles: standard, per site, and per group of similar sites."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import calendar_features
from meterlake.functions.load import (
    MIN_BASE_LOAD_KW,
    STANDARD_HARMONICS,
    clip_lower,
    daily_profile,
    finite_or_null,
    hour_angle,
)
from meterlake.operators.medians import exact_medians
from meterlake.schemas import HOUR, KW, LOAD, SITE, TS
from meterlake.sources.workspace import materialize

_ALL_HOURS_MASK = 2**24 - 1
_EPSILON_KW = 1e-9


def with_expected_load(
    readings: DataFrame,
    ts: str = TS,
    base_load: str = "base_load_kw",
    harmonics: Sequence[tuple[float, float]] = STANDARD_HARMONICS,
) -> DataFrame:
    """Add ``expected_kw`` (base load * daily profile) and ``load_ratio`` (actual / expected)."""
    expected = clip_lower(finite_or_null(base_load), MIN_BASE_LOAD_KW) * daily_profile(
        ts, harmonics
    )
    return readings.withColumn("expected_kw", expected).withColumn(
        "load_ratio", F.try_divide(KW, "expected_kw")
    )


def weekly_profile(hourly: DataFrame, by: str = "site_type") -> DataFrame:
    """Compute the mean and exact median load for each value of ``by`` and hour of the week."""
    calendar_cols = calendar_features(HOUR)
    keys = [by, "day_of_week", "hour_of_day"]
    loads = materialize(
        hourly.withColumns(calendar_cols).select(*keys, LOAD), "weekly-loads"
    )
    return exact_medians(loads, keys, LOAD).select(
        *keys,
        F.col("nb_values").alias("nb_site_hours"),
        F.col("mean").alias("mean_kw"),
        ((F.col("lower_median") + F.col("upper_median")) / 2).alias("median_kw"),
    )


def fit_daily_harmonic(hourly: DataFrame) -> DataFrame:
    """Fit ``base_kw + sin_kw * sin(a) + cos_kw * cos(a)`` per site, where ``a`` is the hour angle.

    Uses ordinary least squares, solved in closed form from one aggregation. Sites without data for
    all 24 hours of the day are excluded, because their fit would be unreliable.
    """
    hour = F.col("hour_of_day")
    features = hourly.withColumn("hour_of_day", F.hour(HOUR)).withColumns(
        {"sin": F.sin(hour_angle(hour)), "cos": F.cos(hour_angle(hour))}
    )

    def covariance(left: str, right: str) -> Column:
        return F.avg(F.col(left) * F.col(right)) - F.avg(left) * F.avg(right)

    moments = features.groupBy(SITE).agg(
        F.count("*").alias("nb_hours"),
        F.bit_or(F.call_function("shiftleft", F.lit(1), hour)).alias("hours_seen"),
        *[F.avg(name).alias(name) for name in (LOAD, "sin", "cos")],
        covariance("sin", "sin").alias("ss"),
        covariance("sin", "cos").alias("sc"),
        covariance("cos", "cos").alias("cc"),
        covariance("sin", LOAD).alias("sy"),
        covariance("cos", LOAD).alias("cy"),
    )
    ss, sc, cc, sy, cy = map(F.col, ("ss", "sc", "cc", "sy", "cy"))
    sin_kw = (sy * cc - cy * sc) / (ss * cc - sc * sc)
    cos_kw = (cy * ss - sy * sc) / (ss * cc - sc * sc)
    base_kw = F.col(LOAD) - sin_kw * F.col("sin") - cos_kw * F.col("cos")
    coefficients = [
        F.when(F.abs(value) < _EPSILON_KW, 0.0).otherwise(value).alias(name)
        for name, value in {
            "base_kw": base_kw,
            "sin_kw": sin_kw,
            "cos_kw": cos_kw,
        }.items()
    ]
    return moments.filter(F.col("hours_seen") == _ALL_HOURS_MASK).select(
        SITE, "nb_hours", *coefficients
    )


def normalized_daily_profiles(hourly: DataFrame) -> DataFrame:
    """Compute each site's ``shape``: its 24 hourly mean loads divided by their mean, ``mean_kw``.

    Sites that are missing an hour of the day, or never drew any power, are excluded.
    """
    hourly_means = [
        F.avg(F.when(F.col("hour_of_day") == hour, F.col(LOAD))) for hour in range(24)
    ]
    profiles = (
        hourly.withColumn("hour_of_day", F.hour(HOUR))
        .repartition(SITE)
        .groupBy(SITE)
        .agg(
            F.array(*hourly_means).alias("profile"),
            (sum(hourly_means) / 24).alias("mean_kw"),
        )
    )
    shape = F.transform("profile", lambda load: load / F.col("mean_kw"))
    return profiles.filter(F.col("mean_kw") > 0).select(
        SITE, "mean_kw", shape.alias("shape")
    )
