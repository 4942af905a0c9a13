"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.joins import null_safe_lookup
from meterlake.sources.workspace import materialize


def exact_medians(
    df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 5_000
) -> DataFrame:
    """Compute ``nb_values``, ``mean``, ``lower_median`` and ``upper_median`` for each group.

    Spark's built-in ``median`` collects all distinct values of a group in one task. Instead, this
    first bounds the median with a quantile sketch. A second pass only counts the values below the
    bounds and sorts those within them, about ``8 / accuracy`` of the group. The result is exact
    for any ``accuracy``. ``df`` is scanned twice, so it should be materialized.
    """
    df = df.select(*keys, value).filter(F.col(value).isNotNull())
    margin = min(4 / accuracy, 0.5)
    bounds = df.groupBy(*keys).agg(
        F.count("*").alias("nb_values"),
        F.avg(value).alias("mean"),
        F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "bracket"
        ),
    )

    # Values below the lower bound become null, so they aggregate into one row that sorts first.
    candidate = F.when(F.col(value) >= F.col("bracket")[0], F.col(value)).alias(
        "candidate"
    )
    counts = (
        null_safe_lookup(df, materialize(bounds, "median-brackets"), keys)
        .filter(F.col(value) <= F.col("bracket")[1])
        .groupBy(*keys, "nb_values", "mean", candidate)
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("candidate")
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("last_position") >= rank, F.col("candidate")))

    half_count = F.shiftright("nb_values", 1)
    return (
        counts.withColumn("last_position", cumulative_count)
        .groupBy(*keys, "nb_values", "mean")
        .agg(
            value_at_rank(F.col("nb_values") - half_count).alias("lower_median"),
            value_at_rank(half_count + 1).alias("upper_median"),
        )
    )
