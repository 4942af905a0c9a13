"""Running totals within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.session import shuffle_partitions


def with_offsets(
    df: DataFrame,
    group_col: str,
    size: Column,
    order_cols: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size`` per group, ordered by ``order_cols``.

    ``bucket`` splits each group into task-sized ranges and must be non-decreasing in that order.
    Rows are summed within their bucket, and only the bucket totals are summed across the group.
    Neither ``group_col`` nor ``bucket`` may contain nulls.
    """
    keys = [group_col, "stretch"]
    df = df.withColumn("stretch", bucket)
    bucket_totals = df.groupBy(*keys).agg(F.sum(size).alias("total"))
    running_total = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("stretch")
    )
    bucket_offsets = bucket_totals.select(
        *keys, (running_total - F.col("total")).alias("offset")
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col("offset") + F.sum(size).over(window) - size
    return df.join(bucket_offsets, keys).withColumn("offset", offset).drop("stretch")


def hash_range_bucket(spark: SparkSession, hash_col: str) -> Column:
    """Map a 64-bit hash to ordered, equal-width range buckets, a few per shuffle partition."""
    return F.shiftright(hash_col, 62 - shuffle_partitions(spark).bit_length())
