"""Detect hot keys and handle data skew, so that no single task is overloaded."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import is_any_of
from meterlake.schemas import SITE
from meterlake.session import shuffle_partitions

# A site with at most this many rows is cheap to handle in one task.
MAX_SITE_ROWS = 250_000

_MAX_LISTED_SITES = 10_000
_MAX_SKETCH_COUNTERS = 1_000_000
_SKETCH_MERGE_TASKS = 256

Transform = Callable[[DataFrame], DataFrame]


def find_frequent_keys(
    df: DataFrame, key: str = SITE, min_share: float = 0.01
) -> DataFrame:
    """Find every key with at least ``min_share`` of the rows, in one pass and bounded memory.

    ``est_rows`` comes from a frequent-items sketch, with an error of at most
    ``min_share * total_rows / 10``. Keys below half of ``min_share`` are never returned, and null
    counts as a key. Each input split yields a sketch, so they are merged in two stages to avoid
    sending them all to one task.
    """
    num_counters = F.lit(min(round(64 / min_share), _MAX_SKETCH_COUNTERS))
    partial_sketches = df.groupBy(
        (F.spark_partition_id() % _SKETCH_MERGE_TASKS).alias("merger")
    ).agg(
        F.call_function("approx_top_k_accumulate", F.col(key), num_counters).alias(
            "sketch"
        ),
        F.count("*").alias("nb_rows"),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(round(2 / min_share))
    )
    # Group by a constant: otherwise a task with no input emits an empty sketch and Spark fails.
    summary = partial_sketches.groupBy(F.lit("all")).agg(
        top_k.alias("top"), F.sum("nb_rows").alias("total_rows")
    )
    estimates = summary.select(F.inline("top").alias(key, "est_rows"), "total_rows")
    return estimates.filter(F.col("est_rows") >= 0.75 * min_share * F.col("total_rows"))


def find_hot_keys(
    df: DataFrame, key: str = SITE, sample_fraction: float = 0.05
) -> list:
    """Use a sample to find keys that would fill a shuffle partition or have 1% of the rows.

    Returns at most 200 keys or twice the number of shuffle partitions, whichever is greater.
    """
    min_share = 1 / min(max(shuffle_partitions(df.sparkSession), 100), 50_000)
    sample = df.select(key).sample(sample_fraction, seed=0)
    return [row[key] for row in find_frequent_keys(sample, key, min_share).collect()]


def apply_per_site(
    readings: DataFrame,
    regular_transform: Transform,
    skew_transform: Transform,
    max_site_rows: int = MAX_SITE_ROWS,
) -> DataFrame:
    """Apply a cheap per-site transform to regular sites and a skew-safe one to hot sites.

    ``regular_transform`` receives the sites with at most ``max_site_rows`` rows, already
    partitioned by site, so its aggregations and windows need no further shuffle.
    ``skew_transform`` receives the rest and must produce the same result without moving all of a
    site's rows to one partition. If there are too many hot sites to collect, it receives all sites.
    """
    hot_site_counts = (
        readings.groupBy(SITE).count().filter(F.col("count") > max_site_rows)
    )
    hot_sites = [
        row[SITE] for row in hot_site_counts.limit(_MAX_LISTED_SITES + 1).collect()
    ]
    if len(hot_sites) > _MAX_LISTED_SITES:
        return skew_transform(readings)
    if not hot_sites:
        return regular_transform(readings.repartition(SITE))
    is_hot = is_any_of(SITE, hot_sites)
    regular_result = regular_transform(readings.filter(~is_hot).repartition(SITE))
    return regular_result.unionByName(skew_transform(readings.filter(is_hot)))
