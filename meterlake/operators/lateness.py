"""Measure the lateness of out-of-order messages, to help choose a stream's watermark delay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import (
    MICROSECOND,
    MINUTE,
    truncate_time,
    count_whole_steps,
)
from meterlake.operators.joins import salted_lookup
from meterlake.schemas import SITE, TS
from meterlake.sources.workspace import materialize

# Time buckets within which arrivals are sorted, finest first.
_TIME_BUCKET_UNITS = ("second", "day")


def with_lateness(feed: DataFrame) -> DataFrame:
    """Add ``late_minutes``: how far a message lags the maximum event time of earlier arrivals.

    Lateness is rounded up to whole minutes, and messages with a null event time are dropped. The
    messages themselves are never sorted. Regardless of volume, a task sorts at most the distinct
    arrival times in one second, the seconds in one day, or the days.
    """
    messages = feed.filter(F.col(TS).isNotNull())
    prior_max = _with_prior_max_event_time(
        messages.select("arrived_ts", TS), _TIME_BUCKET_UNITS
    )
    lag_minutes = count_whole_steps(
        TS, F.col("seen") + F.lit(MINUTE - MICROSECOND), MINUTE
    )
    return salted_lookup(messages, prior_max, ["arrived_ts"]).select(
        *feed.columns, F.greatest(lag_minutes, F.lit(0)).alias("late_minutes")
    )


def lateness_profile(feed: DataFrame) -> DataFrame:
    """Count messages and sites per minute of lateness, with the cumulative share of messages."""
    counts = (
        with_lateness(feed)
        .groupBy("late_minutes")
        .agg(
            F.count("*").alias("nb_messages"), F.count_distinct(SITE).alias("nb_sites")
        )
    )
    # This window runs in a single task, but has at most one row per minute that the feed spans.
    running_window = Window.orderBy("late_minutes")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("nb_messages").over(running_window) / F.sum("nb_messages").over(
        total_window
    )
    return counts.withColumn("cumulative_share", share)


def _with_prior_max_event_time(arrivals: DataFrame, units: Sequence[str]) -> DataFrame:
    """Return each distinct ``arrived_ts`` with ``seen``, the max event time of earlier arrivals.

    This is the greater of the running maximum within the time bucket and the maximum over all
    earlier buckets. The latter is computed recursively from one row per bucket.
    """
    max_event_time = F.max(TS).alias(TS)
    per_arrival = arrivals.groupBy("arrived_ts").agg(max_event_time)
    prior_window = Window.orderBy("arrived_ts").rowsBetween(
        Window.unboundedPreceding, -1
    )
    if not units:
        return per_arrival.select(
            "arrived_ts", F.max(TS).over(prior_window).alias("seen")
        )

    bucket = truncate_time("arrived_ts", units[0])
    per_bucket = (
        arrivals.select(bucket.alias("arrived_ts"), TS)
        .groupBy("arrived_ts")
        .agg(max_event_time)
    )
    prior_buckets = _with_prior_max_event_time(
        materialize(per_bucket, "arrivals"), units[1:]
    ).toDF("span", "before")
    prior_max = F.greatest(
        "before", F.max(TS).over(prior_window.partitionBy("span"))
    ).alias("seen")
    joined = per_arrival.withColumn("span", bucket).join(
        prior_buckets.hint("shuffle_hash"), "span"
    )
    return joined.select("arrived_ts", prior_max)
