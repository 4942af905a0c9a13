"""Time grid coverage, gap detection and interpolation of short gaps in readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import (
    MINUTE,
    ONE_HOUR,
    SECOND,
    TimestampLike,
    step_timestamp,
    truncate_time,
    timestamp_ntz_lit,
    count_whole_steps,
)
from meterlake.functions.load import is_valid
from meterlake.operators.cleaning import filter_non_null_keys, filter_invalid
from meterlake.operators.joins import null_safe_lookup, union_all
from meterlake.schemas import HOUR, HOUR_KEY, KW, LOAD, READING_KEY, SITE, TS
from meterlake.session import shuffle_partitions
from meterlake.sources.workspace import materialize


def _count_slots(days: int, step_minutes: int) -> int:
    if days < 1 or not 1 <= step_minutes <= 24 * 60:
        raise ValueError(
            "a grid needs at least one day, and a step from one minute to one day"
        )
    return days * (24 * 60 // step_minutes)


def build_time_grid(
    keys: DataFrame, start: TimestampLike, days: int, step_minutes: int
) -> DataFrame:
    """Expand each row of ``keys`` into time slots, with a zero-based ``slot_no`` and ``slot_ts``.

    The keys are repartitioned before the explode so that all tasks share the work.
    """
    slots = F.sequence(F.lit(0), F.lit(_count_slots(days, step_minutes) - 1))
    return (
        keys.repartition(shuffle_partitions(keys.sparkSession), *keys.columns)
        .withColumn("slot_no", F.explode(slots))
        .withColumn(
            "slot_ts", step_timestamp(timestamp_ntz_lit(start), "slot_no", step_minutes)
        )
    )


def compute_grid_coverage(
    readings: DataFrame,
    sites: DataFrame,
    start: TimestampLike,
    days: int,
    step_minutes: int,
) -> DataFrame:
    """Count total and valid readings for every registered site and time slot.

    The grid is unioned with the readings and aggregated, which avoids sorting both for a join.
    """
    start_ts = timestamp_ntz_lit(start)
    end_ts = step_timestamp(
        start_ts, F.lit(_count_slots(days, step_minutes)), step_minutes
    )
    slot_no = (
        count_whole_steps(start_ts, TS, step_minutes * MINUTE)
        .cast("int")
        .alias("slot_no")
    )
    readings_in_range = readings.filter(
        (F.col(TS) >= start_ts) & (F.col(TS) < end_ts)
    ).select(SITE, slot_no, KW)
    grid = build_time_grid(sites.select(SITE), start, days, step_minutes)
    return (
        union_all([grid, readings_in_range])
        .groupBy(SITE, "slot_no")
        .agg(
            F.max("slot_ts").alias("slot_ts"),
            F.count_if(F.isnull("slot_ts")).alias("nb_rows"),
            F.count_if(is_valid(KW)).alias("nb_valid"),
        )
        .filter(F.isnotnull("slot_ts"))
    )


def find_gaps(readings: DataFrame, max_step_minutes: int = 60) -> DataFrame:
    """Find gaps longer than ``max_step_minutes`` between a site's consecutive valid readings.

    ``nb_invalid`` counts the invalid rows strictly inside a gap, which distinguishes a faulty meter
    from an offline one. No gap fits inside a time bucket of ``max_step_minutes``, so readings are
    pre-aggregated to one row per site and bucket, and only those rows are sorted.
    """
    bucket = truncate_time(TS, "minute", max_step_minutes)
    bucketed = filter_non_null_keys(readings).withColumn("span", bucket)
    valid_ts = F.when(is_valid(KW), F.col(TS))
    bucket_stats = bucketed.groupBy(SITE, "span").agg(
        F.min(valid_ts).alias("first_valid"),
        F.max(valid_ts).alias("last_valid"),
        F.count("*").alias("nb_rows"),
    )

    # A bucket with no valid reading lies entirely inside a gap, so all its rows count toward it.
    window = Window.partitionBy(SITE).orderBy("span")
    nb_gap_rows = F.when(F.col("first_valid").isNull(), F.col("nb_rows")).otherwise(0)
    cumulative_gap_rows = F.sum(nb_gap_rows).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    gaps = (
        bucket_stats.withColumn("dead_so_far", cumulative_gap_rows)
        .filter(F.col("first_valid").isNotNull())
        .select(
            SITE,
            F.lag("last_valid").over(window).alias("gap_start"),
            F.col("first_valid").alias("gap_end"),
            (F.col("dead_so_far") - F.lag("dead_so_far").over(window)).alias(
                "nb_inside"
            ),
        )
        .filter(
            F.col("gap_end") - F.col("gap_start") > F.lit(max_step_minutes * MINUTE)
        )
    )
    gaps = materialize(gaps, "gaps")

    # A gap's two boundary buckets only partly overlap it. Match their invalid rows to the gap with
    # a skew-safe lookup, since a faulty meter can send any number of them in one bucket.
    gap_key = [SITE, "gap_start", "gap_end"]
    boundaries = gaps.withColumn(TS, F.explode(F.array("gap_start", "gap_end")))
    boundaries = boundaries.select(*gap_key, bucket.alias("span"))
    invalid_groups = filter_invalid(bucketed, distinct=False).groupBy(
        *READING_KEY, "span"
    )
    boundary_counts = null_safe_lookup(
        invalid_groups.agg(F.count("*").alias("nb_inside")), boundaries, [SITE, "span"]
    )
    is_inside_gap = (F.col(TS) > F.col("gap_start")) & (F.col(TS) < F.col("gap_end"))
    return (
        union_all([gaps, boundary_counts.filter(is_inside_gap).select(gaps.columns)])
        .groupBy(gap_key)
        .agg(
            count_whole_steps("gap_start", "gap_end", SECOND).alias("gap_seconds"),
            F.sum("nb_inside").alias("nb_invalid"),
        )
    )


def fill_gaps(hourly: DataFrame, max_missing_hours: int = 24) -> DataFrame:
    """Fill short gaps in hourly loads by linear interpolation.

    Longer gaps are left entirely unfilled, and nothing is extrapolated outside a site's time range.
    """
    window = Window.partitionBy(SITE).orderBy(HOUR)
    with_next = hourly.select(
        *HOUR_KEY,
        LOAD,
        F.lead(LOAD).over(window).alias("next_load"),
        count_whole_steps(HOUR, F.lead(HOUR).over(window), ONE_HOUR).alias(
            "hours_to_next"
        ),
    )
    nb_missing = F.col("hours_to_next") - 1
    nb_filled = F.when(nb_missing <= max_missing_hours, nb_missing).otherwise(0)
    slope = (F.col("next_load") - F.col(LOAD)) / F.col("hours_to_next")
    is_filled = F.col("step") > 0
    return with_next.withColumn(
        "step", F.explode(F.sequence(F.lit(0), nb_filled))
    ).select(
        SITE,
        F.when(is_filled, step_timestamp(HOUR, "step", 60))
        .otherwise(F.col(HOUR))
        .alias(HOUR),
        (F.col(LOAD) + F.when(is_filled, slope * F.col("step")).otherwise(0.0)).alias(
            "load_kw"
        ),
        is_filled.alias("is_filled"),
    )
