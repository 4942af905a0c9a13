"""Detection of meter faults that pass range validation: spikes and stuck values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import truncate_time
from meterlake.operators.cleaning import clean_readings
from meterlake.operators.joins import null_safe_lookup
from meterlake.operators.medians import exact_medians
from meterlake.operators.skew import MAX_SITE_ROWS, apply_per_site
from meterlake.schemas import KW, READING_COLUMNS, SITE, TS
from meterlake.sources.workspace import materialize

_PEER_GROUP_KEYS = [SITE, "hour_of_day"]


def find_spikes(
    readings: DataFrame, min_ratio: float = 4.0, max_site_rows: int = MAX_SITE_ROWS
) -> DataFrame:
    """Find clean readings of at least ``min_ratio`` times their site's baseline for that hour.

    The baseline, ``usual_kw``, is the exact lower median of the site's ``nb_peers`` readings in the
    same hour of the day. Readings with a zero baseline are skipped, as the ratio is undefined.
    """
    with_baseline = apply_per_site(
        readings, _median_by_window, _median_by_bracketing, max_site_rows
    )
    baseline = F.col("usual_kw")
    spikes = with_baseline.filter((baseline > 0) & (F.col(KW) >= min_ratio * baseline))
    return spikes.withColumn("spike_ratio", F.col(KW) / baseline)


def _median_by_window(readings: DataFrame) -> DataFrame:
    peer_window = Window.partitionBy(SITE, F.hour(TS))
    lower_median = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {KW})")
    return clean_readings(readings).withColumns(
        {
            "usual_kw": lower_median.over(peer_window),
            "nb_peers": F.count("*").over(peer_window),
        }
    )


def _median_by_bracketing(readings: DataFrame) -> DataFrame:
    cleaned = materialize(
        clean_readings(readings).withColumn("hour_of_day", F.hour(TS)), "busy"
    )
    baselines = exact_medians(cleaned, _PEER_GROUP_KEYS, KW).select(
        *_PEER_GROUP_KEYS,
        F.col("lower_median").alias("usual_kw"),
        F.col("nb_values").alias("nb_peers"),
    )
    joined = null_safe_lookup(
        cleaned, materialize(baselines, "usual-loads"), _PEER_GROUP_KEYS
    )
    return joined.select(*READING_COLUMNS, "usual_kw", "nb_peers")


def find_stuck_runs(
    readings: DataFrame, min_readings: int = 6, max_site_rows: int = MAX_SITE_ROWS
) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive clean readings with the same value.

    Only a clean reading with a different value ends a run; time gaps and invalid rows do not.
    """
    if min_readings < 2:
        raise ValueError("a run has at least two readings")
    runs = apply_per_site(
        readings, _find_runs_by_site, _find_runs_by_time_slice, max_site_rows
    )
    return runs.filter(F.col("nb_readings") >= min_readings).drop("at_edge")


def _find_runs_by_site(readings: DataFrame) -> DataFrame:
    return _find_runs_in_partition(clean_readings(readings), [SITE])


def _find_runs_by_time_slice(readings: DataFrame) -> DataFrame:
    """Find runs in ten-minute slices, then merge the boundary runs (at most two per slice)."""
    sliced = clean_readings(readings).withColumn(
        "slice", truncate_time(TS, "minute", 10)
    )
    segments = _find_runs_in_partition(sliced, [SITE, "slice"])
    # Interior runs are already complete. Give each its own window partition so it is not merged.
    segments = segments.withColumn(
        "complete", F.when(~F.col("at_edge"), F.col("run_start"))
    )
    return _merge_adjacent_runs(segments, [SITE, "complete"]).drop("complete")


def _find_runs_in_partition(
    cleaned: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Find the runs in each partition, keeping single-reading runs only at its boundaries."""
    window = Window.partitionBy(*partition_cols).orderBy(TS)
    value = F.col(KW)
    prev_value = F.lag(KW).over(window)
    next_value = F.lead(KW).over(window)
    segments = cleaned.select(
        *partition_cols,
        F.col(TS).alias("run_start"),
        F.col(TS).alias("run_end"),
        value.alias("stuck_kw"),
        F.lit(1).alias("nb_readings"),
        (prev_value.isNull() | next_value.isNull()).alias("at_edge"),
        (~prev_value.eqNullSafe(value)).alias("opens"),
        (~next_value.eqNullSafe(value)).alias("closes"),
    )
    is_interior_singleton = F.col("opens") & F.col("closes") & ~F.col("at_edge")
    return _aggregate_runs(segments.filter(~is_interior_singleton), partition_cols)


def _merge_adjacent_runs(
    segments: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Merge consecutive run segments that have the same value and are in different slices."""
    window = Window.partitionBy(*partition_cols).orderBy("run_start")
    same_value = F.lag("stuck_kw").over(window).eqNullSafe(F.col("stuck_kw"))
    same_slice = F.lag("slice").over(window).eqNullSafe(F.col("slice"))
    return _aggregate_runs(
        segments.withColumn("opens", same_slice | ~same_value), partition_cols
    )


def _aggregate_runs(segments: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Aggregate consecutive segments into runs, starting a new run wherever ``opens`` is true."""
    window = Window.partitionBy(*partition_cols).orderBy("run_start")
    return (
        segments.withColumn("run_no", F.count_if("opens").over(window))
        .groupBy(*partition_cols, "run_no")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.min("stuck_kw").alias("stuck_kw"),
            F.sum("nb_readings").alias("nb_readings"),
            F.bool_or("at_edge").alias("at_edge"),
        )
        .drop("run_no")
    )
