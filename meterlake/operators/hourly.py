"""Mean load, peak load and number of readings per site and hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import MINUTE, step_timestamp, truncate_time
from meterlake.operators.cleaning import (
    dedup_lowest,
    filter_non_null_keys,
    filter_valid,
)
from meterlake.schemas import (
    DATE,
    HOUR,
    HOUR_KEY,
    KW,
    LOAD,
    PEAK,
    READING_COLUMNS,
    SITE,
    TS,
)

_QUARTER_HOUR_MINUTES = (0, 15, 30, 45)


def hourly_consumption(
    cleaned: DataFrame,
    keys: Sequence[str] = (SITE, "site_type", "region"),
    ts: str = TS,
    value: str = KW,
    unit: str = "hour",
) -> DataFrame:
    """Aggregate already cleaned readings. Hours without readings produce no row."""
    return cleaned.groupBy(*keys, truncate_time(ts, unit).alias(HOUR)).agg(
        F.avg(value).alias(LOAD),
        F.max(value).alias(PEAK),
        F.count("*").alias("nb_readings"),
    )


def hourly_by_day(
    cleaned: DataFrame,
    keys: Sequence[str] = (SITE, "site_type", "region"),
    by_site: bool = False,
) -> DataFrame:
    """Compute `hourly_consumption`, optimized for readings whose storage is clustered by site.

    Each site-day is shuffled as one row with 24 sums, peaks and counts, so its ID and attributes
    are sent only once. Its hours are also adjacent in the output, which keeps later stages compact.
    With ``by_site``, the daily rows are repartitioned by site before being exploded, so downstream
    per-site windows need no shuffle.
    """
    kw_by_hour = [F.when(F.col("hour_no") == hour, F.col(KW)) for hour in range(24)]
    agg_funcs = {"total": F.sum, PEAK: F.max, "nb_readings": F.count}
    measure_arrays = [
        F.array(*map(agg_func, kw_by_hour)).alias(name)
        for name, agg_func in agg_funcs.items()
    ]
    with_date_hour = cleaned.withColumns(
        {DATE: F.to_date(TS), "hour_no": F.zeroifnull(F.hour(TS))}
    )
    daily = with_date_hour.groupBy(*keys, DATE).agg(*measure_arrays)
    daily = daily.repartition(SITE) if by_site else daily
    exploded = F.posexplode(F.arrays_zip(*agg_funcs)).alias("hour_no", "measures")
    hourly = daily.select(*keys, DATE, exploded)
    return hourly.filter("measures.nb_readings > 0").select(
        *keys,
        step_timestamp(F.col(DATE).cast("timestamp_ntz"), "hour_no", 60).alias(HOUR),
        (F.col("measures.total") / F.col("measures.nb_readings")).alias(LOAD),
        f"measures.{PEAK}",
        "measures.nb_readings",
    )


def clean_and_aggregate_hourly(
    readings: DataFrame, keep_null_keys: bool = False, with_peak_ts: bool = False
) -> DataFrame:
    """Validate, deduplicate and aggregate raw readings in a single step.

    Equivalent to chaining `filter_valid`, `dedup_lowest` and `hourly_consumption`, which would
    shuffle nearly every reading twice. Most meters report exactly on the quarter hour, so their
    readings are deduplicated inside the hourly aggregation by keeping one minimum per quarter,
    and only one row per site and hour is shuffled. Readings at other times are deduplicated
    beforehand, regardless of volume. ``peak_ts`` is the earliest timestamp of the peak value.
    """
    valid = filter_valid(readings if keep_null_keys else filter_non_null_keys(readings))
    on_quarter = F.coalesce(truncate_time(TS, "minute", 15) == F.col(TS), F.lit(False))
    flagged = valid.select(*READING_COLUMNS, on_quarter.alias("on_quarter"))
    regular = flagged.filter("on_quarter").select(
        *READING_COLUMNS, F.minute(TS).alias("quarter")
    )
    irregular = dedup_lowest(
        flagged.filter(~F.col("on_quarter")).select(*READING_COLUMNS)
    )
    combined = regular.unionByName(irregular, allowMissingColumns=True)

    quarter_values = [
        F.min(F.when(F.col("quarter") == minute, F.col(KW)))
        for minute in _QUARTER_HOUR_MINUTES
    ]
    irregular_kw = F.when(F.col("quarter").isNull(), F.col(KW))
    total = sum(
        F.coalesce(term, F.lit(0.0)) for term in [*quarter_values, F.sum(irregular_kw)]
    )
    count = sum(
        (kw.isNotNull().cast("long") for kw in quarter_values), F.count(irregular_kw)
    )
    measures = [
        (total / count).alias(LOAD),
        F.greatest(*quarter_values, F.max(irregular_kw)).alias(PEAK),
        count.alias("nb_readings"),
    ]
    if with_peak_ts:
        candidates = [
            F.struct(kw.alias("kw"), F.lit(-minute * MINUTE).alias("earliness"))
            for kw, minute in zip(quarter_values, _QUARTER_HOUR_MINUTES)
        ]
        negated_offset = (F.col(HOUR) - F.col(TS)).alias("earliness")
        peak = F.greatest(
            *candidates, F.max(F.struct(irregular_kw.alias("kw"), negated_offset))
        )
        measures.append((F.col(HOUR) - peak["earliness"]).alias("peak_ts"))
    return (
        combined.withColumn(HOUR, truncate_time(TS)).groupBy(*HOUR_KEY).agg(*measures)
    )
