"""Silver layer: one valid, enriched reading per site and timestamp, plus the rejected rows."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import (
    EPOCH,
    SECOND,
    date_parts,
    timestamp_ntz_lit,
    count_whole_steps,
)
from meterlake.operators.cleaning import (
    dedup_latest,
    dedup_lowest,
    dedup_tagged,
    filter_valid,
    union_layouts,
    filter_invalid,
)
from meterlake.operators.joins import (
    enrich_with_dimension,
    null_safe_join,
    aggregate_and_enrich,
    select_site_attributes,
    union_all,
)
from meterlake.plans.lake import Lake
from meterlake.schemas import DATE_PARTS, READING_COLUMNS, READING_KEY, SITE, TS
from meterlake.sources.folders import (
    has_many_partitions,
    scan_date_range,
    rebalance_for_write,
)
from meterlake.sources.tables import Table
from meterlake.sources.upsert import merge_by_file, upsert


def to_silver_rows(
    deduped: DataFrame, sites: DataFrame, source: DataFrame
) -> DataFrame:
    """Add date columns and site attributes to readings that were deduplicated from ``source``."""
    return enrich_with_dimension(
        deduped.withColumns(date_parts(TS)),
        select_site_attributes(sites),
        key_source=source,
    )


def build_clean_table(
    readings: DataFrame, sites: DataFrame, by_site: bool = False
) -> DataFrame:
    """Validate readings, keep the lowest value per key, and add site attributes.

    Validation runs first so that an error code such as -1 never replaces a valid reading.

    With ``by_site``, the single shuffle also co-locates each site's rows, as `write_clean` expects.
    This requires an extra pass to detect skewed sites first.
    """
    valid = filter_valid(readings).select(*READING_COLUMNS)
    if by_site:
        return _clean_by_site(valid, dedup_lowest, sites)
    return to_silver_rows(dedup_lowest(valid), sites, readings)


def write_clean(lake: Lake, clean: DataFrame, source: DataFrame) -> None:
    """Overwrite the clean table with rows cleaned from ``source`` and clustered by site.

    Ordering by site and time lets ids and attributes compress well, both on disk and in later
    shuffles. Only data spanning many dates is shuffled again, to limit the files per partition.
    """
    if has_many_partitions(source.withColumns(date_parts(TS)), DATE_PARTS):
        clean = rebalance_for_write(clean, DATE_PARTS)
    # A single numeric key sorts several times faster than string ids with a common prefix.
    epoch_seconds = F.pmod(
        F.zeroifnull(count_whole_steps(timestamp_ntz_lit(EPOCH), TS, SECOND)),
        F.lit(2**32),
    )
    sort_key = F.shiftleft(F.hash(SITE).cast("long"), 32) + epoch_seconds
    lake.silver_readings.overwrite(
        clean.sortWithinPartitions(sort_key), rebalance=False
    )


def build_rejected_table(readings: DataFrame) -> DataFrame:
    """Return the distinct invalid rows with all bronze columns."""
    return filter_invalid(readings.withColumns(date_parts(TS)))


def rebuild_clean(lake: Lake, bronze: Table | None = None) -> None:
    """Rebuild the clean table from bronze and all previously merged corrections."""
    readings = (bronze or lake.bronze_readings).read()
    sites = lake.bronze_sites.read()
    if lake.silver_corrections.exists():
        corrections = lake.silver_corrections.read().withColumn(
            "is_update", F.lit(True)
        )
        combined = union_all(
            [filter_valid(readings).select(*READING_COLUMNS), corrections]
        )
        write_clean(
            lake, _clean_by_site(combined, _prefer_corrections, sites), combined
        )
    else:
        write_clean(lake, build_clean_table(readings, sites, by_site=True), readings)


def rebuild_rejected(lake: Lake, bronze: Table | None = None) -> None:
    """Rebuild the rejected table from bronze."""
    lake.silver_rejected.overwrite(
        build_rejected_table((bronze or lake.bronze_readings).read())
    )


def transform_silver(lake: Lake, bronze: Table | None = None) -> None:
    """Rebuild both silver tables from ``bronze``, which defaults to ``bronze_readings``.

    Pass ``bronze_arrivals`` if the lake's raw files are loaded incrementally.
    """
    rebuild_rejected(lake, bronze)
    rebuild_clean(lake, bronze)


def transform_layouts(lake: Lake, layouts: Mapping[str, DataFrame]) -> None:
    """Rebuild both silver tables from several raw layouts, whose readings may overlap.

    Each row is tagged with its ``layout``. Clean rows drop layout-specific columns to avoid name
    collisions with the site registry; rejected rows keep all columns.
    """
    combined = union_all(
        df.withColumn("layout", F.lit(name)) for name, df in layouts.items()
    )
    lake.silver_rejected.overwrite(build_rejected_table(combined))
    valid = union_layouts(layouts)
    dedup = partial(dedup_tagged, names=list(layouts))
    write_clean(lake, _clean_by_site(valid, dedup, lake.bronze_sites.read()), combined)


def merge_updates(lake: Lake, updates: DataFrame) -> None:
    """Upsert corrected and late readings into the clean table, rewriting only affected partitions.

    A valid update takes precedence over the original reading. Updates are ranked by latest
    ``ingested_at``, then lowest value. Merged rows record ``is_update`` and ``ingested_at``, making
    merges idempotent and order-independent. Invalid updates are deduplicated and quarantined.
    Valid updates are also stored separately so that a rebuild or backfill can reapply them.
    """
    _append_new_rejects(lake.silver_rejected_updates, build_rejected_table(updates))
    valid = filter_valid(updates).select(*READING_COLUMNS, "ingested_at")
    lake.silver_corrections.append(valid, rebalance=False)
    enriched = to_silver_rows(
        _latest_corrections(valid), lake.bronze_sites.read(), updates
    )
    upsert(lake.silver_readings, enriched, READING_KEY, _prefer_corrections)


def merge_arrivals(lake: Lake, readings: DataFrame) -> None:
    """Merge newly loaded raw readings into both silver tables, using the same rules as a rebuild.

    A raw reading replaces a higher raw value but never a correction. Files with no superseded rows
    are not rewritten.
    """
    _append_new_rejects(lake.silver_rejected, build_rejected_table(readings))
    null_update_cols = {
        "ingested_at": F.lit(None).cast("long"),
        "is_update": F.lit(None).cast("boolean"),
    }
    clean = build_clean_table(
        readings, lake.bronze_sites.read(), by_site=True
    ).withColumns(null_update_cols)
    if lake.silver_readings.exists():
        merge_by_file(lake.silver_readings, clean, READING_KEY, _prefer_corrections)
    else:
        write_clean(lake, clean, readings)


def backfill_days(
    lake: Lake, readings: DataFrame, first_day: date, last_day: date
) -> None:
    """Rebuild the partitions for ``first_day`` through ``last_day`` (inclusive) from ``readings``.

    Other partitions and merged corrections are preserved. A day in the range with no remaining
    valid readings is cleared.
    """
    silver = lake.silver_readings
    end_exclusive = last_day + timedelta(days=1)
    silver.recover()
    in_range = scan_date_range(readings, first_day, end_exclusive)
    deduped = _apply_corrections(
        lake, dedup_lowest(filter_valid(in_range).select(*READING_COLUMNS))
    )
    deduped = scan_date_range(deduped, first_day, end_exclusive)
    enriched = to_silver_rows(deduped, lake.bronze_sites.read(), in_range)

    is_backfill_day = F.make_date(*DATE_PARTS).between(first_day, last_day)
    existing_partitions = (
        silver.partitions().filter(is_backfill_day).collect() if silver.exists() else []
    )
    silver.replace_partitions(
        enriched, emptied=[partition.folder for partition in existing_partitions]
    )


def _clean_by_site(
    valid: DataFrame,
    dedup: Callable[[DataFrame, Sequence[str]], DataFrame],
    sites: DataFrame,
) -> DataFrame:
    return aggregate_and_enrich(
        valid, dedup, select_site_attributes(sites)
    ).withColumns(date_parts(TS))


def _latest_corrections(valid: DataFrame) -> DataFrame:
    return dedup_latest(valid).withColumn("is_update", F.lit(True))


def _prefer_corrections(
    rows: DataFrame, keys: Sequence[str] = READING_KEY
) -> DataFrame:
    return dedup_latest(rows, keys, versions=("is_update", "ingested_at"))


def _apply_corrections(lake: Lake, deduped: DataFrame) -> DataFrame:
    """Return the deduplicated raw readings with the latest stored corrections upserted."""
    if not lake.silver_corrections.exists():
        return deduped
    corrections = _latest_corrections(lake.silver_corrections.read())
    uncorrected = null_safe_join(
        deduped, corrections.select(*READING_KEY), READING_KEY, "left_anti"
    )
    return union_all([uncorrected, corrections])


def _append_new_rejects(table: Table, rejects: DataFrame) -> None:
    """Append rejected rows not already in the table. Columns missing on either side become null."""
    table.recover()
    if table.exists():
        existing = table.read()
        rejects = union_all([rejects, existing.limit(0)])
        rejects = rejects.subtract(union_all([rejects.limit(0), existing]))
    table.append(rejects)
