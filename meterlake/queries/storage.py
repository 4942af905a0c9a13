"""Raw file landing, bronze ingestion and file layout maintenance."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import date_parts
from meterlake.functions.columns import salt_hash
from meterlake.operators.audits import partition_counts, partition_summary
from meterlake.plans.bronze import ingest_bronze
from meterlake.plans.gold import HOURLY_COLUMNS, hourly_from_raw
from meterlake.queries.trial import create_temp_lake, raw_zone
from meterlake.schemas import DATE, DATE_PARTS, HOUR_KEY, KW, READING_COLUMNS, SITE, TS
from meterlake.session import shuffle_partitions
from meterlake.sources import folders, layout
from meterlake.sources.dataset import INDEXED_READINGS, READINGS, SITES, UPDATES
from meterlake.sources.folders import append_by_date, scan_evolving, scan_partitioned
from meterlake.sources.layout import TARGET_FILE_BYTES, with_file_positions
from meterlake.sources.tables import register_dataset
from meterlake.sources.workspace import create_work_dir, temporary_folder
from meterlake.streaming.jobs import ingest_new_files

# A partition needs about this many files for effective data skipping on both Z-order columns.
_Z_ORDER_FILE_COUNT = 32


def _land_updates(spark: SparkSession, data_dir: str, raw_root: str) -> None:
    append_by_date(UPDATES.read(spark, data_dir).select(*READING_COLUMNS), raw_root)


def raw_append_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the readings, then the updates, to date partitions and count the rows in each.

    The raw zone is append-only: nothing is validated or overwritten, so every downstream layer can
    be rebuilt from it. Rows with a null timestamp go to the null date partition.
    """
    raw_root = create_work_dir(spark, "raw")
    append_by_date(READINGS.read(spark, data_dir), raw_root)
    _land_updates(spark, data_dir, raw_root)
    return partition_counts(scan_partitioned(spark, raw_root, READINGS.schema))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a raw zone into both bronze tables, including invalid rows, and return the readings.

    Bronze gives downstream jobs a stable table to read while files keep arriving. Each raw row is
    returned unchanged, with year, month and day columns derived from its timestamp.
    """
    lake = create_temp_lake(spark)
    with raw_zone(spark, data_dir) as raw_root:
        ingest_bronze(lake, raw_root)
    return lake.bronze_readings.read()


def bronze_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw files incrementally in three runs: the readings, the updates, then no new files.

    The cost of a run scales with the new files, not the whole raw zone. ``run_no`` identifies the
    run that ingested each row and shows that no row was ingested twice.
    """
    lake = create_temp_lake(spark)
    with temporary_folder(spark, "raw") as raw_root:
        append_by_date(READINGS.read(spark, data_dir), raw_root)
        ingest_new_files(lake, raw_root, 1, READINGS.schema).awaitTermination()
        _land_updates(spark, data_dir, raw_root)
        ingest_new_files(lake, raw_root, 2, READINGS.schema).awaitTermination()
        ingest_new_files(lake, raw_root, 3, READINGS.schema).awaitTermination()
    return lake.bronze_arrivals.read().select(*READING_COLUMNS, *DATE_PARTS, "run_no")


def stream_evolving_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw files with schema evolution and count rows and non-null values per run and day.

    The second run infers the new columns from the files and adds them to the table. Rows from the
    first run are not reingested and have nulls in those columns.
    """
    lake = create_temp_lake(spark)
    with temporary_folder(spark, "raw") as raw_root:
        for run_no, source in enumerate([READINGS, INDEXED_READINGS], start=1):
            append_by_date(source.read(spark, data_dir), raw_root)
            ingest_new_files(lake, raw_root, run_no).awaitTermination()
    # Declare the schema explicitly, since an empty source writes no files to infer it from.
    lake.bronze_arrivals.declare(INDEXED_READINGS.schema)
    return (
        lake.bronze_arrivals.read()
        .groupBy("run_no", F.make_date(*DATE_PARTS).alias(DATE))
        .agg(
            F.count("*").alias("nb_rows"),
            F.count(KW).alias("nb_values"),
            F.count("site_idx").alias("nb_site_idx"),
            F.count("base_load_kw").alias("nb_base_load"),
            F.count("ts_idx").alias("nb_ts_idx"),
        )
    )


def register_raw_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a raw directory as a table, discover new partitions, and summarize each day.

    Analysts can then query the raw zone by name without copying it. Each summary row has the row
    count, the distinct site count, and the first and last timestamps.
    """
    lake = create_temp_lake(spark)
    table_name = f"{lake.database}.raw_readings"
    raw_root = f"{lake.root}/raw"
    append_by_date(READINGS.read(spark, data_dir), raw_root)
    register_dataset(spark, table_name, raw_root)
    _land_updates(spark, data_dir, raw_root)
    return partition_summary(register_dataset(spark, table_name, raw_root).read())


def scan_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a raw directory containing files with both the three-column and six-column schemas.

    Columns are matched by name and the newer columns are null for older files, so a schema change
    does not require rewriting historical data.
    """
    raw_root = create_work_dir(spark, "raw")
    for source in (READINGS, INDEXED_READINGS):
        source.read(spark, data_dir).write.parquet(raw_root, mode="append")
    return scan_evolving(spark, raw_root)


def scan_date_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-12-30 18:00:00",
    end: str = "2026-01-02 06:00:00",
) -> DataFrame:
    """Write the readings partitioned by date and read back a time range using partition pruning.

    ``start`` is inclusive and ``end`` is exclusive, so adjacent ranges have no overlap or gap.
    """
    raw_root = create_work_dir(spark, "raw")
    append_by_date(READINGS.read(spark, data_dir), raw_root)
    return folders.scan_date_range(
        scan_partitioned(spark, raw_root, READINGS.schema), start, end
    )


def compact_small_files(
    spark: SparkSession, data_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the hourly files in each date partition and return each row with its output file.

    Opening a file costs about as much as reading a small one, so compaction speeds up later scans.
    The rows and their partitions are unchanged.
    """
    output_path = f"{create_work_dir(spark, 'compacted')}/readings"
    with temporary_folder(spark, "raw") as raw_root:
        _land_hourly_files(READINGS.read(spark, data_dir), raw_root)
        layout.compact_files(spark, raw_root, output_path, file_bytes)
    return with_file_positions(
        scan_partitioned(spark, output_path, READINGS.schema)
    ).drop("row_no")


def _land_hourly_files(readings: DataFrame, raw_root: str) -> None:
    """Simulate an hourly collector by writing date-partitioned files of one clock hour each."""
    min_tasks = readings.count() / layout.TARGET_FILE_ROWS
    tasks_per_hour = math.ceil(
        max(shuffle_partitions(readings.sparkSession), min_tasks) / 24
    )
    salt = F.pmod(salt_hash(*readings.columns), F.lit(tasks_per_hour)).cast("int")
    partition_id = salt * 24 + F.zeroifnull(F.hour(TS))
    by_hour = readings.repartitionById(24 * tasks_per_hour, partition_id).withColumns(
        date_parts(TS)
    )
    with folders.bounded_task_size(readings.sparkSession):
        by_hour.write.parquet(raw_root, mode="append", partitionBy=list(DATE_PARTS))


def cluster_files_by_site(
    spark: SparkSession, data_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Cluster each date partition by site and return the readings with their file and position.

    A filter on one site can then skip nearly all files in a partition, without the millions of
    directories that partitioning by site would create.
    """
    return _cluster_readings(spark, data_dir, [SITE], file_bytes)


def cluster_files_by_site_and_hour(
    spark: SparkSession, data_dir: str, file_bytes: int | None = None
) -> DataFrame:
    """Z-order the readings by site and timestamp, so filters on either column skip most files.

    Each filter skips fewer files than it would with a linear sort on its column. ``file_bytes``
    defaults to ``TARGET_FILE_BYTES``, reduced if the largest partition would have too few files.
    """
    if file_bytes is None:
        readings = READINGS.read(spark, data_dir)
        daily_counts = readings.groupBy(F.to_date(TS)).count()
        largest_share = (
            daily_counts.agg(F.max("count") / F.sum("count")).first()[0] or 0
        )
        bytes_per_file = (
            layout.stored_bytes(readings) * largest_share / _Z_ORDER_FILE_COUNT
        )
        file_bytes = min(int(bytes_per_file) + 1, TARGET_FILE_BYTES)
    return _cluster_readings(spark, data_dir, [SITE, TS], file_bytes)


def _cluster_readings(
    spark: SparkSession, data_dir: str, columns: list, file_bytes: int
) -> DataFrame:
    output_path = f"{create_work_dir(spark, 'clustered')}/readings"
    readings = READINGS.read(spark, data_dir).withColumns(date_parts(TS))
    layout.cluster_files(readings, output_path, columns, file_bytes)
    return with_file_positions(scan_partitioned(spark, output_path, READINGS.schema))


def gold_table_upkeep(
    spark: SparkSession, data_dir: str, file_rows: int | None = None
) -> DataFrame:
    """Write the hourly table partitioned by region, then cluster by site and hour for data skipping.

    Returns the rows with their ``file_name`` and the ``target_rows`` per file. The target defaults
    to ``TARGET_FILE_ROWS``, reduced if the largest partition would have too few files.
    """
    table = create_temp_lake(spark).gold_hourly
    hourly = hourly_from_raw(
        READINGS.read(spark, data_dir), SITES.read(spark, data_dir)
    )
    table.overwrite(hourly, rebalance=False)
    if file_rows is None:
        region_counts = partition_counts(table.read(), table.partition_by)
        max_region_rows = region_counts.agg(F.max("nb_rows")).first()[0] or 1
        file_rows = min(
            math.ceil(max_region_rows / _Z_ORDER_FILE_COUNT), layout.TARGET_FILE_ROWS
        )
    layout.rewrite_table(table, HOUR_KEY, file_rows)
    return table.read().select(
        *HOURLY_COLUMNS,
        layout.file_name(table.partition_by).alias("file_name"),
        F.lit(file_rows).cast("long").alias("target_rows"),
    )
