"""Tests for folder and table storage: round trips, data preserved by writes, and recovery."""

import math
from dataclasses import replace
from itertools import pairwise
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterlake.functions.clock import date_parts
from meterlake.operators.cleaning import dedup_lowest
from meterlake.queries import layers_sql, storage
from meterlake.schemas import DATE_PARTS, HOUR_KEY, KW, READING_COLUMNS, SITE, TS
from meterlake.sources import filesystem, folders, workspace
from meterlake.sources.dataset import READINGS
from meterlake.sources.tables import Table, register_dataset
from tests.brute_force import group_by
from tests.compare import assert_same_rows, run_sql
from tests.rows import NAN, at, row_multiset, list_data_files, make_df

THREE_DAY_ROWS = [("A", at(0), 1.0), ("B", at(24), 2.0), (None, None, NAN)]


def create_df_with_date_parts(spark, rows):
    return make_df(spark, rows).withColumns(date_parts(TS))


def read_stored_rows(table: Table):
    return row_multiset(table.read().select(*READING_COLUMNS))


def measure_file_overlap(rows, column: str) -> tuple[float, int, int]:
    """Return the mean number of matching files per value, file count and distinct value count.

    A file matches a value if its min/max range for `column` contains that value.
    """
    files = group_by(rows, lambda row: row.file_name).values()
    file_values = [{row[column] for row in file} - {None} for file in files]
    values = set().union(*file_values)
    ranges = [(min(vals), max(vals)) for vals in file_values if vals]
    num_hits = sum(low <= value <= high for value in values for low, high in ranges)
    return num_hits / max(len(values), 1), len(files), max(len(values), 1)


@pytest.fixture
def table(spark, lake):
    """Return a table of `THREE_DAY_ROWS` with three date partitions, one for null dates."""
    readings = lake.table("readings", DATE_PARTS)
    readings.overwrite(create_df_with_date_parts(spark, THREE_DAY_ROWS))
    return readings


@pytest.fixture(params=["10m", "-1"], ids=["keys broadcast", "keys shuffled"])
def either_join(request, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", request.param)


def test_append_adds_one_file_per_partition_and_keeps_existing_files(spark, tmp_path):
    batch_df = make_df(spark, THREE_DAY_ROWS * 20).repartition(6)
    folders.append_by_date(batch_df, str(tmp_path))
    initial_files = list_data_files(tmp_path)
    folders.append_by_date(batch_df, str(tmp_path))
    assert len(initial_files) == 3 and initial_files < list_data_files(tmp_path)
    assert row_multiset(folders.scan_partitioned(spark, str(tmp_path))) == row_multiset(
        create_df_with_date_parts(spark, THREE_DAY_ROWS * 40)
    )


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    rows = [("A", at(seconds=second), second / 7) for second in range(4_000)]
    folders.append_by_date(
        make_df(spark, rows + THREE_DAY_ROWS).repartition(8), str(tmp_path)
    )
    assert sum("day=4/" in name for name in list_data_files(tmp_path)) >= 4


def test_scan_ignores_files_outside_date_partitions(spark, tmp_path):
    make_df(spark, THREE_DAY_ROWS).write.parquet(str(tmp_path / folders.REGISTER_FILE))
    assert folders.scan_partitioned(spark, str(tmp_path)).collect() == []
    folders.append_by_date(make_df(spark, [("A", None, 1.0)]), str(tmp_path))
    null_date_df = folders.scan_partitioned(spark, str(tmp_path))
    assert null_date_df.collect() == [("A", None, 1.0, None, None, None)]
    assert null_date_df.dtypes[3:] == [(part, "int") for part in DATE_PARTS]


def test_scan_raises_on_missing_raw_zone(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        folders.scan_partitioned(spark, str(tmp_path / "misspelt"))


def test_date_range_scan_prunes_partitions(spark, tmp_path):
    folders.append_by_date(make_df(spark, THREE_DAY_ROWS), str(tmp_path))
    for name in list_data_files(tmp_path):
        if "day=4/" not in name:
            (tmp_path / name).write_text(
                "damaged on purpose, so that opening it would fail"
            )
    readings = folders.scan_partitioned(spark, str(tmp_path), READINGS.schema)
    assert folders.scan_date_range(readings, at(0), at(24)).select(SITE).collect() == [
        ("A",)
    ]


def test_overwrite_replaces_schema_and_stale_partitions(spark, table):
    table.overwrite(create_df_with_date_parts(spark, [("C", at(48), 3.0)]).drop(KW))
    assert table.read().collect() == [("C", at(48), 2026, 1, 6)]


def test_failed_overwrite_leaves_existing_rows_readable(spark, table):
    failing_expr = F.when(F.col(SITE) == "B", F.raise_error("made to fail")).otherwise(
        9.0
    )
    with pytest.raises(PySparkException, match="made to fail"):
        table.overwrite(table.read().withColumn(KW, failing_expr), rebalance=False)
    assert (
        read_stored_rows(table)
        == row_multiset(spark.table(table.name).select(*READING_COLUMNS))
        == row_multiset(THREE_DAY_ROWS)
    )


@pytest.mark.parametrize("other", [{"file_format": "orc"}, {"partition_by": ("year",)}])
def test_layout_change_requires_full_overwrite(spark, table, other):
    altered_table = replace(table, **other)
    with pytest.raises(ValueError, match="rewrite it whole"):
        altered_table.append(create_df_with_date_parts(spark, THREE_DAY_ROWS))
    altered_table.overwrite(table.read())
    spark.sql(f"DROP TABLE {table.name}")
    altered_table.append(create_df_with_date_parts(spark, THREE_DAY_ROWS))
    assert read_stored_rows(altered_table) == row_multiset(THREE_DAY_ROWS * 2)


def test_table_is_recovered_after_catalog_entry_is_dropped(spark, lake):
    rows = [(1, "007"), (2, None), (3, "12")]
    by_region = lake.table("by_region", ("region",))
    by_region.overwrite(make_df(spark, rows, "number int, region string"))
    spark.sql(f"DROP TABLE {by_region.name}")
    assert by_region.exists()
    assert row_multiset(by_region.read()) == row_multiset(rows)


def test_register_dataset_discovers_new_partitions_and_columns(spark, lake, tmp_path):
    name, root = f"{lake.database}.raw", str(tmp_path)
    folders.append_by_date(make_df(spark, THREE_DAY_ROWS[:1]), root)
    register_dataset(spark, name, root)
    folders.append_by_date(
        make_df(spark, THREE_DAY_ROWS[1:2]).withColumn("added", F.lit(7)), root
    )
    for _ in range(2):
        register_dataset(spark, name, root)
        assert row_multiset(spark.table(name).select("day", "added")) == row_multiset(
            [(4, None), (5, 7)]
        )


def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    spark, odd_dir
):
    compacted = storage.compact_small_files(spark, odd_dir).collect()
    source = READINGS.read(spark, odd_dir).withColumns(date_parts(TS))
    assert row_multiset(row[:6] for row in compacted) == row_multiset(source)
    assert len({row.file_name for row in compacted}) == len(
        {row[3:6] for row in compacted}
    )


def test_clustered_files_are_sorted_by_site_and_do_not_overlap(spark, odd_dir):
    clustered = (
        storage.cluster_files_by_site(spark, odd_dir).orderBy("row_no").collect()
    )
    assert row_multiset(row[:3] for row in clustered) == row_multiset(
        READINGS.read(spark, odd_dir)
    )
    for day_rows in group_by(clustered, lambda row: row[3:6]).values():
        ranges = []
        for file_rows in group_by(day_rows, lambda row: row.file_name).values():
            sites = [(row[SITE] is not None, row[SITE] or "") for row in file_rows]
            assert sites == sorted(sites)
            assert [row.row_no for row in file_rows] == list(range(len(file_rows)))
            ranges.append((sites[0], sites[-1]))
        assert all(prev[1] <= curr[0] for prev, curr in pairwise(sorted(ranges)))


def test_z_order_preserves_rows_and_enables_file_skipping_by_site_and_time(
    spark, odd_dir
):
    clustered = storage.cluster_files_by_site_and_hour(spark, odd_dir).collect()
    assert row_multiset(row[:3] for row in clustered) == row_multiset(
        READINGS.read(spark, odd_dir)
    )
    day_rows = [row for row in clustered if row[3:6] == (2026, 1, 3)]
    for column in (SITE, TS):
        avg_files_scanned, num_files, _ = measure_file_overlap(day_rows, column)
        assert avg_files_scanned < 0.4 * num_files


def test_gold_maintenance_preserves_rows_and_enables_file_skipping_by_site_and_hour(
    spark, odd_dir
):
    result = storage.gold_table_upkeep(spark, odd_dir)
    expected = run_sql(layers_sql.HOURLY_TABLE, odd_dir)
    assert_same_rows(result.drop("file_name", "target_rows"), expected)
    for rows in group_by(result.collect(), lambda row: row.region).values():
        sizes = [
            len(file) for file in group_by(rows, lambda row: row.file_name).values()
        ]
        assert len(sizes) == math.ceil(len(rows) / rows[0].target_rows)
        assert max(sizes) <= rows[0].target_rows
        for column in HOUR_KEY:
            avg_files_scanned, num_files, num_values = measure_file_overlap(
                rows, column
            )
            assert (
                avg_files_scanned <= 2 * math.sqrt(num_files) + num_files / num_values
            )


def test_intermediate_data_is_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized = workspace.materialize(make_df(spark, THREE_DAY_ROWS), "copy")
    assert row_multiset(materialized) == row_multiset(THREE_DAY_ROWS)
    assert materialized.inputFiles() and all(
        checkpoint_dir in name for name in materialized.inputFiles()
    )
    with workspace.temporary_folder(spark, "scratch") as folder:
        assert folder.startswith(checkpoint_dir) and filesystem.exists(spark, folder)
    assert not filesystem.exists(spark, folder)


def test_missing_checkpoint_dir_raises_on_cluster():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(cluster_session)
