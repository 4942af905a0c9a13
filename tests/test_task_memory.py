"""Tests that file copy jobs do not buffer rows, so task memory does not grow with file size."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from meterlake.queries.storage import stream_evolving_ingest
from meterlake.schemas import KW, READINGS, SITE, TS
from meterlake.session import clone_session
from meterlake.sources import dataset
from meterlake.sources.folders import append_by_date, scan_partitioned
from tests.probes import counted_rows
from tests.rows import row_multiset, list_data_files


def generate_single_day_readings(spark, num_rows: int, site: str = "A"):
    noon = F.lit("2026-01-04 12:00").cast("timestamp_ntz")
    columns = F.lit(site).alias(SITE), noon.alias(TS), F.lit(1.0).alias(KW)
    return spark.range(0, num_rows, 1, 2).select(*columns)


@pytest.mark.parametrize("shuffle_partitions", [8, 2_000])
def test_append_by_date_does_not_buffer_rows(spark, tmp_path, shuffle_partitions):
    session = clone_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    with counted_rows(spark) as metrics:
        append_by_date(generate_single_day_readings(session, 1_000), str(tmp_path))
    assert metrics["task_memory"] == 0
    assert len(list_data_files(tmp_path)) == 1
    assert row_multiset(scan_partitioned(spark, str(tmp_path)).select("day")) == {
        (4,): 1_000
    }


def test_ingest_with_schema_evolution_does_not_buffer_input_files(spark, tmp_path):
    # Use an artificially long ID that compresses well on disk but is large in memory.
    site, num_rows = "x" * 2_000, 100_000
    generate_single_day_readings(spark, num_rows, site).coalesce(1).write.parquet(
        dataset.READINGS.path(tmp_path)
    )
    index = F.lit(7).cast("bigint")
    new_columns = {"site_idx": index, "base_load_kw": F.lit(2.0), "ts_idx": index}
    generate_single_day_readings(spark, 10).withColumns(new_columns).write.parquet(
        dataset.INDEXED_READINGS.path(tmp_path)
    )
    with counted_rows(spark) as metrics:
        summary = row_multiset(stream_evolving_ingest(spark, str(tmp_path)))
    assert metrics["task_memory"] < num_rows * len(site) / 2
    day = date(2026, 1, 4)
    assert summary == row_multiset(
        [(1, day, num_rows, num_rows, 0, 0, 0), (2, day, 10, 10, 10, 10, 10)]
    )
