"""Tests for shuffle volume and memory usage, which limit how well the jobs scale."""

import pytest
from meterlake.functions.clock import date_parts
from meterlake.operators.cleaning import dedup_lowest
from meterlake.operators.hourly import hourly_consumption
from meterlake.plans import silver
from meterlake.queries import layers
from meterlake.schemas import DATE_PARTS, KW, SITE, TS
from meterlake.sources.dataset import INDEXED_READINGS, READINGS, SITES
from meterlake.sources.folders import append_by_date, scan_partitioned
from tests.probes import counted_rows
from tests.rows import at, row_multiset, make_df, make_sites_df

# Eight hours of readings around midnight, spread over enough sites that none is a hot key.
ROWS = [
    (f"site {site}", at(hour, minute), (site * 31 + hour + minute) % 97 / 4)
    for hour in range(20, 28)
    for minute in (0, 30)
    for site in range(1_000)
]


def create_df_with_date_parts(spark, rows):
    return make_df(spark, rows).withColumns(date_parts(TS))


@pytest.fixture
def no_broadcast(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_duplicates_are_removed_before_shuffling_by_site(spark):
    duplicates = make_df(
        spark, [(None, None, 2.0), ("A", at(0), 3.0), ("A", at(0), 1.0)] * 2_000
    )
    with counted_rows(spark) as metrics:
        cleaned = silver.build_clean_table(
            duplicates, make_sites_df(spark, A="ALV"), by_site=True
        )
        assert row_multiset(cleaned.select(KW, "region")) == row_multiset(
            [(2.0, None), (1.0, "ALV")]
        )
    assert metrics["shuffled"] < 1_000


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    make_df(spark, ROWS).write.parquet(READINGS.path(tmp_path))
    make_df(spark, ROWS[:1]).write.parquet(INDEXED_READINGS.path(tmp_path))
    make_sites_df(spark, **{"site 1": "ALV"}).write.parquet(SITES.path(tmp_path))
    return str(tmp_path)


def measure_shuffled_records_per_reading(spark, query, data_dir: str) -> float:
    with counted_rows(spark) as metrics:
        query(spark, data_dir)
    return metrics["shuffled"] / len(ROWS)


def test_quality_gate_shuffles_readings_once_then_only_keys(spark, data_dir):
    assert (
        measure_shuffled_records_per_reading(spark, layers.quality_gate, data_dir) < 4
    )


def write_uncompacted_table(spark, root: str, df) -> None:
    repartitioned = df.repartition(3 * spark.sparkContext.defaultParallelism)
    append_by_date(repartitioned, root, rebalance=False)
