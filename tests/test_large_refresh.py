"""Tests for refreshing gold when the updates exceed the broadcast threshold."""

import pytest

from meterlake import schemas
from meterlake.functions.clock import date_parts
from meterlake.operators.joins import fits_broadcast
from meterlake.plans import gold, silver
from meterlake.queries import layers, layers_sql
from meterlake.queries.trial import create_temp_lake
from meterlake.schemas import DATE_PARTS, TS
from tests.compare import assert_same_rows, run_sql
from tests.probes import counted_rows
from tests.rows import at, list_data_files, make_df, make_sites_df

SITES = [None, *(f"site {i}" for i in range(40))]
ROWS = [(site, at(hour), 1.0 + hour % 7) for site in SITES for hour in range(8 * 24)]
SPARSE_SITE_ROWS = [
    ("sparse", at(hour), 2.0 + hour % 5) for hour in range(0, 7 * 24, 12)
]
UPDATES = [
    (site, at(hour), 99.0, 1) for site in SITES[:30] for hour in range(74, 94, 2)
]
UPDATES += [("sparse", at(75), 50.0, 1), ("new", at(80), 3.0, 1), ("new", None, 4.0, 1)]


@pytest.fixture
def lake(spark, monkeypatch):
    """Create a lake with gold partitioned by date.

    The broadcast threshold is lowered so that the sites fit but their updated hours do not.
    """
    monkeypatch.setattr(fits_broadcast, "__defaults__", (2_000,))
    return create_temp_lake(spark, gold_partition_by=DATE_PARTS)


def assert_gold_matches_full_rebuild(lake) -> None:
    hourly = lake.gold_hourly.read().toArrow()
    features = lake.gold_features.read().toArrow()
    gold.build_gold(lake)
    assert_same_rows(hourly, lake.gold_hourly.read())
    assert_same_rows(features, lake.gold_features.read())


def test_refresh_shuffles_hourly_rows_once_and_skips_unchanged_partitions(spark, lake):
    def list_gold_files() -> set[str]:
        return list_data_files(lake.gold_hourly.path) | list_data_files(
            lake.gold_features.path
        )

    lake.bronze_readings.overwrite(
        make_df(spark, ROWS + SPARSE_SITE_ROWS).withColumns(date_parts(TS))
    )
    lake.bronze_sites.overwrite(make_sites_df(spark, sparse="ALV"))
    silver.rebuild_clean(lake)
    gold.build_gold(lake)
    unaffected_files = {
        name for name in list_gold_files() if "day=6/" in name or "day=11/" in name
    }
    updates = make_df(spark, UPDATES, schemas.UPDATES)
    silver.merge_updates(lake, updates)

    with counted_rows(spark) as metrics:
        gold.refresh_gold(lake, updates)
    assert metrics["shuffled"] < 1.5 * len(ROWS)
    files_after_refresh = list_gold_files()
    assert unaffected_files and unaffected_files < files_after_refresh
    gold.refresh_gold(lake, updates)
    assert list_gold_files() == files_after_refresh
    assert_gold_matches_full_rebuild(lake)


def test_edge_case_rows_are_refreshed_by_day_without_file_level_merge(
    spark, odd_dir, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(gold, "merge_by_file", None)
    refreshed = layers.gold_incremental_refresh(spark, odd_dir)
    assert_same_rows(refreshed, run_sql(layers_sql.FEATURES_AFTER_MERGE, odd_dir))
