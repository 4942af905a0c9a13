"""Tests for the lake's batch jobs: reruns, partial updates, the quality gate and recovery."""

from datetime import date
from pathlib import Path

import pytest

from meterlake import schemas
from meterlake.plans import gate, gold, silver
from meterlake.plans.lake import BY_REGION, Lake
from meterlake.queries.trial import create_temp_lake
from meterlake.schemas import DATE_PARTS, KW, READING_COLUMNS, SITE
from meterlake.sources.folders import append_by_date
from tests.compare import assert_same_rows
from tests.rows import NAN, at, row_multiset, list_data_files, make_df, make_sites_df

READINGS = [
    (site, at(hour), 1.0 + hour % 24) for site in ("A", "B", None) for hour in range(60)
]


def populate_silver(lake: Lake, rows=READINGS) -> Lake:
    lake.bronze_sites.overwrite(make_sites_df(lake.spark, A="ALV", B="BRZ"))
    cleaned = silver.build_clean_table(
        make_df(lake.spark, rows), lake.bronze_sites.read()
    )
    lake.silver_readings.overwrite(cleaned)
    return lake


def assert_gold_matches_full_rebuild(lake: Lake) -> None:
    hourly = lake.gold_hourly.read().toArrow()
    features = lake.gold_features.read().toArrow()
    gold.build_gold(lake)
    assert_same_rows(hourly, lake.gold_hourly.read())
    assert_same_rows(features, lake.gold_features.read())


def list_layer_files(lake: Lake, substring: str = "") -> set[str]:
    tables = lake.silver_readings, lake.gold_hourly, lake.gold_features
    return {
        name
        for table in tables
        for name in list_data_files(table.path)
        if substring in name
    }


def test_merge_updates_is_order_independent_and_idempotent(spark, lake):
    populate_silver(lake, [("A", at(0), 1.0), ("B", at(0), 1.0), (None, None, 1.0)])
    newer = [("A", at(0), 9.0, 2), ("B", at(0), NAN, 3), (None, None, 8.0, None)]
    older = [("A", at(0), 5.0, 1), ("C", at(0), 7.0, 1), (None, None, 8.5, None)]
    for batch in (newer, older, newer):
        silver.merge_updates(lake, make_df(spark, batch, schemas.UPDATES))
    assert row_multiset(
        lake.silver_readings.read().select(SITE, KW, "ingested_at", "region")
    ) == row_multiset(
        [
            ("A", 9, 2, "ALV"),
            ("B", 1, None, "BRZ"),
            ("C", 7, 1, None),
            (None, 8, None, None),
        ]
    )
    assert row_multiset(
        lake.silver_rejected_updates.read().drop(*DATE_PARTS)
    ) == row_multiset([newer[1]])


def test_backfill_overwrites_only_requested_days_even_without_valid_rows(spark, lake):
    populate_silver(
        lake, [("A", at(24 * day), 5.0) for day in range(3)] + [("A", None, 5.0)]
    )
    first_day_files = {
        name for name in list_data_files(lake.silver_readings.path) if "day=4/" in name
    }
    silver.merge_updates(lake, make_df(spark, [("C", at(25), 8.0, 1)], schemas.UPDATES))
    redelivered = make_df(
        spark, [("A", at(0), 1.0), ("B", at(24), 2.0), ("A", at(48), -1.0)]
    )
    silver.backfill_days(lake, redelivered, date(2026, 1, 5), date(2026, 1, 6))
    assert row_multiset(
        lake.silver_readings.read().select(*READING_COLUMNS)
    ) == row_multiset(
        [("A", at(0), 5.0), ("B", at(24), 2.0), ("C", at(25), 8.0), ("A", None, 5.0)]
    )
    assert first_day_files and first_day_files <= list_data_files(
        lake.silver_readings.path
    )


@pytest.mark.parametrize(
    ("layout", "untouched"), [(BY_REGION, "=BRZ/"), (DATE_PARTS, "day=4/")]
)
def test_incremental_gold_refresh_matches_full_rebuild(spark, layout, untouched):
    rows_with_gap = [row for row in READINGS if row[:2] != ("A", at(30))]
    lake = populate_silver(
        create_temp_lake(spark, gold_partition_by=layout), rows_with_gap
    )
    gold.build_gold(lake)
    unaffected_files = {
        name for name in list_data_files(lake.gold_features.path) if untouched in name
    }

    rows = [
        ("A", at(30), 99.0, 1),
        (None, at(26, 15), 50.0, 1),
        ("new", at(59), 1.0, 1),
    ]
    updates = make_df(spark, [*rows, ("B", at(1), -1.0, 1)], schemas.UPDATES)
    silver.merge_updates(lake, updates)
    for _ in range(2):
        gold.refresh_gold(lake, updates)
    assert unaffected_files and unaffected_files <= list_data_files(
        lake.gold_features.path
    )
    assert_gold_matches_full_rebuild(lake)


def test_two_lakes_cannot_share_a_database(spark, tmp_path):
    root = str(tmp_path / "it's a lake")
    original = populate_silver(Lake(spark, root, "shared"))
    reopened = Lake(spark, f"{root}/", "shared")
    assert original.root == reopened.root
    assert reopened.silver_readings.read().count() == len(READINGS)
    with pytest.raises(ValueError, match="belongs to"):
        Lake(spark, str(tmp_path / "another"), "shared")
