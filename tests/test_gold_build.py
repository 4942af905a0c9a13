"""Tests for building both gold tables without shuffling individual hourly rows."""

import pytest

from meterlake.operators.features import add_forecast_features
from meterlake.operators.hourly import hourly_consumption
from meterlake.plans import gold, silver
from meterlake.queries.trial import create_temp_lake
from meterlake.sources.tables import Table
from tests.compare import assert_same_rows
from tests.probes import counted_rows
from tests.rows import at, make_df, make_sites_df


def test_build_gold_shuffles_only_daily_records(spark):
    rows = [
        (f"site {site}", at(hour), hour / 4) for site in range(50) for hour in range(72)
    ]
    rows += [(None, None, 1.0), (None, at(3), 2.0), ("site 1", at(5, 20), 9.0)]
    lake = create_temp_lake(spark, file_format="orc")
    cleaned = silver.build_clean_table(
        make_df(spark, rows), make_sites_df(spark, **{"site 1": "ALV"})
    )
    lake.silver_readings.overwrite(cleaned.coalesce(1), rebalance=False)
    with counted_rows(spark) as metrics:
        gold.build_gold(lake)
    assert metrics["shuffled"] < len(rows) / 10
    hourly = hourly_consumption(lake.silver_readings.read())
    features = add_forecast_features(hourly)
    assert_same_rows(lake.gold_hourly.read().select(hourly.columns), hourly)
    assert_same_rows(lake.gold_features.read().select(features.columns), features)
