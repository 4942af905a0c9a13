"""Tests for validating key uniqueness in clean time series without shuffling every key."""

import pytest

from meterlake.functions.clock import date_parts
from meterlake.operators.quality import UniqueKey, check_quality
from meterlake.plans import gate, gold, silver
from meterlake.schemas import SITE, TS
from tests.probes import counted_rows
from tests.rows import at, make_df, make_sites_df

TIMES = [
    None,
    at(-500_000, seconds=-0.5),
    at(seconds=1e-6),
    *(at(0, 15 * n) for n in range(130)),
]
SERIES = [(site, time, 1.0) for site in (None, "A") for time in TIMES]


@pytest.mark.parametrize(
    ("repeats", "nb_failed"),
    [
        ([], 0),
        (SERIES[:1], 2),
        (SERIES[1:2], 2),
        (SERIES[2:3], 2),
        (SERIES[-1:] * 2, 3),
    ],
)
def test_unique_key_check_counts_all_duplicates(spark, repeats, nb_failed):
    rows = SERIES + repeats
    report = check_quality(make_df(spark, rows), [UniqueKey("once", (SITE, TS), TS)])
    assert report.collect() == [("once", len(rows), nb_failed, not repeats)]


def test_quality_gate_avoids_per_key_shuffle_for_silver_and_gold(spark, lake):
    rows = [
        (f"site {site}", at(0, 15 * step), 1.0)
        for site in range(200)
        for step in range(96)
    ]
    readings = make_df(spark, rows).withColumns(date_parts(TS))
    lake.bronze_readings.overwrite(readings)
    lake.bronze_sites.overwrite(make_sites_df(spark, A="ALV"))
    silver.rebuild_clean(lake)
    gold.write_hourly(lake)
    for table in (lake.silver_readings, lake.gold_hourly):
        table.overwrite(table.read().coalesce(1), rebalance=False)
    with counted_rows(spark) as metrics:
        report = gate.check_layers(lake).filter("rule_name = 'key_unique'").collect()
    assert metrics["shuffled"] < 1.2 * len(rows)
    counts = {row.layer: (row.nb_checked, row.nb_failed) for row in report}
    assert counts == {"bronze": (19_200, 0), "silver": (19_200, 0), "gold": (4_800, 0)}
