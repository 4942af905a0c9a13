"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from meterlake.plans.silver import build_clean_table
from meterlake.queries import audits, preparation, reporting
from meterlake.sources.dataset import INDEXED_READINGS, READINGS, SITES
from tests.probes import counted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_cleaning_pushes_down_filters_and_partially_aggregates_before_single_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(
        build_clean_table(READINGS.read(spark, small_dir), SITES.read(spark, small_dir))
    )
    after_shuffle, before_shuffle = re.split(r"\bExchange ", plan)
    assert "BroadcastHashJoin" in after_shuffle
    assert "partial_min" in before_shuffle
    assert "GreaterThanOrEqual(consumption_kw,0.0)" in before_shuffle


def test_cleaning_prunes_unused_columns(spark, small_dir, plan_of):
    indexed_readings = INDEXED_READINGS.read(spark, small_dir)
    assert "site_idx" not in plan_of(
        build_clean_table(indexed_readings, SITES.read(spark, small_dir))
    )


@pytest.mark.parametrize(
    ("query", "nb_scans"),
    [(audits.layer_reconciliation, 1), (preparation.rejects_with_reason, 2)],
)
def test_audit_avoids_redundant_scans_of_readings(spark, small_dir, query, nb_scans):
    with counted_rows(spark) as metrics:
        query(spark, small_dir).collect()
    assert (
        0 < metrics["read"] < (nb_scans + 0.1) * READINGS.read(spark, small_dir).count()
    )


def test_top_consumers_uses_partial_window_group_limit(spark, small_dir, plan_of):
    plan = plan_of(reporting.top_consumers_by_region(spark, small_dir))
    assert re.search("WindowGroupLimit .* 10, Partial", plan)
