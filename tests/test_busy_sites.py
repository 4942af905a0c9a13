"""Tests for deduplicating and enriching readings with skewed site keys in a single shuffle."""

from meterlake.operators.cleaning import dedup_lowest
from meterlake.operators.joins import aggregate_and_enrich
from meterlake.schemas import SITE
from tests.probes import counted_rows
from tests.rows import at, row_multiset, make_df, make_sites_df

REGIONS = {"plant": "ALV", "home": "BRZ"}
SKEWED_ROWS = [
    (site, at(seconds=n), 1.0)
    for site in ("plant", "unlisted", None)
    for n in range(2_000)
]
UNIQUE_ROWS = [*SKEWED_ROWS, ("home", at(0), 1.0)]
EXPECTED_ENRICHED = row_multiset((*row, REGIONS.get(row[0])) for row in UNIQUE_ROWS)


def collect_cleaned_rows(spark):
    readings = make_df(
        spark, UNIQUE_ROWS + [(*row[:2], 2.0) for row in UNIQUE_ROWS[::500]]
    )
    sites = make_sites_df(spark, **REGIONS).select(SITE, "region")
    return row_multiset(aggregate_and_enrich(readings, dedup_lowest, sites))


def test_skewed_readings_are_shuffled_once(spark):
    with counted_rows(spark) as metrics:
        assert collect_cleaned_rows(spark) == EXPECTED_ENRICHED
    assert metrics["shuffled"] < 1.1 * len(UNIQUE_ROWS)


def test_skewed_readings_are_enriched_with_auto_broadcast_disabled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert collect_cleaned_rows(spark) == EXPECTED_ENRICHED
