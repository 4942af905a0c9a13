"""Tests for joins and aggregations on skewed data, where one key has a third of the rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from meterlake.operators import joins
from meterlake.operators.cleaning import clean_readings
from meterlake.operators.gaps import find_gaps
from meterlake.operators.lateness import with_lateness
from meterlake.operators.skew import find_frequent_keys, find_hot_keys
from meterlake.schemas import READING_KEY, SITE
from tests.rows import at, row_multiset, make_df, make_sites_df

NUM_ROWS = 9_000
REGIONS = {"plant": "ALV", "home 2": "BRZ", "never reports": "CYM"}


@pytest.fixture(scope="module")
def rows():
    """Return readings split equally between one plant, a null site ID and many small sites."""
    sites = [("plant", None, f"home {i % 900}")[i % 3] for i in range(NUM_ROWS)]
    return [(site, at(seconds=i), 1.0) for i, site in enumerate(sites)]


@pytest.fixture
def uncoalesced(configure):
    """Disable AQE coalescing, which would merge the shuffle partitions of such a small input."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def get_largest_partition_fraction(df) -> float:
    sizes = row_multiset(df.select(F.spark_partition_id()))
    return max(sizes.values()) / sizes.total()


def test_frequent_keys_include_null(spark, rows):
    readings = make_df(spark, rows)
    counts_by_site = {
        site: counts for site, *counts in find_frequent_keys(readings).collect()
    }
    expected_counts = [pytest.approx(NUM_ROWS / 3, abs=0.001 * NUM_ROWS), NUM_ROWS]
    assert counts_by_site == {"plant": expected_counts, None: expected_counts}
    assert {"plant", None} <= set(find_hot_keys(readings))


def test_empty_table_has_no_hot_keys(spark):
    assert find_hot_keys(make_df(spark, [])) == []


@pytest.mark.parametrize(
    "frequent", [[], ["plant"], [None, "home 2", "never reports", "unknown"]]
)
def test_salted_join_matches_left_join_for_any_salted_keys(spark, rows, frequent):
    sites = make_sites_df(spark, **REGIONS).select(SITE, "region")
    joined = joins.salted_join(make_df(spark, rows), sites, SITE, frequent)
    assert row_multiset(joined) == row_multiset(
        (*row, REGIONS.get(row[0])) for row in rows
    )


@pytest.mark.usefixtures("uncoalesced")
def test_join_is_balanced_when_dimension_is_too_large_to_broadcast(spark, rows, capsys):
    joined = joins.enrich_with_dimension(
        make_df(spark, rows), make_sites_df(spark, **REGIONS), max_broadcast_bytes=10
    )
    joined.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert joined.count() == NUM_ROWS
    assert get_largest_partition_fraction(joined) < 0.25


@pytest.mark.usefixtures("uncoalesced")
def test_null_safe_lookup_distributes_and_matches_hot_null_key(spark, rows, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts = [(site, site and ts, float(i)) for i, (site, ts, _) in enumerate(rows)]
    notes = {
        (None, None): "no key",
        ("plant", at(0)): "first",
        ("plant", None): "unused",
    }
    schema = "site_id string, reading_ts timestamp_ntz, note string"
    dimension = make_df(spark, [(*key, note) for key, note in notes.items()], schema)
    joined = joins.null_safe_lookup(make_df(spark, facts), dimension, READING_KEY)
    assert row_multiset(joined) == row_multiset(
        (*fact, notes.get(fact[:2])) for fact in facts
    )
    assert get_largest_partition_fraction(joined) < 0.25


@pytest.mark.usefixtures("uncoalesced")
def test_cleaning_distributes_skewed_site_across_partitions(spark, rows):
    assert get_largest_partition_fraction(clean_readings(make_df(spark, rows))) < 0.15


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_counts_burst_of_error_codes_at_gap_boundary(spark, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    valid = [("plant", ts, 1.0) for ts in (at(-3), at(0, 10), at(2))]
    invalid = [("plant", at(seconds=second), -1.0) for second in range(3_000)]
    assert sorted(
        find_gaps(make_df(spark, valid + invalid + invalid[:5])).collect()
    ) == [
        ("plant", at(-3), at(0, 10), 11_400, 605),
        ("plant", at(0, 10), at(2), 6_600, 2_399),
    ]


def test_lateness_is_correct_across_second_and_day_partitions(spark):
    rng, feed = random.Random(0), []
    for _ in range(300):
        arrived_ts = at(rng.choice([0, 24, 96]), seconds=rng.randrange(-12, 12) / 4)
        feed.append(
            (arrived_ts, at(minutes=rng.randrange(5_000), seconds=rng.choice([0, 1])))
        )

    def compute_late_minutes(arrived_ts, ts) -> int:
        max_event_ts = max(
            [ts, *(event_ts for arrival, event_ts in feed if arrival < arrived_ts)]
        )
        return math.ceil((max_event_ts - ts).total_seconds() / 60)

    messages = make_df(
        spark, feed, "arrived_ts timestamp_ntz, reading_ts timestamp_ntz"
    )
    assert row_multiset(with_lateness(messages)) == row_multiset(
        (*row, compute_late_minutes(*row)) for row in feed
    )


def test_broadcast_check_uses_uncompressed_row_size(spark):
    assert joins.fits_broadcast(make_sites_df(spark, A="x"), max_bytes=1_000)
    assert not joins.fits_broadcast(
        make_sites_df(spark, A="x" * 1_000), max_bytes=1_000
    )


def test_join_rejects_conflicting_column_names(spark):
    readings = make_df(spark, []).withColumn("base_load_kw", F.lit(1.0))
    with pytest.raises(ValueError, match="base_load_kw"):
        joins.enrich_with_dimension(readings, make_sites_df(spark, A="ALV"))
