"""Tests for hourly aggregation, features, gap detection and fault detection on meter time series.

Operators with a separate code path for skewed sites are run with thresholds that route no sites,
one site and all sites through that path.
"""

import random
from statistics import fmean, median_high, median_low

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.operators import features, gaps
from meterlake.operators.base_load import SigmaClipConfig, estimate_base_load
from meterlake.operators.faults import find_spikes, find_stuck_runs
from meterlake.operators.hourly import hourly_consumption, clean_and_aggregate_hourly
from meterlake.operators.medians import exact_medians
from meterlake.operators.profiles import fit_daily_harmonic
from meterlake.schemas import HOUR, SITE
from tests import brute_force
from tests.rows import HOURLY_SCHEMA, NAN, at, row_multiset, make_df, make_sites_df

readings_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "A", "a", None]),
        st.none()
        | st.builds(
            at,
            st.integers(0, 9),
            st.sampled_from([0, 7, 15, 45, 59]),
            st.sampled_from([0, 0, 0.5]),
        ),
        st.sampled_from([0.0, 1.0, 1.0, 2.5, 8.0, -1.0, 500.0, NAN, None]),
    ),
    min_size=20,
    max_size=80,
)
hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)

parametrize_max_site_rows = pytest.mark.parametrize("max_site_rows", [10**6, 1_000, 0])


@pytest.fixture(scope="module")
def skewed_rows():
    """Return readings for a high-frequency plant and two homes, with stuck values and spikes."""
    rng = random.Random(3)
    rows = []
    for site, step_seconds, num_rows in [
        ("plant", 7, 3_000),
        ("home", 900, 400),
        ("", 900, 400),
    ]:
        value = 1.0
        for step in range(num_rows):
            if rng.random() < 0.4 and not 500 < step < 900:
                value = rng.choice([0.0, 4.0, 4.25, 4.5, 5.0] * 8 + [17.0, 60.0, 499.0])
            ts = at(22, seconds=step * step_seconds)
            rows.append((site, ts, rng.choice([value] * 30 + [None, NAN, -1.0])))
    rows += rng.sample(rows, 50) + [
        (None, at(), 1.0),
        ("plant", None, 1.0),
        ("once", at(), 2.0),
    ]
    rng.shuffle(rows)
    return rows


def test_hourly_window_end_is_exclusive(spark):
    clean_df = make_df(
        spark, [("A", at(0), 2.0), ("A", at(0, 45), 4.0), ("A", at(1), 9.0)]
    )
    assert row_multiset(hourly_consumption(clean_df, [SITE])) == row_multiset(
        [("A", at(0), 3.0, 4.0, 2), ("A", at(1), 9.0, 9.0, 1)]
    )


@hypothesis_settings
@given(rows=readings_strategy)
def test_clean_and_aggregate_hourly_matches_brute_force(spark, rows):
    hourly = clean_and_aggregate_hourly(make_df(spark, rows), with_peak_ts=True)
    assert row_multiset(hourly) == row_multiset(brute_force.site_hours(rows))


@hypothesis_settings
@given(rows=readings_strategy)
def test_finds_gaps_between_consecutive_clean_readings(spark, rows):
    assert row_multiset(gaps.find_gaps(make_df(spark, rows))) == row_multiset(
        brute_force.find_gaps(rows)
    )


def test_interval_of_exactly_one_hour_is_not_a_gap(spark):
    times = [at(0, 30), at(1, 30), at(2, 30, 0.5)]
    rows = [("A", ts, value) for ts in times for value in (1.0, None)] + [
        ("A", at(2), -1.0)
    ] * 2
    assert gaps.find_gaps(make_df(spark, rows)).collect() == [
        ("A", *times[1:], 3600, 2)
    ]


@pytest.mark.parametrize("by", ["rows", "time"])
def test_history_features_of_dense_series_exclude_current_hour(spark, by):
    hourly = make_df(
        spark, [("A", at(hour), float(hour)) for hour in range(1, 27)], HOURLY_SCHEMA
    )
    features_df = features.add_forecast_features(hourly, by)
    history = features_df.orderBy(HOUR).select(*features.HISTORY_FEATURES).collect()
    assert history[:2] == [(None, None, None), (1, None, 1)]
    assert history[24:] == [(24, 1, 12.5), (25, 2, 13.5)]
    assert features.drop_incomplete(features_df).count() == 2


@pytest.mark.parametrize(
    ("by", "lags"), [("rows", [None, 5, 10, 20]), ("time", [None, None, 10, None])]
)
def test_missing_hour_shifts_only_row_based_lags(spark, by, lags):
    loads = {None: 5.0, at(0): 10.0, at(1): 20.0, at(3): 40.0}
    hourly = make_df(spark, [("A", *load) for load in loads.items()], HOURLY_SCHEMA)
    assert [
        row.lag_1h for row in features.add_history(hourly, by).orderBy(HOUR).collect()
    ] == lags


def test_fills_only_gaps_up_to_one_day(spark):
    loads = {1: 10.0, 4: 40.0, 29: 65.0, 55: 0.0}
    hourly = make_df(
        spark, [("A", at(hour), load) for hour, load in loads.items()], HOURLY_SCHEMA
    )
    filled = {2: 20.0, 3: 30.0} | {hour: 36.0 + hour for hour in range(5, 29)}
    expected = [
        ("A", at(hour), load, hour in filled) for hour, load in (loads | filled).items()
    ]
    assert row_multiset(gaps.fill_gaps(hourly)) == row_multiset(expected)


def test_grid_covers_every_registered_site_and_interval(spark):
    rows = [
        ("A", at(0), 1.0),
        ("A", at(11, 59), NAN),
        ("A", at(24), 1.0),
        ("A", at(0, -1), 1.0),
    ]
    readings = make_df(spark, [*rows, ("unlisted", at(0), 1.0)])
    coverage = gaps.compute_grid_coverage(
        readings, make_sites_df(spark, A="ALV", B=None), at(0), 1, 720
    )
    assert sorted(coverage.collect()) == [
        ("A", 0, at(0), 2, 1),
        ("A", 1, at(12), 0, 0),
        ("B", 0, at(0), 0, 0),
        ("B", 1, at(12), 0, 0),
    ]


@parametrize_max_site_rows
def test_spike_detection_uses_exact_median(spark, skewed_rows, max_site_rows):
    expected = brute_force.spikes(skewed_rows)
    assert expected
    assert row_multiset(
        find_spikes(make_df(spark, skewed_rows), 4.0, max_site_rows)
    ) == row_multiset(expected)


@parametrize_max_site_rows
def test_stuck_runs_are_independent_of_site_partitioning(
    spark, skewed_rows, max_site_rows
):
    expected = brute_force.stuck_runs(skewed_rows, 6)
    assert max(run[-1] for run in expected) > 300
    assert row_multiset(
        find_stuck_runs(make_df(spark, skewed_rows), 6, max_site_rows)
    ) == row_multiset(expected)


@parametrize_max_site_rows
@pytest.mark.parametrize("max_passes", [1, 10])
def test_base_load_uses_iterative_sigma_clipping(
    spark, skewed_rows, max_site_rows, max_passes
):
    config = SigmaClipConfig(max_passes=max_passes)
    estimates = estimate_base_load(
        make_df(spark, skewed_rows), config, max_site_rows
    ).collect()
    rows_by_site = brute_force.group_by(
        brute_force.clean(skewed_rows), lambda row: row[0]
    )
    assert sorted(row[SITE] for row in estimates) == sorted(rows_by_site)
    for site, *estimate in estimates:
        values = [row[2] for row in rows_by_site[site]]
        assert estimate == pytest.approx(
            brute_force.sigma_clipped_stats(values, max_passes)
        )


@pytest.mark.parametrize("accuracy", [2, 40, 5_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(5)
    groups = {
        "single": [1.0],
        "pair": [1.0, 2.0],
        "ties": [0.0] * 500 + [1.0] * 500,
        "even": [rng.random() for _ in range(3_000)],
        None: [rng.expovariate(1) for _ in range(999)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians = exact_medians(
        make_df(spark, rows, "key string, x double"), ["key"], "x", accuracy
    )
    assert {key: stats for key, *stats in medians.collect()} == {
        key: [
            len(values),
            pytest.approx(fmean(values)),
            median_low(values),
            median_high(values),
        ]
        for key, values in groups.items()
    }


def test_daily_harmonic_matches_least_squares_fit(spark):
    hours = np.arange(31)
    loads = np.random.default_rng(1).uniform(1, 9, len(hours))
    rows = [("A", at(int(hour)), float(load)) for hour, load in zip(hours, loads)]
    rows += [("flat", at(hour), 0.1) for hour in range(24)]
    rows += [("lacks an hour", at(hour), 1.0) for hour in range(23)]
    fits = {
        site: fit
        for site, *fit in fit_daily_harmonic(
            make_df(spark, rows, HOURLY_SCHEMA)
        ).collect()
    }

    angles = hours * 2 * np.pi / 24
    design_matrix = np.column_stack(
        [np.ones(len(hours)), np.sin(angles), np.cos(angles)]
    )
    assert fits == {
        "A": pytest.approx([31, *np.linalg.lstsq(design_matrix, loads)[0]]),
        "flat": [24, pytest.approx(0.1), 0.0, 0.0],
    }
