"""Tests comparing sketch estimates and clustering results with exact values computed in Python."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from meterlake.operators.clustering import cluster_load_shapes
from meterlake.queries import reporting, series
from meterlake.schemas import SITE
from meterlake.sources.dataset import READINGS, SITES
from tests import brute_force
from tests.rows import HOURLY_SCHEMA, at, make_df


@pytest.fixture(scope="module")
def raw_rows(spark, odd_dir):
    return READINGS.read(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def region_and_day(spark, odd_dir):
    regions = dict(SITES.read(spark, odd_dir).select(SITE, "region").collect())
    return lambda reading: (regions.get(reading[0]), reading[1].date())


def test_approx_hot_sites_includes_frequent_and_excludes_rare_sites(
    spark, odd_dir, raw_rows
):
    counts = Counter(row[SITE] for row in raw_rows)
    total = len(raw_rows)
    hot_sites = reporting.approx_hot_sites(spark, odd_dir).collect()
    assert {row[SITE] for row in hot_sites} >= {
        site for site in counts if counts[site] >= total / 100
    }
    for site, est_rows, total_rows in hot_sites:
        assert counts[site] >= total / 200
        assert abs(est_rows - counts[site]) <= total / 1000
        assert total_rows == total


def test_approx_percentiles_are_within_rank_tolerance(
    spark, odd_dir, raw_rows, region_and_day
):
    groups = brute_force.group_by(brute_force.clean(raw_rows), region_and_day)
    estimates = reporting.approx_load_percentiles(spark, odd_dir).collect()
    assert Counter(row[:2] for row in estimates) == Counter(list(groups))
    for region, day, num_readings, *percentiles in estimates:
        values = sorted(row[2] for row in groups[region, day])
        assert num_readings == len(values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = num_readings / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * num_readings
                <= max_rank + tolerance
            )


def test_active_sites_are_counted_per_day_and_week(
    spark, odd_dir, raw_rows, region_and_day
):
    valid_rows = [
        row for row in raw_rows if None not in row[:2] and brute_force.is_valid(row[2])
    ]
    groups = brute_force.group_by(valid_rows, region_and_day)
    estimates = reporting.approx_active_sites(spark, odd_dir).collect()
    assert Counter(row[:2] for row in estimates) == Counter(list(groups))
    for region, day, num_rows, *approx_counts in estimates:
        daily_rows = [
            groups.get((region, day - timedelta(offset)), []) for offset in range(7)
        ]
        exact_counts = [
            len({row[0] for rows in window for row in rows})
            for window in (daily_rows[:1], daily_rows)
        ]
        assert num_rows == len(daily_rows[0])
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_load_shape_clustering_is_scale_invariant(spark):
    rows = [
        (f"{peak_hour}/{scale}", at(hour), scale * (5.0 if hour == peak_hour else 1.0))
        for peak_hour in (7, 19)
        for scale in (0, 1, 8, 64)
        for hour in range(24)
    ]
    hourly = make_df(spark, [*rows, ("one hour only", at(0), 1.0)], HOURLY_SCHEMA)
    clusters = brute_force.group_by(
        cluster_load_shapes(hourly, 2).collect(), lambda r: r.cluster_no
    )
    assert sorted(sorted(row[SITE] for row in rows) for rows in clusters.values()) == [
        ["19/1", "19/64", "19/8"],
        ["7/1", "7/64", "7/8"],
    ]


def test_clustering_returns_no_rows_without_complete_daily_profile(spark):
    assert (
        cluster_load_shapes(
            make_df(spark, [("A", at(0), 1.0)], HOURLY_SCHEMA)
        ).collect()
        == []
    )


def test_clusters_explain_at_least_one_third_of_load_shape_variance(spark, medium_dir):
    hourly_rows = brute_force.site_hours(READINGS.read(spark, medium_dir).collect())
    loads = brute_force.group_by(hourly_rows, lambda row: (row[0], row[1].hour))
    sites, means, labels, distances = zip(
        *series.load_shape_clusters(spark, medium_dir).collect()
    )
    profiles = np.array(
        [
            [np.mean([row[2] for row in loads[site, hour]]) for hour in range(24)]
            for site in sites
        ]
    )
    shapes = profiles / profiles.mean(axis=1, keepdims=True)
    cluster_ids, assignments = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [shapes[assignments == index].mean(axis=0) for index in range(len(cluster_ids))]
    )
    squared_distances = ((shapes[:, None] - centroids) ** 2).sum(axis=2)

    assert set(cluster_ids) <= set(range(5))
    np.testing.assert_allclose(means, profiles.mean(axis=1))
    np.testing.assert_allclose(
        distances, squared_distances[np.arange(len(sites)), assignments], atol=1e-9
    )
    assert np.mean(squared_distances.argmin(axis=1) == assignments) >= 0.95
    assert sum(distances) <= 2 / 3 * ((shapes - shapes.mean(axis=0)) ** 2).sum()
