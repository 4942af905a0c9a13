"""Tests for key-based random sampling: distributions and determinism for a given key and seed."""

import math
from collections import Counter
from functools import partial

import numpy as np
import pytest

from meterlake.operators import sampling
from meterlake.queries import preparation
from meterlake.schemas import READING_COLUMNS, READING_KEY, SITE
from meterlake.sources.dataset import READINGS, SITES
from tests import brute_force
from tests.rows import at, row_multiset, make_df

SAMPLING_FUNCTIONS = {
    "sample": partial(sampling.sample_rows, fraction=0.5),
    "split": partial(sampling.split_at_random, keys=READING_KEY),
    "groups": partial(sampling.assign_weighted, name="group", weights={"a": 1, "b": 1}),
    "noise": partial(sampling.add_noise, name="noisy"),
    "faults": partial(sampling.plant_faults, spike_rate=0.3, missing_rate=0.3),
}


def assert_within_binomial_tolerance(
    count: int, trials: int, probability: float
) -> None:
    stddev = math.sqrt(trials * probability * (1 - probability))
    assert abs(count - trials * probability) <= 5 * stddev + 3


@pytest.fixture(scope="module")
def raw_rows(spark, odd_dir):
    return READINGS.read(spark, odd_dir).collect()


@pytest.mark.parametrize("draw", SAMPLING_FUNCTIONS.values(), ids=SAMPLING_FUNCTIONS)
def test_sampling_depends_only_on_key_and_seed(spark, draw):
    rows = [(f"site {i}", at(i), 1.0) for i in range(60)] + [(None, None, 1.0)]
    baseline = row_multiset(draw(make_df(spark, rows)))
    reordered = make_df(spark, rows[:30][::-1]).repartition(3)
    remaining = make_df(spark, rows[30:])
    assert row_multiset(draw(reordered)) + row_multiset(draw(remaining)) == baseline
    assert row_multiset(draw(make_df(spark, rows), seed=1)) != baseline


def test_sample_keeps_all_rows_for_five_percent_of_keys(spark, odd_dir, raw_rows):
    sample = row_multiset(preparation.sample_readings(spark, odd_dir))
    sampled_keys = {row[:2] for row in sample}
    all_keys = {row[:2] for row in raw_rows}
    assert sample == row_multiset(row for row in raw_rows if row[:2] in sampled_keys)
    assert_within_binomial_tolerance(len(sampled_keys), len(all_keys), 0.05)
    for site_keys in brute_force.group_by(all_keys, lambda key: key[0]).values():
        assert_within_binomial_tolerance(
            len(sampled_keys.intersection(site_keys)), len(site_keys), 0.05
        )


def test_split_holds_out_twenty_percent_of_hourly_rows(spark, odd_dir, raw_rows):
    rows = sorted(preparation.split_train_test(spark, odd_dir).collect())
    hourly_rows = brute_force.site_hours(raw_rows)
    assert [row[:2] for row in rows] == [expected[:2] for expected in hourly_rows]
    assert [row[2] for row in rows] == pytest.approx(
        [expected[2] for expected in hourly_rows]
    )
    assert_within_binomial_tolerance(
        sum(row.split == "test" for row in rows), len(rows), 0.2
    )


def test_sample_and_split_with_same_seed_are_independent(spark):
    sample = sampling.sample_rows(spark.range(200_000), keys=["id"])
    split_counts = row_multiset(
        sampling.split_at_random(sample, keys=["id"]).select("split")
    )
    assert_within_binomial_tolerance(split_counts["test",], split_counts.total(), 0.2)


def test_group_assignments_match_weights_and_are_independent(spark):
    sites = spark.range(40_000).toDF(SITE)
    with_cohort = sampling.assign_weighted(sites, "cohort", preparation.COHORT_WEIGHTS)
    pair_counts = row_multiset(
        sampling.assign_weighted(with_cohort, "wave", preparation.WAVE_WEIGHTS).drop(
            SITE
        )
    )
    for cohort, weight in preparation.COHORT_WEIGHTS.items():
        for wave in range(1, 9):
            assert_within_binomial_tolerance(
                pair_counts[cohort, wave], 40_000, weight / 8
            )


def test_every_registered_site_is_assigned_cohort_and_wave(spark, odd_dir):
    assignments = preparation.assign_weighted_groups(spark, odd_dir).collect()
    sites = SITES.read(spark, odd_dir).select(SITE, "site_type")
    assert row_multiset(row[:2] for row in assignments) == row_multiset(sites)
    assert all(
        row.cohort in ("a", "b", "c") and 1 <= row.wave <= 8 for row in assignments
    )


def test_noise_factors_match_expected_distributions(spark, odd_dir, raw_rows):
    rows = preparation.add_reading_noise(spark, odd_dir).collect()
    assert sorted(row[:3] for row in rows) == brute_force.clean(raw_rows)
    values = np.array([row[2:] for row in rows])
    assert not values[values[:, 0] == 0].any()

    clean, *noisy = values[values[:, 0] > 0].T
    normal, uniform = noisy / clean
    tolerance = 5 / math.sqrt(len(clean))
    for factors, stddev in [(normal, 0.12), (uniform, 0.3 / math.sqrt(12))]:
        assert factors.mean() == pytest.approx(1, abs=stddev * tolerance)
        assert factors.std() == pytest.approx(stddev, abs=stddev * tolerance)
    assert 0.85 <= uniform.min() and uniform.max() <= 1.15
    assert abs(np.corrcoef(normal, uniform)[0, 1]) < tolerance


def test_faults_are_injected_at_expected_rates(spark, medium_dir):
    with_faults = preparation.inject_faults(spark, medium_dir)
    assert with_faults.columns == [*READING_COLUMNS, "fault", "faulty_kw", "caught"]
    rows = with_faults.drop(*READING_KEY).collect()
    counts = Counter(row.fault for row in rows)
    assert_within_binomial_tolerance(counts["missing"], len(rows), 0.001)
    assert_within_binomial_tolerance(counts["spike"], len(rows), 0.002 * 0.999)
    for original_kw, fault, faulty_kw, detected in rows:
        assert detected == (faulty_kw is None or faulty_kw >= 500)
        if fault == "spike":
            assert 5 * original_kw <= faulty_kw <= 20 * original_kw
        else:
            assert faulty_kw == (original_kw if fault == "none" else None)


def test_invalid_probabilities_and_weights_raise(spark):
    with pytest.raises(ValueError, match="probability"):
        sampling.sample_rows(make_df(spark, []), fraction=5)
    with pytest.raises(ValueError, match="positive"):
        sampling.assign_weighted(make_df(spark, []), "group", {"a": 1, "b": -1})
