"""Boundary-value tests for column expressions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterlake.functions import clock, load, site_ids
from meterlake.functions.columns import is_any_of
from tests.rows import INF, NAN, at, make_df


def evaluate_expression(spark, expression, data_type, values):
    """Evaluate the expression for each input value, supplied as column ``x``."""
    rows = (
        make_df(spark, [(value,) for value in values], f"x {data_type}")
        .select(expression)
        .collect()
    )
    return [row[0] for row in rows]


def assert_expression_results(spark, expression, data_type, cases):
    assert evaluate_expression(spark, expression, data_type, cases) == list(
        cases.values()
    )


def test_is_valid_is_consistent_with_reject_reason(spark):
    reasons = {
        0.0: None,
        499.999: None,
        500.0: "too_high",
        INF: "too_high",
        -0.001: "negative",
        -INF: "negative",
        NAN: "not_a_number",
        None: "missing",
    }
    assert_expression_results(spark, load.reject_reason("x"), "double", reasons)
    validity = {value: reason is None for value, reason in reasons.items()}
    assert_expression_results(spark, load.is_valid("x"), "double", validity)


def test_clip_lower_preserves_null_and_nan(spark):
    clipped = evaluate_expression(
        spark, load.clip_lower("x", 0.2), "double", [-INF, 0.1, 9999.0, None, NAN]
    )
    assert clipped == pytest.approx([0.2, 0.2, 9999.0, None, NAN], nan_ok=True)


def test_daily_profile_peaks_at_1pm(spark):
    timestamps = [at(1), at(7, 59), at(13), at(19), None]
    factors = evaluate_expression(
        spark, load.daily_profile("x"), "timestamp_ntz", timestamps
    )
    assert factors == pytest.approx([0.9, 1.0, 1.1, 1.0, None])


def test_timestamps_are_truncated_to_hour_regardless_of_time_zone(spark):
    cases = {
        at(5): at(5),
        at(5, 59, 59.999999): at(5),
        datetime(2025, 3, 9, 2, 30): datetime(2025, 3, 9, 2),
        datetime(1969, 12, 31, 23, 30): datetime(1969, 12, 31, 23),
        None: None,
    }
    assert_expression_results(spark, clock.truncate_time("x"), "timestamp_ntz", cases)


def test_week_starts_on_sunday(spark):
    calendar = F.struct(*clock.calendar_features("x").values())
    cases = {at(0): (0, 1), at(-1): (23, 7), at(37): (13, 2), None: (None, None)}
    assert_expression_results(spark, calendar, "timestamp_ntz", cases)


def test_step_timestamp_offsets_from_origin(spark):
    timestamp = clock.step_timestamp(clock.timestamp_ntz_lit(at(0)), "x", 15)
    assert_expression_results(
        spark, timestamp, "long", {0: at(0), 97: at(24, 15), -1: at(0, -15), None: None}
    )


def test_instant_conversion_uses_utc_and_round_trips(spark):
    micros = F.unix_micros(clock.to_instant("x"))
    assert_expression_results(
        spark, micros, "timestamp_ntz", {datetime(1970, 1, 1, 0, 0, 1, 5): 1_000_005}
    )
    timestamps = [
        at(0, 0, 0.000001),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 30),
        None,
    ]
    round_trip = clock.from_instant(clock.to_instant("x"))
    assert (
        evaluate_expression(spark, round_trip, "timestamp_ntz", timestamps)
        == timestamps
    )


def test_format_site_id_zero_pads_without_truncating(spark):
    cases = {
        0: "SITE_00000000",
        417: "SITE_00000417",
        10**9: "SITE_1000000000",
        -1: None,
    }
    assert_expression_results(spark, site_ids.format_site_id("x"), "long", cases)


def test_only_well_formed_ids_are_padded(spark):
    # Synthetic malformed IDs.
    unchanged = [
        None,
        "",
        "SITE_",
        "site_7",
        "SITE_7 ",
        "SITE_7\n",
        "SITE_٧",
        "SITE_123456789",
    ]
    cases = {"SITE_417": "SITE_00000417", "SITE_00000417": "SITE_00000417"}
    cases |= dict(zip(unchanged, unchanged))
    assert_expression_results(spark, site_ids.canonical_site_id("x"), "string", cases)


def test_counters_wrap_around_to_unpadded_ids(spark):
    cases = {1_000_042: "SITE_42", 500_000: "SITE_0", -1: "SITE_499999"}
    assert_expression_results(spark, site_ids.bucket_site_id("x"), "long", cases)


@pytest.mark.parametrize("values", [[], ["a"], [None], ["a", None]])
def test_is_any_of_is_null_safe(spark, values):
    cases = {value: value in values for value in ("a", "b", None)}
    assert_expression_results(spark, is_any_of("x", values), "string", cases)
