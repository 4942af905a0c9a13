"""Tests for validation, deduplication and data quality rules."""

import pytest

from meterlake import schemas
from meterlake.operators import cleaning, quality
from meterlake.operators.keys import rebuild_keys
from meterlake.plans.silver import build_clean_table
from meterlake.schemas import KW, READING_COLUMNS, READING_KEY, SITE
from tests.rows import NAN, at, row_multiset, make_df, make_sites_df


def test_input_is_split_into_valid_and_invalid_rows(spark):
    rows = [("A", at(), 5.0), ("B", at(), -1.0), ("C", at(), None), ("D", at(), 800.0)]
    readings = make_df(spark, rows)
    assert row_multiset(cleaning.filter_valid(readings)) == row_multiset(rows[:1])
    assert row_multiset(cleaning.filter_invalid(readings)) == row_multiset(rows[1:])


def test_filter_invalid_deduplicates_unless_distinct_is_false(spark):
    rows = [(None, None, None), ("A", at(), NAN)]
    readings = make_df(spark, rows * 3)
    assert row_multiset(cleaning.filter_invalid(readings)) == row_multiset(rows)
    assert row_multiset(
        cleaning.filter_invalid(readings, distinct=False)
    ) == row_multiset(rows * 3)


def test_cleaning_validates_before_deduplicating_and_keeps_unmatched_sites(spark):
    rows = [
        (site, at(), value) for site in ("A", "a", None) for value in (9.0, -1.0, 7.0)
    ]
    cleaned = build_clean_table(make_df(spark, rows), make_sites_df(spark, A="ALV"))
    assert row_multiset(cleaned.select(SITE, KW, "region")) == row_multiset(
        [("A", 7.0, "ALV"), ("a", 7.0, None), (None, 7.0, None)]
    )


def test_dedup_lowest_preserves_other_columns(spark):
    versions = [(None, 1), (6.0, 2), (5.0, 4), (5.0, 3)]
    updates = make_df(
        spark, [("A", None, *version) for version in versions], schemas.UPDATES
    )
    assert cleaning.dedup_lowest(updates).collect() == [("A", None, 5.0, 3)]


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        ((6.0, 2), (5.0, 1)),
        ((None, -9), (5.0, None)),
        ((5.0, 1), (6.0, 1)),
        ((65535.0, 1), (NAN, 1)),
        ((NAN, 1), (None, 1)),
    ],
)
def test_dedup_latest_keeps_latest_version_and_breaks_ties_by_lowest_value(
    spark, winner, loser
):
    rows = [
        ("A", at(), *winner),
        ("A", at(), *loser),
        (None, at(), *loser),
        (None, at(), *winner),
    ]
    latest = cleaning.dedup_latest(
        make_df(spark, rows, schemas.UPDATES), count_as="nb_versions"
    )
    assert row_multiset(latest) == row_multiset(
        [("A", at(), *winner, 2), (None, at(), *winner, 2)]
    )


def test_dedup_layouts_prefers_first_layout_on_tie(spark):
    old = make_df(
        spark, [("tie", at(), 1.0), ("new", at(), 2.0), ("only new", at(), -1.0)]
    )
    new = make_df(
        spark, [("tie", at(), 1.0), ("new", at(), 1.0), ("only new", at(), 1.0)]
    )
    deduplicated = cleaning.dedup_layouts({"old": old, "new": new})
    assert dict(deduplicated.select(SITE, "layout").collect()) == {
        "tie": "old",
        "new": "new",
        "only new": "new",
    }


def test_explain_rejects_matches_valid_rows_on_null_keys(spark):
    rows = [(None, at(), NAN), (None, at(), NAN), (None, at(), 1.0), (None, at(), 2.0)]
    rejects = cleaning.explain_rejects(make_df(spark, [*rows, (None, None, 500.0)]))
    assert row_multiset(rejects.drop(*READING_COLUMNS)) == {
        ("not_a_number", True): 2,
        ("too_high", False): 1,
    }


def test_rebuild_keys_fills_missing_keys_and_flags_mismatches(spark):
    rows = [
        (None, None, 1.0, 7, None, 5),
        ("", at(9), 2.0, 7, None, 5),
        (None, None, 3.0, -1, None, 2**62),
    ]
    rebuilt = rebuild_keys(make_df(spark, rows, schemas.INDEXED_READINGS), origin=at(0))
    assert rebuilt.collect() == [
        ("SITE_00000007", at(1, 15), 1.0, False, False),
        ("", at(9), 2.0, True, True),
        (None, None, 3.0, False, False),
    ]


def _build_quality_rules():
    return [
        quality.not_null("filled", SITE),
        quality.in_range("plausible", KW),
        quality.in_set("known", SITE, ["A"]),
        quality.UniqueKey("unique", READING_KEY),
    ]


def test_check_quality_counts_failures_per_rule(spark):
    rows = [("A", at(), 1.0), ("B", at(), NAN), (None, None, 1.0), (None, None, 2.0)]
    assert sorted(
        quality.check_quality(make_df(spark, rows), _build_quality_rules()).collect()
    ) == [
        ("filled", 4, 2, False),
        ("known", 4, 3, False),
        ("plausible", 4, 1, False),
        ("unique", 4, 2, False),
    ]


def test_empty_table_passes_all_rules(spark):
    results = quality.check_quality(make_df(spark, []), _build_quality_rules())
    assert row_multiset(results.drop("rule_name")) == {(0, 0, True): 4}
