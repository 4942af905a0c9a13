"""Tests for splitting ordered groups into slices and tables into tiles without a full sort."""

import pytest
from pyspark.sql import functions as F

from meterlake.operators import ranks
from meterlake.schemas import KW, SITE, TS
from tests.rows import at, row_multiset, make_df


@pytest.fixture(autouse=True)
def treated_as_large(monkeypatch):
    monkeypatch.setattr(ranks, "_FEW_ROWS", 0, raising=False)


@pytest.mark.parametrize("slice_rows", [1, 7, 1_000])
def test_slice_numbers_match_full_sort(spark, slice_rows):
    rows = [
        (f"{site:02}", at(hour), 1.0) for site in range(20) for hour in range(site % 6)
    ]
    rows += [("07", at(0), 1.0)] * 23 + [(None, None, 1.0), ("", None, 1.0)]
    rows += [(None, at(hour), None) for hour in range(9)] + [("A", None, None)] * 5
    expected = []
    for group_key in (1.0, None):
        group_rows = [row for row in rows if row[2] == group_key]
        group_rows.sort(key=lambda row: [(value is not None, value) for value in row])
        expected += [
            (*row, i // slice_rows, len(group_rows)) for i, row in enumerate(group_rows)
        ]
    sliced = ranks.with_slice_numbers(
        make_df(spark, rows), [KW], [SITE, TS], F.lit(slice_rows)
    )
    assert row_multiset(sliced) == row_multiset(expected)
