"""Helpers for comparing Spark results with DuckDB SQL results over the same input tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterlake.sources import dataset

INPUT_TABLES = (
    dataset.READINGS,
    dataset.SITES,
    dataset.UPDATES,
    dataset.INDEXED_READINGS,
    dataset.FEED,
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            path = Path(table.path(data_dir))
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{files}')"
            )
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float columns first so that rounding errors do not affect the row order."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.take(
        pc.sort_indices(table, [(field.name, "ascending") for field in fields])
    )
