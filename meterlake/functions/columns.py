"""Small helpers for building expressions."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_any_of(column: ColumnOrName, values: Collection) -> Column:
    """Build a null-safe ``isin``: the result is never null, and ``None`` matches null values."""
    column = as_column(column)
    is_in_values = column.isin([value for value in values if value is not None])
    return (
        column.isNull() | is_in_values
        if None in values
        else column.isNotNull() & is_in_values
    )


def salt_hash(*columns: ColumnOrName) -> Column:
    """Return a retry-safe salt that spreads rows, even duplicates from different input partitions.

    Random or position-based salts change on a task retry, which can lose rows in a shuffle. The
    row's values and its input partition ID are stable across retries.
    """
    return F.xxhash64(*columns, F.spark_partition_id())
