"""Exact row numbers within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.columns import salt_hash
from meterlake.operators.joins import null_safe_lookup, null_safe_join
from meterlake.sources.workspace import materialize

# Up to this row count, a full sort is faster than launching the extra jobs that would avoid it.
_FEW_ROWS = 1_000_000

# Each row is compared with every slice boundary in its group. Above this limit, sorting is cheaper.
_MAX_SLICE_BOUNDARIES = 64


def with_row_numbers(
    rows: DataFrame, groups: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the zero-based ``row_no`` within each group and the group's row count, ``nb_rows``.

    Rows are range-partitioned, sorted and materialized, with ties salted so they can span
    partitions. The window then processes only one count per group and partition. ``rows`` is
    scanned twice.
    """
    keys = [*groups, *order_by]
    partitioned = rows.withColumn("spread", salt_hash(*keys)).repartitionByRange(
        *keys, "spread"
    )
    id_cols = {
        "task_no": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(
        partitioned.sortWithinPartitions(*keys).withColumns(id_cols), "sorted"
    )

    partition_stats = sorted_df.groupBy(*groups, "task_no").agg(
        F.min("place").alias("first_place"), F.count("*").alias("length")
    )
    group_window = Window.partitionBy(*groups)
    preceding_count = F.sum("length").over(group_window.orderBy("task_no")) - F.col(
        "length"
    )
    offsets = partition_stats.select(
        *groups,
        "task_no",
        (preceding_count - F.col("first_place")).alias("shift"),
        F.sum("length").over(group_window).alias("nb_rows"),
    )
    joined = null_safe_lookup(
        sorted_df, materialize(offsets, "shifts"), [*groups, "task_no"]
    )
    row_no = (F.col("place") + F.col("shift")).alias("row_no")
    return joined.select(*rows.columns, row_no, "nb_rows")


def with_slice_numbers(
    rows: DataFrame, groups: Sequence[str], order_by: Sequence[str], slice_size: Column
) -> DataFrame:
    """Split each ordered group into slices; add zero-based ``slice_no`` and group size ``nb_rows``.

    ``slice_size`` may depend on ``nb_rows``. The slices match those from `with_row_numbers`, but
    boundaries are derived from value counts of the first sort column, and only rows with a
    boundary value are sorted. ``rows`` is scanned several times, so it should be materialized.
    """
    slice_no = F.floor(F.col("row_no") / slice_size).alias("slice_no")
    columns = [*rows.columns, slice_no, "nb_rows"]
    sort_key = F.col(order_by[0])
    if rows.count() <= _FEW_ROWS:
        return with_row_numbers(rows, groups, order_by).select(columns)
    boundaries = materialize(
        _compute_slice_boundaries(rows, groups, sort_key, slice_size), "cuts"
    )
    if not boundaries.filter(F.size("cut_values") > _MAX_SLICE_BOUNDARIES).isEmpty():
        return with_row_numbers(rows, groups, order_by).select(columns)

    joined = null_safe_lookup(rows, boundaries, groups)
    is_boundary = F.coalesce(
        F.array_contains("cut_values", sort_key), sort_key.isNull()
    )
    boundary_index = F.size(
        F.filter("cut_values", lambda x: F.ifnull(x < sort_key, sort_key.isNotNull()))
    )
    # All row numbers between two boundaries map to the same slice, so use the first for every row.
    first_row_no = F.zeroifnull(F.get("cut_ends", boundary_index - 1))
    interior_rows = joined.filter(~is_boundary).withColumn("row_no", first_row_no)

    boundary_cols = F.get("cut_starts", boundary_index).alias("cut_start"), F.col(
        "nb_rows"
    ).alias("group_rows")
    boundary_rows = materialize(
        joined.filter(is_boundary).select(*rows.columns, *boundary_cols), "at-cuts"
    )
    numbered = with_row_numbers(
        boundary_rows, [*groups, "cut_start"], order_by[1:]
    ).withColumns(
        {"row_no": F.col("cut_start") + F.col("row_no"), "nb_rows": F.col("group_rows")}
    )
    return interior_rows.select(columns).unionByName(numbered.select(columns))


def _compute_slice_boundaries(
    rows: DataFrame, groups: Sequence[str], sort_key: Column, slice_size: Column
) -> DataFrame:
    """Return each group's ``nb_rows`` and sorted ``cut_values``: null and values that end a slice.

    Each value's row numbers range from ``cut_starts`` (inclusive) to ``cut_ends`` (exclusive).
    """
    counts = rows.groupBy(*groups, sort_key.alias("cut_value")).count()
    partitioned = counts.repartitionByRange(*groups, "cut_value")
    value_counts = materialize(
        partitioned.withColumn("task_no", F.spark_partition_id()), "counts"
    )

    keys = [*groups, "task_no"]
    group_window = Window.partitionBy(*groups)
    preceding_count = F.sum("length").over(group_window.orderBy("task_no")) - F.col(
        "length"
    )
    partition_stats = value_counts.groupBy(keys).agg(F.sum("count").alias("length"))
    offsets = partition_stats.select(
        *keys,
        preceding_count.alias("shift"),
        F.sum("length").over(group_window).alias("nb_rows"),
    )
    end = F.col("shift") + F.sum("count").over(
        Window.partitionBy(keys).orderBy("cut_value")
    )
    row_ranges = null_safe_join(value_counts, offsets, keys).withColumn("end", end)

    start = F.col("end") - F.col("count")
    ends_slice = F.floor(start / slice_size) < F.floor(F.col("end") / slice_size)
    boundary = F.struct(start.alias("start"), "end", F.col("cut_value").alias("value"))
    boundaries = F.sort_array(
        F.collect_list(F.when(ends_slice | F.isnull("cut_value"), boundary))
    )
    array_cols = [
        boundaries[field].alias(f"cut_{field}s") for field in ("value", "start", "end")
    ]
    return row_ranges.groupBy(*groups, "nb_rows").agg(*array_cols)
