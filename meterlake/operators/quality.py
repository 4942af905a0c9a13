"""Data quality rules and the checks that count their violations."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import (
    EPOCH,
    MICROSECOND,
    MINUTE,
    timestamp_ntz_lit,
    count_whole_steps,
)
from meterlake.functions.load import MAX_KW, MIN_KW, is_valid
from meterlake.operators.joins import union_all

_QUARTER_HOUR_MICROS = 15 * MINUTE // MICROSECOND


@dataclass(frozen=True, eq=False)
class RowRule:
    """Row-level rule: a row fails if ``condition`` is false or null."""

    name: str
    condition: Column


@dataclass(frozen=True)
class UniqueKey:
    """Uniqueness rule: every row with duplicate ``keys`` fails. Nulls compare as equal.

    For time series that should have no duplicates, set ``ts`` to the timestamp key. The per-key
    count then runs only if a cheaper, eagerly evaluated check finds a duplicate.
    """

    name: str
    keys: tuple[str, ...]
    ts: str | None = None


Rule = RowRule | UniqueKey


def not_null(name: str, column: str) -> RowRule:
    """Require the column to be non-null."""
    return RowRule(name, F.isnotnull(column))


def in_range(
    name: str, column: str, lower: float = MIN_KW, upper: float = MAX_KW
) -> RowRule:
    """Require the column to be a number with ``lower <= value < upper``."""
    return RowRule(name, is_valid(column, lower, upper))


def in_set(name: str, column: str, allowed: Collection) -> RowRule:
    """Require the column to exactly match a value in ``allowed``. Nulls fail."""
    return RowRule(name, F.col(column).isin(list(allowed)))


def check_quality(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``nb_checked``, ``nb_failed`` and ``passed`` per rule, even for an empty table.

    All row rules share one scan without a shuffle. A uniqueness rule shuffles only its key columns.
    """
    results = [_check_unique(df, rule) for rule in rules if isinstance(rule, UniqueKey)]
    if row_rules := [rule for rule in rules if isinstance(rule, RowRule)]:
        results.append(_check_rows(df, row_rules))
    return union_all(results).withColumn("passed", F.col("nb_failed") == 0)


def _check_rows(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    results = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.count("*").alias("nb_checked"),
            (F.count("*") - F.count_if(rule.condition)).alias("nb_failed"),
        )
        for rule in rules
    ]
    return df.agg(F.array(*results).alias("outcomes")).select(F.inline("outcomes"))


def _check_unique(df: DataFrame, rule: UniqueKey) -> DataFrame:
    row_count = F.col("count")
    if rule.ts and not _has_duplicates(df, rule.keys, rule.ts):
        counts = df.select(F.lit(1).alias("count"))
    else:
        counts = df.groupBy(*rule.keys).count()
    return counts.agg(
        F.lit(rule.name).alias("rule_name"),
        F.sum(row_count).alias("nb_checked"),
        F.sum(F.when(row_count > 1, row_count)).alias("nb_failed"),
    ).fillna(0)


def _has_duplicates(df: DataFrame, keys: Sequence[str], ts: str) -> bool:
    """Check for duplicate keys, using timestamp bitmaps to reduce the shuffle.

    Each bitmap packs up to 64 timestamps that are multiples of 15 minutes apart. Every timestamp
    has its own bit, so there are fewer set bits than rows if and only if there is a duplicate.
    """
    micros = count_whole_steps(timestamp_ntz_lit(EPOCH), ts, MICROSECOND)
    bit_index = F.zeroifnull(
        F.pmod(micros, 64 * _QUARTER_HOUR_MICROS) / _QUARTER_HOUR_MICROS
    ).cast("long")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
    series_keys = [key for key in keys if key != ts]
    bucket_start = (micros - bit_index * _QUARTER_HOUR_MICROS).alias("first_time")
    buckets = df.select(*series_keys, bucket_start, mask.alias("time_bit")).groupBy(
        *series_keys, "first_time"
    )
    duplicate_count = F.count("*") - F.bit_count(F.bit_or("time_bit"))
    return (
        buckets.agg(duplicate_count.alias("nb_repeats"))
        .filter("nb_repeats > 0")
        .count()
        > 0
    )
