"""Load validation rules, lower bounds and the standard daily load profile."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.columns import ColumnOrName, as_column

# A reading is valid from MIN_KW up to, but not including, MAX_KW.
MIN_KW = 0.0
MAX_KW = 500.0

# Lower bound on a site's base load.
MIN_BASE_LOAD_KW = 0.2

# Sine components of the standard daily profile, as (amplitude, hour of upward zero crossing).
STANDARD_HARMONICS = ((0.4, 7), (0.3, 19))


def is_valid(value: ColumnOrName, lo: float = MIN_KW, hi: float = MAX_KW) -> Column:
    """Check that ``lo <= value < hi``. Null and NaN are invalid, so the result is never null.

    NaN is tested explicitly because Parquet statistics may ignore it: a negated range alone would
    be pushed down and skip files whose only invalid values are NaN.
    """
    value = as_column(value)
    return value.isNotNull() & ~F.isnan(value) & (value >= lo) & (value < hi)


def reject_reason(
    value: ColumnOrName, lo: float = MIN_KW, hi: float = MAX_KW
) -> Column:
    """Return the reason a value fails `is_valid`, or null if it passes."""
    value = as_column(value)
    return (
        F.when(value.isNull(), "missing")
        .when(F.isnan(value), "not_a_number")
        .when(value < lo, "negative")
        .when(value >= hi, "too_high")
    )


def clip_lower(value: ColumnOrName, floor: float) -> Column:
    """Clip values to a minimum of ``floor``. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(value < floor, floor).otherwise(value)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def hour_angle(hour_of_day: Column) -> Column:
    """Convert an hour of the day to an angle on the 24-hour circle, in radians."""
    return hour_of_day * math.tau / 24


def daily_profile(
    ts: ColumnOrName, harmonics: Sequence[tuple[float, float]] = STANDARD_HARMONICS
) -> Column:
    """Return the base load multiplier for the hour of ``ts``, ignoring minutes and seconds."""
    factors = [
        1
        + sum(
            amp * math.sin(math.tau * (hour - phase) / 24) for amp, phase in harmonics
        )
        for hour in range(24)
    ]
    return F.get(F.lit(factors), F.hour(ts))
