"""Date and time arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.columns import ColumnOrName, as_column

TimestampLike = date | str

EPOCH = "1970-01-01 00:00:00"
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
ONE_HOUR = timedelta(hours=1)


def timestamp_ntz_lit(value: TimestampLike) -> Column:
    """Create a ``timestamp_ntz`` literal from a date, naive datetime or ISO string."""
    return F.lit(str(value)).cast("timestamp_ntz")


def date_parts(ts: ColumnOrName) -> dict[str, Column]:
    """Return the ``year``, ``month`` and ``day`` partition columns for ``withColumns``."""
    return {"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)}


def calendar_features(ts: ColumnOrName) -> dict[str, Column]:
    """Return ``hour_of_day`` (0 to 23) and ``day_of_week`` (1 to 7, starting on Sunday)."""
    return {"hour_of_day": F.hour(ts), "day_of_week": F.dayofweek(ts)}


def truncate_time(ts: ColumnOrName, unit: str = "hour", nb_units: int = 1) -> Column:
    """Floor a timestamp to a multiple of ``nb_units`` seconds, minutes, hours or days.

    Nulls are preserved. A time window uses integer arithmetic, whereas ``date_trunc`` converts
    every value through the session time zone, which is slow and incorrect around daylight saving
    transitions. Spark allows only one distinct time window per ``select`` or ``groupBy``.
    """
    ts = as_column(ts)
    window = F.window(F.coalesce(ts, timestamp_ntz_lit(EPOCH)), f"{nb_units} {unit}")
    return F.when(ts.isNotNull(), window["start"])


def count_whole_steps(
    start: ColumnOrName, end: ColumnOrName, step: timedelta
) -> Column:
    """Count the whole ``step`` intervals between two timestamps, truncating towards zero."""
    return F.call_function("div", as_column(end) - as_column(start), F.lit(step))


def step_timestamp(
    start: ColumnOrName, index: ColumnOrName, step_minutes: int
) -> Column:
    """Return ``start`` plus ``index`` intervals of ``step_minutes`` minutes."""
    return as_column(start) + F.lit(step_minutes * MINUTE) * as_column(index)


def to_instant(ts: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to the ``timestamp`` watermarks require."""
    return F.timestamp_micros(
        count_whole_steps(timestamp_ntz_lit(EPOCH), ts, MICROSECOND)
    )


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC; the inverse of `to_instant`."""
    return timestamp_ntz_lit(EPOCH) + F.lit(MICROSECOND) * F.unix_micros(instant)
