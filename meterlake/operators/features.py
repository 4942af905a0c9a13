"""Calendar and history features for forecasting.

The windows run over hourly rows, so a site's partition is bounded by the length of its history,
regardless of reporting frequency. No feature leaks the current or a future load.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterlake.functions.clock import (
    EPOCH,
    ONE_HOUR,
    calendar_features,
    timestamp_ntz_lit,
    count_whole_steps,
)
from meterlake.schemas import HOUR, HOUR_KEY, LOAD, SITE

CALENDAR_FEATURES = ("hour_of_day", "day_of_week")
HISTORY_FEATURES = ("lag_1h", "lag_24h", "rolling_avg_24h")
FEATURES = (*CALENDAR_FEATURES, *HISTORY_FEATURES)

# Maximum lookback of the history features.
HISTORY_ROWS = 24

# Lookback is measured in a site's rows, which skips missing hours, or in clock hours.
WindowMode = Literal["rows", "time"]


def _series_window(key: str, ts: str, by: WindowMode) -> WindowSpec:
    if by not in ("rows", "time"):
        raise ValueError(f"history is counted by 'rows' or 'time', not {by!r}")
    sort_key = (
        F.col(ts)
        if by == "rows"
        else count_whole_steps(timestamp_ntz_lit(EPOCH), ts, ONE_HOUR)
    )
    return Window.partitionBy(key).orderBy(sort_key)


def trailing_window(
    steps: int, key: str = SITE, ts: str = HOUR, by: WindowMode = "rows"
) -> WindowSpec:
    """Return a window over the preceding ``steps`` rows or hours, excluding the current row."""
    window = _series_window(key, ts, by)
    return (
        window.rowsBetween(-steps, -1)
        if by == "rows"
        else window.rangeBetween(-steps, -1)
    )


def lag_value(
    steps: int,
    value: str = LOAD,
    key: str = SITE,
    ts: str = HOUR,
    by: WindowMode = "rows",
) -> Column:
    """Return the value ``steps`` rows or hours earlier, or null if there is none."""
    window = _series_window(key, ts, by)
    if by == "rows":
        return F.lag(value, steps).over(window)
    return F.max(_null_if_missing_timestamp(value, ts)).over(
        window.rangeBetween(-steps, -steps)
    )


def rolling_avg(
    steps: int = 24,
    value: str = LOAD,
    key: str = SITE,
    ts: str = HOUR,
    by: WindowMode = "rows",
) -> Column:
    """Return the simple moving average over up to ``steps`` preceding rows or hours."""
    return F.avg(value if by == "rows" else _null_if_missing_timestamp(value, ts)).over(
        trailing_window(steps, key, ts, by)
    )


def _null_if_missing_timestamp(value: str, ts: str) -> Column:
    """Mask values with a null timestamp, whose range frame would leak the current row."""
    return F.when(F.col(ts).isNotNull(), F.col(value))


def add_history(hourly: DataFrame, by: WindowMode = "rows") -> DataFrame:
    """Add both lags and the rolling average, plus the number of hours averaged in time mode."""
    history = {
        "lag_1h": lag_value(1, by=by),
        "lag_24h": lag_value(24, by=by),
        "rolling_avg_24h": rolling_avg(24, by=by),
    }
    if by == "time":
        history["nb_history_hours"] = F.count(
            _null_if_missing_timestamp(LOAD, HOUR)
        ).over(trailing_window(24, by=by))
    return hourly.withColumns(history)


def add_forecast_features(hourly: DataFrame, by: WindowMode = "rows") -> DataFrame:
    """Add all five model features to hourly rows."""
    with_history = add_history(hourly, by)
    calendar_cols = [
        column.alias(name) for name, column in calendar_features(HOUR).items()
    ]
    return with_history.select(*hourly.columns, *calendar_cols, *HISTORY_FEATURES)


def drop_incomplete(
    features: DataFrame, columns: Sequence[str] = HISTORY_FEATURES
) -> DataFrame:
    """Drop rows with missing history features. In row mode, these are each site's first 24."""
    return features.dropna(subset=list(columns))


def select_features(
    df: DataFrame, features: Sequence[str] = FEATURES, label: str = LOAD
) -> DataFrame:
    """Select the key columns, the model features and the ``label``."""
    return df.select(*HOUR_KEY, *features, F.col(label).alias("label"))
