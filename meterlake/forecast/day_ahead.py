"""Day-ahead forecasting, where the previous hour's load is not yet available.

Recursive forecasting (feeding predictions back as lags) would take 24 passes and compound errors.
Instead, a single model predicts every hour directly, using only features from earlier days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.forecast.experiments import split_by_time
from meterlake.forecast.model import (
    SMALL_MODEL_PARAMS,
    BoostingParams,
    aggregate_training_rows,
    predict_load,
)
from meterlake.functions.clock import (
    calendar_features,
    step_timestamp,
    timestamp_ntz_lit,
)
from meterlake.operators.features import CALENDAR_FEATURES
from meterlake.schemas import HOUR, HOUR_KEY, LOAD, SITE
from meterlake.sources.workspace import materialize

_DIFF_FEATURES = ("same_hour_last", "same_hour_week", "yesterday")

DAY_AHEAD_FEATURES = (*CALENDAR_FEATURES, "level", *_DIFF_FEATURES)


def _to_log_scale(load_col: str) -> Column:
    """Apply ``log1p`` to a load column and cast it to float.

    Log-scale errors are relative, so small and large sites weigh equally and spikes have little
    effect. Single-precision values sum exactly in a double, so means do not depend on row order.
    """
    return F.log1p(load_col).cast("float")


def add_day_ahead_features(hourly_df: DataFrame) -> DataFrame:
    """Add each hour's features as of the preceding midnight, and the training ``target``.

    ``level`` is the site's mean log load over the previous week, falling back to its full history
    if that week has no data. The other history features and the target are differences from
    ``level``, with missing history features filled with zero. A site's first day has no level
    and is dropped.
    """
    log_load = F.col("log_load")
    site_window = Window.partitionBy(SITE).orderBy("day_no")
    same_hour_window = Window.partitionBy(SITE, "hour_of_day").orderBy("day_no")
    level = F.coalesce(
        F.avg(log_load).over(site_window.rangeBetween(-7, -1)),
        F.avg(log_load).over(site_window.rangeBetween(Window.unboundedPreceding, -1)),
    )
    diff_features = {
        name: F.coalesce(F.col(name) - F.col("level"), F.lit(0.0))
        for name in _DIFF_FEATURES
    }
    return (
        hourly_df.withColumns(calendar_features(HOUR))
        .withColumns(
            {"log_load": _to_log_scale(LOAD), "day_no": F.unix_date(F.to_date(HOUR))}
        )
        .withColumns(
            {
                "level": level,
                "yesterday": F.avg(log_load).over(site_window.rangeBetween(-1, -1)),
            }
        )
        .withColumns(
            {
                "same_hour_last": F.lag(log_load).over(same_hour_window),
                "same_hour_week": F.avg(log_load).over(
                    same_hour_window.rowsBetween(-7, -1)
                ),
            }
        )
        .filter(F.isnotnull("level"))
        .withColumns(diff_features)
        .select(
            *hourly_df.columns,
            *DAY_AHEAD_FEATURES,
            (log_load - F.col("level")).alias("target")
        )
    )


def forecast_day(
    hourly_df: DataFrame,
    day: date,
    min_history_hours: int = 24,
    params: BoostingParams = SMALL_MODEL_PARAMS,
) -> DataFrame:
    """Forecast the 24 hours of ``day`` for every site with enough history.

    Loads from ``day`` onward never leak into the model. Actuals for ``day`` are returned as
    ``actual_kw`` where available.
    """
    hourly_df = materialize(hourly_df.select(*HOUR_KEY, LOAD).dropna(), "site-hours")
    history_df, future_df = split_by_time(hourly_df, day)
    forecast_hours_df = (
        history_df.groupBy(SITE)
        .count()
        .filter(F.col("count") >= min_history_hours)
        .select(SITE, F.explode(F.sequence(F.lit(0), F.lit(23))).alias("step"))
        .select(SITE, step_timestamp(timestamp_ntz_lit(day), "step", 60).alias(HOUR))
    )
    features_df = add_day_ahead_features(
        history_df.unionByName(forecast_hours_df, allowMissingColumns=True)
    )
    train_df, inference_df = split_by_time(
        materialize(features_df.drop(LOAD), "day-ahead"), day
    )
    # The level only needs to separate residential from industrial sites, so its bins are 4x wider.
    feature_exprs = (
        *CALENDAR_FEATURES,
        *map(params.in_steps, ("level / 4", *_DIFF_FEATURES)),
    )
    model = aggregate_training_rows(train_df, feature_exprs, "target").fit(params)

    forecast = F.greatest(F.expm1(F.col("level") + F.col("prediction")), F.lit(0.0))
    actuals_df = future_df.filter(F.to_date(HOUR) == day)
    return (
        predict_load(model, inference_df)
        .join(actuals_df, list(HOUR_KEY), "left")
        .select(
            SITE,
            (F.col("hour_of_day") + 1).alias("horizon"),
            F.col(HOUR).alias("forecast_hour"),
            forecast.alias("forecast_kw"),
            F.col(LOAD).alias("actual_kw"),
        )
    )
