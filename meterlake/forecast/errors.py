"""Error metrics for model forecasts and naive baselines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.features import HISTORY_FEATURES
from meterlake.schemas import LOAD


def _error_metrics(label_col: str, prediction_col: str) -> list[Column]:
    error = F.col(prediction_col) - F.col(label_col)
    return [
        F.count(error).alias("nb_rows"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    ]


def compute_forecast_errors(
    scored_df: DataFrame,
    label_col: str = LOAD,
    prediction_col: str = "prediction",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the row count (``nb_rows``), ``mae`` and ``rmse`` for each group."""
    return scored_df.groupBy(*group_cols).agg(
        *_error_metrics(label_col, prediction_col)
    )


def compute_naive_forecast_errors(
    features_df: DataFrame,
    group_col: str = "region",
    predictors: Sequence[str] = HISTORY_FEATURES,
) -> DataFrame:
    """Evaluate each history feature as a naive forecast, overall and per value of ``group_col``.

    ``scope`` is 'all' for the overall rows and the grouping column's name for the per-group rows.
    """
    forecasts_df = features_df.unpivot(
        [group_col, LOAD], list(predictors), "predictor", "prediction"
    )
    scope = (
        F.when(F.grouping(group_col) == 1, "all").otherwise(group_col).alias("scope")
    )
    return (
        forecasts_df.groupingSets(
            [["predictor"], ["predictor", group_col]], "predictor", group_col
        )
        .agg(scope, *_error_metrics(LOAD, "prediction"))
        .select("predictor", "scope", group_col, "nb_rows", "mae", "rmse")
    )
