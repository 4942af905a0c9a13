"""Out-of-time evaluation of forecasting models.

These functions expect complete feature rows and scan them several times, so the input should be
materialized. Independent models are trained concurrently.
"""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterlake.forecast.errors import compute_forecast_errors
from meterlake.forecast.model import (
    SMALL_MODEL_PARAMS,
    BoostingParams,
    aggregate_training_rows,
    fit_forecaster,
    predict_load,
)
from meterlake.forecast.store import ModelStore
from meterlake.functions.clock import TimestampLike, timestamp_ntz_lit
from meterlake.functions.columns import is_any_of
from meterlake.operators.joins import union_all
from meterlake.schemas import HOUR
from meterlake.session import run_concurrently, create_literal_df


def split_by_time(df: DataFrame, cutoff: TimestampLike) -> tuple[DataFrame, DataFrame]:
    """Split into rows before ``cutoff`` and rows at or after it."""
    is_before_cutoff = F.col(HOUR) < timestamp_ntz_lit(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def evaluate_model(model: PipelineModel, test_df: DataFrame) -> Row:
    """Return the model's ``nb_rows``, ``mae`` and ``rmse`` on the test set."""
    return compute_forecast_errors(predict_load(model, test_df)).first()


def backtest(
    df: DataFrame, days: Sequence[date], params: BoostingParams = SMALL_MODEL_PARAMS
) -> DataFrame:
    """Run a walk-forward backtest, predicting each day with a model trained on all earlier data.

    Returns the rows for ``days`` with ``fold_date``, ``nb_train`` and ``prediction`` added.
    """

    def run_fold(day: date) -> DataFrame:
        train_df, future_df = split_by_time(df, day)
        training_set = aggregate_training_rows(train_df, params.inputs)
        test_df = future_df.filter(F.to_date(HOUR) == day).withColumns(
            {
                "fold_date": F.lit(day),
                "nb_train": F.lit(training_set.nb_rows).cast("long"),
            }
        )
        return predict_load(training_set.fit(params), test_df)

    return union_all(run_concurrently(df.sparkSession, run_fold, days))


def compare_hyperparameters(
    df: DataFrame, cutoff: TimestampLike, candidates: Sequence[BoostingParams]
) -> DataFrame:
    """Train each candidate on the rows before ``cutoff`` and validate it on the rest.

    ``is_best`` flags the candidate with the lowest RMSE.
    """
    train_df, validation_df = split_by_time(df, cutoff)
    if validation_df.isEmpty():
        raise ValueError(f"there are no rows from {cutoff} on to validate with")
    training_sets = {
        exprs: aggregate_training_rows(train_df, exprs)
        for exprs in {params.inputs for params in candidates}
    }
    results = run_concurrently(
        df.sparkSession,
        lambda params: evaluate_model(
            training_sets[params.inputs].fit(params), validation_df
        ),
        candidates,
    )
    nb_train = training_sets[candidates[0].inputs].nb_rows
    best_index = min(range(len(results)), key=lambda index: results[index].rmse)
    return create_literal_df(
        df.sparkSession,
        [
            (
                index + 1,
                params.max_depth,
                params.learning_rate,
                nb_train,
                *metrics,
                index == best_index,
            )
            for index, (params, metrics) in enumerate(zip(candidates, results))
        ],
        "candidate int, max_depth int, learning_rate double, nb_train long, "
        "nb_validation long, mae double, rmse double, is_best boolean",
    )


def challenge_champion(
    store: ModelStore,
    df: DataFrame,
    train_cutoffs: Sequence[TimestampLike],
    test_from: TimestampLike,
    params: BoostingParams = SMALL_MODEL_PARAMS,
) -> DataFrame:
    """Publish one challenger per cutoff, promoting each whose MAE is no worse than the champion's.

    The champion is re-evaluated on the same test set, since the metrics on its model card may be
    from another period. Returns one row per new version.
    """
    _, test_df = split_by_time(df, test_from)
    if test_df.isEmpty():
        raise ValueError(
            f"there are no rows from {test_from} on to compare the models with"
        )

    def train_challenger(cutoff: TimestampLike) -> tuple[PipelineModel, int, Row]:
        train_df, _ = split_by_time(df, cutoff)
        training_set = aggregate_training_rows(train_df, params.inputs)
        model = training_set.fit(params)
        return model, training_set.nb_rows, evaluate_model(model, test_df)

    challengers = run_concurrently(store.spark, train_challenger, train_cutoffs)
    champion_mae = (
        evaluate_model(store.load(), test_df).mae if store.champion() else float("inf")
    )
    published = []
    for cutoff, (model, nb_train, metrics) in zip(train_cutoffs, challengers):
        card_params = {
            **asdict(params),
            "train_before": str(cutoff),
            "test_from": str(test_from),
        }
        version = store.publish(
            model, card_params, {"nb_train": nb_train, **metrics.asDict()}
        )
        published.append((version, nb_train, *metrics))
        if metrics.mae <= champion_mae:
            store.promote(version)
            champion_mae = metrics.mae
    return create_literal_df(
        store.spark,
        published,
        "model_version int, nb_train long, nb_test long, mae double, rmse double",
    ).withColumn("is_champion", F.col("model_version") == store.champion())


def forecast_per_group(
    df: DataFrame,
    cutoff: TimestampLike,
    group_col: str = "site_type",
    min_train_rows: int = 1_000,
    params: BoostingParams = SMALL_MODEL_PARAMS,
    max_models: int = 200,
) -> DataFrame:
    """Predict the rows at or after ``cutoff`` with one model per value of ``group_col``.

    Under squared loss, large industrial sites dominate a global model. The null group and groups
    with fewer than ``min_train_rows`` fall back to a global model and have ``own_model`` set to
    false. Each model is a distributed fit, so ``group_col`` should define a few large groups.
    Raises ``ValueError`` if more than ``max_models`` groups need their own model.
    """
    train_df, test_df = split_by_time(df, cutoff)
    counts_df = df.groupBy(group_col).agg(
        F.count_if(F.col(HOUR) < timestamp_ntz_lit(cutoff)).alias("nb_train"),
        F.count("*").alias("nb_rows"),
    )
    needs_model = (F.col("nb_train") >= min_train_rows) & (
        F.col("nb_rows") > F.col("nb_train")
    )
    groups = [
        row[group_col]
        for row in counts_df.filter(F.isnotnull(group_col) & needs_model).take(
            max_models + 1
        )
    ]
    if len(groups) > max_models:
        raise ValueError(
            f"over {max_models} values of {group_col} would each need a model"
        )

    def fit_and_predict(group: object) -> DataFrame:
        if group is None:
            group_train_df = train_df
            group_test_df = test_df.filter(~is_any_of(group_col, groups))
        else:
            group_train_df = train_df.filter(F.col(group_col) == group)
            group_test_df = test_df.filter(F.col(group_col) == group)
        group_test_df = group_test_df.withColumn("own_model", F.lit(group is not None))
        return predict_load(fit_forecaster(group_train_df, params), group_test_df)

    return union_all(
        run_concurrently(df.sparkSession, fit_and_predict, [None, *groups])
    )
