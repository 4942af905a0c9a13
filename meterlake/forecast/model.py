"""Training and inference for the gradient-boosted tree load forecaster.

Boosting scans the training data once per level of each tree, 1,200 times for the published model.
However, the trees only see binned features, and under squared loss, rows in the same bins are
equivalent to one row with their mean label, weighted by their count. The rows are therefore
pre-aggregated in a single pass. No rows are dropped, and the cost of fitting depends on the number
of distinct bin combinations rather than the number of input rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.features import CALENDAR_FEATURES, HISTORY_FEATURES
from meterlake.schemas import LOAD
from meterlake.sources.workspace import repartition_deterministically, materialize


@dataclass(frozen=True)
class BoostingParams:
    """Gradient-boosted tree hyperparameters. The defaults match the published forecaster.

    Loads span three orders of magnitude, so they are log-transformed and binned with width
    ``input_step``. By default each bin is about 13% wide, giving 51 bins from zero to the maximum
    valid load. If a feature has more than ``max_bins`` bins, some are merged.
    """

    trees: int = 200
    max_depth: int = 6
    learning_rate: float = 0.05
    seed: int = 42
    input_step: float = 0.125
    max_bins: int = 128

    def in_steps(self, log_load_expr: str) -> str:
        """Return a SQL expression for the bin index of a log-scaled load."""
        return f"rint({log_load_expr} / {self.input_step!r}D)"

    @property
    def inputs(self) -> tuple[str, ...]:
        """SQL expressions that compute the model's inputs from a feature row."""
        return *CALENDAR_FEATURES, *(
            self.in_steps(f"log1p({load_col})") for load_col in HISTORY_FEATURES
        )


# Spark gives the first tree full weight and later ones only refine it, so a few trees get most of
# the accuracy. These are the default parameters for experiments, which fit many models.
SMALL_MODEL_PARAMS = BoostingParams(trees=10, learning_rate=0.1)


@dataclass(frozen=True)
class TrainingSet:
    """``nb_rows`` training rows aggregated into weighted ``cells``, with feature ``encoders``."""

    nb_rows: int
    cells: DataFrame
    encoders: Sequence[Transformer]

    def fit(self, params: BoostingParams) -> PipelineModel:
        """Fit a squared-loss regressor and return a pipeline that accepts unencoded features."""
        regressor = GBTRegressor(
            lossType="squared",
            weightCol="weight",
            maxIter=params.trees,
            maxDepth=params.max_depth,
            stepSize=params.learning_rate,
            seed=params.seed,
            maxBins=params.max_bins,
            checkpointInterval=5,
        )
        return PipelineModel([*self.encoders, regressor.fit(self.cells)])


def aggregate_training_rows(
    train_df: DataFrame, feature_exprs: Sequence[str], label_col: str = LOAD
) -> TrainingSet:
    """Aggregate training rows by ``feature_exprs``, each of which should have low cardinality.

    The result is independent of partitioning and row order: mean labels are cast to single
    precision, which drops the low-order bits that depend on summation order.
    """
    input_cols = [f"input_{index}" for index in range(len(feature_exprs))]
    select_list = ", ".join(
        f"{expression} AS {name}" for expression, name in zip(feature_exprs, input_cols)
    )
    discretizer = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")

    mean_label = F.avg(F.col(label_col).cast("float")).cast("float").alias("label")
    aggregated_df = (
        discretizer.transform(train_df)
        .groupBy(input_cols)
        .agg(mean_label, F.count("*").alias("weight"))
    )
    aggregated_df = materialize(aggregated_df, "training-cells")
    nb_rows = aggregated_df.agg(F.sum("weight")).first()[0]
    if not nb_rows:
        raise ValueError("there are no rows to train the forecaster on")
    assembled_df = repartition_deterministically(
        assembler.transform(aggregated_df), input_cols
    )
    return TrainingSet(nb_rows, assembled_df, [discretizer, assembler])


def fit_forecaster(
    train_df: DataFrame, params: BoostingParams = BoostingParams()
) -> PipelineModel:
    """Fit a global model across all sites that predicts hourly load from five features."""
    return aggregate_training_rows(train_df, params.inputs).fit(params)


def predict_load(model: PipelineModel | str, df: DataFrame) -> DataFrame:
    """Add ``prediction`` to a batch or streaming DataFrame, given a model or a saved model path."""
    if isinstance(model, str):
        model = PipelineModel.load(model)
    return model.transform(df).select(*df.columns, "prediction")
