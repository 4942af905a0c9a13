"""The daily refresh from raw files to gold, and the nightly pipeline that also trains a model.

Steps exchange data only through tables and fully overwrite their output, so each is safe to rerun.
Resuming an interrupted run with the same ``run_id`` skips the steps that already succeeded.
"""

import logging
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.forecast.model import BoostingParams
from meterlake.functions.load import is_valid
from meterlake.operators.joins import union_all
from meterlake.plans.bronze import ingest_bronze
from meterlake.plans.gate import KNOWN_REGIONS, run_quality_gate
from meterlake.plans.gold import build_gold
from meterlake.plans.lake import Lake
from meterlake.plans.silver import transform_silver
from meterlake.plans.training import complete_features, train_and_publish
from meterlake.schemas import HOUR, KW, LOAD, SITE, TS
from meterlake.session import create_literal_df
from meterlake.sources import filesystem

log = logging.getLogger(__name__)

SUCCEEDED = "succeeded"
FAILED = "failed"
NOT_RUN = "not_run"

_MODEL_VERSION = "model_version"

Steps = Mapping[str, Callable[[], object]]


def run_daily(lake: Lake, raw_root: str, run_id: str) -> None:
    """Refresh bronze, silver and gold from the raw zone."""
    run_steps(lake, run_id, _layer_steps(lake, raw_root))


def run_nightly(
    lake: Lake,
    raw_root: str,
    run_id: str,
    boosting_params: BoostingParams = BoostingParams(),
    regions: Collection[str] = KNOWN_REGIONS,
) -> None:
    """Refresh all layers, run the quality gate, then train and publish the forecast model."""

    def train() -> None:
        train_and_publish(lake, boosting_params)
        version = str(lake.models.champion())
        filesystem.write_text(
            lake.spark, _status_path(lake, run_id, _MODEL_VERSION), version
        )

    steps = {
        **_layer_steps(lake, raw_root),
        "quality_gate": lambda: run_quality_gate(lake, regions),
        "train_forecast": train,
    }
    run_steps(lake, run_id, steps)


def run_steps(lake: Lake, run_id: str, steps: Steps) -> None:
    """Run the steps that have not yet succeeded for ``run_id``. Record and propagate failures."""
    lake.recover()
    for step, step_fn in steps.items():
        if step_status(lake, run_id, step) == SUCCEEDED:
            continue
        status = FAILED
        try:
            step_fn()
            status = SUCCEEDED
        finally:
            filesystem.write_text(lake.spark, _status_path(lake, run_id, step), status)
            log.info("%s %s", step, status)


def step_status(lake: Lake, run_id: str, step: str) -> str:
    """Return the recorded status of a step, or ``NOT_RUN`` if there is none."""
    path = _status_path(lake, run_id, step)
    if not filesystem.exists(lake.spark, path):
        return NOT_RUN
    return filesystem.read_text(lake.spark, path)


def table_report(lake: Lake) -> DataFrame:
    """Return row and distinct site counts per table, plus total load for the clean tables."""
    null_load = F.lit(None).cast("double")
    tables = {
        "bronze_readings": (lake.bronze_readings, null_load),
        "bronze_sites": (lake.bronze_sites, null_load),
        "silver_readings": (lake.silver_readings, KW),
        "silver_rejected": (lake.silver_rejected, null_load),
        "gold_hourly": (lake.gold_hourly, LOAD),
        "gold_features": (lake.gold_features, LOAD),
    }
    return union_all(
        table.read().agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("nb_rows"),
            F.count_distinct(SITE).alias("nb_sites"),
            F.sum(load_col).alias("total_kw"),
        )
        for name, (table, load_col) in tables.items()
    )


def storage_report(lake: Lake) -> DataFrame:
    """Return each table's file format and the statistics that a format conversion must preserve."""
    tables = {
        lake.bronze_readings: (TS, KW),
        lake.bronze_sites: ("install_date", "base_load_kw"),
        lake.silver_readings: (TS, KW),
        lake.silver_rejected: (TS, KW),
        lake.gold_hourly: (HOUR, LOAD),
        lake.gold_features: (HOUR, LOAD),
    }
    return union_all(
        table.read().agg(
            F.lit(table.name.rpartition(".")[2]).alias("table_name"),
            F.lit(table.as_stored().file_format).alias("storage_format"),
            F.count("*").alias("nb_rows"),
            F.count_distinct(SITE).alias("nb_sites"),
            F.min(ts_col).alias("first_ts"),
            F.max(ts_col).alias("last_ts"),
            F.count_if(F.isnull(ts_col)).alias("nb_untimed"),
            F.count_if(~is_valid(value_col)).alias("nb_invalid"),
            F.sum(F.when(is_valid(value_col), F.col(value_col))).alias("total_kw"),
        )
        for table, (ts_col, value_col) in tables.items()
    )


def nightly_report(lake: Lake, run_id: str) -> DataFrame:
    """Return one row per step of the latest nightly run, with its status and output metrics.

    ``nb_rows`` counts a layer's rows, the failed quality rules, or the training input rows before
    sampling. ``mae`` and ``rmse`` refer to the model published by this run.
    """
    output_readers = {
        "bronze_ingest": lake.bronze_readings.read,
        "silver_transform": lake.silver_readings.read,
        "gold_forecast_features": lake.gold_features.read,
        "quality_gate": lambda: lake.quality_report.read().filter(~F.col("passed")),
        "train_forecast": lambda: complete_features(lake),
    }
    rows = []
    for step_no, (step, read_output) in enumerate(output_readers.items(), start=1):
        status = step_status(lake, run_id, step)
        row_count = None
        metrics = {}
        if status == SUCCEEDED:
            row_count = read_output().count()
            if step == "train_forecast":
                path = _status_path(lake, run_id, _MODEL_VERSION)
                metrics = lake.models.card(int(filesystem.read_text(lake.spark, path)))[
                    "metrics"
                ]
        rows.append(
            (step_no, step, status, row_count, metrics.get("mae"), metrics.get("rmse"))
        )
    return create_literal_df(
        lake.spark,
        rows,
        "task_no int, task string, status string, nb_rows long, mae double, rmse double",
    )


def _layer_steps(lake: Lake, raw_root: str) -> Steps:
    return {
        "bronze_ingest": lambda: ingest_bronze(lake, raw_root),
        "silver_transform": lambda: transform_silver(lake),
        "gold_forecast_features": lambda: build_gold(lake),
    }


def _status_path(lake: Lake, run_id: str, step: str) -> str:
    return f"{lake.root}/runs/{run_id}/{step}"
