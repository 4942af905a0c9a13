"""The ``meterlake`` CLI: one subcommand per job, intended to be called by a scheduler.

A failed job exits with a non-zero code so that the scheduler blocks downstream jobs. Quality gate
failures use a dedicated exit code.
"""

import json
import logging
import uuid
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from meterlake import schemas
from meterlake.forecast.experiments import challenge_champion
from meterlake.forecast.model import BoostingParams
from meterlake.plans import (
    bronze,
    gate,
    gold,
    incremental,
    refresh,
    register,
    silver,
    training,
)
from meterlake.plans.lake import BY_REGION, Lake
from meterlake.queries.index import all_queries, summary
from meterlake.queries.trial import create_temp_lake
from meterlake.session import get_session
from meterlake.sources import folders, layout
from meterlake.sources.folders import append_by_date, scan_evolving, scan_partitioned
from meterlake.sources.tables import register_dataset
from meterlake.streaming import jobs
from meterlake.streaming.pacing import paced_load_test
from meterlake.streaming.sinks import await_all
from meterlake.streaming.sources import MAX_FILES, replay_files

log = logging.getLogger("meterlake")

EXIT_QUALITY_GATE_FAILED = 3

GOLD_LAYOUTS = {"region": BY_REGION, "date": schemas.DATE_PARTS}

STREAMS = {
    "minutes": [jobs.append_minutes],
    "sliding": [jobs.append_sliding_load],
    "regions": [jobs.append_regional_load],
    "silences": [jobs.append_silence_alerts],
    "clean": [jobs.merge_clean_feed, jobs.append_rejected_messages],
    "latest": [jobs.keep_latest_readings],
}

# These streams have no watermark, so a backlog can be split into batches without losing messages.
UNTIMED_STREAMS = ("clean", "latest")

# Options are defined once here and referenced by name when a command is registered.
_OPTIONS = {
    "--lake": dict(required=True, help="folder that holds the tables and models"),
    "--database": dict(
        default="meterlake", help="database in which the tables are named"
    ),
    "--gold-by": dict(
        choices=GOLD_LAYOUTS, default="region", help="partitioning of gold"
    ),
    "--format": dict(
        choices=folders.FILE_FORMATS, default="parquet", help="format of the tables"
    ),
    "--to": dict(
        choices=folders.FILE_FORMATS, required=True, help="new format of the tables"
    ),
    "--raw": dict(required=True, help="raw zone, with year=/month=/day= folders"),
    "--sites": dict(
        help=f"site register, if not {folders.REGISTER_FILE} in the raw zone"
    ),
    "--source": dict(required=True, help="Parquet file or folder to read"),
    "--target": dict(required=True, help="new folder to write"),
    "--table": dict(required=True, help="name for the table"),
    "--from-arrivals": dict(
        action="store_true", help="read what bronze-incremental loaded"
    ),
    "--run-id": dict(help="name of the run; give that of a stopped run to resume it"),
    "--run-no": dict(
        type=int, required=True, help="number recorded with the loaded rows"
    ),
    "--first-day": dict(
        type=date.fromisoformat, required=True, help="first day to rebuild"
    ),
    "--last-day": dict(
        type=date.fromisoformat, required=True, help="last day to rebuild"
    ),
    "--regions": dict(
        nargs="+", default=gate.KNOWN_REGIONS, help="region codes in use"
    ),
    "--trees": dict(type=int, default=BoostingParams.trees, help="number of trees"),
    "--max-depth": dict(
        type=int, default=BoostingParams.max_depth, help="depth of a tree"
    ),
    "--learning-rate": dict(
        type=float, default=BoostingParams.learning_rate, help="weight of a tree"
    ),
    "--fraction": dict(
        type=float, default=training.SAMPLE_FRACTION, help="share to sample"
    ),
    "--version": dict(type=int, help="model version, if not the champion"),
    "--day": dict(type=date.fromisoformat, required=True, help="day to forecast"),
    "--days": dict(
        type=date.fromisoformat, nargs="+", required=True, help="days to test on"
    ),
    "--test-from": dict(
        type=date.fromisoformat, required=True, help="first day to test on"
    ),
    "--file-bytes": dict(
        type=int, default=layout.TARGET_FILE_BYTES, help="target file size"
    ),
    "--file-rows": dict(
        type=int, default=layout.TARGET_FILE_ROWS, help="rows in each file"
    ),
    "--by": dict(
        nargs="+", default=[schemas.SITE], help="columns that filters will use"
    ),
    "--max-files": dict(
        type=int, help=f"per batch: up to {MAX_FILES}, or all under a watermark"
    ),
    "--every": dict(default="30 seconds", help="how often to take new rows"),
    "--once": dict(action="store_true", help="work off what is waiting, then stop"),
    "--rate": dict(type=int, default=20_000, help="messages offered per second"),
    "--data": dict(required=True, help="folder of input tables"),
    "--output": dict(
        help="new folder for the result; without it the first rows are shown"
    ),
    "version": dict(type=int, help="number of a saved model"),
    "name": dict(help="a table that the batch jobs write, such as gold_hourly"),
    "stream": dict(choices=STREAMS, help="which live table to keep"),
    "query": dict(
        choices=all_queries(), metavar="QUERY", help="see the queries command"
    ),
}
_LAKE_OPTIONS = ("--lake", "--database", "--gold-by", "--format")
_BOOSTING_OPTIONS = ("--trees", "--max-depth", "--learning-rate")

Command = Callable[[Namespace], None]

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def decorator(command: Command) -> Command:
        _COMMANDS[name] = (command, options)
        return command

    return decorator


def _get_spark(args: Namespace) -> SparkSession:
    return get_session(f"meterlake {args.command}", args.master, dict(args.conf))


def _get_lake(args: Namespace) -> Lake:
    return Lake(
        _get_spark(args),
        args.lake,
        args.database,
        GOLD_LAYOUTS[args.gold_by],
        args.format,
    )


def _get_boosting_params(args: Namespace) -> BoostingParams:
    return BoostingParams(args.trees, args.max_depth, args.learning_rate)


def _resolve_run_id(args: Namespace) -> str:
    run_id = args.run_id or f"{date.today()}-{uuid.uuid4().hex[:8]}"
    log.info("run %s", run_id)
    return run_id


@_register_command("land", "--source", "--raw")
def _cmd_land(args: Namespace) -> None:
    """Append a batch of readings to the raw zone, partitioned by date."""
    append_by_date(scan_evolving(_get_spark(args), args.source), args.raw)


@_register_command("register", "--raw", "--table")
def _cmd_register(args: Namespace) -> None:
    """Register a raw directory as a catalog table, or add its new partitions and columns."""
    register_dataset(_get_spark(args), args.table, args.raw)


@_register_command("bronze", "--raw", "--sites", *_LAKE_OPTIONS)
def _cmd_bronze(args: Namespace) -> None:
    """Ingest the raw readings and the site register into bronze."""
    bronze.ingest_bronze(_get_lake(args), args.raw, args.sites)


@_register_command("sites", "--source", *_LAKE_OPTIONS)
def _cmd_sites(args: Namespace) -> None:
    """Ingest only the site register into bronze."""
    bronze.ingest_sites(_get_lake(args), args.source)


@_register_command(
    "bronze-incremental", "--raw", "--run-no", "--max-files", *_LAKE_OPTIONS
)
def _cmd_bronze_incremental(args: Namespace) -> None:
    """Ingest new raw files into bronze, then stop."""
    lake, max_files = _get_lake(args), args.max_files
    jobs.ingest_new_files(
        lake, args.raw, args.run_no, max_files=max_files
    ).awaitTermination()


@_register_command("silver", "--from-arrivals", *_LAKE_OPTIONS)
def _cmd_silver(args: Namespace) -> None:
    """Validate, deduplicate and enrich bronze, and quarantine rejected rows."""
    lake = _get_lake(args)
    silver.transform_silver(lake, lake.bronze_arrivals if args.from_arrivals else None)


@_register_command("gold", *_LAKE_OPTIONS)
def _cmd_gold(args: Namespace) -> None:
    """Build the hourly and feature tables from silver."""
    gold.build_gold(_get_lake(args))


@_register_command("gate", "--regions", *_LAKE_OPTIONS)
def _cmd_gate(args: Namespace) -> None:
    """Run the data quality checks on every layer."""
    lake = _get_lake(args)
    gate.run_quality_gate(lake, args.regions)
    lake.quality_report.read().show()


@_register_command("train", "--fraction", *_BOOSTING_OPTIONS, *_LAKE_OPTIONS)
def _cmd_train(args: Namespace) -> None:
    """Train the forecaster on a sample of the features and publish it as the champion."""
    training.train_and_publish(
        _get_lake(args), _get_boosting_params(args), args.fraction
    )


@_register_command("challenge", "--test-from", *_BOOSTING_OPTIONS, *_LAKE_OPTIONS)
def _cmd_challenge(args: Namespace) -> None:
    """Train a challenger on data before a cutoff and promote it if its test error is no worse."""
    lake, cutoff = _get_lake(args), args.test_from
    features_df = training.complete_features(lake)
    challenge_champion(
        lake.models, features_df, [cutoff], cutoff, _get_boosting_params(args)
    ).show()


@_register_command("models", *_LAKE_OPTIONS)
def _cmd_models(args: Namespace) -> None:
    """List the saved models with their parameters and metrics, one JSON line each."""
    store = _get_lake(args).models
    for version in store.versions():
        print(
            json.dumps(
                {**store.card(version), "is_champion": version == store.champion()}
            )
        )


@_register_command("promote", "version", *_LAKE_OPTIONS)
def _cmd_promote(args: Namespace) -> None:
    """Promote a saved model to champion, for example to roll back."""
    _get_lake(args).models.promote(args.version)


@_register_command("backtest", "--days", *_BOOSTING_OPTIONS, *_LAKE_OPTIONS)
def _cmd_backtest(args: Namespace) -> None:
    """Run a walk-forward backtest on the given days and write the error metrics."""
    lake = _get_lake(args)
    training.run_backtest(
        lake, training.complete_features(lake), args.days, _get_boosting_params(args)
    )


@_register_command("score", "--version", *_LAKE_OPTIONS)
def _cmd_score(args: Namespace) -> None:
    """Score the feature table with a saved model and write predictions and anomaly alerts."""
    lake = _get_lake(args)
    training.score_features(lake, args.version)
    training.store_alerts(lake)


@_register_command("day-ahead", "--day", *_BOOSTING_OPTIONS, *_LAKE_OPTIONS)
def _cmd_day_ahead(args: Namespace) -> None:
    """Write each site's 24-hour forecast for the given day."""
    training.store_day_ahead(_get_lake(args), args.day, _get_boosting_params(args))


@_register_command("daily", "--raw", "--run-id", *_LAKE_OPTIONS)
def _cmd_daily(args: Namespace) -> None:
    """Run bronze, silver and gold in order."""
    lake = _get_lake(args)
    refresh.run_daily(lake, args.raw, _resolve_run_id(args))
    refresh.table_report(lake).show()


@_register_command(
    "nightly", "--raw", "--run-id", "--regions", *_BOOSTING_OPTIONS, *_LAKE_OPTIONS
)
def _cmd_nightly(args: Namespace) -> None:
    """Run bronze, silver, gold, gate and train in order."""
    lake = _get_lake(args)
    run_id = _resolve_run_id(args)
    refresh.run_nightly(
        lake, args.raw, run_id, _get_boosting_params(args), args.regions
    )
    refresh.nightly_report(lake, run_id).show(truncate=False)


@_register_command("merge", "--source", *_LAKE_OPTIONS)
def _merge(args: Namespace) -> None:
    """Upsert corrected and late readings into silver, and refresh the affected gold data."""
    lake = _get_lake(args)
    updates_df = lake.spark.read.schema(schemas.UPDATES).parquet(args.source)
    incremental.apply_corrections(lake, updates_df)


@_register_command("incremental", "--raw", "--sites", *_LAKE_OPTIONS)
def _cmd_incremental(args: Namespace) -> None:
    """Ingest new raw files and incrementally update silver and gold."""
    merged_loads = incremental.run_incremental(_get_lake(args), args.raw, args.sites)
    log.info("merged loads: %s", merged_loads or "none")


@_register_command("change-sites", "--source", *_LAKE_OPTIONS)
def _cmd_change_sites(args: Namespace) -> None:
    """Propagate a new version of the site register to silver and gold."""
    lake = _get_lake(args)
    changes_df = register.apply_register(
        lake, folders.scan_dimension(lake.spark, args.source)
    )
    changes_df.groupBy("change").count().show()


@_register_command("convert", "--to", *_LAKE_OPTIONS)
def _cmd_convert(args: Namespace) -> None:
    """Convert the batch tables to another file format; pass it as --format on later runs."""
    _get_lake(args).converted(args.to)


@_register_command("recover", *_LAKE_OPTIONS)
def _cmd_recover(args: Namespace) -> None:
    """Complete the partially committed writes of an interrupted batch job."""
    _get_lake(args).recover()


@_register_command("upkeep", "name", "--by", "--file-rows", *_LAKE_OPTIONS)
def _cmd_upkeep(args: Namespace) -> None:
    """Compact a lake table in place, clustering it by the given columns for data skipping."""
    lake = _get_lake(args)
    if (table := getattr(lake, args.name, None)) not in lake.batch_tables:
        raise ValueError(f"no batch job writes a table named {args.name}")
    layout.rewrite_table(table, args.by, args.file_rows)


@_register_command("backfill", "--raw", "--first-day", "--last-day", *_LAKE_OPTIONS)
def _cmd_backfill(args: Namespace) -> None:
    """Backfill a date range in silver from the raw zone."""
    lake = _get_lake(args)
    readings_df = scan_partitioned(lake.spark, args.raw, schemas.READINGS)
    silver.backfill_days(lake, readings_df, args.first_day, args.last_day)


@_register_command("compact", "--source", "--target", "--file-bytes")
def _cmd_compact(args: Namespace) -> None:
    """Copy a dataset with any partition layout, compacting small files to the target size."""
    layout.compact_files(_get_spark(args), args.source, args.target, args.file_bytes)


@_register_command("cluster", "--source", "--target", "--by", "--file-bytes")
def _cmd_cluster(args: Namespace) -> None:
    """Copy a dataset, sorted by one column or Z-ordered by several, to enable data skipping."""
    df, partition_cols = folders.scan_any_layout(_get_spark(args), args.source)
    layout.cluster_files(df, args.target, args.by, args.file_bytes, partition_cols)


@_register_command(
    "stream", "stream", "--source", "--every", "--once", "--max-files", *_LAKE_OPTIONS
)
def _cmd_stream(args: Namespace) -> None:
    """Stream feed messages from a directory into a live table until stopped."""
    lake = _get_lake(args)
    max_files = args.max_files or (
        MAX_FILES if args.stream in UNTIMED_STREAMS else None
    )
    feed_df = replay_files(lake.spark, args.source, schemas.FEED, max_files)
    await_all(
        [
            job(lake, feed_df, None if args.once else args.every)
            for job in STREAMS[args.stream]
        ]
    )


@_register_command("replay", "--raw", "--max-files", *_LAKE_OPTIONS)
def _cmd_replay(args: Namespace) -> None:
    """Replay unprocessed raw files, updating an hourly table after each micro-batch."""
    lake = _get_lake(args)
    max_files = args.max_files or MAX_FILES
    readings_df = replay_files(
        lake.spark, f"{args.raw}/year=*", schemas.READINGS, max_files
    )
    jobs.keep_hourly_current(lake, readings_df).awaitTermination()


@_register_command("load-test", "--source", "--rate")
def _cmd_load_test(args: Namespace) -> None:
    """Load test the per-minute stream by replaying stored feed messages at a fixed rate."""
    spark = _get_spark(args)
    feed_df = spark.read.schema(schemas.FEED).parquet(args.source)
    paced_load_test(create_temp_lake(spark), feed_df, args.rate).show(1_000)


@_register_command("queries")
def _cmd_queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:32}{summary(query)}")


@_register_command("query", "query", "--data", "--output")
def _cmd_query(args: Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    result_df = all_queries()[args.query](_get_spark(args), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def build_parser() -> ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = ArgumentParser(
        prog="meterlake", description="Smart-meter data jobs on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=summary(command), description=summary(command)
        )
        subparser.set_defaults(run=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(args)
    except gate.QualityGateError as error:
        log.error("stopped by the quality gate: %s", error)
        return EXIT_QUALITY_GATE_FAILED
    return 0
