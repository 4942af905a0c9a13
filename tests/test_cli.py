"""End-to-end CLI tests that invoke commands as a scheduler would."""

import json

import pytest
from pyspark.sql import functions as F

from meterlake.cli import EXIT_QUALITY_GATE_FAILED, main
from meterlake.queries import layers_sql, live_sql, reporting_sql
from meterlake.queries.index import all_queries
from meterlake.sources.dataset import FEED, READINGS, SITES, UPDATES
from tests.compare import assert_same_rows, run_sql

SMALL_MODEL_ARGS = ("--trees", "2", "--max-depth", "2")


def run(*args: object) -> None:
    assert main([str(arg) for arg in args]) == 0


def assert_table_matches_sql(table, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert_same_rows(table.read().select(expected.column_names), expected)


@pytest.fixture
def on_lake(lake) -> tuple[str, ...]:
    return "--lake", lake.root, "--database", lake.database


@pytest.fixture(scope="module")
def raw(spark, small_dir, tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    run("land", "--source", READINGS.path(small_dir), "--raw", raw_dir)
    return raw_dir


def test_pipeline_runs_from_raw_files_to_forecasts(
    lake, on_lake, raw, small_dir, capsys
):
    run("bronze", "--raw", raw, "--sites", SITES.path(small_dir), *on_lake)
    for job in ("silver", "gold", "gate"):
        run(job, *on_lake)
    assert_table_matches_sql(lake.gold_features, layers_sql.FEATURE_TABLE, small_dir)

    run("merge", "--source", UPDATES.path(small_dir), *on_lake)
    assert_table_matches_sql(
        lake.gold_features, layers_sql.FEATURES_AFTER_MERGE, small_dir
    )

    run("train", *SMALL_MODEL_ARGS, *on_lake)
    run("challenge", "--test-from", "2026-01-06", *SMALL_MODEL_ARGS, *on_lake)
    run("promote", 1, *on_lake)
    capsys.readouterr()
    run("models", *on_lake)
    model_cards = map(json.loads, capsys.readouterr().out.splitlines())
    assert [(card["version"], card["is_champion"]) for card in model_cards] == [
        (1, True),
        (2, False),
    ]

    run("score", *on_lake)
    run("backtest", "--days", "2026-01-06", *SMALL_MODEL_ARGS, *on_lake)
    run("day-ahead", "--day", "2026-01-09", *SMALL_MODEL_ARGS, *on_lake)
    assert 0 < lake.gold_alerts.read().count() < lake.gold_predictions.read().count()
    assert lake.backtest_errors.read().count() == 1
    assert lake.gold_day_ahead.read().select("day").distinct().collect() == [(9,)]

    lake.gold_hourly.append(lake.gold_hourly.read().filter(F.col("region") == "ALV"))
    assert main(["gate", *on_lake]) == EXIT_QUALITY_GATE_FAILED


def test_silver_can_be_built_from_incrementally_loaded_files(
    lake, on_lake, raw, small_dir
):
    run("sites", "--source", SITES.path(small_dir), *on_lake)
    run("bronze-incremental", "--raw", raw, "--run-no", 1, *on_lake)
    run("silver", "--from-arrivals", *on_lake)
    run(
        "backfill",
        "--raw",
        raw,
        "--first-day",
        "2026-01-01",
        "--last-day",
        "2026-01-02",
        *on_lake,
    )
    assert_table_matches_sql(lake.silver_readings, layers_sql.CLEAN_TABLE, small_dir)


def test_incremental_lake_supports_conversion_and_maintenance(
    spark, lake, on_lake, raw, small_dir
):
    run("incremental", "--raw", raw, "--sites", SITES.path(small_dir), *on_lake)
    run("convert", "--to", "orc", *on_lake)
    run("change-sites", "--source", SITES.path(small_dir), "--format", "orc", *on_lake)
    run(
        "upkeep",
        "gold_features",
        "--by",
        "site_id",
        "reading_hour",
        "--file-rows",
        500,
        *on_lake,
    )
    run("recover", *on_lake)
    assert all(name.endswith(".orc") for name in lake.gold_features.read().inputFiles())
    assert_table_matches_sql(lake.gold_features, layers_sql.FEATURE_TABLE, small_dir)


@pytest.mark.parametrize("command", ["bronze", "compact", "cluster"])
def test_unsupported_input_layout_raises(on_lake, tmp_path, command):
    (tmp_path / "readings.csv").write_text("site_id\n")
    path_args = "--source", tmp_path, "--target", tmp_path / "new"
    with pytest.raises(ValueError, match="holds"):
        run(
            command,
            *(("--raw", tmp_path, *on_lake) if command == "bronze" else path_args),
        )


def test_stream_once_processes_available_data_and_stops(lake, on_lake, small_dir):
    run("stream", "minutes", "--source", FEED.path(small_dir), "--once", *on_lake)
    assert_table_matches_sql(lake.live_minutes, live_sql.CLOSED_MINUTES, small_dir)


def test_maintenance_commands_preserve_rows(spark, lake, raw, tmp_path):
    table_name = f"{lake.database}.clustered"
    run("compact", "--source", raw, "--target", tmp_path / "compact")
    run("cluster", "--source", tmp_path / "compact", "--target", tmp_path / "clustered")
    run("register", "--raw", tmp_path / "clustered", "--table", table_name)
    assert_same_rows(spark.table(table_name), spark.read.parquet(str(raw)))


def test_query_command_writes_result(spark, small_dir, tmp_path):
    output = str(tmp_path / "top")
    run("query", "top_consumers_by_region", "--data", small_dir, "--output", output)
    assert_same_rows(
        spark.read.parquet(output), run_sql(reporting_sql.TOP_CONSUMERS, small_dir)
    )


def test_all_queries_are_listed_with_descriptions(capsys):
    run("queries")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())
