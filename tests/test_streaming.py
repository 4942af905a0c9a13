"""Tests for streaming jobs across stops, restarts, late messages and replayed batches."""

import os
import time

import pyarrow.parquet as pq
import pytest

from meterlake import schemas
from meterlake.cli import main
from meterlake.functions.clock import from_instant
from meterlake.functions.site_ids import bucket_site_id
from meterlake.schemas import DATE_PARTS, SITE
from meterlake.sources.dataset import FEED
from meterlake.sources.folders import append_by_date
from tests.rows import make_arrow_table, at


def test_stream_command_processes_large_backlog_without_data_loss(lake, tmp_path):
    for i in range(1_100):
        rows = [("A", at(0), 1.0), ("A", at(1), 1.0)]
        pq.write_table(
            make_arrow_table(rows, schemas.READINGS), tmp_path / f"{i}.parquet"
        )
    lake_args = "--lake", lake.root, "--database", lake.database
    assert (
        main(["stream", "minutes", "--source", str(tmp_path), "--once", *lake_args])
        == 0
    )
    assert lake.live_minutes.read().select("nb_messages").collect() == [(1_100,)]
