"""Helpers for simulating job interruptions and collecting task metrics."""

import json
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from meterlake.plans.lake import Lake
from meterlake.sources.tables import Table


def delete_last_commit(lake: Lake, table: Table) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(urlparse(lake.checkpoint(table)).path) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def counted_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the block's task metrics, populated from the Spark event log on exit.

    ``read`` and ``written`` count file input and output rows, and ``shuffled`` counts shuffle
    records written. ``to_driver`` is the bytes sent to the driver. ``task_memory`` is the highest
    peak execution memory (for sorts, joins and aggregations) of any task, in bytes.
    """
    (event_log,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    metrics = Counter()
    listener_bus.waitUntilEmpty()
    with event_log.open() as log_file:
        log_file.seek(0, os.SEEK_END)
        yield metrics
        listener_bus.waitUntilEmpty()
        for line in log_file:
            if line.startswith('{"Event":"SparkListenerTaskEnd"'):
                if not (task_metrics := json.loads(line).get("Task Metrics")):
                    continue
                metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
                metrics["written"] += task_metrics["Output Metrics"]["Records Written"]
                metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics["to_driver"] += task_metrics["Result Size"]
                metrics["task_memory"] = max(
                    metrics["task_memory"], task_metrics["Peak Execution Memory"]
                )
