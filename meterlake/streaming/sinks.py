"""Streaming sinks whose queries can be stopped at any point and resumed from a checkpoint.

``trigger_interval`` is the micro-batch interval, such as '30 seconds'. With ``None``, the query
processes all available data, in as many micro-batches as its source requires, and then stops.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from meterlake.session import default_settings
from meterlake.sources.tables import Table

log = logging.getLogger(__name__)

# State holds millions of open windows, so it is stored off-heap with changelog checkpointing.
# Session windows are merged before the shuffle so a busy meter's messages don't all go to one task.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def append_stream(
    stream_df: DataFrame,
    table: Table,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append ``stream_df`` to ``table`` with exactly-once semantics, adding any missing columns.

    The sink keeps a log of committed files in the table directory, so it must be the only writer.
    """
    table.declare(stream_df.schema)
    writer = _create_writer(stream_df, checkpoint_dir, trigger_interval).format(
        table.file_format
    )
    if table.partition_by:
        writer = writer.partitionBy(*table.partition_by)
    with default_settings(stream_df.sparkSession, STREAM_SETTINGS):
        return writer.toTable(table.name)


def apply_batches(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` with each micro-batch and its batch ID.

    Interrupted batches are replayed, so ``batch_fn`` must be idempotent.
    """
    with default_settings(stream_df.sparkSession, STREAM_SETTINGS):
        return (
            _create_writer(stream_df, checkpoint_dir, trigger_interval)
            .outputMode(output_mode)
            .foreachBatch(batch_fn)
            .start()
        )


def await_all(queries: Sequence[StreamingQuery]) -> int:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    Logs a warning for each batch that drops late rows and returns the `count_dropped_rows` total.
    """
    running, last_warned_batch, total_dropped = list(queries), {}, 0
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(2)]
            for progress in (
                progress for query in queries for progress in query.recentProgress
            ):
                if count_dropped_rows(
                    progress
                ) and progress.batchId > last_warned_batch.get(progress.id, -1):
                    log.warning(
                        "batch %d dropped %d late rows",
                        progress.batchId,
                        count_dropped_rows(progress),
                    )
                    last_warned_batch[progress.id], total_dropped = (
                        progress.batchId,
                        total_dropped + count_dropped_rows(progress),
                    )
    finally:
        for query in running:
            query.stop()
    return total_dropped


def await_with_downstream(
    upstream: StreamingQuery, start_downstream: Callable[[], StreamingQuery]
) -> None:
    """Run a concurrent query on the upstream query's table until both have processed all rows."""
    with ExitStack() as stack:
        stack.callback(upstream.stop)
        downstream = start_downstream()
        stack.callback(downstream.stop)
        upstream.awaitTermination()
        downstream.processAllAvailable()
        # The first call can return early if its file listing began before the last upstream write.
        downstream.processAllAvailable()


def count_dropped_rows(progress: StreamingQueryProgress) -> int:
    """Count a batch's rows dropped by the watermark. A task's rows for one window count as one."""
    return sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )


def _create_writer(
    stream_df: DataFrame, checkpoint_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
