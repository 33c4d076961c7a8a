"""Helpers for starting streaming queries.

Given a trigger `interval` such as `"1 minute"`, a service runs until it is stopped. Without one it
processes the available data and terminates, which suits scheduled jobs. In both modes it resumes from its
checkpoint and logs its rates and gauges to `progress/`.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hearsay.runtime import session_settings, get_parallelism
from hearsay.sinks.tables import AppendTable
from hearsay.streaming.progress import following

logger = logging.getLogger(__name__)

# Use RocksDB for state that may outgrow the heap. Changelog checkpointing writes only each batch's changes.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Without this, a Python source restarted with `availableNow` only reruns its unfinished batch instead of catching up.
_AVAILABLE_NOW_CONF = {"spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true"}


def _start_query(
    stream: DataFrame,
    writer: DataStreamWriter,
    folder: str,
    interval: str | None,
    large_state: bool,
) -> StreamingQuery:
    spark = stream.sparkSession
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    defaults = {
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
        **(ROCKSDB_STATE_CONF if large_state else {}),
    }
    settings = {
        key: spark.conf.get(key, default)
        for key, default in (defaults | _AVAILABLE_NOW_CONF).items()
    }
    with session_settings(spark, settings), following(spark, folder) as query_name:
        return (
            writer.queryName(query_name)
            .option("checkpointLocation", f"{folder}/checkpoint")
            .start()
        )


def advance_state(batch: DataFrame) -> None:
    """Write an already committed, replayed batch to the noop sink, since state only updates when a batch is computed."""
    batch.write.format("noop").mode("append").save()


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    folder: str,
    interval: str | None,
    output_mode: str = "append",
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that calls `batch_handler(batch, label)` for each micro-batch.

    The label is an idempotency key: it is stable when a batch is replayed and unique across batches
    and queries, so a commit under it takes effect exactly once.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not query_id:
            raise RuntimeError(
                "Spark didn't name the stream that this batch belongs to"
            )
        batch_handler(batch, f"{query_id}-{batch_id}")
        logger.info("finished batch %d of %s", batch_id, folder)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(stream, writer, folder, interval, large_state)


def start_stateful_query(
    stream: DataFrame,
    table: AppendTable,
    commit: Callable[[DataFrame, str], object],
    folder: str,
    interval: str | None,
    output_mode: str = "update",
    large_state: bool = False,
) -> StreamingQuery:
    """Like `start_foreach_batch`, for a stateful stream whose batches `commit` writes to `table`."""

    def process_batch(batch: DataFrame, label: str) -> None:
        if table.log.find(label):
            advance_state(batch)
        else:
            commit(batch, label)

    return start_foreach_batch(
        stream, process_batch, folder, interval, output_mode, large_state
    )


def start_parquet_append(
    stream: DataFrame, path: str, folder: str, interval: str | None
) -> StreamingQuery:
    """Append a stream with large state to Parquet. The file sink's metadata log guarantees exactly-once output."""
    return _start_query(
        stream,
        stream.writeStream.format("parquet").option("path", path),
        folder,
        interval,
        large_state=True,
    )
