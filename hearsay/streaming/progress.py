"""Live rates and gauges for the services, collected without extra Spark jobs.

Metrics are observed during normal batch processing, and a listener writes each batch's progress event to
`progress/` in the service's folder as `METRIC_OPS`. Events can be lost or duplicated when a service stops,
so they are only used to set gauges. Exact totals are in the service's monitoring logs.
"""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from hearsay.functions.columns import sql
from hearsay.jobs.counters import PROCESS_ID
from hearsay.sources.tables import METRIC_OPS
from hearsay.storage import Folder, create_file, move_file

logger = logging.getLogger(__name__)

BATCHES_PER_FILE = 100
_OBSERVATION_NAME = "feed"
_FINAL_PROGRESS_TIMEOUT_SECONDS = 30
# Maps the run ID of each monitored query to an event that is set once its final progress has been written.
_termination_events: dict[str, threading.Event] = {}


def with_observed_metrics(feed: DataFrame) -> DataFrame:
    """Attach observed metrics to the stream: message count, body bytes and latest arrival time per batch."""
    metric_exprs = sql(
        messages="count(*)",
        body_bytes="sum(length(body))",
        newest="unix_millis(max(arrival_ts))",
    )
    return feed.observe(_OBSERVATION_NAME, *metric_exprs)


def _get_batch_start_millis(progress: StreamingQueryProgress) -> int:
    return round(
        datetime.strptime(progress.timestamp, "%Y-%m-%dT%H:%M:%S.%f%z").timestamp()
        * 1000
    )


def _extract_gauges(progress: StreamingQueryProgress) -> dict[str, float]:
    batch_seconds = max(progress.batchDuration, 1) / 1000
    gauges = {
        "stream.batch_id": progress.batchId,
        "stream.batch_seconds": batch_seconds,
    }
    if state_operators := progress.stateOperators:
        gauges["stream.state_rows"] = sum(op.numRowsTotal for op in state_operators)
        gauges["stream.state_bytes"] = sum(op.memoryUsedBytes for op in state_operators)
        gauges["stream.late_rows"] = sum(
            op.numRowsDroppedByWatermark for op in state_operators
        )
    if (
        observed := progress.observedMetrics.get(_OBSERVATION_NAME)
    ) and observed.messages:
        gauges["feed.batch_messages"] = observed.messages
        gauges["feed.messages_per_second"] = observed.messages / batch_seconds
        gauges["feed.bytes_per_second"] = (observed.body_bytes or 0) / batch_seconds
        gauges["feed.lag_seconds"] = (
            observed.newest
            and (_get_batch_start_millis(progress) - observed.newest) / 1000
            + batch_seconds
        )
    return gauges


class _ProgressLogListener(StreamingQueryListener):
    """Logs progress for the next run of the query `name`. Files can't be appended to, so the latest is rewritten."""

    def __init__(self, spark: SparkSession, folder: str):
        self._streams = spark.streams
        self._location = Folder(spark, folder).location
        self.name = f"hearsay {self._location}"
        self._run: str | None = None
        self._batches = 0
        self._lines: list[str] = []

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.name and self._run is None:
            self._run = str(event.runId)
            _termination_events[self._run] = threading.Event()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if str(event.progress.runId) == self._run:
            try:
                self._write(event.progress)
            except (OSError, ValueError):
                logger.exception("could not log the progress of %s", self._location)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if str(event.runId) == self._run:
            self._streams.removeListener(self)
            _termination_events.pop(self._run).set()

    def _write(self, progress: StreamingQueryProgress) -> None:
        file_index, batch_offset = divmod(self._batches, BATCHES_PER_FILE)
        self._batches, self._lines = self._batches + 1, (
            self._lines if batch_offset else []
        )
        common_fields = {
            "process_id": PROCESS_ID,
            "op_ts": progress.timestamp,
            "op_kind": "set",
        }
        for op_seq, (key, value) in enumerate(
            _extract_gauges(progress).items(), _get_batch_start_millis(progress) * 1000
        ):
            self._lines.append(
                json.dumps(
                    {
                        "op_seq": op_seq,
                        **common_fields,
                        "metric_key": key,
                        "num_value": value,
                    }
                )
                + "\n"
            )
        folder = f"{self._location}/progress"
        filename = f"{self._run}-{file_index:06d}.json"
        with create_file(f"{folder}/_{filename}") as file:
            file.write("".join(self._lines).encode())
        move_file(f"{folder}/_{filename}", f"{folder}/{filename}")


@contextmanager
def following(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a query name, and log the progress of the query started under that name until it terminates."""
    listener = _ProgressLogListener(spark, folder)
    spark.streams.addListener(listener)
    try:
        yield listener.name
    except BaseException:
        spark.streams.removeListener(listener)
        raise


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, then briefly for its final progress event, which Spark delivers asynchronously."""
    query.awaitTermination()
    if termination_event := _termination_events.get(query.runId):
        termination_event.wait(_FINAL_PROGRESS_TIMEOUT_SECONDS)


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Read all gauges logged by the service in `folder`, as `METRIC_OPS`."""
    progress_folder = Folder(spark, folder).child("progress")
    return spark.read.schema(METRIC_OPS.schema).json(
        [progress_folder.location] if progress_folder.exists() else []
    )
