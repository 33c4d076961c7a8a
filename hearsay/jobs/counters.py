"""Service metric and status logs, in the schemas that the health reports read."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, when

from hearsay.functions.clock import iso_text
from hearsay.functions.columns import sql
from hearsay.operators.lookups import greatest
from hearsay.operators.metrics import (
    LAST_PROCESSED_SUFFIX,
    STAGES,
    compute_stage_health,
)
from hearsay.operators.status import get_service_status
from hearsay.runtime import collect_single_rows
from hearsay.sinks.tables import COMMIT_NO_COLUMN, AppendTable, Commit
from hearsay.sources.tables import METRIC_OPS, STATUS_OPS

# Maps each counter key used by dashboards to its source column in `count_stages`.
COUNTER_SOURCES = {
    "bridge.incoming": "bridge_incoming",
    "bridge.invalid": "bridge_invalid",
    "bridge.published": "bridge_published",
    "bridge.bytes_received": "bridge_bytes_received",
    "dedup.incoming": "bridge_published",
    "dedup.invalid": "dedup_invalid",
    "dedup.protobuf_stripped": "dedup_stripped",
    "dedup.unique": "dedup_unique",
    "dedup.duplicates": "dedup_duplicates",
    "archiver.bytes_written": "archiver_bytes_written",
}
HANDOFF_COUNTER_SOURCES = {
    "dedup.outgoing": "dedup_unique",
    "archiver.incoming": "dedup_unique",
}
# Gauge holding the running total of messages received by the bridge.
RECEIVED_KEY = "bridge.received"
# A service's logs persist across restarts, so reports treat it as a single process.
PROCESS_ID = 0
# Large batches are logged by multiple tasks, each writing at most this many messages.
MESSAGES_PER_FILE = 1 << 18

Gauges = Mapping[str, float | str]


@dataclass(frozen=True)
class GaugeQuery:
    """A single-row query (`figures`) and its conversion to gauges. An empty result leaves the gauges unchanged."""

    figures: DataFrame
    to_gauges: Callable[[Row], Gauges]


def _stamp_ops(ops: Sequence[dict], last_seq: int) -> list[dict]:
    metadata = {"process_id": PROCESS_ID, "op_ts": datetime.now(timezone.utc)}
    return [
        {"op_seq": op_seq, **metadata, **op}
        for op_seq, op in enumerate(ops, last_seq + 1)
    ]


class CounterLog(AppendTable):
    """A `METRIC_OPS` table with one commit per batch. Each commit includes a full snapshot of the gauges.

    Increments come from batch aggregations rather than accumulators, so task retries and batch
    replays are not double counted.
    """

    def __init__(self, spark: SparkSession, path: str, stages: Sequence[str] = STAGES):
        super().__init__(spark, path, METRIC_OPS.schema)
        self._keys = [key for key in COUNTER_SOURCES if key.partition(".")[0] in stages]
        self._position: tuple[Commit | None, int, Gauges] = (None, 0, {})

    def _resume(self) -> tuple[int, Gauges]:
        """Return the last `op_seq` and the gauges, reloading them only if another writer made the latest commit."""
        if (latest_commit := self.log.newest()) != self._position[0]:
            ops = self.read_newest().collect()
            gauges = {
                op.metric_key: op.text_value or op.num_value
                for op in ops
                if op.op_kind == "set"
            }
            self._position = latest_commit, max(op.op_seq for op in ops), gauges
        return self._position[1:]

    def gauges(self) -> Gauges:
        return self._resume()[1]

    def add(
        self, increments: Mapping[str, int], gauges: Gauges, label: str | None = None
    ) -> None:
        """Log counter increments and changed gauges. At least one increment or gauge is required."""
        if self.log.find(label):
            return
        last_seq, previous_gauges = self._resume()
        gauges = {**previous_gauges, **gauges}
        ops = [
            {
                "metric_key": key,
                "op_kind": kind,
                "text_value" if isinstance(value, str) else "num_value": value,
            }
            for kind, values in (("increment", increments), ("set", gauges))
            for key, value in values.items()
        ]
        self._position = (
            self.note(_stamp_ops(ops, last_seq), label),
            last_seq + len(ops),
            gauges,
        )

    def totals(self) -> DataFrame:
        """Return the `total` of each `COUNTER_SOURCES` key for this log's stages (0 before the first batch)."""
        sum_exprs = [
            f"coalesce(sum(if(metric_key = '{key}', bigint(num_value), 0)), 0) AS `{key}`"
            for key in self._keys
        ]
        stack_args = ", ".join(f"'{key}', `{key}`" for key in self._keys)
        return (
            self.read()
            .selectExpr(*sum_exprs)
            .selectExpr(
                f"stack({len(self._keys)}, {stack_args}) AS (metric_key, total)"
            )
        )

    def as_operations(self) -> DataFrame:
        return self.read().drop(COMMIT_NO_COLUMN)


class StatusLog(AppendTable):
    """A `STATUS_OPS` table with each stage's status changes and one row per processed message."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, STATUS_OPS.schema)
        self._position: tuple[Commit | None, int] = (None, 0)

    def add(
        self,
        status: str,
        message_counts: Mapping[str, int],
        error: str | None = None,
        label: str | None = None,
    ) -> None:
        """Log a status for each stage in `message_counts`, followed by one row per message it processed."""
        if self.log.find(label):
            return
        latest_commit, (cached_commit, last_seq) = self.log.newest(), self._position
        if latest_commit != cached_commit:
            last_seq = greatest(self.read([latest_commit]), "op_seq")
        if any(message_counts.values()):
            commit = self._commit(
                self._with_messages(status, message_counts, error, last_seq),
                label,
                base=False,
            )
        else:
            status_op = {"op_kind": "status", "new_status": status, "error_text": error}
            commit = self.note(
                _stamp_ops(
                    [{"service": stage, **status_op} for stage in message_counts],
                    last_seq,
                ),
                label,
            )
        self._position = commit, last_seq + len(message_counts) + sum(
            message_counts.values()
        )

    def _with_messages(
        self,
        status: str,
        message_counts: Mapping[str, int],
        error: str | None,
        last_seq: int,
    ) -> DataFrame:
        stage_dfs = []
        for stage, num_messages in message_counts.items():
            is_status = col("id") == last_seq + 1
            columns = {
                "service": lit(stage),
                "op_kind": when(is_status, "status").otherwise("message"),
                "new_status": when(is_status, status),
                "error_text": when(is_status, error),
            }
            num_files = num_messages // MESSAGES_PER_FILE + 1
            seq_df = self.spark.range(
                last_seq + 1, last_seq + num_messages + 2, numPartitions=num_files
            )
            stage_dfs.append(seq_df.withColumns(columns))
            last_seq += num_messages + 1
        metadata_cols = sql(
            op_seq="id", process_id=str(PROCESS_ID), op_ts="current_timestamp()"
        )
        return reduce(DataFrame.union, stage_dfs).select("*", *metadata_cols)

    def as_operations(self) -> DataFrame:
        return self.read().drop(COMMIT_NO_COLUMN)


class Journal:
    """The `counters/` and `statuses/` logs for the stages that share a folder."""

    def __init__(
        self, spark: SparkSession, folder: str, stages: Sequence[str] = STAGES
    ):
        self.counters = CounterLog(spark, f"{folder}/counters", stages)
        self.statuses = StatusLog(spark, f"{folder}/statuses")
        self._stages = stages

    def count(
        self, counts: DataFrame, label: str | None, *gauge_queries: GaugeQuery
    ) -> dict[str, int]:
        """Log these stages' counters from a `count_stages` row and the gauges from `gauge_queries`, in one Spark action.

        Returns the number of messages that each stage received.
        """
        timestamp_keys = {
            f"{stage}_last_ts": stage + LAST_PROCESSED_SUFFIX for stage in self._stages
        }
        counts = counts.withColumns(
            {column: iso_text(column) for column in timestamp_keys}
        )
        counts_row, *gauge_rows = collect_single_rows(
            counts, *(query.figures for query in gauge_queries)
        )
        gauges = {
            key: counts_row[column]
            for column, key in timestamp_keys.items()
            if counts_row[column]
        }
        for query, gauge_row in zip(gauge_queries, gauge_rows):
            if gauge_row is not None:
                gauges.update(query.to_gauges(gauge_row))
        sources = (COUNTER_SOURCES | HANDOFF_COUNTER_SOURCES).items()
        increments = {
            key: counts_row[column]
            for key, column in sources
            if key.partition(".")[0] in self._stages
        }
        if "bridge" in self._stages:
            gauges[RECEIVED_KEY] = (
                self.counters.gauges().get(RECEIVED_KEY, 0) + counts_row.bridge_incoming
            )
        self.counters.add(increments, gauges, label)
        return {stage: increments[f"{stage}.incoming"] for stage in self._stages}

    def set_status(self, status: str) -> None:
        self.statuses.add(status, dict.fromkeys(self._stages, 0))

    def report_error(self, error: BaseException) -> None:
        # The error message may contain a file name that isn't valid Unicode.
        message = f"{type(error).__name__}: {error}".encode(errors="replace").decode()
        self.statuses.add("error", dict.fromkeys(self._stages, 0), message)
        self.counters.add({f"{stage}.errors": 1 for stage in self._stages}, {})

    def health(self) -> DataFrame:
        return compute_stage_health(
            self.counters.as_operations(),
            get_service_status(self.statuses.as_operations()),
        )
