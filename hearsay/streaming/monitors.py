"""Tables updated incrementally from a stream. They use no watermark, so late rows are never dropped."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr
from pyspark.sql.streaming import StreamingQuery

from hearsay.functions.columns import sql
from hearsay.jobs.counters import Journal
from hearsay.operators import channels, metrics, status, traffic
from hearsay.operators.dedup import classify_deliveries, count_stages
from hearsay.operators.lookups import broadcast_if_small, prefilter_for_join
from hearsay.operators.messages import normalise
from hearsay.runtime import checkpoint_and_count, checkpoint_measuring
from hearsay.sinks.tables import COMMIT_NO_COLUMN, AppendTable, KeyedTable
from hearsay.streaming.forwarding import deduplicate_messages
from hearsay.streaming.progress import with_observed_metrics
from hearsay.streaming.service import start_foreach_batch, start_stateful_query


class LiveTable(ABC):
    """A keyed table in `table/` into which each micro-batch upserts its changed rows."""

    schema: ClassVar[str]
    keys: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/table", self.schema, self.keys)
        self._folder = folder

    @abstractmethod
    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> StreamingQuery: ...

    def current(self) -> DataFrame:
        return self.table.current()


class HourlyCounts(LiveTable):
    """Hourly message and byte counts for a feed. The state is one row per hour, so it needs no watermark."""

    schema = "hour_start timestamp, messages bigint, payload_bytes bigint, archive_bytes bigint, last_arrival_ts timestamp"
    keys = ("hour_start",)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        counts_df = traffic.compute_hourly_counts(
            normalise(with_observed_metrics(stream))
        )
        return start_stateful_query(
            counts_df, self.table, self.table.upsert, self._folder, interval
        )


class ChannelPolicies(LiveTable):
    """The latest policy for each channel direction in a feed."""

    schema = (
        "channel_id string, direction int, stated_time bigint, disabled boolean, expiry_delta int,"
        " base_fee_msat bigint, fee_ppm bigint, payload_sha256 string"
    )
    keys = channels.DIRECTION_KEY

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        policies_df = channels.get_latest_policies(
            normalise(with_observed_metrics(stream))
        )
        return start_stateful_query(
            policies_df,
            self.table,
            self.table.upsert,
            self._folder,
            interval,
            large_state=True,
        )


class OpLogStateTable(LiveTable):
    """A table materialised from an operation log in which each key's operations arrive in `op_seq` order.

    The table itself is the state. Operations at or below their key's `last_op_seq` are treated as duplicates
    and counted in `skipped/`, which avoids an unbounded set of seen operations. Each batch is aggregated to one
    row per key, in parallel even for a hot key, and only those rows are merged with the stored ones.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        process_col, name_col = self.keys
        self.skipped = AppendTable(
            spark,
            f"{folder}/skipped",
            f"{process_col} bigint, {name_col} string, operations bigint",
        )

    @abstractmethod
    def summarise(self, ops_df: DataFrame) -> DataFrame:
        """Aggregate the operations to one row per key."""

    @abstractmethod
    def combine(self, stored_df: DataFrame, summary_df: DataFrame) -> DataFrame:
        """Merge `summary_df` with the stored rows and return the updated row for each of its keys."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(stream, self.handle, self._folder, interval)

    def handle(self, ops_df: DataFrame, label: str) -> None:
        self.table.upsert(lambda: self._changed_rows(ops_df, label), label)

    def _changed_rows(self, ops_df: DataFrame, label: str) -> DataFrame:
        keys = list(self.keys)
        batch_keys_df, key_count = checkpoint_and_count(
            ops_df.groupBy(*keys).agg(*sql(first_op_seq="min(op_seq)"))
        )
        stored_df = self.table.newest(
            prefilter_for_join(self.table.read(), batch_keys_df, key_count, keys)
        ).join(batch_keys_df, keys)
        has_overlap = expr("first_op_seq <= last_op_seq")
        stored_df, stats = checkpoint_measuring(
            stored_df, overlapping=count_if(has_overlap)
        )
        if stats["overlapping"]:
            last_seq_df = broadcast_if_small(
                stored_df.where(has_overlap).select(*keys, "last_op_seq"),
                stats["overlapping"],
            )
            joined_df = ops_df.join(last_seq_df, keys, "left")
            duplicate_counts_df = (
                joined_df.where("op_seq <= last_op_seq")
                .groupBy(*keys)
                .agg(*sql(operations="count(*)"))
            )
            self.skipped.append(duplicate_counts_df, label)
            ops_df = joined_df.where(
                "last_op_seq IS NULL OR op_seq > last_op_seq"
            ).drop("last_op_seq")
        return self.combine(stored_df.drop("first_op_seq"), self.summarise(ops_df))


class ServiceStatus(OpLogStateTable):
    """The current status, error and message count of each service."""

    schema = (
        "process_id bigint, service string, status string, error_text string, last_update timestamp,"
        " message_count bigint, last_message_ts timestamp, last_op_seq bigint"
    )
    keys = status.SERVICE_KEY

    def summarise(self, ops_df: DataFrame) -> DataFrame:
        return status.summarise_services(ops_df)

    def combine(self, stored_df: DataFrame, summary_df: DataFrame) -> DataFrame:
        return status.merge_summaries(stored_df, summary_df)


class CounterValues(OpLogStateTable):
    """The current value of each counter, per process."""

    schema = (
        "process_id bigint, metric_key string, num_value double, text_value string,"
        " operations bigint, last_op_seq bigint"
    )
    keys = metrics.COUNTER_KEY

    def summarise(self, ops_df: DataFrame) -> DataFrame:
        return metrics.compute_net_effects(ops_df)

    def combine(self, stored_df: DataFrame, summary_df: DataFrame) -> DataFrame:
        stored_effects_df = stored_df.select(
            "*", *sql(overwrites="true")
        ).withColumnRenamed("last_op_seq", "op_seq")
        return metrics.combine_effects(
            stored_effects_df.unionByName(summary_df)
        ).withColumnRenamed("op_seq", "last_op_seq")


class FeedSessions:
    """Gap-based sessions of a feed's activity, stored in `table/`.

    A late row can merge two sessions, so each batch overwrites the whole table. This is cheap because there is
    at most one session per `gap_seconds`, regardless of data volume.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = traffic.SILENCE_SECONDS,
    ):
        schema = "first_arrival_ts timestamp, last_arrival_ts timestamp, messages bigint, body_bytes bigint"
        self.table = AppendTable(spark, f"{folder}/table", schema)
        self._folder = folder
        self._gap_seconds = gap_seconds

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(feed, self.handle, self._folder, interval)

    def handle(self, feed: DataFrame, label: str) -> None:
        sessions_df = self.current().unionByName(
            traffic.bucket_activity(feed, self._gap_seconds)
        )
        self.table.replace(
            traffic.merge_sessions(sessions_df, self._gap_seconds), label
        )

    def current(self) -> DataFrame:
        return self.table.read().drop(COMMIT_NO_COLUMN)


class StageCounters:
    """Computes the counters of all stages for a feed without storing or archiving its messages.

    Spark's state store distinguishes new messages from duplicates. Each batch runs a single aggregation over its
    deliveries and new messages. The result is committed under the batch label, so a replay never double-counts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._journal = Journal(spark, folder)
        self.counters = self._journal.counters
        self._folder = folder

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        delivery_cols = sql(deliveries="1L", last_seq="seq", last_ts="arrival_ts")
        deliveries_df = classify_deliveries(with_observed_metrics(feed)).select(
            "is_relayed", "is_valid", "body_bytes", "stripped", *delivery_cols
        )
        new_message_cols = sql(
            is_new="true", payload_bytes="bigint(length(body))", first_seq="seq"
        )
        combined_df = deliveries_df.unionByName(
            deduplicate_messages(feed).select("arrival_ts", *new_message_cols),
            allowMissingColumns=True,
        )
        return start_stateful_query(
            combined_df,
            self.counters,
            self.count,
            self._folder,
            interval,
            "append",
            large_state=True,
        )

    def count(self, batch: DataFrame, label: str) -> None:
        self._journal.count(count_stages(batch), label)
