"""Topics that connect pipeline stages, backed by Kafka or by tables with the same record schema.

A record's value is the message body, and its headers contain only the sender's headers. The delivery's sequence
number and timestamps are stored in the key, because the broker assigns its own to each record.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from hearsay.functions.columns import sql
from hearsay.operators.numbering import number_rows_by_key
from hearsay.sinks.tables import COMMIT_NO_COLUMN, AppendTable
from hearsay.sources.external import (
    KAFKA_RECORD_SCHEMA,
    feed_from_records,
    records_from_feed,
)


class Topic(ABC):
    """A record log that multiple streams can consume, each from its own checkpointed offset."""

    @abstractmethod
    def records(self) -> DataFrame:
        """Return a stream of `KAFKA_RECORD_SCHEMA` records, starting at the earliest offset."""

    @abstractmethod
    def append(self, feed_df: DataFrame, label: str | None = None) -> None:
        """Publish one record per row of `feed_df`."""

    def read_stream(self) -> DataFrame:
        """Return the published records as a streaming feed DataFrame."""
        return feed_from_records(self.records())

    def read_once(self) -> DataFrame:
        """Like `read_stream`, but drop records resent after a publisher restart. Assumes messages are unique."""
        return self.read_stream()


class FileTopic(Topic):
    """A table-backed topic. Each batch is committed atomically, in `seq` order, and at most once per label.

    A batch's `seq` column is evaluated more than once, so a non-deterministic feed must be checkpointed first.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self._table = AppendTable(spark, f"{folder}/{name}", KAFKA_RECORD_SCHEMA)
        self._name = name

    def records(self) -> DataFrame:
        return self._table.read_stream().drop(COMMIT_NO_COLUMN)

    def stored(self) -> DataFrame:
        """Return all records published so far as a batch DataFrame."""
        return self._table.read().drop(COMMIT_NO_COLUMN)

    def append(self, feed_df: DataFrame, label: str | None = None) -> None:
        def build_records() -> DataFrame:
            last_offset = self._table.latest("offset")
            numbered_df = number_rows_by_key(
                feed_df, "seq", "offset", -1 if last_offset is None else last_offset
            )
            metadata_cols = sql(
                partition="0", timestamp="current_timestamp()", timestampType="0"
            )
            return records_from_feed(numbered_df, "offset").select(
                "*", lit(self._name).alias("topic"), *metadata_cols
            )

        self._table.append(build_records, label)


class KafkaTopic(Topic):
    """A Kafka topic accessed through `spark-sql-kafka`. `options` are passed to both the source and the sink.

    The sink is not transactional, so an interrupted batch is resent with the same keys. The deduplicator drops
    these records like any other duplicate, and `read_once` drops those it has already read within
    `resend_window`. Kafka does not guarantee ordering across partitions, so a message's first row is the one
    with the lowest `seq` in the first batch that contains the message.
    """

    def __init__(
        self,
        spark: SparkSession,
        brokers: str,
        name: str,
        options: Mapping[str, str] | None = None,
        resend_window: str = "7 days",
    ):
        self._spark = spark
        self._name = name
        self._options = {"kafka.bootstrap.servers": brokers, **(options or {})}
        self._resend_window = resend_window

    def records(self) -> DataFrame:
        defaults = {
            "subscribe": self._name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return self._spark.readStream.load(format="kafka", **defaults | self._options)

    def append(self, feed_df: DataFrame, label: str | None = None) -> None:
        defaults = {
            "topic": self._name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }
        records_from_feed(feed_df.sortWithinPartitions("seq")).write.save(
            format="kafka", **defaults | self._options
        )

    def read_once(self) -> DataFrame:
        # Watermark on processing time so that no record is dropped as late.
        timestamped_df = self.read_stream().withColumn("read_ts", current_timestamp())
        deduplicated_df = timestamped_df.withWatermark(
            "read_ts", self._resend_window
        ).dropDuplicatesWithinWatermark(["seq"])
        return deduplicated_df.drop("read_ts")


def open_topic(
    spark: SparkSession,
    brokers: str,
    name: str,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Return a `KafkaTopic` if `brokers` is a `host:port` list, or a `FileTopic` if it is a directory path."""
    return (
        FileTopic(spark, brokers, name)
        if "/" in brokers
        else KafkaTopic(spark, brokers, name, options)
    )
