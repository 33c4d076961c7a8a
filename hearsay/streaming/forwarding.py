"""Deduplication in Spark's state store, for consumers that don't need the payloads stored.

Streaming deduplication has no built-in map-side step, so messages are pre-deduplicated within each input
partition before they are shuffled to the stateful operator.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from hearsay.functions.binary import digest
from hearsay.functions.clock import SECONDS_PER_HOUR
from hearsay.operators.messages import normalise
from hearsay.streaming.progress import with_observed_metrics
from hearsay.streaming.service import start_parquet_append

FORWARDED_SCHEMA = "seq bigint, arrival_ts timestamp, body binary"
# A body is a hot key if it makes up at least 1/N of an Arrow batch, so a task tracks at most N hot keys.
_HOT_KEY_DIVISOR = 100


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the first row per body in each batch. A key that stays hot is emitted once per task, not per batch."""
    hot_keys = None
    for batch in batches:
        sorted_batch = batch.sort_by("seq")
        value_counts = pc.value_counts(batch["body"])
        bodies = value_counts.field("values")
        counts = value_counts.field("counts").to_numpy()
        bodies_to_emit = (
            bodies
            if hot_keys is None
            else bodies.filter(pc.invert(pc.is_in(bodies, hot_keys)))
        )
        yield sorted_batch.take(pc.index_in(bodies_to_emit, sorted_batch["body"]))
        hot_keys = bodies.filter(counts * _HOT_KEY_DIVISOR >= len(batch))


def _deduplicate_batches_watermark_safe(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Per batch and body, in `seq` order, keep each row that sets a new maximum arrival hour, plus the latest arrival.

    Tasks don't know the watermark. Keeping only the first row would lose the message if that row were dropped as late.
    """
    for batch in filter(len, batches):
        sorted_batch = batch.sort_by("seq")
        body_ids = sorted_batch["body"].dictionary_encode().indices.to_numpy()
        arrival_us = pd.Series(
            sorted_batch["arrival_ts"].cast(pa.int64()).fill_null(0).to_numpy()
        )
        max_hours = pd.DataFrame(
            {
                "body": body_ids,
                "hour": arrival_us.groupby(body_ids).cummax()
                // (SECONDS_PER_HOUR * 10**6),
            }
        )
        keep_mask = ~max_hours.duplicated().to_numpy()
        keep_mask[arrival_us.groupby(body_ids).idxmax()] = True
        yield sorted_batch.filter(keep_mask)


def _pre_deduplicate(
    feed: DataFrame,
    dedup_fn: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    messages_df = normalise(feed).selectExpr("seq", "arrival_ts", "payload AS body")
    return messages_df.mapInArrow(dedup_fn, FORWARDED_SCHEMA).withColumn(
        "digest", digest("body")
    )


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate a stream into a feed of bare payloads. Digests are kept in state indefinitely."""
    return (
        _pre_deduplicate(feed, _deduplicate_batches)
        .dropDuplicates(["digest"])
        .drop("digest")
    )


def deduplicate_within_watermark(feed: DataFrame, retention: str) -> DataFrame:
    """Like `deduplicate_messages`, but evict a digest from state once the watermark passes it by `retention`."""
    # Spark's initial watermark is the epoch, so clamp earlier timestamps, which would be late in every batch.
    event_time = expr("greatest(arrival_ts, timestamp_seconds(1))")
    events_df = _pre_deduplicate(feed, _deduplicate_batches_watermark_safe).withColumn(
        "event_time", event_time
    )
    unique_df = events_df.withWatermark(
        "event_time", retention
    ).dropDuplicatesWithinWatermark(["digest"])
    return unique_df.drop("digest", "event_time")


class Forwarder:
    """Deduplicates a feed and appends the distinct messages to `unique/` as a feed of bare payloads."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_parquet_append(
            self._unique(with_observed_metrics(feed)),
            f"{self._folder}/unique",
            self._folder,
            interval,
        )

    def forwarded(self) -> DataFrame:
        return self._spark.read.schema(FORWARDED_SCHEMA).parquet(
            f"{self._folder}/unique"
        )

    def _unique(self, feed: DataFrame) -> DataFrame:
        return deduplicate_messages(feed)


class BoundedForwarder(Forwarder):
    """A forwarder with bounded state: a message may be forwarded again after `retention`, such as `"72 hours"`.

    A row is dropped as late if it is `retention` older than a message from an earlier batch. If a batch has several
    on-time duplicates of a message that isn't in state, the first to reach the stateful operator is forwarded.
    """

    def __init__(self, spark: SparkSession, folder: str, retention: str):
        super().__init__(spark, folder)
        self._retention = retention

    def _unique(self, feed: DataFrame) -> DataFrame:
        return deduplicate_within_watermark(feed, self._retention)
