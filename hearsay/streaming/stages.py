"""The collector's stages as streaming services, run separately or combined.

    upstream -> Bridge -> raw feed -> Deduplicator -> unique feed -> ArchiveService -> daily/ -> UploadService

Each stage keeps its checkpoint, tables and monitoring logs in its own folder. Intermediate feeds are either
tables in those folders or topics. Any number of consumers can read both kinds with `read_stream`.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearsay.functions.binary import byte_count
from hearsay.functions.clock import Rotation
from hearsay.functions.columns import alias_columns, sql
from hearsay.functions.messages import is_relayable
from hearsay.functions.names import PUBLISHED_PREFIX
from hearsay.jobs.archiver import Archiver
from hearsay.jobs.collector import Collector, deduplicate_feed
from hearsay.jobs.counters import RECEIVED_KEY, Gauges, Journal
from hearsay.jobs.maintenance import scan_with_damage_report
from hearsay.jobs.store import SeenStore
from hearsay.jobs.uploader import Uploader
from hearsay.operators.lookups import (
    single_partition_if_small_table,
    prefilter_for_join,
)
from hearsay.operators.messages import normalise, relay_messages
from hearsay.sinks.tables import AppendTable
from hearsay.sources.external import fill_seq, unpack_records
from hearsay.sources.files import list_folder
from hearsay.sources.tables import FEED
from hearsay.streaming.progress import with_observed_metrics
from hearsay.streaming.service import advance_state, start_foreach_batch
from hearsay.streaming.topics import Topic

logger = logging.getLogger(__name__)


@contextmanager
def _persist_batch(batch: DataFrame) -> Iterator[None]:
    """Cache a batch that is used twice, so that the source is read and metrics are observed only once."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


class FeedService(ABC):
    """Base class for services that process a feed and record counters, status and errors in monitoring logs."""

    def __init__(self, monitoring_logs: Journal, folder: str):
        self.journal = monitoring_logs
        self.counters = monitoring_logs.counters
        self._folder = folder

    @abstractmethod
    def process(self, feed: DataFrame, label: str) -> dict[str, int]:
        """Process a micro-batch, log its counters, and return the number of messages that each stage received."""

    def starting_gauges(self) -> Gauges:
        return {}

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        self.journal.set_status("starting")
        if not self.starting_gauges().items() <= self.counters.gauges().items():
            self.counters.add({}, self.starting_gauges())
        return start_foreach_batch(
            self.observe(feed), self.handle, self._folder, interval
        )

    def observe(self, feed: DataFrame) -> DataFrame:
        return with_observed_metrics(feed)

    def handle(self, feed: DataFrame, label: str) -> None:
        try:
            self.journal.statuses.add("running", self.process(feed, label), label=label)
        except Exception as error:
            try:
                self.journal.report_error(error)
            except Exception:
                logger.exception(
                    "could not add an error to the journal in %s", self._folder
                )
            raise

    def shut_down(self) -> None:
        """Record a clean shutdown of the stream."""
        self.journal.set_status("stopped")


class Bridge(FeedService):
    """Relays the upstream feed to the `raw` feed, dropping only bodies too short to be messages."""

    def __init__(self, spark: SparkSession, folder: str, raw: Topic | None = None):
        super().__init__(Journal(spark, folder, ["bridge"]), folder)
        self.raw = raw or AppendTable(spark, f"{folder}/raw", FEED.schema)

    def process(self, feed: DataFrame, label: str) -> dict[str, int]:
        with _persist_batch(feed):
            return self._relay(feed, label)

    def _relay(self, feed: DataFrame, label: str) -> dict[str, int]:
        if not self.counters.log.find(label):
            self.raw.append(relay_messages(feed), label)
        counts_df = feed.select(
            "*",
            *alias_columns(
                is_relayed=is_relayable("body"), body_bytes=byte_count("body")
            ),
        ).agg(
            *sql(
                bridge_incoming="count(*)",
                bridge_invalid="count_if(NOT is_relayed)",
                bridge_published="count_if(is_relayed)",
                bridge_bytes_received="coalesce(sum(body_bytes) FILTER (WHERE is_relayed), 0)",
                bridge_last_ts="max_by(arrival_ts, seq)",
            )
        )
        return self.journal.count(counts_df, label)


class KafkaBridge(Bridge):
    """A bridge for a stream of Kafka records. Records without a `seq` are assigned one in arrival order."""

    def observe(self, feed: DataFrame) -> DataFrame:
        return with_observed_metrics(
            feed.select("*", *sql(body="value", arrival_ts="`timestamp`"))
        ).drop("body", "arrival_ts")

    def process(self, feed: DataFrame, label: str) -> dict[str, int]:
        # Unpack the batch before it is cached, so that record keys are parsed only once.
        return super().process(unpack_records(feed), label)

    def _relay(self, feed: DataFrame, label: str) -> dict[str, int]:
        received_count = int(self.counters.gauges().get(RECEIVED_KEY, 0))
        return super()._relay(fill_seq(feed, after=received_count), label)


class Deduplicator(FeedService):
    """Inserts a feed's new payloads into the store and publishes each once to the `unique` feed.

    Published rows are read back from the store's commit, so a failure between the two steps loses no data.
    The unique feed uses the standard feed schema and holds each payload's first row, with the bare payload as its body.
    """

    def __init__(self, store: SeenStore, folder: str, unique: Topic | None = None):
        super().__init__(Journal(store.spark, folder, ["dedup"]), folder)
        self.store = store
        self.unique = unique or AppendTable(
            store.spark, f"{folder}/unique", FEED.schema
        )

    def starting_gauges(self) -> Gauges:
        return self.store.gauges()

    def process(self, feed: DataFrame, label: str) -> dict[str, int]:
        with _persist_batch(feed):
            batch = deduplicate_feed(feed, self.store, label)
            if not self.counters.log.find(label):
                new_df = batch.admitted.selectExpr(
                    "first_seq AS seq", "arrival_ts", "payload AS body"
                )
                metadata_df = prefilter_for_join(
                    feed.select("seq", "sent_ts", "headers"),
                    new_df,
                    batch.distinct,
                    ["seq"],
                )
                self.unique.append(
                    new_df.join(metadata_df.dropDuplicates(["seq"]), "seq", "left"),
                    label,
                )
        return self.journal.count(
            batch.counts, label, self.store.size_after(batch.admitted)
        )


class ArchiveService(FeedService):
    """Archives every valid message of a feed, including duplicates, into one uncompressed file per hour or day.

    Records are buffered in `open/` until their period ends, and closed files are written to `daily/`.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_folder: str,
        rotation: Rotation = Rotation.HOURLY,
    ):
        super().__init__(Journal(spark, data_folder, ["archiver"]), data_folder)
        self._open = AppendTable(
            spark,
            f"{data_folder}/open",
            "seq bigint, arrival_ts timestamp, record binary",
        )
        self._archiver = Archiver(self._open, data_folder, rotation)

    def process(self, feed: DataFrame, label: str) -> dict[str, int]:
        if self._open.log.find(label):
            advance_state(feed)
        appended_df = single_partition_if_small_table(
            self._open.append(
                normalise(feed).withColumnRenamed("payload", "record"), label
            )
        )
        counter_exprs = sql(
            dedup_unique="count(*)",
            archiver_bytes_written="coalesce(sum(length(record)), 0)",
            archiver_last_ts="max_by(arrival_ts, seq)",
        )
        open_file = self._archiver.open_file(appended_df, self.counters.gauges())
        received_counts = self.journal.count(
            appended_df.agg(*counter_exprs), label, open_file
        )
        self._archiver.rotate(self.counters.gauges())
        return received_counts

    def close(self) -> None:
        """Close the current period and shut down. Call after the stream has stopped permanently."""
        self._archiver.close()
        self.shut_down()


class CollectorService(FeedService):
    """Runs all stages in one streaming query, from the upstream feed to compressed archives in the bucket.

    Published objects are immutable: late messages for an hour go into an additional file, and a high-volume
    hour is split into files of bounded size. A file whose upload fails stays pending in `daily/` and is
    retried with every batch. That folder is listed only after a restart or a failed batch, either of which may
    have left files not yet uploaded. Otherwise the uploader receives only the newly closed files.
    """

    def __init__(
        self,
        store: SeenStore,
        data_folder: str,
        uploader: Uploader,
        rotation: Rotation = Rotation.HOURLY,
    ):
        self.collector = Collector(store, data_folder, rotation, extend=False)
        super().__init__(self.collector.journal, data_folder)
        self.uploader = uploader
        self._store = store
        self._all_handed_over = not self.counters.log.newest()

    def starting_gauges(self) -> Gauges:
        return self._store.gauges()

    def process(self, feed: DataFrame, label: str) -> dict[str, int]:
        archiver = self.collector.archiver
        batch = self.collector.screen(feed, label)
        open_file = archiver.open_file(batch.admitted, self.counters.gauges())
        received_counts = self.journal.count(
            batch.counts, label, open_file, self._store.size_after(batch.admitted)
        )
        self._hand_over(lambda: archiver.rotate(self.counters.gauges()))
        return received_counts

    def close(self) -> None:
        """Close and publish the current period, then shut down. Call after the stream has stopped permanently."""
        self._hand_over(self.collector.archiver.close)
        self.shut_down()

    def _hand_over(self, close_files: Callable[[], DataFrame | None]) -> None:
        was_caught_up, self._all_handed_over = self._all_handed_over, False
        closed_files = close_files()
        if was_caught_up:
            self.uploader.upload_new(closed_files)
        else:
            self.uploader.upload(
                list_folder(self._store.spark, self._folder, PUBLISHED_PREFIX)
            )
        self._all_handed_over = True


class UploadService:
    """Uploads finished files as they appear or change, from a stream of file-set rows such as `stream_archives`."""

    def __init__(self, uploader: Uploader, folder: str):
        self.uploader = uploader
        self._folder = folder

    def start(self, files: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(
            files, self.uploader.upload_arrivals, self._folder, interval
        )


class ImportService:
    """Imports messages from incoming archive files into the store and lists corrupt files in `damaged/`."""

    def __init__(self, store: SeenStore, folder: str):
        self.store = store
        self._folder = folder

    def start(self, files: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(files, self.handle, self._folder, interval)

    def handle(self, files: DataFrame, label: str) -> None:
        self.store.add_records(
            scan_with_damage_report(files, f"{self._folder}/damaged", label), label
        )
