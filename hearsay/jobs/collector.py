"""Ingestion pipeline: validate, unwrap, deduplicate and archive a feed's messages."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from hearsay.functions.clock import Rotation
from hearsay.jobs.archiver import Archiver
from hearsay.jobs.counters import Journal
from hearsay.jobs.store import SeenStore
from hearsay.operators.dedup import count_stages, aggregate_deliveries
from hearsay.operators.lookups import single_partition_if_few_rows
from hearsay.runtime import checkpoint_measuring
from hearsay.sinks.tables import COMMIT_NO_COLUMN
from hearsay.sources.tables import FEED
from hearsay.storage import Folder

# Maximum messages per file (about 40 MB) when a period can be split into multiple files.
IDS_PER_PIECE = 250_000


@dataclass(frozen=True)
class DedupResult:
    """A batch's newly stored payloads, its `count_stages` row and its commit label."""

    admitted: DataFrame
    counts: DataFrame
    label: str
    # Upper bound on the number of distinct payloads in the batch.
    distinct: int


def deduplicate_feed(
    feed: DataFrame,
    store: SeenStore,
    label: str | None = None,
    collector: str | None = None,
) -> DedupResult:
    """Insert a feed's new payloads into the store.

    The feed is read once. Results are derived from the store's commit, so replaying a batch gives the same
    results. If no label is given, a content hash is used, which makes reruns idempotent.
    """
    content_hash = expr(
        "bit_xor(xxhash64(digest, deliveries, body_bytes, first_seq, arrival_ts, last_seq, last_ts))"
    )
    delivery_stats = aggregate_deliveries(feed, keep_payload=True)
    delivery_stats, metrics = checkpoint_measuring(
        delivery_stats, size=count("*"), content=content_hash
    )
    label = (
        label
        or hashlib.sha256(repr((collector, *metrics.values())).encode()).hexdigest()[
            :32
        ]
    )
    candidates = delivery_stats.where("is_valid").select(
        "payload", "digest", "first_seq", "arrival_ts"
    )
    inserted = store.admit(
        candidates.withColumn("collector", lit(collector)),
        metrics["size"],
        ["first_seq"],
        label,
    )
    inserted_stats = inserted.selectExpr(
        "true AS is_new",
        "bigint(length(payload)) AS payload_bytes",
        "first_seq",
        "arrival_ts",
    )
    counts = count_stages(
        single_partition_if_few_rows(
            delivery_stats.unionByName(inserted_stats, allowMissingColumns=True),
            metrics["size"],
        )
    )
    return DedupResult(
        single_partition_if_few_rows(inserted, metrics["size"]),
        counts,
        label,
        metrics["size"],
    )


class Collector:
    """Pipeline from a feed to closed, compressed archives, for one store and one data folder.

    The store is the single source of truth for which messages are new, and the archiver reads from it.
    A failure between the two steps therefore cannot lose a message or archive it twice.
    """

    def __init__(
        self, store: SeenStore, data_folder: str, rotation: Rotation, extend: bool
    ):
        self.journal = Journal(store.spark, data_folder)
        self.counters = self.journal.counters
        self.archiver = Archiver(
            store,
            data_folder,
            rotation,
            self._own_records,
            compressed=True,
            extend=extend,
        )
        self._store = store
        self._name = Folder(store.spark, data_folder).location

    def screen(self, feed: DataFrame, label: str | None = None) -> DedupResult:
        """Deduplicate the feed and store its new messages, tagged for this collector's archiver."""
        return deduplicate_feed(feed, self._store, label, self._name)

    def _own_records(self, stored_rows: DataFrame) -> DataFrame:
        collector_rows = stored_rows.where(col("collector") == self._name)
        piece_expr = f"message_id div {IDS_PER_PIECE} AS piece"
        return collector_rows.selectExpr(
            "first_seq AS seq",
            "arrival_ts",
            "payload AS record",
            piece_expr,
            COMMIT_NO_COLUMN,
        )


def collect_feed(
    spark: SparkSession,
    feed_path: str,
    store_path: str,
    data_folder: str,
    rotation: Rotation = Rotation.HOURLY,
) -> DataFrame:
    """Run the ingestion pipeline once and return the compressed archives written under `daily/`.

    Stage counters are written to `counters/` in the data folder. Rerunning on the same feed completes an
    interrupted run without double counting; after a successful run it writes nothing.
    """
    store = SeenStore(spark, store_path)
    collector = Collector(store, data_folder, rotation, extend=True)
    batch = collector.screen(FEED.read(spark, feed_path))
    collector.journal.count(batch.counts, batch.label, store.size_after(batch.admitted))
    return collector.archiver.close()
