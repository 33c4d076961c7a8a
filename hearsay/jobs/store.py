"""Persistent deduplication store of every payload seen so far.

The store is a single Parquet table whose commits are partitioned by the leading hex digits of the payload digest:

    commit-0000000001-base-.../key_prefix=0x3f/part-....parquet

Each commit uses enough digits to keep its partitions small, so a micro-batch writes the single partition `0x` while
a compacted store has thousands. A lookup filters on its batch's prefixes, so Spark prunes all other partitions.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, monotonically_increasing_id, substring

from hearsay.functions.binary import digest, to_hex
from hearsay.jobs.counters import GaugeQuery
from hearsay.operators import lookups
from hearsay.operators.dedup import deduplicate_messages
from hearsay.operators.messages import normalise
from hearsay.operators.numbering import number_bounded_rows
from hearsay.operators.records import ARCHIVE_ORDER, get_archived_payloads
from hearsay.runtime import (
    checkpoint,
    checkpoint_and_count,
    create_literal_df,
    clone_session,
    get_parallelism,
)
from hearsay.sinks.tables import AppendTable, Commit, DataFrameOrFactory
from hearsay.storage import Folder

logger = logging.getLogger(__name__)

# Besides the id and payload, each row records where the payload was first seen: in a feed or in an archive.
# `collector` identifies the collector responsible for archiving it.
STORE_SCHEMA = (
    "message_id bigint, payload binary, digest binary, first_seq bigint, arrival_ts timestamp,"
    " file_path string, record_no bigint, collector string"
)
ROWS_PER_PREFIX = 1 << 15
MAX_PREFIX_DIGITS = 4
# Above this many messages per partition, a batch touches nearly every partition, so pruning is skipped.
_MAX_PRUNING_DIGITS = 4
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def key_prefix(digits: int) -> Column:
    return concat(lit("0x"), substring(to_hex("digest"), 1, digits))


def _prefix_digits_for_rows(rows: int) -> int:
    return sum(
        rows > ROWS_PER_PREFIX * 16**digits for digits in range(MAX_PREFIX_DIGITS)
    )


class SeenStore(AppendTable):
    """A table of distinct payloads with increasing ids. Batch and streaming jobs can share it, one at a time.

    A lookup reads at most one partition per message in each commit, so `compact` the store periodically.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, STORE_SCHEMA)
        self._greatest_id: tuple[Commit | None, int] = (None, 0)

    def seed(self, seen: DataFrame) -> SeenStore:
        """Initialize the store from (`message_id`, `payload`) rows if it doesn't exist yet."""
        if not self.log.newest():
            self.append(seen.withColumn("digest", digest("payload")))
        return self

    def max_id(self) -> int:
        """Return the maximum id from the Parquet footers, or 0 if the store is empty."""
        if (latest_commit := self.log.newest()) != self._greatest_id[0]:
            self._greatest_id = latest_commit, self.latest("message_id") or 0
        return self._greatest_id[1]

    def size(self) -> DataFrame:
        """Return one row with `max_id` and the `messages` count, reading only the Parquet footers."""
        max_id, message_count = (
            self.footers().agg(F.max("message_id"), F.count("*")).first()
        )
        return create_literal_df(
            self.spark, [(max_id, message_count or 0)], "max_id bigint, messages bigint"
        )

    def gauges(self) -> dict[str, int]:
        """Return the store size gauge for the dashboard."""
        return {"dedup.db_size": self.max_id()}

    def size_after(self, inserted: DataFrame) -> GaugeQuery:
        """Build a query for `gauges` from the `inserted` rows. Footers are read only if they aren't the latest commit."""

        def to_gauges(stats: Row) -> dict[str, int]:
            if stats.commit_no == (latest_commit := self.log.newest()).number:
                self._greatest_id = latest_commit, stats.message_id
            return self.gauges()

        return GaugeQuery(
            inserted.selectExpr(
                "max(commit_no) AS commit_no", "max(message_id) AS message_id"
            ),
            to_gauges,
        )

    def known(self, batch: DataFrame, batch_rows: int) -> DataFrame:
        """Return a superset of the stored digests that also appear in `batch`.

        Hashes of the batch's digests are broadcast to filter the store without a shuffle. If there are too many,
        they are split by first hex digit and each group is checked against its own partitions. If a bulk load
        is too large even for that, all stored digests are returned for a shuffle join.
        """
        batch_digests = batch.select("digest").dropna()
        stored_digests = self._digests()
        if batch_rows <= lookups.MAX_BROADCAST_KEYS:
            pruned = stored_digests.where(self._is_near(batch_digests, batch_rows))
            return lookups.prefilter_for_join(
                pruned, batch_digests, batch_rows, ["digest"]
            ).select("digest")
        # Digests are uniformly distributed, so 1/8 of a large batch is twice the expected rows per first digit.
        if (max_prefix_rows := -(-batch_rows // 8)) > lookups.MAX_BROADCAST_KEYS:
            return stored_digests.select("digest")

        def lookup_prefix(prefix: str) -> DataFrame:
            pruned = stored_digests.where(
                f"key_prefix = '0x' OR startswith(key_prefix, '{prefix}')"
            )
            return checkpoint(
                lookups.prefilter_for_join(
                    pruned,
                    batch_digests.where(key_prefix(1) == prefix),
                    max_prefix_rows,
                    ["digest"],
                )
            )

        return reduce(DataFrame.union, map(lookup_prefix, map(hex, range(16)))).select(
            "digest"
        )

    def admit(
        self,
        candidates: DataFrame,
        count: int,
        order_by: Sequence[str],
        label: str | None = None,
    ) -> DataFrame:
        """Insert the new rows among `count` distinct candidates, assigning consecutive ids in `order_by` order.

        Returns the inserted rows. Idempotent per `label`: if it is already committed, nothing is inserted and
        that commit's rows are returned. Only digests go through the lookup and sort, unless the batch fits in
        a single partition, in which case the writing task also assigns the ids and no shuffle is needed.
        """

        def build_new_rows() -> DataFrame:
            logger.info("looking up %d messages in %s", count, self.log.folder.location)
            # Stored digests are unique, so the candidate count roughly bounds the number of matches.
            known_digests = lookups.broadcast_if_small(
                self.known(candidates, count), count
            )
            if not _prefix_digits_for_rows(count):
                new_rows = (
                    candidates.join(known_digests, "digest", "left_anti")
                    .coalesce(1)
                    .sortWithinPartitions(*order_by)
                )
                return new_rows.withColumn(
                    "message_id", monotonically_increasing_id() + (self.max_id() + 1)
                )
            new_rows = candidates.select("digest", *order_by).join(
                known_digests, "digest", "left_anti"
            )
            ids = number_bounded_rows(
                new_rows, count, order_by, "message_id", self.max_id()
            ).select("digest", "message_id")
            return candidates.join(lookups.broadcast_if_small(ids, count), "digest")

        return self.insert(build_new_rows, count, label)

    def insert(
        self, rows: DataFrameOrFactory, max_rows: int, label: str | None = None
    ) -> DataFrame:
        """Append new rows with ids above the current maximum, using `max_rows` to choose the partitioning."""

        def write(location: str, commit_no: int) -> None:
            _write_by_prefix(
                self._conform(rows, commit_no),
                location,
                _prefix_digits_for_rows(max_rows),
            )

        return self.read([self.log.commit(write, label)])

    def add_feed(self, feed: DataFrame, label: str | None = None) -> DataFrame:
        """Insert a feed's new payloads in arrival order."""
        deduplicated = deduplicate_messages(normalise(feed), ["payload"]).withColumn(
            "digest", digest("payload")
        )
        return self.admit(*checkpoint_and_count(deduplicated), ["first_seq"], label)

    def add_records(self, records: DataFrame, label: str | None = None) -> DataFrame:
        """Insert the new payloads from archive records in archive order."""
        return self.admit(
            *checkpoint_and_count(get_archived_payloads(records)), ARCHIVE_ORDER, label
        )

    def _digests(self) -> DataFrame:
        # Cap listing parallelism: Spark would use one task per folder, and task startup costs more than the listing.
        spark = clone_session(
            self.spark, {_LISTING_PARALLELISM_KEY: str(get_parallelism(self.spark))}
        )
        # Each commit is a separate partition root, which Spark accepts only with this option.
        reader = spark.read.schema("digest binary, key_prefix string").option(
            "ignoreInvalidPartitionPaths", True
        )
        live_commits = self.log.live()
        unpartitioned_commits = list(takewhile(self._is_flat, live_commits))
        partitioned = reader.parquet(
            *(commit.location for commit in live_commits[len(unpartitioned_commits) :])
        )
        # Read unpartitioned commits separately: Spark skips files next to partitions, so their messages would look new.
        return (
            partitioned.union(
                self._open(spark, unpartitioned_commits).select("digest", key_prefix(0))
            )
            if unpartitioned_commits
            else partitioned
        )

    def _is_flat(self, commit: Commit) -> bool:
        """Return whether a commit uses the legacy unpartitioned layout. Such commits precede all partitioned ones."""
        return any(
            name.endswith(".parquet")
            for name in Folder(self.spark, commit.location).names()
        )

    def _is_near(self, digests: DataFrame, count: int) -> str:
        """Build a SQL predicate matching the partitions, of any prefix length, that could contain `digests`."""
        if count > _MAX_PRUNING_DIGITS * 16 ** max(
            _prefix_digits_for_rows(self.max_id()), 1
        ):
            return "true"
        longest_prefixes = (
            digests.select(key_prefix(MAX_PREFIX_DIGITS))
            .toArrow()[0]
            .unique()
            .to_pylist()
        )
        prefixes = {"0x"} | {
            prefix[:end]
            for prefix in longest_prefixes
            for end in range(len("0x"), len(prefix) + 1)
        }
        return f"key_prefix IN ({', '.join(map(repr, sorted(prefixes)))})"

    def _write(self, rows: DataFrame, location: str) -> None:
        _write_by_prefix(rows, location, max(_prefix_digits_for_rows(rows.count()), 1))


def _write_by_prefix(rows: DataFrame, location: str, digits: int) -> None:
    keyed = rows.withColumn("key_prefix", key_prefix(digits))
    repartitioned = keyed.repartition("key_prefix") if digits else keyed.coalesce(1)
    repartitioned.write.partitionBy("key_prefix").parquet(location)
