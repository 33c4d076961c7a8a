"""Migrate a legacy collector's database to the store, so old messages are not archived again after cutover."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from hearsay.functions.binary import byte_count, digest, to_hex
from hearsay.functions.columns import alias_columns
from hearsay.jobs.store import SeenStore
from hearsay.runtime import checkpoint_measuring
from hearsay.sinks.tables import COMMIT_NO_COLUMN
from hearsay.sources.database import compute_id_ranges, read_ranges

logger = logging.getLogger(__name__)


class MigrationError(RuntimeError):
    """Raised when the store does not match the source database."""


def migrate(database_paths: Sequence[str], store: SeenStore) -> int:
    """Copy the rows added to the database since the last run, preserving their ids, and return the count.

    Run this while the legacy collector is live, then once more after stopping it. Each run is a single commit,
    so an interruption neither loses nor duplicates rows. The store's row count and maximum id are validated
    against the database before and after the copy. A store that has ingested its own messages is rejected
    because its ids would collide with the database's.
    """
    last_copied_id = store.latest("message_id")
    is_new = lit(True) if last_copied_id is None else col("first_id") > last_copied_id
    id_ranges, source_stats = checkpoint_measuring(
        compute_id_ranges(store.spark, database_paths, last_copied_id),
        messages=expr("coalesce(sum(messages), 0)"),
        max_id=F.max("last_id"),
        new=coalesce(F.sum(when(is_new, col("messages"))), lit(0)),
        max_old_id=F.max(when(~is_new, col("last_id"))),
    )
    if (
        not store.read()
        .where("first_seq IS NOT NULL OR record_no IS NOT NULL")
        .isEmpty()
    ):
        raise MigrationError(
            "the store has taken messages of its own since it was copied"
        )
    _validate_store(
        store,
        source_stats["max_old_id"],
        source_stats["messages"] - source_stats["new"],
    )
    if source_stats["new"] or not store.log.newest():
        logger.info(
            "copying %d messages to %s", source_stats["new"], store.log.folder.location
        )
        store.insert(
            read_ranges(id_ranges.where(is_new)).withColumn(
                "digest", digest("payload")
            ),
            source_stats["new"],
        )
        _validate_store(store, source_stats["max_id"], source_stats["messages"])
    return source_stats["new"]


def _validate_store(
    store: SeenStore, expected_max_id: int | None, expected_count: int
) -> None:
    actual = store.size().first()
    if tuple(actual) != (expected_max_id, expected_count):
        raise MigrationError(
            f"the store has {actual.messages} rows up to id {actual.max_id}, the database {expected_count} up to id {expected_max_id}"
        )


def get_migrated_rows(store: SeenStore) -> DataFrame:
    """Return each row of a migrated store with its payload hash, payload size and the `copy_run` that added it."""
    payload_columns = alias_columns(
        payload_sha256=to_hex("digest"), payload_bytes=byte_count("payload")
    )
    return store.read().select(
        "message_id",
        *payload_columns,
        col(COMMIT_NO_COLUMN).cast("int").alias("copy_run"),
    )
