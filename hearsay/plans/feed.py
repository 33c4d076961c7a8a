"""Plans for feed profiling, deduplication and traffic analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearsay.functions.binary import byte_count, sha256_hex, to_hex
from hearsay.functions.columns import alias_columns
from hearsay.functions.messages import prefix_hex
from hearsay.jobs.store import SeenStore
from hearsay.operators import dedup, messages, traffic
from hearsay.runtime import new_scratch_path, write_table
from hearsay.sources.tables import FEED, SEEN_MESSAGES, STATUS_OPS


def _load_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.normalise(FEED.load(spark, tables_dir))


def feed_prefix_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile an unfamiliar feed by aggregating body counts and sizes per two-byte prefix."""
    return messages.profile_prefixes(FEED.load(spark, tables_dir))


def normalise_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the valid deliveries to a table of unwrapped payloads and their message types."""
    metadata_cols = [
        "seq",
        "arrival_ts",
        "message_type",
        "stripped",
        "body_bytes",
        "payload_bytes",
    ]
    messages_df = write_table(
        _load_messages(spark, tables_dir).select(*metadata_cols, "payload"),
        new_scratch_path(spark, "messages"),
    )
    return messages_df.select(
        *metadata_cols, *alias_columns(payload_sha256=sha256_hex("payload"))
    )


def reject_invalid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write invalid deliveries to a quarantine table with their rejection reasons."""
    quarantine = write_table(
        messages.get_rejected_rows(FEED.load(spark, tables_dir)),
        new_scratch_path(spark, "rejects"),
    )
    return quarantine.select(
        "seq",
        "arrival_ts",
        "reason",
        *alias_columns(body_bytes=byte_count("body"), prefix_hex=prefix_hex("body")),
    )


def envelope_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count envelope parsing outcomes per day, as an early indicator of upstream format changes."""
    return messages.count_envelope_outcomes(FEED.load(spark, tables_dir))


def dedup_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the first delivery of each message."""
    metadata_cols = ["message_type", "payload_bytes"]
    timestamp_cols = ["arrival_ts", "sent_ts"]
    first_deliveries = dedup.deduplicate_messages(
        _load_messages(spark, tables_dir), ["digest", *metadata_cols], timestamp_cols
    )
    return first_deliveries.select(
        *alias_columns(payload_sha256=to_hex("digest")),
        "first_seq",
        *timestamp_cols,
        *metadata_cols,
        "deliveries",
    )


def dedup_dropped_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each delivery dropped by deduplication, with the original delivery it duplicates."""
    return dedup.find_duplicate_deliveries(_load_messages(spark, tables_dir))


def dedup_against_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview which feed messages would be inserted into the store, without writing anything."""
    new_messages = dedup.find_new_messages(
        _load_messages(spark, tables_dir), SEEN_MESSAGES.load(spark, tables_dir)
    )
    return new_messages.select(
        *alias_columns(payload_sha256=to_hex("digest")),
        "first_seq",
        "arrival_ts",
        "payload_bytes",
        "deliveries",
    )


def append_seen_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into a copy of the store, assigning consecutive IDs to new payloads."""
    store = SeenStore(spark, new_scratch_path(spark, "store")).seed(
        SEEN_MESSAGES.load(spark, tables_dir)
    )
    store.add_feed(FEED.load(spark, tables_dir))
    return store.read().select(
        "message_id",
        *alias_columns(
            payload_sha256=to_hex("digest"), payload_bytes=byte_count("payload")
        ),
        "first_seq",
    )


def seen_store_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the store's size and how far its maximum ID exceeds its row count."""
    return dedup.get_store_size(SEEN_MESSAGES.load(spark, tables_dir))


def stage_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute input and output counts for the bridge, deduplicator and archiver stages."""
    return dedup.stage_counters(
        FEED.load(spark, tables_dir), SEEN_MESSAGES.load(spark, tables_dir)
    )


def hourly_feed_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count new, already stored and duplicate deliveries per hour and message type."""
    return traffic.compute_hourly_traffic(
        _load_messages(spark, tables_dir), SEEN_MESSAGES.load(spark, tables_dir)
    )


def feed_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find feed gaps longer than three minutes and count the bridge errors reported during each."""
    return traffic.find_feed_gaps(
        FEED.load(spark, tables_dir), STATUS_OPS.load(spark, tables_dir)
    )


def repeat_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute percentiles of the delay from first arrival to each duplicate, per message type."""
    return traffic.compute_duplicate_delays(_load_messages(spark, tables_dir))


def dedup_retention_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the duplicates that deduplication would miss with retention periods from one minute to one week."""
    return traffic.compute_retention_tradeoff(_load_messages(spark, tables_dir))


def peer_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which peers contribute new messages and which only deliver duplicates."""
    return traffic.peer_contribution(FEED.load(spark, tables_dir))
