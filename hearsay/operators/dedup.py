"""Exact deduplication of a message feed, and per-stage pipeline counters.

`messages` is the output of `normalise`. The first delivery is the one with the lowest `seq`, regardless
of timestamps. Deduplication uses an aggregation rather than a window, so the duplicates of a
high-volume message are combined map-side instead of being shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
)

from hearsay.functions.binary import byte_count, digest, to_hex
from hearsay.functions.columns import alias_columns, sql
from hearsay.functions.messages import is_relayable
from hearsay.operators.messages import with_payload
from hearsay.operators.skew import OrderedGroups, row_number, group_aggregate


def deduplicate_messages(
    messages: DataFrame,
    key_cols: Sequence[str],
    keep_cols: Sequence[str] = ("arrival_ts",),
) -> DataFrame:
    """Return one row per message with `first_seq`, the first delivery's `keep_cols`, and a `deliveries` count.

    `key_cols` contains `payload`, or `digest` if the bytes aren't needed, plus any columns derived from it.
    """
    first_values = {name: min_by(name, "seq") for name in keep_cols}
    return messages.groupBy(*key_cols).agg(
        *alias_columns(first_seq=F.min("seq"), **first_values, deliveries=count("*"))
    )


def find_duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Return each message's deliveries after the first, numbered from 1, with the original's `first_seq`."""
    # The extra sort key allows even identical rows to be split across tasks; their order doesn't matter.
    deliveries = messages.select(
        "digest", "seq", "arrival_ts", monotonically_increasing_id().alias("_copy")
    )
    numbered = OrderedGroups.materialised(
        deliveries, ["digest"], ["seq", "_copy"]
    ).scan(delivery_no=row_number(), first_seq=group_aggregate(F.min, col("seq")))
    return numbered.rows.where("delivery_no > 1").select(
        "first_seq",
        *sql(repeat_no="delivery_no - 1"),
        "seq",
        "arrival_ts",
        *alias_columns(payload_sha256=to_hex("digest")),
    )


def flag_stored(df: DataFrame, seen: DataFrame) -> DataFrame:
    """Add `is_stored`, which is true if the row's `digest` matches a payload in `seen`."""
    stored_digests = seen.select(
        *alias_columns(digest=digest("payload"), is_stored=lit(True))
    )
    return df.join(stored_digests, "digest", "left").withColumn(
        "is_stored", isnotnull("is_stored")
    )


def find_new_messages(messages: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the first delivery of each message that is not in `seen`, matched by `digest`."""
    first_deliveries = deduplicate_messages(
        messages, ["digest"], ["arrival_ts", "payload_bytes"]
    )
    return flag_stored(first_deliveries, seen).where("NOT is_stored").drop("is_stored")


def classify_deliveries(feed: DataFrame) -> DataFrame:
    """Annotate every feed row, including invalid ones, with its digest, sizes and the pipeline stages it passes."""
    return with_payload(feed).withColumns(
        {
            "digest": digest("payload"),
            "is_relayed": is_relayable("body"),
            "is_valid": isnotnull("payload"),
            "body_bytes": byte_count("body"),
            "payload_bytes": byte_count("payload"),
            "stripped": expr("if(length(payload) < length(body), 1L, 0L)"),
        }
    )


def aggregate_deliveries(feed: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Aggregate the feed to one row per message and one row per category of invalid body.

    This single pass supports both deduplication and all stage counters.
    """
    dedup_key = "payload" if keep_payload else "digest"
    delivery_stats = (
        classify_deliveries(feed)
        .groupBy(dedup_key, "payload_bytes", "is_relayed", "is_valid")
        .agg(
            *sql(
                deliveries="count(*)",
                body_bytes="sum(body_bytes)",
                stripped="sum(stripped)",
                first_seq="min(seq)",
                arrival_ts="min_by(arrival_ts, seq)",
                last_seq="max(seq)",
                last_ts="max_by(arrival_ts, seq)",
            )
        )
    )
    return (
        delivery_stats.withColumn("digest", digest("payload"))
        if keep_payload
        else delivery_stats
    )


def count_stages(delivery_stats: DataFrame) -> DataFrame:
    """Return one row of input and output counters for all stages. `delivery_stats` must include `is_new`."""
    return delivery_stats.agg(
        *sql(
            bridge_incoming="coalesce(sum(deliveries), 0)",
            bridge_invalid="coalesce(sum(deliveries) FILTER (WHERE NOT is_relayed), 0)",
            bridge_published="coalesce(sum(deliveries) FILTER (WHERE is_relayed), 0)",
            bridge_bytes_received="coalesce(sum(body_bytes) FILTER (WHERE is_relayed), 0)",
            dedup_invalid="coalesce(sum(deliveries) FILTER (WHERE is_relayed AND NOT is_valid), 0)",
            dedup_stripped="coalesce(sum(stripped), 0)",
            dedup_unique="count_if(is_new)",
            dedup_duplicates="coalesce(sum(deliveries) FILTER (WHERE is_valid), 0) - count_if(is_new)",
            archiver_bytes_written="coalesce(sum(payload_bytes) FILTER (WHERE is_new), 0)",
            bridge_last_ts="max_by(last_ts, last_seq)",
            dedup_last_ts="max_by(last_ts, last_seq) FILTER (WHERE is_relayed)",
            archiver_last_ts="max_by(arrival_ts, first_seq) FILTER (WHERE is_new)",
        )
    )


def stage_counters(feed: DataFrame, seen: DataFrame) -> DataFrame:
    """Compute the `count_stages` counters for `feed`, deduplicated against the `seen` store."""
    delivery_stats = flag_stored(aggregate_deliveries(feed), seen)
    return count_stages(
        delivery_stats.withColumn("is_new", expr("is_valid AND NOT is_stored"))
    )


def get_store_size(seen: DataFrame) -> DataFrame:
    """Return the store's exact size alongside its maximum id, which is a cheap estimate of the row count."""
    return seen.agg(
        *sql(
            max_id="max(message_id)",
            messages="count(*)",
            id_surplus="max(message_id) - count(*)",
            payload_bytes="coalesce(sum(length(payload)), 0)",
        )
    )
