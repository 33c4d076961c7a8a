"""Validate feed deliveries and extract message payloads from their envelopes.

Except for the two aggregate reports, all functions are row-wise and support batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, when

from hearsay.functions import envelopes
from hearsay.functions.binary import byte_count, digest
from hearsay.functions.clock import utc_date
from hearsay.functions.columns import evaluate_once, alias_columns
from hearsay.functions.messages import (
    is_relayable,
    is_valid,
    is_wrapped,
    message_type,
    prefix_hex,
)


def _measure_envelopes(feed: DataFrame) -> DataFrame:
    for col_name, expr in envelopes.measuring_steps("body").items():
        feed = feed.withColumn(col_name, expr)
    return feed


def with_payload(feed: DataFrame) -> DataFrame:
    """Add `payload`: the message inside a well-formed envelope, else `body` itself if valid, else null."""
    payload = evaluate_once(envelopes.payload("body"))
    return (
        _measure_envelopes(feed)
        .withColumn("payload", payload)
        .drop(*envelopes.measuring_steps("body"))
    )


def normalise(feed: DataFrame) -> DataFrame:
    """Return the valid rows with their `payload` and its metadata columns.

    Spark prunes any added columns that aren't read downstream.
    """
    return with_payload(feed.where(is_valid("body"))).withColumns(
        {
            "digest": digest("payload"),
            "message_type": message_type("payload"),
            "body_bytes": byte_count("body"),
            "payload_bytes": byte_count("payload"),
            "stripped": F.expr("length(payload) < length(body)"),
        }
    )


def relay_messages(feed: DataFrame) -> DataFrame:
    """Return the rows that the bridge forwards, replacing null headers with an empty array."""
    return feed.where(is_relayable("body")).withColumn(
        "headers", coalesce("headers", array())
    )


def get_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return the invalid rows with their rejection `reason`."""
    reason = when(is_relayable("body"), "unknown_prefix").otherwise("too_short")
    return feed.where(~is_valid("body")).withColumn("reason", reason)


def profile_prefixes(feed: DataFrame) -> DataFrame:
    """Compute the message count and body size statistics for each two-byte prefix."""
    size = byte_count("body")
    return feed.groupBy(*alias_columns(prefix_hex=prefix_hex("body"))).agg(
        *alias_columns(
            messages=count("*"),
            min_bytes=F.min(size),
            max_bytes=F.max(size),
            total_bytes=F.sum(size),
        )
    )


def count_envelope_outcomes(feed: DataFrame) -> DataFrame:
    """Count envelopes by arrival day and parsing outcome."""
    return (
        _measure_envelopes(feed.where(is_wrapped("body")))
        .groupBy(
            *alias_columns(
                arrival_day=utc_date("arrival_ts"), outcome=envelopes.outcome("body")
            )
        )
        .agg(
            *alias_columns(
                messages=count("*"),
                body_bytes=F.sum(byte_count("body")),
                example_seq=F.min("seq"),
            )
        )
    )
