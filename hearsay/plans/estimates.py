"""Plans for approximate aggregation, forecasting and machine learning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hearsay.functions.binary import digest, to_hex
from hearsay.functions.columns import alias_columns
from hearsay.jobs import learning
from hearsay.operators import seasonality, sketches
from hearsay.operators.dedup import deduplicate_messages
from hearsay.operators.messages import normalise
from hearsay.runtime import new_scratch_path, write_table
from hearsay.sources.tables import FEED, SEEN_MESSAGES, UPLOAD_ATTEMPTS


def approx_distinct_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one sketch per day, and use the sketches to estimate daily, weekly and all-time distinct message counts."""
    daily_sketches = sketches.build_daily_sketches(
        normalise(FEED.load(spark, tables_dir))
    )
    return sketches.estimate_distinct_counts(
        write_table(daily_sketches, new_scratch_path(spark, "sketches"))
    )


def approx_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between send and arrival times, to detect backlogs."""
    return sketches.estimate_delivery_lag(FEED.load(spark, tables_dir))


def approx_heavy_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the feed's most frequent messages (heavy hitters) without counting every distinct message."""
    return sketches.find_heavy_hitters(normalise(FEED.load(spark, tables_dir)))


def approx_seen_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a Bloom filter of the store, and test the feed's distinct messages for membership."""
    stored_digests = SEEN_MESSAGES.load(spark, tables_dir).select(
        *alias_columns(digest=digest("payload"))
    )
    bloom_filter = write_table(
        sketches.build_bloom_filter(stored_digests), new_scratch_path(spark, "filter")
    )
    first_deliveries = deduplicate_messages(
        normalise(FEED.load(spark, tables_dir)), ["digest"]
    )
    membership = sketches.screen(first_deliveries, bloom_filter)
    return membership.select(
        *alias_columns(payload_sha256=to_hex("digest")), "first_seq", "maybe_seen"
    )


def forecast_hourly_volume(
    spark: SparkSession,
    tables_dir: str,
    start: datetime = datetime(2025, 1, 6),
    cut: datetime = datetime(2025, 1, 24),
    horizon_hours: int = 72,
) -> DataFrame:
    """Forecast hourly traffic (three days by default) from the preceding weeks, for capacity planning."""
    feed = FEED.load(spark, tables_dir)
    report_path = new_scratch_path(spark, "forecast-errors")
    return learning.forecast_and_evaluate(
        feed, start, cut, horizon_hours, report_path
    ).drop("baseline_messages")


def predict_upload_failure(
    spark: SparkSession, tables_dir: str, cut: datetime = datetime(2024, 12, 10)
) -> DataFrame:
    """Train a model on upload attempts before `cut`, and predict which later attempts are likely to fail."""
    attempts = UPLOAD_ATTEMPTS.load(spark, tables_dir)
    return learning.train_upload_model(
        attempts, cut, new_scratch_path(spark, "upload-model")
    )


def cluster_channel_behaviour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster channel directions by update behaviour to distinguish idle, repricing and flapping ones."""
    return learning.cluster_directions(
        FEED.load(spark, tables_dir), new_scratch_path(spark, "centres")
    )


def detect_feed_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each hour against the feed's baseline volume and message mix, and flag anomalies."""
    return seasonality.detect_anomalies(FEED.load(spark, tables_dir))
