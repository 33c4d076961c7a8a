"""Plans for writing the feed to archive files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from hearsay.functions.clock import Rotation, hour_start, utc_date
from hearsay.functions.columns import alias_columns, sql
from hearsay.functions.names import file_name
from hearsay.jobs import exports
from hearsay.jobs.collector import collect_feed
from hearsay.jobs.store import SeenStore
from hearsay.operators import rotation
from hearsay.operators.dedup import deduplicate_messages
from hearsay.operators.messages import normalise
from hearsay.runtime import new_scratch_path
from hearsay.sources.archives import audit_archives
from hearsay.sources.tables import FEED, SEEN_MESSAGES


def _load_first_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduplicate_messages(
        normalise(FEED.load(spark, tables_dir)), ["digest", "payload_bytes"]
    )


def feed_to_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the end-to-end ingestion pipeline on a copy of the store, and audit the hourly archives."""
    scratch_dir = new_scratch_path(spark, "collector")
    SeenStore(spark, f"{scratch_dir}/store").seed(SEEN_MESSAGES.load(spark, tables_dir))
    output_files = collect_feed(
        spark,
        FEED.path(tables_dir),
        f"{scratch_dir}/store",
        scratch_dir,
        Rotation.HOURLY,
    )
    return audit_archives(output_files).select(
        *alias_columns(
            hour_start=hour_start("name_time"), file_name=file_name("file_path")
        ),
        "records",
        *sql(payload_bytes="record_bytes"),
        "archive_bytes",
        "content_sha256",
    )


def write_daily_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the deduplicated feed as one uncompressed archive per day, and audit the output."""
    output_files = exports.export_daily(
        FEED.load(spark, tables_dir), new_scratch_path(spark, "daily")
    )
    return audit_archives(output_files).selectExpr(
        "file_path AS file_name",
        "records",
        "record_bytes AS payload_bytes",
        "archive_bytes",
        "content_sha256",
    )


def write_sharded_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each day as eight compressed shards of similar size, and audit the output."""
    output_files = exports.export_shards(
        FEED.load(spark, tables_dir), new_scratch_path(spark, "shards")
    )
    shard = regexp_extract("file_path", r"-(\d+)\.", 1).cast("int")
    return audit_archives(output_files).select(
        *alias_columns(
            arrival_day=utc_date("name_time"), shard=shard, file_name=col("file_path")
        ),
        "records",
        "archive_bytes",
        "content_sha256",
    )


def archive_record_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each distinct message's frame and byte offset in its hourly archive."""
    index = rotation.build_record_index(
        _load_first_deliveries(spark, tables_dir), Rotation.HOURLY
    )
    return index.withColumnRenamed("period_start", "hour_start")


def rotation_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the file opened and the file closed at each rotation, under hourly and daily rotation."""
    return rotation.build_rotation_events(_load_first_deliveries(spark, tables_dir))


def rotation_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the delay from each delivery until its file is closed, under hourly and daily rotation."""
    return rotation.build_rotation_schedule(FEED.load(spark, tables_dir))
