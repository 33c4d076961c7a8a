"""Plans that replay recorded tables through the streaming services, restarting them between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import isnotnull, lag, size

from hearsay.functions.binary import byte_count, sha256_hex, to_hex
from hearsay.functions.clock import hour_start, seconds_between
from hearsay.functions.columns import alias_columns, sql
from hearsay.functions.messages import message_type
from hearsay.functions.names import PUBLISHED_PREFIX, file_name
from hearsay.jobs.store import SeenStore
from hearsay.jobs.uploader import Uploader
from hearsay.runtime import new_scratch_path
from hearsay.sources.archives import audit_archives, read_records
from hearsay.sources.files import list_folder, load_files
from hearsay.sources.tables import (
    BUCKET_OBJECTS,
    FEED,
    METRIC_OPS,
    SEEN_MESSAGES,
    STATUS_OPS,
)
from hearsay.streaming import monitors, stages
from hearsay.streaming.forwarding import BoundedForwarder, Forwarder
from hearsay.streaming.replay import replay

_FILE_ARRIVAL_ORDER = "unix_micros(modified_ts)"


def _store(spark: SparkSession, tables_dir: str) -> SeenStore:
    return SeenStore(spark, new_scratch_path(spark, "store")).seed(
        SEEN_MESSAGES.load(spark, tables_dir)
    )


def _run_collector(spark: SparkSession, tables_dir: str) -> stages.CollectorService:
    scratch_dir = new_scratch_path(spark, "collector")
    uploader = Uploader(spark, f"{scratch_dir}/bucket", scratch_dir)
    service = stages.CollectorService(_store(spark, tables_dir), scratch_dir, uploader)
    replay(FEED.load(spark, tables_dir), service.start, "seq")
    service.close()
    return service


def stream_feed_to_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the collector service end to end and read the records back from the bucket."""
    return read_records(
        _run_collector(spark, tables_dir).uploader.published(), strict=True
    ).select(
        *alias_columns(
            payload_sha256=sha256_hex("record"),
            hour_start=hour_start("name_time"),
            message_type=message_type("record"),
            payload_bytes=byte_count("record"),
        )
    )


def stream_collector_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the collector service end to end and report each stage's health using only the collector's journal."""
    return _run_collector(spark, tables_dir).journal.health().drop("process_id")


def stream_bridge_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the bridge and read back the raw feed."""
    bridge = stages.Bridge(spark, new_scratch_path(spark, "bridge"))
    replay(FEED.load(spark, tables_dir), bridge.start, "seq")
    return bridge.raw.read().select(
        "seq",
        "arrival_ts",
        "sent_ts",
        *alias_columns(
            header_count=size("headers"),
            body_bytes=byte_count("body"),
            body_sha256=sha256_hex("body"),
        ),
    )


def stream_dedup_with_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the deduplicator on a copy of the store and return the inserted rows."""
    service = stages.Deduplicator(
        _store(spark, tables_dir), new_scratch_path(spark, "dedup")
    )
    replay(FEED.load(spark, tables_dir), service.start, "seq")
    inserted_df = service.store.read().where("first_seq IS NOT NULL")
    return inserted_df.select(
        *alias_columns(payload_sha256=to_hex("digest")),
        "first_seq",
        "arrival_ts",
        "message_id",
    )


def stream_archive_rotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the archiver with hourly rotation and audit the closed files."""
    archive_dir = new_scratch_path(spark, "data")
    service = stages.ArchiveService(spark, archive_dir)
    replay(FEED.load(spark, tables_dir), service.start, "seq")
    service.close()
    return audit_archives(list_folder(spark, archive_dir, PUBLISHED_PREFIX)).select(
        *alias_columns(
            hour_start=hour_start("name_time"), file_name=file_name("file_path")
        ),
        "records",
        "archive_bytes",
        "content_sha256",
    )


def stream_upload_to_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload files as they arrive and return the bucket listing with each object's change type."""
    scratch_dir = new_scratch_path(spark, "uploader")
    initial_listing_df = BUCKET_OBJECTS.load(spark, tables_dir)
    uploader = Uploader(spark, f"{scratch_dir}/bucket", scratch_dir).seed(
        initial_listing_df
    )
    replay(
        load_files(spark, tables_dir),
        stages.UploadService(uploader, scratch_dir).start,
        _FILE_ARRIVAL_ORDER,
    )
    change_type_expr = "CASE WHEN source_path IS NULL THEN 'kept' WHEN was_listed THEN 'replaced' ELSE 'inserted' END"
    return (
        uploader.listing.current()
        .join(
            initial_listing_df.selectExpr("object_name", "true AS was_listed"),
            "object_name",
            "left",
        )
        .select(
            "object_name",
            *sql(change=change_type_expr),
            "source_path",
            "size_bytes",
            "md5_hash",
        )
    )


def stream_replay_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import archive files into a copy of the store as they arrive and return the store's contents."""
    service = stages.ImportService(
        _store(spark, tables_dir), new_scratch_path(spark, "import")
    )
    replay(load_files(spark, tables_dir), service.start, _FILE_ARRIVAL_ORDER)
    return service.store.read().select(
        *alias_columns(
            payload_sha256=to_hex("digest"),
            payload_bytes=byte_count("payload"),
            imported=isnotnull("file_path"),
        ),
        "message_id",
    )


def _read_forwarded_messages(
    spark: SparkSession, tables_dir: str, forwarder: Forwarder | BoundedForwarder
) -> DataFrame:
    replay(FEED.load(spark, tables_dir), forwarder.start, "seq")
    derived_cols = {
        "payload_sha256": sha256_hex("body"),
        "message_type": message_type("body"),
    }
    return forwarder.forwarded().withColumns(derived_cols)


def stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the feed using unbounded streaming state, forwarding each distinct message once."""
    forwarded_df = _read_forwarded_messages(
        spark, tables_dir, Forwarder(spark, new_scratch_path(spark, "forwarder"))
    )
    return forwarded_df.select(
        "payload_sha256",
        "message_type",
        *alias_columns(payload_bytes=byte_count("body")),
        "seq",
    )


def stream_dedup_bounded(
    spark: SparkSession, tables_dir: str, retention: str = "72 hours"
) -> DataFrame:
    """Deduplicate using bounded state and return each message's forward count and minimum gap between forwards."""
    prev_arrival_ts = lag("arrival_ts").over(
        Window.partitionBy("payload_sha256").orderBy("arrival_ts")
    )
    return (
        _read_forwarded_messages(
            spark,
            tables_dir,
            BoundedForwarder(spark, new_scratch_path(spark, "forwarder"), retention),
        )
        .withColumn("gap", seconds_between(prev_arrival_ts, "arrival_ts"))
        .groupBy("payload_sha256", "message_type")
        .agg(*sql(times_forwarded="count(*)", min_gap_seconds="min(gap)"))
    )


def stream_stage_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally update the stage counters and return the totals from their log."""
    monitor = monitors.StageCounters(spark, new_scratch_path(spark, "counters"))
    replay(FEED.load(spark, tables_dir), monitor.start, "seq")
    return monitor.counters.totals()


def stream_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally update hourly message and byte counts, correcting earlier hours for late-arriving rows."""
    monitor = monitors.HourlyCounts(spark, new_scratch_path(spark, "hours"))
    replay(FEED.load(spark, tables_dir), monitor.start, "seq")
    return monitor.current()


def stream_feed_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally sessionise the feed into periods of continuous activity."""
    monitor = monitors.FeedSessions(spark, new_scratch_path(spark, "sessions"))
    replay(FEED.load(spark, tables_dir), monitor.start, "seq")
    return monitor.current()


def stream_channel_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally update the fees and state of each channel direction."""
    monitor = monitors.ChannelPolicies(spark, new_scratch_path(spark, "policies"))
    replay(FEED.load(spark, tables_dir), monitor.start, "seq")
    return monitor.current()


def stream_service_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally update the service status table."""
    monitor = monitors.ServiceStatus(spark, new_scratch_path(spark, "status"))
    replay(STATUS_OPS.load(spark, tables_dir), monitor.start, "op_seq")
    return monitor.current().drop("last_op_seq")


def stream_fold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally update the value of each counter."""
    monitor = monitors.CounterValues(spark, new_scratch_path(spark, "values"))
    replay(METRIC_OPS.load(spark, tables_dir), monitor.start, "op_seq")
    return monitor.current().drop("operations")
