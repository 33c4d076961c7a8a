"""Plans for reading, validating and maintaining archives."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from hearsay.functions.binary import byte_count, sha256_hex, to_hex
from hearsay.functions.columns import alias_columns
from hearsay.functions.messages import CHANNEL_UPDATE, message_type
from hearsay.jobs import exports, maintenance
from hearsay.jobs.stranded import finalize_orphaned_archives
from hearsay.operators import channels, records
from hearsay.operators.numbering import number_rows
from hearsay.runtime import checkpoint, new_scratch_path
from hearsay.sources import archives
from hearsay.sources.files import load_files
from hearsay.sources.tables import BUCKET_OBJECTS, SEEN_MESSAGES


def _restore_archive_dir(spark: SparkSession, tables_dir: str) -> str:
    """Restore the archives from their table into a new scratch directory and return its path."""
    archive_dir = new_scratch_path(spark, "restored")
    maintenance.restore_folder(load_files(spark, tables_dir), archive_dir)
    return archive_dir


def read_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore the data directory from its table and read its files into one DataFrame of records."""
    records_df = maintenance.read_with_damage_report(
        spark,
        _restore_archive_dir(spark, tables_dir),
        new_scratch_path(spark, "damaged"),
    )
    return records.describe_records(records_df)


def audit_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every archive and report how much of it is readable."""
    audits = archives.audit_archives(load_files(spark, tables_dir))
    return audits.select(
        "file_path",
        "stored_bytes",
        "verdict",
        "records",
        "record_bytes",
        "unread_bytes",
    )


def load_archives_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load valid archives into a record table, quarantine the rest, and summarise the table by day."""
    records_df = maintenance.load_strict(
        load_files(spark, tables_dir), new_scratch_path(spark, "loaded")
    )
    return records.summarise_daily_contents(records_df)


def recompress_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compress all uncompressed archives, reporting the space saved and a round-trip checksum."""
    compressed_files = maintenance.recompress(
        load_files(spark, tables_dir), new_scratch_path(spark, "compressed")
    )
    return archives.with_sha256(
        compressed_files, "restored_sha256", decompressed="compress"
    ).selectExpr(
        "original_path AS file_path",
        "file_path AS output_path",
        "original_bytes",
        "stored_bytes AS compressed_bytes",
        "ratio",
        "restored_sha256",
    )


def rebuild_store_from_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a lost seen-message store from the archives."""
    scratch_dir = new_scratch_path(spark, "rebuilt")
    store = maintenance.rebuild_store(
        load_files(spark, tables_dir), f"{scratch_dir}/store", f"{scratch_dir}/damaged"
    )
    metadata_cols = alias_columns(
        payload_sha256=to_hex("digest"), payload_bytes=byte_count("payload")
    )
    return store.select("message_id", *metadata_cols, "file_path", "record_no")


def compare_store_with_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find messages that are in the store but not the archives (e.g. after a crash), and vice versa."""
    return records.diff_store_and_archives(
        SEEN_MESSAGES.load(spark, tables_dir),
        archives.read_records(load_files(spark, tables_dir)),
    )


def recover_unarchived_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill stored messages that were never archived into new archives, and audit the output."""
    seen_messages = SEEN_MESSAGES.load(spark, tables_dir)
    files = load_files(spark, tables_dir)
    output_files = maintenance.recover_unarchived(
        seen_messages, files, new_scratch_path(spark, "recovered")
    )
    audits = archives.audit_archives(output_files)
    return audits.selectExpr(
        "file_path AS file_name", "records", "archive_bytes", "content_sha256"
    )


def archive_repeated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List duplicate records in the archives."""
    return records.find_duplicate_records(
        archives.read_records(load_files(spark, tables_dir))
    )


def compact_archives_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact each day's archives into one deduplicated archive, and audit the output."""
    scratch_dir = new_scratch_path(spark, "compacted")
    output_files = maintenance.compact_daily(
        load_files(spark, tables_dir), f"{scratch_dir}/daily", f"{scratch_dir}/report"
    )
    return archives.audit_archives(output_files).selectExpr(
        "file_path AS file_name",
        "source_files",
        "records",
        "source_records - records AS dropped_records",
        "archive_bytes",
        "content_sha256",
    )


def repair_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair corrupt archives and audit the repaired copies."""
    scratch_dir = new_scratch_path(spark, "repair")
    repair_results = maintenance.repair(
        load_files(spark, tables_dir),
        f"{scratch_dir}/repaired",
        f"{scratch_dir}/quarantine",
    )
    audits = archives.audit_archives(repair_results.select("file_path", "source"))
    return repair_results.join(audits, "file_path", "left").selectExpr(
        "file_path",
        "fault AS verdict",
        "action",
        "coalesce(records, 0) AS records",
        "archive_bytes",
        "content_sha256",
    )


def finish_stranded_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finalise archives left open by a shutdown, in a copy of the data directory, and audit the pending files."""
    files = load_files(spark, tables_dir)
    data_dir = new_scratch_path(spark, "data")
    maintenance.restore_folder(files, data_dir)
    results = finalize_orphaned_archives(
        files, BUCKET_OBJECTS.load(spark, tables_dir), data_dir
    )
    file_cols = alias_columns(
        file_path=col("target_path"), source=concat(lit(f"{data_dir}/"), "target_path")
    )
    audits = archives.audit_archives(results.select(*file_cols))
    target_audits = audits.selectExpr(
        "file_path AS target_path", "archive_bytes", "content_sha256"
    )
    output_exprs = [
        "records > 0 AS handed_over",
        "archive_bytes",
        "content_sha256",
        "renamed",
        "target_path",
    ]
    return results.join(target_audits, "target_path", "left").selectExpr(
        "file_path", "verdict", "records", *output_exprs
    )


def extract_archive_range(
    spark: SparkSession,
    tables_dir: str,
    start: datetime = datetime(2024, 12, 28),
    end: datetime = datetime(2025, 1, 4),
    type_name: str = CHANNEL_UPDATE,
) -> DataFrame:
    """Extract the records of one message type within a time range as a dataset for analysis."""
    archive_dir = _restore_archive_dir(spark, tables_dir)
    output_path = new_scratch_path(spark, "extract")
    records_df = exports.extract_range(
        spark, archive_dir, start, end, type_name, output_path
    )
    metadata_cols = alias_columns(
        record_sha256=sha256_hex("record"), record_bytes=byte_count("record")
    )
    return records_df.select(*metadata_cols, "name_time", "file_path", "record_no")


def export_replay_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the network's latest messages as archives for bootstrapping a new node, and read them back."""
    exported_records = exports.export_replay(
        spark,
        _restore_archive_dir(spark, tables_dir),
        new_scratch_path(spark, "replay"),
    )
    metadata_cols = alias_columns(
        message_type=message_type("payload"),
        subject_id=to_hex(channels.subject_id()),
        record_sha256=sha256_hex("payload"),
        record_bytes=byte_count("payload"),
        file_name=col("file_path"),
    )
    record_metadata = checkpoint(
        exported_records.withColumnRenamed("record", "payload").select(
            "record_no", *metadata_cols
        )
    )
    numbered, _ = number_rows(
        record_metadata, ["file_name", "record_no"], "replay_position"
    )
    return numbered.select(
        "replay_position", *record_metadata.drop("record_no").columns
    )
