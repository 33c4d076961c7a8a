"""Archive maintenance jobs. Every job writes to a new location and never modifies its source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from hearsay.archive_format import load_archives
from hearsay.functions.binary import digest
from hearsay.functions.clock import SECONDS_PER_DAY, Rotation, floor_time, utc_date
from hearsay.functions.columns import sql
from hearsay.functions.messages import message_type
from hearsay.functions.names import (
    BZIP2_SUFFIX,
    COMPRESSED_SUFFIX,
    PLAIN_SUFFIX,
    PUBLISHED_PREFIX,
    FILE_NAME_PREFIX,
    archive_name,
)
from hearsay.jobs.store import SeenStore
from hearsay.operators.lookups import broadcast_if_small
from hearsay.operators.records import get_first_occurrences, find_unarchived
from hearsay.runtime import checkpoint, checkpoint_and_count, materialize_to_parquet
from hearsay.sinks.archives import write_archives
from hearsay.sinks.files import copy_files, copy_valid_prefixes
from hearsay.sinks.tables import COMMIT_NO_COLUMN, AppendTable
from hearsay.sources.archive_walk import BAD_LENGTH, OK, TRUNCATED
from hearsay.sources.archives import (
    filter_archive_files,
    audit_archives,
    select_damaged_files,
    read_records,
    select_records,
    scan_archives,
)
from hearsay.sources.external import list_bucket
from hearsay.sources.files import FILE_VERSION_COLUMNS
from hearsay.sources.tables import BUCKET_OBJECTS
from hearsay.storage import Folder

DAMAGE_SCHEMA = "file_path string, verdict string"
LOADED_SCHEMA = "file_path string, record_no bigint, name_day string, message_type string, record binary"
VERSION_SCHEMA = "file_path string, stored_bytes bigint, modified_ts timestamp"
UNDATED = "undated"


def _report_damaged_files(
    scan: DataFrame, report_path: str, label: str | None
) -> DataFrame:
    """Append the damaged files in `scan` to the report table and return the scanned records.

    Decompression dominates the cost, so the scan is materialized to read each file only once. A batch job
    uses Parquet, from which the report reads just two columns. A streaming micro-batch uses a checkpoint,
    which is released once it is no longer needed.
    """
    scan = checkpoint(scan) if label else materialize_to_parquet(scan)[0]
    AppendTable(scan.sparkSession, report_path, DAMAGE_SCHEMA).append(
        select_damaged_files(scan), label
    )
    return select_records(scan)


def scan_with_damage_report(
    files: DataFrame, report_path: str, label: str | None = None
) -> DataFrame:
    """Return the records of all archives in a file set, appending any damaged files to a report table."""
    return _report_damaged_files(scan_archives(files), report_path, label)


def read_with_damage_report(
    spark: SparkSession, folder: str, report_path: str
) -> DataFrame:
    """Like `scan_with_damage_report`, but read a folder via the archive format, which also describes oversized records."""
    return _report_damaged_files(
        load_archives(spark, folder, damaged="report"), report_path, label=None
    )


def restore_folder(files: DataFrame, folder: str) -> DataFrame:
    """Copy the archives in a file set, such as one stored in a table, to a folder unchanged."""
    Folder(files.sparkSession, folder).create()
    return copy_files(
        filter_archive_files(files).withColumn("compress", lit(False)), folder
    )


def recompress(files: DataFrame, folder: str) -> DataFrame:
    """Write a bzip2 copy of every uncompressed archive. Return the copies with `original_path` and `original_bytes`."""
    uncompressed = files.where(
        f"source IS NOT NULL AND endswith(file_path, '{PLAIN_SUFFIX}')"
    )
    copy_plan = uncompressed.select(
        *sql(
            original_path="file_path",
            original_bytes="stored_bytes",
            file_path=f"file_path || '{BZIP2_SUFFIX}'",
            compress="true",
        ),
        "stored_bytes",
        "source",
    )
    ratio = expr("coalesce(try_divide(stored_bytes, original_bytes), 1)")
    return copy_files(copy_plan, folder).withColumn("ratio", ratio)


def load_strict(files: DataFrame, folder: str) -> DataFrame:
    """Incrementally load valid archives into `records/` and list damaged ones in `quarantine/`.

    A file is read only if `files/` has no entry for it with the same size and modification time. A file that
    has grown contributes its new records, and a repaired file is removed from quarantine. Returns the
    records table, which is append-only.
    """
    spark = files.sparkSession
    records_table = AppendTable(spark, f"{folder}/records", LOADED_SCHEMA)
    quarantine_table = AppendTable(spark, f"{folder}/quarantine", DAMAGE_SCHEMA)
    versions_table = AppendTable(spark, f"{folder}/files", VERSION_SCHEMA)
    changed_files = filter_archive_files(files)
    if versions_table.log.newest():
        changed_files = changed_files.join(
            versions_table.read(), FILE_VERSION_COLUMNS, "left_anti"
        )
        if changed_files.isEmpty():
            return records_table.read()

    scan, _ = materialize_to_parquet(scan_archives(changed_files))
    still_damaged = (
        quarantine_table.read()
        .join(changed_files, "file_path", "left_anti")
        .select("file_path", "verdict")
    )
    quarantine_table.replace(
        select_damaged_files(scan).union(still_damaged)
        if quarantine_table.log.newest()
        else select_damaged_files(scan)
    )
    valid_records = scan.where(f"verdict = '{OK}'").withColumn(
        "digest", digest("record")
    )
    if records_table.log.newest():
        existing_records = (
            records_table.read()
            .join(changed_files, "file_path", "left_semi")
            .withColumn("digest", digest("record"))
        )
        valid_records = valid_records.join(
            existing_records, ["file_path", "record_no", "digest"], "left_anti"
        )
    name_day = coalesce(utc_date("name_time").cast("string"), lit(UNDATED))
    records_table.append(
        valid_records.withColumns(
            {"name_day": name_day, "message_type": message_type("record")}
        )
    )
    versions_table.append(changed_files)
    return records_table.read()


def scan_bucket(
    spark: SparkSession, bucket: str, listing_path: str, prefix: str = PUBLISHED_PREFIX
) -> DataFrame:
    """Overwrite the table at `listing_path` with a live bucket's current `BUCKET_OBJECTS` and return it.

    The listing includes checksums. A rescan reads only the objects whose size or modification time has changed.
    """
    listing = AppendTable(spark, listing_path, BUCKET_OBJECTS.schema)
    previous_listing = listing.read() if listing.log.newest() else None
    return listing.replace(
        list_bucket(spark, bucket, prefix, checksums=True, earlier=previous_listing)
    ).drop(COMMIT_NO_COLUMN)


def rebuild_store(files: DataFrame, store_path: str, report_path: str) -> DataFrame:
    """Backfill a store with the archived messages, in archive order, and return its contents."""
    store = SeenStore(files.sparkSession, store_path)
    store.add_records(scan_with_damage_report(files, report_path))
    return store.read()


def recover_unarchived(
    seen: DataFrame, files: DataFrame, folder: str, ids_per_file: int = 100_000
) -> DataFrame:
    """Archive stored messages that are missing from every archive, in id order, and return the written files.

    Deduplication against the store would otherwise prevent these messages from ever being archived. The
    files are undated because the store has no arrival times for them. Each file is named after its first id,
    last id and content hash, so it can only be overwritten by a retry that writes identical content.
    """
    file_window = f"OVER (PARTITION BY message_id - pmod(message_id, {ids_per_file}))"
    aggregates = (
        "min(message_id)",
        "max(message_id)",
        "bit_xor(bigint(conv(left(sha2(payload, 256), 15), 16, 10)))",
    )
    format_args = ", ".join(f"{aggregate} {file_window}" for aggregate in aggregates)
    path_expr = f"format_string('{FILE_NAME_PREFIX}recovered-%012d-%012d-%015x{COMPRESSED_SUFFIX}', {format_args})"
    unarchived = find_unarchived(seen, read_records(files)).select(
        "message_id", *sql(record="payload", file_path=path_expr)
    )
    return write_archives(checkpoint(unarchived), folder, ["message_id"])


def compact_daily(files: DataFrame, folder: str, report_path: str) -> DataFrame:
    """Compact each day's published archives into one deduplicated, compressed archive.

    Returns the new files with their `source_files` and `source_records` counts. Damaged files contribute
    their readable records and undated files are skipped; both are listed in the report table.
    """
    sources = filter_archive_files(files).where(
        col("file_path").startswith(PUBLISHED_PREFIX)
    )
    scan, _ = materialize_to_parquet(
        scan_archives(sources.where("name_time IS NOT NULL"))
    )
    undated = sources.where("name_time IS NULL").selectExpr(
        "file_path", f"'{UNDATED}' AS verdict"
    )
    AppendTable(files.sparkSession, report_path, DAMAGE_SCHEMA).append(
        select_damaged_files(scan).union(undated)
    )

    records = select_records(scan).withColumn(
        "day", floor_time("name_time", SECONDS_PER_DAY)
    )
    target_path = archive_name("day", Rotation.DAILY, compressed=True)
    deduplicated = get_first_occurrences(records, ["day", "record"]).withColumnRenamed(
        "file_path", "source_path"
    )
    written = write_archives(
        deduplicated.withColumn("file_path", target_path),
        folder,
        ["name_time", "source_path", "record_no"],
    )
    daily_counts = records.groupBy("day").agg(
        *sql(source_files="count_if(record_no = 1)", source_records="count(*)")
    )
    return written.join(
        daily_counts.withColumn("file_path", target_path).drop("day"), "file_path"
    )


def repair(files: DataFrame, repaired_folder: str, quarantine_folder: str) -> DataFrame:
    """Write the valid prefix of each damaged archive, and quarantine the archives that cannot be repaired.

    Returns one row per damaged archive with its `fault` and `action`; `source` refers to the repaired copy.
    """
    audits = audit_archives(files).selectExpr(
        "file_path", "verdict", "archive_bytes - unread_bytes AS intact_bytes"
    )
    damaged, damaged_count = checkpoint_and_count(audits.where(f"verdict != '{OK}'"))
    is_repairable = col("verdict").isin(TRUNCATED, BAD_LENGTH)
    repaired = copy_valid_prefixes(
        files.join(
            broadcast_if_small(damaged.where(is_repairable), damaged_count), "file_path"
        ),
        repaired_folder,
    )
    unrepairable = broadcast_if_small(damaged.where(~is_repairable), damaged_count)
    copy_files(
        files.join(unrepairable, "file_path", "left_semi").withColumn(
            "compress", lit(False)
        ),
        quarantine_folder,
    )
    action = when(is_repairable, "repaired").otherwise("quarantined")
    report = damaged.select("file_path", *sql(fault="verdict"), action.alias("action"))
    return report.join(
        repaired.select("file_path", "stored_bytes", "source"), "file_path", "left"
    )
