"""Upload planning, checksum verification and reporting on upload attempts."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from hearsay.functions.binary import digest
from hearsay.functions.columns import sql
from hearsay.functions.names import (
    BZIP2_SUFFIX,
    COMPRESSED_SUFFIX,
    OPEN_PREFIX,
    PLAIN_SUFFIX,
    PUBLISHED_PREFIX,
    FILE_NAME_PREFIX,
    file_name,
)
from hearsay.operators.inventory import flag_tracked, get_tracked_by_name
from hearsay.operators.numbering import number_rows
from hearsay.operators.skew import salted_lookup
from hearsay.runtime import checkpoint, checkpoint_and_count, materialize_to_parquet
from hearsay.sources.archives import read_records, with_md5

_PENDING_PATH_PATTERN = rf"\A{PUBLISHED_PREFIX}{FILE_NAME_PREFIX}[^/]*{re.escape(PLAIN_SUFFIX)}({re.escape(BZIP2_SUFFIX)})?\z"


def _compressed_name_expr(path_col: str) -> str:
    return f"if(endswith({path_col}, '{PLAIN_SUFFIX}'), {path_col} || '{BZIP2_SUFFIX}', {path_col})"


def find_pending_files(files: DataFrame) -> DataFrame:
    """Return the finalised archives awaiting upload, with their `action` and target `object_name`.

    Links are excluded because they are already tracked. The uploader also ignores files in
    subdirectories and in `temp/`.
    """
    pending = files.where("NOT is_link AND source IS NOT NULL").where(
        col("file_path").rlike(_PENDING_PATH_PATTERN)
    )
    return pending.select(
        "*",
        *sql(
            action=f"if(endswith(file_path, '{PLAIN_SUFFIX}'), 'compress', 'upload')",
            object_name=_compressed_name_expr("file_path"),
        ),
    )


def build_upload_plan(files: DataFrame) -> DataFrame:
    """Number the pending files, ordered by action (files to compress first) and then by path."""
    plan = find_pending_files(files).selectExpr(
        "file_path", "action", "object_name", "stored_bytes AS source_bytes"
    )
    numbered, _ = number_rows(
        checkpoint(plan), ["action", "file_path"], "plan_position"
    )
    return numbered


def verify_checksums(files: DataFrame, bucket_objects: DataFrame) -> DataFrame:
    """Compare each local compressed archive with its bucket object by size and MD5, adding an `outcome` column."""
    compressed = files.where(
        f"source IS NOT NULL AND endswith(file_path, '{COMPRESSED_SUFFIX}')"
    )
    local_files = with_md5(compressed, "local_md5").select(
        "file_path",
        concat(lit(PUBLISHED_PREFIX), file_name("file_path")).alias("object_name"),
        *sql(local_bytes="stored_bytes"),
        "local_md5",
    )
    outcome = """CASE WHEN is_listed IS NULL THEN 'not_uploaded'
                      WHEN size_bytes != local_bytes THEN 'size_differs'
                      WHEN coalesce(md5_hash, '') = '' THEN 'no_checksum'
                      WHEN md5_hash != local_md5 THEN 'checksum_differs'
                      ELSE 'verified' END"""
    listed_objects = bucket_objects.withColumn("is_listed", lit(True))
    local_files, row_count = checkpoint_and_count(local_files)
    return salted_lookup(local_files, listed_objects, "object_name", row_count).select(
        *local_files.columns, *sql(outcome=outcome)
    )


def find_droppable_copies(
    checksum_results: DataFrame, tracked_paths: DataFrame
) -> DataFrame:
    """Filter the output of `verify_checksums` to files that are safe to delete locally, adding their tracked paths.

    The archiver does not need these files either: late records for a deleted file go into a new file.
    """
    verified = checksum_results.where("outcome = 'verified'").withColumn(
        "file_name", file_name("file_path")
    )
    return (
        salted_lookup(
            checkpoint(verified), get_tracked_by_name(tracked_paths), "file_name"
        )
        .where("tracked_path IS NOT NULL")
        .selectExpr(
            "file_path", "object_name", "tracked_path", "local_bytes AS freed_bytes"
        )
    )


def trace_messages(
    seen_messages: DataFrame,
    files: DataFrame,
    bucket_objects: DataFrame,
    tracked_paths: DataFrame,
) -> DataFrame:
    """Return each stored message's furthest verified pipeline stage across the archives containing its exact bytes.

    An archive is `published` if its checksum matches the bucket object, and `tracked` if the repository also tracks it.
    Otherwise it is `local`, or `open` if it was never closed. A message that is in no archive is `not_found`.
    """
    verified, row_count = checkpoint_and_count(
        verify_checksums(files, bucket_objects).where("outcome = 'verified'")
    )
    tracked_objects = tracked_paths.selectExpr(
        "tracked_path AS object_name", "true AS object_is_tracked"
    )
    verified = salted_lookup(verified, tracked_objects, "object_name", row_count)
    verified = flag_tracked(verified, tracked_paths, "file_path", "is_tracked")
    archived_digests, row_count = materialize_to_parquet(
        read_records(files)
        .select(digest("record").alias("digest"), "file_path")
        .distinct()
    )
    rank = f"""CASE WHEN is_tracked OR object_is_tracked THEN 0 WHEN object_name IS NOT NULL THEN 1
                    WHEN startswith(file_path, '{OPEN_PREFIX}') THEN 3 ELSE 2 END"""
    locations = (
        salted_lookup(archived_digests, verified, "file_path", row_count)
        .groupBy("digest", "object_name")
        .agg(*sql(holders="count(*)", best=f"min(struct({rank} AS rank, file_path))"))
        .groupBy("digest")
        .agg(
            *sql(
                holders="sum(holders)",
                confirmed_objects="count(object_name)",
                best="min(best)",
            )
        )
    )
    stage = "coalesce(get(array('tracked', 'published', 'local', 'open'), best.rank), 'not_found') AS stage"
    traced = (
        seen_messages.select("message_id", digest("payload").alias("digest"))
        .join(locations, "digest", "left")
        .fillna(0)
    )
    return traced.selectExpr(
        "message_id", "holders", "confirmed_objects", stage, "best.file_path"
    )


def get_failed_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.where("NOT succeeded").select(
        "run_id", "attempt_id", "attempt_ts", "file_name", "error_text"
    )


def summarise_runs(attempts: DataFrame) -> DataFrame:
    """Return the success count, failure count and resulting status of each uploader run.

    `failed_files` collects all of a run's failed file names into one array. Dropping the column skips
    that aggregation; `get_failed_attempts` returns the same names as rows.
    """
    return (
        attempts.groupBy("run_id")
        .agg(
            *sql(
                attempts="count(*)",
                successes="count_if(succeeded)",
                failures="count_if(NOT succeeded)",
                failed_files="sort_array(collect_list(if(succeeded, NULL, file_name)))",
            )
        )
        .selectExpr(
            "* EXCEPT (failed_files)",
            "if(failures = 0, 'running', 'error') AS status",
            "if(failures = 0, NULL, printf('Processed %d files, %d failed', successes, failures)) AS status_text",
            "failed_files",
        )
    )


def build_retry_history(attempts: DataFrame, bucket_objects: DataFrame) -> DataFrame:
    """Aggregate upload attempts per object and reconcile their results with the bucket listing."""
    object_name = f"'{PUBLISHED_PREFIX}' || {_compressed_name_expr('file_name')}"
    history = attempts.groupBy(*sql(object_name=object_name)).agg(
        *sql(
            attempts="count(*)",
            failures="count_if(NOT succeeded)",
            first_attempt_ts="min(attempt_ts)",
            first_success_ts="min(attempt_ts) FILTER (WHERE succeeded)",
            last_error="max_by(error_text, struct(attempt_ts, attempt_id)) FILTER (WHERE NOT succeeded)",
        )
    )
    state = """CASE WHEN first_success_ts IS NOT NULL THEN if(is_listed, 'uploaded', 'vanished')
                    ELSE if(is_listed, 'unconfirmed', 'stuck') END"""
    listed_objects = bucket_objects.selectExpr("object_name", "true AS is_listed")
    return history.join(listed_objects, "object_name", "left").select(
        *history.columns, *sql(state=state)
    )
