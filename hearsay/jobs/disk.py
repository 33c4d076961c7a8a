"""Disk cleanup: identify files that can be deleted without data loss.

Hearsay never deletes user-supplied files. For those folders, these jobs run every step except the deletion
and return the list. Files are deleted in place only in a `WorkingCopy`, which Hearsay creates itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnull, lit, when

from hearsay.functions.columns import sql
from hearsay.functions.names import BZIP2_SUFFIX, PUBLISHED_PREFIX, file_name
from hearsay.jobs.counters import CounterLog, Journal
from hearsay.jobs.repository import Repository
from hearsay.jobs.uploader import open_attempt_log
from hearsay.operators.inventory import BASE_URL, flag_tracked, object_url
from hearsay.operators.skew import salted_lookup
from hearsay.operators.uploads import verify_checksums
from hearsay.runtime import (
    checkpoint,
    checkpoint_and_count,
    create_literal_df,
    new_scratch_path,
)
from hearsay.sinks.files import copy_files
from hearsay.sinks.tables import CommitLog
from hearsay.sources.archives import with_sha256
from hearsay.sources.files import list_folder, spread
from hearsay.storage import Folder, create_file, read_chunks, resolve

POINTER_SUFFIX = ".url"


def release_files(
    files: DataFrame,
    bucket_objects: DataFrame,
    repository: Repository,
    base_url: str = BASE_URL,
    dry_run: bool = False,
) -> DataFrame:
    """Verify local files against the bucket and track those that match. Returns one row per file.

    A file is safe to delete if `kept_because` is null: the object at its `url` has the same size and checksum, and
    the repository tracks its path or object name. Missing entries are added (`newly_tracked`), except in a dry run.
    """
    checksum_results, num_checked = checkpoint_and_count(
        verify_checksums(files, bucket_objects)
    )
    tracked_paths = repository.paths()
    tracked_objects = tracked_paths.selectExpr(
        "tracked_path AS object_name", "true AS object_is_tracked"
    )
    checksum_results = flag_tracked(
        salted_lookup(checksum_results, tracked_objects, "object_name", num_checked),
        tracked_paths,
        "file_path",
        "is_tracked",
    )
    status_cols = sql(
        kept_because="nullif(coalesce(outcome, 'not_a_compressed_archive'), 'verified')",
        newly_tracked="outcome <=> 'verified' AND NOT is_tracked AND object_is_tracked IS NULL",
    )
    url = when(col("outcome") == "verified", object_url(base_url)).alias("url")
    local_files = (
        files.where("source IS NOT NULL")
        .select("file_path", "stored_bytes")
        .join(checksum_results, "file_path", "left")
    )
    plan = checkpoint(
        local_files.select(
            "file_path", "stored_bytes", "object_name", url, *status_cols
        )
    )
    if not dry_run:
        repository.track(
            plan.where("newly_tracked").selectExpr("object_name AS tracked_path", "url")
        )
    return plan


def _replace_with_pointer(location: str, url: str) -> None:
    """Replace a file with a URL pointer. The pointer is written first, so the task is safe to retry at any point."""
    filesystem, path = resolve(location)
    pointer_path = location.removesuffix(BZIP2_SUFFIX) + POINTER_SUFFIX
    content = f"{url}\n".encode()
    with suppress(FileNotFoundError):
        if not content.startswith(next(read_chunks(pointer_path), b"")):
            raise FileExistsError(f"{pointer_path} holds something else")
    with create_file(pointer_path) as file:
        file.write(content)
    with suppress(FileNotFoundError):
        filesystem.delete_file(path)


def _replace_batches_with_pointers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        errors = [None] * len(batch)
        for i, file in enumerate(batch.to_pylist()):
            try:
                _replace_with_pointer(file["source"], file["url"])
            except OSError as error:
                errors[i] = str(error)
        yield pa.record_batch(
            {"file_path": batch["file_path"], "error": pa.array(errors, pa.string())}
        )


class WorkingCopy:
    """A copy of a file set in a new scratch folder. Its files can be deleted once they are in the bucket."""

    def __init__(self, files: DataFrame):
        self._spark = files.sparkSession
        self.location = new_scratch_path(self._spark, "copy")
        self._made = copy_files(
            files.where("source IS NOT NULL").withColumn("compress", lit(False)),
            self.location,
        )

    def free(
        self,
        bucket_objects: DataFrame,
        repository: Repository,
        base_url: str = BASE_URL,
    ) -> DataFrame:
        """Replace each `NAME.gsp.bz2` that `release_files` marks as deletable with a `NAME.gsp.url` pointer file.

        Returns one row per copied file, based on re-reading the folder. A failed deletion is reported in
        `kept_because` and does not affect other files. Call again to process any remaining files.
        """
        plan = release_files(
            list_folder(self._spark, self.location),
            bucket_objects,
            repository,
            base_url,
        )
        copied_files = self._made.select("file_path", "source")
        to_delete = spread(
            copied_files.join(
                plan.where("kept_because IS NULL").select("file_path", "url"),
                "file_path",
            )
        )
        errors = checkpoint(
            to_delete.mapInArrow(
                _replace_batches_with_pointers, "file_path string, error string"
            )
        )

        remaining_files = list_folder(self._spark, self.location).withColumn(
            "unpack", lit(False)
        )
        remaining_checksums = with_sha256(
            remaining_files, "kept_sha256", decompressed="unpack"
        ).select("file_path", "kept_sha256")
        return (
            self._made.select("file_path", "stored_bytes")
            .join(
                plan.select("file_path", "newly_tracked", "kept_because"),
                "file_path",
                "left",
            )
            .join(errors, "file_path", "left")
            .join(checkpoint(remaining_checksums), "file_path", "left")
            .withColumn("dropped", isnull("kept_sha256"))
            .withColumn(
                "object_name", concat(lit(PUBLISHED_PREFIX), file_name("file_path"))
            )
            .select(
                "file_path",
                "dropped",
                *sql(
                    newly_tracked="newly_tracked IS TRUE",
                    freed_bytes="if(dropped, stored_bytes, 0)",
                ),
                when(col("dropped"), object_url(base_url)).alias("url"),
                "kept_sha256",
                *sql(kept_because="coalesce(kept_because, error)"),
            )
        )


def compact_logs(spark: SparkSession, folder: str) -> None:
    """Compact each log in `folder` into one commit so that reports open fewer files. The service must be stopped."""
    monitoring_logs = Journal(spark, folder)
    upload_logs = CounterLog(spark, f"{folder}/upload_counters"), open_attempt_log(
        spark, folder
    )
    for log in (monitoring_logs.counters, monitoring_logs.statuses, *upload_logs):
        log.compact()


def find_superseded_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `location` of superseded commits and archives in a folder and the tables directly under it.

    They are safe to delete once no job is reading an old version and every service has shut down cleanly.
    """
    root = Folder(spark, folder)
    names = [
        name
        for name in root.names()
        if f"{name}/" != PUBLISHED_PREFIX and not name.startswith("commit-")
    ]
    table_paths = [
        root.location,
        *(root.child(name).location for name in names if not name.startswith("_")),
    ]
    superseded = [
        (commit.location, "commit")
        for table_path in table_paths
        for commit in CommitLog(spark, table_path).superseded()
    ]
    superseded += [
        (root.child(name).location, "archives")
        for name in names
        if name.startswith("_superseded-")
    ]
    return create_literal_df(spark, superseded, "location string, kind string")
