"""Plans for bucket inventory, repository tracking and uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, when

from hearsay.functions.names import file_name
from hearsay.jobs.backlog import TableBackedFolder, drain_backlog
from hearsay.jobs.disk import WorkingCopy
from hearsay.jobs.maintenance import scan_bucket
from hearsay.jobs.repository import Repository, track_missing, track_requested
from hearsay.jobs.uploader import Uploader
from hearsay.operators import inventory, uploads
from hearsay.runtime import new_scratch_path, write_table
from hearsay.sinks.files import copy_files
from hearsay.sources.archives import with_sha256
from hearsay.sources.files import load_files
from hearsay.sources.tables import (
    ADD_REQUESTS,
    ARCHIVE_FILES,
    BUCKET_OBJECTS,
    REPOSITORY_REPORTS,
    SEEN_MESSAGES,
    TRACKED_LINES,
    UPLOAD_ATTEMPTS,
)
from hearsay.storage import Folder


def _load_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.list_objects(BUCKET_OBJECTS.load(spark, tables_dir))


def _repository(spark: SparkSession, tables_dir: str) -> Repository:
    return Repository(
        spark,
        new_scratch_path(spark, "repository"),
        TRACKED_LINES.load(spark, tables_dir),
    )


def parse_tracked_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the repository's text listing into distinct tracked paths."""
    return inventory.parse_listing(TRACKED_LINES.load(spark, tables_dir))


def parse_repository_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the file count and size from the repository's summary reports."""
    return inventory.parse_reports(
        REPOSITORY_REPORTS.load(spark, tables_dir).select("report_id", "report_text")
    )


def syncer_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each process's latest repository summary, with current counts of local and remote-only files."""
    location_stats = repository_location_stats(spark, tables_dir)
    return inventory.get_syncer_status(
        REPOSITORY_REPORTS.load(spark, tables_dir), location_stats
    )


def sync_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how much of the bucket the repository tracks."""
    return inventory.compute_sync_status(
        _load_objects(spark, tables_dir), parse_tracked_listing(spark, tables_dir)
    )


def reconcile_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each path exists in the bucket, the repository or both."""
    return inventory.reconcile_paths(
        _load_objects(spark, tables_dir), parse_tracked_listing(spark, tables_dir)
    )


def reconcile_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the bucket and repository by file name, so files in year directories aren't reported as missing."""
    return inventory.reconcile_file_names(
        _load_objects(spark, tables_dir), parse_tracked_listing(spark, tables_dir)
    )


def list_missing_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List untracked objects, ordered by name with the newest first."""
    return inventory.find_missing_objects(
        _load_objects(spark, tables_dir), parse_tracked_listing(spark, tables_dir)
    )


def list_latest_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the 50 newest objects by name, with the total count and size of all objects."""
    return inventory.get_latest_objects(_load_objects(spark, tables_dir))


def browse_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the public catalogue of objects with their size, link, short hash and tracking state."""
    return inventory.build_catalogue(
        _load_objects(spark, tables_dir), parse_tracked_listing(spark, tables_dir)
    )


def track_missing_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register untracked objects that meet the size threshold by URL, in a copy of the repository's paths."""
    return track_missing(
        BUCKET_OBJECTS.load(spark, tables_dir), _repository(spark, tables_dir)
    )


def track_requested_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the objects requested by operators, and report any names that don't exist."""
    requests = ADD_REQUESTS.load(spark, tables_dir)
    return track_requested(
        requests, BUCKET_OBJECTS.load(spark, tables_dir), _repository(spark, tables_dir)
    )


def repository_location_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count local and remote-only tracked files."""
    tracked_paths = parse_tracked_listing(spark, tables_dir)
    return inventory.compute_location_stats(
        tracked_paths,
        load_files(spark, tables_dir),
        BUCKET_OBJECTS.load(spark, tables_dir),
    )


def archive_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find ranges of consecutive hours with no usable archive in the bucket."""
    return inventory.find_coverage_gaps(_load_objects(spark, tables_dir))


def storage_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the bucket's daily growth and how much of it is untracked."""
    return inventory.compute_storage_growth(
        _load_objects(spark, tables_dir), parse_tracked_listing(spark, tables_dir)
    )


def verify_object_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verify local compressed archives against the bucket's sizes and checksums before local deletion."""
    return uploads.verify_checksums(
        load_files(spark, tables_dir), BUCKET_OBJECTS.load(spark, tables_dir)
    )


def plan_local_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List local archives that are safe to delete because they are tracked and match their bucket objects."""
    checksum_results = verify_object_checksums(spark, tables_dir)
    return uploads.find_droppable_copies(
        checksum_results, parse_tracked_listing(spark, tables_dir)
    )


def free_local_disk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track uploaded archives, then replace them with pointers, in an on-disk copy of the data directory."""
    working_copy = WorkingCopy(load_files(spark, tables_dir))
    report = working_copy.free(
        BUCKET_OBJECTS.load(spark, tables_dir), _repository(spark, tables_dir)
    )
    return write_table(report, new_scratch_path(spark, "freed")).drop("kept_because")


def trace_stored_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace each stored message through the archives, bucket and repository to find the last stage it reached."""
    bucket_objects = BUCKET_OBJECTS.load(spark, tables_dir)
    tracked_paths = parse_tracked_listing(spark, tables_dir)
    return uploads.trace_messages(
        SEEN_MESSAGES.load(spark, tables_dir),
        load_files(spark, tables_dir),
        bucket_objects,
        tracked_paths,
    )


def plan_pending_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview which files the uploader would compress and upload."""
    return uploads.build_upload_plan(load_files(spark, tables_dir))


def upload_pending_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the uploader once against a new bucket directory, and checksum each uploaded object."""
    scratch_dir = new_scratch_path(spark, "uploader")
    uploader = Uploader(
        spark, f"{scratch_dir}/bucket", scratch_dir, _repository(spark, tables_dir)
    )
    attempts = uploader.seed(BUCKET_OBJECTS.load(spark, tables_dir)).upload(
        load_files(spark, tables_dir)
    )
    objects = attempts.withColumns(
        {
            "source": when(col("succeeded"), uploader.object_location()),
            "was_plain": expr("action = 'compress'"),
        }
    )
    return with_sha256(objects, "readback_sha256", decompressed="was_plain").selectExpr(
        "file_path",
        "action",
        "succeeded",
        "size_bytes AS source_bytes",
        "if(succeeded, object_name, NULL) AS object_name",
        "object_bytes",
        "readback_sha256",
        "if(succeeded, replaced, NULL) AS replaced",
        "if(succeeded, NOT was_tracked, NULL) AS newly_tracked",
    )


def drain_upload_backlog(
    spark: SparkSession, tables_dir: str, runs: int = 3, outage_runs: int = 1
) -> DataFrame:
    """Simulate a bucket outage on a copy of the data directory, and return all attempts from the uploader's log."""
    scratch_dir = new_scratch_path(spark, "backlog")
    data_folder = TableBackedFolder(spark, f"{scratch_dir}/data").seed(
        ARCHIVE_FILES.load(spark, tables_dir)
    )
    repository = Repository(spark, f"{scratch_dir}/repository")
    # Simulate the outage by nesting the bucket path under a regular file, so that every write fails.
    Folder(spark, scratch_dir).touch("outage")
    for run in range(runs):
        bucket_dir = (
            f"{scratch_dir}/outage/bucket"
            if run < outage_runs
            else f"{scratch_dir}/bucket"
        )
        drain_backlog(
            data_folder,
            uploader := Uploader(spark, bucket_dir, scratch_dir, repository),
        )
    attempts = uploader.attempts.read()
    run_statuses = uploads.summarise_runs(attempts).selectExpr(
        "run_id", "status_text AS run_status_text"
    )
    return attempts.join(broadcast(run_statuses), "run_id").select(
        "run_id",
        "file_name",
        "attempt_id",
        "succeeded",
        "error_text",
        "run_status_text",
    )


def scan_bucket_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the locally available files into a bucket directory, and list each object with its size and checksum."""
    scratch_dir = new_scratch_path(spark, "inventory")
    local_files = (
        load_files(spark, tables_dir)
        .where("source IS NOT NULL")
        .withColumn("compress", lit(False))
    )
    copy_files(local_files, f"{scratch_dir}/bucket")
    listing = scan_bucket(spark, f"{scratch_dir}/bucket", f"{scratch_dir}/listing")
    named_listing = listing.withColumn("file_name", file_name("object_name"))
    return named_listing.select(
        "object_name", "file_name", "size_bytes", "md5_hash", "updated_ts"
    )


def upload_run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise each uploader run, and write the failed attempts and their errors to a table."""
    attempts = UPLOAD_ATTEMPTS.load(spark, tables_dir)
    write_table(
        uploads.get_failed_attempts(attempts), new_scratch_path(spark, "failures")
    )
    return uploads.summarise_runs(attempts)


def upload_retry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile each archive's upload attempts with the bucket to find stuck uploads and missing objects."""
    return uploads.build_retry_history(
        UPLOAD_ATTEMPTS.load(spark, tables_dir), BUCKET_OBJECTS.load(spark, tables_dir)
    )
