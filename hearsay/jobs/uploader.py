"""Publish finished archives to the bucket."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    expr,
    isnotnull,
    lit,
    struct,
)

from hearsay.functions.columns import alias_columns, sql
from hearsay.functions.names import file_name
from hearsay.jobs.counters import CounterLog
from hearsay.jobs.repository import Repository
from hearsay.operators.inventory import BASE_URL, flag_tracked, list_objects, object_url
from hearsay.operators.lookups import (
    broadcast_if_small,
    single_partition_if_few_rows,
    single_partition_if_small_table,
    greatest,
    prefilter_for_join,
)
from hearsay.operators.numbering import number_bounded_rows
from hearsay.operators.uploads import find_pending_files
from hearsay.runtime import checkpoint_and_count, checkpoint_measuring
from hearsay.sinks.files import copy_files
from hearsay.sinks.tables import COMMIT_NO_COLUMN, AppendTable, Commit, KeyedTable
from hearsay.sources.files import FILE_VERSION_COLUMNS, has_inline_content
from hearsay.sources.tables import UPLOAD_ATTEMPTS
from hearsay.storage import Folder

logger = logging.getLogger(__name__)

# The bucket listing, plus the local source file of each object.
LISTING_SCHEMA = (
    "object_name string, size_bytes bigint, updated_ts timestamp, md5_hash string,"
    " source_path string, source_bytes bigint, source_modified_ts timestamp"
)
# Extends `UPLOAD_ATTEMPTS`. A failed attempt retains its source so that a streaming job can retry it.
ATTEMPT_SCHEMA = (
    f"{UPLOAD_ATTEMPTS.schema}, file_path string, action string, object_name string, modified_ts timestamp,"
    " object_bytes bigint, md5_hash string, replaced boolean, unsent_content binary, unsent_location string"
)
_PENDING_KEY = "uploader.pending_files"
_UNSENT_KEY = "uploader.unsent_files"


def open_attempt_log(spark: SparkSession, state_folder: str) -> AppendTable:
    return AppendTable(spark, f"{state_folder}/attempts", ATTEMPT_SCHEMA)


def _unsent_column(files: DataFrame) -> str:
    return "unsent_content" if has_inline_content(files) else "unsent_location"


def _drop_content(files: DataFrame) -> DataFrame:
    """Drop inline file content to keep it out of the planning joins, which need only metadata."""
    return files.drop("source") if has_inline_content(files) else files


def _join_sources(plan: DataFrame, planned_count: int, files: DataFrame) -> DataFrame:
    if not has_inline_content(files):
        return plan
    version_key = struct(*FILE_VERSION_COLUMNS).alias("version")
    keyed_plan = broadcast_if_small(plan.select("*", version_key), planned_count)
    return (
        files.select(version_key, "source").join(keyed_plan, "version").drop("version")
    )


def _find_unpublished_files(pending: DataFrame, listing: DataFrame) -> DataFrame:
    """Return pending files whose current version is unpublished; `replaced` flags those that overwrite an object."""
    existing_objects = listing.select(
        "object_name",
        "source_path",
        "source_bytes",
        "source_modified_ts",
        *sql(replaced="true"),
    )
    is_same_version = "source_path = file_path AND source_bytes = stored_bytes AND source_modified_ts = modified_ts"
    return (
        pending.join(existing_objects, "object_name", "left")
        .where(f"({is_same_version}) IS NOT TRUE")
        .fillna(False, "replaced")
    )


class Uploader:
    """Compresses and publishes pending files, and keeps the listing and the repository in sync.

    A run first writes the objects, then commits its attempts, and derives the other tables from that
    commit. The listing is updated last, and a file counts as published only once it is listed, so an
    interrupted run is recovered by the next one. Local files are never deleted.

    Upload reports read from `attempts`, and counter reports read from `counters`.
    """

    def __init__(
        self,
        spark: SparkSession,
        bucket_folder: str,
        state_folder: str,
        repository: Repository | None = None,
        base_url: str = BASE_URL,
    ):
        self.listing = KeyedTable(
            spark, f"{state_folder}/listing", LISTING_SCHEMA, ["object_name"]
        )
        self.attempts = open_attempt_log(spark, state_folder)
        self.counters = CounterLog(spark, f"{state_folder}/upload_counters")
        self._bucket = Folder(spark, bucket_folder).location
        self._repository = repository
        self._base_url = base_url
        self._last_attempt: tuple[Commit | None, int] = (None, 0)

    def seed(self, bucket_objects: DataFrame) -> Uploader:
        """Initialize the listing from the bucket's existing objects if it doesn't exist yet."""
        if not self.listing.log.newest():
            self.listing.append(list_objects(bucket_objects, zero_sizes=False))
        return self

    def upload(self, files: DataFrame, dry_run: bool = False) -> DataFrame:
        """Publish the pending files of an entire data folder, and return one row per attempted file.

        An uncompressed file fails if its compressed name already exists in the folder. A dry run writes
        nothing and returns the plan, with any failures known in advance in `error_text`.
        """
        existing_names = files.selectExpr(
            "file_path AS object_name", "true AS is_taken"
        )
        conflict_error = "if(action = 'compress' AND is_taken, object_name || ' exists already', NULL)"
        pending = find_pending_files(files)
        unpublished = _find_unpublished_files(
            _drop_content(pending), self.listing.current()
        )
        plan = unpublished.join(existing_names, "object_name", "left").withColumn(
            "error_text", expr(conflict_error)
        )
        if dry_run:
            return plan.select(
                "file_path",
                "action",
                "object_name",
                "stored_bytes",
                "replaced",
                "error_text",
            )
        return self._run(plan, pending, label=None)

    def upload_arrivals(
        self, new_files: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Publish newly arrived files and retry those that failed in the previous run.

        Files can arrive out of order, so an uncompressed file may be processed before its compressed
        counterpart appears. The compressed file therefore takes precedence regardless of arrival order.
        """
        pending = find_pending_files(
            new_files.unionByName(self._failed(_unsent_column(new_files)))
        )
        pending_metadata, pending_count = checkpoint_and_count(_drop_content(pending))
        existing_objects = self.listing.newest(
            prefilter_for_join(
                self.listing.read(), pending_metadata, pending_count, ["object_name"]
            )
        )
        preference_rank = "row_number() OVER (PARTITION BY object_name ORDER BY action = 'upload' DESC, modified_ts DESC)"
        plan = (
            _find_unpublished_files(pending_metadata, existing_objects)
            .where("action = 'upload' OR NOT source_path <=> object_name")
            .select("*", *sql(preference=preference_rank, error_text="string(NULL)"))
            .where("preference = 1")
        )
        return self._run(plan, pending, label)

    def upload_new(self, written_files: DataFrame | None) -> None:
        """Publish files just written under previously unused names, and retry those that failed in the previous run."""
        if written_files is not None or self.counters.gauges().get(_UNSENT_KEY):
            files = self._failed("unsent_location")
            if written_files is not None:
                files = files.unionByName(
                    written_files.selectExpr("*", "false AS is_link").select(
                        *files.columns
                    )
                )
            pending = find_pending_files(files)
            self._run(
                pending.select("*", *sql(replaced="false", error_text="string(NULL)")),
                pending,
                label=None,
            )

    def run_counts(self) -> DataFrame:
        """Return pending, uploaded and failed file counts for each run or batch with at least one attempt."""
        return (
            self.attempts.read()
            .groupBy("run_id")
            .agg(
                *sql(
                    pending="count(*)",
                    uploaded="count_if(succeeded)",
                    failed="count_if(NOT succeeded)",
                )
            )
        )

    def published(self) -> DataFrame:
        """Return the objects written by this uploader as a file set."""
        return (
            self.listing.current()
            .where("source_path IS NOT NULL")
            .select(
                *sql(file_path="object_name", stored_bytes="size_bytes"),
                self.object_location().alias("source"),
            )
        )

    def object_location(self) -> Column:
        return concat(lit(f"{self._bucket}/"), "object_name")

    def _failed(self, source_column: str) -> DataFrame:
        """Return the files that failed in the last run as a file set."""
        file_columns = sql(
            is_link="false", stored_bytes="size_bytes", source=source_column
        )
        return (
            self.attempts.read_newest()
            .where("NOT succeeded")
            .select("file_path", "modified_ts", *file_columns)
        )

    def _run(self, plan: DataFrame, files: DataFrame, label: str | None) -> DataFrame:
        previously_tracked = self._repository and self._repository.paths()
        if existing_commit := self.attempts.log.find(label):
            attempts = self._register(self.attempts.read([existing_commit]), label)
        else:
            plan, metrics = checkpoint_measuring(
                plan, pending=count("*"), largest=F.max("stored_bytes")
            )
            pending_count = metrics["pending"]
            logger.info("%d files are pending for %s", pending_count, self._bucket)
            attempts = self.attempts.read([])
            if pending_count:
                last_id = self._last_attempt_id()
                plan = number_bounded_rows(
                    single_partition_if_few_rows(plan, pending_count),
                    pending_count,
                    ["file_path"],
                    "attempt_id",
                    last_id,
                )
                attempts = self.attempts.append(
                    self._publish(plan, pending_count, metrics["largest"], files), label
                )
                self._last_attempt = self.attempts.log.newest(), last_id + pending_count
                self._register(attempts, label)
            elif self.counters.gauges().get(_PENDING_KEY):
                self.counters.add({}, {_PENDING_KEY: 0, _UNSENT_KEY: 0})
        report = attempts.drop("unsent_content", "unsent_location", COMMIT_NO_COLUMN)
        return (
            flag_tracked(report, previously_tracked, "object_name", "was_tracked")
            if self._repository
            else report
        )

    def _last_attempt_id(self) -> int:
        """Return the last attempt id, refreshing the cached value only if another writer made the latest commit."""
        if (latest_commit := self.attempts.log.newest()) != self._last_attempt[0]:
            self._last_attempt = (
                latest_commit,
                greatest(self.attempts.read([latest_commit]), "attempt_id") or 0,
            )
        return self._last_attempt[1]

    def _publish(
        self,
        plan: DataFrame,
        planned_count: int,
        max_file_bytes: int | None,
        files: DataFrame,
    ) -> DataFrame:
        """Upload the planned files that have no error yet, and return all attempts.

        Attempt metadata is passed through the copy as a struct column, which avoids joining the results back.
        """
        attempt_columns = [
            "attempt_id",
            "action",
            "object_name",
            "replaced",
            *FILE_VERSION_COLUMNS,
        ]
        if not has_inline_content(files):
            attempt_columns.append("source")
        target_columns = sql(file_path="object_name", compress="action = 'compress'")
        to_upload = _join_sources(
            plan.where("error_text IS NULL"), planned_count, files
        )
        copy_plan = to_upload.select(
            struct(*attempt_columns).alias("attempt"),
            *target_columns,
            "stored_bytes",
            "source",
        )
        copy_results = copy_files(
            copy_plan, self._bucket, keep_going=True, largest=max_file_bytes
        )
        attempted = copy_results.select(
            "attempt.*",
            "md5_hash",
            *sql(object_bytes="stored_bytes", error_text="error"),
        )
        rejected = plan.where("error_text IS NOT NULL").select(
            *attempt_columns, "error_text"
        )

        latest_commit = self.attempts.log.newest()
        attempts = single_partition_if_few_rows(
            attempted.unionByName(rejected, allowMissingColumns=True), planned_count
        ).withColumns(
            {
                "run_id": lit(latest_commit.number + 1 if latest_commit else 1),
                "attempt_ts": current_timestamp(),
                "file_name": file_name("file_path"),
                "size_bytes": col("stored_bytes"),
                "succeeded": isnotnull("object_bytes"),
                "error_text": coalesce("error_text", lit("")),
            }
        )
        if has_inline_content(files):
            failed = _join_sources(
                attempts.where("NOT succeeded"), planned_count, files
            )
            attempts = attempts.where("succeeded").unionByName(
                failed, allowMissingColumns=True
            )
        return attempts.withColumn(
            _unsent_column(files), expr("if(succeeded, NULL, source)")
        )

    def _register(self, attempts: DataFrame, label: str | None) -> DataFrame:
        """Update the counters, repository and listing from committed attempts, and return the attempts."""
        attempt_count, failed_count = (
            single_partition_if_small_table(attempts)
            .selectExpr("count(*)", "count_if(NOT succeeded)")
            .first()
        )
        increments = {
            "uploader.files_uploaded": attempt_count - failed_count,
            "uploader.upload_failures": failed_count,
        }
        self.counters.add(
            increments, {_PENDING_KEY: attempt_count, _UNSENT_KEY: failed_count}, label
        )
        uploaded = attempts.where("succeeded")
        if self._repository:
            tracking_columns = alias_columns(
                tracked_path=col("object_name"), url=object_url(self._base_url)
            )
            self._repository.track(uploaded.select(*tracking_columns), label)
        listing_columns = sql(
            size_bytes="object_bytes",
            updated_ts="attempt_ts",
            source_path="file_path",
            source_bytes="size_bytes",
            source_modified_ts="modified_ts",
        )
        self.listing.upsert(
            uploaded.select("object_name", "md5_hash", *listing_columns), label
        )
        return attempts
