"""The collector's tables, with explicit schemas for batch and streaming reads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    name: str
    schema: str

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from a Parquet file or directory."""
        return spark.read.schema(self.schema).parquet(str(path))

    def path(self, tables_dir: str) -> str:
        """Return the table's path in a directory that stores each table as `NAME.parquet`."""
        return f"{tables_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, tables_dir: str) -> DataFrame:
        return self.read(spark, self.path(tables_dir))

    def stream(
        self, spark: SparkSession, path: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream of the Parquet files that arrive anywhere under `path`."""
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.parquet(str(path))


# Deliveries from the upstream broker. `seq` is the arrival order; rows with the same `seq` are duplicates.
FEED = Table(
    "feed_messages",
    "seq bigint, arrival_ts timestamp, sent_ts timestamp,"
    " headers array<struct<header_name: string, header_value: string>>, body binary",
)
# The distinct payloads seen so far.
SEEN_MESSAGES = Table("seen_messages", "message_id bigint, payload binary")
# A data directory stored as a table. The content is null for files that aren't available locally.
ARCHIVE_FILES = Table(
    "archive_files",
    "file_path string, is_link boolean, modified_ts timestamp, file_content binary",
)
BUCKET_OBJECTS = Table(
    "bucket_objects",
    "object_name string, size_bytes bigint, updated_ts timestamp, md5_hash string",
)
# The raw lines of the repository's file listing.
TRACKED_LINES = Table("tracked_lines", "line_no bigint, line_text string")
ADD_REQUESTS = Table("add_requests", "request_id bigint, requested_name string")
UPLOAD_ATTEMPTS = Table(
    "upload_attempts",
    "attempt_id bigint, run_id bigint, attempt_ts timestamp, file_name string, size_bytes bigint,"
    " succeeded boolean, error_text string",
)
# Counter updates for each process, applied in `op_seq` order. Rows with the same `op_seq` are duplicates.
METRIC_OPS = Table(
    "metric_ops",
    "op_seq bigint, process_id bigint, op_ts timestamp, metric_key string, op_kind string,"
    " num_value double, text_value string",
)
# Status changes and handled messages for each service, ordered by `op_seq` as in `METRIC_OPS`.
STATUS_OPS = Table(
    "status_ops",
    "op_seq bigint, process_id bigint, op_ts timestamp, service string, op_kind string,"
    " new_status string, error_text string",
)
REPOSITORY_REPORTS = Table(
    "repository_reports",
    "report_id bigint, process_id bigint, report_ts timestamp, report_text string",
)
