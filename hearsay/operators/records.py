"""Query records across multiple archives.

`records` is the output of `read_records`. Archive order sorts by file name timestamp (undated files last),
then path, then record number.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, struct

from hearsay.functions.binary import byte_count, digest, sha256_hex, to_hex
from hearsay.functions.clock import as_utc
from hearsay.functions.columns import alias_columns, sql
from hearsay.functions.framing import framed_bytes
from hearsay.functions.messages import message_type
from hearsay.functions.names import name_time
from hearsay.operators.messages import normalise

ARCHIVE_ORDER = ("is_undated", "name_time", "file_path", "record_no")


def filter_files_by_time(
    files: DataFrame, start: datetime | None, end: datetime
) -> DataFrame:
    """Return the files whose file name timestamp is at or after `start` and before `end`."""
    file_ts = name_time("file_path")
    before_end = files.where(file_ts < as_utc(end))
    return before_end if start is None else before_end.where(file_ts >= as_utc(start))


def describe_records(records: DataFrame) -> DataFrame:
    """Return the position, length, hash and message type of each archive record, including oversized ones."""
    metadata_cols = alias_columns(
        record_bytes=coalesce("oversized.record_bytes", byte_count("record")),
        record_sha256=coalesce("oversized.record_sha256", sha256_hex("record")),
        message_type=message_type("opening"),
    )
    with_leading_bytes = records.withColumn(
        "opening", coalesce("record", "oversized.opening")
    )
    return with_leading_bytes.select(
        "file_path", "record_no", "byte_offset", *metadata_cols, "name_time"
    )


def get_first_occurrences(records: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group, with the `ARCHIVE_ORDER` columns of its earliest record and an `occurrences` count."""
    return (
        records.withColumn("is_undated", isnull("name_time"))
        .groupBy(*group_cols)
        .agg(
            *alias_columns(first=F.min(struct(*ARCHIVE_ORDER)), occurrences=count("*"))
        )
        .select(*group_cols, "first.*", "occurrences")
    )


def get_archived_payloads(records: DataFrame) -> DataFrame:
    """Return the distinct payloads after validating and unwrapping the records like feed bodies."""
    messages = normalise(records.withColumnRenamed("record", "body"))
    return get_first_occurrences(messages, ["payload"]).withColumn(
        "digest", digest("payload")
    )


def find_duplicate_records(records: DataFrame) -> DataFrame:
    """Return the records archived more than once, with the bytes wasted by their duplicates."""
    return (
        records.groupBy(
            *alias_columns(digest=digest("record"), record_bytes=byte_count("record")),
            "file_path",
        )
        .count()
        .groupBy("digest", "record_bytes")
        .agg(
            *sql(
                occurrences="sum(count)",
                files="count(*)",
                first_file="min(file_path)",
                last_file="max(file_path)",
            )
        )
        .where("occurrences > 1")
        .select(
            to_hex("digest").alias("record_sha256"),
            "occurrences",
            "files",
            "first_file",
            "last_file",
            (framed_bytes("record_bytes") * expr("occurrences - 1")).alias(
                "wasted_bytes"
            ),
        )
    )


def diff_store_and_archives(
    stored_messages: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the messages present only in the store or only in the archives."""
    stored = stored_messages.select(
        *alias_columns(digest=digest("payload"), message_bytes=byte_count("payload")),
        "message_id",
    )
    archived = records.select(
        *alias_columns(digest=digest("record"), message_bytes=byte_count("record")),
        "file_path",
    )
    return (
        stored.unionByName(archived, allowMissingColumns=True)
        .groupBy("digest", "message_bytes")
        .agg(*sql(message_id="min(message_id)", first_file="min(file_path)"))
        .where("message_id IS NULL OR first_file IS NULL")
        .select(
            to_hex("digest").alias("message_sha256"),
            "message_bytes",
            *sql(state="if(first_file IS NULL, 'not_archived', 'not_stored')"),
            "message_id",
            "first_file",
        )
    )


def find_unarchived(stored_messages: DataFrame, records: DataFrame) -> DataFrame:
    """Return the stored messages whose payload isn't in any archive."""
    archived_digests = records.select(digest("record").alias("archived")).distinct()
    return stored_messages.join(
        archived_digests, digest("payload") == col("archived"), "left_anti"
    )


def summarise_daily_contents(loaded_records: DataFrame) -> DataFrame:
    """Count files, records and bytes per `name_day` and `message_type` in a loaded record table."""
    return (
        loaded_records.withColumns(
            {"digest": digest("record"), "size": byte_count("record")}
        )
        .groupBy("name_day", "message_type")
        .agg(
            *sql(
                files="count(DISTINCT file_path)",
                records="count(*)",
                distinct_records="count(DISTINCT digest)",
                record_bytes="sum(size)",
            )
        )
    )
