"""Export messages for downstream consumers as daily archives, shards, extracts and decoded tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearsay.archive_format import load_archives, save_archives
from hearsay.functions.binary import byte_count
from hearsay.functions.clock import Rotation, as_utc
from hearsay.functions.columns import sql
from hearsay.functions.messages import CHANNEL_ANNOUNCEMENT, CHANNEL_UPDATE, has_type
from hearsay.functions.names import archive_name, zero_pad
from hearsay.jobs.maintenance import DAMAGE_SCHEMA
from hearsay.operators import channels
from hearsay.operators.dedup import deduplicate_messages
from hearsay.operators.messages import normalise
from hearsay.operators.records import filter_files_by_time, get_first_occurrences
from hearsay.operators.rotation import assign_shards
from hearsay.runtime import checkpoint, materialize_to_parquet, write_table
from hearsay.sinks.archives import pack_records, write_archives
from hearsay.sinks.tables import AppendTable
from hearsay.sources.archives import select_damaged_files, read_records
from hearsay.sources.files import list_folder
from hearsay.storage import Folder

CURRENT_SHARDS_DIR = "current"
DAMAGE_REPORT_DIR = "damaged"
_DECODERS = {
    CHANNEL_ANNOUNCEMENT: (channels.CHANNEL, channels.decode_announcements),
    CHANNEL_UPDATE: (channels.UPDATE, channels.decode_updates),
}


def export_daily(feed: DataFrame, folder: str, compressed: bool = False) -> DataFrame:
    """Write the feed's distinct messages as one archive per day, and return the files."""
    deduplicated = deduplicate_messages(normalise(feed), ["payload"])
    name = archive_name("arrival_ts", Rotation.DAILY, compressed)
    records = deduplicated.select(
        name.alias("file_path"), "first_seq", *sql(record="payload")
    )
    return write_archives(records, folder, ["first_seq"])


def export_shards(feed: DataFrame, folder: str, shards: int = 8) -> DataFrame:
    """Write each day's distinct messages as compressed shards of similar size, and return the files.

    Each run publishes all its files at once to the `current/` subfolder. The previous run's shards are moved
    to a hidden folder, so readers never see a mix of old and new shards, even if that run wrote more of them.
    """
    deduplicated = deduplicate_messages(normalise(feed), ["payload"]).withColumn(
        "payload_bytes", byte_count("payload")
    )
    part = zero_pad(col("shard"), max(3, len(str(shards - 1))))
    name = archive_name("arrival_ts", Rotation.DAILY, compressed=True, part=part)
    records = assign_shards(deduplicated, shards).select(
        name.alias("file_path"), "first_seq", *sql(record="payload")
    )
    target = Folder(feed.sparkSession, folder)
    with target.staging() as staging:
        save_archives(pack_records(records, ["first_seq"]), staging)
        target.supersede(staging, CURRENT_SHARDS_DIR)
    return list_folder(feed.sparkSession, target.child(CURRENT_SHARDS_DIR).location)


def export_replay(
    spark: SparkSession,
    source_folder: str,
    folder: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Apply `build_replay_sequence` to a folder's archives, write compressed archives and return their records.

    Reading the output in file name order yields the replay sequence. Any previous export is overwritten.
    If `start` or `end` is given, only source files whose name timestamp is in that range are opened. Damaged
    files contribute their readable records and are listed in the `damaged/` table.
    """
    outer, inner = sorted(
        (f"{Folder(spark, path).location}/" for path in (source_folder, folder)),
        key=len,
    )
    if inner.startswith(outer):
        raise ValueError("the export and its sources must not lie inside each other")
    time_bounds = {
        name: bound.isoformat()
        for name, bound in (("start", start), ("end", end))
        if bound
    }
    scan, _ = materialize_to_parquet(
        load_archives(spark, source_folder, damaged="report", **time_bounds)
    )
    sequence = channels.build_replay_sequence(
        scan.selectExpr("record AS payload")
    ).orderBy(*channels.REPLAY_ORDER)
    save_archives(sequence.selectExpr("payload AS record"), folder, mode="overwrite")
    AppendTable(spark, f"{folder}/{DAMAGE_REPORT_DIR}", DAMAGE_SCHEMA).replace(
        select_damaged_files(scan)
    )
    return load_archives(spark, folder, damaged="fail")


def extract_range(
    spark: SparkSession,
    folder: str,
    start: datetime,
    end: datetime,
    type_name: str,
    path: str,
) -> DataFrame:
    """Write a table of the distinct records of one type, from archives whose name timestamp is in [`start`, `end`).

    The filter is pushed down to the source, so files outside the range are never opened.
    """
    in_range = (col("name_time") >= as_utc(start)) & (col("name_time") < as_utc(end))
    return _extract_distinct_records(
        load_archives(spark, folder, prune=True).where(in_range), type_name, path
    )


def extract_range_from_files(
    files: DataFrame, start: datetime, end: datetime, type_name: str, path: str
) -> DataFrame:
    """Like `extract_range`, but for a file set, such as one stored in a table."""
    return _extract_distinct_records(
        read_records(filter_files_by_time(files, start, end)), type_name, path
    )


def _extract_distinct_records(
    records: DataFrame, type_name: str, path: str
) -> DataFrame:
    matching_records = records.where(has_type("record", type_name))
    return write_table(
        get_first_occurrences(matching_records, ["record"]).drop("is_undated"), path
    )


def snapshot_network(files: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the channel network at `as_of`. Archives that start later are never opened."""
    records = read_records(filter_files_by_time(files, None, as_of))
    return channels.get_network_snapshot(records.selectExpr("record AS payload"), as_of)


def export_decoded(feed: DataFrame, type_name: str, folder: str) -> DataFrame:
    """Decode the feed's distinct messages of one type, write them to `decoded/` and return that table.

    Truncated messages that are too short to decode are quarantined in `cut/`.
    """
    layout, decode = _DECODERS[type_name]
    matching_messages = normalise(feed).where(has_type("payload", type_name))
    deduplicated = checkpoint(deduplicate_messages(matching_messages, ["payload"]))
    write_table(deduplicated.where(~layout.is_whole), f"{folder}/cut")
    return write_table(decode(deduplicated), f"{folder}/decoded")
