"""Read archive files as DataFrames. Corruption is reported in the file's verdict instead of failing the job.

The verdict is the first error encountered: `bad_compression`, `bad_header`, `bad_length` (a length prefix
that is not minimally encoded) or `truncated`; otherwise it is `ok`. The first two yield no records, and the
other two yield the complete records before the error. A record of about 2 GiB or more is valid and is counted
by an audit, but does not fit in a column: a scan returns the file's other records with the verdict
`oversized_record`. The format in `hearsay.archive_format` emits a row with its length and hash.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    assert_true,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    md5,
    unhex,
)
from pyspark.sql.types import StructType

from hearsay.functions.names import is_archive_path, name_time
from hearsay.sources.archive_walk import (
    BAD_COMPRESSION,
    OK,
    OVERSIZED,
    ArchiveScanner,
    decompress,
    prepend_constant_columns,
)
from hearsay.sources.files import has_inline_content, list_folder, spread
from hearsay.storage import read_chunks

SCAN_SCHEMA = "file_path string, name_time timestamp, verdict string, record_no bigint, byte_offset bigint, record binary"
AUDIT_SCHEMA = (
    "verdict string, records bigint, record_bytes bigint, archive_bytes bigint, unread_bytes bigint,"
    " content_sha256 string"
)
_AUDIT_ARROW_SCHEMA = pa.schema(
    {
        "verdict": pa.string(),
        "records": pa.int64(),
        "record_bytes": pa.int64(),
        "archive_bytes": pa.int64(),
        "unread_bytes": pa.int64(),
        "content_sha256": pa.string(),
    }
)
_NULL_RECORD_BATCH = pa.RecordBatch.from_pylist(
    [{}],
    pa.schema(
        {"record_no": pa.int64(), "byte_offset": pa.int64(), "record": pa.binary()}
    ),
)


def filter_archive_files(files_df: DataFrame) -> DataFrame:
    """Filter a file set to the locally available archives and add `name_time`.

    Apply path or time filters here, before reading: pruned files are never opened.
    """
    archives_df = files_df.where(
        isnotnull("source") & is_archive_path(col("file_path"))
    )
    return archives_df.withColumn("name_time", name_time("file_path"))


def _scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield `SCAN_SCHEMA` batches for input batches of `file_path`, `name_time` and `source`."""
    for batch in batches:
        for path, timestamp, source in zip(
            batch["file_path"], batch["name_time"], batch["source"]
        ):
            scanner = ArchiveScanner(path.as_py(), source.as_py())
            blocks = scanner.verified_blocks()
            verdict = OVERSIZED if scanner.oversized else scanner.verdict
            file_metadata = {
                "file_path": path,
                "name_time": timestamp,
                "verdict": pa.scalar(verdict),
            }
            for block in blocks:
                yield prepend_constant_columns(file_metadata, block)
            if verdict != OK:
                yield prepend_constant_columns(file_metadata, _NULL_RECORD_BATCH)


def scan_archives(files_df: DataFrame) -> DataFrame:
    """Scan each archive once, returning one row per record plus one null-record row per damaged file.

    Use `select_records` and `select_damaged_files` to separate the two kinds of row.
    """
    archives_df = filter_archive_files(files_df).select(
        "file_path", "name_time", "source"
    )
    return spread(archives_df).mapInArrow(_scan_batches, SCAN_SCHEMA)


def select_records(scan_df: DataFrame) -> DataFrame:
    return scan_df.where("record_no IS NOT NULL")


def select_damaged_files(scan_df: DataFrame) -> DataFrame:
    return scan_df.where("record_no IS NULL").select("file_path", "verdict")


def read_records(files_df: DataFrame, strict: bool = False) -> DataFrame:
    """Read the raw records. A damaged file yields those before its first error, or fails the read if `strict`."""
    scan_df = scan_archives(files_df)
    if strict:
        error_message = concat_ws(" ", lit("damaged archive:"), "file_path", "verdict")
        return scan_df.where(isnull(assert_true(col("verdict") == OK, error_message)))
    return select_records(scan_df)


def read_folder(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read the records of all archives under a directory."""
    return read_records(list_folder(spark, path), strict)


def audit_file(file_path: str, source: bytes | str) -> dict:
    """Compute the `AUDIT_SCHEMA` values for one archive. Runs inside a task."""
    scanner = ArchiveScanner(file_path, source)
    for _ in scanner.blocks():
        pass
    result = {
        "verdict": scanner.verdict,
        "records": scanner.records,
        "record_bytes": scanner.record_bytes,
    }
    if scanner.verdict != BAD_COMPRESSION:
        result["archive_bytes"] = scanner.archive_bytes
        result["unread_bytes"] = scanner.archive_bytes - scanner.intact_bytes
        result["content_sha256"] = scanner.content_hash.hexdigest()
    return result


def _audit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        audits = [
            audit_file(path.as_py(), source.as_py())
            for path, source in zip(batch["file_path"], batch["source"])
        ]
        file_batch = batch.drop_columns("source")
        audit_batch = pa.RecordBatch.from_pylist(audits, _AUDIT_ARROW_SCHEMA)
        yield pa.record_batch(
            [*file_batch.columns, *audit_batch.columns],
            [*file_batch.column_names, *audit_batch.column_names],
        )


def audit_archives(files_df: DataFrame) -> DataFrame:
    """Return one row per archive, with `source` dropped and the `AUDIT_SCHEMA` columns added.

    `archive_bytes`, `unread_bytes` and `content_sha256` describe the uncompressed content, and are
    null if decompression fails. Record data never leaves the task that reads the file.
    """
    archives_df = spread(filter_archive_files(files_df))
    schema = StructType(
        [*archives_df.drop("source").schema, *StructType.fromDDL(AUDIT_SCHEMA)]
    )
    return archives_df.mapInArrow(_audit_batches, schema)


def _hash_file(source: bytes | str, algorithm: str, decompressed: bool) -> bytes:
    checksum = hashlib.new(algorithm, usedforsecurity=False)
    chunks = read_chunks(source)
    for chunk in decompress(chunks) if decompressed else chunks:
        checksum.update(chunk)
    return checksum.digest()


def with_md5(files_df: DataFrame, output_col: str) -> DataFrame:
    """Add the base64-encoded MD5 of the stored bytes, matching the format of object store listings."""
    if has_inline_content(files_df):
        return files_df.withColumn(output_col, F.base64(unhex(md5("source"))))

    @arrow_udf("string")
    def stream_md5(sources: pa.Array) -> pa.Array:
        hashes = [
            source and base64.b64encode(_hash_file(source, "md5", False))
            for source in sources.to_pylist()
        ]
        return pa.array(hashes, pa.string())

    return spread(files_df).withColumn(output_col, stream_md5("source"))


def with_sha256(files_df: DataFrame, output_col: str, decompressed: str) -> DataFrame:
    """Add the hex SHA-256 of files referenced by location.

    Files are bzip2-decompressed before hashing where the column named by `decompressed` is true.
    """

    @arrow_udf("string")
    def stream_sha256(sources: pa.Array, decompress_flags: pa.Array) -> pa.Array:
        pairs = zip(sources.to_pylist(), decompress_flags.to_pylist())
        return pa.array(
            [
                source and _hash_file(source, "sha256", flag).hex()
                for source, flag in pairs
            ],
            pa.string(),
        )

    return spread(files_df).withColumn(
        output_col, stream_sha256("source", decompressed)
    )
