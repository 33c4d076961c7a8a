"""Store web pages as WARC records in seekable Zstandard bundles.

Records are grouped into independently compressed frames, and each bundle ends with a seek table in
the Zstandard seekable format. Any Zstandard tool can decompress a bundle to a plain WARC file. A
Parquet index maps each record id to its bundle, frame and offset within the frame, so reading a
record decompresses only one frame.

Bundles are content-addressed and belong to the archive only once the index references them, so
failed or retried tasks are safe.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import lru_cache
from itertools import accumulate
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from hearsay.functions.columns import sql
from hearsay.llm.corpus import NULL_ID_SENTINEL, Materializer, materialise, workspace
from hearsay.operators.lookups import broadcast_if_small
from hearsay.operators.skew import salted_lookup
from hearsay.runtime import get_parallelism, write_table
from hearsay.storage import Folder, create_file, move_file, resolve

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 64 << 20
MIN_REVISIT_BYTES = 100
_FRAMES_PER_READ = 8
_BATCH_BYTES = 4 << 20

# The seek table is a skippable frame holding each frame's compressed and uncompressed size, followed by
# a footer with the frame count, flags and a magic number.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_PAIR, _FOOTER = "<II", "<IBI"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

INDEX_SCHEMA = pa.schema(
    {"record_id": pa.string(), "page_id": pa.int64(), "bundle": pa.string()}
    | dict.fromkeys(("frame", "offset", "length"), pa.int64())
)
RECORDS_SCHEMA = pa.schema(
    dict.fromkeys(("record_id", "record_type", "url", "refers_to_record"), pa.string())
    | {"page_id": pa.int64(), "payload": pa.binary()}
)

Label = TypeVar("Label")


def build_seek_table(frame_sizes: list[tuple[int, int]]) -> bytes:
    """Build a bundle's trailing seek table from the (compressed, uncompressed) size of each frame."""
    entries = b"".join(struct.pack(_PAIR, *pair) for pair in frame_sizes)
    content = entries + struct.pack(_FOOTER, len(frame_sizes), 0, _SEEKABLE_MAGIC)
    return struct.pack(_PAIR, _SKIPPABLE_MAGIC, len(content)) + content


class BundleReader:
    """Provides random access to a bundle's frames using its seek table."""

    def __init__(self, location: str):
        filesystem, path = resolve(location)
        self._file = filesystem.open_input_file(path)
        footer_offset = self._file.size() - struct.calcsize(_FOOTER)
        num_frames, flags, magic = struct.unpack(
            _FOOTER, self._file.read_at(struct.calcsize(_FOOTER), footer_offset)
        )
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError(f"{location} doesn't end with a seek table")
        table_bytes = num_frames * struct.calcsize(_PAIR)
        table = self._file.read_at(table_bytes, footer_offset - table_bytes)
        self._offsets = [
            0,
            *accumulate(
                compressed_size
                for compressed_size, _ in struct.iter_unpack(_PAIR, table)
            ),
        ]
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, frame_idx: int) -> bytes:
        start, end = self._offsets[frame_idx : frame_idx + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))


def _format_record(page: dict, date: str) -> bytes:
    is_revisit = page["refers_to_record"] is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else page["payload"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{page['refers_to_record']}>" if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    is_revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "url": fields["WARC-Target-URI"],
        "refers_to_record": (
            fields["WARC-Refers-To"].strip("<>") if is_revisit else None
        ),
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "payload": (
            None
            if is_revisit
            else body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        ),
    }


def _batch_by_size(
    items: Iterable[tuple[bytes, Label]], target_bytes: int
) -> Iterator[tuple[list[bytes], list[Label]]]:
    """Batch consecutive contents and their labels, flushing each batch once it reaches `target_bytes`."""
    contents, labels, size = [], [], 0
    for content, label in items:
        contents.append(content)
        labels.append(label)
        size += len(content)
        if size >= target_bytes:
            yield contents, labels
            contents, labels, size = [], [], 0
    if contents:
        yield contents, labels


def _with_revisits(
    pages_df: DataFrame, min_bytes: int, materializer: Materializer
) -> DataFrame:
    """Return each page's record id and payload, with `refers_to_record` set to the original record for revisits."""
    hash_expr = "md5(to_json(struct(page_id, url, digest)))"
    uuid_expr = f"regexp_replace({hash_expr}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', 'urn:uuid:$1-$2-3$3-8$4-$5')"
    records_df = (
        pages_df.select(
            *sql(
                page_id="bigint(page_id)",
                url="binary(url)",
                payload="binary(coalesce(html, ''))",
            )
        )
        .select("*", *sql(size="length(payload)", digest="sha2(payload, 256)"))
        .select("*", *sql(record_id=uuid_expr))
    )
    rank_expr = f"coalesce(page_id, {NULL_ID_SENTINEL}L) AS rank"
    candidates_df = materializer(
        records_df.where(f"size >= {min_bytes}").selectExpr(
            "digest", rank_expr, "record_id"
        )
    )
    digests_df = candidates_df.groupBy("digest").agg(
        *sql(first="min(struct(rank, record_id))", pages="count(*)")
    )
    originals_df = digests_df.where("pages > 1").selectExpr(
        "digest", "first.record_id AS refers_to_record"
    )
    duplicates_df = salted_lookup(candidates_df, originals_df, "digest").where(
        "record_id != refers_to_record"
    )
    revisits_df = materializer(
        duplicates_df.select("record_id", "refers_to_record").distinct()
    )
    return records_df.join(
        broadcast_if_small(revisits_df, revisits_df.count()), "record_id", "left"
    )


class WarcArchive:
    """A WARC archive stored as a directory containing `bundles/` and their `index/`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.location = Folder(spark, folder).location

    def write(
        self,
        pages_df: DataFrame,
        fetched_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        frame_bytes: int = FRAME_BYTES,
        bundle_bytes: int = BUNDLE_BYTES,
    ) -> DataFrame:
        """Write a new archive with one record per (`page_id`, `url`, `html`) row and return its index.

        Payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` becomes the response
        record and the others become revisit records. Null ids sort last, and ties are broken by record id.
        Rows equal in all three columns produce identical records. A null `html` is written as empty, a null
        `url` as `about:blank`, and invalid URL characters are percent-encoded. Records are never split, so a
        large page produces a large frame. Other columns are ignored. Empty input produces no bundles and an
        empty index.
        """
        bundles_dir = f"{self.location}/bundles"
        date = (
            (fetched_at or datetime.now())
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )

        def compress_frames(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[bytes, list[dict]]]:
            compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
            records = (
                (
                    _format_record(page, date),
                    {"record_id": page["record_id"], "page_id": page["page_id"]},
                )
                for batch in batches
                for page in batch.to_pylist()
            )
            for contents, entries in _batch_by_size(records, frame_bytes):
                for entry, content, end in zip(
                    entries, contents, accumulate(map(len, contents))
                ):
                    entry.update(offset=end - len(content), length=len(content))
                yield compressor.compress(b"".join(contents)), entries

        def write_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for frames, entries_by_frame in _batch_by_size(
                compress_frames(batches), bundle_bytes
            ):
                uncompressed_sizes = (
                    sum(entry["length"] for entry in entries)
                    for entries in entries_by_frame
                )
                seek_table = build_seek_table(
                    list(zip(map(len, frames), uncompressed_sizes))
                )
                temp_path = f"{bundles_dir}/.{uuid.uuid4().hex}"
                digest = hashlib.sha256()
                with create_file(temp_path) as file:
                    for frame in [*frames, seek_table]:
                        file.write(frame)
                        digest.update(frame)
                name = f"{digest.hexdigest()[:32]}.warc.zst"
                move_file(temp_path, f"{bundles_dir}/{name}")
                rows = [
                    entry | {"bundle": name, "frame": i}
                    for i, entries in enumerate(entries_by_frame)
                    for entry in entries
                ]
                yield pa.RecordBatch.from_pylist(rows, INDEX_SCHEMA)

        with workspace(self._spark) as materializer:
            index_df = _with_revisits(
                pages_df, min_revisit_bytes, materializer
            ).mapInArrow(write_bundles, from_arrow_schema(INDEX_SCHEMA))
            return write_table(index_df, f"{self.location}/index")

    def index(self) -> DataFrame:
        return self._spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            f"{self.location}/index"
        )

    def read(self, record_ids_df: DataFrame | None = None) -> DataFrame:
        """Read all records, or only those whose `record_id` is in `record_ids_df`. Revisits have a null `payload`.

        Only frames containing the requested records are fetched, and reads of one bundle are split across
        tasks. A frame checksum mismatch raises an error.
        """
        bundles_dir = f"{self.location}/bundles"

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            open_bundle = lru_cache(1)(
                lambda name: BundleReader(f"{bundles_dir}/{name}")
            )
            read_frame = lru_cache(1)(
                lambda name, frame_idx: open_bundle(name).frame(frame_idx)
            )
            records = (
                (read_frame(name, frame_idx)[offset : offset + length], None)
                for batch in batches
                for name, frame_idx, offset, length in zip(*batch.to_pydict().values())
            )
            for contents, _ in _batch_by_size(records, _BATCH_BYTES):
                yield pa.RecordBatch.from_pylist(
                    list(map(_parse_record, contents)), RECORDS_SCHEMA
                )

        index_df = self.index()
        if record_ids_df is not None:
            index_df = index_df.join(
                record_ids_df.select("record_id"), "record_id", "left_semi"
            )
        # Set the partition count explicitly, or Spark would size partitions by the index rows, not the records.
        return (
            index_df.select("bundle", "frame", "offset", "length")
            .repartition(
                get_parallelism(self._spark),
                "bundle",
                expr(f"frame div {_FRAMES_PER_READ}"),
            )
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(read_partition, from_arrow_schema(RECORDS_SCHEMA))
        )


def resolve_revisits(records_df: DataFrame, content_expr: Column) -> DataFrame:
    """Replace `payload` with a `content` column derived from it by `content_expr`, and resolve revisits.

    Each revisit gets its response's `content`, and that response's page id as `refers_to`. The join is salted
    to handle skew when many revisits refer to the same response.
    """
    content_df = materialise(
        records_df.withColumn("content", content_expr).drop("payload")
    )
    responses_df = content_df.where("refers_to_record IS NULL")
    revisits_df = content_df.where("refers_to_record IS NOT NULL").drop("content")
    lookup_df = responses_df.select(
        "content", *sql(refers_to_record="record_id", refers_to="page_id")
    ).distinct()
    return responses_df.unionByName(
        salted_lookup(revisits_df, lookup_df, "refers_to_record"),
        allowMissingColumns=True,
    )
