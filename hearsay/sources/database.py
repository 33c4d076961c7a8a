"""Read the legacy collector's SQLite databases, which have a `messages` table with an `id` and `raw` bytes.

Each task opens the files read-only and streams a range of ids, so a file may be of any size. The file must be
available at the same path on every executor. SQLite's write-ahead log only works on a single host, so on a
cluster, read from a backup if the database is in use.
"""

from __future__ import annotations

import heapq
import sqlite3
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearsay.runtime import create_literal_df, get_parallelism, without_size_estimate
from hearsay.storage import CHUNK_BYTES, Folder, resolve

IDS_PER_RANGE = 100_000
MAX_RANGES_PER_FILE = 16_384
_RANGE_SCHEMA = "source string, first_id bigint, last_id bigint"
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def _connect_read_only(source: str) -> closing[sqlite3.Connection]:
    return closing(
        sqlite3.connect(
            f"file:{quote(resolve(source)[1])}?mode=ro", uri=True, timeout=60
        )
    )


def _split_id_ranges(
    database: sqlite3.Connection, boundary: int | None
) -> list[tuple[int, int]]:
    """Return id ranges that cover all rows.

    The widest range is repeatedly bisected and each half trimmed to its actual ids, so gaps add no empty ranges.
    """
    bounds_query = "SELECT (SELECT min(id) FROM messages WHERE id >= ?), (SELECT max(id) FROM messages WHERE id <= ?)"
    range_heap = []

    def push_range(low: int, high: int) -> None:
        first, last = (
            database.execute(bounds_query, (low, high)).fetchone()
            if low <= high
            else (None, None)
        )
        if first is not None and first <= high:
            heapq.heappush(range_heap, (first - last, first, last))

    split_id = _HIGHEST if boundary is None else boundary
    push_range(_LOWEST, split_id)
    push_range(split_id + 1, _HIGHEST)
    while (
        range_heap
        and -range_heap[0][0] >= IDS_PER_RANGE
        and len(range_heap) < MAX_RANGES_PER_FILE
    ):
        _, first, last = heapq.heappop(range_heap)
        push_range(first, (first + last) // 2)
        push_range((first + last) // 2 + 1, last)
    return [(first, last) for _, first, last in range_heap]


def compute_id_ranges(
    spark: SparkSession, paths: Sequence[str], boundary: int | None = None
) -> DataFrame:
    """Partition the files' current rows into ranges from `first_id` to `last_id`, with the row count in `messages`.

    The ids in a range are either all at or below `boundary`, or all above it.
    """
    sources = sorted({Folder(spark, path).location for path in paths})
    if remote_sources := [
        source for source in sources if not source.startswith("file:")
    ]:
        raise ValueError(f"SQLite can open only mounted files, not {remote_sources[0]}")

    def split_into_ranges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source in (
            source for batch in batches for source in batch["source"].to_pylist()
        ):
            with _connect_read_only(source) as database:
                ranges = [
                    {"source": source, "first_id": low, "last_id": high}
                    for low, high in _split_id_ranges(database, boundary)
                ]
            if ranges:
                yield pa.RecordBatch.from_pylist(ranges)

    def count_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [
                cursor.fetchone()[0] for cursor in _query_ranges(batch, "count(*)")
            ]
            yield batch.append_column("messages", pa.array(counts, pa.int64()))

    files_df = create_literal_df(
        spark, [[source] for source in sources], "source string"
    )
    ranges_df = files_df.mapInArrow(split_into_ranges, _RANGE_SCHEMA).repartition(
        get_parallelism(spark), "source", "first_id"
    )
    return ranges_df.mapInArrow(count_messages, f"{_RANGE_SCHEMA}, messages bigint")


def _query_ranges(ranges: pa.RecordBatch, columns: str) -> Iterator[sqlite3.Cursor]:
    for id_range in ranges.to_pylist():
        with _connect_read_only(id_range["source"]) as database:
            yield database.execute(
                f"SELECT {columns} FROM messages WHERE id BETWEEN :first_id AND :last_id",
                id_range,
            )


def _read_range_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for cursor in _query_ranges(batch, "id, CAST(raw AS BLOB)")
        for row in cursor
    )
    while True:
        ids, payloads, batch_bytes = [], [], 0
        for message_id, payload in rows:
            ids.append(message_id)
            payloads.append(payload)
            if (batch_bytes := batch_bytes + len(payload) + 64) >= CHUNK_BYTES:
                break
        if not ids:
            return
        yield pa.record_batch({"message_id": ids, "payload": payloads})


def read_ranges(ranges_df: DataFrame) -> DataFrame:
    """Read the `message_id` and raw `payload` of every row in the ranges from `compute_id_ranges`."""
    return without_size_estimate(ranges_df).mapInArrow(
        _read_range_batches, "message_id bigint, payload binary"
    )
