"""Pack documents into training sequences using minimum bin slack (Gupta and Ho 1999).

Documents are hash-partitioned into pools of bounded size, which also mixes their sources. Each pool is
tokenised and packed in the same task, so the text is shuffled once and token ids are never shuffled. Each window
starts with the longest remaining piece, and a subset-sum search over the remaining lengths fills the rest.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from hearsay.functions.columns import sql
from hearsay.llm.arrays import (
    binary_array,
    slice_by_size,
    rebatch_by_key,
    list_array,
    sizes_to_offsets,
    concat_ranges,
)
from hearsay.llm.corpus import document_key, valid_utf8_text
from hearsay.llm.tokens import Encoder, read_tokenizer

POOL_BYTES = 8 << 20
# Per-row memory overhead in addition to the text, so that pools of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64
_OUTPUT_TOKENS = 1 << 19
SEQUENCE_SCHEMA = (
    "sequence_id bigint, ids binary,"
    " pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


class Piece(NamedTuple):
    document: int
    start: int
    length: int


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], target: int
) -> dict[int, int]:
    """Choose how many of each (length, count) item to take to get closest to `target` without exceeding it.

    Bit `s` of `reachable` is set if some subset sums to `s`. Copies of each length are added in chunks of
    1, 2, 4 and so on, and the search stops at an exact fit. When backtracking, a chunk is selected only if the
    sum was unreachable without it, which favours lengths earlier in the input.
    """
    reachable = 1
    sum_mask = (2 << target) - 1
    chunks = []
    for length, count in length_counts:
        count = min(count, target // length)
        chunk_size = 1
        while count:
            chunk_size = min(chunk_size, count)
            chunks.append((length, chunk_size, reachable))
            reachable |= (reachable << length * chunk_size) & sum_mask
            count = count - chunk_size
            chunk_size = 2 * chunk_size
        if reachable >> target:
            break
    total = reachable.bit_length() - 1
    selected_counts = {}
    for length, chunk_size, reachable_before in reversed(chunks):
        if not reachable_before >> total & 1:
            selected_counts[length] = selected_counts.get(length, 0) + chunk_size
            total -= length * chunk_size
    return selected_counts


class _PendingPieces:
    """Pieces not yet assigned to a window, indexed by length."""

    def __init__(self):
        self.lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = {}

    def add(self, piece: Piece) -> None:
        if not self._pieces.setdefault(piece.length, []):
            insort(self.lengths, piece.length)
        self._pieces[piece.length].append(piece)

    def take(self, length: int) -> Piece:
        if len(self._pieces[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._pieces[length].pop()

    def up_to(self, max_length: int) -> Iterator[tuple[int, int]]:
        """Yield (length, count) pairs up to `max_length`, longest first to save short pieces for small gaps."""
        eligible_lengths = self.lengths[: bisect_right(self.lengths, max_length)]
        return (
            (length, len(self._pieces[length])) for length in reversed(eligible_lengths)
        )


def fill_windows(
    lengths: Iterable[int], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    """Pack documents of the given lengths into windows, yielding the pieces of each window.

    A long document is first split into full windows. Otherwise a document is split only to fill a window
    whose best packing leaves more than `max_slack` tokens unused.
    """
    pending = _PendingPieces()
    for doc_index, length in enumerate(lengths):
        remainder = length % capacity
        yield from (
            [Piece(doc_index, start, capacity)]
            for start in range(0, length - remainder, capacity)
        )
        if remainder:
            pending.add(Piece(doc_index, length - remainder, remainder))
    while pending.lengths:
        window = [pending.take(pending.lengths[-1])]
        slack = capacity - window[0].length
        for length, count in solve_subset_sum(pending.up_to(slack), slack).items():
            window.extend(pending.take(length) for _ in range(count))
            slack -= length * count
        if slack > max_slack and pending.lengths:
            doc_index, start, length = pending.take(pending.lengths[-1])
            window.append(Piece(doc_index, start, slack))
            pending.add(Piece(doc_index, start + slack, length - slack))
        yield window


def _build_sequences(
    pool: pa.RecordBatch,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    windows: list[list[Piece]],
) -> Iterator[pa.RecordBatch]:
    """Yield `SEQUENCE_SCHEMA` batches for a pool's windows. `offsets` delimits each document in `token_ids`."""
    base_sequence_id = pool["pool"][0].as_py() << 32
    for window_slice in slice_by_size(
        np.array([sum(piece.length for piece in window) for window in windows]),
        _OUTPUT_TOKENS,
    ):
        doc_indices, starts, lengths = np.array(
            [piece for window in windows[window_slice] for piece in window]
        ).T.copy()
        piece_counts = np.array([len(window) for window in windows[window_slice]])
        piece_offsets = sizes_to_offsets(piece_counts)
        token_offsets = sizes_to_offsets(lengths)
        pieces = {
            "doc_id": pool["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": np.diff(offsets)[doc_indices],
            "offset": token_offsets[:-1]
            - np.repeat(token_offsets[piece_offsets[:-1]], piece_counts),
        }
        yield pa.record_batch(
            {
                "sequence_id": base_sequence_id
                + np.arange(window_slice.start, window_slice.stop),
                "ids": binary_array(
                    token_offsets[piece_offsets],
                    token_ids[concat_ranges(offsets[doc_indices] + starts, lengths)],
                ),
                "pieces": list_array(
                    piece_offsets, pa.record_batch(pieces).to_struct_array()
                ),
            }
        )


def _assign_pools(documents: DataFrame, pool_bytes: int) -> DataFrame:
    """Assign each document to a `pool` by hashing its id and text.

    Identical rows would all hash to the same pool, so duplicates whose total size exceeds `pool_bytes` are
    collapsed to one row and then exploded again, salted by copy index.
    """
    rows = documents.select(
        document_key().alias("key"), col("doc_id").cast("bigint"), valid_utf8_text()
    )
    key_sizes = rows.groupBy("key").agg(
        *sql(bytes=f"sum(octet_length(text) + {_ROW_OVERHEAD_BYTES}L)", n="count(*)")
    )
    is_hot_key = expr(f"n > 1 AND bytes > {pool_bytes}")
    total_bytes, num_hot_keys = key_sizes.agg(
        F.sum("bytes"), count_if(is_hot_key)
    ).first()
    rows = rows.withColumn("copy", lit(0).cast("bigint"))
    if num_hot_keys:
        hot_keys = key_sizes.where(is_hot_key).select("key", "n")
        chunks = (
            rows.join(hot_keys, "key")
            .distinct()
            .withColumn("lot", expr("explode(sequence(0L, n - 1, 65536L))"))
        )
        salted_rows = chunks.withColumn(
            "copy", expr("explode(sequence(lot, least(lot + 65536, n) - 1))")
        )
        rows = rows.join(hot_keys, "key", "left_anti").union(
            salted_rows.select(*rows.columns)
        )
    num_pools = max(math.ceil((total_bytes or 0) / pool_bytes), 1)
    return rows.selectExpr(
        "doc_id",
        "text",
        f"pmod(xxhash64(key, copy), {num_pools}) AS pool",
        "xxhash64(key) AS draw",
    )


def pack_sequences(
    documents: DataFrame,
    end_id: int,
    capacity: int = 2048,
    max_slack: int = 8,
    tokenizer_file: str | None = None,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack each document's token ids, followed by `end_id`, exactly once into sequences of at most `capacity` ids.

    Each row has a unique `sequence_id`, its unpadded `ids` as little-endian 32-bit integers, and its `pieces`.
    A piece records its source document, its `start` within that document's `doc_tokens`, and its `offset` in
    the sequence. Every sequence except the last in each pool has at most `max_slack` unused positions; with
    `max_slack=capacity`, a document that fits in one sequence is never split. A null or empty text produces
    only `end_id`, a long text spans as many sequences as needed, and duplicate rows and null ids are packed
    like any other row. Ties are broken by a hash, so the result doesn't depend on partitioning or retries.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError(
            "the capacity must be positive, and the slack must not be negative"
        )
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for pool in rebatch_by_key(batches, "pool"):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            token_ids, offsets = encoder.encode(pool["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            windows = fill_windows(np.diff(offsets).tolist(), capacity, max_slack)
            yield from _build_sequences(pool, token_ids, offsets, list(windows))

    pooled = (
        _assign_pools(documents, pool_bytes)
        .repartition("pool")
        .sortWithinPartitions("pool", "draw")
    )
    return pooled.mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `pack_sequences` output into one row per piece, with its `sequence_id` and its slice of `ids`."""
    piece_ids_expr = "substring(ids, int(4 * piece.offset + 1), int(4 * piece.length))"
    pieces_expr = f"inline(transform(pieces, piece -> struct(piece AS piece, {piece_ids_expr} AS ids)))"
    return sequences.selectExpr("sequence_id", pieces_expr).select(
        "piece.*", "sequence_id", "ids"
    )
