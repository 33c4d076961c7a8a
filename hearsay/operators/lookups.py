"""Avoid shuffles for inputs known to be small. The size thresholds affect only the query plan, never the result."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from hearsay.runtime import stored_bytes

# Keys are broadcast as 8-byte hashes, so this limits the broadcast to 32 MB of values.
MAX_BROADCAST_KEYS = 4_000_000
MAX_BROADCAST_ROWS = 250_000
# Up to these sizes, a single task finishes faster than Spark can launch an extra shuffle stage.
MAX_GATHERED_ROWS = 1 << 15
MAX_GATHERED_BYTES = 32 << 20


def prefilter_for_join(
    table: DataFrame, batch: DataFrame, batch_row_count: int, join_keys: Sequence[str]
) -> DataFrame:
    """Drop rows of `table` that can't match `batch` before joining on `join_keys`.

    For a small batch, the table is scanned but not shuffled. For a large batch, the table is returned
    unchanged and the join shuffles both sides. Unmatched rows may remain in either case.
    """
    if batch_row_count > MAX_BROADCAST_KEYS:
        return table
    key_hashes = batch.select(xxhash64(*join_keys).alias("_wanted"))
    return table.join(
        broadcast(key_hashes), xxhash64(*join_keys) == col("_wanted"), "left_semi"
    )


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small; otherwise let Spark choose the join strategy."""
    return broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def single_partition_if_few_rows(rows: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a small materialised DataFrame to one partition so grouping, sorting and writing take one stage."""
    return rows.coalesce(1) if row_count <= MAX_GATHERED_ROWS else rows


def single_partition_if_small_table(table: DataFrame) -> DataFrame:
    """Like `single_partition_if_few_rows`, but use the table's file size when its row count is unknown."""
    return table.coalesce(1) if stored_bytes(table) <= MAX_GATHERED_BYTES else table


def greatest(rows: DataFrame, column: str) -> Any:
    """Return the maximum value of a column, or None if there are no rows. Unlike `max`, this runs in one stage."""
    row = rows.select(column).orderBy(desc(column)).first()
    return row[0] if row else None
