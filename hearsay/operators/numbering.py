"""Assign consecutive row numbers across a table without shuffling it into a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
)

from hearsay.operators import lookups
from hearsay.runtime import checkpoint, get_parallelism

# Target rows per range partition. No more ranges are created than are needed to stay under this size.
ROWS_PER_RANGE = 1 << 14


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Number the rows in `order_by` order, starting at `after + 1`. Return the numbered rows and their count.

    The rows are range-partitioned and sorted in parallel, and each partition is numbered from its own offset.
    The checkpoint fixes the partition contents, so a retried task sees the same rows that were counted.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    row_count = 0
    for partition_id, first_id, partition_size in partition_stats:
        offsets[partition_id] = after + row_count + 1 - first_id
        row_count += partition_size
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_part")
    return (
        sorted_df.withColumn(output_col, col("_id") + offset).drop("_part", "_id"),
        row_count,
    )


def _with_range_id(df: DataFrame, key: str, boundaries: Sequence[int]) -> DataFrame:
    """Add `_range`, the number of sorted `boundaries` below the key, using a binary search with one step per bit."""
    df = df.withColumn("_range", lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots_sql = ", ".join(
            f"{boundary}L" for boundary in boundaries[2**bit - 1 :: 2 ** (bit + 1)]
        )
        df = df.withColumn(
            "_range",
            expr(f"_range * 2 + if(`{key}` > get(array({pivots_sql}), _range), 1, 0)"),
        )
    return df


def number_rows_by_key(
    df: DataFrame, key: str, output_col: str, after: int = 0
) -> DataFrame:
    """Like `number_rows`, but ordered by an integer `key`, for wide DataFrames that are deterministic across reads.

    Range boundaries and counts are computed from the key alone. The other columns are read and shuffled once,
    and nothing is checkpointed.
    """
    parallelism = get_parallelism(df.sparkSession)
    percentiles = [i / parallelism for i in range(1, parallelism + 1)]
    [[row_count, quantiles]] = df.agg(
        count("*"), percentile_approx(key, percentiles, 20 * parallelism)
    ).collect()
    num_ranges = min(parallelism, row_count // ROWS_PER_RANGE + 1) if quantiles else 1
    with_ranges = _with_range_id(
        df,
        key,
        [quantiles[i * parallelism // num_ranges - 1] for i in range(1, num_ranges)],
    )
    range_sizes = (
        dict(with_ranges.groupBy("_range").count().collect()) if num_ranges > 1 else {}
    )
    offsets = accumulate(
        (range_sizes.get(i, 0) for i in range(num_ranges - 1)), initial=after + 1
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    # The lower 33 bits of the ID are the row index within the partition.
    row_number = expr(
        f"array({offsets_sql})[_range] + monotonically_increasing_id() % {2**33}"
    )
    return (
        with_ranges.repartitionById(num_ranges, "_range")
        .sortWithinPartitions(key)
        .withColumn(output_col, row_number)
        .drop("_range")
    )


def number_bounded_rows(
    df: DataFrame,
    max_rows: int,
    order_by: Sequence[Column | str],
    output_col: str,
    after: int = 0,
) -> DataFrame:
    """Like `number_rows`, for at most `max_rows` narrow rows. Small inputs use a single-partition window instead."""
    if max_rows > lookups.MAX_BROADCAST_ROWS:
        return number_rows(df, order_by, output_col, after)[0]
    return df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(lit(0)).orderBy(*order_by)).cast("long")
        + after,
    )
