"""Approximate queries backed by small mergeable sketches, which avoid shuffling every message."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    count,
    get,
    hll_sketch_agg,
    percentile_approx,
)

from hearsay.functions.binary import sha256_hex
from hearsay.functions.clock import seconds_between, utc_date
from hearsay.functions.columns import alias_columns, sql
from hearsay.runtime import get_parallelism

# 2^14 registers: about 8 KB per day and a standard error of 0.8 percent.
HLL_REGISTER_BITS = 14

# The Bloom filter is a table of 512-bit blocks, and a payload sets one bit in each word of its block.
# At 16 bits per payload, the false positive rate is about 0.1 percent.
WORDS_PER_BLOCK = 8
PAYLOADS_PER_BLOCK = 32
# Keeps per-file overhead small relative to the data.
MIN_BLOCKS_PER_FILE = 2_000


def build_daily_sketches(messages: DataFrame) -> DataFrame:
    """Return each day's `deliveries` count and a HyperLogLog `sketch` of its payloads, mergeable across days."""
    return messages.groupBy(utc_date("arrival_ts").alias("arrival_day")).agg(
        *alias_columns(
            deliveries=count("*"), sketch=hll_sketch_agg("payload", HLL_REGISTER_BITS)
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate the daily, trailing seven-day and cumulative distinct payload counts for each day."""

    def rolling_estimate_expr(preceding: str) -> str:
        frame = f"ORDER BY unix_date(arrival_day) RANGE BETWEEN {preceding} PRECEDING AND CURRENT ROW"
        return f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({frame}))"

    return sketches.select(
        "arrival_day",
        "deliveries",
        *sql(
            distinct_day="hll_sketch_estimate(sketch)",
            distinct_week=rolling_estimate_expr("6"),
            distinct_to_date=rolling_estimate_expr("UNBOUNDED"),
        ),
    )


def estimate_delivery_lag(
    feed: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate daily percentiles of send-to-arrival lag in seconds, with a rank error of at most `rank_error`."""
    estimates = percentile_approx(
        "lag", [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    return (
        feed.select(
            *alias_columns(
                arrival_day=utc_date("arrival_ts"),
                lag=seconds_between("sent_ts", "arrival_ts"),
            )
        )
        .groupBy("arrival_day")
        .agg(
            *sql(measured="count(lag)", unmeasured="count_if(lag IS NULL)"),
            estimates.alias("estimates"),
        )
        .withColumns(
            {f"p{p}_seconds": get("estimates", i) for i, p in enumerate(percentiles)}
        )
        .drop("estimates")
    )


def find_heavy_hitters(
    messages: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return all payloads with at least `min_share` of the deliveries, and none below `min_share - tolerance`.

    Builds a frequent-items sketch in a single pass. With `n` counters its error is less than
    `3.5 / n` of the deliveries, and `n` is chosen to keep that below half of `tolerance`.
    """
    threshold = min_share - tolerance / 2
    item = concat_ws(" ", sha256_hex("payload"), "message_type", "payload_bytes")
    top_k = math.ceil(1 / (min_share - tolerance))
    num_counters = max(math.ceil(7 / tolerance), top_k)
    return (
        messages.select(item.alias("item"))
        .agg(
            *sql(
                deliveries="count(*)",
                top=f"approx_top_k(item, {top_k}, {num_counters})",
            )
        )
        .selectExpr("deliveries", "inline(top)")
        .where(f"count >= {threshold}D * deliveries")
        .select(
            *sql(
                payload_sha256="split_part(item, ' ', 1)",
                message_type="split_part(item, ' ', 2)",
                payload_bytes="bigint(split_part(item, ' ', 3))",
                estimated_deliveries="count",
            )
        )
    )


def _bloom_position_columns(num_blocks: int) -> list[Column]:
    """Return a digest's `block` index and `picks`, a hash that supplies a six-bit position for each word."""
    return sql(
        block=f"pmod(xxhash64(digest), {num_blocks}L)", picks="xxhash64(digest, 1)"
    )


def _bit_mask_expr(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(picks, {6 * word_index}) & 63))"


def build_bloom_filter(digests: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter over the `digest` column, using just over two bytes per row.

    The filter is a table rather than a single value, so it can be built and probed in parallel at any size.
    """
    num_blocks = max(1, math.ceil(digests.count() / PAYLOADS_PER_BLOCK))
    num_partitions = min(
        get_parallelism(digests.sparkSession),
        math.ceil(num_blocks / MIN_BLOCKS_PER_FILE),
    )
    word_exprs = {
        f"word_{i}": f"bit_or({_bit_mask_expr(i)})" for i in range(WORDS_PER_BLOCK)
    }
    positions = digests.select(*_bloom_position_columns(num_blocks)).repartition(
        num_partitions, "block"
    )
    return positions.groupBy("block").agg(*sql(**word_exprs, blocks=f"{num_blocks}L"))


def screen(candidates: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Probe the Bloom filter and add `maybe_seen` to rows with distinct digests. False means definitely new."""
    first_block = bloom_filter.select("blocks").first()
    all_bits_set = " AND ".join(
        f"word_{i} & {_bit_mask_expr(i)} != 0" for i in range(WORDS_PER_BLOCK)
    )
    return (
        candidates.select(
            "*", *_bloom_position_columns(first_block.blocks if first_block else 1)
        )
        .join(bloom_filter, "block", "left")
        .select(
            *candidates.columns, *sql(maybe_seen=f"coalesce({all_bits_set}, false)")
        )
    )
