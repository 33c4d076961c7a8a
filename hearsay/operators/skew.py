"""Skew-resistant window functions and joins.

A single message, hour, process or hub may account for a third of all rows, and a plain window or
join would send them all to one task. A bounded sample detects these hot keys, and only their
groups are split. Sampling affects only load balancing, never the result.

`OrderedGroups` and `SaltedJoin` read their input several times, so checkpoint it first if it is
expensive to compute. Group keys must not be null.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from hearsay.functions.columns import evaluate_once, alias_columns
from hearsay.runtime import materialize_to_parquet, get_parallelism

SLICE_COL = "_slice"
SALT_COL = "_lane"
_IS_HOT_COL = "_is_hot"
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 20


def _sort_key(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Return a sort key of the group hash followed by `order_by`, which keeps each group's rows contiguous."""
    return struct(xxhash64(*keys).alias("_group"), *order_by)


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], row_count: int | None
) -> list[dict]:
    """Return sorted boundaries, as parsed JSON, that split the hot groups into slices of roughly equal size.

    There are at most about `SLICES_PER_TASK` boundaries per task, regardless of input size.
    """
    sample_size = get_parallelism(df.sparkSession) * SLICES_PER_TASK * SAMPLES_PER_SLICE
    row_count = df.count() if row_count is None else row_count
    sample = df.sample(min(1.0, sample_size / max(row_count, 1)), seed=0)
    is_boundary = f"i % {SAMPLES_PER_SLICE} = 0 AND point._group = get(points, i - {SAMPLES_PER_SLICE})._group"
    [[boundaries_json]] = (
        sample.agg(sort_array(collect_list(_sort_key(keys, order_by))).alias("points"))
        .selectExpr(f"to_json(filter(points, (point, i) -> {is_boundary}))")
        .collect()
    )
    return json.loads(boundaries_json)


def _is_hot_key(keys: Sequence[str], boundaries: list[dict]) -> Column:
    hot_key_hashes = ", ".join(
        sorted({f"{boundary['_group']}L" for boundary in boundaries})
    )
    return expr(f"xxhash64({', '.join(keys)}) IN ({hot_key_hashes})")


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A window function decomposed so that the slices of a group can be computed independently and then combined."""

    within_slice: Callable[[WindowSpec], Column]
    summarise_slice: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> Scan:
    """Return a scan for the cumulative sum within the group, including the current row."""
    return Scan(
        within_slice=lambda window: F.sum(value).over(_running_frame(window)),
        summarise_slice=lambda _order: F.sum(value),
        across_slices=lambda summary, window: F.sum(summary).over(
            _preceding_frame(window)
        ),
        combine=lambda partial, carry: partial + coalesce(carry, lit(0)),
    )


def row_number() -> Scan:
    return running_sum(lit(1))


def group_aggregate(aggregate: Callable[[Column], Column], value: Column) -> Scan:
    """Return a scan that applies `F.sum`, `F.min` or `F.max` over the row's entire group."""
    return Scan(
        within_slice=lambda window: aggregate(value).over(_unbounded_frame(window)),
        summarise_slice=lambda _order: aggregate(value),
        across_slices=lambda summary, window: aggregate(summary).over(
            _unbounded_frame(window)
        ),
        combine=lambda partial, carry: coalesce(carry, partial),
    )


def previous_row(*columns: str) -> Scan:
    """Return a scan for the previous row's `columns` as a struct, which is null for a group's first row."""
    return Scan(
        within_slice=lambda window: lag(struct(*columns)).over(window),
        summarise_slice=lambda order: max_by(struct(*columns), order),
        across_slices=lambda summary, window: lag(summary).over(window),
        combine=coalesce,
    )


def next_row(*columns: str) -> Scan:
    """Return a scan for the next row's `columns` as a struct, which is null for a group's last row."""
    return Scan(
        within_slice=lambda window: lead(struct(*columns)).over(window),
        summarise_slice=lambda order: min_by(struct(*columns), order),
        across_slices=lambda summary, window: lead(summary).over(window),
        combine=coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in ordered groups, with a `SLICE_COL` column that range-partitions each hot group in sort order."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_hot_groups: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ) -> OrderedGroups:
        boundaries = _sample_slice_boundaries(df, keys, order_by, row_count)
        if not boundaries:
            return cls(df.withColumn(SLICE_COL, lit(0)), keys, order_by, False)

        df = df.withColumns(
            {
                _IS_HOT_COL: _is_hot_key(keys, boundaries),
                "_point": _sort_key(keys, order_by),
                SLICE_COL: lit(0),
            }
        )
        boundaries_type = ArrayType(df.schema["_point"].dataType)
        # Binary search over the boundaries, unrolled so that it takes part in whole-stage code generation.
        # Each step resolves one bit of the slice number and embeds only the boundaries at its level of the search tree.
        for bit in reversed(range(len(boundaries).bit_length())):
            pivots = from_json(
                lit(json.dumps(boundaries[2**bit - 1 :: 2 ** (bit + 1)])),
                boundaries_type,
            )
            is_upper_half = col(_IS_HOT_COL) & (col("_point") >= get(pivots, SLICE_COL))
            df = df.withColumn(
                SLICE_COL, col(SLICE_COL) * 2 + when(is_upper_half, 1).otherwise(0)
            )
        return cls(
            df.drop("_point").withColumn(SLICE_COL, evaluate_once(col(SLICE_COL))),
            keys,
            order_by,
            True,
        )

    @classmethod
    def materialised(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Like `of`, but materialise `df` first so that it is computed only once."""
        materialised_df, row_count = materialize_to_parquet(df)
        return cls.of(materialised_df, keys, order_by, row_count)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, rows=self.rows.where(condition))

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column per scan, with a single shuffle of the rows."""
        slice_key = [*self.keys, SLICE_COL]
        slice_window = Window.partitionBy(*slice_key).orderBy(*self.order)
        df = self.rows.withColumns(
            {name: scan.within_slice(slice_window) for name, scan in scans.items()}
        )
        if not self.has_hot_groups:
            return replace(self, rows=df)

        group_window = Window.partitionBy(*self.keys).orderBy(SLICE_COL)
        summary_columns = {
            name: scan.summarise_slice(struct(*self.order))
            for name, scan in scans.items()
        }
        carry_columns = {
            name: scan.across_slices(col(name), group_window)
            for name, scan in scans.items()
        }
        # One row per slice of a hot group: at most twice the number of boundaries, so safe to broadcast.
        carry_df = (
            self.rows.where(_IS_HOT_COL)
            .groupBy(*slice_key)
            .agg(*alias_columns(**summary_columns))
            .select(
                *slice_key, struct(*alias_columns(**carry_columns)).alias("_carried")
            )
        )
        combined_columns = {
            name: scan.combine(col(name), col(f"_carried.{name}"))
            for name, scan in scans.items()
        }
        df = (
            df.join(broadcast(carry_df), slice_key, "left")
            .withColumns(combined_columns)
            .drop("_carried")
        )
        return replace(self, rows=df)

    def runs(
        self, state_columns: Sequence[str], next_run_columns: Sequence[str]
    ) -> DataFrame:
        """Return the first row of each maximal run of consecutive rows with equal `state_columns`.

        Adds `run_no` (1-based within each group), `run_length`, and `next_run`, a struct with the
        `next_run_columns` of the following run's first row.
        """
        run_starts = self.scan(
            _position=row_number(),
            _size=group_aggregate(F.sum, lit(1)),
            _previous=previous_row(*state_columns),
        ).where(~col("_previous").eqNullSafe(struct(*state_columns)))
        return (
            run_starts.scan(
                run_no=row_number(), next_run=next_row("_position", *next_run_columns)
            )
            .rows.withColumn(
                "run_length",
                expr("coalesce(next_run._position, _size + 1) - _position"),
            )
            .drop("_position", "_size", "_previous", SLICE_COL, _IS_HOT_COL)
        )


@dataclass(frozen=True)
class SaltedJoin:
    """A salted join: a hot key's rows are spread across salt values, and its lookup row is replicated to each."""

    key: str
    count: Column

    @classmethod
    def of(cls, df: DataFrame, key: str, row_count: int | None = None) -> SaltedJoin:
        boundaries = _sample_slice_boundaries(df, [key], [], row_count)
        if not boundaries:
            return cls(key, lit(1))
        boundary_counts = Counter(
            boundary["_group"] for boundary in boundaries
        ).most_common()
        salt_count_entries = ", ".join(
            f"{key_hash}L, {num_boundaries + 1}"
            for key_hash, num_boundaries in boundary_counts
        )
        return cls(
            key,
            when(
                _is_hot_key([key], boundaries),
                expr(f"map({salt_count_entries})[xxhash64({key})]"),
            ).otherwise(1),
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Add `SALT_COL` to the skewed side of the join, which has many distinct rows per key."""
        return df.withColumn(SALT_COL, pmod(F.hash(*df.columns), self.count))

    def every(self, start: int = 0) -> Column:
        """Return an array of all salt values for the row's key, beginning at `start`."""
        return sequence(lit(start), self.count - 1)

    def look_up(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left join `df` with `lookup_df`, which must have one row per key."""
        replicated_df = lookup_df.withColumn(SALT_COL, explode(self.every()))
        return (
            self.deal(df)
            .join(replicated_df, [self.key, SALT_COL], "left")
            .drop(SALT_COL)
        )


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, row_count: int | None = None
) -> DataFrame:
    """Run `SaltedJoin.look_up` with salt counts estimated from the key distribution of `df`."""
    return SaltedJoin.of(df, key, row_count).look_up(df, lookup_df)
