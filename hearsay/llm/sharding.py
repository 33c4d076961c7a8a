"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam 2018).

Each shard has many virtual nodes on a hash ring. A row is assigned to the first node clockwise from its
key's hash whose shard has spare capacity. Rows are assigned in ring order, so each node receives a
contiguous range of ranks, and these ranges can be computed from per-arc row counts alone. Arc lookup,
ranking and assignment run in Spark SQL; only one count per virtual node is collected to the driver.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, struct, xxhash64

from hearsay.operators.skew import OrderedGroups, row_number
from hearsay.runtime import create_literal_df

_LEAST, _GREATEST = -(2**63), 2**63 - 1
_PLACEMENT_SCHEMA = (
    "from_arc int, first_rank bigint, size bigint, shard int, first_slot bigint"
)


def build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> list[tuple[int, int]]:
    """Return each virtual node's (position, shard) in ring order. Positions don't depend on `num_shards`."""
    nodes = spark.range(num_shards * virtual_nodes).selectExpr(
        "xxhash64('node', id)", f"id div {virtual_nodes}"
    )
    return sorted(map(tuple, nodes.collect()))


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return each shard's row capacity. Without slack, capacities sum to `num_rows` and differ by at most one."""
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _with_ring_arc(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Add `arc`: the index of the first node at or after the row's `position`, or the node count if there is none.

    The ring is split into roughly as many equal-width bins as arcs, so the range join becomes an equi-join on the bin.
    """
    bounds = zip(
        [_LEAST, *(position + 1 for position in positions)], [*positions, _GREATEST]
    )
    arc_rows = [(arc, *endpoints) for arc, endpoints in enumerate(bounds)]
    arcs = create_literal_df(
        df.sparkSession, arc_rows, "arc int, low bigint, high bigint"
    )
    shift = 64 - len(positions).bit_length()
    binned_arcs = arcs.selectExpr(
        "*",
        f"explode(sequence(shiftright(low, {shift}), shiftright(high, {shift}))) AS cell",
    )
    join_condition = expr(
        f"shiftright(position, {shift}) = cell AND position BETWEEN low AND high"
    )
    return df.join(broadcast(binned_arcs), join_condition).select(*df.columns, "arc")


def _allocate_shard_ranges(
    arc_counts: Mapping[int, int], node_shards: Sequence[int], capacities: Sequence[int]
) -> Iterator[tuple[int, ...]]:
    """Yield each arc's row ranges as (arc, first rank, size, shard, first slot), in at most two passes over the ring."""
    loads = [0] * len(capacities)
    pending: deque[tuple[int, int]] = deque()
    for node, shard in enumerate([*node_shards, *node_shards]):
        if node in arc_counts:
            pending.append((node, 0))
        while pending and loads[shard] < capacities[shard]:
            arc, num_assigned = pending.popleft()
            size = min(arc_counts[arc] - num_assigned, capacities[shard] - loads[shard])
            yield arc, num_assigned + 1, size, shard, loads[shard]
            loads[shard] += size
            if num_assigned + size < arc_counts[arc]:
                pending.appendleft((arc, num_assigned + size))


def assign_shards(
    df: DataFrame,
    key: str,
    num_shards: int,
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add a zero-based `shard` column and a `slot` column that numbers each shard's rows consecutively from 0.

    No shard gets more than `1 + slack` times the mean row count, rounded up; without slack, counts differ by
    at most one. Higher slack means fewer rows move when shards or rows are added. Every row is assigned,
    including those with a null key. Rows that share a key overflow in content-hash order, so the result
    doesn't depend on the input partitioning. Existing `shard` and `slot` columns are overwritten.
    Full rows go through one shuffle, so drop unneeded columns first.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual nodes must be positive, and the slack must not be negative"
        )
    spark = df.sparkSession
    positions, node_shards = zip(*build_hash_ring(spark, num_shards, virtual_nodes))
    unassigned_row = struct("*").withField("shard", lit(0)).withField("slot", lit(0))
    hashed_df = df.select(
        xxhash64(key).alias("position"), unassigned_row.alias("row")
    ).selectExpr(
        "*",
        "xxhash64(to_json(row)) AS content",
        "monotonically_increasing_id() AS copy",
    )
    arc_groups = OrderedGroups.materialised(
        _with_ring_arc(hashed_df, positions), ["arc"], ["position", "content", "copy"]
    )
    arc_counts = dict(arc_groups.rows.groupBy("arc").count().collect())
    placements = _allocate_shard_ranges(
        arc_counts,
        node_shards,
        compute_shard_capacities(sum(arc_counts.values()), num_shards, slack),
    )
    # Small enough to broadcast: one range per arc, plus one for each shard that reaches capacity.
    ranges_df = create_literal_df(spark, list(placements), _PLACEMENT_SCHEMA)

    in_range = expr(
        "arc = from_arc AND rank >= first_rank AND rank < first_rank + size"
    )
    assigned_df = arc_groups.scan(rank=row_number()).rows.join(
        broadcast(ranges_df), in_range
    )
    slot = expr("first_slot + rank - first_rank")
    assigned_row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return assigned_df.select(assigned_row.alias("row")).select("row.*")
