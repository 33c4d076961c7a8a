"""Approximate betweenness centrality from a sample of sources (Brandes 2001; Brandes and Pich 2007).

Chains of degree-2 nodes are first contracted into weighted links. The contracted graph is then searched
from all sampled sources at once, so the number of supersteps depends on its diameter and not on chain
length. Values for a chain's interior nodes are derived from its two endpoints.

Nodes are hash-partitioned into blocks and sources are split into batches. Each superstep is one shuffle,
which moves one row of packed arrays per batch and pair of blocks; see `search_tiles`.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from hearsay.functions.columns import sql
from hearsay.operators import search_tiles
from hearsay.operators.graph import STEPS_PER_CHECKPOINT, Graph, connected_components
from hearsay.operators.skew import salted_lookup
from hearsay.runtime import (
    checkpoint_and_count,
    checkpoint_measuring,
    materialize_to_parquet,
    get_parallelism,
)

# Number of standard errors of an estimate that must fit within the tolerance.
CONFIDENCE_Z_SCORE = 4
# These limits bound per-task memory. They affect only partitioning, never the result.
LINKS_PER_BLOCK = 1 << 15
SOURCES_PER_TILE = 64
MESSAGES_PER_TILE = 1 << 22
TILES_PER_TASK = 4
_STEP_SETTINGS = {
    # AQE would size tasks by the packed input rows rather than by the work they represent.
    "spark.sql.adaptive.enabled": "false",
    # Supersteps end in a checkpoint, after which their shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def _contract_chains(arcs: DataFrame) -> tuple[DataFrame, int]:
    """Extend each arc from `node` to `second` into a walk through consecutive degree-2 nodes.

    A walk ends at `target` after `length` hops, with `before_last` as its penultimate node. Walk length
    doubles each iteration. Walks around a cycle never terminate and keep a non-null `onward` node.
    Returns the walks and the number of these non-terminating walks.
    """
    chain_nodes = (
        arcs.groupBy("node")
        .agg(*sql(both="if(count(*) = 2, bit_xor(target), NULL)"))
        .dropna()
    )
    first_hops = salted_lookup(
        arcs, chain_nodes.withColumnRenamed("node", "target"), "target"
    )
    walks = first_hops.select(
        "node",
        *sql(second="target", target="target", before_last="node", length="1L"),
        "both",
    )
    walks = walks.withColumn("onward", expr("both ^ node")).drop("both")
    prev_unfinished = None
    while True:
        walks, metrics = checkpoint_measuring(walks, unfinished=F.count("onward"))
        if metrics["unfinished"] in (0, prev_unfinished):
            return walks, metrics["unfinished"]
        prev_unfinished = metrics["unfinished"]
        unfinished_walks = walks.where("onward IS NOT NULL").select(
            *sql(
                start="node",
                first_hop="second",
                so_far="length",
                node="target",
                second="onward",
            )
        )
        extended_walks = unfinished_walks.join(walks, ["node", "second"]).selectExpr(
            "start", "first_hop", "target", "before_last", "so_far + length", "onward"
        )
        walks = walks.where("onward IS NULL").union(extended_walks)


@dataclass(frozen=True)
class _GraphBlocks:
    """The contracted graph as one row per `block`, with its `nodes` and their incoming `links`."""

    rows: DataFrame
    count: int
    # Maximum number of links or nodes in any block.
    largest: int

    @classmethod
    def of(cls, walks: DataFrame, walk_count: int) -> _GraphBlocks:
        """Partition `walks` into blocks.

        Each link stores the `block` and index (`place`) of its origin node, and the index of its `chain`.
        """
        blocks = math.ceil(walk_count / LINKS_PER_BLOCK)
        assigned_walks = walks.select(
            "*",
            *sql(
                block=f"int(pmod(node, {blocks}))", home=f"int(pmod(target, {blocks}))"
            ),
        )
        index_cols = sql(
            place="dense_rank() OVER (PARTITION BY block ORDER BY node) - 1",
            chain="dense_rank() OVER (PARTITION BY home ORDER BY target, before_last) - 1",
        )
        link_expr = "struct(block, place, node, target, chain, int(length) AS length)"
        links = assigned_walks.select("*", *index_cols).select(
            *sql(block="home", link=link_expr)
        )
        members = links.unionByName(
            assigned_walks.select("block", "node").distinct(), allowMissingColumns=True
        )
        agg_exprs = sql(
            nodes="sort_array(collect_list(node))",
            links="sort_array(collect_list(link))",
        )
        rows, metrics = checkpoint_measuring(
            members.repartition(blocks, "block").groupBy("block").agg(*agg_exprs),
            count=F.count("*"),
            largest=expr("coalesce(max(greatest(size(nodes), size(links))), 1)"),
        )
        return cls(rows, **metrics)


def _run_superstep(
    tiles: DataFrame,
    step: Callable[[pa.Table], pa.Table],
    schema: str = search_tiles.TILE_SCHEMA,
) -> DataFrame:
    """Group each tile with its incoming messages and apply `step` to the group."""
    return tiles.groupBy("batch", "block").applyInArrow(
        lambda group: step(group), schema
    )


def _compute_dependencies(
    blocks: _GraphBlocks, sources: DataFrame, source_count: int
) -> tuple[DataFrame, dict[str, str]]:
    """Compute the sum (`total`) and sum of squares (`squares`) of the sources' dependencies on each `node`.

    Also returns the Spark settings to evaluate the result with. A high-degree node makes its block
    large, so the sources are then split into more batches to spread its links over more tasks.
    """
    num_batches = math.ceil(
        source_count
        / min(max(MESSAGES_PER_TILE // blocks.largest, 1), SOURCES_PER_TILE)
    )
    tile_count = max(num_batches * blocks.count, 1)
    num_partitions = max(
        min(get_parallelism(sources.sparkSession), tile_count),
        tile_count // TILES_PER_TASK,
    )
    settings = {**_STEP_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)}

    assigned_sources = sources.withColumn(
        "batch",
        expr(f"row_number() OVER (PARTITION BY 0 ORDER BY node) % {num_batches}"),
    )
    source_batches = assigned_sources.groupBy("batch").agg(
        *sql(sources="sort_array(collect_list(node))")
    )
    tiles = _run_superstep(
        blocks.rows.crossJoin(broadcast(source_batches)), search_tiles.start
    )
    superstep = max_level = 0
    while max_level == superstep:
        for superstep in range(superstep + 1, superstep + 1 + STEPS_PER_CHECKPOINT):
            tiles = _run_superstep(tiles, partial(search_tiles.count_paths, superstep))
        tiles, metrics = checkpoint_measuring(
            tiles, settings, levels=expr("coalesce(max(level), 0)")
        )
        max_level = metrics["levels"]

    tiles = _run_superstep(tiles, search_tiles.offer_far_ends)
    for level in range(max_level, 0, -1):
        tiles = _run_superstep(tiles, partial(search_tiles.hand_back, level))
        if level % STEPS_PER_CHECKPOINT == 0 and level < max_level:
            tiles, _ = checkpoint_measuring(tiles, settings, size=F.count("*"))
    return (
        _run_superstep(tiles, search_tiles.add_up, search_tiles.SUMS_SCHEMA),
        settings,
    )


def estimate_betweenness(
    arcs: DataFrame, tolerance: float = 0.05, first_sources: int = 320
) -> DataFrame:
    """Return each `node` of symmetric `arcs` with its degree (`neighbours`) and estimated normalised `betweenness`.

    The source sample grows until the standard error of every node's estimate is small relative to
    `tolerance`, so the sample size is independent of the graph size. Values are exact for graphs with
    at most `first_sources` nodes and for components that are simple cycles.
    """
    arcs, arc_count = materialize_to_parquet(arcs)
    degrees, node_count = checkpoint_and_count(
        arcs.groupBy("node").agg(*sql(neighbours="count(*)"))
    )
    if node_count < 3:
        return degrees.withColumn("betweenness", lit(0.0))

    # The searches use 8-byte hashes of the node ids. Taking the smallest hashes also gives a uniform sample.
    walks, cycle_walk_count = _contract_chains(
        arcs.selectExpr("xxhash64(node) AS node", "xxhash64(target) AS target")
    )
    blocks = _GraphBlocks.of(walks.where("onward IS NULL"), arc_count)
    candidates = degrees.selectExpr("xxhash64(node) AS node").orderBy("node")
    pair_count = (node_count - 1) * (node_count - 2)
    sums = degrees.selectExpr("xxhash64(node) AS node", "0D AS total", "0D AS squares")
    sample_size = 0
    target_size = min(first_sources, node_count)
    while sample_size < target_size:
        new_sums, settings = _compute_dependencies(
            blocks,
            candidates.limit(target_size).offset(sample_size),
            target_size - sample_size,
        )
        sums, metrics = checkpoint_measuring(
            sums.union(new_sums)
            .groupBy("node")
            .agg(*sql(total="sum(total)", squares="sum(squares)")),
            settings,
            variance=expr(
                f"max(squares / {target_size} - pow(total / {target_size}, 2))"
            ),
        )
        sample_size = target_size
        size_with_replacement = (
            metrics["variance"]
            * (CONFIDENCE_Z_SCORE * node_count / pair_count / tolerance) ** 2
        )
        required_size = size_with_replacement / (1 + size_with_replacement / node_count)
        if required_size > sample_size:
            target_size = min(math.ceil(1.25 * required_size), node_count)

    path_counts = sums.selectExpr(
        "node", f"total * {node_count / sample_size}D AS paths"
    )
    if cycle_walk_count:
        cycles = connected_components(
            Graph(
                walks.where("onward IS NOT NULL").selectExpr("node", "second AS target")
            )
        )
        exact_counts = cycles.selectExpr(
            "node", "floor(pow(component_nodes - 2, 2) / 4) AS paths"
        )
        path_counts = path_counts.join(exact_counts, "node", "left_anti").union(
            exact_counts
        )
    return degrees.join(
        path_counts.withColumnRenamed("node", "hashed"), expr("xxhash64(node) = hashed")
    ).select(
        "node",
        "neighbours",
        *sql(betweenness=f"if(neighbours = 1, 0, least(1, paths / {pair_count}D))"),
    )
