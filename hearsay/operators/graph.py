"""Message-passing graph algorithms for the channel network.

Each superstep joins the per-node state with the arcs and aggregates the messages arriving at each node.
The state appears only once in a superstep's query plan, so several supersteps can run between checkpoints.
Skew from high-degree nodes is handled by salting outgoing messages and combining incoming ones map-side.
Every algorithm runs to convergence.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit, when

from hearsay.functions.columns import sql
from hearsay.operators.skew import SALT_COL, SaltedJoin, salted_lookup
from hearsay.runtime import (
    checkpoint,
    checkpoint_measuring,
    materialize_to_parquet,
    get_parallelism,
)

STEPS_PER_CHECKPOINT = 6
STEPS_BEFORE_SHORTCUTS = 30
MESSAGES_PER_TASK = 50_000
_NO_SALT = -1


class Graph:
    """A directed graph stored as arcs from `node` to `target`, with optional attribute columns."""

    def __init__(self, arcs: DataFrame):
        self.arcs, self.size = materialize_to_parquet(arcs)
        self.lanes = SaltedJoin.of(self.arcs, "node", self.size)
        self._dealt = self.lanes.deal(self.arcs)
        self._visits = explode(
            when(col("active"), self.lanes.every(_NO_SALT)).otherwise(lit([_NO_SALT]))
        )

    def degrees(self) -> DataFrame:
        """Return each `node` with its out-degree as `neighbours`."""
        return self.arcs.groupBy("node").agg(*sql(neighbours="count(*)"))

    def send(self, state: DataFrame) -> DataFrame:
        """Emit each state row once with a null `target` and, if it is `active`, once more per outgoing arc."""
        return state.withColumn(SALT_COL, self._visits).join(
            self._dealt, ["node", SALT_COL], "left"
        )

    def step_settings(self) -> dict[str, str]:
        """Return the Spark settings for running supersteps.

        AQE would size tasks by the small input state rather than by the many messages it fans out to,
        so the shuffle partition count is derived from the arc count instead. Omitting ids from
        generated class names lets all supersteps reuse the same compiled code.
        """
        spark = self.arcs.sparkSession
        num_partitions = min(
            get_parallelism(spark), math.ceil((self.size + 1) / MESSAGES_PER_TASK)
        )
        return {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.codegen.useIdInClassName": "false",
        }


def repartition_sources(sources: DataFrame) -> DataFrame:
    """Select the `node` column of `sources` and repartition by it.

    Sources often come from a limit, which leaves them in a single partition. Spark never adds a
    shuffle for such input, so with broadcast arcs the whole search would run in one task.
    """
    return sources.select("node").repartition("node")


def destination_node() -> Column:
    """Return the destination node of a row emitted by `Graph.send`."""
    return expr("coalesce(target, node) AS node")


def _run_to_checkpoint(
    graph: Graph,
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    unsettled: str = "active",
) -> tuple[DataFrame, int, bool]:
    """Run supersteps to the next checkpoint. Return the state, its row count, and whether any row matches `unsettled`."""
    for _ in range(STEPS_PER_CHECKPOINT):
        state = step(graph.send(state))
    metric_exprs = {"size": F.count("*"), "unsettled": count_if(expr(unsettled))}
    state, metrics = checkpoint_measuring(state, graph.step_settings(), **metric_exprs)
    return state, metrics["size"], metrics["unsettled"] > 0


def _label_components(graph: Graph, level: int = 0) -> tuple[DataFrame, int]:
    """Return each node with its degree (`neighbours`) and a `label` unique to its component, plus the node count.

    Each node takes the minimum label, under a random ordering, found within a few hops. If that doesn't
    converge, nodes with the same label are merged and the contracted graph is solved recursively. A chain
    shrinks by a constant factor per level, so the recursion depth is logarithmic in its length.
    """
    agg_exprs = sql(
        least="min(struct(rank, label, target IS NOT NULL AS active))",
        neighbours="max(neighbours) FILTER (WHERE target IS NULL)",
    )

    def step(messages: DataFrame) -> DataFrame:
        return (
            messages.groupBy(destination_node())
            .agg(*agg_exprs)
            .select("node", "neighbours", "least.*")
        )

    initial_state = graph.degrees().selectExpr(
        "*", f"xxhash64(node, {level}) AS rank", "node AS label", "true AS active"
    )
    state, node_count, unsettled = _run_to_checkpoint(graph, initial_state, step)
    labels = state.select("node", "neighbours", "label")
    if not unsettled:
        return labels, node_count

    label_lookup = labels.select("node", "label")
    node_label_arcs = (
        graph.lanes.look_up(graph.arcs, label_lookup)
        .selectExpr("target AS node", "label AS target")
        .distinct()
    )
    contracted_arcs = (
        graph.lanes.look_up(node_label_arcs, label_lookup)
        .selectExpr("label AS node", "target")
        .where("node != target")
    )
    contracted_labels, _ = _label_components(
        Graph(contracted_arcs.distinct()), level + 1
    )
    relabelled = salted_lookup(
        labels,
        contracted_labels.selectExpr("node AS label", "label AS merged"),
        "label",
        node_count,
    )
    return (
        checkpoint(
            relabelled.selectExpr(
                "node", "neighbours", "coalesce(merged, label) AS label"
            )
        ),
        node_count,
    )


def connected_components(graph: Graph) -> DataFrame:
    """Compute the connected components of a symmetric graph.

    Returns each `node` with its degree (`neighbours`), its `component` (identified by the minimum node id)
    and the component's size (`component_nodes`).
    """
    labels, node_count = _label_components(graph)
    components = labels.groupBy("label").agg(
        *sql(component="min(node)", component_nodes="count(*)")
    )
    return salted_lookup(labels, components, "label", node_count).drop("label")


def pagerank(graph: Graph, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """Return each `node` of a symmetric graph with its degree (`neighbours`) and PageRank `score`; scores sum to 1.

    The transition matrix of a symmetric graph has real eigenvalues, so Chebyshev acceleration applies:
    each `guess` extrapolates past the power-iteration `score` by a `weight`, converging in about a third
    of the iterations. Iteration stops once no node's residual exceeds `tolerance` times the teleport
    term, which bounds the relative error of every score by `tolerance`.
    """
    teleport = 1 - damping
    agg_exprs = sql(
        **{
            name: f"max({name}) FILTER (WHERE target IS NULL)"
            for name in ("neighbours", "guess", "older", "weight")
        },
        score=f"{teleport}D + {damping}D * sum(guess / neighbours) FILTER (WHERE target IS NOT NULL)",
    )
    update_exprs = sql(
        guess="older + coalesce(weight, 1) * (score - older)",
        older="guess",
        weight=f"1 / (1 - {damping**2 / 4}D * coalesce(weight, 2))",
        residual="abs(score - guess)",
        active="true",
    )

    def step(messages: DataFrame) -> DataFrame:
        return (
            messages.groupBy(destination_node())
            .agg(*agg_exprs)
            .select("node", "neighbours", "score", *update_exprs)
        )

    state = graph.degrees().select(
        "*", *sql(guess="1D", older="1D", weight="double(NULL)", active="true")
    )
    while True:
        state, node_count, unsettled = _run_to_checkpoint(
            graph, state, step, f"residual > {tolerance * teleport}D"
        )
        if not unsettled:
            return state.select(
                "node", "neighbours", *sql(score=f"score / {node_count}")
            )


def _double_paths(paths: DataFrame, longest: int) -> DataFrame:
    """Extend each path that ends at a chain node with a path starting there, up to `longest` hops in total.

    Each path's `second` and `before_last` nodes are used to prevent backtracking.
    """
    chain_nodes = paths.groupBy("node").count().where("count <= 2")
    outgoing_paths = (
        salted_lookup(paths, chain_nodes, "node")
        .where("count IS NOT NULL")
        .selectExpr("node", "struct(*) AS way")
    )
    extensions = outgoing_paths.groupBy(*sql(target="node")).agg(
        *sql(ways="collect_list(way)")
    )
    return (
        salted_lookup(paths, extensions, "target")
        .withColumn("onward", explode("ways"))
        .where(f"onward.second != before_last AND length + onward.length <= {longest}")
        .select(
            "node",
            "second",
            "onward.before_last",
            "onward.target",
            *sql(cost="cost + onward.cost", length="length + onward.length"),
        )
        .dropDuplicates(["node", "second"])
    )


def shortest_paths(arcs: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `node` reachable from `sources` with its minimum `total` arc cost and the fewest `hops` at that cost.

    Uses Bellman-Ford, with only the nodes that improved in the previous superstep active. Slow convergence
    usually indicates long chains, so a long-running search adds shortcut arcs along them that double in
    length at every checkpoint. Shortcuts represent real paths and don't change the result.
    """
    best_path = expr("""min(struct(total + coalesce(cost, 0) AS total,
                      hops + coalesce(length, 0) AS hops,
                      target IS NOT NULL AS active)) AS best""")

    def step(messages: DataFrame) -> DataFrame:
        return (
            messages.groupBy(destination_node()).agg(best_path).select("node", "best.*")
        )

    graph = Graph(
        arcs.groupBy("node", "target").agg(*sql(cost="min(cost)", length="1"))
    )
    shortcuts = graph.arcs.select("*", *sql(second="target", before_last="node"))
    max_length = graph.size
    can_double = True
    state = repartition_sources(sources).select(
        "node", *sql(total="0L", hops="0", active="true")
    )
    for step_count in count(STEPS_PER_CHECKPOINT, STEPS_PER_CHECKPOINT):
        state, _, unsettled = _run_to_checkpoint(graph, state, step)
        if not unsettled:
            return state.drop("active")
        if step_count >= STEPS_BEFORE_SHORTCUTS and can_double:
            shortcuts, shortcut_count = materialize_to_parquet(
                _double_paths(shortcuts, max_length)
            )
            graph = Graph(graph.arcs.union(shortcuts.select(*graph.arcs.columns)))
            can_double = shortcut_count > 0
