"""Query plans for the channel network derived from the collected messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from hearsay.functions.binary import sha256_hex, to_hex
from hearsay.functions.columns import alias_columns, sql
from hearsay.functions.messages import CHANNEL_ANNOUNCEMENT, CHANNEL_UPDATE
from hearsay.jobs.exports import export_decoded, snapshot_network
from hearsay.operators import channels, graph
from hearsay.operators.betweenness import estimate_betweenness
from hearsay.operators.messages import normalise
from hearsay.runtime import checkpoint, new_scratch_path
from hearsay.sources.files import load_files
from hearsay.sources.tables import FEED, SEEN_MESSAGES


def _load_all_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed_df = normalise(FEED.load(spark, tables_dir))
    return feed_df.select("payload").union(
        SEEN_MESSAGES.load(spark, tables_dir).select("payload")
    )


def _load_network_graph(spark: SparkSession, tables_dir: str) -> graph.Graph:
    return graph.Graph(
        channels.build_neighbour_arcs(SEEN_MESSAGES.load(spark, tables_dir))
    )


def decode_channel_announcements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the feed's channel announcements and write them as a table of channels and their two nodes."""
    decoded_df = export_decoded(
        FEED.load(spark, tables_dir),
        CHANNEL_ANNOUNCEMENT,
        new_scratch_path(spark, "announcements"),
    )
    channel_cols = [
        "channel_id",
        "block_height",
        "tx_index",
        "output_index",
        "node_1",
        "node_2",
        "features_hex",
    ]
    return decoded_df.select(
        *alias_columns(payload_sha256=sha256_hex("payload")), "first_seq", *channel_cols
    )


def decode_channel_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the feed's channel updates and write them as a table of fees and limits."""
    decoded_df = export_decoded(
        FEED.load(spark, tables_dir), CHANNEL_UPDATE, new_scratch_path(spark, "updates")
    )
    policy_cols = [
        "disabled",
        "stated_time",
        "expiry_delta",
        "min_msat",
        "base_fee_msat",
        "fee_ppm",
        "max_msat",
    ]
    return decoded_df.select(
        *alias_columns(payload_sha256=sha256_hex("payload")),
        "first_seq",
        *channels.DIRECTION_KEY,
        *policy_cols,
    )


def node_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the announced nodes with their latest alias and channel count."""
    return channels.build_node_directory(_load_all_payloads(spark, tables_dir))


def network_snapshot(
    spark: SparkSession, tables_dir: str, moment: datetime = datetime(2025, 1, 4)
) -> DataFrame:
    """Build a snapshot of the network as of `moment` from the archives started before that time."""
    return snapshot_network(load_files(spark, tables_dir), moment)


def channel_policy_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the history of fee and state changes for each channel direction."""
    return channels.build_policy_history(_load_all_payloads(spark, tables_dir))


def network_daily_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the network size, new and expired channels, and typical fee for each day."""
    return channels.compute_daily_churn(_load_all_payloads(spark, tables_dir))


def noisy_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten channels by update traffic for each day."""
    return channels.noisy_channels(normalise(FEED.load(spark, tables_dir)))


def unannounced_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find channels with updates but no announcement, a sign of missed messages."""
    return channels.unannounced_channels(_load_all_payloads(spark, tables_dir))


def network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the connected components of the announced network."""
    components_df = graph.connected_components(_load_network_graph(spark, tables_dir))
    id_cols = alias_columns(node_id=to_hex("node"), component_id=to_hex("component"))
    return components_df.select(*id_cols, "component_nodes", "neighbours")


def node_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the nodes of the announced network by PageRank."""
    ranks_df = graph.pagerank(_load_network_graph(spark, tables_dir))
    return ranks_df.select(
        *alias_columns(node_id=to_hex("node")), "neighbours", "score"
    )


def approx_node_betweenness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each node's betweenness centrality (its share of shortest paths) to measure centralisation."""
    betweenness_df = estimate_betweenness(
        channels.build_neighbour_arcs(SEEN_MESSAGES.load(spark, tables_dir))
    )
    return betweenness_df.select(
        *alias_columns(node_id=to_hex("node")), "neighbours", "betweenness"
    )


def cheapest_routes(
    spark: SparkSession, tables_dir: str, amount_msat: int = 100_000_000
) -> DataFrame:
    """Find the lowest advertised fee from the highest-degree node to every reachable node."""
    arcs_df = checkpoint(
        channels.build_payment_arcs(SEEN_MESSAGES.load(spark, tables_dir), amount_msat)
    )
    source_node_df = (
        arcs_df.groupBy("node").count().orderBy(desc("count"), "node").limit(1)
    )
    routes_df = graph.shortest_paths(arcs_df, source_node_df)
    return routes_df.select(
        *alias_columns(node_id=to_hex("node")), *sql(fee_msat="total"), "hops"
    )
