"""Decode channels, nodes and fees from collected gossip messages.

`payloads` is any DataFrame with a `payload` column and may contain duplicates. Truncated messages
are ignored. The latest message is the one with the greatest `stated_time`, with ties broken by the
greatest payload bytes. Ids stay binary until they are formatted for output.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from hearsay.functions.binary import digest, sha256_hex, to_hex
from hearsay.functions.clock import SECONDS_PER_DAY, as_utc, utc_date
from hearsay.functions.columns import alias_columns, sql
from hearsay.functions.layouts import (
    ChannelAnnouncement,
    ChannelUpdate,
    NodeAnnouncement,
    parse_channel_id,
)
from hearsay.operators.skew import OrderedGroups, running_sum, group_aggregate
from hearsay.runtime import materialize_to_parquet

CHANNEL = ChannelAnnouncement("payload")
NODE = NodeAnnouncement("payload")
UPDATE = ChannelUpdate("payload")
DIRECTION_KEY = ["channel_id", "direction"]
REPLAY_ORDER = ["is_node", "subject_id", "slot"]
# Nodes prune a channel direction that hasn't been updated for this long.
UPDATE_LIFETIME = timedelta(days=14)
_LATEST_MESSAGE_EXPR = "max(struct(stated_time, payload))"


def _hex_id_columns(*id_cols: str) -> dict[str, Column]:
    return {name: to_hex(name) for name in id_cols}


def _parse_updates(payloads: DataFrame) -> DataFrame:
    return payloads.where(UPDATE.is_whole).withColumns(
        {
            "channel_id": UPDATE.raw("channel_id"),
            "direction": UPDATE.direction,
            "stated_time": UPDATE.number("stated_time"),
        }
    )


def decode_announcements(payloads: DataFrame) -> DataFrame:
    """Return complete channel announcements with their decoded fields as columns."""
    channel_id = CHANNEL.raw("channel_id")
    return payloads.where(CHANNEL.is_whole).withColumns(
        {
            "channel_id": to_hex(channel_id),
            **parse_channel_id(channel_id),
            "node_1": to_hex(CHANNEL.raw("node_1")),
            "node_2": to_hex(CHANNEL.raw("node_2")),
            "features_hex": to_hex(CHANNEL.raw("features")),
        }
    )


def decode_updates(payloads: DataFrame) -> DataFrame:
    """Return complete channel updates with their decoded fields as columns."""
    limits = {"min_msat": UPDATE.min_msat, "max_msat": UPDATE.max_msat}
    return _parse_updates(payloads).withColumns(
        {**_hex_id_columns("channel_id"), **UPDATE.policy, **limits}
    )


def get_latest_policies(payloads: DataFrame) -> DataFrame:
    """Return the policy from the latest update of each channel direction. Supports streaming input."""
    return (
        _parse_updates(payloads)
        .groupBy(*DIRECTION_KEY)
        .agg(*sql(newest=_LATEST_MESSAGE_EXPR))
        .select(*DIRECTION_KEY, "newest.*")
        .withColumns(
            {
                **_hex_id_columns("channel_id"),
                **UPDATE.policy,
                "payload_sha256": sha256_hex("payload"),
            }
        )
        .drop("payload")
    )


def build_node_directory(payloads: DataFrame) -> DataFrame:
    """Return each announced node with its latest colour and alias and its channel count."""

    def make_node_record(
        node_id: Column,
        announcement: Column | None = None,
        channel_id: Column | None = None,
    ) -> Column:
        fields = {"node_id": node_id, "payload": announcement, "channel_id": channel_id}
        return struct(
            *alias_columns(
                **{name: lit(value).cast("binary") for name, value in fields.items()}
            )
        )

    # Map both message types to a common per-node schema, so the input is scanned once and needs no join.
    endpoint_records = [
        make_node_record(CHANNEL.raw(field), channel_id=CHANNEL.raw("channel_id"))
        for field in ("node_1", "node_2")
    ]
    announcement_record = make_node_record(
        NODE.raw("node_id"), announcement=col("payload")
    )
    return (
        payloads.select(
            inline(
                when(NODE.is_whole, array(announcement_record)).when(
                    CHANNEL.is_whole, array(*endpoint_records)
                )
            )
        )
        .distinct()
        .withColumn("stated_time", NODE.number("stated_time"))
        .groupBy("node_id")
        .agg(
            *sql(
                announcements="count(payload)",
                newest=_LATEST_MESSAGE_EXPR,
                channels="count(channel_id)",
            )
        )
        .where("announcements > 0")
        .select("node_id", "announcements", "newest.*", "channels")
        .withColumns(
            {
                **_hex_id_columns("node_id"),
                "colour": to_hex(NODE.raw("colour")),
                "alias": NODE.alias_text,
            }
        )
        .select(
            "node_id", "announcements", "stated_time", "colour", "alias", "channels"
        )
    )


def get_announced_directions(
    payloads: DataFrame, update_filter: Column | None = None
) -> DataFrame:
    """Return each direction of an announced channel with its endpoints and latest policy.

    Only updates that match `update_filter` are considered. If announcements conflict, the one with
    the greatest payload bytes is used.
    """
    is_update = (
        UPDATE.is_whole
        if update_filter is None
        else when(UPDATE.is_whole, update_filter).otherwise(False)
    )
    messages = payloads.withColumn("is_update", is_update).where(
        col("is_update") | CHANNEL.is_whole
    )
    update_fields = {
        "direction": UPDATE.direction,
        "stated_time": UPDATE.number("stated_time"),
    }
    channel_id = when(col("is_update"), UPDATE.raw("channel_id")).otherwise(
        CHANNEL.raw("channel_id")
    )
    announcement = ChannelAnnouncement("announcement")
    return (
        messages.withColumns(
            {
                name: when(col("is_update"), field)
                for name, field in update_fields.items()
            }
        )
        .groupBy(channel_id.alias("channel_id"))
        .agg(
            *sql(
                announcement="max(payload) FILTER (WHERE NOT is_update)",
                updates=f"array({_LATEST_MESSAGE_EXPR} FILTER (WHERE direction = 0), {_LATEST_MESSAGE_EXPR} FILTER (WHERE direction = 1))",
            )
        )
        .where("announcement IS NOT NULL")
        .withColumn(
            "nodes", array(announcement.raw("node_1"), announcement.raw("node_2"))
        )
        .selectExpr("channel_id", "nodes", "posexplode(updates) AS (direction, newest)")
        .where("newest IS NOT NULL")
        .selectExpr(
            *DIRECTION_KEY,
            "nodes[direction] AS from_node",
            "nodes[1 - direction] AS to_node",
            "newest.*",
        )
        .withColumns(UPDATE.policy)
        .drop("payload")
    )


def subject_id() -> Column:
    """Return the channel or node id that `payload` refers to, or null if it is not a complete message."""
    return (
        when(CHANNEL.is_whole, CHANNEL.raw("channel_id"))
        .when(UPDATE.is_whole, UPDATE.raw("channel_id"))
        .when(NODE.is_whole, NODE.raw("node_id"))
    )


def build_replay_sequence(payloads: DataFrame) -> DataFrame:
    """Return the minimal set of messages needed to bootstrap a new node, to be sent in `REPLAY_ORDER`.

    A node ignores messages about a channel or node until a channel announcement has referenced it. Each
    channel's announcement (the greatest by bytes, if there are several) therefore comes first, followed by the
    latest update in each direction. The latest announcement of each endpoint node follows after all channels.
    No expiry is applied.
    """
    stated_time = when(UPDATE.is_whole, UPDATE.number("stated_time")).when(
        NODE.is_whole, NODE.number("stated_time")
    )
    slot = when(UPDATE.is_whole, UPDATE.direction + 1).otherwise(0)
    order_cols = alias_columns(
        is_node=NODE.is_whole,
        subject_id=subject_id(),
        slot=slot,
        stated_time=stated_time,
    )
    valid_messages = payloads.select("payload", *order_cols).where(
        "subject_id IS NOT NULL"
    )
    latest_messages, _ = materialize_to_parquet(
        valid_messages.groupBy(*REPLAY_ORDER).agg(
            *sql(payload=f"{_LATEST_MESSAGE_EXPR}.payload")
        )
    )
    subject_keys = [
        (False, col("subject_id")),
        (True, CHANNEL.raw("node_1")),
        (True, CHANNEL.raw("node_2")),
    ]
    subjects = array(
        *(
            struct(*alias_columns(is_node=lit(is_node), subject_id=id_col))
            for is_node, id_col in subject_keys
        )
    )
    announced_subjects = (
        latest_messages.where("NOT is_node AND slot = 0")
        .select(inline(subjects))
        .distinct()
    )
    return latest_messages.join(announced_subjects, ["is_node", "subject_id"])


def get_network_snapshot(payloads: DataFrame, as_of: datetime) -> DataFrame:
    """Return the channel directions that were active at `as_of`, with their policies at that time."""
    as_of_seconds = int(as_utc(as_of).timestamp())
    is_current = UPDATE.number("stated_time").between(
        as_of_seconds - int(UPDATE_LIFETIME.total_seconds()), as_of_seconds
    )
    return get_announced_directions(payloads, is_current).withColumns(
        _hex_id_columns("channel_id", "from_node", "to_node")
    )


def build_policy_history(payloads: DataFrame) -> DataFrame:
    """Return the policy versions of each channel direction, merging consecutive updates with the same policy."""
    updates = _parse_updates(
        payloads.where(UPDATE.is_whole).select("payload").distinct()
    ).withColumns(UPDATE.policy)
    versions = OrderedGroups.materialised(
        updates, DIRECTION_KEY, ["stated_time", "payload"]
    ).runs(list(UPDATE.policy), ["stated_time"])
    return versions.withColumns(_hex_id_columns("channel_id")).select(
        *DIRECTION_KEY,
        *sql(
            version_no="run_no",
            updates="run_length",
            valid_from="stated_time",
            valid_to="next_run.stated_time",
        ),
        *UPDATE.policy,
    )


def _get_daily_active_directions(payloads: DataFrame) -> DataFrame:
    """Return one row per announced channel direction and active `day`, with its `nodes` and that day's policy."""
    is_update = UPDATE.is_whole
    messages = payloads.where(is_update | CHANNEL.is_whole).select(
        "payload",
        *alias_columns(
            channel_id=when(is_update, UPDATE.raw("channel_id")).otherwise(
                CHANNEL.raw("channel_id")
            ),
            direction=when(is_update, UPDATE.direction),
            stated_time=when(is_update, UPDATE.number("stated_time")),
        ),
    )
    announcement = ChannelAnnouncement("announcement")
    next_update_day = "lead(day) OVER (PARTITION BY channel_id, direction ORDER BY day)"
    # Aggregate to one row per channel, direction and day first, so the number of days bounds each window partition.
    return (
        messages.groupBy(*DIRECTION_KEY, *sql(day=f"stated_time div {SECONDS_PER_DAY}"))
        .agg(*sql(payload=f"{_LATEST_MESSAGE_EXPR}.payload"))
        .withColumn(
            "announcement",
            expr("max(if(day IS NULL, payload, NULL)) OVER (PARTITION BY channel_id)"),
        )
        .withColumn(
            "until", expr(f"least({next_update_day}, day + {UPDATE_LIFETIME.days})")
        )
        .where("day IS NOT NULL AND announcement IS NOT NULL")
        .withColumns(
            {
                "nodes": array(announcement.raw("node_1"), announcement.raw("node_2")),
                **UPDATE.policy,
            }
        )
        .selectExpr(
            "channel_id",
            "nodes",
            "disabled",
            "fee_ppm",
            "explode(sequence(day, until - 1)) AS day",
        )
    )


def compute_daily_churn(payloads: DataFrame) -> DataFrame:
    """Compute each day's network size, counts of appeared and lapsed channels, and lower median fee rate."""
    active_directions, _ = materialize_to_parquet(
        _get_daily_active_directions(payloads)
    )
    channel_window = "OVER (PARTITION BY channel_id ORDER BY day)"
    churn_rows_expr = """inline(array(struct(day, 1 AS live, appears AS appeared, 0 AS lapsed),
                                   struct(day + 1 AS day, 0 AS live, 0 AS appeared, lapses AS lapsed)))"""
    channel_counts = (
        active_directions.select("channel_id", "day")
        .distinct()
        .withColumn(
            "appears", expr(f"int(lag(day) {channel_window} IS DISTINCT FROM day - 1)")
        )
        .withColumn(
            "lapses", expr(f"int(lead(day) {channel_window} IS DISTINCT FROM day + 1)")
        )
        .selectExpr(churn_rows_expr)
        .groupBy("day")
        .agg(
            *sql(
                live_channels="sum(live)",
                appeared="sum(appeared)",
                lapsed="sum(lapsed)",
            )
        )
    )
    node_counts = (
        active_directions.select("day", explode("nodes"))
        .distinct()
        .groupBy("day")
        .agg(*sql(live_nodes="count(*)"))
    )
    fee_counts = (
        active_directions.where("NOT disabled").groupBy("day", "fee_ppm").count()
    )
    cumulative_counts = OrderedGroups.materialised(
        fee_counts, ["day"], ["fee_ppm"]
    ).scan(
        so_far=running_sum(col("count")), enabled=group_aggregate(F.sum, col("count"))
    )
    median_expr = "min(fee_ppm) FILTER (WHERE 2 * so_far >= enabled)"
    fee_stats = cumulative_counts.rows.groupBy("day").agg(
        *sql(enabled_directions="max(enabled)", median_fee_ppm=median_expr)
    )
    daily_stats = (
        channel_counts.join(node_counts, "day", "left")
        .join(fee_stats, "day", "left")
        .fillna(0, ["live_nodes", "enabled_directions"])
    )
    metric_cols = [
        "live_channels",
        "live_nodes",
        "appeared",
        "lapsed",
        "enabled_directions",
        "median_fee_ppm",
    ]
    return daily_stats.selectExpr(
        "date_from_unix_date(int(day)) AS network_day", *metric_cols
    )


def noisy_channels(messages: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` channels by update deliveries, with their share of the daily total."""
    channel_counts = (
        _parse_updates(messages)
        .groupBy(utc_date("arrival_ts").alias("arrival_day"), "channel_id", "digest")
        .count()
        .groupBy("arrival_day", "channel_id")
        .agg(*sql(deliveries="sum(count)", distinct_updates="count(*)"))
    )
    daily_totals = channel_counts.groupBy(*sql(day="arrival_day")).agg(
        *sql(day_deliveries="sum(deliveries)")
    )
    # Spark also applies the rank limit before the shuffle, so a day's task receives only each partition's top rows.
    rank_window = Window.partitionBy("arrival_day").orderBy(
        desc("deliveries"), "channel_id"
    )
    return (
        channel_counts.withColumn("day_rank", row_number().over(rank_window))
        .where(col("day_rank") <= top_n)
        .join(daily_totals, expr("arrival_day <=> day"))
        .withColumns(
            {
                **_hex_id_columns("channel_id"),
                "day_share": expr("deliveries / day_deliveries"),
            }
        )
        .select(
            "arrival_day",
            "day_rank",
            "channel_id",
            "deliveries",
            "distinct_updates",
            "day_share",
        )
    )


def unannounced_channels(payloads: DataFrame) -> DataFrame:
    """Return the channels that have updates but no announcement."""
    update = struct(
        *alias_columns(
            digest=digest("payload"),
            direction=UPDATE.direction,
            stated_time=UPDATE.number("stated_time"),
        )
    )
    channel_id = when(isnull("update"), CHANNEL.raw("channel_id")).otherwise(
        UPDATE.raw("channel_id")
    )
    return (
        payloads.where(UPDATE.is_whole | CHANNEL.is_whole)
        .withColumn("update", when(UPDATE.is_whole, update))
        .select(channel_id.alias("channel_id"), "update.*")
        .distinct()
        .groupBy("channel_id")
        .agg(
            *sql(
                is_announced="any(direction IS NULL)",
                updates="count(direction)",
                directions="max(direction) - min(direction) + 1",
                first_stated_time="min(stated_time)",
                last_stated_time="max(stated_time)",
            )
        )
        .where("NOT is_announced")
        .drop("is_announced")
        .withColumns(_hex_id_columns("channel_id"))
    )


def profile_channel_updates(payloads: DataFrame, min_updates: int = 3) -> DataFrame:
    """Compute update and fee statistics for each channel direction with at least `min_updates` distinct updates."""
    updates = _parse_updates(payloads).select(
        *DIRECTION_KEY,
        digest("payload"),
        *alias_columns(
            disabled=UPDATE.policy["disabled"], fee_ppm=UPDATE.policy["fee_ppm"]
        ),
    )
    return (
        updates.distinct()
        .groupBy(*DIRECTION_KEY, "fee_ppm")
        .agg(*sql(updates="count(*)", disabled="count_if(disabled)"))
        .groupBy(*DIRECTION_KEY)
        .agg(
            *sql(
                updates="sum(updates)",
                disabled_share="sum(disabled) / sum(updates)",
                fee_levels="count(*)",
                mean_log_fee="sum(updates * ln(1 + fee_ppm)) / sum(updates)",
            )
        )
        .where(col("updates") >= min_updates)
        .withColumns(_hex_id_columns("channel_id"))
    )


def build_neighbour_arcs(payloads: DataFrame) -> DataFrame:
    """Return distinct (`node`, `target`) arcs in both directions between nodes that share an announced channel."""
    return (
        payloads.where(CHANNEL.is_whole)
        .select(*alias_columns(one=CHANNEL.raw("node_1"), other=CHANNEL.raw("node_2")))
        .selectExpr(
            "inline(array(struct(one AS node, other AS target), struct(other AS node, one AS target)))"
        )
        .where("node != target")
        .distinct()
    )


def build_payment_arcs(payloads: DataFrame, amount_msat: int) -> DataFrame:
    """Return a (`node`, `target`) arc per enabled channel direction, with the `cost` of forwarding `amount_msat`."""
    return (
        get_announced_directions(payloads)
        .where("NOT disabled AND from_node != to_node")
        .selectExpr(
            "from_node AS node",
            "to_node AS target",
            f"base_fee_msat + fee_ppm * {amount_msat}BD div 1000000 AS cost",
        )
    )
