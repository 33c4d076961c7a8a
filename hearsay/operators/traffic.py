"""Feed traffic metrics: volume, duplicates, peer contribution and gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    unix_micros,
)

from hearsay.functions.binary import byte_count
from hearsay.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    floor_time,
    hour_start,
    seconds_between,
    utc_date,
)
from hearsay.functions.columns import alias_columns, sql
from hearsay.functions.framing import archive_bytes
from hearsay.functions.messages import get_first_header
from hearsay.operators.dedup import classify_deliveries, flag_stored
from hearsay.operators.lookups import broadcast_if_small
from hearsay.operators.skew import (
    OrderedGroups,
    row_number,
    running_sum,
    group_aggregate,
)
from hearsay.runtime import checkpoint_and_count

SILENCE_SECONDS = 180
RETENTION_SECONDS = (60, 3_600, 21_600, 86_400, 604_800)
UNKNOWN_PEER = "(unknown)"


def compute_hourly_counts(messages: DataFrame) -> DataFrame:
    """Count messages and bytes per hour, including duplicates. Also supports streaming DataFrames."""
    return messages.groupBy(*alias_columns(hour_start=hour_start("arrival_ts"))).agg(
        *alias_columns(
            messages=count("*"),
            payload_bytes=F.sum("payload_bytes"),
            archive_bytes=archive_bytes("payload_bytes"),
            last_arrival_ts=F.max("arrival_ts"),
        )
    )


def compute_hourly_traffic(messages: DataFrame, seen_messages: DataFrame) -> DataFrame:
    """Count new, already stored and duplicate deliveries per hour and message type."""
    # Pre-aggregate to at most one row per message and hour, regardless of the number of deliveries.
    per_hour = messages.groupBy(
        "digest",
        "message_type",
        "payload_bytes",
        *alias_columns(hour_start=hour_start("arrival_ts")),
    ).agg(
        *sql(deliveries="count(*)", body_bytes="sum(body_bytes)", first_seq="min(seq)")
    )
    is_new = expr(
        "NOT is_stored AND first_seq = min(first_seq) OVER (PARTITION BY digest)"
    )
    return (
        flag_stored(per_hour, seen_messages)
        .withColumn("is_new", is_new)
        .groupBy("hour_start", "message_type")
        .agg(
            *sql(
                deliveries="sum(deliveries)",
                known_before="sum(if(is_stored, deliveries, 0))",
                new_messages="count_if(is_new)",
                repeats="sum(if(is_stored, 0, deliveries)) - count_if(is_new)",
                body_bytes="sum(body_bytes)",
                new_bytes="sum(if(is_new, payload_bytes, 0))",
                dropped_share="1 - count_if(is_new) / sum(deliveries)",
            )
        )
    )


def compute_duplicate_delays(
    messages: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of the delay from first arrival to each duplicate, per message type.

    Percentiles are derived from cumulative counts over the sorted delays, so no single task has to
    hold all the values for a message type.
    """
    deliveries = messages.selectExpr(
        "digest", "message_type", "unix_micros(arrival_ts) AS micros", "seq"
    ).distinct()
    duplicates = (
        OrderedGroups.materialised(deliveries, ["digest"], ["micros", "seq"])
        .scan(delivery_no=row_number(), earliest=group_aggregate(F.min, col("micros")))
        .rows.where("delivery_no > 1")
    )
    delay_counts = duplicates.groupBy(
        "message_type", *sql(delay="micros - earliest")
    ).agg(*sql(repeats="count(*)", first_repeats="count_if(delivery_no = 2)"))
    ranked = OrderedGroups.materialised(delay_counts, ["message_type"], ["delay"]).scan(
        rank=running_sum(col("repeats")), size=group_aggregate(F.sum, col("repeats"))
    )
    return ranked.rows.groupBy("message_type").agg(
        *sql(
            repeated_payloads="sum(first_repeats)",
            repeats="sum(repeats)",
            **{
                f"p{p}_seconds": f"min(delay) FILTER (WHERE rank * 100 >= size * {p}) / {MICROS_PER_SECOND}"
                for p in percentiles
            },
            max_seconds=f"max(delay) / {MICROS_PER_SECOND}",
        )
    )


def compute_retention_tradeoff(
    messages: DataFrame, retention_seconds: Sequence[int] = RETENTION_SECONDS
) -> DataFrame:
    """For each retention period, count duplicates that arrive more than that long after the previous delivery."""
    # Bucket by the shortest retention period: duplicates within a bucket are always caught, so the
    # per-message window needs only each bucket's first and last timestamp. Its size is therefore
    # bounded by the time range rather than the number of deliveries.
    time_buckets = messages.groupBy(
        "digest", "payload_bytes", floor_time("arrival_ts", min(retention_seconds))
    ).agg(
        *sql(
            deliveries="count(DISTINCT seq)",
            earliest="min(unix_micros(arrival_ts))",
            latest="max(unix_micros(arrival_ts))",
        )
    )
    gap = expr("earliest - lag(latest) OVER (PARTITION BY digest ORDER BY earliest)")
    leak_count_exprs = {
        f"leaks_{seconds}": f"count_if(gap > {seconds * MICROS_PER_SECOND})"
        for seconds in retention_seconds
    }
    per_message = (
        time_buckets.withColumn("gap", gap)
        .groupBy("digest", "payload_bytes")
        .agg(*sql(repeats="sum(deliveries) - 1", **leak_count_exprs))
    )
    retention_metrics = [
        struct(
            *sql(
                retention_seconds=f"{seconds}L",
                repeats="coalesce(sum(repeats), 0)",
                leaked_repeats=f"coalesce(sum(leaks_{seconds}), 0)",
                leaked_payloads=f"count_if(leaks_{seconds} > 0)",
                leaked_bytes=f"coalesce(sum(leaks_{seconds} * payload_bytes), 0)",
                leaked_share=f"try_divide(sum(leaks_{seconds}), sum(repeats))",
            )
        )
        for seconds in retention_seconds
    ]
    return per_message.agg(array(*retention_metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def peer_contribution(feed: DataFrame) -> DataFrame:
    """Count the messages each relaying peer delivered in total, delivered first and delivered exclusively."""
    peer = coalesce(get_first_header("headers", "peer"), lit(UNKNOWN_PEER))
    peer_message_pairs = (
        classify_deliveries(feed.withColumn("peer", peer))
        .select("peer", "digest", "is_valid", "seq")
        .distinct()
        .groupBy("peer", "digest", "is_valid")
        .agg(*sql(deliveries="count(*)", first_seq="min(seq)"))
    )
    # Aggregate per peer and per message in one pass. Each per-message row is attributed to the peer
    # that delivered the message first.
    subtotals = (
        peer_message_pairs.withColumn("sender", col("peer"))
        .groupingSets([["sender"], ["digest"]], "sender", "digest")
        .agg(
            *sql(
                peer="min_by(peer, first_seq)",
                deliveries="sum(deliveries)",
                invalid_deliveries="sum(if(is_valid, 0, deliveries))",
                valid_pairs="count_if(is_valid)",
            )
        )
    )
    return subtotals.groupBy("peer").agg(
        *sql(
            deliveries="sum(deliveries) FILTER (WHERE digest IS NULL)",
            invalid_deliveries="sum(invalid_deliveries) FILTER (WHERE digest IS NULL)",
            distinct_payloads="sum(valid_pairs) FILTER (WHERE digest IS NULL)",
            first_payloads="count_if(sender IS NULL AND valid_pairs > 0)",
            sole_payloads="count_if(sender IS NULL AND valid_pairs = 1)",
        )
    )


def bucket_activity(feed: DataFrame, gap_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Aggregate the feed into time buckets of `gap_seconds`, so that no bucket can span a session gap."""
    return (
        feed.groupBy(floor_time("arrival_ts", gap_seconds).alias("slot"))
        .agg(
            *sql(
                first_arrival_ts="min(arrival_ts)",
                last_arrival_ts="max(arrival_ts)",
                messages="count(*)",
            ),
            F.sum(byte_count("body")).alias("body_bytes"),
        )
        .drop("slot")
    )


def merge_sessions(
    intervals: DataFrame, gap_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Merge activity intervals that overlap or are at most `gap_seconds` apart into sessions.

    Intervals are first merged within each day, in parallel. The global merge then sees only one row
    per day plus one per gap, so its input is bounded by the time range rather than the data volume.
    """

    def merge_intervals(df: DataFrame, partition_cols: list[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("first_arrival_ts")
        prev_max_end = F.max(unix_micros("last_arrival_ts")).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn(
                "follows_gap",
                unix_micros("first_arrival_ts") - prev_max_end
                > gap_seconds * MICROS_PER_SECOND,
            )
            .withColumn("stretch", count_if("follows_gap").over(window))
            .groupBy(*partition_cols, "stretch")
            .agg(
                *sql(
                    first_arrival_ts="min(first_arrival_ts)",
                    last_arrival_ts="max(last_arrival_ts)",
                    messages="sum(messages)",
                    body_bytes="sum(body_bytes)",
                )
            )
            .drop(*partition_cols, "stretch")
        )

    return merge_intervals(
        merge_intervals(
            intervals.withColumn("day", utc_date("first_arrival_ts")), ["day"]
        ),
        [],
    )


def find_feed_gaps(
    feed: DataFrame, status_ops: DataFrame, gap_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Find gaps between arrivals longer than `gap_seconds` and count the bridge errors reported during each."""
    gaps = (
        merge_sessions(bucket_activity(feed, gap_seconds), gap_seconds)
        .select(
            *sql(
                silence_start="last_arrival_ts",
                silence_end="lead(first_arrival_ts) OVER (ORDER BY first_arrival_ts)",
            )
        )
        .where("silence_end IS NOT NULL")
    )
    # Explode each gap into the days it spans to turn the range join into an equi-join.
    day_exprs = {
        ts_col: f"floor(unix_seconds({ts_col}) / {SECONDS_PER_DAY})"
        for ts_col in ("silence_start", "silence_end", "op_ts")
    }
    days = expr(
        f"explode(sequence({day_exprs['silence_start']}, {day_exprs['silence_end']}))"
    )
    gap_days, row_count = checkpoint_and_count(gaps.withColumn("day", days))
    errors = (
        status_ops.where(
            "service = 'bridge' AND op_kind = 'status' AND new_status = 'error'"
        )
        .select("op_seq", "op_ts", *sql(day=day_exprs["op_ts"]))
        .distinct()
        .join(broadcast_if_small(gap_days, row_count), "day")
        .where("op_ts >= silence_start AND op_ts < silence_end")
    )
    return (
        gap_days.unionByName(errors, allowMissingColumns=True)
        .groupBy("silence_start", "silence_end")
        .agg(
            *alias_columns(
                silence_seconds=seconds_between("silence_start", "silence_end"),
                bridge_errors=count("op_seq"),
            )
        )
    )
