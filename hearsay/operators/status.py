"""Derive service health from a log of status changes and handled messages, ordered solely by `op_seq`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when

from hearsay.functions.clock import seconds_between
from hearsay.functions.columns import sql
from hearsay.operators.skew import OrderedGroups

SERVICE_KEY = ["process_id", "service"]
REGISTERED_SERVICES = ("bridge", "dedup", "archiver", "syncer")
INITIAL_STATUS = "stopped"


def _filter_service_ops(ops: DataFrame, *op_kinds: str) -> DataFrame:
    return ops.where(
        col("service").isin(*REGISTERED_SERVICES) & col("op_kind").isin(*op_kinds)
    )


def _get_last_messages(ops: DataFrame) -> DataFrame:
    """Return each service's last message, with its distinct message count in `_messages`.

    Messages are counted in a bitmap with one word per 64 consecutive `op_seq` values. Duplicates set the
    same bit, so they are counted once without any task holding a row per message.
    """
    bit_mask = "shiftleft(1L, int(op_seq & 63))"
    latest_op_aggs = sql(op_seq="max(op_seq)", op_ts="max_by(op_ts, op_seq)")
    return (
        _filter_service_ops(ops, "message")
        .groupBy(*SERVICE_KEY, *sql(word="shiftright(op_seq, 6)"))
        .agg(*sql(bits=f"bit_or({bit_mask})"), *latest_op_aggs)
        .groupBy(*SERVICE_KEY)
        .agg(
            *sql(_messages="sum(bit_count(bits))", op_kind="'message'"), *latest_op_aggs
        )
    )


def summarise_services(ops: DataFrame) -> DataFrame:
    """Return one row per registered service with operations. `last_update` is null if no status was reported."""
    return (
        _filter_service_ops(ops, "status")
        .unionByName(_get_last_messages(ops), allowMissingColumns=True)
        .groupBy(*SERVICE_KEY)
        .agg(
            *sql(
                latest="max_by(struct(new_status, error_text, op_ts), op_seq) FILTER (WHERE op_kind = 'status')",
                message_count="coalesce(sum(_messages), 0)",
                last_message_ts="max_by(op_ts, op_seq) FILTER (WHERE op_kind = 'message')",
                last_op_seq="max(op_seq)",
            )
        )
        .selectExpr(
            *SERVICE_KEY,
            f"if(latest IS NULL, '{INITIAL_STATUS}', latest.new_status) AS status",
            "latest.error_text",
            "latest.op_ts AS last_update",
            "message_count",
            "last_message_ts",
            "last_op_seq",
        )
    )


def merge_summaries(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return the rows of `later`, updated to also cover the operations summarised in `earlier`."""
    earlier_structs = earlier.selectExpr(*SERVICE_KEY, "struct(*) AS earlier")
    use_earlier_status = "last_update IS NULL AND earlier IS NOT NULL"
    return later.join(earlier_structs, SERVICE_KEY, "left").select(
        *SERVICE_KEY,
        *sql(
            **{
                name: f"if({use_earlier_status}, earlier.{name}, {name})"
                for name in ("status", "error_text", "last_update")
            },
            message_count="message_count + coalesce(earlier.message_count, 0)",
            last_message_ts="coalesce(last_message_ts, earlier.last_message_ts)",
        ),
        "last_op_seq",
    )


def get_service_status(ops: DataFrame) -> DataFrame:
    """Return the current state of every registered service in every process, including those with no operations."""
    services = (
        ops.select("process_id")
        .distinct()
        .withColumn("service", explode(lit(list(REGISTERED_SERVICES))))
    )
    return (
        services.join(summarise_services(ops), SERVICE_KEY, "left")
        .withColumn(
            "status", expr(f"if(last_op_seq IS NULL, '{INITIAL_STATUS}', status)")
        )
        .fillna(0, "message_count")
        .drop("last_op_seq")
    )


def find_error_episodes(ops: DataFrame) -> DataFrame:
    """Return each run of consecutive error reports per service, with the status that ended it."""
    status_changes = (
        _filter_service_ops(ops, "status")
        .distinct()
        .withColumn("is_error", expr("new_status <=> 'error'"))
    )
    runs = OrderedGroups.materialised(status_changes, SERVICE_KEY, ["op_seq"]).runs(
        ["is_error"], ["op_ts", "new_status"]
    )
    duration = seconds_between("op_ts", "next_run.op_ts")
    return runs.where("is_error").select(
        *SERVICE_KEY,
        *sql(
            start_seq="op_seq",
            start_ts="op_ts",
            first_error="error_text",
            error_reports="run_length",
            end_ts="next_run.op_ts",
            end_status="next_run.new_status",
        ),
        when(duration < 0, 0.0).otherwise(duration).alias("duration_seconds"),
    )
