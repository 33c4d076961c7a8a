"""Compute counter values from a log of set, increment and reset operations.

A counter starts at 0 and its operations apply in `op_seq` order. `set` assigns a string, a number or
null, `reset` assigns 0, and `increment` adds to a number but leaves strings and nulls unchanged.

Any sequence of operations reduces to a single *effect*, which either `overwrites` the value with
`num_value` or `text_value`, or adds `num_value` to it. Combining effects in order is associative, so a
hot key can be aggregated in parallel slices, and a stream can resume from its stored values.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    first,
    isnotnull,
    lag,
    lit,
    struct,
    substring_index,
    timestamp_seconds,
    unix_seconds,
    when,
)

from hearsay.functions.clock import (
    MICROS_PER_SECOND,
    Rotation,
    as_utc,
    floor_time,
    hour_start,
    micros_between,
    parse_zoned_time,
    integer_divide,
)
from hearsay.functions.columns import alias_columns, sql
from hearsay.functions.display import age_text, duration_text, size_text
from hearsay.operators.skew import SLICE_COL, OrderedGroups

COUNTER_KEY = ["process_id", "metric_key"]
STAGES = ("bridge", "dedup", "archiver")
CURRENT_FILE_KEY = "archiver.current_file"
OPEN_MESSAGES_KEY = "archiver.current_file_messages"
OPEN_BYTES_KEY = "archiver.current_file_bytes"
# Numeric metrics shown on the dashboard for each stage.
DASHBOARD_KEYS = (
    "bridge.incoming",
    "bridge.published",
    "bridge.invalid",
    "bridge.errors",
    "bridge.publish_errors",
    "dedup.incoming",
    "dedup.outgoing",
    "dedup.db_size",
    "dedup.duplicates",
    "dedup.errors",
    "archiver.incoming",
    "archiver.errors",
    OPEN_MESSAGES_KEY,
    OPEN_BYTES_KEY,
    "archiver.seconds_since_rotation",
)
LAST_PROCESSED_SUFFIX = ".last_processed_time"


def _group_effects(ops: DataFrame, *extra_cols: Column) -> OrderedGroups:
    effects = ops.where("op_kind IN ('set', 'increment', 'reset')").select(
        *COUNTER_KEY,
        "op_seq",
        *sql(
            overwrites="op_kind != 'increment'",
            num_value="""CASE WHEN op_kind = 'increment' THEN coalesce(num_value, 1)
                              WHEN op_kind = 'reset' THEN 0
                              WHEN text_value IS NULL THEN num_value END""",
            text_value="if(op_kind = 'set', text_value, NULL)",
        ),
        *extra_cols,
    )
    return OrderedGroups.of(effects, COUNTER_KEY, ["op_seq"])


def combine_effects(
    effects: DataFrame, group_cols: Sequence[str] = tuple(COUNTER_KEY)
) -> DataFrame:
    """Reduce each group's effects to a single effect equivalent to applying them in `op_seq` order."""
    last_overwrite_seq = expr("max(if(overwrites, op_seq, NULL))").over(
        Window.partitionBy(*group_cols)
    )
    return (
        effects.withColumn("base_seq", last_overwrite_seq)
        .groupBy(*group_cols)
        .agg(
            *sql(
                op_seq="max(op_seq)",
                overwrites="any(overwrites)",
                num_value="""if(any(op_seq = base_seq AND num_value IS NULL), NULL,
                                sum(num_value) FILTER (WHERE base_seq IS NULL OR op_seq >= base_seq))""",
                text_value="max(text_value) FILTER (WHERE op_seq = base_seq)",
                operations="sum(operations)",
            )
        )
    )


def compute_net_effects(ops: DataFrame) -> DataFrame:
    """Return each counter's net effect and operation count, after deduplicating its operations."""
    groups = _group_effects(ops)
    per_slice = combine_effects(
        groups.rows.distinct().withColumn("operations", lit(1)),
        [*COUNTER_KEY, SLICE_COL],
    )
    return (
        combine_effects(per_slice)
        if groups.has_hot_groups
        else per_slice.drop(SLICE_COL)
    )


def fold_metrics(ops: DataFrame) -> DataFrame:
    """Return the final value of each counter for each process."""
    return compute_net_effects(ops).selectExpr(
        *COUNTER_KEY, "num_value", "text_value", "operations", "op_seq AS last_op_seq"
    )


def _with_cumulative_effect(
    effects: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Add `so_far`, the cumulative effect up to and including each row within `partition_cols`."""
    frame = (Window.unboundedPreceding, Window.currentRow)
    running_window = (
        Window.partitionBy(*partition_cols).orderBy("op_seq").rowsBetween(*frame)
    )
    since_overwrite = (
        Window.partitionBy(*partition_cols, "base_seq")
        .orderBy("op_seq")
        .rowsBetween(*frame)
    )
    cumulative_fields = alias_columns(
        overwrites=isnotnull("base_seq"),
        num_value=when(
            isnotnull(first("num_value").over(since_overwrite)),
            F.sum("num_value").over(since_overwrite),
        ),
        text_value=first("text_value").over(since_overwrite),
    )
    with_base_seq = effects.withColumn(
        "base_seq", expr("max(if(overwrites, op_seq, NULL))").over(running_window)
    )
    return with_base_seq.withColumn("so_far", struct(*cumulative_fields)).drop(
        "base_seq"
    )


def build_hourly_history(ops: DataFrame) -> DataFrame:
    """Return each counter's value after the last operation of each hour, and its change from the previous snapshot."""
    effects = _group_effects(
        ops, hour_start("op_ts").alias("hour_start")
    ).rows.distinct()
    # One snapshot per slice and hour. `own` is the cumulative effect since the start of the slice.
    snapshots = (
        _with_cumulative_effect(effects, [*COUNTER_KEY, SLICE_COL])
        .groupBy(*COUNTER_KEY, SLICE_COL, "hour_start")
        .agg(
            *sql(
                op_seq="max(op_seq)",
                own="max_by(so_far, op_seq)",
                operations="count(*)",
            )
        )
        .withColumn(
            "ends_slice",
            col("op_seq")
            == F.max("op_seq").over(Window.partitionBy(*COUNTER_KEY, SLICE_COL)),
        )
    )
    # Only a slice's last snapshot carries its effect forward, so a row's predecessors combine to the earlier slices' effect.
    carried_effects = snapshots.select(
        "*",
        *sql(
            overwrites="ends_slice AND own.overwrites",
            num_value="if(ends_slice, own.num_value, 0)",
            text_value="if(ends_slice, own.text_value, NULL)",
        ),
    )
    value_expr = """if(own.overwrites OR earlier IS NULL, own,
                  struct(true AS overwrites, earlier.num_value + own.num_value AS num_value, earlier.text_value))"""
    counter_window = Window.partitionBy(*COUNTER_KEY)
    return (
        _with_cumulative_effect(carried_effects, COUNTER_KEY)
        .withColumn("earlier", lag("so_far").over(counter_window.orderBy("op_seq")))
        .groupBy(*COUNTER_KEY, "hour_start")
        .agg(*sql(operations="sum(operations)", value=f"max_by({value_expr}, op_seq)"))
        .select(
            *COUNTER_KEY,
            "hour_start",
            "operations",
            "value.num_value",
            "value.text_value",
        )
        .withColumn(
            "value_change",
            col("num_value")
            - lag("num_value").over(counter_window.orderBy("hour_start")),
        )
    )


def compute_stage_totals(ops: DataFrame, stage: str) -> DataFrame:
    """Aggregate the counters of one stage across all processes."""
    return (
        fold_metrics(ops.where(col("metric_key").startswith(f"{stage}.")))
        .groupBy("metric_key")
        .agg(
            *sql(
                processes="count(*)",
                numeric_processes="count(num_value)",
                total_value="coalesce(sum(num_value), 0)",
                max_value="max(num_value)",
            )
        )
    )


def _numeric_metric_expr(key: str) -> str:
    return f"if(any(metric_key = '{key}'), max(num_value) FILTER (WHERE metric_key = '{key}'), 0)"


def _text_metric_expr(key: str) -> str:
    return f"max(text_value) FILTER (WHERE metric_key = '{key}')"


def build_dashboard(ops: DataFrame) -> DataFrame:
    """Return one row of dashboard metrics per process. Missing counters are 0 and non-numeric ones are null."""
    metrics = fold_metrics(
        ops.where(col("metric_key").isin(*DASHBOARD_KEYS, CURRENT_FILE_KEY))
    )
    numeric_exprs = {
        key.replace(".", "_"): _numeric_metric_expr(key) for key in DASHBOARD_KEYS
    }
    current_file_expr = f"coalesce({_text_metric_expr(CURRENT_FILE_KEY)}, 'N/A')"
    return (
        ops.select("process_id")
        .distinct()
        .join(metrics, "process_id", "left")
        .groupBy("process_id")
        .agg(*sql(**numeric_exprs, current_file=current_file_expr))
        .selectExpr(
            "*",
            "try_cast(archiver_current_file_bytes AS bigint) AS whole_bytes",
            "try_cast(archiver_seconds_since_rotation AS bigint) AS whole_seconds",
        )
        .withColumns(
            {
                "size_text": size_text("whole_bytes"),
                "rotation_text": duration_text("whole_seconds"),
            }
        )
        .drop("whole_bytes", "whole_seconds")
    )


def compute_stage_freshness(ops: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return the time since each stage last processed a message. `now` defaults to the latest `op_ts` in the log."""
    metric_keys = [stage + LAST_PROCESSED_SUFFIX for stage in STAGES]
    metrics = fold_metrics(ops.where(col("metric_key").isin(metric_keys))).withColumn(
        "stage", substring_index("metric_key", ".", 1)
    )
    stages = (
        ops.select("process_id")
        .distinct()
        .withColumn("stage", explode(lit(list(STAGES))))
    )
    as_of = ops.agg(F.max("op_ts")).scalar() if now is None else lit(as_utc(now))
    never_processed = expr("coalesce(text_value = '', num_value = 0, true)")
    return (
        stages.join(metrics, ["process_id", "stage"], "left")
        .withColumn(
            "age_seconds",
            integer_divide(
                micros_between(parse_zoned_time("text_value"), as_of), MICROS_PER_SECOND
            ),
        )
        .withColumn(
            "age_text",
            coalesce(
                when(never_processed, "Never"), age_text("age_seconds"), lit("Unknown")
            ),
        )
        .select("process_id", "stage", "age_seconds", "age_text")
    )


def get_open_archives(
    ops: DataFrame, now: datetime | None = None, rotation: Rotation = Rotation.HOURLY
) -> DataFrame:
    """Return each process's open file and time to the next flush. `now` defaults to the process's latest `op_ts`."""
    metrics = fold_metrics(
        ops.where(
            col("metric_key").isin(CURRENT_FILE_KEY, OPEN_MESSAGES_KEY, OPEN_BYTES_KEY)
        )
    )
    metric_cols = sql(
        current_file=_text_metric_expr(CURRENT_FILE_KEY),
        open_messages=_numeric_metric_expr(OPEN_MESSAGES_KEY),
        open_bytes=_numeric_metric_expr(OPEN_BYTES_KEY),
    )
    period_end = timestamp_seconds(
        unix_seconds(floor_time("as_of", rotation.seconds)) + rotation.seconds
    )
    return (
        ops.groupBy("process_id")
        .agg((F.max("op_ts") if now is None else lit(as_utc(now))).alias("as_of"))
        .join(metrics, "process_id", "left")
        .groupBy("process_id", "as_of")
        .agg(*metric_cols)
        .withColumn("whole_bytes", expr("try_cast(open_bytes AS bigint)"))
        .withColumn("size_text", size_text("whole_bytes"))
        .withColumn("next_flush", when(isnotnull("current_file"), period_end))
        .withColumn(
            "flush_seconds",
            integer_divide(micros_between("as_of", "next_flush"), MICROS_PER_SECOND),
        )
        .withColumn("flush_text", duration_text("flush_seconds"))
        .drop("whole_bytes")
    )


def compute_stage_health(ops: DataFrame, services: DataFrame) -> DataFrame:
    """Join each stage's status from `get_service_status` with its throughput counters and gauges."""
    metric_keys = [
        *DASHBOARD_KEYS,
        CURRENT_FILE_KEY,
        *(stage + LAST_PROCESSED_SUFFIX for stage in STAGES),
    ]
    entries_expr = "collect_list(struct(substring_index(metric_key, '.', -1), struct(num_value, text_value)))"
    metrics = (
        fold_metrics(ops.where(col("metric_key").isin(metric_keys)))
        .groupBy("process_id", substring_index("metric_key", ".", 1).alias("service"))
        .agg(*sql(own=f"map_from_entries({entries_expr})"))
    )
    outgoing_key_expr = "CASE service WHEN 'bridge' THEN 'published' WHEN 'dedup' THEN 'outgoing' ELSE 'incoming' END"
    return (
        services.where(col("service").isin(*STAGES))
        .join(metrics, ["process_id", "service"], "left")
        .select(
            "process_id",
            *sql(
                stage="service",
                status="status",
                incoming="bigint(coalesce(own.incoming.num_value, 0))",
                outgoing=f"bigint(coalesce(own[{outgoing_key_expr}].num_value, 0))",
            ),
            parse_zoned_time(f"own{LAST_PROCESSED_SUFFIX}.text_value").alias(
                "last_processed_ts"
            ),
            *sql(
                db_size="bigint(own.db_size.num_value)",
                current_file="own.current_file.text_value",
                current_file_messages="bigint(own.current_file_messages.num_value)",
                current_file_bytes="bigint(own.current_file_bytes.num_value)",
            ),
        )
    )
