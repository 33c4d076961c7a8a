"""Compute the file, shard and byte offset of each message under archive file rotation.

`unique_messages` has one row per distinct message, with `first_seq`, `arrival_ts` and `payload_bytes`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lag, struct, when

from hearsay.functions.binary import to_hex
from hearsay.functions.clock import (
    MICROS_PER_SECOND,
    Rotation,
    floor_time,
    hour_start,
    micros_between,
    integer_divide,
    utc_date,
)
from hearsay.functions.columns import alias_columns, sql
from hearsay.functions.display import duration_text
from hearsay.functions.framing import HEADER, framed_bytes, length_prefix
from hearsay.functions.names import archive_name
from hearsay.operators.skew import (
    OrderedGroups,
    row_number,
    running_sum,
    group_aggregate,
)


def _explode_rotations(df: DataFrame, time_col: str) -> DataFrame:
    """Emit each row once per `rotation`, with the `period_start` and `period_seconds` of its `time_col` period."""
    periods = [
        struct(
            *sql(rotation=f"'{rotation.value}'", period_seconds=str(rotation.seconds)),
            floor_time(time_col, rotation.seconds).alias("period_start"),
        )
        for rotation in Rotation
    ]
    return df.select("*", inline(array(*periods)))


def build_record_index(unique_messages: DataFrame, rotation: Rotation) -> DataFrame:
    """Return each message's record number, length prefix and byte offset in its period's archive file."""
    records = unique_messages.select(
        "first_seq",
        "payload_bytes",
        *alias_columns(
            period_start=floor_time("arrival_ts", rotation.seconds),
            framed_bytes=framed_bytes("payload_bytes"),
        ),
    )
    windowed = OrderedGroups.materialised(
        records, ["period_start"], ["first_seq"]
    ).scan(record_no=row_number(), bytes_so_far=running_sum(col("framed_bytes")))
    return windowed.rows.select(
        "first_seq",
        "period_start",
        "record_no",
        to_hex(length_prefix("payload_bytes")).alias("prefix_hex"),
        "framed_bytes",
        *sql(
            byte_offset=f"{len(HEADER)} + bytes_so_far - framed_bytes",
            file_bytes_after=f"{len(HEADER)} + bytes_so_far",
        ),
    )


def assign_shards(unique_messages: DataFrame, num_shards: int) -> DataFrame:
    """Add a `shard` column that splits each day's messages into contiguous ranges of roughly equal byte size."""
    with_day = unique_messages.withColumn("arrival_day", utc_date("arrival_ts"))
    record_bytes = framed_bytes("payload_bytes")
    windowed = OrderedGroups.materialised(
        with_day, ["arrival_day"], ["first_seq"]
    ).scan(
        bytes_so_far=running_sum(record_bytes),
        day_bytes=group_aggregate(F.sum, record_bytes),
    )
    shard = integer_divide(
        (col("bytes_so_far") - record_bytes) * num_shards, col("day_bytes")
    )
    return windowed.rows.select(
        *unique_messages.columns, shard.cast("int").alias("shard")
    )


def build_rotation_events(unique_messages: DataFrame) -> DataFrame:
    """Return one row per archive file opened by each rotation, with its size and the previous file's details."""
    hourly_stats = unique_messages.groupBy(
        hour_start("arrival_ts").alias("hour_start")
    ).agg(
        *sql(
            first_seq="min(first_seq)",
            opened="min_by(arrival_ts, first_seq)",
            records="count(*)",
        ),
        F.sum(framed_bytes("payload_bytes")).alias("framed_bytes"),
    )
    file_name = coalesce(
        *(
            when(col("rotation") == rotation.value, archive_name("opened", rotation))
            for rotation in Rotation
        )
    )
    files = (
        _explode_rotations(hourly_stats, "hour_start")
        .groupBy("rotation", "period_start")
        .agg(
            *sql(
                opened_seq="min(first_seq)",
                opened="min_by(opened, first_seq)",
                records="sum(records)",
                archive_bytes=f"{len(HEADER)} + sum(framed_bytes)",
            )
        )
        .select(
            "rotation",
            "period_start",
            "opened_seq",
            file_name.alias("file_name"),
            "records",
            "archive_bytes",
        )
    )
    # One row per hour or day, so the window size is bounded by the date range rather than the data volume.
    window = Window.partitionBy("rotation").orderBy("period_start")
    lag_columns = {
        "previous_file": "file_name",
        "previous_records": "records",
        "previous_bytes": "archive_bytes",
    }
    return files.withColumns(
        {name: lag(column).over(window) for name, column in lag_columns.items()}
    )


def build_rotation_schedule(feed: DataFrame) -> DataFrame:
    """Return the next rotation time and the wait from arrival until then, for each delivery and rotation."""
    next_rotation = expr(
        "timestamp_seconds(unix_seconds(period_start) + period_seconds)"
    )
    return (
        _explode_rotations(feed.select("seq", "arrival_ts").distinct(), "arrival_ts")
        .withColumn("next_rotation", next_rotation)
        .withColumn(
            "wait_seconds",
            integer_divide(
                micros_between("arrival_ts", "next_rotation"), MICROS_PER_SECOND
            ),
        )
        .select(
            "seq",
            "rotation",
            "next_rotation",
            "wait_seconds",
            duration_text("wait_seconds").alias("wait_text"),
        )
    )
