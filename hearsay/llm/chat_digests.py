"""Compute digests of conversations parsed from the formatted output, to verify that formatting is lossless."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from importlib.resources import files
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, count, count_if, expr, length

from hearsay.functions.columns import sql
from hearsay.llm.chat import (
    TURNS_PER_PART,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from hearsay.operators.lookups import broadcast_if_small
from hearsay.runtime import checkpoint_measuring

# Conversations exceeding this size outside their first part are never concatenated into a single value.
MAX_JOINED_BYTES = 8 << 20
_DIGEST_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

# Independent reference implementation of `digest_chats` in DuckDB SQL, over a table of final turns.
CHAT_DIGESTS_SQL = (files(__package__) / "sql/chat_digests.sql").read_text("utf-8")


def _format_and_parse(events: DataFrame) -> DataFrame:
    """Format each conversation part, then parse it back into its transcript and loss text."""
    formatted = col("formatted")
    parts = format_chats(events).select(
        "conv_id",
        "part",
        parse_turns(formatted).alias("turns"),
        array_join(extract_loss_texts(formatted, col("loss_spans")), "").alias("loss"),
        length(formatted).alias("chars"),
    )
    transcript_expr = (
        r"array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '')"
    )
    return parts.withColumn("transcript", expr(transcript_expr))


def _digests(sum_template: str, concat_template: str) -> list[Column]:
    """Build the digest columns from SQL templates that sum a number and concatenate a text across parts."""
    return sql(
        n_turns=sum_template.format("size(turns)"),
        turns_sha256=f"sha2({concat_template.format('transcript')}, 256)",
        loss_chars=sum_template.format("length(loss)"),
        loss_sha256=f"sha2({concat_template.format('loss')}, 256)",
        formatted_chars=sum_template.format("chars"),
    )


def _digest_sorted_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        transcript_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            transcript_hash.update(part["transcript"].encode())
            loss_hash.update(part["loss"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["loss"])
            formatted_chars += part["chars"]
        yield pa.record_batch(
            {
                "conv_id": pa.array([conv_id], pa.int64()),
                "n_turns": [n_turns],
                "turns_sha256": [transcript_hash.hexdigest()],
                "loss_chars": [loss_chars],
                "loss_sha256": [loss_hash.hexdigest()],
                "formatted_chars": [formatted_chars],
            }
        )


def _compute_streaming_digests(parts: DataFrame) -> DataFrame:
    """Compute digests incrementally, so each task holds only one Arrow batch of parts at a time."""
    projected = parts.selectExpr(
        "conv_id", "part", "size(turns) AS n_turns", "transcript", "loss", "chars"
    )
    return (
        projected.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_digest_sorted_parts, _DIGEST_SCHEMA)
    )


def digest_chats(events: DataFrame) -> DataFrame:
    """Format each conversation in an event log, parse it back, and hash its turns and loss text.

    Multi-part conversations require one extra shuffle. Spark's `sha2` needs the entire text in a single value,
    so oversized conversations are streamed through an incremental hash instead. Irregular events are handled
    as in `format_chats`, and empty input produces no rows.
    """
    extra_part_events = events.where(
        f"(turn BETWEEN 0 AND {TURNS_PER_PART - 1}) IS NOT TRUE"
    ).groupBy(*sql(long_id="conv_id"))
    size_flags = extra_part_events.agg(
        *sql(
            is_huge=f"sum(octet_length(concat_ws('', role, text)) + 2) > {MAX_JOINED_BYTES}"
        )
    )
    long_ids, counts = checkpoint_measuring(
        size_flags, long=count("*"), huge=count_if("is_huge")
    )

    def select_parts(ids: DataFrame, join_type: str) -> DataFrame:
        return _format_and_parse(
            events.join(
                broadcast_if_small(ids, counts["long"]),
                expr("conv_id <=> long_id"),
                join_type,
            )
        )

    ordered_concat = "array_join(sort_array(collect_list(struct(part, {0}))).{0}, '')"
    short_digests = select_parts(long_ids, "left_anti").select(
        "conv_id", *_digests("bigint({})", "{}")
    )
    long_digests = (
        select_parts(long_ids.where("NOT is_huge"), "left_semi")
        .groupBy("conv_id")
        .agg(*_digests("sum({})", ordered_concat))
    )
    if counts["huge"]:
        long_digests = long_digests.union(
            _compute_streaming_digests(
                select_parts(long_ids.where("is_huge"), "left_semi")
            )
        )
    return short_digests.union(long_digests)
