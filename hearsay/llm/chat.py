"""Reconstruct conversations from event logs and render them for training, using only Spark SQL.

Each event has a `conv_id`, the `turn` and `message_id` of the message it applies to, a sequence number
`seq`, a `kind`, a `role` and a `text`. Message, edit and regenerate events replace the message text;
a delta appends to it; a delete hides the message until its text is next replaced.

Conversations are split into parts with a fixed number of turns. All steps reuse a single shuffle on
conversation and part, so arbitrarily long conversations are distributed across many tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    instr,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from hearsay.functions.columns import sql

RESET_EVENTS = ("message", "edit", "regenerate", "delete")
TURNS_PER_PART = 128
_PART_KEYS = ("conv_id", "part")

# A turn is rendered as ROLE_START role ROLE_END text TURN_END.
ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
# Strings that the template or a common tokenizer would interpret as control tokens in message text.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")


def _control_prefix_pattern(suffix: str) -> str:
    """Build a regex matching a control string's first character followed by `suffix`, at any escape depth."""
    first_chars = "".join(
        sorted({re.escape(control[0]) for control in CONTROL_STRINGS})
    )
    alternatives = (
        rf"(?<={re.escape(control[0])}){suffix}(?=\\*+{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
    return f"([{first_chars}])(?:{'|'.join(alternatives)})"


def escape(text: Column) -> Column:
    """Insert a backslash into each control string. Already escaped ones get another, so this is reversible."""
    return regexp_replace(text, _control_prefix_pattern(""), r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, _control_prefix_pattern(r"\\"), "$1")


def resolve_final_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the final state of each message: `conv_id`, `part`, `turn`, `message_id`, `role` and `text`.

    Events are applied in `seq` order, nulls first. Ties are broken by placing resets before deltas, then by
    kind and text. Duplicate events are applied once, and unknown or null kinds are ignored. Deltas do not
    require a preceding message. The latest non-null role is used. Null texts and roles are treated as empty,
    and a null conversation, turn or message id is a valid grouping key. Only events from a message's last
    reset onward are collected, so memory use scales with its final length rather than its full history.
    """
    message_keys = (*_PART_KEYS, "turn", "message_id")
    step_expr = (
        "struct(seq, kind = 'delta' AS is_delta, kind, coalesce(text, '') AS text)"
    )
    message_window = Window.partitionBy(*message_keys).orderBy(desc("step"))
    later_events_window = message_window.rowsBetween(Window.unboundedPreceding, -1)
    all_events_window = message_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        events.where(col("kind").isin(*RESET_EVENTS, "delta"))
        .select(
            "conv_id",
            "turn",
            "message_id",
            "role",
            *sql(part=f"turn div {turns_per_part}", step=step_expr),
        )
        .repartition(*_PART_KEYS)
        .select(
            *message_keys,
            "step",
            count_if(~col("step.is_delta"))
            .over(later_events_window)
            .alias("later_restarts"),
            F.max(expr("if(role IS NULL, NULL, struct(step.seq, role))"))
            .over(all_events_window)["role"]
            .alias("role"),
        )
        .where("later_restarts = 0")
        .groupBy(*message_keys, *sql(role="coalesce(role, '')"))
        .agg(*sql(steps="sort_array(collect_set(step))"))
        .where("steps[0].kind != 'delete'")
        .selectExpr(*message_keys, "role", "array_join(steps.text, '') AS text")
    )


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Return one row per conversation part, with its `formatted` text and `loss_spans`.

    Concatenating the texts in `part` order, nulls first, gives the full conversation. Each loss span holds
    the zero-based `start` and the `length`, in code points, of one `trained_role` message. Messages with the
    same turn are all rendered, ordered by role and text.
    """
    running_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    role_header = concat(lit(ROLE_START), escape(col("role")), lit(ROLE_END))
    loss_span = expr(
        f"struct(reach - {len(TURN_END)} - length(body) AS start, bigint(length(body)) AS length)"
    )
    return (
        messages.select(
            *_PART_KEYS, "turn", "role", "text", escape(col("text")).alias("body")
        )
        .withColumn("rendered", concat(role_header, "body", lit(TURN_END)))
        .withColumn("reach", F.sum(length("rendered")).over(running_window))
        .groupBy(*_PART_KEYS)
        .agg(
            *sql(
                formatted="array_join(sort_array(collect_list(struct(reach, rendered))).rendered, '')"
            ),
            sort_array(
                collect_list(when(col("role") == trained_role, loss_span))
            ).alias("loss_spans"),
        )
    )


def format_chats(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Resolve and render the final messages. Conversations whose messages are all deleted produce no rows."""
    return render(resolve_final_messages(events, turns_per_part))


def parse_turns(formatted: Column) -> Column:
    """Parse a rendered conversation into the unescaped `role` and `text` of each turn."""

    def parse_turn(rendered_turn: Column) -> Column:
        role_end = instr(substr(rendered_turn, lit(len(ROLE_START) + 1)), ROLE_END)
        role = substr(rendered_turn, lit(len(ROLE_START) + 1), role_end - 1)
        text = substr(rendered_turn, role_end + len(ROLE_START) + len(ROLE_END))
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text covered by each loss span."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span["start"] + 1, span["length"])),
    )
