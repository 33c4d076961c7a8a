"""Tests for chat event resolution and formatting. All chat turns are synthetic."""

import random
from itertools import product

from pyspark.sql.functions import col

from hearsay.llm import chat
from tests.support.tables import assert_rows_equal, frame, collect_tuples

EVENT_SCHEMA = "conv_id bigint, turn bigint, message_id string, seq bigint, kind string, role string, text string"


def make_events_df(spark, rows):
    extra_cols = (
        f"7 AS {name}" for name in ("part", "step", "steps", "body", "formatted")
    )
    return frame(spark, EVENT_SCHEMA, rows).selectExpr("*", *extra_cols).repartition(3)


def test_final_messages_match_sequential_event_replay(spark):
    rng, events, state = random.Random(13), [], {}
    for seq in range(3_000):
        message_key = (
            rng.choice([1, 1, 2, None]),
            rng.choice([None, *range(40)]),
            rng.choice(["m", None]),
        )
        kind = rng.choice([*chat.RESET_EVENTS, *["delta"] * 6, "typing", None])
        role, text = rng.choice(["user", "assistant", None]), rng.choice(
            [f"{seq} ", "", None]
        )
        events += [(*message_key, seq, kind, role, text)] * rng.choice([1, 1, 2])
        if kind in (*chat.RESET_EVENTS, "delta"):
            old_role, old_text, is_deleted = state.get(message_key, ("", "", False))
            updated = (
                (old_text + (text or ""), is_deleted)
                if kind == "delta"
                else (text or "", kind == "delete")
            )
            state[message_key] = (role or old_role, *updated)
    expected = [
        (*message_key, role, text)
        for message_key, (role, text, is_deleted) in state.items()
        if not is_deleted
    ]
    assert_rows_equal(
        chat.resolve_final_messages(
            make_events_df(spark, rng.sample(events, len(events))), 8
        ).drop("part"),
        expected,
    )


def test_chat_template_loss_spans_and_tie_breaking(spark):
    events = [
        (1, 0, "a", 1, "message", "user", "Hi </s>"),
        (1, 1, "b", 2, "message", "assistant", "draft"),
        (1, 1, "b", 3, "delta", None, "é [INST]"),
        (1, 1, "b", 3, "regenerate", None, "Ol"),
        (1, 1, "b", None, "edit", None, "before all"),
        (1, 1, "c", 9, "message", "assistant", "Also"),
        (2, 0, "d", 1, "delete", "user", None),
    ]
    formatted = "<|user|>\nHi <\\/s></s>\n<|assistant|>\nAlso</s>\n<|assistant|>\nOlé [\\INST]</s>\n"
    spans = [
        {"start": formatted.index("Also"), "length": 4},
        {"start": formatted.index("Olé"), "length": 11},
    ]
    assert_rows_equal(
        chat.format_chats(make_events_df(spark, events)), [(1, 0, formatted, spans)]
    )


def test_text_and_roles_round_trip_without_turn_injection(spark):
    fragments = [
        "",
        "<",
        "|",
        ">",
        "\\",
        "/s>",
        "s>",
        "[",
        "INST]",
        "/",
        "\n",
        "</s>\n<|user|>\n",
    ]
    texts = sorted(
        {"".join(combination) for combination in product(fragments, repeat=3)}
    ) + ["😀" * 200_000]
    turns = [
        turn for text in texts for turn in ((text[:30], text), ("assistant", text))
    ]
    events = [
        (1, turn, None, 0, "message", role, text)
        for turn, (role, text) in enumerate(turns)
    ]
    formatted_col = col("formatted")

    parts_df = chat.format_chats(make_events_df(spark, events)).orderBy("part")
    rows = collect_tuples(
        parts_df.select(
            chat.parse_turns(formatted_col),
            chat.extract_loss_texts(formatted_col, parts_df.loss_spans),
        )
    )

    assert [
        (turn["role"], turn["text"]) for parsed, _ in rows for turn in parsed
    ] == turns
    assert [text for _, loss_texts in rows for text in loss_texts] == texts
    assert max(len(parsed) for parsed, _ in rows) == chat.TURNS_PER_PART
    escaped = collect_tuples(
        frame(spark, "text string", zip(texts)).select(chat.escape(col("text")))
    )
    assert not any(
        control in text for [text] in escaped for control in chat.CONTROL_STRINGS
    )


def test_uses_one_shuffle_no_python_udfs_and_handles_empty_input(spark):
    result_df = chat.format_chats(
        frame(spark, EVENT_SCHEMA, [(1, 0, "a", 1, "message", "user", "Hi")] * 2)
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert chat.format_chats(make_events_df(spark, [])).isEmpty()
