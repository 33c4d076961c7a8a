"""Unit tests for column expressions."""

import random
from datetime import datetime, timezone

from pyspark.sql.functions import col

from hearsay.functions import clock, display, framing, names
from hearsay.operators.messages import count_envelope_outcomes, with_payload
from hearsay.sources.tables import FEED
from tests.support import wire
from tests.support.brute_force import payload_of
from tests.support.tables import frame, collect_tuples


def assert_function_results(spark, data_type, column_fn, cases: dict):
    input_df = frame(spark, f"value {data_type}", [(value,) for value in cases])
    assert (
        dict(
            collect_tuples(input_df.select("value", column_fn("value").alias("result")))
        )
        == cases
    )


def test_length_prefix_uses_shortest_encoding(spark):
    cases = {
        0: "00",
        252: "fc",
        253: "fd00fd",
        65_535: "fdffff",
        65_536: "fe00010000",
        2**32 - 1: "feffffffff",
        2**32: "ff0000000100000000",
    }
    assert_function_results(
        spark,
        "bigint",
        framing.length_prefix,
        {size: bytes.fromhex(hex_str) for size, hex_str in cases.items()},
    )
    assert_function_results(
        spark,
        "bigint",
        framing.framed_bytes,
        {size: size + len(hex_str) // 2 for size, hex_str in cases.items()},
    )


def test_unwrapping_random_envelopes_matches_reference_implementation(spark):
    rng = random.Random(7)
    bodies = set()
    for _ in range(4_000):
        payload = rng.choice([b"", b"\x01\x00", b"\x01\x02", b"\x01\x03"])
        payload += rng.randbytes(rng.choice([0, 1, 200]))
        declared_length = max(
            0, len(payload) + rng.choice([0, 0, 0, -1, 1, 2 ** rng.randrange(75)])
        )
        body = wire.wrap_in_envelope(
            payload, declared_length, width=rng.randrange(1, 13)
        )
        bodies |= {body, body[: rng.randrange(15)], payload}
    unwrapped_df = with_payload(
        frame(spark, "body binary", [(body,) for body in bodies])
    )
    assert dict(collect_tuples(unwrapped_df)) == {
        body: payload_of(body) for body in bodies
    }
    assert (
        with_payload(unwrapped_df.selectExpr("payload AS body"))
        .where("NOT payload <=> body")
        .isEmpty()
    )


def test_classifies_each_envelope_outcome(spark):
    body_by_outcome = {
        "unfinished_length": b"\x0a\x80",
        "cut_short": b"\x0a\x03\x01\x00",
        "inner_too_short": b"\x0a\x01\x01\x00",
        "unknown_inner": b"\x0a\x02\x01\x03",
        "opened_with_trailing": b"\x0a\x02\x01\x00\x00",
        "opened": b"\x0a\x82\x00\x01\x00",
    }
    feed_df = frame(
        spark,
        FEED.schema,
        [
            wire.make_feed_row(seq, 0, body)
            for seq, body in enumerate(body_by_outcome.values())
        ],
    )
    assert dict(
        collect_tuples(
            count_envelope_outcomes(feed_df).select("example_seq", "outcome")
        )
    ) == dict(enumerate(body_by_outcome))


def test_size_text_selects_unit_before_rounding_half_to_even(spark):
    cases = {
        None: None,
        -5: "-5 B",
        1023: "1023 B",
        1280: "1.2 KB",
        1792: "1.8 KB",
        2**20 - 1: "1024.0 KB",
    }
    assert_function_results(
        spark,
        "bigint",
        display.size_text,
        {**cases, 2**30: "1.0 GB", 2**63 - 1: "8589934592.0 GB"},
    )
    two_decimal_cases = {9 * 2**27: "1.12 GB", 2**30 + 2**25: "1.03 GB"}
    assert_function_results(
        spark, "bigint", lambda size: display.size_text(size, 2), two_decimal_cases
    )


def test_formats_durations_and_ages(spark):
    assert_function_results(
        spark,
        "bigint",
        display.duration_text,
        {59: "59s", 60: "1m 0s", 3_599: "59m 59s", 86_400: "24h 0m"},
    )
    age_cases = {-90: "-90s ago", 119: "1m ago", 86_399: "23h ago", 86_400: "1d ago"}
    assert_function_results(spark, "bigint", display.age_text, age_cases)


def test_name_time_requires_valid_timestamp_at_start_of_file_name(spark):
    leap_day = datetime(2024, 2, 29, 23, 59, tzinfo=timezone.utc)
    valid_names = [
        "frames-202402292359.gsp",
        "a/b/frames-202402292359-100.gsp.bz2",
        "frames-2024022923591\n",
    ]
    invalid_names = [
        "frames-202502292359",
        "frames-202402292400",
        "frames-202402292360",
        "frames-20240229235",
        "",
    ]
    invalid_names += [
        "xframes-202402292359",
        "frames-202402292359/x",
        "frames-000001010000",
        "2024-02-29",
    ]
    assert_function_results(
        spark,
        "string",
        names.name_time,
        {**dict.fromkeys(valid_names, leap_day), **dict.fromkeys(invalid_names)},
    )


def test_time_functions_use_utc_across_session_timezone_dst_transitions(spark):
    timestamps = [
        datetime(2024, *month_day, hour, 45, tzinfo=timezone.utc)
        for month_day in ((3, 10), (11, 3))
        for hour in range(8)
    ]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=timezone.utc))
    assert_function_results(
        spark,
        "timestamp",
        clock.minute_text,
        {ts: f"{ts:%Y-%m-%d %H:%M}" for ts in timestamps},
    )
    assert_function_results(
        spark, "timestamp", clock.utc_date, {ts: ts.date() for ts in timestamps}
    )
    assert_function_results(
        spark, "timestamp", clock.utc_hour, {ts: ts.hour for ts in timestamps}
    )
    hour_starts = {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }
    assert_function_results(
        spark,
        "timestamp",
        lambda col_name: clock.hour_start(col(col_name)),
        hour_starts,
    )
