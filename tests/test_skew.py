"""Tests that skew-handling operators match standard windows and joins without creating oversized tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
)

from hearsay.operators import lookups, skew
from hearsay.operators.numbering import number_rows
from hearsay.runtime import session_settings
from tests.support.tables import assert_rows_equal, collect_tuples

NUM_ROWS = 6_000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: two hot keys with a third of the rows each, plus many small groups."""
    return spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN 'warm' ELSE string(id % 700) END AS key",
        "id % 5 AS coarse",
        "unhex(md5(string(id))) AS fine",
        "id % 11 AS value",
    )


def test_scans_match_window_functions(rows):
    ordered_window = Window.partitionBy("key").orderBy("coarse", "fine")
    value = col("value")
    cases = {
        "number": (skew.row_number(), row_number().over(ordered_window)),
        "so_far": (skew.running_sum(value), F.sum(value).over(ordered_window)),
        "total": (
            skew.group_aggregate(F.sum, value),
            F.sum(value).over(Window.partitionBy("key")),
        ),
        "least": (
            skew.group_aggregate(F.min, col("fine")),
            F.min("fine").over(Window.partitionBy("key")),
        ),
        "before": (skew.previous_row("fine"), lag(struct("fine")).over(ordered_window)),
        "after": (skew.next_row("fine"), lead(struct("fine")).over(ordered_window)),
    }
    groups = skew.OrderedGroups.of(rows, ["key"], ["coarse", "fine"])
    expected_df = rows.withColumns(
        {name: window_expr for name, (_, window_expr) in cases.items()}
    )
    scanned = groups.scan(**{name: scan for name, (scan, _) in cases.items()})
    assert_rows_equal(
        scanned.rows.select(*expected_df.columns), collect_tuples(expected_df)
    )


def test_only_hot_keys_are_sliced_and_slice_size_is_bounded(rows):
    slices = collect_tuples(
        skew.OrderedGroups.of(rows, ["key"], ["coarse", "fine"])
        .rows.groupBy("key", skew.SLICE_COL)
        .count()
    )
    assert max(size for *_, size in slices) < NUM_ROWS / 12
    cold_keys = [key for key, *_ in slices if key not in ("hot", "warm")]
    assert len(cold_keys) == len(set(cold_keys))


def test_slice_count_scales_with_shuffle_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        groups = skew.OrderedGroups.of(
            spark.range(200_000).selectExpr("id % 2 AS key", "id"), ["key"], ["id"]
        )
        numbered_df = groups.scan(number=skew.row_number()).rows
        [(max_slice, is_correct)] = collect_tuples(
            numbered_df.selectExpr(
                f"max({skew.SLICE_COL})", "every(number = id div 2 + 1)"
            )
        )
    assert max_slice > 7_000 and is_correct


def test_run_can_span_multiple_slices(spark):
    states_df = spark.range(3_000).selectExpr(
        "1 AS key", "id", "if(id BETWEEN 1000 AND 1001, NULL, 'same') AS state"
    )
    runs_df = skew.OrderedGroups.of(states_df, ["key"], ["id"]).runs(["state"], ["id"])
    actual_df = runs_df.selectExpr(
        "run_no", "id", "run_length", "next_run.id AS next_id"
    )
    assert_rows_equal(
        actual_df, [(1, 0, 1000, 1000), (2, 1000, 2, 1002), (3, 1002, 1998, None)]
    )


def test_salted_lookup_matches_left_join_and_distributes_hot_keys(rows):
    lookup_df = rows.groupBy("key").count().where("key != 'warm'")
    assert_rows_equal(
        skew.salted_lookup(rows, lookup_df, "key"),
        collect_tuples(rows.join(lookup_df, "key", "left")),
    )
    salt_counts_df = (
        skew.SaltedJoin.of(rows, "key").deal(rows).groupBy("key", skew.SALT_COL).count()
    )
    assert max(size for *_, size in collect_tuples(salt_counts_df)) < NUM_ROWS / 12


def test_row_numbers_are_consecutive_across_partitions(spark, rows):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df, row_count = number_rows(rows, [desc("fine")], "number", after=100)
    assert row_count == NUM_ROWS
    assert numbered_df.select(spark_partition_id()).distinct().count() == 8
    sorted_rows = sorted(
        collect_tuples(numbered_df.select("fine", "number")), reverse=True
    )
    assert [number for _, number in sorted_rows] == list(range(101, 101 + NUM_ROWS))


def test_prefilter_applies_only_when_batch_is_small_enough_to_broadcast(spark):
    table_df = spark.range(100)
    batch_df = spark.range(95, 105)
    assert_rows_equal(
        lookups.prefilter_for_join(table_df, batch_df, 10, ["id"]),
        [(key,) for key in range(95, 100)],
    )
    assert (
        lookups.prefilter_for_join(
            table_df, batch_df, lookups.MAX_BROADCAST_KEYS + 1, ["id"]
        )
        is table_df
    )
