"""Tests for per-service message counts over arbitrarily large status logs."""

from hearsay.operators.status import summarise_services
from hearsay.runtime import session_settings
from hearsay.sources.tables import STATUS_OPS
from tests.support.tables import assert_rows_equal, frame
from tests.support.wire import ts_at


def count_shuffled_rows(plan) -> int:
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    rows_written = shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    return rows_written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


def test_message_count_does_not_shuffle_one_row_per_message(spark):
    ops_df = spark.range(200_000, numPartitions=2).selectExpr(
        "id % 100000 AS op_seq",
        "0L AS process_id",
        "timestamp_seconds(id % 100000) AS op_ts",
        "'bridge' AS service",
        "'message' AS op_kind",
        "string(NULL) AS new_status",
        "string(NULL) AS error_text",
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        summary_df = summarise_services(ops_df)
        assert [row.message_count for row in summary_df.collect()] == [100_000]
    assert (
        0 < count_shuffled_rows(summary_df._jdf.queryExecution().executedPlan()) < 4_000
    )


def test_duplicates_are_counted_once_for_boundary_sequence_numbers(spark):
    seq_numbers = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**32, 2**63 - 1]
    ops = [
        (op_seq, 1, ts_at(-i), "bridge", "message", None, None)
        for i, op_seq in enumerate(seq_numbers)
    ]
    ops += [
        (1, 1, ts_at(5), "bridge", "status", "running", None),
        (2, 1, ts_at(6), "dedup", "status", "error", "full"),
    ]
    ops += [(3, 2, ts_at(7), "bridge", "message", None, None)]
    assert_rows_equal(
        summarise_services(frame(spark, STATUS_OPS.schema, ops * 2)),
        [
            (1, "bridge", "running", None, ts_at(5), 11, ts_at(-10), 2**63 - 1),
            (1, "dedup", "error", "full", ts_at(6), 0, None, 2),
            (2, "bridge", "stopped", None, None, 1, ts_at(7), 3),
        ],
    )
