"""Tests for atomic table commits and for keeping scratch data in the shared checkpoint directory."""

from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from hearsay import runtime
from hearsay.sinks.tables import (
    COMMIT_NO_COLUMN,
    AppendTable,
    CommitLog,
    ConcurrentWriteError,
    KeyedTable,
)
from hearsay.storage import Folder
from tests.support.faults import stop_before_commit
from tests.support.tables import assert_rows_equal, frame, collect_tuples


@pytest.fixture
def table(spark, tmp_path):
    return AppendTable(spark, tmp_path / "numbers", "id bigint, note string")


def test_append_is_idempotent_per_label(spark, table):
    assert table.read().isEmpty()
    table.append(spark.range(2), "first")
    replayed_df = table.append(
        lambda: pytest.fail("the rows of a committed label aren't computed"), "first"
    )
    table.append(spark.range(2, 3))
    assert_rows_equal(replayed_df, [(0, None, 1), (1, None, 1)])
    assert_rows_equal(
        table.read().select("id", COMMIT_NO_COLUMN), [(0, 1), (1, 1), (2, 2)]
    )


def test_driver_side_write_runs_no_job_and_reads_back_like_append(spark, tmp_path):
    log = AppendTable(spark, tmp_path, "name string, amount double, at timestamp")
    log.append(
        spark.sql("SELECT 'appended' AS name, 1 AS amount, timestamp_micros(1) AS at")
    )
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    initial_job_count = get_job_count()
    timestamp = datetime(1970, 1, 1, microsecond=2, tzinfo=timezone.utc)
    for _ in range(2):
        log.note([{"name": "noté", "amount": 2, "at": timestamp}, {}], "once")
    assert get_job_count() == initial_job_count
    result_df = log.read().selectExpr("name", "amount", "unix_micros(at)", "commit_no")
    assert_rows_equal(
        result_df, [("appended", 1.0, 1, 1), ("noté", 2.0, 2, 2), (None, None, None, 2)]
    )


def test_collect_single_rows_preserves_order_and_returns_none_for_empty_dataframe(
    spark,
):
    dfs = (
        spark.range(5).selectExpr("sum(id)"),
        spark.range(5).where("id > 9"),
        spark.sql("SELECT string(NULL), 'x'"),
    )
    assert runtime.collect_single_rows(*dfs) == [(10,), None, (None, "x")]


def test_aborted_commit_leaves_no_files(spark, table, tmp_path):
    with stop_before_commit("numbers"):
        table.append(spark.range(2))
    assert list((tmp_path / "numbers").iterdir()) == []


def test_concurrent_write_is_detected(spark, table):
    def build_df_with_concurrent_commit():
        table.append(spark.range(1))
        return spark.range(1)

    with pytest.raises(ConcurrentWriteError):
        table.append(build_df_with_concurrent_commit)
    assert table.read().count() == 1


def test_compaction_preserves_rows_labels_and_earlier_snapshots(spark, table):
    table.append(spark.range(1), "first")
    table.append(spark.range(1, 2))
    pre_compaction_df = table.read()
    table.compact()
    table.append(spark.range(9), "first")
    assert [len(table.log.live()), len(table.log.superseded())] == [1, 2]
    for snapshot_df in (pre_compaction_df, table.read()):
        assert_rows_equal(snapshot_df, [(0, None, 1), (1, None, 2)])


def test_upsert_keeps_latest_row_per_key_and_limits_live_commits(spark, tmp_path):
    schema = "key int, value string"
    keyed_table = KeyedTable(spark, tmp_path / "keyed", schema, ["key"])
    keyed_table.MAX_DELTAS = 1
    for changes in (
        [(1, "a"), (2, "b"), (3, "c")],
        [(1, "d")],
        [(2, None)],
        [(1, "e"), (4, "f")],
    ):
        keyed_table.upsert(frame(spark, schema, changes))
        assert len(keyed_table.log.live()) <= 2
    assert_rows_equal(keyed_table.current(), [(1, "e"), (2, None), (3, "c"), (4, "f")])


def test_commit_log_retains_labels_over_long_history(spark, tmp_path):
    log = CommitLog(spark, tmp_path)

    def commit(label):
        return log.commit(
            lambda location, _number: Folder(spark, location).create(), label
        ).number

    assert [commit(f"batch-{number}") for number in range(95)] == list(range(1, 96))
    assert [commit("new"), commit("batch-94"), commit("batch-41")] == [96, 95, 42]
    assert [commit.number for commit in log.live()] == list(range(1, 97))


def test_checkpoint_config_overrides_do_not_leak_into_session(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    counts_df = spark.range(99).groupBy(expr("id % 9")).count()
    checkpointed_df, _ = runtime.checkpoint_measuring(
        counts_df, settings, size=count("*")
    )
    assert checkpointed_df.rdd.getNumPartitions() == 3
    assert runtime.get_parallelism(
        spark
    ) == 8 and checkpointed_df._jdf.sparkSession().equals(spark._jsparkSession)


def test_scratch_paths_and_checkpoints_use_configured_directory(spark):
    shared_dir = Path(spark.conf.get(runtime.CHECKPOINT_DIR_CONF))
    assert runtime.new_scratch_path(spark, "test").startswith(f"file:{shared_dir}/")
    checkpointed_df = runtime.checkpoint(spark.range(3))
    assert list(shared_dir.rglob("rdd-*/part-*")) and checkpointed_df.count() == 3


def test_checkpoint_returns_observed_metrics(spark):
    for row_count, max_id in ((5, 4), (0, None)):
        df = spark.range(9).where(col("id") < row_count).distinct()
        for _ in range(2):
            df, metrics = runtime.checkpoint_measuring(
                df, size=count("*"), greatest=F.max("id")
            )
            assert metrics == {"size": row_count, "greatest": max_id}


def test_shared_dir_does_not_fall_back_to_local_directory_on_cluster():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_CONF):
        runtime.get_shared_dir(session)


def test_session_settings_are_restored_on_exit(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with runtime.session_settings(spark, settings):
        assert runtime.get_parallelism(spark) == 3
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]
