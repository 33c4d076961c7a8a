"""Tests for the streaming services under mid-batch failures, late data and cross-batch duplicates."""

import bz2
import time
from unittest import mock

import pytest

from hearsay.archive_format import stream_archives
from hearsay.jobs import archiver, collector
from hearsay.jobs import store as store_module
from hearsay.jobs.store import SeenStore
from hearsay.jobs.uploader import Uploader
from hearsay.operators import lookups
from hearsay.operators.metrics import fold_metrics
from hearsay.runtime import session_settings
from hearsay.sources.files import from_table
from hearsay.sources.tables import ARCHIVE_FILES, FEED, METRIC_OPS, STATUS_OPS
from hearsay.streaming import monitors, stages
from hearsay.streaming.forwarding import BoundedForwarder, Forwarder
from hearsay.streaming.progress import await_termination, read_progress
from tests.support.faults import stop_before_commit
from tests.support.folders import read_records_by_file, write_files
from tests.support.tables import assert_rows_equal, collect_tuples, write_rows
from tests.support.wire import (
    make_archive,
    ts_at,
    channel_update,
    make_feed_row,
    wrap_in_envelope,
)

A, B, C, D, E = (channel_update(channel, 1) for channel in range(5))
SECONDS_PER_HOUR = 3_600


@pytest.fixture
def send(spark, tmp_path):
    """Return a function that writes any given rows and runs a service until all available input is processed."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_service(service, *rows, table=FEED):
        if rows:
            write_rows(
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet", table, rows
            )
        stream = table.stream(spark, input_dir)
        query = service.start(from_table(stream) if table is ARCHIVE_FILES else stream)
        await_termination(query)
        return query

    return run_service


def delete_last_checkpoint_commit(folder) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after the service wrote its last batch."""
    last_commit = max((folder / "checkpoint/commits").glob("[0-9]*"))
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


def read_gauges(spark, folder) -> dict[str, float]:
    return dict(
        collect_tuples(
            fold_metrics(read_progress(spark, folder)).select("metric_key", "num_value")
        )
    )


def test_chained_stages_recover_from_mid_batch_failures(spark, tmp_path, send):
    bridge = stages.Bridge(spark, tmp_path / "bridge")
    deduplicator = stages.Deduplicator(
        SeenStore(spark, tmp_path / "store"), tmp_path / "dedup"
    )

    with stop_before_commit("counters"):
        send(
            bridge,
            make_feed_row(1, 0, wrap_in_envelope(A)),
            make_feed_row(2, 1, b"x"),
            make_feed_row(3, 2, b"xx"),
            make_feed_row(4, 3, A),
        )
    with stop_before_commit("unique"):
        deduplicator.start(bridge.raw.read_stream()).awaitTermination()
    send(bridge, make_feed_row(5, 4, B), make_feed_row(6, 5, A))
    deduplicator.start(bridge.raw.read_stream()).awaitTermination()

    assert_rows_equal(bridge.raw.read().select("seq"), [(1,), (3,), (4,), (5,), (6,)])
    assert_rows_equal(
        deduplicator.unique.read().select("seq", "body"), [(1, A), (5, B)]
    )
    totals = dict(
        collect_tuples(bridge.counters.totals().union(deduplicator.counters.totals()))
    )
    assert totals == {
        "bridge.incoming": 6,
        "bridge.invalid": 1,
        "bridge.published": 5,
        "bridge.bytes_received": 4 * len(A) + 3 + 2,
        "dedup.incoming": 5,
        "dedup.invalid": 1,
        "dedup.protobuf_stripped": 1,
        "dedup.unique": 2,
        "dedup.duplicates": 2,
    }


def test_second_stream_on_shared_store_is_not_treated_as_replay(spark, tmp_path, send):
    store = SeenStore(spark, tmp_path / "store")
    send(stages.Deduplicator(store, tmp_path / "first"), make_feed_row(1, 0, A))
    second_deduplicator = stages.Deduplicator(store, tmp_path / "second")
    send(second_deduplicator, make_feed_row(2, 0, B))
    assert_rows_equal(second_deduplicator.unique.read().select("body"), [(B,)])


def test_archiver_withholds_open_hour_and_appends_to_closed_hours(
    spark, tmp_path, send
):
    service = stages.ArchiveService(spark, tmp_path / "data")
    daily_dir = tmp_path / "data/daily"

    send(service, make_feed_row(1, 300, A))
    assert not daily_dir.exists()
    send(service, make_feed_row(1, 300, A), make_feed_row(2, SECONDS_PER_HOUR, B))
    assert read_records_by_file(daily_dir) == {"frames-202501060005.gsp": [A, A]}

    send(service, make_feed_row(3, 0, C), make_feed_row(4, SECONDS_PER_HOUR + 1, D))
    assert read_records_by_file(daily_dir) == {"frames-202501060005.gsp": [A, A]}

    with stop_before_commit("periods"):
        send(service, make_feed_row(5, 2 * SECONDS_PER_HOUR, A))
    send(service, make_feed_row(6, 1, B))
    service.close()
    service.close()
    assert read_records_by_file(daily_dir) == {
        "frames-202501060005.gsp": [A, A, C, B],
        "frames-202501060100.gsp": [B, D],
        "frames-202501060200.gsp": [A],
    }


def test_late_rows_do_not_close_current_hour_or_rewrite_file_on_every_rotation(
    spark, tmp_path, send
):
    def make_service():
        return stages.ArchiveService(spark, tmp_path / "data")

    send(make_service(), make_feed_row(1, 3 * SECONDS_PER_HOUR, A))
    send(make_service(), make_feed_row(2, 0, B))
    assert read_records_by_file(tmp_path / "data/daily") == {
        "frames-202501060000.gsp": [B]
    }
    send(
        make_service(),
        make_feed_row(3, 0, C),
        make_feed_row(4, 4 * SECONDS_PER_HOUR, D),
    )
    assert list(read_records_by_file(tmp_path / "data/daily").values()) == [[B], [A]]
    send(make_service(), make_feed_row(5, 6 * SECONDS_PER_HOUR, E))
    assert list(read_records_by_file(tmp_path / "data/daily").values()) == [
        [B, C],
        [A],
        [D],
    ]


def test_collector_lists_folder_only_after_failure(spark, tmp_path, send):
    uploader = Uploader(spark, tmp_path / "bucket", tmp_path / "data")
    service = stages.CollectorService(
        SeenStore(spark, tmp_path / "store"), tmp_path / "data", uploader
    )
    with mock.patch.object(
        stages, "list_folder", wraps=stages.list_folder
    ) as mock_list_folder:
        send(service, make_feed_row(1, 0, A), make_feed_row(2, SECONDS_PER_HOUR, B))
        with stop_before_commit("attempts"):
            send(service, make_feed_row(3, 2 * SECONDS_PER_HOUR, C))
        assert mock_list_folder.call_count == 0
        assert_rows_equal(
            service.journal.health().select("status").distinct(), [("error",)]
        )
        send(service, make_feed_row(4, 2 * SECONDS_PER_HOUR, D))
        assert mock_list_folder.call_count == 1

    assert list(read_records_by_file(tmp_path / "bucket/daily").values()) == [[A], [B]]
    assert_rows_equal(uploader.run_counts(), [(1, 1, 1, 0), (2, 1, 1, 0)])
    assert_rows_equal(
        service.journal.health().select("status", "incoming").distinct(),
        [("running", 4)],
    )


def test_collector_limits_file_size_and_keeps_failed_upload_pending(
    spark, tmp_path, send, monkeypatch
):
    monkeypatch.setattr(collector, "IDS_PER_PIECE", 5)
    uploader = Uploader(spark, tmp_path / "bucket", tmp_path / "data")
    service = stages.CollectorService(
        SeenStore(spark, tmp_path / "store"), tmp_path / "data", uploader
    )
    conflicting_dir = tmp_path / "bucket/daily/frames-202501060000-001-0000000.gsp.bz2"
    conflicting_dir.mkdir(parents=True)

    send(service, make_feed_row(1, 0, A), make_feed_row(2, SECONDS_PER_HOUR, B))
    assert service.uploader.published().isEmpty()
    conflicting_dir.rmdir()
    with stop_before_commit("listing"):
        send(
            service,
            make_feed_row(3, 1, C),
            make_feed_row(4, SECONDS_PER_HOUR, wrap_in_envelope(A)),
            make_feed_row(5, SECONDS_PER_HOUR, D),
            make_feed_row(6, SECONDS_PER_HOUR, E),
        )
    send(service)
    service.close()

    assert list(read_records_by_file(tmp_path / "bucket/daily").values()) == [
        [A],
        [C],
        [B, D],
        [E],
    ]
    assert (
        dict(collect_tuples(service.collector.counters.totals()))["bridge.incoming"]
        == 6
    )


@pytest.mark.parametrize("counts_as_large", [False, True])
def test_small_batch_path_limits_job_count_and_matches_large_batch_path(
    spark, tmp_path, send, monkeypatch, counts_as_large
):
    if counts_as_large:
        for threshold_name in (
            "MAX_GATHERED_ROWS",
            "MAX_GATHERED_BYTES",
            "MAX_BROADCAST_ROWS",
        ):
            monkeypatch.setattr(lookups, threshold_name, 0)
        monkeypatch.setattr(store_module, "ROWS_PER_PREFIX", 1)
        monkeypatch.setattr(archiver, "SMALL_FILE_RECORDS", 0)
    store = SeenStore(spark, tmp_path / "store")
    uploader = Uploader(spark, tmp_path / "bucket", tmp_path / "data")
    service = stages.CollectorService(store, tmp_path / "data", uploader)

    def send_and_count_jobs(*rows) -> int:
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                send(service, *rows).runId
            )
        )

    jobs_with_rotation = send_and_count_jobs(
        make_feed_row(3, SECONDS_PER_HOUR, C),
        make_feed_row(2, 0, B),
        make_feed_row(1, 1, A),
    )
    jobs_without_rotation = send_and_count_jobs(
        make_feed_row(6, SECONDS_PER_HOUR, E),
        make_feed_row(5, SECONDS_PER_HOUR, wrap_in_envelope(A)),
        make_feed_row(4, SECONDS_PER_HOUR + 9, D),
    )
    service.close()

    assert counts_as_large or (jobs_without_rotation <= 8 and jobs_with_rotation <= 19)
    assert_rows_equal(
        store.read().select("message_id", "payload"), enumerate([A, B, C, D, E], 1)
    )
    assert list(read_records_by_file(tmp_path / "bucket/daily").values()) == [
        [A, B],
        [C, D, E],
    ]
    assert_rows_equal(
        uploader.attempts.read().select("attempt_id", "run_id", "succeeded"),
        [(1, 1, True), (2, 2, True)],
    )
    gauges = stages.CollectorService(
        store, tmp_path / "data", uploader
    ).counters.gauges()
    assert gauges == service.counters.gauges()
    assert (gauges["dedup.db_size"], gauges[archiver.OPEN_BYTES_KEY]) == (
        5,
        len(make_archive([C, D, E])),
    )


def test_upload_service_prefers_compressed_files_and_retries_failures(
    spark, tmp_path, send
):
    service = stages.UploadService(
        Uploader(spark, tmp_path / "bucket", tmp_path / "state"), tmp_path / "state"
    )
    conflicting_dir = tmp_path / "bucket/daily/frames-3.gsp.bz2"
    conflicting_dir.mkdir(parents=True)

    def make_uncompressed_row(file_number):
        return f"daily/frames-{file_number}.gsp", False, ts_at(0), make_archive([A])

    def make_compressed_row(file_number):
        return (
            f"daily/frames-{file_number}.gsp.bz2",
            False,
            ts_at(0),
            bz2.compress(make_archive([B])),
        )

    send(
        service,
        make_uncompressed_row(1),
        make_compressed_row(2),
        make_uncompressed_row(3),
        table=ARCHIVE_FILES,
    )
    conflicting_dir.rmdir()
    with stop_before_commit("listing"):
        send(
            service,
            make_compressed_row(1),
            make_uncompressed_row(2),
            table=ARCHIVE_FILES,
        )
    send(service, table=ARCHIVE_FILES)

    assert list(read_records_by_file(tmp_path / "bucket/daily").values()) == [
        [B],
        [B],
        [A],
    ]
    assert_rows_equal(service.uploader.run_counts(), [(1, 3, 2, 1), (2, 2, 2, 0)])
    source_paths_df = service.uploader.listing.current().select("source_path")
    assert_rows_equal(
        source_paths_df,
        [
            make_compressed_row(1)[:1],
            make_compressed_row(2)[:1],
            make_uncompressed_row(3)[:1],
        ],
    )


def test_upload_service_streams_files_from_watched_folder(spark, tmp_path):
    write_files(
        tmp_path / "my data",
        {
            "daily/frames-1 a.gsp": make_archive([A]),
            "temp/frames-2.gsp": make_archive([B]),
        },
    )
    (tmp_path / "my data/daily/frames-2.gsp").symlink_to(
        tmp_path / "my data/temp/frames-2.gsp"
    )
    service = stages.UploadService(
        Uploader(spark, tmp_path / "bucket", tmp_path / "state"), tmp_path / "state"
    )
    service.start(
        stream_archives(spark, tmp_path / "my data", subfolder="daily")
    ).awaitTermination()
    assert read_records_by_file(tmp_path / "bucket/daily") == {
        "frames-1 a.gsp.bz2": [A]
    }

    write_files(
        tmp_path / "my data/daily",
        {"frames-1 a.gsp": make_archive([A, C]), "frames-3.gsp": b""},
    )
    with stop_before_commit("listing"):
        service.start(
            stream_archives(spark, tmp_path / "my data", subfolder="daily")
        ).awaitTermination()
    service.start(
        stream_archives(spark, tmp_path / "my data", subfolder="daily")
    ).awaitTermination()
    published = {
        file.name: bz2.decompress(file.read_bytes())
        for file in (tmp_path / "bucket/daily").iterdir()
    }
    assert published == {
        "frames-1 a.gsp.bz2": make_archive([A, C]),
        "frames-3.gsp.bz2": b"",
    }
    assert_rows_equal(service.uploader.run_counts(), [(1, 1, 1, 0), (2, 2, 2, 0)])


def test_forwarder_deduplicates_batch_before_stateful_operator(spark, tmp_path, send):
    forwarder = Forwarder(spark, tmp_path / "forwarder")
    query = send(forwarder, *(make_feed_row(seq, 0, A) for seq in range(5_000, 0, -1)))
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 0
    )
    send(
        forwarder,
        make_feed_row(5_001, 10**7, wrap_in_envelope(A)),
        make_feed_row(5_002, -(10**7), B),
    )
    assert_rows_equal(forwarder.forwarded().select("seq", "body"), [(1, A), (5_002, B)])


@pytest.mark.parametrize("arrow_rows", ["1", "10000"])
def test_bounded_forwarder_emits_first_on_time_row_and_evicts_expired_state(
    spark, tmp_path, send, arrow_rows
):
    forwarder = BoundedForwarder(spark, tmp_path / "forwarder", retention="1 hour")
    late_then_on_time_rows = [
        make_feed_row(6, 0, C),
        make_feed_row(7, 3 * SECONDS_PER_HOUR, C),
        make_feed_row(8, 4 * SECONDS_PER_HOUR, C),
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": arrow_rows}
    ):
        send(
            forwarder,
            make_feed_row(1, 0, A),
            make_feed_row(2, 2.5 * SECONDS_PER_HOUR, A),
            make_feed_row(3, 3 * SECONDS_PER_HOUR, B),
        )
        send(
            forwarder,
            make_feed_row(4, 3 * SECONDS_PER_HOUR, A),
            make_feed_row(5, 3 * SECONDS_PER_HOUR + 1, B),
            *late_then_on_time_rows,
        )
        delete_last_checkpoint_commit(tmp_path / "forwarder")
        query = send(forwarder, make_feed_row(9, 9 * SECONDS_PER_HOUR, D))
    assert_rows_equal(
        forwarder.forwarded().select("seq"), [(1,), (3,), (4,), (7,), (9,)]
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_bounded_state_persists_across_restarts_and_expires_after_72_hours(
    spark, tmp_path, send
):
    def send_and_count_state_rows(*rows):
        send(BoundedForwarder(spark, tmp_path / "forwarder", "72 hours"), *rows)
        return read_gauges(spark, tmp_path / "forwarder")["stream.state_rows"]

    assert (
        send_and_count_state_rows(
            make_feed_row(1, -2e9, E),
            make_feed_row(2, 0, A),
            make_feed_row(3, 1, B),
            make_feed_row(4, 2, C),
        )
        == 3
    )
    assert (
        send_and_count_state_rows(
            make_feed_row(5, 71 * SECONDS_PER_HOUR, A),
            make_feed_row(6, 145 * SECONDS_PER_HOUR, D),
        )
        == 1
    )
    assert (
        send_and_count_state_rows(
            make_feed_row(7, 145 * SECONDS_PER_HOUR, A),
            make_feed_row(8, 145 * SECONDS_PER_HOUR, D),
        )
        == 2
    )
    assert_rows_equal(
        Forwarder(spark, tmp_path / "forwarder").forwarded().select("seq"),
        zip([1, 2, 3, 4, 6, 7]),
    )


def test_stage_counters_run_one_job_per_batch_and_are_idempotent_on_replay(
    spark, tmp_path, send
):
    monitor = monitors.StageCounters(spark, tmp_path / "monitor")
    with stop_before_commit("counters"):
        send(
            monitor,
            make_feed_row(1, 0, A),
            make_feed_row(2, 0, wrap_in_envelope(A)),
            make_feed_row(3, 0, None),
        )
    send(monitor)
    delete_last_checkpoint_commit(tmp_path / "monitor")
    send(monitor)
    query = send(monitor, make_feed_row(4, 0, A), make_feed_row(5, 0, B))

    totals = dict(collect_tuples(monitor.counters.totals()))
    assert [
        totals[key] for key in ("bridge.incoming", "dedup.unique", "dedup.duplicates")
    ] == [5, 2, 2]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)) == 1
    gauges = read_gauges(spark, tmp_path / "monitor")
    assert [
        gauges[key]
        for key in ("stream.batch_id", "stream.state_rows", "feed.batch_messages")
    ] == [1, 2, 2]
    assert gauges["feed.bytes_per_second"] * gauges[
        "stream.batch_seconds"
    ] == pytest.approx(len(A + B))
    assert gauges["feed.lag_seconds"] == pytest.approx(
        time.time() - ts_at(0).timestamp(), abs=120
    )


def test_reused_batch_is_not_double_counted_in_metrics(spark, tmp_path, send):
    assert read_progress(spark, tmp_path / "bridge").isEmpty()
    send(
        stages.Bridge(spark, tmp_path / "bridge"),
        make_feed_row(1, 0, A),
        make_feed_row(2, 0, None),
    )
    assert read_gauges(spark, tmp_path / "bridge")["feed.batch_messages"] == 2


def test_state_recovers_when_batch_is_replayed_after_upsert(
    spark, tmp_path, send, monkeypatch
):
    monitor = monitors.HourlyCounts(spark, tmp_path / "hours")
    original_upsert = monitor.table.upsert

    def upsert_then_fail(df, label):
        original_upsert(df, label)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(monitor.table, "upsert", upsert_then_fail)
        send(
            monitor, make_feed_row(1, 0, A), make_feed_row(2, 99 * SECONDS_PER_HOUR, A)
        )
    send(monitor, make_feed_row(3, 5, B))

    assert_rows_equal(
        monitor.current().select("hour_start", "messages"),
        [(ts_at(0), 2), (ts_at(99 * SECONDS_PER_HOUR), 1)],
    )
    assert monitor.table.read().count() == 3


def test_late_row_merges_two_sessions(spark, tmp_path, send):
    monitor = monitors.FeedSessions(spark, tmp_path / "sessions")
    send(monitor, make_feed_row(1, -180, None), make_feed_row(2, 180, b"x"))
    assert monitor.current().count() == 2
    send(monitor, make_feed_row(3, 0, b"yy"))
    assert_rows_equal(monitor.current(), [(ts_at(-180), ts_at(180), 3, 3)])


def test_counter_values_accumulate_across_batches_and_ignore_duplicates(
    spark, tmp_path, send
):
    monitor = monitors.CounterValues(spark, tmp_path / "values")
    changes = [
        ("text", "set", None, "12"),
        ("null", "set", None, None),
        ("sum", "increment", 2.0, None),
    ]
    changes += [(key, "increment", None, None) for key in ("text", "null", "sum")]
    ops = [(op_seq, 1, ts_at(0), *change) for op_seq, change in enumerate(changes)]
    send(monitor, *ops[:3], table=METRIC_OPS)
    send(monitor, *ops[2:], table=METRIC_OPS)
    values_df = monitor.current().select(
        "metric_key", "num_value", "text_value", "operations"
    )
    assert_rows_equal(
        values_df,
        [("text", None, "12", 2), ("null", None, None, 2), ("sum", 3.0, None, 2)],
    )


def test_counter_values_apply_ops_from_delayed_process_and_count_duplicates(
    spark, tmp_path, send
):
    monitor = monitors.CounterValues(spark, tmp_path / "values")
    on_time_op, delayed_op = (
        (op_seq, process_id, ts_at(0), "sum", "increment", 5.0, None)
        for op_seq, process_id in ((9, 1), (4, 2))
    )
    send(monitor, on_time_op, table=METRIC_OPS)
    send(monitor, on_time_op, delayed_op, table=METRIC_OPS)
    assert_rows_equal(
        monitor.current().select("process_id", "num_value"), [(1, 5.0), (2, 5.0)]
    )
    assert_rows_equal(monitor.skipped.read(), [(1, "sum", 1, 1)])


def test_service_status_is_unchanged_by_later_messages_and_duplicates(
    spark, tmp_path, send
):
    monitor = monitors.ServiceStatus(spark, tmp_path / "status")
    changes = [
        ("status", "error", "lost"),
        ("message", None, None),
        ("message", None, None),
    ]
    ops = [
        (op_seq, 1, ts_at(op_seq), "dedup", *change)
        for op_seq, change in enumerate(changes)
    ]
    send(monitor, *ops[:2], table=STATUS_OPS)
    send(monitor, *ops[1:], table=STATUS_OPS)
    assert_rows_equal(
        monitor.current(), [(1, "dedup", "error", "lost", ts_at(0), 2, ts_at(2), 2)]
    )
