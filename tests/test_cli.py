"""Tests for the CLI and the adapters for external systems."""

import pytest

from hearsay import cli
from hearsay.jobs.repository import Repository
from hearsay.jobs.store import SeenStore
from hearsay.operators.messages import normalise
from hearsay.operators.uploads import find_droppable_copies, verify_checksums
from hearsay.sources.external import feed_from_kafka
from hearsay.sources.files import list_folder
from hearsay.sources.tables import FEED, SEEN_MESSAGES
from hearsay.streaming.stages import KafkaBridge
from tests.support.folders import read_records_by_file
from tests.support.tables import assert_rows_equal, frame, collect_tuples, write_rows
from tests.support.wire import (
    make_archive,
    ts_at,
    channel_announcement,
    channel_update,
    make_feed_row,
    wrap_in_envelope,
)

KAFKA_SCHEMA = "value binary, partition int, offset bigint, timestamp timestamp, headers array<struct<key: string, value: binary>>"
ANNOUNCEMENT = channel_announcement(1, 1, 2)
UPDATE = channel_update(1, int(ts_at(0).timestamp()), fee_ppm=9)


@pytest.fixture
def run(spark, tmp_path, tmp_path_factory):
    """Return a function that runs a CLI command, expanding `@` to `tmp_path`, and returns its output table, if any."""

    def run_command(command: str):
        output_path = tmp_path_factory.mktemp("result") / "table"
        args = [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        cli.main(
            args
            if command.startswith("serve")
            else [*args, "--output", str(output_path)]
        )
        return spark.read.parquet(str(output_path)) if output_path.exists() else None

    return run_command


@pytest.fixture
def feed(spark, tmp_path):
    rows = [
        make_feed_row(1, 0, ANNOUNCEMENT),
        make_feed_row(2, 4_000, wrap_in_envelope(UPDATE)),
        make_feed_row(3, 4_001, b"\x01\x00"),
    ]
    write_rows(tmp_path / "feed/1.parquet", FEED, rows)


def test_end_to_end_from_feed_to_tracked_object(run, feed, tmp_path):
    write_rows(tmp_path / "seen.parquet", SEEN_MESSAGES, [(7, b"\x01\x00")])
    (tmp_path / "listing.txt").write_text("here\r\nX_ daily/lost.gsp.bz2\r\n")
    file_name = "frames-202501060000.gsp.bz2"

    run("seed-store --seen @seen.parquet --store @store")
    run("collect --feed @feed --store @store --folder @data --rotation daily")
    run(
        "upload --files @data --bucket @bucket --folder @data --repository @repository --listing @listing.txt"
    )

    assert read_records_by_file(tmp_path / "bucket/daily") == {
        file_name: [ANNOUNCEMENT, UPDATE]
    }
    status_df = run("sync-status --objects @bucket --repository @repository")
    assert_rows_equal(status_df.select("objects", "synced", "orphaned"), [(1, 1, 1)])
    requested_df = run(
        f"track {file_name} absent --objects @bucket --repository @repository --dry-run"
    )
    assert_rows_equal(
        requested_df.select("found", "target_path"),
        [(True, f"daily/2025/{file_name}"), (False, None)],
    )
    assert_rows_equal(
        run("snapshot --files @bucket --moment 2025-01-07").select("fee_ppm"), [(9,)]
    )
    run("recover --files @bucket --store @store --folder @recovered")
    assert list(read_records_by_file(tmp_path / "recovered").values()) == [
        [b"\x01\x00"]
    ]


def test_service_processes_backlog_and_exits(run, feed, tmp_path):
    run("serve-archiver --feed @feed --folder @data --close")
    extract_df = run(
        "extract --files @data --start 2025-01-06T01:00 --end 2025-01-07 --type channel_update --folder @out"
    )
    assert_rows_equal(
        extract_df.select("file_path", "record"),
        [("daily/frames-202501060106.gsp", UPDATE)],
    )


def test_stored_messages_are_uploaded_exactly_once_despite_late_data(
    spark, run, tmp_path
):
    messages = [channel_update(channel_id, 1) for channel_id in range(7)]
    store = SeenStore(spark, tmp_path / "store")
    uploader_args = "--bucket @bucket --folder @uploader --repository @repository"

    def collect_and_upload(*feed_rows):
        write_rows(tmp_path / f"feed-{feed_rows[0][0]}.parquet", FEED, feed_rows)
        run(
            f"collect --feed @feed-{feed_rows[0][0]}.parquet --store @store --folder @data"
        )
        run(f"serve-uploader --files @data {uploader_args}")

    def simulate_loss_and_recover(message):
        store.add_feed(frame(spark, FEED.schema, [make_feed_row(0, 0, message)]))
        run("recover --files @bucket --store @store --folder @data/daily")
        run(f"serve-uploader --files @data {uploader_args}")

    collect_and_upload(
        make_feed_row(1, 0, messages[0]), make_feed_row(2, 4_000, messages[1])
    )
    assert run("load --files @bucket --folder @loaded").count() == 2
    collect_and_upload(make_feed_row(3, 1, messages[2]))
    simulate_loss_and_recover(messages[3])

    listing_df = run("scan-bucket --bucket @bucket --folder @scan")
    verified_df = verify_checksums(list_folder(spark, tmp_path / "data"), listing_df)
    droppable_rows = collect_tuples(
        find_droppable_copies(
            verified_df, Repository(spark, tmp_path / "repository").paths()
        )
    )
    assert len(droppable_rows) == 3
    for file_path, *_ in droppable_rows:
        (tmp_path / "data" / file_path).unlink()
    collect_and_upload(
        make_feed_row(4, 2, messages[4]), make_feed_row(5, 8_000, messages[5])
    )
    simulate_loss_and_recover(messages[6])

    assert_rows_equal(store.read().select("payload"), zip(messages))
    assert (
        sorted(sum(read_records_by_file(tmp_path / "bucket/daily").values(), []))
        == messages
    )
    assert_rows_equal(
        run("load --files @bucket --folder @loaded").select("record"), zip(messages)
    )


def test_service_reports_metrics_and_status(run, feed, tmp_path):
    serve_command = "serve --feed @feed --store @store --folder @data --bucket @bucket --repository @repository"
    run(serve_command)
    write_rows(
        tmp_path / "feed/2.parquet",
        FEED,
        [make_feed_row(4, 4_100.5, UPDATE), make_feed_row(5, 4_200, None)],
    )
    run(serve_command)

    file_name = "frames-202501060106.gsp"
    report_args = "--folder @data --now 2025-01-06T01:30"
    dashboard_columns = (
        "bridge_incoming",
        "dedup_outgoing",
        "dedup_db_size",
        "archiver_incoming",
        "current_file",
    )
    assert_rows_equal(
        run("dashboard --folder @data").select(*dashboard_columns),
        [(5.0, 3.0, 3.0, 3.0, file_name)],
    )
    assert_rows_equal(
        run(f"freshness {report_args}").select("age_seconds"),
        [(1_200,), (1_299,), (1_399,)],
    )
    open_archive_df = run(f"open-archive {report_args}").select(
        "current_file", "open_messages", "open_bytes", "flush_text"
    )
    assert_rows_equal(
        open_archive_df,
        [(file_name, 2.0, float(len(make_archive([UPDATE, b"\x01\x00"]))), "30m 0s")],
    )
    statuses_df = (
        run("stage-status --folder @data")
        .where("last_update IS NOT NULL")
        .select("status", "message_count")
    )
    assert_rows_equal(statuses_df, [("stopped", 5), ("stopped", 4), ("stopped", 3)])
    assert_rows_equal(
        run("upload-runs --folder @data").select("run_id", "successes", "status"),
        [(1, 1, "running")],
    )


def test_run_command_prints_plan_result(spark, data_root, capsys):
    cli.main(["run", "seen_store_size", "--tables", str(data_root / "sf0.001")])
    assert "id_surplus" in capsys.readouterr().out


def test_converts_kafka_records_to_feed_schema(spark):
    kafka_df = frame(
        spark,
        KAFKA_SCHEMA,
        [
            (wrap_in_envelope(UPDATE), 1, 0, ts_at(0), [("peer", b"a")]),
            (None, 0, 1, ts_at(1), None),
        ],
    )
    feed_df = feed_from_kafka(kafka_df)
    assert feed_df.dtypes == frame(spark, FEED.schema, []).dtypes
    assert_rows_equal(
        normalise(feed_df).selectExpr("seq", "headers[0].header_value", "payload"),
        [(1, "a", UPDATE)],
    )


def test_kafka_records_are_sequenced_by_timestamp_across_partitions_and_batches(
    spark, tmp_path
):
    bridge = KafkaBridge(spark, tmp_path)
    partition_offsets = [(0, 2**62), (4_096, 0), (0, 1), (7, 0), (7, 1)]
    records = [
        (UPDATE, partition, offset, ts_at(i), None)
        for i, (partition, offset) in enumerate(partition_offsets)
    ]
    for label, batch in (
        ("first", records[2::-1]),
        ("first", records[:3]),
        ("second", records[3:]),
    ):
        bridge.handle(frame(spark, KAFKA_SCHEMA, batch), label)
    assert_rows_equal(
        bridge.raw.read().select("seq", "arrival_ts"),
        [(i + 1, ts_at(i)) for i in range(5)],
    )
