"""Tests for batch job outputs, crash recovery and idempotency."""

import bz2
import os
from unittest import mock

import pytest

from hearsay.functions.clock import Rotation
from hearsay.functions.messages import CHANNEL_UPDATE
from hearsay.jobs import exports, maintenance
from hearsay.jobs.backlog import TableBackedFolder, drain_backlog
from hearsay.jobs.collector import collect_feed
from hearsay.jobs.counters import COUNTER_SOURCES, CounterLog
from hearsay.jobs.repository import Repository, track_missing
from hearsay.jobs.store import SeenStore
from hearsay.jobs.stranded import finalize_orphaned_archives
from hearsay.jobs.uploader import Uploader
from hearsay.operators import dedup, inventory, lookups, metrics, uploads
from hearsay.sinks.tables import AppendTable
from hearsay.sources.archives import read_folder
from hearsay.sources.files import from_table, list_folder
from hearsay.sources.tables import (
    ARCHIVE_FILES,
    BUCKET_OBJECTS,
    FEED,
    SEEN_MESSAGES,
    TRACKED_LINES,
)
from tests.support.faults import stop_before_commit
from tests.support.folders import read_records_by_file, write_files
from tests.support.tables import assert_rows_equal, frame, collect_tuples, write_rows
from tests.support.wire import (
    make_archive,
    ts_at,
    channel_update,
    make_feed_row,
    wrap_in_envelope,
)

A, B, C, D = (channel_update(channel, 1) for channel in range(4))
DELIVERIES = [
    make_feed_row(1, 600, A),
    make_feed_row(2, 660, wrap_in_envelope(A)),
    make_feed_row(3, 3_600, wrap_in_envelope(B)),
    make_feed_row(4, 60, C),
    make_feed_row(5, 3_700, b"\xff\xff"),
    make_feed_row(6, 3_800, None),
]
HOURLY_FILES = {
    "frames-202501060010.gsp.bz2": [A, C],
    "frames-202501060100.gsp.bz2": [B],
}


def collect(spark, tmp_path, deliveries, folder="data", rotation=Rotation.HOURLY):
    feed = write_rows(tmp_path / f"feed-{deliveries[0][0]}.parquet", FEED, deliveries)
    return collect_feed(spark, feed, tmp_path / "store", tmp_path / folder, rotation)


def test_collector_deduplicates_messages_across_runs(spark, tmp_path):
    assert collect(spark, tmp_path, DELIVERIES).count() == 2
    assert read_records_by_file(tmp_path / "data/daily") == HOURLY_FILES
    dashboard_df = metrics.build_dashboard(
        CounterLog(spark, tmp_path / "data/counters").as_operations()
    )
    assert_rows_equal(
        dashboard_df.select("bridge_incoming", "bridge_invalid", "dedup_duplicates"),
        [(6.0, 1.0, 1.0)],
    )

    assert collect(spark, tmp_path, DELIVERIES, folder="elsewhere").isEmpty()
    assert (
        collect(
            spark, tmp_path, [make_feed_row(7, 0, B), make_feed_row(8, 600, D)]
        ).count()
        == 1
    )
    assert read_records_by_file(tmp_path / "data/daily") == {
        **HOURLY_FILES,
        "frames-202501060010.gsp.bz2": [A, C, D],
    }
    stored_df = SeenStore(spark, tmp_path / "store").read()
    assert_rows_equal(
        stored_df.select("message_id", "payload"), [(1, A), (2, B), (3, C), (4, D)]
    )


def test_collector_is_exactly_once_after_crash_at_any_step(spark, tmp_path):
    collect(spark, tmp_path, [make_feed_row(0, 0, D)], rotation=Rotation.DAILY)
    for step in ("store", "counters", "periods"):
        with stop_before_commit(step):
            collect(spark, tmp_path, DELIVERIES, rotation=Rotation.DAILY)
    SeenStore(spark, tmp_path / "store").compact()
    collect(spark, tmp_path, DELIVERIES, rotation=Rotation.DAILY)
    assert read_records_by_file(tmp_path / "data/daily") == {
        "frames-202501060000.gsp.bz2": [D, A, B, C]
    }

    full_feed_df = frame(spark, FEED.schema, [make_feed_row(0, 0, D), *DELIVERIES])
    expected_counts = dedup.stage_counters(
        full_feed_df, frame(spark, SEEN_MESSAGES.schema, [])
    ).first()
    totals_df = CounterLog(spark, tmp_path / "data/counters").totals()
    assert_rows_equal(
        totals_df,
        [(key, expected_counts[column]) for key, column in COUNTER_SOURCES.items()],
    )


def test_earlier_feed_is_appended_to_uncommitted_archive_after_crash(spark, tmp_path):
    with stop_before_commit("periods"):
        collect(spark, tmp_path, [make_feed_row(9, 600, A)])
    collect(spark, tmp_path, [make_feed_row(1, 0, B)])
    assert read_records_by_file(tmp_path / "data/daily") == {
        "frames-202501060010.gsp.bz2": [A, B]
    }


def test_store_accepts_batch_too_large_to_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 0)
    store = SeenStore(spark, tmp_path).seed(
        frame(spark, SEEN_MESSAGES.schema, [(40, B)])
    )
    feed_df = frame(spark, FEED.schema, DELIVERIES)
    assert_rows_equal(
        store.add_feed(feed_df).select("message_id", "payload"), [(41, A), (42, C)]
    )
    assert store.add_feed(feed_df).isEmpty()
    assert store.max_id() == 42


def test_daily_export_overwrites_existing_files(spark, tmp_path):
    for deliveries in (DELIVERIES, DELIVERIES[2:]):
        exports.export_daily(frame(spark, FEED.schema, deliveries), tmp_path)
    assert read_records_by_file(tmp_path) == {"frames-202501060000.gsp": [B, C]}


def test_reducing_shard_count_leaves_no_stale_shards(spark, tmp_path):
    for num_shards, expected in ((3, [[A], [B], [C]]), (2, [[A, B], [C]])):
        exports.export_shards(
            frame(spark, FEED.schema, DELIVERIES), tmp_path, num_shards
        )
        assert (
            list(read_records_by_file(tmp_path / exports.CURRENT_SHARDS_DIR).values())
            == expected
        )
        assert_rows_equal(
            read_folder(spark, tmp_path).select("record"), [(A,), (B,), (C,)]
        )


def test_decoded_export_quarantines_truncated_messages(spark, tmp_path):
    feed_df = frame(
        spark, FEED.schema, [make_feed_row(1, 0, A), make_feed_row(2, 0, B[:-1])]
    )
    assert exports.export_decoded(feed_df, CHANNEL_UPDATE, str(tmp_path)).count() == 1
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "cut")).select("payload"), [(B[:-1],)]
    )


@pytest.fixture
def mixed_files(spark):
    """Return four synthetic archives: valid, truncated, unreadable and undated."""
    contents = {
        "daily/frames-202501010000.gsp": make_archive([A, B, A]),
        "daily/frames-202501010100.gsp.bz2": bz2.compress(make_archive([C, D])[:-1]),
        "daily/frames-202501010200.gsp": b"junk",
        "daily/other.gsp": make_archive([D]),
    }
    rows = [(path, False, ts_at(0), content) for path, content in contents.items()]
    return from_table(frame(spark, ARCHIVE_FILES.schema, rows))


def test_strict_load_quarantines_whole_files_and_is_idempotent(
    spark, tmp_path, mixed_files
):
    with stop_before_commit("records"):
        maintenance.load_strict(mixed_files, tmp_path)
    for _ in range(2):
        assert_rows_equal(
            maintenance.load_strict(mixed_files, tmp_path).select("record"),
            [(A,), (B,), (A,), (D,)],
        )
    quarantine = AppendTable(spark, tmp_path / "quarantine", maintenance.DAMAGE_SCHEMA)
    assert_rows_equal(
        quarantine.read().select("verdict"), [("truncated",), ("bad_header",)]
    )


def test_strict_load_picks_up_extended_or_repaired_files(spark, tmp_path):
    def write_and_load(contents):
        write_files(tmp_path / "in", contents)
        return maintenance.load_strict(
            list_folder(spark, tmp_path / "in"), tmp_path
        ).select("file_path", "record")

    assert_rows_equal(
        write_and_load(
            {
                "a.gsp": make_archive([A]),
                "b.gsp": make_archive([B, C])[:-1],
                "c.gsp": b"",
            }
        ),
        [("a.gsp", A)],
    )
    with stop_before_commit("files"):
        write_and_load({"a.gsp": make_archive([A, A]), "b.gsp": make_archive([B])})
    assert_rows_equal(write_and_load({}), [("a.gsp", A), ("a.gsp", A), ("b.gsp", B)])
    quarantine = AppendTable(spark, tmp_path / "quarantine", maintenance.DAMAGE_SCHEMA)
    assert_rows_equal(quarantine.read().select("file_path"), [("c.gsp",)])


def test_orphaned_archives_are_finalized_once_without_overwriting(spark, tmp_path):
    truncated = make_archive([B, B, C])[:-1]
    contents = {
        "temp/frames-1.gsp": make_archive([A]),
        "temp/frames-2.gsp": truncated,
        "daily/frames-2.gsp": make_archive([D]),
    }
    write_files(tmp_path, {**contents, "temp/frames-3.gsp": make_archive([])})
    objects_df = frame(
        spark,
        BUCKET_OBJECTS.schema,
        [("daily/frames-2-stranded1.gsp.bz2", 1, None, None)],
    )

    with stop_before_commit("handed_over"):
        finalize_orphaned_archives(list_folder(spark, tmp_path), objects_df, tmp_path)
    for _ in range(2):
        assert (
            finalize_orphaned_archives(
                list_folder(spark, tmp_path), objects_df, tmp_path
            ).count()
            == 3
        )

    expected = {
        "frames-1.gsp": [A],
        "frames-2-stranded2.gsp": [B, B],
        "frames-2.gsp": [D],
    }
    assert read_records_by_file(tmp_path / "daily") == expected
    assert [file.read_bytes() for file in (tmp_path / "quarantine/temp").iterdir()] == [
        truncated
    ]


def test_rescan_reflects_current_bucket_state(spark, tmp_path):
    def scan():
        return maintenance.scan_bucket(spark, tmp_path / "bucket", tmp_path / "listing")

    names = [
        f"daily/{name}.gsp.bz2" for name in ("changed", "removed", "_same", ".added")
    ]
    write_files(tmp_path / "data", dict.fromkeys(names, b"abc"))
    write_files(tmp_path / "bucket", dict.fromkeys([*names[:3], "Daily/other"], b"abc"))
    assert sorted(collect_tuples(scan())) == sorted(collect_tuples(scan()))

    write_files(tmp_path / "bucket", {names[0]: b"abd", names[3]: b""})
    os.utime(tmp_path / "bucket" / names[0], (1, 1))
    (tmp_path / "bucket" / names[1]).unlink()
    listing_df = scan()
    outcomes_df = uploads.verify_checksums(
        list_folder(spark, tmp_path / "data"), listing_df
    ).select("file_path", "outcome")
    assert_rows_equal(
        outcomes_df,
        zip(names, ["checksum_differs", "not_uploaded", "verified", "size_differs"]),
    )
    tracked_df = frame(spark, "tracked_path string", zip(names[:2]))
    assert_rows_equal(
        inventory.compute_sync_status(listing_df, tracked_df).select(
            "synced", "missing", "orphaned"
        ),
        [(1, 2, 1)],
    )


def test_drain_backlog_keeps_local_copy_until_published_and_tracked(spark, tmp_path):
    rows = [("daily/frames-1.gsp", False, ts_at(0), make_archive([A]))]
    folder = TableBackedFolder(spark, tmp_path / "data").seed(
        frame(spark, ARCHIVE_FILES.schema, rows)
    )
    repository = Repository(spark, tmp_path / "repository")
    uploader = Uploader(spark, tmp_path / "bucket", tmp_path / "state", repository)

    with stop_before_commit("repository"):
        drain_backlog(folder, uploader)
    assert_rows_equal(
        folder.files().select("file_path", "source"),
        [("daily/frames-1.gsp", make_archive([A]))],
    )
    with stop_before_commit("data"):
        drain_backlog(folder, uploader)
    drain_backlog(folder, uploader)

    assert_rows_equal(
        folder.files().select("file_path", "is_link", "source"),
        [("daily/frames-1.gsp.bz2", True, None)],
    )
    assert read_records_by_file(tmp_path / "bucket/daily") == {"frames-1.gsp.bz2": [A]}
    history_df = uploads.build_retry_history(
        uploader.attempts.read(), uploader.listing.current()
    )
    assert_rows_equal(
        history_df.select("object_name", "attempts", "state"),
        [("daily/frames-1.gsp.bz2", 2, "uploaded")],
    )


def test_upload_shuffles_table_backed_content_only_once(spark, tmp_path, mixed_files):
    plans = []
    original_checkpoint = type(mixed_files).checkpoint

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan())
        return original_checkpoint(df)

    def count_content_shuffles(node) -> int:
        node = node.initialPlan() if node.nodeName() == "AdaptiveSparkPlan" else node
        child_shuffles = sum(
            count_content_shuffles(node.children().apply(i))
            for i in range(node.children().size())
        )
        return child_shuffles + (
            node.nodeName() == "Exchange" and "binary" in node.schema().catalogString()
        )

    with mock.patch.object(type(mixed_files), "checkpoint", capture_plan):
        assert (
            Uploader(spark, tmp_path / "bucket", tmp_path / "state")
            .upload(mixed_files)
            .count()
            == 3
        )
    assert sum(map(count_content_shuffles, plans)) == 1


def test_compaction_reports_invalid_inputs_and_is_idempotent(
    spark, tmp_path, mixed_files
):
    maintenance.compact_daily(mixed_files, tmp_path / "once/daily", tmp_path / "report")
    maintenance.compact_daily(
        list_folder(spark, tmp_path / "once"), tmp_path / "twice", tmp_path / "report"
    )
    for folder in ("once/daily", "twice"):
        assert read_records_by_file(tmp_path / folder) == {
            "frames-202501010000.gsp.bz2": [A, B, C]
        }
    report = AppendTable(spark, tmp_path / "report", maintenance.DAMAGE_SCHEMA)
    assert_rows_equal(
        report.read().select("verdict"), [("truncated",), ("bad_header",), ("undated",)]
    )


def test_repair_writes_valid_copies_and_quarantines_unrecoverable_files_unchanged(
    tmp_path, mixed_files
):
    maintenance.repair(mixed_files, tmp_path / "repaired", tmp_path / "quarantine")
    assert read_records_by_file(tmp_path / "repaired/daily") == {
        "frames-202501010100.gsp.bz2": [C]
    }
    assert [
        file.read_bytes() for file in (tmp_path / "quarantine/daily").iterdir()
    ] == [b"junk"]


def test_uploader_continues_after_failure_and_skips_published_files(spark, tmp_path):
    compressed = bz2.compress(make_archive([B]))
    contents = {
        "frames-1.gsp": make_archive([A]),
        "frames-2.gsp.bz2": compressed,
        "frames-3.gsp": make_archive([C]),
    }
    write_files(tmp_path / "data/daily", contents)
    repository = Repository(spark, tmp_path / "repository")
    uploader = Uploader(spark, tmp_path / "bucket", tmp_path / "state", repository)

    def upload(**options):
        return uploader.upload(
            list_folder(spark, tmp_path / "data", "daily"), **options
        )

    assert upload(dry_run=True).count() == 3
    assert [entry.name for entry in tmp_path.iterdir()] == ["data"]

    conflicting_dir = tmp_path / "bucket/daily/frames-3.gsp.bz2"
    conflicting_dir.mkdir(parents=True)
    [(failed_path, error_text)] = collect_tuples(
        upload().where("NOT succeeded").select("file_path", "error_text")
    )
    assert failed_path == "daily/frames-3.gsp" and "frames-3.gsp.bz2" in error_text

    conflicting_dir.rmdir()
    write_files(tmp_path / "data/daily", {"frames-1.gsp": make_archive([A, D])})
    assert_rows_equal(
        upload().select("file_path", "replaced"),
        [("daily/frames-1.gsp", True), ("daily/frames-3.gsp", False)],
    )
    assert upload().isEmpty()

    published = read_records_by_file(tmp_path / "bucket/daily")
    assert list(published.values()) == [[A, D], [B], [C]]
    sizes = [
        (f"daily/{name}", (tmp_path / "bucket/daily" / name).stat().st_size)
        for name in published
    ]
    assert_rows_equal(
        uploader.listing.current().select("object_name", "size_bytes"), sizes
    )
    assert_rows_equal(repository.paths(), [(name,) for name, _ in sizes])
    assert_rows_equal(uploader.run_counts(), [(1, 3, 2, 1), (2, 2, 2, 0)])


def test_track_missing_adds_each_target_once(spark, tmp_path):
    names = [
        "daily/frames-2024a",
        "daily/copy/frames-2024a",
        "daily/frames-2025b",
        "daily/known",
        "daily/plain",
    ]
    objects_df = frame(
        spark, BUCKET_OBJECTS.schema, [(name, 2_000, None, None) for name in names]
    )
    repository = Repository(
        spark,
        tmp_path / "repository",
        frame(spark, TRACKED_LINES.schema, [(1, "X daily/known")]),
    )

    preview_df = track_missing(objects_df, repository, limit=2, dry_run=True)
    assert_rows_equal(
        preview_df.select("target_path"),
        [("daily/plain",), ("daily/2025/frames-2025b",)],
    )
    assert list(tmp_path.iterdir()) == []

    for _ in range(2):
        track_missing(objects_df, repository, base_url="")
        assert_rows_equal(
            repository.read(),
            [
                ("daily/known", None, 1),
                ("daily/plain", "daily/plain", 1),
                ("daily/2024/frames-2024a", "daily/copy/frames-2024a", 1),
                ("daily/2025/frames-2025b", "daily/frames-2025b", 1),
            ],
        )
    missing_by_path_df = inventory.find_missing_objects(
        objects_df, repository.paths(), limit=1
    )
    assert_rows_equal(
        missing_by_path_df.select("object_name", "list_position", "total_missing"),
        [("daily/frames-2025b", 1, 3)],
    )
    assert inventory.find_missing_objects(
        objects_df, repository.paths(), any_folder=True
    ).isEmpty()


def test_repository_merges_listing_with_existing_commits(spark, tmp_path):
    def make_repository(*paths):
        return Repository(
            spark,
            tmp_path,
            frame(spark, TRACKED_LINES.schema, [(1, f"X {path}") for path in paths]),
        )

    make_repository("a").track(
        frame(spark, "tracked_path string, url string", [("b", "b")])
    )
    assert_rows_equal(make_repository("b", "c").paths(), zip("abc"))
    make_repository("b", "c").track(
        frame(spark, "tracked_path string, url string", [("d", "d")])
    )
    assert_rows_equal(Repository(spark, tmp_path).paths(), zip("abcd"))
