"""Tests for the Spark data source for archives. The corrupt files are synthetic test data."""

import bz2
import hashlib
import os
import random
from unittest import mock

import pytest
from pyspark.sql.functions import col, expr, length, lit
from pyspark.sql.types import StructType

from hearsay.archive_format import (
    ArchiveSource,
    load_archives,
    register,
    save_archives,
    writing,
)
from hearsay.archive_format.reading import SCHEMAS
from hearsay.jobs import exports, maintenance
from hearsay.jobs.stranded import finalize_orphaned_archives
from hearsay.operators.records import describe_records
from hearsay.sinks.archives import pack_records, write_archives
from hearsay.sinks.tables import AppendTable
from hearsay.sources import archive_walk
from hearsay.sources.files import list_folder
from hearsay.sources.tables import BUCKET_OBJECTS
from tests.support.faults import losing_executors
from tests.support.folders import read_records_by_file, write_files
from tests.support.tables import assert_rows_equal, frame, collect_tuples
from tests.support.wire import (
    make_archive,
    ts_at,
    channel_announcement,
    channel_update,
    node_announcement,
)

RECORD_SCHEMA = "file_path string, place int, record binary"
SAMPLE_FILES = {
    "daily/frames-202501052359.gsp": b"junk",
    "daily/frames-202501060000.gsp": make_archive([b"a", b""]),
    "daily/2025/frames-202501060100-1.gsp.bz2": bz2.compress(make_archive([b"b"])),
    "temp/frames-202501060200.gsp": make_archive([b"c", b"cut"])[:-1],
    "frames-202513010000.gsp.bz2": b"",
    "notes.txt": b"no archive",
}


def read_folder_contents(folder) -> dict[str, bytes]:
    return {
        str(file.relative_to(folder)): file.read_bytes()
        for file in folder.rglob("*")
        if file.is_file()
    }


def test_sql_view_reads_records_audits_and_time_ranges_without_retaining_filters(
    spark, tmp_path
):
    write_files(tmp_path, SAMPLE_FILES)
    register(spark)

    def create_view(options: str = "") -> str:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW held USING gsp OPTIONS (path '{tmp_path}'{options})"
        )
        return "held"

    assert_rows_equal(
        spark.sql(
            f"SELECT record FROM {create_view()} WHERE startswith(file_path, 'temp')"
        ),
        [(b"c",)],
    )
    assert_rows_equal(
        spark.sql("SELECT byte_offset, record FROM held"),
        [(4, b"a"), (6, b""), (4, b"b"), (4, b"c")],
    )
    verdicts_df = (
        spark.table(create_view(", emit 'audit'")).groupBy("verdict").sum("records")
    )
    assert_rows_equal(
        verdicts_df,
        [("ok", 3), ("truncated", 1), ("bad_header", 0), ("bad_compression", 0)],
    )
    assert (
        spark.table(
            create_view(", start '2025-01-06', end '2025-01-06T02:00', damaged 'fail'")
        ).count()
        == 3
    )
    spark.catalog.dropTempView("held")


def test_filter_pushdown_prunes_files(spark, tmp_path):
    """The filters exclude the corrupt files, which would fail the read if they were opened."""
    write_files(tmp_path, SAMPLE_FILES)

    def read_strict(condition):
        return (
            load_archives(spark, tmp_path, prune=True, damaged="fail")
            .where(condition)
            .select("name_time", "record")
        )

    in_range = (
        (col("name_time") >= ts_at(0))
        & (col("name_time") < ts_at(7_200))
        & (length("record") > 0)
    )
    assert_rows_equal(read_strict(in_range), [(ts_at(0), b"a"), (ts_at(3_600), b"b")])
    assert_rows_equal(
        read_strict("startswith(file_path, 'daily/2025/')"), [(ts_at(3_600), b"b")]
    )
    with pytest.raises(
        Exception, match="damaged archive: frames-202513010000.gsp.bz2 bad_compression"
    ):
        read_strict("name_time IS NULL").collect()


def test_load_handles_single_file_empty_folder_and_missing_path(spark, tmp_path):
    write_files(tmp_path / "data", SAMPLE_FILES)
    single_file_df = load_archives(
        spark, tmp_path / "data/temp/frames-202501060200.gsp", damaged="report"
    )
    assert_rows_equal(
        single_file_df.select("verdict", "record_no"),
        [("truncated", 1), ("truncated", None)],
    )
    assert load_archives(spark, tmp_path / "data", subfolder="none").isEmpty()
    with pytest.raises(Exception, match="there is nothing at"):
        load_archives(spark, tmp_path / "none").collect()


@pytest.fixture
def huge(spark):
    """Lower the record size limit and yield a record that exceeds it.

    The data source captures the limit at registration, so it must be re-registered whenever the limit changes.
    """
    register(spark)
    with mock.patch.object(archive_walk, "MAX_RECORD_BYTES", 9 << 20):
        spark.dataSource.register(ArchiveSource)
        yield b"\x01\x02" + bytes(10 << 20)
    spark.dataSource.register(ArchiveSource)


def test_oversized_record_yields_row_and_does_not_block_repair_or_finalization(
    spark, tmp_path, huge
):
    valid_archive = make_archive([b"before", huge, b"after"])
    write_files(
        tmp_path / "in",
        {
            "temp/frames-1.gsp": valid_archive + b"\x09cut",
            "sound.gsp.bz2": bz2.compress(valid_archive),
        },
    )

    records_df = describe_records(
        maintenance.read_with_damage_report(spark, tmp_path / "in", tmp_path / "report")
    )
    expected_row = (
        2,
        11,
        len(huge),
        hashlib.sha256(huge).hexdigest(),
        "channel_update",
        None,
    )
    assert (
        records_df.count() == 6
        and collect_tuples(records_df.where("record_no = 2").drop("file_path"))
        == [expected_row] * 2
    )

    files_df = list_folder(spark, tmp_path / "in")
    maintenance.repair(files_df, tmp_path / "out/repaired", tmp_path / "out/quarantine")
    finalize_orphaned_archives(
        files_df, frame(spark, BUCKET_OBJECTS.schema, []), tmp_path / "in"
    )
    assert read_folder_contents(tmp_path / "out") == {
        "repaired/temp/frames-1.gsp": valid_archive
    }
    assert read_folder_contents(tmp_path / "in/daily") == {
        "frames-1.gsp": valid_archive
    }


@pytest.mark.parametrize("compression", ["bzip2", "none"])
def test_generated_file_names_preserve_row_order(spark, tmp_path, compression):
    rng = random.Random(4)
    records = [
        rng.randbytes(size)
        for size in [65_535, 65_536, *rng.choices([0, 1, 252, 253], k=500)]
    ]
    records_df = frame(
        spark, "place int, record binary", [*enumerate([*records, None])][::-1]
    )

    save_archives(
        records_df.orderBy("place"),
        tmp_path,
        compression=compression,
        maxFileBytes=20_000,
    )

    records_by_file = read_records_by_file(tmp_path)
    assert len(records_by_file) > 4 and sum(records_by_file.values(), []) == records
    assert all(
        name.endswith(".bz2") == (compression == "bzip2") for name in records_by_file
    )


def test_saving_packed_records_matches_direct_write_despite_task_failures(
    spark, tmp_path
):
    names = ["a.gsp", "year/b.gsp.bz2", "year/b.gsp.bz2"]
    records_df = frame(
        spark, RECORD_SCHEMA, [(names[i % 3], i, b"%d" % i * 40) for i in range(3_000)]
    )
    write_archives(records_df, tmp_path / "directly", ["place"])
    with losing_executors(spark):
        save_archives(pack_records(records_df, ["place"]), tmp_path / "format")

    expected = read_folder_contents(tmp_path / "directly")
    actual = read_folder_contents(tmp_path / "format")
    assert actual.keys() == expected.keys() and actual["a.gsp"] == expected["a.gsp"]
    assert bz2.decompress(actual[names[1]]) == bz2.decompress(expected[names[1]])
    assert actual[names[1]].count(b"BZh91AY&SY") > 4


@pytest.mark.parametrize(
    ("path", "record", "mode", "complaint"),
    [
        ("id || '.gsp'", "if(id = 3, raise_error('lost'), X'01')", "overwrite", "lost"),
        ("'split.gsp'", "X'01'", "overwrite", "don't lie together"),
        (
            "if(id = 3, 'old', string(id)) || '.gsp'",
            "X'01'",
            "append",
            "exists already",
        ),
        ("'../escaped.gsp'", "X'01'", "append", "not a plain relative path"),
    ],
)
def test_failed_write_leaves_folder_unchanged(
    spark, tmp_path, path, record, mode, complaint
):
    write_files(tmp_path, {"out/old.gsp": make_archive([b"old"])})
    records_df = spark.range(4, numPartitions=2).selectExpr(
        f"{path} AS file_path", f"{record} AS record"
    )
    with pytest.raises(Exception, match=complaint):
        save_archives(records_df, tmp_path / "out", mode)
    assert_rows_equal(
        list_folder(spark, tmp_path).select("file_path", "stored_bytes"),
        [("out/old.gsp", 8)],
    )


def test_partially_failed_commit_is_rolled_back(spark, tmp_path):
    write_files(tmp_path, {"out/old.gsp": b"old", "part": b"new"})
    writer = writing.ArchiveWriter(
        {"path": f"{tmp_path}/out"}, StructType.fromDDL("record binary"), overwrite=True
    )
    with pytest.raises(OSError):
        writer.commit(
            [
                writing._StagedFilesCommitMessage(
                    [
                        ("a.gsp", f"file:{tmp_path}/part"),
                        ("b.gsp", f"file:{tmp_path}/lost"),
                    ]
                )
            ]
        )
    assert read_folder_contents(tmp_path / "out") == {"old.gsp": b"old"}


def test_stream_reader_tracks_file_versions_and_replays_from_offsets(spark, tmp_path):
    def create_reader():
        source = ArchiveSource({"path": str(tmp_path), "emit": "files"})
        return source.streamReader(StructType.fromDDL(SCHEMAS["files"]))

    def list_paths_between(start, end):
        return sorted(
            file["file_path"]
            for partition in create_reader().partitions(start, end)
            for file in partition.value
        )

    write_files(tmp_path, {"same.gsp": b"1", "grows.gsp": b"1", "goes.gsp": b"1"})
    initial_offset = create_reader().initialOffset()
    first_offset = create_reader().latestOffset()
    assert (
        list_paths_between(initial_offset, first_offset)
        == ["goes.gsp", "grows.gsp", "same.gsp"]
        and first_offset == create_reader().latestOffset()
    )

    write_files(tmp_path, {"grows.gsp": b"12", "empty.gsp": b"", "old.gsp": b"1"})
    os.utime(tmp_path / "old.gsp", (1, 1))
    (tmp_path / "goes.gsp").unlink()
    assert list_paths_between(first_offset, create_reader().latestOffset()) == [
        "empty.gsp",
        "grows.gsp",
        "old.gsp",
    ]
    assert list_paths_between(initial_offset, first_offset) == ["same.gsp"]


def write_available_now(stream_df, folder, checkpoint_dir, mode="append") -> None:
    """Write the stream in the `gsp` format with an `availableNow` trigger and wait for it to finish."""
    register(stream_df.sparkSession)
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(checkpoint_dir)
    )
    writer.start(str(folder), "gsp", mode).awaitTermination()


@pytest.fixture
def lines(spark, tmp_path):
    """Return a streaming DataFrame with one `record` per line of the files in the `in` folder."""
    write_files(tmp_path / "in", {"first": b"a\nb"})
    return spark.readStream.text(str(tmp_path / "in")).selectExpr(
        "binary(value) AS record"
    )


def test_stream_write_is_idempotent_on_batch_replay(lines, tmp_path):
    output_dir = tmp_path / "out"
    checkpoint_dir = tmp_path / "checkpoint"
    write_available_now(lines, output_dir, checkpoint_dir)
    published = read_folder_contents(output_dir)

    # Simulate a crash after the batch was published but before it was recorded in the commit log.
    for commit_file in (checkpoint_dir / "commits").iterdir():
        commit_file.unlink()
    write_available_now(lines, output_dir, checkpoint_dir)
    assert (checkpoint_dir / "commits/0").exists() and read_folder_contents(
        output_dir
    ) == published

    write_files(tmp_path / "in", {"second": b"c\n\na"})
    write_available_now(lines, output_dir, checkpoint_dir)
    batches = [
        sum(read_records_by_file(batch_dir).values(), [])
        for batch_dir in sorted(output_dir.glob("*/*"))
    ]
    assert batches == [[b"a", b"b"], [b"c", b"", b"a"]]


def test_streams_share_output_folder_and_preserve_filename_timestamps(
    spark, lines, tmp_path
):
    named_df = lines.withColumn(
        "file_path",
        expr("if(record = X'61', 'frames-202501060000.gsp', 'late/frames.gsp')"),
    )
    for checkpoint_name in ("one", "other"):
        write_available_now(named_df, tmp_path / "out", tmp_path / checkpoint_name)
    result_df = load_archives(spark, tmp_path / "out", damaged="fail").select(
        "name_time", "record"
    )
    assert_rows_equal(result_df, [(ts_at(0), b"a"), (None, b"b")] * 2)


def test_stream_write_is_append_only_and_publishes_no_empty_or_failed_batches(
    lines, tmp_path
):
    write_files(tmp_path, {"in/second": b"c", "out/old.gsp": b"old"})
    write_available_now(
        lines.where("length(record) > 1"), tmp_path / "out", tmp_path / "empty"
    )
    with pytest.raises(Exception, match="don't lie together"):
        write_available_now(
            lines.withColumn("file_path", lit("split.gsp")),
            tmp_path / "out",
            tmp_path / "split",
        )
    with pytest.raises(Exception, match="can only append"):
        write_available_now(
            lines.groupBy("record").count(),
            tmp_path / "out",
            tmp_path / "whole",
            "complete",
        )
    assert os.listdir(tmp_path / "out") == ["old.gsp"]


def test_replay_export_is_idempotent_and_leaves_no_stale_files(spark, tmp_path):
    channel = channel_announcement(5, 1, 2)
    self_loop = channel_announcement(2**63, 1, 1)
    latest_records = [
        channel,
        channel_update(5, 9),
        channel_update(5, 1, flags=1),
        self_loop,
        node_announcement(1, 8, b"new"),
    ]
    excluded_records = [
        channel_update(5, 8),
        channel_update(6, 9),
        node_announcement(1, 7, b"old"),
        channel[:-1],
    ]
    source_files = {
        "frames-202501060000.gsp": make_archive(
            [
                *latest_records[::-1],
                *excluded_records,
                node_announcement(3, 9, b"alone"),
            ]
        ),
        "frames-202501070000.gsp.bz2": bz2.compress(
            make_archive([self_loop, b"cut"])[:-1]
        ),
    }
    write_files(tmp_path / "in", source_files)

    def export(source, target, **kwargs):
        written_df = exports.export_replay(
            spark, tmp_path / source, tmp_path / target, **kwargs
        )
        return [
            record
            for *_, record in sorted(
                collect_tuples(written_df.select("file_path", "record_no", "record"))
            )
        ]

    assert export("in", "out") == export("out", "again") == latest_records
    assert export("in", "again", start=ts_at(1)) == [self_loop]
    report = AppendTable(
        spark, tmp_path / "again" / exports.DAMAGE_REPORT_DIR, maintenance.DAMAGE_SCHEMA
    )
    assert_rows_equal(report.read().select("verdict"), [("truncated",)])
    with pytest.raises(ValueError, match="inside each other"):
        export("in", "")
    assert read_folder_contents(tmp_path / "in") == source_files
