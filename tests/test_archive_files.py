"""Reading and writing archive files, byte for byte. The damaged files are made up for the tests."""

import bz2
import random
import tracemalloc
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql.functions import lit, spark_partition_id

from hearsay import storage
from hearsay.jobs.maintenance import DAMAGE_SCHEMA, scan_with_damage_report
from hearsay.sinks.archives import write_archives
from hearsay.sinks.files import copy_files
from hearsay.sinks.tables import AppendTable
from hearsay.sources import archive_walk
from hearsay.sources import files as files_module
from hearsay.sources.archives import audit_archives, read_folder, with_md5
from hearsay.sources.files import PAGE_ENTRIES, list_folder_entries, list_folder
from tests.support import brute_force
from tests.support.folders import write_files
from tests.support.tables import assert_rows_equal, frame, collect_tuples
from tests.support.wire import make_archive, prefix

RECORD_SCHEMA = "file_path string, place int, record binary"

compression_variants = st.sampled_from([None, "whole", "split", "cut", "garbage"])
archive_contents = st.builds(
    lambda sizes, tail, kept: (make_archive([bytes(size) for size in sizes]) + tail)[
        :kept
    ],
    st.lists(st.sampled_from([0, 1, 5, 252, 253, 300]), max_size=6),
    st.lists(st.sampled_from([0, 1, 252, 253, 254, 255]), max_size=11).map(bytes),
    st.none() | st.integers(0, 600),
)


@settings(max_examples=400, deadline=None, database=None)
@given(
    archive_contents,
    compression_variants,
    st.integers(1, 300),
    st.booleans(),
    st.sampled_from([9, 255, 10**6]),
)
def test_the_walk_is_the_same_wherever_chunks_end(
    plain, packing, chunk_bytes, read_twice, gathered_bytes
):
    stored = {
        None: plain,
        "whole": bz2.compress(plain),
        "split": bz2.compress(plain[:7]) + bz2.compress(plain[7:]),
        "cut": bz2.compress(plain)[:-1],
        "garbage": bz2.compress(plain) + b"\x00",
    }[packing]
    with (
        mock.patch.object(storage, "CHUNK_BYTES", chunk_bytes),
        mock.patch.object(archive_walk, "GATHERED_BYTES", gathered_bytes),
        mock.patch.multiple(
            archive_walk,
            CHUNK_BYTES=chunk_bytes,
            HOLD_BACK_BYTES=10 if read_twice else 10**6,
        ),
    ):
        walk = archive_walk.ArchiveScanner("a.gsp.bz2" if packing else "a.gsp", stored)
        records = [
            record
            for block in walk.verified_blocks()
            for record in block["record"].to_pylist()
        ]
    assert (walk.verdict, records) == brute_force.parse_archive(
        brute_force.decompress_bz2(stored) if packing else stored
    )
    assert (walk.records, walk.record_bytes) == (len(records), sum(map(len, records)))


def test_the_bytes_of_a_small_archive(spark, tmp_path):
    rows = [("a.gsp", 2, b"\x01\x00XX"), ("a.gsp", 1, b""), ("empty.gsp", 1, None)]
    written = write_archives(frame(spark, RECORD_SCHEMA, rows), tmp_path, ["place"])
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "a.gsp": b"GSP\x01\x00\x04\x01\x00XX",
        "empty.gsp": b"GSP\x01",
    }
    assert_rows_equal(
        written.select("file_path", "stored_bytes"), [("a.gsp", 10), ("empty.gsp", 4)]
    )


def test_one_large_file_is_compressed_by_many_tasks_and_reads_back(spark, tmp_path):
    chance = random.Random(3)
    records = [
        chance.randbytes(size)
        for size in [65_535, 65_536, *chance.choices([0, 1, 138, 252, 253], k=2_000)]
    ]
    rows = [
        ("year/big.gsp.bz2", place, record) for place, record in enumerate(records, 1)
    ]
    write_archives(
        frame(spark, RECORD_SCHEMA, chance.sample(rows, len(rows))), tmp_path, ["place"]
    )

    stored = (tmp_path / "year/big.gsp.bz2").read_bytes()
    assert bz2.decompress(stored) == make_archive(records)
    assert stored.count(b"BZh91AY&SY") > 4
    assert_rows_equal(
        read_folder(spark, tmp_path, strict=True).select(
            "file_path", "record_no", "record"
        ),
        rows,
    )


def test_a_failed_write_leaves_the_old_file_and_nothing_else(spark, tmp_path):
    (tmp_path / "a.gsp").write_bytes(make_archive([b"old"]))
    record = "if(id = 99, raise_error('lost'), X'01') AS record"
    records = spark.range(100).selectExpr("'a.gsp' AS file_path", "id", record)
    with pytest.raises(Exception, match="lost"):
        write_archives(records, tmp_path, ["id"])
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [
        make_archive([b"old"])
    ]


def test_only_a_strict_read_minds_a_cut_tail(spark, tmp_path):
    (tmp_path / "cut.gsp").write_bytes(make_archive([b"whole", b"cut"])[:-1])
    (tmp_path / "notes.txt").write_text("no archive")
    assert_rows_equal(
        read_folder(spark, tmp_path).drop("name_time"),
        [("cut.gsp", "truncated", 1, 4, b"whole")],
    )
    with pytest.raises(Exception, match="damaged archive: cut.gsp truncated"):
        read_folder(spark, tmp_path, strict=True).collect()


def test_a_record_of_two_gibibytes_stops_neither_audit_nor_reading(spark, tmp_path):
    opening = make_archive([b"before"]) + prefix(2**31)
    zeros = bz2.compress(bytes(2**25))
    write_files(
        tmp_path / "in",
        {
            "huge.gsp.bz2": bz2.compress(opening)
            + zeros * 64
            + bz2.compress(b"\x05after")
        },
    )
    files = list_folder(spark, tmp_path / "in")

    assert_rows_equal(
        audit_archives(files).select("verdict", "records", "record_bytes"),
        [("ok", 3, 2**31 + 11)],
    )
    records = scan_with_damage_report(files, tmp_path / "report").select(
        "record_no", "byte_offset", "record"
    )
    assert_rows_equal(records, [(1, 4, b"before"), (3, len(opening) + 2**31, b"after")])
    report = AppendTable(spark, tmp_path / "report", DAMAGE_SCHEMA)
    assert_rows_equal(report.read(), [("huge.gsp.bz2", "oversized_record", 1)])


def test_a_corrupt_length_gathers_nothing():
    stored = (
        bz2.compress(make_archive([b"whole"]) + prefix(2**30))
        + bz2.compress(bytes(2**25)) * 8
    )
    walk = archive_walk.ArchiveScanner("a.gsp.bz2", stored)
    tracemalloc.start()
    try:
        assert (
            sum(map(len, walk.verified_blocks())) == 1 and walk.verdict == "truncated"
        )
        assert tracemalloc.get_traced_memory()[1] < 2**25
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("first_page", [0, 1, PAGE_ENTRIES])
def test_a_listing_shows_links_and_empty_files_but_no_unfinished_ones(
    spark, tmp_path, first_page
):
    write_files(
        tmp_path,
        {
            "a/b/c/d/deep é%20": b"abc",
            "_empty": b"",
            f"a/_staging-{'0' * 32}/half": b"x",
        },
    )
    write_files(tmp_path, {"daily/_staging-old/b.gsp": b"abc"})
    (tmp_path / "a/held").symlink_to(tmp_path / "a/b/c/d/deep é%20")
    (tmp_path / "a/dropped").symlink_to(tmp_path / "nowhere")

    listed = list_folder(spark, tmp_path, first_page=first_page)
    assert_rows_equal(
        with_md5(listed, "md5").select("file_path", "is_link", "stored_bytes", "md5"),
        [
            ("a/b/c/d/deep é%20", False, 3, "kAFQmDzST7DWlj99KOF/cg=="),
            ("a/held", True, 3, "kAFQmDzST7DWlj99KOF/cg=="),
            ("daily/_staging-old/b.gsp", False, 3, "kAFQmDzST7DWlj99KOF/cg=="),
            ("a/dropped", True, None, None),
            ("_empty", False, 0, "1B2M2Y8AsgTpgAmY7PhCfg=="),
        ],
    )
    assert list_folder(spark, tmp_path, "absent/").isEmpty()


def test_all_tasks_share_the_files_of_a_flat_folder_and_skip_those_that_go(
    spark, tmp_path, monkeypatch
):
    contents = {f"daily/{number}.gsp": bytes(number) for number in range(200)}
    write_files(tmp_path, {**contents, "daily/gone.gsp": b""})
    read_names = files_module.checkpoint_measuring

    def read_names_and_lose_a_file(*arguments, **measures):
        names = read_names(*arguments, **measures)
        (tmp_path / "daily/gone.gsp").unlink()
        return names

    monkeypatch.setattr(
        files_module, "checkpoint_measuring", read_names_and_lose_a_file
    )
    listed = list_folder(spark, tmp_path, "daily", first_page=0)
    assert_rows_equal(
        listed.select("file_path", "stored_bytes"),
        [(path, len(held)) for path, held in contents.items()],
    )
    assert (
        max(
            size
            for _, size in collect_tuples(listed.groupBy(spark_partition_id()).count())
        )
        < 50
    )


def test_a_task_holds_one_page_of_a_folder_at_a_time(tmp_path, monkeypatch):
    monkeypatch.setattr(files_module, "PAGE_ENTRIES", 4)
    write_files(tmp_path, {str(number): b"" for number in range(10)})
    top = pa.RecordBatch.from_pylist(
        [{"file_path": "", "is_folder": True}], files_module._ENTRY_ARROW_SCHEMA
    )
    pages = filter(
        len,
        files_module._expand_folders(
            [top], f"file:{tmp_path}", first_page=4, recursive=True
        ),
    )
    assert [(len(page), page["stored_bytes"].null_count) for page in pages] == [
        (4, 0),
        (4, 4),
        (2, 2),
    ]


def test_small_files_get_the_same_content_from_a_single_shuffle(spark, tmp_path):
    rows = [
        (name, place, b"%d" % place)
        for place in range(300, 0, -1)
        for name in ("a.gsp", "b.gsp.bz2")
    ]
    write_archives(
        frame(spark, RECORD_SCHEMA, [*rows, ("c.gsp", 0, None)]),
        tmp_path,
        ["place"],
        all_small=True,
    )
    content = make_archive([b"%d" % place for place in range(1, 301)])
    assert (
        (tmp_path / "a.gsp").read_bytes()
        == bz2.decompress((tmp_path / "b.gsp.bz2").read_bytes())
        == content
    )
    assert (tmp_path / "c.gsp").read_bytes() == make_archive([])


def test_records_from_a_folder_are_not_taken_for_a_small_table(spark, tmp_path, capsys):
    write_files(tmp_path, {"a.gsp": make_archive([b"x"])})
    spark.range(10**9).selectExpr("id AS record_no").join(
        read_folder(spark, tmp_path), "record_no"
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_locations_on_another_file_system(tmp_path):
    """An Arrow file system that isn't the local one stands in for an object store."""
    store = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    with mock.patch.dict(
        storage._filesystem_cache, {"s3://bucket/": (store, "bucket")}
    ):
        with storage.create_file("s3a://bucket/hidden/part") as part:
            part.write(b"content")
        storage.move_file("s3a://bucket/hidden/part", "s3a://bucket/daily/a b.gsp.bz2")
        [entry] = list_folder_entries("s3a://bucket", "", recursive=True)
        assert (entry["file_path"], entry["stored_bytes"]) == ("daily/a b.gsp.bz2", 7)
        assert list(storage.read_chunks("s3a://bucket/daily/a b.gsp.bz2", 3, 2)) == [
            b"te"
        ]


def test_a_located_file_is_compressed_in_ranges(spark, tmp_path):
    originals = {
        "large": random.Random(5).randbytes(10_001),
        "exact": bytes(2_000),
        "empty": b"",
    }
    write_files(tmp_path / "in", originals)

    files = list_folder(spark, tmp_path / "in").withColumn("compress", lit(True))
    copy_files(files, tmp_path / "out", range_bytes=1_000)

    copies = {file.name: file.read_bytes() for file in (tmp_path / "out").iterdir()}
    assert {
        name: brute_force.decompress_bz2(copy) for name, copy in copies.items()
    } == originals
    assert {name: copy.count(b"BZh9") for name, copy in copies.items()} == {
        "large": 11,
        "exact": 2,
        "empty": 1,
    }


def test_paths_from_the_data_cannot_leave_the_folder(spark, tmp_path):
    rows = [(path, 1, b"x", False) for path in ("../escaped", "/absolute", "fine")]
    files = frame(
        spark,
        "file_path string, stored_bytes bigint, source binary, compress boolean",
        rows,
    )
    errors = dict(
        collect_tuples(
            copy_files(files, tmp_path / "out", keep_going=True).select(
                "file_path", "error"
            )
        )
    )
    assert [path for path, error in errors.items() if error is None] == ["fine"]
    assert sorted(tmp_path.rglob("*")) == [tmp_path / "out", tmp_path / "out/fine"]
