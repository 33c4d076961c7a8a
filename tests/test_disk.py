"""Tests for reclaiming disk space without data loss."""

import base64
import hashlib
from pathlib import Path

import pytest

from hearsay.jobs import disk
from hearsay.jobs.counters import Journal
from hearsay.jobs.repository import Repository
from hearsay.sources.files import list_folder
from hearsay.sources.tables import BUCKET_OBJECTS, TRACKED_LINES
from tests.support.faults import stop_before_commit
from tests.support.folders import write_files
from tests.support.tables import assert_rows_equal, frame, collect_tuples

FILE_PATHS = [
    "daily/new.gsp.bz2",
    "daily/2025/known.gsp.bz2",
    "daily/stuck.gsp.bz2",
    "daily/other.gsp.bz2",
    "daily/a.gsp",
]


@pytest.fixture
def files(spark, tmp_path):
    write_files(tmp_path / "data", dict.fromkeys(FILE_PATHS, b"abc"))
    return list_folder(spark, tmp_path / "data")


@pytest.fixture
def objects(spark):
    md5 = base64.b64encode(hashlib.md5(b"abc").digest()).decode()
    object_metadata = {
        "new": (3, md5),
        "known": (None, md5),
        "stuck": (3, md5),
        "other": (3, md5[::-1]),
    }
    rows = [
        (f"daily/{name}.gsp.bz2", size, None, checksum)
        for name, (size, checksum) in object_metadata.items()
    ]
    return frame(spark, BUCKET_OBJECTS.schema, rows)


@pytest.fixture
def repository(spark, tmp_path):
    return Repository(
        spark,
        tmp_path / "repository",
        frame(spark, TRACKED_LINES.schema, [(1, f"X {FILE_PATHS[1]}")]),
    )


def list_relative_paths(folder: Path) -> set[str]:
    return {
        str(file.relative_to(folder)) for file in folder.rglob("*") if file.is_file()
    }


def test_release_verifies_and_tracks_files_without_modifying_source_folder(
    tmp_path, files, objects, repository
):
    plan_df = disk.release_files(files, objects, repository, dry_run=True)
    expected_reasons = [
        None,
        None,
        None,
        "checksum_differs",
        "not_a_compressed_archive",
    ]
    assert_rows_equal(
        plan_df.select("file_path", "kept_because"), zip(FILE_PATHS, expected_reasons)
    )
    assert not (tmp_path / "repository").exists()

    disk.release_files(files, objects, repository, base_url="")
    assert_rows_equal(
        repository.read().select("url"), [(FILE_PATHS[0],), (None,), (FILE_PATHS[2],)]
    )
    assert list_relative_paths(tmp_path / "data") == set(FILE_PATHS)


def test_working_copy_drops_only_tracked_files_and_resumes_after_failure(
    tmp_path, files, objects, repository
):
    working_copy = disk.WorkingCopy(files)
    folder = Path(working_copy.location.removeprefix("file:"))
    with stop_before_commit("repository"):
        working_copy.free(objects, repository)
    assert list_relative_paths(folder) == set(FILE_PATHS)

    (folder / "daily/stuck.gsp.url").mkdir()
    report_df = working_copy.free(objects, repository, base_url="https://host/")
    assert_rows_equal(
        report_df.where("dropped").select("file_path", "newly_tracked"),
        [(FILE_PATHS[0], True), (FILE_PATHS[1], False)],
    )
    assert (
        "stuck.gsp.url"
        in dict(collect_tuples(report_df.select("file_path", "kept_because")))[
            FILE_PATHS[2]
        ]
    )
    assert (
        folder / "daily/2025/known.gsp.url"
    ).read_text() == "https://host/daily/known.gsp.bz2\n"

    (folder / "daily/stuck.gsp.url").rmdir()
    assert_rows_equal(
        working_copy.free(objects, repository).groupBy("dropped").sum("freed_bytes"),
        [(True, 9), (False, 0)],
    )
    assert list_relative_paths(folder) == {
        *(name.replace(".bz2", ".url") for name in FILE_PATHS[:3]),
        *FILE_PATHS[3:],
    }
    assert list_relative_paths(tmp_path / "data") == set(FILE_PATHS)


def test_counter_log_accepts_appends_after_compaction_and_superseded_commits_are_listed(
    spark, tmp_path
):
    for size in (9, 2):
        Journal(spark, tmp_path).counters.add(
            {"dedup.unique": size}, {"dedup.db_size": size}
        )
    for _ in range(2):
        disk.compact_logs(spark, tmp_path)
    counters = Journal(spark, tmp_path).counters
    assert counters.gauges() == {"dedup.db_size": 2}
    counters.add({"dedup.unique": 1}, {})

    assert_rows_equal(counters.read().select("op_seq"), zip(range(1, 7)))
    assert dict(collect_tuples(counters.totals()))["dedup.unique"] == 12
    superseded_commits = sorted((tmp_path / "counters").glob("commit-*"))[:2]
    assert_rows_equal(
        disk.find_superseded_data(spark, tmp_path),
        [(f"file:{commit}", "commit") for commit in superseded_commits],
    )
