"""File sets as DataFrames, backed by either a directory or a table.

A file set has the columns `file_path` (relative), `is_link`, `modified_ts`, `stored_bytes` and
`source`. The source is either the inline content (binary) or the file's location (string), and is
null if the file isn't available locally. Every job that processes files accepts both kinds. Files
referenced by location are streamed, so they may be of any size.
"""

from __future__ import annotations

import os
import stat
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import BinaryType

from hearsay.functions.columns import sql
from hearsay.runtime import (
    checkpoint,
    checkpoint_measuring,
    get_parallelism,
    without_size_estimate,
)
from hearsay.sources.tables import ARCHIVE_FILES
from hearsay.storage import HIDDEN_FOLDER_PATTERN, Folder, resolve

# The columns that identify a version of a file.
FILE_VERSION_COLUMNS = ["file_path", "stored_bytes", "modified_ts"]
# Directories down to this depth, such as `daily/2025`, are each listed by a separate task.
PARALLEL_LISTING_DEPTH = 2
# The task that lists a mounted directory stats one page of its entries and emits only the names of the rest.
PAGE_ENTRIES = 10_000
_ENTRY_SCHEMA = "file_path string, is_folder boolean, is_link boolean, modified_ts timestamp, stored_bytes bigint"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "is_link": pa.bool_(),
        "modified_ts": pa.timestamp("us", "UTC"),
        "stored_bytes": pa.int64(),
    }
)


def from_table(archive_files_df: DataFrame) -> DataFrame:
    """Convert a batch or stream of `ARCHIVE_FILES` rows to a file set."""
    return archive_files_df.selectExpr(
        "file_path",
        "is_link",
        "modified_ts",
        "bigint(length(file_content)) AS stored_bytes",
        "file_content AS source",
    )


def load_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return from_table(ARCHIVE_FILES.load(spark, tables_dir))


def has_inline_content(files: DataFrame) -> bool:
    """Return whether `source` holds file content rather than locations."""
    return isinstance(files.schema["source"].dataType, BinaryType)


def spread(files: DataFrame) -> DataFrame:
    """Repartition the files across all tasks, unless they come from a table that already has enough input files."""
    num_partitions = get_parallelism(files.sparkSession)
    if has_inline_content(files) and len(files.inputFiles()) >= num_partitions:
        return files
    return files.repartition(num_partitions, "file_path")


def _stat_local_entry(path: str) -> dict | None:
    """Return the metadata of one entry, or None if it was deleted after being listed."""
    # Arrow follows symlinks and skips dangling ones, but a repository's symlinks must be reported as links.
    try:
        entry_stat = os.lstat(path)
        is_link = stat.S_ISLNK(entry_stat.st_mode)
        target_stat = os.stat(path) if is_link and os.path.isfile(path) else entry_stat
    except FileNotFoundError:
        return None
    return {
        "is_folder": stat.S_ISDIR(entry_stat.st_mode),
        "is_link": is_link,
        "modified_ts": target_stat.st_mtime_ns // 1000,
        "stored_bytes": (
            target_stat.st_size if stat.S_ISREG(target_stat.st_mode) else None
        ),
    }


def _list_local_entries(
    path: str, first_page: int | None
) -> Iterator[tuple[str, dict]]:
    if not os.path.isdir(path):
        return
    with os.scandir(path) as entries:
        for index, entry in enumerate(entries):
            if first_page is not None and index >= first_page:
                yield entry.name, {"is_folder": entry.is_dir(follow_symlinks=False)}
            elif metadata := _stat_local_entry(entry.path):
                yield entry.name, metadata


def _list_remote_entries(
    filesystem: arrow_fs.FileSystem, path: str
) -> Iterator[tuple[str, dict]]:
    for entry in filesystem.get_file_info(
        arrow_fs.FileSelector(path, allow_not_found=True)
    ):
        metadata = {
            "is_folder": entry.type == arrow_fs.FileType.Directory,
            "is_link": False,
            "modified_ts": entry.mtime,
            "stored_bytes": entry.size,
        }
        yield entry.base_name, metadata


def list_folder_entries(
    root: str, folder: str, recursive: bool, first_page: int | None = None
) -> Iterator[dict]:
    """Yield the entries of `folder` under the location `root`. Does not require a SparkSession.

    After the first `first_page` entries of a mounted directory, only `file_path` and `is_folder` are set.
    """
    filesystem, path = resolve(f"{root}/{folder}")
    is_local = isinstance(filesystem, arrow_fs.LocalFileSystem)
    for name, metadata in (
        _list_local_entries(path, first_page)
        if is_local
        else _list_remote_entries(filesystem, path)
    ):
        relative_path = f"{folder}/{name}" if folder else name
        if metadata["is_folder"] and HIDDEN_FOLDER_PATTERN.fullmatch(name):
            continue
        if metadata["is_folder"] and recursive:
            yield from list_folder_entries(root, relative_path, recursive, first_page)
        else:
            yield {"file_path": relative_path, **metadata}


def _batch_entries(entries: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while page := list(islice(entries, PAGE_ENTRIES)):
        yield pa.RecordBatch.from_pylist(page, _ENTRY_ARROW_SCHEMA)


def _expand_folders(
    batches: Iterable[pa.RecordBatch], root: str, first_page: int, recursive: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder).cast(_ENTRY_ARROW_SCHEMA)
        for folder in batch["file_path"].filter(is_folder).to_pylist():
            yield from _batch_entries(
                list_folder_entries(root, folder, recursive, first_page)
            )


def _stat_entries(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    _, path = resolve(root)
    names = (name for batch in batches for name in batch["file_path"].to_pylist())
    return _batch_entries(
        {"file_path": name, **metadata}
        for name in names
        if (metadata := _stat_local_entry(f"{path}/{name}"))
    )


def list_folder(
    spark: SparkSession, path: str, subfolder: str = "", first_page: int = PAGE_ENTRIES
) -> DataFrame:
    """Return a snapshot of the files under `path`, or under one of its subdirectories.

    The listing runs on the executors. Unlike Spark's `binaryFile` source, it includes empty files and symlinks.

    A directory's entry names can only be read sequentially, but that is fast. The expensive part of listing a
    mounted directory is the stat call per file, so after the first `first_page` entries those calls are distributed
    across all tasks. No task holds more than one page, and files deleted during the listing are omitted. A remote
    store returns sizes and modification times with the names, and Arrow fetches each remote directory in full.
    """
    root = Folder(spark, path).location
    seed_df = spark.range(1, numPartitions=1).select(
        lit(subfolder.strip("/")).alias("file_path"),
        *sql(
            is_folder="true",
            is_link="false",
            modified_ts="timestamp(NULL)",
            stored_bytes="bigint(NULL)",
        ),
    )
    # A one-row size estimate would propagate to everything read from the files, and Spark
    # would treat that data as small enough to broadcast.
    entries_df = without_size_estimate(seed_df)
    expand_folders = partial(_expand_folders, root=root, first_page=first_page)
    for _ in range(
        PARALLEL_LISTING_DEPTH - len([part for part in subfolder.split("/") if part])
    ):
        entries_df = entries_df.mapInArrow(
            partial(expand_folders, recursive=False), _ENTRY_SCHEMA
        )
        entries_df = entries_df.hint("rebalance", "file_path")
    entries_df = entries_df.mapInArrow(
        partial(expand_folders, recursive=True), _ENTRY_SCHEMA
    )
    needs_stat = isnull("is_link")
    files_df, metrics = checkpoint_measuring(
        entries_df, bare_names=count_if(needs_stat)
    )
    if metrics["bare_names"]:
        paths_df = (
            files_df.where(needs_stat)
            .select("file_path")
            .repartition(get_parallelism(spark), "file_path")
        )
        metadata_df = paths_df.mapInArrow(
            partial(_stat_entries, root=root), _ENTRY_SCHEMA
        )
        files_df = checkpoint(files_df.where(~needs_stat).union(metadata_df))
    location = when(isnotnull("stored_bytes"), concat(lit(f"{root}/"), "file_path"))
    return files_df.drop("is_folder").withColumn("source", location)


def _get_file_size(location: str) -> int | None:
    filesystem, path = resolve(location)
    is_link = isinstance(filesystem, arrow_fs.LocalFileSystem) and os.path.islink(path)
    return None if is_link else filesystem.get_file_info(path).size


def current_file_size(location: Column) -> Column:
    """Return the current size of the file at `location`, or null if it is missing or has become a symlink."""

    @arrow_udf("bigint")
    def get_file_sizes(locations: pa.Array) -> pa.Array:
        return pa.array(
            [uri and _get_file_size(uri) for uri in locations.to_pylist()], pa.int64()
        )

    return get_file_sizes.asNondeterministic()(location)
