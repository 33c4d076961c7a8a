"""Data source writers for archives. Tasks write hidden staging files, which are renamed once all tasks succeed."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, suppress
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql.datasource import (
    DataSourceArrowWriter,
    DataSourceStreamArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import BinaryType, StructType

from hearsay.archive_format.reading import get_qualified_path, get_choice_option
from hearsay.functions.framing import HEADER, EXTENDED_LENGTH_FORMATS
from hearsay.functions.names import BZIP2_SUFFIX, COMPRESSED_SUFFIX, PLAIN_SUFFIX
from hearsay.sinks.archives import iter_frame_buffers
from hearsay.sinks.files import validate_relative_path, compress, write_part
from hearsay.sources.files import list_folder_entries
from hearsay.storage import move_file, resolve

_SUFFIXES = {"bzip2": COMPRESSED_SUFFIX, "none": PLAIN_SUFFIX}
# Task-local property holding the streaming query id, which is stable for the lifetime of the checkpoint.
_QUERY_ID_KEY = "sql.streaming.queryId"


@dataclass
class _StagedFilesCommitMessage(WriterCommitMessage):
    """The (target path, staging location) pair for each file written by a task."""

    files: list[tuple[str, str]]


@dataclass
class _StreamCommitMessage(_StagedFilesCommitMessage):
    """Adds the staging directory and query id, because Spark commits each micro-batch on a new writer instance."""

    staging: str
    stream_id: str


def _length_prefix(length: int) -> bytes:
    for marker, (width, min_length) in sorted(
        EXTENDED_LENGTH_FORMATS.items(), reverse=True
    ):
        if length >= min_length:
            return bytes([marker]) + length.to_bytes(width, "big")
    return bytes([length])


def _frame_records(records: pa.Array) -> pa.LargeBinaryArray:
    """Prefix each record with its length. Null records become empty byte strings."""
    records = records.cast(pa.large_binary())
    empty_bytes = pa.scalar(b"", pa.large_binary())
    lengths = pc.binary_length(records).dictionary_encode()
    prefixes = pa.array(
        map(_length_prefix, lengths.dictionary.to_pylist()), pa.large_binary()
    )
    return pc.binary_join_element_wise(
        prefixes.take(lengths.indices), records, empty_bytes
    ).fill_null(empty_bytes)


def _is_archive(file_path: str | None) -> bool:
    return (file_path or "").endswith(tuple(_SUFFIXES.values()))


def _collect_staged_files(
    messages: Sequence[_StagedFilesCommitMessage | None],
) -> dict[str, str]:
    """Map each of the job's target paths to its staging location, raising an error on duplicate paths."""
    staged_files = [file for message in messages if message for file in message.files]
    if duplicate_paths := [
        file_path
        for file_path, count in Counter(map(itemgetter(0), staged_files)).items()
        if count > 1
    ]:
        raise ValueError(
            f"the rows of {duplicate_paths[0]} don't lie together; partition and sort them by file_path"
        )
    return dict(staged_files)


def _delete_staging_dir(staging: str) -> None:
    filesystem, path = resolve(staging)
    with suppress(FileNotFoundError):
        filesystem.delete_dir(path)


class _StagingWriter:
    """Executor-side write logic shared by the batch and streaming writers."""

    def __init__(self, options: Mapping[str, str], schema: StructType):
        binary_columns = {
            field.name for field in schema if field.dataType == BinaryType()
        }
        self._is_named = "file_path" in schema.names
        self._is_packed = (
            self._is_named
            and "packed" in binary_columns
            and "record" not in binary_columns
        )
        if not self._is_packed and "record" not in binary_columns:
            raise ValueError("archives are written from a binary column called record")
        self._root = get_qualified_path(options)
        self._job = uuid.uuid4().hex
        self._staging = f"{self._root}/_staging-{self._job}"
        self._suffix = _SUFFIXES[get_choice_option(options, "compression", *_SUFFIXES)]
        self._max_file_bytes = max(int(options.get("maxFileBytes", 256 << 20)), 1)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFilesCommitMessage:
        staged_files = []
        for file_path, buffers in groupby(
            iter_frame_buffers(self._frames(iterator)), itemgetter(0)
        ):
            if not _is_archive(file_path):
                raise ValueError(f"not the name of an archive: {file_path}")
            validate_relative_path(file_path)
            chunks = map(itemgetter(1), buffers)
            encode = compress if file_path.endswith(BZIP2_SUFFIX) else iter
            content = (
                chain(encode([HEADER]), chunks)
                if self._is_packed
                else encode(chain([HEADER], chunks))
            )
            staged_files.append(
                (file_path, write_part(self._staging, content)["location"])
            )
        return _StagedFilesCommitMessage(staged_files)

    def _frames(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with each row's target `file_path` and the bytes to append to that file (`frame`)."""
        stem = f"part-{TaskContext.get().partitionId():07d}-{self._job}"
        byte_offset = 0
        for batch in filter(len, batches):
            frames = (
                batch["packed"] if self._is_packed else _frame_records(batch["record"])
            )
            if self._is_named:
                paths = batch["file_path"]
            else:
                frame_offsets = np.cumsum(
                    np.append(byte_offset, pc.binary_length(frames))
                )
                file_numbers, path_indices = np.unique(
                    frame_offsets[:-1] // self._max_file_bytes, return_inverse=True
                )
                paths = pa.array(
                    [
                        f"{stem}-{file_number:012d}{self._suffix}"
                        for file_number in file_numbers
                    ]
                ).take(path_indices)
                byte_offset = frame_offsets[-1]
            yield pa.record_batch({"file_path": paths, "frame": frames})


class ArchiveWriter(_StagingWriter, DataSourceArrowWriter):
    """Writes the binary `record` column in row order. A null record writes no data but still creates its file.

    With a `file_path` column, each row goes to that archive, and the file extension determines compression; rows
    for the same file must be contiguous within one partition. Otherwise each partition writes its own files, whose
    names sort in row order. Each holds about `maxFileBytes` before `compression` (`bzip2` or `none`) is applied.
    A `packed` column containing the output of `pack_records` can be supplied instead of `record`.

    `append` mode never replaces files and fails if a target path exists. `overwrite` mode moves existing archives
    to a hidden subdirectory, where they are retained. On failure, the directory is rolled back to its prior state.
    """

    def __init__(self, options: Mapping[str, str], schema: StructType, overwrite: bool):
        super().__init__(options, schema)
        self._overwrite = overwrite

    def commit(self, messages: Sequence[_StagedFilesCommitMessage | None]) -> None:
        staged_files = _collect_staged_files(messages)
        existing_paths = [
            entry["file_path"]
            for entry in list_folder_entries(self._root, "", recursive=True)
        ]
        if not self._overwrite and (conflicts := staged_files.keys() & existing_paths):
            raise FileExistsError(f"{self._root}/{min(conflicts)} exists already")

        superseded_paths = (
            filter(_is_archive, existing_paths) if self._overwrite else ()
        )
        moves = [
            (f"{self._root}/{name}", f"{self._root}/_superseded-{self._job}/{name}")
            for name in superseded_paths
        ]
        moves += [
            (location, f"{self._root}/{name}")
            for name, location in staged_files.items()
        ]
        with ExitStack() as rollback:
            for source, target in moves:
                move_file(source, target)
                rollback.callback(move_file, target, source)
            rollback.pop_all()
        filesystem, path = resolve(self._root)
        filesystem.create_dir(path)
        _delete_staging_dir(self._staging)

    def abort(self, messages: Sequence[_StagedFilesCommitMessage | None]) -> None:
        _delete_staging_dir(self._staging)


class ArchiveStreamWriter(_StagingWriter, DataSourceStreamArrowWriter):
    """Append-only streaming sink with exactly-once semantics. Takes the same columns and options as `ArchiveWriter`.

    Each micro-batch is published to `stream-ID/batch-NUMBER` with a single directory rename, which must be atomic
    on the target file system. Commits are idempotent: a replayed batch is skipped if its directory exists. The id
    is tied to the query's checkpoint, so multiple streams can share an output path. Empty batches write nothing.
    """

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StreamCommitMessage:
        return _StreamCommitMessage(
            super().write(iterator).files,
            self._staging,
            TaskContext.get().getLocalProperty(_QUERY_ID_KEY),
        )

    def commit(
        self, messages: Sequence[_StreamCommitMessage | None], batch_id: int
    ) -> None:
        if not (staged_files := _collect_staged_files(messages)):
            return
        message = next(filter(None, messages))
        batch_dir = f"{self._root}/stream-{message.stream_id}/batch-{batch_id:010d}"
        staged_batch_dir = f"{message.staging}/batch"
        filesystem, path = resolve(batch_dir)
        if filesystem.get_file_info(path).type == arrow_fs.FileType.NotFound:
            for name, location in staged_files.items():
                move_file(location, f"{staged_batch_dir}/{name}")
            move_file(staged_batch_dir, batch_dir)
        _delete_staging_dir(message.staging)

    def abort(
        self, messages: Sequence[_StreamCommitMessage | None], batch_id: int
    ) -> None:
        if message := next(filter(None, messages), None):
            _delete_staging_dir(message.staging)
