"""Streaming source for a directory of archives that may be empty or modified after they first appear."""

from __future__ import annotations

import base64
import hashlib
import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql.datasource import DataSourceStreamReader, InputPartition

from hearsay.archive_format.reading import ArchiveReader
from hearsay.sources.files import FILE_VERSION_COLUMNS

_FINGERPRINT_BYTES = 9


def _file_fingerprint(file: dict) -> bytes:
    version = "\0".join(str(file[column]) for column in FILE_VERSION_COLUMNS)
    return hashlib.blake2b(version.encode(), digest_size=_FINGERPRINT_BYTES).digest()


def _marks(offset: dict) -> set[bytes]:
    decoded = base64.b64decode(offset["files"])
    return {
        decoded[i : i + _FINGERPRINT_BYTES]
        for i in range(0, len(decoded), _FINGERPRINT_BYTES)
    }


class ArchiveStreamReader(DataSourceStreamReader):
    """Emits each archive in full, and re-emits it whenever its size or modification time changes.

    Spark's built-in file source reports each path only once and skips empty files. A timestamp can't serve as the
    offset either, because a file renamed into place keeps its old mtime. Instead, the offset stores a 12-character
    fingerprint of each current file's version, and a micro-batch is the set difference of two offsets. All state
    lives in Spark's checkpoint. On replay, a file that has since changed is deferred to the next micro-batch.

    The `everyTrigger` option produces a micro-batch even when there are no new files, for consumers that retry.
    """

    def __init__(self, reader: ArchiveReader):
        self._reader = reader
        self._listed: tuple[dict | None, dict[bytes, dict]] = None, {}

    def initialOffset(self) -> dict:
        return {"files": ""}

    def latestOffset(self) -> dict:
        files_by_fingerprint = {
            _file_fingerprint(file): file for file in self._reader.archives()
        }
        offset = {
            "files": base64.b64encode(b"".join(sorted(files_by_fingerprint))).decode()
        }
        if self._reader.options.every_trigger:
            offset["listed_at"] = time.time_ns()
        self._listed = offset, files_by_fingerprint
        return offset

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if self._listed[0] != end:
            self.latestOffset()
        new_fingerprints = _marks(end) - _marks(start)
        return self._reader.deal(
            [
                file
                for fingerprint, file in self._listed[1].items()
                if fingerprint in new_fingerprints
            ]
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self._reader.read(partition)
