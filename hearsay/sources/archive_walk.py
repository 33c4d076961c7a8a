"""Parse the records of a single archive within a task, using bounded memory.

Records have no sync markers, so a file is not splittable and must be scanned from the start;
parallelism comes from the number of files. Python parses only the length prefixes, and Arrow
extracts the records.
"""

from __future__ import annotations

import bz2
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from hearsay.functions.framing import HEADER, EXTENDED_LENGTH_FORMATS
from hearsay.functions.names import BZIP2_SUFFIX
from hearsay.storage import CHUNK_BYTES, read_chunks

OK = "ok"
TRUNCATED = "truncated"
BAD_LENGTH = "bad_length"
BAD_HEADER = "bad_header"
BAD_COMPRESSION = "bad_compression"
OVERSIZED = "oversized_record"

# The largest record that fits in a binary value together with a chunk of adjacent records.
MAX_RECORD_BYTES = 2**31 - 1 - 2 * CHUNK_BYTES
# The first pass skips records larger than this, so a corrupt length prefix cannot cause unbounded buffering.
GATHERED_BYTES = 8 << 20
# Records are buffered until their file's verdict is known; files larger than this are read twice instead.
HOLD_BACK_BYTES = 256 << 20
_HEADER_PEEK_BYTES = 16


class BadCompressionError(ValueError):
    """Raised when the content is not a sequence of one or more complete bzip2 streams."""


def decompress(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Decompress bzip2 chunks. Stricter than `bz2.open`, which accepts empty input and ignores trailing garbage."""
    pending = b""
    while True:
        decompressor = bz2.BZ2Decompressor()
        while not decompressor.eof:
            if decompressor.needs_input and not (
                pending := pending or next(chunks, b"")
            ):
                raise BadCompressionError("the content ends inside a bzip2 stream")
            try:
                decompressed = decompressor.decompress(pending, CHUNK_BYTES)
            except OSError as error:
                raise BadCompressionError(str(error)) from error
            pending = b""
            yield decompressed
        if not (pending := decompressor.unused_data or next(chunks, b"")):
            return


def prepend_constant_columns(
    constants: dict[str, pa.Scalar], block: pa.RecordBatch
) -> pa.RecordBatch:
    """Prepend a constant column to `block` for each file-level value in `constants`."""
    constant_cols = [pa.repeat(value, len(block)) for value in constants.values()]
    return pa.record_batch(
        [*constant_cols, *block.columns], [*constants, *block.column_names]
    )


def _find_frame_boundaries(data: bytes) -> tuple[list[int], int | None]:
    """Return the boundary offsets of the length prefixes and records in `data`, which must start at a prefix.

    Also return the minimum number of bytes needed for the next, incomplete frame, or None if its
    prefix is not minimally encoded.
    """
    boundaries, position, end = [0], 0, len(data)
    while position < end:
        length, start = data[position], position + 1
        if length in EXTENDED_LENGTH_FORMATS:
            width, min_length = EXTENDED_LENGTH_FORMATS[length]
            if start + width > end:
                return boundaries, 1 + width
            length = int.from_bytes(data[start : start + width], "big")
            start += width
            if length < min_length:
                return boundaries, None
        if start + length > end:
            return boundaries, start + length - position
        position = start + length
        boundaries += (start, position)
    return boundaries, 1


class ArchiveScanner:
    """A single-pass archive scanner. Its statistics are final once `blocks` is exhausted."""

    def __init__(self, file_path: str, source: bytes | str):
        self._file_path = file_path
        self._source = source
        self.verdict = OK
        self.records = 0
        self.record_bytes = 0
        # Uncompressed sizes: the header plus all complete records, and the whole file.
        self.intact_bytes = 0
        self.archive_bytes = 0
        self.content_hash = hashlib.sha256()
        # Frame sizes of the complete records that were skipped.
        self._skipped: set[int] = set()
        # Position, length, hash and leading bytes of each complete record that is too large for a binary value.
        self.oversized: list[dict] = []

    def blocks(self, longest: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches of `record_no`, `byte_offset` and `record` for the complete records before the first error.

        Records larger than both `longest` and `GATHERED_BYTES` are counted, but may be omitted.
        """
        chunks = self._plain_chunks()
        try:
            yield from self._frames(chunks, max(longest, GATHERED_BYTES))
            for _ in chunks:
                pass
        except BadCompressionError:
            self.verdict, self.records, self.record_bytes, self.oversized = (
                BAD_COMPRESSION,
                0,
                0,
                [],
            )

    def verified_blocks(self) -> Iterator[pa.RecordBatch]:
        """Validate the whole file to finalize the verdict, then return all records that fit in a binary value.

        Larger records are described in `oversized`.
        """
        buffered_blocks = [
            block for block in self.blocks() if self.intact_bytes <= HOLD_BACK_BYTES
        ]
        if self.verdict == BAD_COMPRESSION:
            return iter(())
        readable_sizes = {size for size in self._skipped if size <= MAX_RECORD_BYTES}
        if self.intact_bytes <= HOLD_BACK_BYTES and not readable_sizes:
            return iter(buffered_blocks)
        return ArchiveScanner(self._file_path, self._source).blocks(
            max(readable_sizes, default=0)
        )

    def _plain_chunks(self) -> Iterator[bytes]:
        raw_chunks = read_chunks(self._source)
        for chunk in (
            decompress(raw_chunks)
            if self._file_path.endswith(BZIP2_SUFFIX)
            else raw_chunks
        ):
            self.archive_bytes += len(chunk)
            self.content_hash.update(chunk)
            yield chunk

    def _frames(
        self, chunks: Iterator[bytes], longest: int
    ) -> Iterator[pa.RecordBatch]:
        buffer = bytearray()

        def fill_buffer(size: int) -> bool:
            while len(buffer) < size and (chunk := next(chunks, None)) is not None:
                buffer.extend(chunk)
            return len(buffer) >= size

        if not fill_buffer(len(HEADER)) or not buffer.startswith(HEADER):
            self.verdict = BAD_HEADER
            return
        del buffer[: len(HEADER)]
        self.intact_bytes, bytes_needed = len(HEADER), 1
        while fill_buffer(bytes_needed):
            data = bytes(buffer)
            boundaries, bytes_needed = _find_frame_boundaries(data)
            if boundaries[-1]:
                yield self._cut_records(data, boundaries)
                del buffer[: boundaries[-1]]
            if bytes_needed is None:
                self.verdict = BAD_LENGTH
                return
            if bytes_needed > longest:
                self._step_over(buffer, bytes_needed, fill_buffer)
                bytes_needed = 1
        self.verdict = OK if self.intact_bytes == self.archive_bytes else TRUNCATED

    def _step_over(
        self, buffer: bytearray, size: int, fill_buffer: Callable[[int], bool]
    ) -> None:
        """Skip the `size`-byte frame at the start of `buffer`, chunk by chunk, and count it if it is complete."""
        prefix_bytes = 1 + EXTENDED_LENGTH_FORMATS.get(buffer[0], (0,))[0]
        del buffer[:prefix_bytes]
        fill_buffer(_HEADER_PEEK_BYTES)
        leading_bytes = bytes(buffer[:_HEADER_PEEK_BYTES])
        checksum = hashlib.sha256()
        remaining = size - prefix_bytes
        while remaining and fill_buffer(1):
            consumed = min(remaining, len(buffer))
            if size > MAX_RECORD_BYTES:
                checksum.update(memoryview(buffer)[:consumed])
            del buffer[:consumed]
            remaining -= consumed
        if remaining:
            return
        self._skipped.add(size)
        self.records += 1
        if size > MAX_RECORD_BYTES:
            metadata = {
                "record_bytes": size - prefix_bytes,
                "record_sha256": checksum.hexdigest(),
                "opening": leading_bytes,
            }
            self.oversized.append(
                {
                    "record_no": self.records,
                    "byte_offset": self.intact_bytes,
                    "oversized": metadata,
                }
            )
        self.record_bytes += size - prefix_bytes
        self.intact_bytes += size

    def _cut_records(self, data: bytes, boundaries: list[int]) -> pa.RecordBatch:
        offsets = np.array(boundaries, np.int32)
        segments = pa.Array.from_buffers(
            pa.binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        records = segments.take(np.arange(1, len(segments), 2))
        block = pa.record_batch(
            {
                "record_no": np.arange(1, len(records) + 1, dtype=np.int64)
                + self.records,
                "byte_offset": offsets[:-1:2].astype(np.int64) + self.intact_bytes,
                "record": records,
            }
        )
        self.records += len(records)
        self.record_bytes += records.total_values_length
        self.intact_bytes += boundaries[-1]
        return block
