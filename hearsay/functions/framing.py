"""The archive format: a header followed by length-prefixed records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from hearsay.functions.binary import encode_big_endian
from hearsay.functions.columns import built_once

# Magic bytes and format version.
HEADER = b"GSP\x01"
# Lengths up to 252 are encoded in one byte. Larger ones use a marker byte and a big-endian integer:
# marker -> (integer width in bytes, minimum length allowed for this format).
EXTENDED_LENGTH_FORMATS = {
    0xFD: (2, 0xFD),
    0xFE: (4, 0x1_0000),
    0xFF: (8, 0x1_0000_0000),
}


@built_once
def length_prefix(length: Column | str) -> Column:
    """Encode `length` as the shortest possible length prefix."""
    length = col(length) if isinstance(length, str) else length
    prefix = encode_big_endian(length, 1)
    for marker, (width, min_length) in EXTENDED_LENGTH_FORMATS.items():
        extended_prefix = concat(lit(bytes([marker])), encode_big_endian(length, width))
        prefix = when(length >= min_length, extended_prefix).otherwise(prefix)
    return prefix


@built_once
def framed_bytes(length: str) -> Column:
    """Return a record's size in bytes including its prefix, given the name of its length column."""
    prefix_bytes = lit(1)
    for width, min_length in EXTENDED_LENGTH_FORMATS.values():
        prefix_bytes = when(col(length) >= min_length, 1 + width).otherwise(
            prefix_bytes
        )
    return col(length).cast("long") + prefix_bytes


def archive_bytes(length: str) -> Column:
    """Aggregate record lengths into the size of the uncompressed archive, including its header."""
    return F.sum(framed_bytes(length)) + len(HEADER)


@built_once
def frame(record: Column | str) -> Column:
    """Prepend the length prefix to a record."""
    return concat(length_prefix(F.length(record)), record)
