"""Helpers for binary columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, conv, length, lit, lower, lpad, sha2, unhex

from hearsay.functions.columns import built_once


@built_once
def byte_count(data: Column | str) -> Column:
    """Return the length in bytes as a bigint, or 0 for null."""
    return coalesce(length(data), lit(0)).cast("long")


def to_hex(data: Column | str) -> Column:
    return lower(F.hex(data))


def sha256_hex(data: Column | str) -> Column:
    return sha2(data, 256)


@built_once
def digest(data: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, or empty bytes for null.

    The digest is the message key wherever the payload isn't needed, so shuffles and streaming
    state carry 32 bytes instead of up to 100 KB. Because it is non-nullable, joining on it doesn't
    make Spark hash every row a second time for an inferred null filter.
    """
    return coalesce(unhex(sha256_hex(data)), lit(b""))


def decode_unsigned(data: Column, data_type: str = "long") -> Column:
    """Decode up to eight bytes as an unsigned big-endian integer."""
    return conv(F.hex(data), 16, 10).cast(data_type)


def encode_big_endian(value: Column, width: int) -> Column:
    """Encode a non-negative integer as `width` big-endian bytes."""
    return unhex(lpad(F.hex(value), 2 * width, "0"))
