"""Builders for messages, envelopes and archives. All keys, signatures and IDs are synthetic test data."""

import hashlib
import struct
from datetime import datetime, timedelta, timezone

START_TIME = datetime(2025, 1, 6, tzinfo=timezone.utc)


def ts_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_node_id(node_number: int) -> bytes:
    return b"\x02" + hashlib.sha256(b"node %d" % node_number).digest()


def channel_announcement(
    channel_id: int, node_1: int, node_2: int, features: bytes = b""
) -> bytes:
    header = (
        b"\x01\x00"
        + bytes(256)
        + struct.pack(">H", len(features))
        + features
        + bytes(32)
    )
    return (
        header
        + struct.pack(">Q", channel_id)
        + make_node_id(node_1)
        + make_node_id(node_2)
        + bytes(66)
    )


def node_announcement(
    node_number: int,
    timestamp: int,
    alias: bytes,
    features: bytes = b"",
    addresses: bytes = b"",
) -> bytes:
    header = (
        b"\x01\x01"
        + bytes(64)
        + struct.pack(">H", len(features))
        + features
        + struct.pack(">I", timestamp)
    )
    return (
        header
        + make_node_id(node_number)
        + b"\xff\x80\x00"
        + struct.pack(">32sH", alias, len(addresses))
        + addresses
    )


def channel_update(
    channel_id: int,
    timestamp: int,
    flags: int = 0,
    base_fee: int = 1000,
    fee_ppm: int = 1,
    maximum: int | None = None,
) -> bytes:
    fields = struct.pack(
        ">QIBBHQII",
        channel_id,
        timestamp,
        maximum is not None,
        flags,
        40,
        2**64 - 1,
        base_fee,
        fee_ppm,
    )
    return (
        b"\x01\x02"
        + bytes(96)
        + fields
        + (b"" if maximum is None else struct.pack(">Q", maximum))
    )


def wrap_in_envelope(
    payload: bytes, stated: int | None = None, width: int = 1
) -> bytes:
    """Prefix `payload` with a tag and a varint length padded to `width` bytes. `stated` overrides the actual length."""
    length = len(payload) if stated is None else stated
    digits = [
        (length >> shift) & 127
        for shift in range(0, max(length.bit_length(), 7 * width), 7)
    ]
    return bytes([0x0A, *(digit | 128 for digit in digits[:-1]), digits[-1]]) + payload


def prefix(length: int) -> bytes:
    if length < 253:
        return bytes([length])
    if length < 2**16:
        return struct.pack(">BH", 253, length)
    return (
        struct.pack(">BI", 254, length)
        if length < 2**32
        else struct.pack(">BQ", 255, length)
    )


def make_archive(records) -> bytes:
    return b"GSP\x01" + b"".join(prefix(len(record)) + record for record in records)


def make_feed_row(
    seq: int, seconds: float, body: bytes | None, peer: str = "peer-a"
) -> tuple:
    """Build a feed row that arrives `seconds` after `START_TIME`."""
    return seq, ts_at(seconds), ts_at(int(seconds) - 1), [("peer", peer)], body
