"""What the leading bytes of a body say about it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, substring, when

from hearsay.functions.binary import byte_count, to_hex
from hearsay.functions.columns import built_once

CHANNEL_ANNOUNCEMENT = "channel_announcement"
NODE_ANNOUNCEMENT = "node_announcement"
CHANNEL_UPDATE = "channel_update"
WRAPPED_UNKNOWN = "wrapped_unknown"
INVALID = "invalid"

# The two bytes that open each kind of broadcast message on the wire.
TYPE_CODES = {
    CHANNEL_ANNOUNCEMENT: b"\x01\x00",
    NODE_ANNOUNCEMENT: b"\x01\x01",
    CHANNEL_UPDATE: b"\x01\x02",
}
TYPE_BYTES = 2
# The byte that opens an envelope: protobuf field 1, length-delimited.
ENVELOPE_TAG = b"\x0a"


def get_type_prefix(data: Column | str) -> Column:
    return substring(data, 1, TYPE_BYTES)


@built_once
def prefix_hex(body: Column | str) -> Column:
    """Up to two leading bytes in hex; empty for an empty or null body."""
    return coalesce(to_hex(get_type_prefix(body)), lit(""))


def is_type_code(two_bytes: Column) -> Column:
    return two_bytes.isin(*TYPE_CODES.values())


@built_once
def has_type(payload: Column | str, type_name: str) -> Column:
    return get_type_prefix(payload) == TYPE_CODES[type_name]


@built_once
def is_relayable(body: Column | str) -> Column:
    """Whether the body is long enough to hold a type, which is all that the bridge asks."""
    return byte_count(body) >= TYPE_BYTES


@built_once
def is_wrapped(body: Column | str) -> Column:
    return is_relayable(body) & (substring(body, 1, 1) == ENVELOPE_TAG)


@built_once
def is_valid(body: Column | str) -> Column:
    """Whether the body is a bare message or looks like an envelope. Never null."""
    return is_relayable(body) & (
        is_type_code(get_type_prefix(body)) | (substring(body, 1, 1) == ENVELOPE_TAG)
    )


@built_once
def message_type(payload: Column | str) -> Column:
    code = get_type_prefix(payload)
    known = [when(code == type_code, name) for name, type_code in TYPE_CODES.items()]
    return coalesce(*known, when(is_wrapped(payload), WRAPPED_UNKNOWN), lit(INVALID))


def get_first_header(headers: Column | str, name: str) -> Column:
    """The value of the first broker header called `name`, or null."""
    return get(F.filter(headers, lambda header: header["header_name"] == name), 0)[
        "header_value"
    ]
