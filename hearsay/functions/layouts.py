"""Column expressions that decode the fields of the three message types from a payload column.

Field values are only meaningful where `is_whole` is true. Signatures are never verified.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    coalesce,
    length,
    lit,
    regexp_replace,
    substring,
    try_validate_utf8,
    unhex,
    when,
)

from hearsay.functions.binary import decode_unsigned
from hearsay.functions.columns import built_once
from hearsay.functions.messages import (
    CHANNEL_ANNOUNCEMENT,
    CHANNEL_UPDATE,
    NODE_ANNOUNCEMENT,
    has_type,
)

# Fields in wire order, each mapped to its size in bytes or to the name of its length field.
LAYOUTS: dict[str, dict[str, int | str]] = {
    CHANNEL_ANNOUNCEMENT: {
        "type": 2,
        "signatures": 256,
        "features_size": 2,
        "features": "features_size",
        "chain": 32,
        "channel_id": 8,
        "node_1": 33,
        "node_2": 33,
        "funding_keys": 66,
    },
    NODE_ANNOUNCEMENT: {
        "type": 2,
        "signature": 64,
        "features_size": 2,
        "features": "features_size",
        "stated_time": 4,
        "node_id": 33,
        "colour": 3,
        "alias": 32,
        "addresses_size": 2,
        "addresses": "addresses_size",
    },
    CHANNEL_UPDATE: {
        "type": 2,
        "signature": 64,
        "chain": 32,
        "channel_id": 8,
        "stated_time": 4,
        "message_flags": 1,
        "channel_flags": 1,
        "expiry_delta": 2,
        "min_msat": 8,
        "base_fee_msat": 4,
        "fee_ppm": 4,
        "max_msat": 8,
    },
}
AMOUNT_TYPE = "decimal(20,0)"


@dataclass(frozen=True)
class Message:
    """Base class for decoding a payload column as a specific message type."""

    type_name: ClassVar[str]
    payload: str

    def _size(self, field: str) -> int | Column:
        size = LAYOUTS[self.type_name][field]
        return size if isinstance(size, int) else self.number(size, "int")

    def _bytes_before(self, field: str | None) -> int | Column:
        fields = list(LAYOUTS[self.type_name])
        sizes = [
            self._size(name)
            for name in fields[: fields.index(field) if field else None]
        ]
        fixed_bytes = sum(size for size in sizes if isinstance(size, int))
        return sum((size for size in sizes if not isinstance(size, int)), fixed_bytes)

    def _needed_bytes(self) -> int | Column:
        return self._bytes_before(None)

    @property
    @built_once
    def is_whole(self) -> Column:
        """Whether the payload has this message type and is long enough for all fields. Never null."""
        is_complete = has_type(self.payload, self.type_name) & (
            length(self.payload) >= self._needed_bytes()
        )
        return coalesce(is_complete, lit(False))

    @built_once
    def raw(self, field: str) -> Column:
        return substring(self.payload, self._bytes_before(field) + 1, self._size(field))

    @built_once
    def number(self, field: str, data_type: str = "long") -> Column:
        return decode_unsigned(self.raw(field), data_type)

    @built_once
    def bit(self, field: str, position: int) -> Column:
        return bit_get(self.number(field, "int"), lit(position)).cast("int")


class ChannelAnnouncement(Message):
    type_name = CHANNEL_ANNOUNCEMENT


class NodeAnnouncement(Message):
    type_name = NODE_ANNOUNCEMENT

    @property
    def alias_text(self) -> Column:
        """The alias with its zero padding stripped, or null if it is not valid UTF-8."""
        unpadded = unhex(regexp_replace(F.hex(self.raw("alias")), "(00)+$", ""))
        return try_validate_utf8(unpadded.cast("string"))


class ChannelUpdate(Message):
    type_name = CHANNEL_UPDATE

    def _needed_bytes(self) -> Column:
        return when(self._has_maximum, self._bytes_before(None)).otherwise(
            self._bytes_before("max_msat")
        )

    @property
    def _has_maximum(self) -> Column:
        return self.bit("message_flags", 0) == 1

    @property
    def min_msat(self) -> Column:
        return self.number("min_msat", AMOUNT_TYPE)

    @property
    def max_msat(self) -> Column:
        return when(self._has_maximum, self.number("max_msat", AMOUNT_TYPE))

    @property
    def direction(self) -> Column:
        """The channel direction: 0 from `node_1` to `node_2`, 1 for the reverse."""
        return self.bit("channel_flags", 0)

    @property
    def policy(self) -> dict[str, Column]:
        """The routing policy columns for this channel direction."""
        return {
            "disabled": self.bit("channel_flags", 1) == 1,
            "expiry_delta": self.number("expiry_delta", "int"),
            "base_fee_msat": self.number("base_fee_msat"),
            "fee_ppm": self.number("fee_ppm"),
        }


def parse_channel_id(channel_id: Column) -> dict[str, Column]:
    """Parse an eight-byte channel id into the on-chain location of its funding output."""
    return {
        "block_height": decode_unsigned(substring(channel_id, 1, 3), "int"),
        "tx_index": decode_unsigned(substring(channel_id, 4, 3), "int"),
        "output_index": decode_unsigned(substring(channel_id, 7, 2), "int"),
    }
