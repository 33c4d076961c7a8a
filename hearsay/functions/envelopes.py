"""Envelope parsing. An envelope is a tag byte, a length prefix and an inner payload of that length.

The length is a varint of up to ten bytes: seven bits each, least significant first, with the high
bit as the continuation flag. Each decoding step adds a column, so no step is computed twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    endswith,
    expr,
    isnull,
    least,
    length,
    lit,
    rpad,
    substring,
    when,
)

from hearsay.functions.binary import decode_unsigned
from hearsay.functions.columns import built_once
from hearsay.functions.messages import TYPE_BYTES, is_type_code, is_valid, is_wrapped

MAX_LENGTH_BYTES = 10
# Five varint bytes cover the maximum size of a binary value, so any further bytes are padding or overflow.
VALUE_BYTES = 5
PADDING = b"\x80\x80\x80\x80\x00"


@built_once
def measuring_steps(body: str) -> dict[str, Column]:
    """Return the intermediate columns required by `payload` and `outcome`, in dependency order.

    `_width` is the varint size in bytes, or null unless the body is an envelope with a terminated varint.
    `_stated` is the declared length, which is also null if it overflows `VALUE_BYTES` varint bytes.
    """
    width = col("_width")
    width_cases_sql = " ".join(
        f"WHEN substring(`{body}`, {1 + size}, 1) < X'80' AND length(`{body}`) > {size} THEN {size}"
        for size in range(1, MAX_LENGTH_BYTES + 1)
    )
    value_bytes = substring(body, 2, least(width, lit(VALUE_BYTES)))
    extra_bytes = substring(body, 2 + VALUE_BYTES, width - VALUE_BYTES)
    has_no_overflow = (width <= VALUE_BYTES) | endswith(lit(PADDING), extra_bytes)
    decode_varint_sql = " + ".join(
        f"shiftleft(shiftright(_packed, {8 * (VALUE_BYTES - 1 - byte_index)}) & 127, {7 * byte_index})"
        for byte_index in range(VALUE_BYTES)
    )
    return {
        "_width": when(is_wrapped(body), expr(f"CASE {width_cases_sql} END")),
        "_packed": when(
            has_no_overflow,
            decode_unsigned(rpad(value_bytes, VALUE_BYTES, lit(b"\x00"))),
        ),
        "_stated": expr(decode_varint_sql),
    }


def _remaining_bytes(body: str) -> Column:
    return length(body) - col("_width") - 1


def _extract_inner_payload(body: str, size: int | Column) -> Column:
    return substring(body, col("_width") + 2, size)


@built_once
def payload(body: str) -> Column:
    """Return the inner message of a well-formed envelope, falling back to the body if valid, or null."""
    declared_length = col("_stated")
    is_well_formed = declared_length.between(
        TYPE_BYTES, _remaining_bytes(body)
    ) & is_type_code(_extract_inner_payload(body, TYPE_BYTES))
    return when(
        is_well_formed, _extract_inner_payload(body, declared_length.cast("int"))
    ).when(is_valid(body), col(body))


@built_once
def outcome(body: str) -> Column:
    """Return the envelope's parse status, including the reason for any failure."""
    declared_length = col("_stated")
    return (
        when(isnull("_width"), "unfinished_length")
        .when(
            isnull(declared_length) | (declared_length > _remaining_bytes(body)),
            "cut_short",
        )
        .when(declared_length < TYPE_BYTES, "inner_too_short")
        .when(~is_type_code(_extract_inner_payload(body, TYPE_BYTES)), "unknown_inner")
        .when(declared_length < _remaining_bytes(body), "opened_with_trailing")
        .otherwise("opened")
    )
