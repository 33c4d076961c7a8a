"""Human-readable sizes and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    regexp_extract,
    rint,
    when,
)

from hearsay.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    integer_divide,
)
from hearsay.functions.columns import built_once

UNIT_BYTES = {"KB": 1024, "MB": 1024**2, "GB": 1024**3, "TB": 1024**4}


def _concat_as_string(*parts: Column | str) -> Column:
    return concat(
        *(lit(part) if isinstance(part, str) else part.cast("string") for part in parts)
    )


def _format_in_unit(size: Column, unit: str, decimals: int) -> Column:
    # Only the remainder is converted to a double, where it is exact, so half-even rounding holds at any size.
    unit_bytes, scale = UNIT_BYTES[unit], 10**decimals
    scaled = integer_divide(size, unit_bytes) * scale + rint(
        size % unit_bytes * scale / unit_bytes
    ).cast("long")
    return _concat_as_string(
        integer_divide(scaled, scale),
        ".",
        lpad((scaled % scale).cast("string"), decimals, "0"),
        f" {unit}",
    )


@built_once
def size_text(column: str, gigabyte_decimals: int = 1) -> Column:
    """Format a bigint byte count as `512 B`, `1.5 KB`, `1.5 MB` or `1.5 GB`. The unit is chosen before rounding."""
    size = col(column)
    return (
        when(size < UNIT_BYTES["KB"], _concat_as_string(size, " B"))
        .when(size < UNIT_BYTES["MB"], _format_in_unit(size, "KB", 1))
        .when(size < UNIT_BYTES["GB"], _format_in_unit(size, "MB", 1))
        .otherwise(_format_in_unit(size, "GB", gigabyte_decimals))
    )


@built_once
def duration_text(column: str) -> Column:
    """Format a duration in whole seconds as `59s`, `59m 59s` or `24h 0m`."""
    seconds = col(column)
    return (
        when(seconds < SECONDS_PER_MINUTE, _concat_as_string(seconds, "s"))
        .when(
            seconds < SECONDS_PER_HOUR,
            _concat_as_string(
                integer_divide(seconds, SECONDS_PER_MINUTE),
                "m ",
                seconds % SECONDS_PER_MINUTE,
                "s",
            ),
        )
        .otherwise(
            _concat_as_string(
                integer_divide(seconds, SECONDS_PER_HOUR),
                "h ",
                integer_divide(seconds % SECONDS_PER_HOUR, SECONDS_PER_MINUTE),
                "m",
            )
        )
    )


@built_once
def age_text(column: str) -> Column:
    """Format an age in whole seconds as `5s ago`, `5m ago`, `5h ago` or `5d ago`."""
    seconds = col(column)
    return (
        when(seconds < SECONDS_PER_MINUTE, _concat_as_string(seconds, "s ago"))
        .when(
            seconds < SECONDS_PER_HOUR,
            _concat_as_string(integer_divide(seconds, SECONDS_PER_MINUTE), "m ago"),
        )
        .when(
            seconds < SECONDS_PER_DAY,
            _concat_as_string(integer_divide(seconds, SECONDS_PER_HOUR), "h ago"),
        )
        .otherwise(_concat_as_string(integer_divide(seconds, SECONDS_PER_DAY), "d ago"))
    )


@built_once
def parse_size(text: Column | str) -> Column:
    """Parse a size such as `41.5 GB` into bytes. Unknown units are treated as bytes; malformed input returns null."""
    pattern = r"^\s*+(\d++(?:\.\d++)?)\s++(\S++)\s*+\z"
    number = regexp_extract(text, pattern, 1).try_cast("double")
    unit = regexp_extract(text, pattern, 2)
    multipliers = [
        when(unit.rlike(rf"(?i)\A{name}\z"), unit_bytes)
        for name, unit_bytes in UNIT_BYTES.items()
    ]
    size = number * coalesce(*multipliers, lit(1))
    return when(size < 2.0**63, size.cast("long"))
