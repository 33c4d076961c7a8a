"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    regexp_extract,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

from hearsay.functions.columns import built_once

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


class Rotation(str, Enum):
    """The rotation interval, i.e. the time span covered by one archive file."""

    HOURLY = "hourly"
    DAILY = "daily"

    @property
    def seconds(self) -> int:
        return SECONDS_PER_HOUR if self is Rotation.HOURLY else SECONDS_PER_DAY


def as_utc(dt: datetime) -> datetime:
    """Return `dt` as a timezone-aware datetime, treating naive values as UTC."""
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


@built_once
def floor_time(time: Column | str, seconds: int) -> Column:
    """Round `time` down to a multiple of `seconds` since the epoch."""
    epoch_seconds = unix_seconds(time)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def hour_start(time: Column | str) -> Column:
    return floor_time(time, SECONDS_PER_HOUR)


@built_once
def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int"))


@built_once
def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (pmod(unix_seconds(time), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast(
        "int"
    )


@built_once
def minute_text(time: Column | str) -> Column:
    """Format a timestamp as `YYYY-MM-DD HH:MM`."""
    timestamp_ntz = timestamp_add(
        "SECOND", unix_seconds(time), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return substring(timestamp_ntz.cast("string"), 1, 16)


@built_once
def iso_text(time: Column | str) -> Column:
    """Format a timestamp as `YYYY-MM-DDTHH:MM:SS[.ffffff]Z`, which round-trips through `parse_zoned_time`."""
    timestamp_ntz = timestamp_add(
        "MICROSECOND", unix_micros(time), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return concat(translate(timestamp_ntz.cast("string"), " ", "T"), lit("Z"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def integer_divide(dividend: Column, divisor: int | Column) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


@built_once
def parse_zoned_time(text: Column | str) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS[.ffffff]` followed by `Z`, `+HH:MM` or `-HH:MM`; return null otherwise."""
    hh_mm_pattern = r"(?:[01]\d|2[0-3]):[0-5]\d"
    pattern = rf"^((?!0000)\d{{4}}-\d\d-\d\dT{hh_mm_pattern}:[0-5]\d(?:\.\d{{1,6}})?)(Z|[+-]{hh_mm_pattern})\z"
    local_time = concat(regexp_extract(text, pattern, 1), lit("Z")).try_cast(
        "timestamp"
    )
    # Apply the offset manually, because Spark's parser rejects offsets beyond 18 hours.
    zone = regexp_extract(text, pattern, 2)
    offset_seconds = (
        substring(zone, 2, 2).try_cast("long") * SECONDS_PER_HOUR
        + substring(zone, 5, 2).try_cast("long") * SECONDS_PER_MINUTE
    )
    signed_offset = (
        when(zone == "Z", 0)
        .when(zone.startswith("+"), offset_seconds)
        .otherwise(-offset_seconds)
    )
    return timestamp_micros(unix_micros(local_time) - signed_offset * MICROS_PER_SECOND)
